"""Engagement history and reminders against reference SQL, and their laws on small tables."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.conftest import assert_matches_sql
from viewsight.operators.quantiles import exact_quantiles_by
from viewsight.plans import care, care_sql, viewing, viewing_sql
from viewsight.sources.readers import view_logs_at

CASES = [(care.engagement_history_at, viewing_sql.ENGAGEMENT_HISTORY), (care.reminder_job_at, care_sql.REMINDERS)]


@pytest.mark.parametrize("folder", ["sf001", "sf01", "odd"])
@pytest.mark.parametrize("query, sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_equals_reference_sql(spark, request, folder, query, sql):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(query(spark, data_dir), data_dir, sql)


def test_histories_are_unbroken_and_end_in_the_state_of_the_month(spark, sf001):
    views = view_logs_at(spark, sf001)
    runs = {}
    for r in care.engagement_history(views).orderBy("contract", "valid_from").collect():
        runs.setdefault(r.contract, []).append(r)
    for rows in runs.values():
        for a, b in zip(rows, rows[1:]):
            assert a.valid_to + dt.timedelta(days=1) == b.valid_from
            assert (a.usage_band, a.engagement_tier) != (b.usage_band, b.engagement_tier)
        assert rows[-1].valid_to is None
    whole_month = {r.contract: (r.usage_band, r.engagement_tier) for r in viewing.engagement_tier(views).collect()}
    assert {c: (rows[-1].usage_band, rows[-1].engagement_tier) for c, rows in runs.items()} == whole_month


def test_a_month_without_records_has_no_history(spark, sf001):
    assert care.engagement_history(view_logs_at(spark, sf001).where("false")).collect() == []


def test_quantiles_of_each_group(spark):
    groups = {1: [5], 2: list(range(1000)), 3: [7] * 50 + [None, 1, 9]}
    table = spark.createDataFrame([(g, v) for g, vs in groups.items() for v in vs] + [(4, None)], "g int, v bigint")
    # A coarse sketch, so that the brackets matter.
    found = exact_quantiles_by(table, "g", "v", [0.25, 0.75], ["q1", "q3"], accuracy=50).collect()
    pick = lambda vs, p: float(sorted(vs)[-int(-p * len(vs) // 1) - 1])
    want = {g: (pick(vs, 0.25), pick(vs, 0.75)) for g, vs in ((g, [v for v in vs if v is not None]) for g, vs in groups.items())}
    assert {r.g: (r.q1, r.q3) for r in found} == want
