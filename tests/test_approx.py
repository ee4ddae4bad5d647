"""Approximate queries stay within their stated bounds of the exact answers."""

from __future__ import annotations

import math

import pytest

from tests.conftest import duck_rows
from viewsight.plans import approx, search_sql, viewing_sql


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_quartiles_within_rank_bound(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    _, totals = duck_rows(data_dir, viewing_sql.VIEW_DOCS + "SELECT total_duration FROM matrix ORDER BY 1")
    values = [t[0] for t in totals]
    n = len(values)
    row = approx.usage_quartiles_approx_at(spark, data_dir).collect()[0]
    assert row.n_contracts == n
    for p, q in [(0.25, row.q1), (0.75, row.q3)]:
        target = math.ceil(p * n)
        ok = [i + 1 for i, v in enumerate(values) if v == q]
        assert ok and min(abs(i - target) for i in ok) <= 0.01 * n


def test_band_uses_one_admissible_pair(spark, sf01):
    bands = approx.usage_band_approx_at(spark, sf01).collect()
    exact = {r[0]: r[2] for r in duck_rows(sf01, viewing_sql.USAGE_BAND)[1]}
    assert {b.contract for b in bands} == set(exact)
    lower = [b.total_duration for b in bands if b.usage_band == "lower"]
    middle = [b.total_duration for b in bands if b.usage_band == "middle"]
    upper = [b.total_duration for b in bands if b.usage_band == "upper"]
    assert max(lower) < min(middle) and max(middle) < min(upper)


def test_distinct_contracts_within_five_percent(spark, sf01):
    exact = {(r[0], r[1]): r[3] for r in duck_rows(sf01, viewing_sql.DAILY_USAGE_BY_TYPE)[1]}
    est = {(r.log_date, r.type): r.n_contracts_est for r in approx.distinct_contracts_approx_at(spark, sf01).collect()}
    assert set(est) == set(exact)
    for k, v in exact.items():
        assert abs(est[k] - v) <= 0.05 * v


def test_distinct_searchers_within_five_percent(spark, sf01):
    exact = dict(
        duck_rows(
            sf01,
            search_sql.SEARCH_KEPT
            + "SELECT CAST(event_time AS DATE), COUNT(DISTINCT user_id) FROM searches_clean GROUP BY 1",
        )[1]
    )
    est = {r.day: r.n_users_est for r in approx.distinct_searchers_approx_at(spark, sf01).collect()}
    assert set(est) == set(exact)
    for k, v in exact.items():
        assert abs(est[k] - v) <= 0.05 * v


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_heavy_hitters_bounds(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    counts = duck_rows(data_dir, search_sql.SEARCH_KEPT + "SELECT period, keyword, n_searches FROM period_keywords")[1]
    totals: dict = {}
    for p, _, n in counts:
        totals[p] = totals.get(p, 0) + n
    got = {(r.period, r.keyword): r.n_searches_est for r in approx.heavy_hitter_keywords_approx_at(spark, data_dir).collect()}
    for p, k, n in counts:
        if n >= 0.01 * totals[p]:
            assert (p, k) in got
        if n < 0.005 * totals[p]:
            assert (p, k) not in got
        if (p, k) in got:
            assert abs(got[(p, k)] - n) <= 0.1 * n


def test_heavy_hitters_across_partitions(spark):
    rows = [("g", "hot")] * 300 + [("g", f"cold{i}") for i in range(700)] + [("h", "x")] * 5
    kept = spark.createDataFrame(rows, "period string, keyword string").repartition(7)
    found = approx.heavy_hitter_keywords_approx(kept, min_share=0.2)
    assert {(r.period, r.keyword): r.n_searches_est for r in found.collect()} == {("g", "hot"): 300, ("h", "x"): 5}
