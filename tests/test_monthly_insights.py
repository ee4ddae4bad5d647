"""Search bursts, audience overlap and restated profiles against plain Python."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict

import pytest

from tests.conftest import duck_rows
from viewsight.config import DEFAULT
from viewsight.functions.text import normalize_one
from viewsight.plans import audiences, bursts, restatements, viewing_sql
from viewsight.sources.readers import view_logs_at

JUNE = dt.date(2024, 6, 1)
DAYS = [JUNE + dt.timedelta(days=i) for i in range(61)]


def plain_bursts(searches: list[tuple[str, dt.date]]) -> dict:
    counts = Counter((normalize_one(k), day) for k, day in searches)
    found = {}
    for keyword in {k for k, _ in counts if k}:
        run = []
        for day in [*DAYS, None]:
            x = counts.get((keyword, day), 0)
            others = [counts.get((keyword, d), 0) for d in DAYS if day and d != day and d.weekday() == day.weekday()]
            e = sum(others) / len(others) if day else 0
            if day and x - e > (4 if e < 1 else 4 * math.sqrt(e)):
                run.append((day, x, e))
            elif run:
                found[keyword, run[0][0]] = (run[-1][0], sum(r[1] for r in run), pytest.approx(sum(r[2] for r in run)))
                run = []
    return found


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_bursts_match_plain_python(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = duck_rows(
        data_dir,
        "SELECT keyword, CAST(datetime AS DATE) FROM (SELECT DISTINCT eventID, keyword, datetime FROM search_logs WHERE category = 'enter' "
        "AND user_id IS NOT NULL AND keyword IS NOT NULL) WHERE CAST(datetime AS DATE) BETWEEN DATE '2024-06-01' AND DATE '2024-07-31'",
    )[1]
    want = plain_bursts(rows)
    got = bursts.search_bursts_at(spark, data_dir)
    assert got.columns == ["keyword", "first_day", "last_day", "n_searches", "n_expected"]
    assert {(r[0], r[1]): tuple(r[2:]) for r in got.collect()} == want and want


def test_planted_bursts_and_steady_titles(spark):
    events = []
    for day in DAYS:
        events += [("Steady  Show", day)] * 9 + [("weekend film", day)] * (60 if day.weekday() > 4 else 3)
        events += [("news", day)] * (40 if day in DAYS[20:23] else 2)
    events += [("once", DAYS[5])] * 4 + [("often", DAYS[5])] * 5
    rows = [(str(i), dt.datetime.combine(day, dt.time(23, 59)), "u", k, "enter") for i, (k, day) in enumerate(events)]
    table = spark.createDataFrame(rows, "event_id string, event_time timestamp_ntz, user_id string, keyword string, action string")
    found = {(r.keyword, r.first_day, r.last_day, r.n_searches) for r in bursts.search_bursts(table).collect()}
    assert found == {("news", DAYS[20], DAYS[22], 120), ("often", DAYS[5], DAYS[5], 5)}


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_overlap_is_close_to_exact_counts(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = duck_rows(data_dir, f"SELECT type, log_date, contract FROM ({viewing_sql.CLEAN_VIEWING}) WHERE log_date BETWEEN DATE '2024-04-01' AND DATE '2024-04-30'")[1]
    members = defaultdict(set)
    for type_, day, contract in rows:
        members[day - dt.timedelta(days=day.weekday()), type_].add(contract)
    got = audiences.audience_overlap_at(spark, data_dir).collect()
    order = sorted(members)
    assert {(r.week_a, r.type_a, r.week_b, r.type_b) for r in got} == {(*a, *b) for i, a in enumerate(order) for b in order[i + 1 :]}
    for r in got:
        a, b = members[r.week_a, r.type_a], members[r.week_b, r.type_b]
        assert abs(r.n_a_est - len(a)) <= 0.05 * len(a) and abs(r.n_b_est - len(b)) <= 0.05 * len(b)
        assert abs(r.n_both_est - len(a & b)) <= 0.05 * len(a | b)


def test_a_new_day_only_adds_its_own_summary(spark, sf001, scratch_dir):
    views = view_logs_at(spark, sf001)
    folder = f"{scratch_dir}/audiences"
    for part in ("log_date <= '2024-04-10'", "log_date > '2024-04-10' and log_date <= '2024-04-12'"):
        audiences.store_daily_audiences(views.where(part), folder)
    days = {r.log_date for r in spark.read.parquet(folder).select("log_date").distinct().collect()}
    assert {d.day for d in days} == set(range(1, 13))


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_restatements_compare_two_profiles(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    month = "log_date BETWEEN DATE '2024-04-01' AND DATE '2024-04-30'"
    total = "SELECT contract, CAST(SUM(total_duration) AS BIGINT) AS duration FROM ({}) GROUP BY contract".format(viewing_sql.CLEAN_VIEWING)

    def version(condition: str) -> dict:
        source = f"(SELECT * FROM view_logs WHERE {month} AND {condition})"
        sql = lambda text: text.replace("FROM view_logs", f"FROM {source}")
        sums = dict(duck_rows(data_dir, sql(total))[1])
        names, rows = duck_rows(data_dir, sql(viewing_sql.VIEWING_PROFILE))
        rows = [dict(zip(names, r)) for r in rows]
        return {r["contract"]: (sums.get(r["contract"]), r["active_days"], r["usage_band"], r["engagement_tier"]) for r in rows}

    closed, final = version("ingested_at < TIMESTAMP '2024-05-01'"), version("TRUE")
    none = (None,) * 4
    want = {
        (c, *(x for pair in zip(closed.get(c, none), now) for x in pair)) for c, now in final.items() if closed.get(c, none) != now
    }
    got = restatements.profile_restatements_at(spark, data_dir).collect()
    assert len(got) == len(want) > 0 and {tuple(r) for r in got} == want


def test_no_late_records_no_restatements(spark, sf001, scratch_dir):
    views = view_logs_at(spark, sf001).where("ingested_at < timestamp_ntz'2024-05-01 00:00:00'")
    restatements.store_both_versions(views, f"{scratch_dir}/a", f"{scratch_dir}/b", DEFAULT)
    assert restatements.profile_restatements(*(spark.read.parquet(f"{scratch_dir}/{x}") for x in "ab")).collect() == []
