"""Visits, rewritten searches and household interests against reference SQL and plain Python."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_matches_sql, duck_rows
from viewsight.functions.text import normalize_one
from viewsight.operators.timeline import last_known
from viewsight.plans import journeys as J
from viewsight.plans import journeys_sql as S

CASES = [
    (J.household_interests_at, S.HOUSEHOLD_INTERESTS),
    (J.search_sessions_at, S.SEARCH_SESSIONS),
    (J.peak_search_rate_at, S.PEAK_SEARCH_RATE),
]


@pytest.mark.parametrize("folder", ["sf001", "sf01", "odd"])
@pytest.mark.parametrize("query, sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_equals_reference_sql(spark, request, folder, query, sql):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(query(spark, data_dir), data_dir, sql)


@pytest.mark.parametrize("before", [False, True])
def test_last_known_value_across_hours(spark, before):
    random.seed(4)
    start = dt.datetime(2024, 3, 31, 0, 0)  # the night in which many zones change their clocks
    rows = [
        (random.choice("ab"), start + dt.timedelta(minutes=random.randrange(600)), i, random.choice([None, None, i]))
        for i in range(300)
    ]
    table = spark.createDataFrame(rows, "k string, t timestamp_ntz, i int, v int").repartition(4)
    want, last = {}, {}
    for k, _, i, v in sorted(rows, key=lambda r: r[1:3]):
        want[i] = last.get(k) if before or v is None else v
        last[k] = v if v is not None else last.get(k)
    got = last_known(table, "k", "t", F.col("v"), "found", ["i"], before=before)
    assert got.columns == ["k", "t", "i", "v", "found"]
    assert {r.i: r.found for r in got.collect()} == want


def test_a_search_counts_for_the_household_of_its_moment(spark):
    at = lambda day, hour=12, minute=0: dt.datetime(2024, 6, day, hour, minute)
    links = [
        ("u", "C1", at(2)), ("u", "C2", at(5)), ("u", "C2", at(5)), ("u", "B2", at(5)), ("u", None, at(7)),
        ("v", "C1", dt.datetime(2023, 1, 1)), (None, "C1", at(1)),
    ]
    searches = [
        ("e1", at(1), "u"),  # before the first link
        ("e2", at(2), "u"),  # the very moment of the link
        ("e3", at(5, 11, 59), "u"), ("e4", at(5), "u"), ("e5", at(9), "u"),
        ("e6", at(3), "v"), ("e7", at(3), "w"),
    ]
    events = [(e, t, u, "tom", "enter") for e, t, u in searches] * 2
    got = J.household_interests(
        spark.createDataFrame(events, "event_id string, event_time timestamp_ntz, user_id string, keyword string, action string"),
        spark.createDataFrame([("tom", "Kids"), ("tom", "Zoo"), ("tom", None)], "keyword string, category string"),
        spark.createDataFrame(links, "user_id string, contract string, linked_at timestamp_ntz"),
    )
    assert sorted(map(tuple, got.collect())) == [("B2", "p1", "Kids", 2, 1), ("C1", "p1", "Kids", 3, 2)]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_reformulations_match_plain_python(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    events = duck_rows(
        data_dir,
        "SELECT DISTINCT eventID, user_id, keyword, datetime FROM search_logs "
        "WHERE category = 'enter' AND user_id IS NOT NULL AND keyword IS NOT NULL",
    )[1]
    per_user = defaultdict(list)
    totals: Counter = Counter()
    for event, user, keyword, time in events:
        if keyword := normalize_one(keyword):
            per_user[user].append((time, event, keyword))
            totals[keyword] += 1
    changes = defaultdict(list)
    for user, steps in per_user.items():
        steps.sort()
        for (t1, _, a), (t2, _, b) in zip(steps, steps[1:]):
            if a != b and t2 - t1 <= dt.timedelta(minutes=30):
                changes[a, b].append(user)
    want = {(a, b, len(users), len(set(users)), totals[a]) for (a, b), users in changes.items()}
    rows = J.search_reformulations_at(spark, data_dir).collect()
    assert len(rows) == len(want) and {tuple(r) for r in rows} == want


def test_a_span_ends_before_the_same_moment_of_the_next_hour(spark):
    at = lambda hour, minute, second=0, micro=0: dt.datetime(2024, 3, 31, hour, minute, second, micro)
    times = {
        "edge": [at(1, 30), at(2, 30)],
        "just inside": [at(1, 30), at(2, 29, 59, 999_999)],
        "midnight": [dt.datetime(2024, 3, 30, 23, 50), at(0, 5), at(0, 5), at(0, 55)],
        "later tie": [at(4, 0), at(4, 1), at(9, 0), at(9, 1)],
    }
    rows = [(f"{u}{i}", u, "k", "enter", t) for u, ts in times.items() for i, t in enumerate(ts)]
    table = spark.createDataFrame(rows * 2, "event_id string, user_id string, keyword string, action string, event_time timestamp_ntz")
    got = {r.user_id: (r.n_searches, r.n_peak, r.peak_start) for r in J.peak_search_rate(table).collect()}
    assert got == {
        "edge": (2, 1, at(1, 30)),
        "just inside": (2, 2, at(1, 30)),
        "midnight": (4, 3, dt.datetime(2024, 3, 30, 23, 50)),
        "later tie": (4, 2, at(4, 0)),
    }


def test_visits_with_events_at_one_moment(spark):
    at = lambda hour, minute: dt.datetime(2024, 6, 1, hour, minute)
    events = [  # made-up events
        ("e9", at(9, 50), "u", "tom", "enter"), ("e5", at(10, 20), "u", "tom", "enter"), ("e4", at(10, 20), "u", None, "quit"),
        ("e3", at(10, 51), "u", "cat", None), ("e2", at(10, 51), "u", "cat", "enter"), ("e1", at(10, 51), "u", None, None),
        ("e8", at(9, 0), None, "tom", "enter"),
    ]
    table = spark.createDataFrame(events * 2, "event_id string, event_time timestamp_ntz, user_id string, keyword string, action string")
    assert sorted(map(tuple, J.search_sessions(table).collect())) == [
        ("u", at(9, 50), at(10, 20), 3, 2, 1, 1),
        ("u", at(10, 51), at(10, 51), 3, 1, 1, 0),
    ]
