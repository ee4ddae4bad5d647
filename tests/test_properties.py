"""Property tests: the profiles equal a plain-Python computation of their rules on random
small tables, whatever the rows' order and partitioning.

The generated tables are made up for the test. They mix valid rows with every kind of
odd row the feeds carry: NULL and placeholder contracts, unknown or mis-cased app names,
NULL, zero and negative durations, exact copies of documents and events.
"""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T

from viewsight.config import DEFAULT, OTHER_GENRE
from viewsight.plans import search, viewing

FLAT_VIEWS = T.StructType(
    [
        T.StructField("doc_id", T.StringType()),
        T.StructField("contract", T.StringType()),
        T.StructField("mac", T.StringType()),
        T.StructField("app_name", T.StringType()),
        T.StructField("total_duration", T.LongType()),
        T.StructField("log_date", T.DateType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
    ]
)

FLAT_SEARCHES = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("event_time", T.TimestampNTZType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("keyword", T.StringType()),
        T.StructField("action", T.StringType()),
        T.StructField("platform", T.StringType()),
        T.StructField("network_type", T.StringType()),
        T.StructField("user_plans", T.ArrayType(T.StringType())),
        T.StructField("log_date", T.DateType()),
    ]
)

DICTIONARY = T.StructType([T.StructField("keyword", T.StringType()), T.StructField("category", T.StringType())])

SETTINGS = settings(
    max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture]
)

# ---------------------------------------------------------------------------- viewing

APP_TYPE = {a: t.label for t in DEFAULT.content_types for a in t.apps}
TAG = {t.label: t.tag for t in DEFAULT.content_types}
COLUMN = {t.label: t.column for t in DEFAULT.content_types}

view_record = st.tuples(
    st.sampled_from(["A", "B", "C", "D", "0", None, "a", "A "]),
    st.sampled_from([*APP_TYPE, "kplus", "channel", "", " SPORT", "X", None]),
    st.sampled_from([None, -60, 0, 1, 300, 1800, 7200, 10**9]),
    st.integers(min_value=1, max_value=20),
)


def brute_force_profile(records):
    docs = {}
    for doc_id, contract, app, duration, day in records:
        docs[doc_id] = (contract, app, duration, day)
    days = defaultdict(set)
    sums = defaultdict(dict)
    for contract, app, duration, day in docs.values():
        if contract is None or contract == "0":
            continue
        days[contract].add(day)
        if app in APP_TYPE and duration is not None and duration >= 0:
            t = APP_TYPE[app]
            sums[contract][t] = sums[contract].get(t, 0) + duration
    totals = sorted(sum(s.values()) for s in sums.values())
    n = len(totals)
    q1 = totals[math.ceil(0.25 * n) - 1] if n else None
    q3 = totals[math.ceil(0.75 * n) - 1] if n else None
    rows = set()
    for contract, active in days.items():
        s = sums.get(contract)
        a = len(active)
        if not s:
            rows.add((contract, None, None, None, None, None, None, None, a, None, None))
            continue
        total = sum(s.values())
        band = "lower" if total < q1 else "upper" if total > q3 else "middle"
        if band == "lower":
            tier = "low" if a <= 15 else "medium"
        else:
            tier = "medium" if a <= 10 else "high"
        top = max(s.values())
        favourite = min(t for t, v in s.items() if v == top)
        taste = ", ".join(TAG[t] for t in sorted(s))
        durations = tuple(s.get(t.label) for t in DEFAULT.content_types)
        rows.add((contract, *durations, favourite, band, a, tier, taste))
    return rows


@SETTINGS
@given(
    records=st.lists(view_record, min_size=0, max_size=40),
    copies=st.lists(st.integers(min_value=0, max_value=39), max_size=8),
    partitions=st.integers(min_value=1, max_value=5),
)
def test_viewing_profile_equals_its_rules(spark, records, copies, partitions):
    rows = [(f"d{i}", *r) for i, r in enumerate(records)]
    rows += [rows[i] for i in copies if i < len(rows)]
    day0 = dt.date(2024, 4, 1)
    data = [
        (d, c, "AABBCCDDEEFF", a, u, day0 + dt.timedelta(days=k - 1), dt.datetime(2024, 4, 1) + dt.timedelta(days=k))
        for d, c, a, u, k in rows
    ]
    views = spark.createDataFrame(data, FLAT_VIEWS).repartition(partitions)
    got = {tuple(r) for r in viewing.viewing_profile(views).collect()}
    want = brute_force_profile([(d, c, a, u, k) for d, c, a, u, k in rows])
    assert got == want


# ---------------------------------------------------------------------------- search

search_record = st.tuples(
    st.sampled_from(["1", "2", "3", None]),
    st.sampled_from(["mai", "Mai", "mai ", "lật mặt", "lat mat", "", None, "zz"]),
    st.sampled_from(["enter", "Enter", "quit", None]),
    st.sampled_from([dt.date(2024, 5, 31), dt.date(2024, 6, 1), dt.date(2024, 6, 30), dt.date(2024, 7, 1), dt.date(2024, 7, 31), dt.date(2024, 8, 1)]),
)

dictionary_line = st.tuples(
    st.sampled_from(["mai", "lật mặt", "Mai", "zz", "nobody"]),
    st.sampled_from(["Drama", "Action", "Romance", None]),
)


def brute_force_search_profile(events, lines):
    kept = {}
    for event_id, user, keyword, action, day in events:
        if action == "enter" and user is not None and keyword is not None:
            period = "p1" if day.month == 6 else "p2" if day.month == 7 else None
            if period:
                kept[event_id] = (user, keyword, period)
    counts = defaultdict(int)
    for user, keyword, period in kept.values():
        counts[(user, period, keyword)] += 1
    genre = {}
    for keyword, category in lines:
        if category is not None:
            genre[keyword] = min(category, genre.get(keyword, category))
    fav = {}
    for (user, period, keyword), n in counts.items():
        best = fav.get((user, period))
        if best is None or (-n, keyword) < best:
            fav[(user, period)] = (-n, keyword)
    rows = set()
    for user in {u for u, _ in fav}:
        k1 = fav.get((user, "p1"), (None, None))[1]
        k2 = fav.get((user, "p2"), (None, None))[1]
        c1 = None if k1 is None else genre.get(k1, OTHER_GENRE)
        c2 = None if k2 is None else genre.get(k2, OTHER_GENRE)
        e1, e2 = c1 or OTHER_GENRE, c2 or OTHER_GENRE
        change = ("Changed", f"{e1}>{e2}") if e1 != e2 else ("Unchanged", "Unchanged")
        rows.add((user, k1, k2, c1, c2, *change))
    return rows


@SETTINGS
@given(
    events=st.lists(search_record, min_size=0, max_size=40),
    copies=st.lists(st.integers(min_value=0, max_value=39), max_size=8),
    lines=st.lists(dictionary_line, max_size=8),
    partitions=st.integers(min_value=1, max_value=5),
)
def test_search_profile_equals_its_rules(spark, events, copies, lines, partitions):
    rows = [(f"e{i}", *r) for i, r in enumerate(events)]
    rows += [rows[i] for i in copies if i < len(rows)]
    data = [
        (e, dt.datetime.combine(day, dt.time(12)), u, k, a, "web", "wifi", [], day)
        for e, u, k, a, day in rows
    ]
    searches = spark.createDataFrame(data, FLAT_SEARCHES).repartition(partitions)
    dictionary = spark.createDataFrame(lines, DICTIONARY)
    kept = search.search_periods(searches)
    got = {tuple(r) for r in search.search_profile(kept, dictionary).collect()}
    assert got == brute_force_search_profile(rows, lines)
