"""Streaming jobs end equal to their batch queries, across restarts and re-sent copies."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from tests.conftest import normalise
from viewsight.plans import search as search_plans
from viewsight.plans import viewing as viewing_plans
from viewsight.sources.readers import RAW_SEARCH_SCHEMA, RAW_VIEW_SCHEMA, flatten_view_logs, read_view_logs_json
from viewsight.streaming import feed
from viewsight.streaming import search as search_streams
from viewsight.streaming import viewing as viewing_streams
from viewsight.streaming.common import current_rows, write_changes


def _ts(day: int, hour: int = 8) -> dt.datetime:
    return dt.datetime(2024, 4, day, hour)


# Small viewing records made up for the tests: a copy delivered in a later file, a late
# record, unmapped and placeholder rows, a NULL duration.
VIEW_FILES = [
    [
        ("d1", ("A", "m1", "CHANNEL", 100), dt.date(2024, 4, 1), _ts(1)),
        ("d2", ("A", "m1", "FIMS", 150), dt.date(2024, 4, 1), _ts(1, 9)),
        ("d3", ("B", "m2", "SPORT", 10), dt.date(2024, 4, 1), _ts(1, 10)),
        ("d4", ("0", "m3", "RELAX", 900), dt.date(2024, 4, 1), _ts(1, 11)),
    ],
    [
        ("d3", ("B", "m2", "SPORT", 10), dt.date(2024, 4, 1), _ts(1, 10)),
        ("d5", ("B", "m2", "CHILD", 0), dt.date(2024, 4, 2), _ts(2)),
        ("d6", ("C", "m4", "kplus", 70), dt.date(2024, 4, 2), _ts(2, 9)),
    ],
    [
        ("d7", ("D", "m5", "RELAX", None), dt.date(2024, 4, 3), _ts(3)),
        ("d8", ("A", "m1", "CHANNEL", 5), dt.date(2024, 4, 1), _ts(4)),
        ("d9", ("E", "m6", "BHD", 500), dt.date(2024, 4, 4), _ts(4, 9)),
    ],
]


def _land(spark, folder, files, schema):
    for i, rows in enumerate(files):
        path = os.path.join(folder, f"day{i:02d}")
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(path)
        for f in os.listdir(path):
            os.utime(os.path.join(path, f), (1_700_000_000 + 10 * i, 1_700_000_000 + 10 * i))


def _batch_views(spark):
    rows = [r for f in VIEW_FILES for r in f]
    return flatten_view_logs(spark.createDataFrame(rows, RAW_VIEW_SCHEMA))


def test_usage_stream_survives_a_restart(spark, scratch_dir):
    landing, table, ck = (os.path.join(scratch_dir, x) for x in ("landing", "table", "ck"))
    _land(spark, landing, VIEW_FILES[:2], RAW_VIEW_SCHEMA)
    viewing_streams.usage_by_type_stream(spark, landing, table, ck, max_files_per_trigger=1).awaitTermination()
    _land(spark, os.path.join(landing, "later"), VIEW_FILES[2:], RAW_VIEW_SCHEMA)
    viewing_streams.usage_by_type_stream(spark, landing, table, ck, max_files_per_trigger=1).awaitTermination()
    # Running again with nothing new changes nothing.
    viewing_streams.usage_by_type_stream(spark, landing, table, ck).awaitTermination()
    got = normalise(viewing_streams.current_usage_by_type(spark, table).collect())
    want = normalise(viewing_plans.usage_by_type(_batch_views(spark)).collect())
    assert got == want
    assert ("B", "Thể_Thao", 10) in got


def test_batches_write_only_changed_rows(spark, scratch_dir):
    landing, table, ck = (os.path.join(scratch_dir, x) for x in ("landing", "table", "ck"))
    _land(spark, landing, VIEW_FILES, RAW_VIEW_SCHEMA)
    viewing_streams.usage_by_type_stream(spark, landing, table, ck, max_files_per_trigger=1).awaitTermination()
    changes = spark.read.parquet(f"{table}/changes").where("batch = 2")
    assert {r.contract for r in changes.collect()} == {"A", "E"}


def test_changes_read_through_snapshots_and_repeated_batches(spark, scratch_dir):
    table = os.path.join(scratch_dir, "table")
    write = write_changes(table, ("k",), snapshot_every=2)
    batches = [[("a", 1), (None, 1)], [("a", 2), ("b", None)], [("b", 3)], [], [(None, 4)]]
    want: dict = {}
    for number, rows in enumerate(batches):
        want |= dict(rows)
        # The second time stands for a batch that runs again after a failure.
        for _ in range(2):
            write(spark.createDataFrame(rows, "k string, n int"), number)
            assert {r.k: r.n for r in current_rows(spark, table, ("k",)).collect()} == want
    # A batch that is not done yet does not show.
    spark.createDataFrame([("a", 9)], "k string, n int").write.parquet(f"{table}/changes/batch=5")
    assert {r.k: r.n for r in current_rows(spark, table, ("k",)).collect()} == want


def test_daily_refresh_folds_each_file_once(spark, scratch_dir):
    landing, table, ck = (os.path.join(scratch_dir, x) for x in ("landing", "table", "ck"))
    _land(spark, landing, VIEW_FILES, RAW_VIEW_SCHEMA)
    viewing_streams.daily_viewing_refresh(spark, landing, table, ck).awaitTermination()
    viewing_streams.daily_viewing_refresh(spark, landing, table, ck).awaitTermination()
    got = normalise(viewing_streams.current_usage_by_type(spark, table).collect())
    assert got == normalise(viewing_plans.usage_by_type(_batch_views(spark)).collect())


def test_active_days_and_profile_streams(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    _land(spark, landing, VIEW_FILES, RAW_VIEW_SCHEMA)
    days_table, prof_table = os.path.join(scratch_dir, "days"), os.path.join(scratch_dir, "prof")
    viewing_streams.active_days_stream(
        spark, landing, days_table, os.path.join(scratch_dir, "ck1"), max_files_per_trigger=1
    ).awaitTermination()
    viewing_streams.viewing_profile_stream(
        spark, landing, prof_table, os.path.join(scratch_dir, "ck2"), max_files_per_trigger=2
    ).awaitTermination()
    views = _batch_views(spark)
    assert normalise(viewing_streams.current_active_days(spark, days_table).collect()) == normalise(
        viewing_plans.active_days(views).collect()
    )
    assert normalise(viewing_streams.current_viewing_profile(spark, prof_table).collect()) == normalise(
        viewing_plans.viewing_profile(views).collect()
    )


def _ev(eid, day, hour, user, kw, cat="enter", arrived=None):
    t = dt.datetime(2024, 6 if day <= 30 else 7, day if day <= 30 else day - 30, hour)
    return (eid, t, user, kw, cat, "web", "wifi", [], arrived or t.date())


# Search events made up for the tests: a late event arriving in a later file, a re-sent
# event, a 'quit', a NULL keyword and an event outside both periods.
SEARCH_FILES = [
    [
        _ev("e1", 1, 8, "u1", "alpha"),
        _ev("e2", 1, 8, "u1", "alpha"),
        _ev("e3", 1, 9, "u2", "beta"),
        _ev("e4", 2, 9, "u2", "beta", cat="quit"),
        _ev("e5", 2, 10, "u3", None),
    ],
    [
        _ev("e2", 1, 8, "u1", "alpha"),
        _ev("e6", 31, 10, "u1", "beta"),
        _ev("e7", 1, 8, "u4", "alpha", arrived=dt.date(2024, 6, 3)),
    ],
    [("e8", dt.datetime(2024, 8, 2, 1), "u5", "gamma", "enter", "web", "wifi", [], dt.date(2024, 8, 2))],
]


def test_search_streams_match_batch(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    _land(spark, landing, SEARCH_FILES, RAW_SEARCH_SCHEMA)
    rows = [r for f in SEARCH_FILES for r in f]
    from viewsight.sources.readers import read_search_logs

    batch_path = os.path.join(scratch_dir, "batch")
    spark.createDataFrame(rows, RAW_SEARCH_SCHEMA).write.parquet(batch_path)
    searches = read_search_logs(spark, batch_path)

    clean_t, trend_t, hourly_t = (os.path.join(scratch_dir, x) for x in ("clean", "trend", "hourly"))
    search_streams.clean_search_stream(
        spark, landing, clean_t, os.path.join(scratch_dir, "c1"), max_files_per_trigger=1
    ).awaitTermination()
    search_streams.trending_stream(
        spark, landing, trend_t, os.path.join(scratch_dir, "c2"), max_files_per_trigger=1
    ).awaitTermination()
    search_streams.hourly_keyword_counts_stream(
        spark, landing, hourly_t, os.path.join(scratch_dir, "c3"), max_files_per_trigger=1
    ).awaitTermination()

    assert normalise(spark.read.parquet(clean_t).collect()) == normalise(
        search_plans.clean_search(searches).collect()
    )
    assert normalise(search_streams.current_trending(spark, trend_t).collect()) == normalise(
        search_plans.trending(search_plans.search_periods(searches)).collect()
    )
    hourly = normalise(search_streams.current_hourly_keyword_counts(spark, hourly_t).collect())
    assert hourly == normalise(
        [
            (dt.datetime(2024, 6, 1, 8), "alpha", 3),
            (dt.datetime(2024, 6, 1, 9), "beta", 1),
            (dt.datetime(2024, 7, 1, 10), "beta", 1),
            (dt.datetime(2024, 8, 2, 1), "gamma", 1),
        ]
    )


def test_daily_json_files_fold_like_the_batch_reader(spark, scratch_dir):
    # Made-up records; d1 is delivered again in the next day's file.
    landing, table, ck = (os.path.join(scratch_dir, n) for n in ("json", "json_usage", "json_ck"))
    os.makedirs(landing)
    record = lambda i, c, app, n: json.dumps({"_id": i, "_source": {"Contract": c, "AppName": app, "TotalDuration": n}})
    for day, lines in (
        ("20240401", [record("d1", "A", "CHANNEL", 100), record("d2", "A", "FIMS", 150)]),
        ("20240402", [record("d1", "A", "CHANNEL", 100), record("d3", "B", "SPORT", 10), "{not json"]),
    ):
        with open(os.path.join(landing, f"{day}.json"), "w") as f:
            f.write("\n".join(lines) + "\n")
        viewing_streams.daily_viewing_refresh(spark, landing, table, ck, file_format="json").awaitTermination()
    got = normalise(viewing_streams.current_usage_by_type(spark, table).collect())
    assert got == normalise(viewing_plans.usage_by_type(read_view_logs_json(spark, landing)).collect())
    assert sum(r.total_duration for r in viewing_streams.current_usage_by_type(spark, table).collect()) == 260


def _json_line(i, contract, app, n):
    return json.dumps({"_id": i, "_source": {"Contract": contract, "AppName": app, "TotalDuration": n}})


# Made-up daily files: a document delivered again, broken lines, one without an id.
JSON_FILES = {
    "20240401": [_json_line("d1", "A", "CHANNEL", 100), _json_line("d2", None, "FIMS", 7), "{cut off", _json_line("d1", "A", "CHANNEL", 100)],
    "20240402": [_json_line("d1", "A", "CHANNEL", 100), _json_line("d3", "B", "SPORT", 10), "", _json_line(None, "B", "SPORT", 5)],
    "20240403": [_json_line("d3", "B", "SPORT", 10), _json_line("d4", "A", "CHANNEL", 1), '{"_id": "d5", "_source": 3}'],
}


@pytest.mark.parametrize("per_run, per_batch", [(1, None), (3, None), (3, 1)])
def test_daily_json_feed_lands_each_document_once(spark, scratch_dir, per_run, per_batch):
    landing, folder, checkpoint = (os.path.join(scratch_dir, n) for n in ("landing", "tables", "checkpoint"))
    os.makedirs(landing)
    days = sorted(JSON_FILES)
    for begin in range(0, 3, per_run):
        for i, day in enumerate(days[begin : begin + per_run]):
            path = os.path.join(landing, f"{day}.json")
            with open(path, "w") as file:
                file.write("\n".join(JSON_FILES[day]))
            os.utime(path, (1_700_000_000 + 10 * (begin + i),) * 2)
        for _ in range(2):  # a run without new files changes nothing
            pattern = r"/(\d{8})\.json"
            feed.land_daily_json(spark, landing, folder, checkpoint, day_pattern=pattern, max_files_per_trigger=per_batch).awaitTermination()
    records = {(r.doc_id, r.contract, r.total_duration, r.log_date.day) for r in feed.landed_records(spark, folder).collect()}
    assert records == {("d1", "A", 100, 1), ("d2", None, 7, 1), ("d3", "B", 10, 2), ("d4", "A", 1, 3)}
    assert feed.landed_records(spark, folder).count() == 4
    assert sorted(r.log_date.day for r in feed.broken_lines(spark, folder).collect()) == [1, 2, 3]
    usage = viewing_plans.usage_by_type(feed.landed_records(spark, folder))
    assert normalise(feed.landed_usage(spark, folder).collect()) == normalise(usage.collect())
