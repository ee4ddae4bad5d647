"""Results do not depend on the session's time zone. Events and links are made up."""

import datetime as dt

import pytest

from viewsight.plans.customer import identity_links
from viewsight.plans.quality import quarantine_search_rows
from viewsight.plans.search import search_periods
from viewsight.sources.readers import read_keyword_dictionary

ZONES = ["UTC", "Asia/Ho_Chi_Minh", "Europe/Berlin", "America/Los_Angeles"]


@pytest.fixture(params=ZONES)
def zone(spark, request):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", before)


def test_month_edges(spark, zone):
    times = ["2024-05-31 23:59:59", "2024-06-01 00:30:00", "2024-07-31 23:30:00", "2024-08-01 00:00:00"]
    rows = spark.createDataFrame([(str(i), t, "u", "k", "enter") for i, t in enumerate(times)], "event_id string, t string, user_id string, keyword string, action string")
    events = rows.withColumn("event_time", rows.t.cast("timestamp_ntz"))
    assert {r.event_id: r.period for r in search_periods(events).collect()} == {"1": "p1", "2": "p2"}
    assert {r.event_id for r in quarantine_search_rows(events).collect()} == {"0", "3"}


def test_latest_link_around_a_clock_change(spark, zone):
    links = [("u", "A", dt.datetime(2024, 3, 31, 2, 30), "app"), ("u", "B", dt.datetime(2024, 3, 31, 3, 20), "app")]
    table = spark.createDataFrame(links, "user_id string, contract string, linked_at timestamp_ntz, link_source string")
    assert [r.contract for r in identity_links(table).collect()] == ["B"]


def test_dictionary_columns_are_found_by_name(spark, scratch_dir):
    path = f"{scratch_dir}/genres.csv"
    with open(path, "w", encoding="utf-8") as file:
        file.write("Category,note,keyword\nDrama,x,the bridge\n")
    assert [tuple(r) for r in read_keyword_dictionary(spark, path).collect()] == [("the bridge", "Drama")]
