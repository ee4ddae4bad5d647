"""Stored jobs: what they store equals the query they stand for, and reruns behave."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_matches_sql, normalise
from viewsight.config import AnalysisConfig, Period
from viewsight.plans import customer_sql, jobs, quality_sql, search_sql, viewing_sql
from viewsight.plans.jobs import Inputs
from viewsight.sources.readers import read_keyword_dictionary, read_view_logs_json
from viewsight.sources.warehouse import FolderWarehouse, read_table, replace_table, warehouse_table_name


def test_viewing_profile_job_stores_the_profile_and_reruns_the_same(spark, sf001):
    first = jobs.viewing_profile_job_at(spark, sf001)
    assert_matches_sql(first, sf001, viewing_sql.VIEWING_PROFILE)
    again = jobs.viewing_profile_job_at(spark, sf001)
    assert_matches_sql(again, sf001, viewing_sql.VIEWING_PROFILE)


def test_month_partition_rewrite_leaves_other_months(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "by_month")
    rows = spark.createDataFrame([("A", 1), ("B", 2)], "contract string, n int")
    jobs.write_month_partition(rows, folder, "2024-03")
    jobs.write_month_partition(rows.where("contract = 'A'"), folder, "2024-04")
    jobs.write_month_partition(rows.where("contract = 'B'"), folder, "2024-04")
    back = spark.read.parquet(folder)
    got = sorted((r.contract, r.month) for r in back.collect())
    assert got == [("A", "2024-03"), ("B", "2024-03"), ("B", "2024-04")]
    jobs.write_month_partition(rows.where("false"), folder, "2024-03")
    assert [r.month for r in spark.read.parquet(folder).collect()] == ["2024-04"]


def test_repeated_key_leaves_the_old_table(spark, scratch_dir):
    warehouse = FolderWarehouse(os.path.join(scratch_dir, "keyed"))
    rows = spark.createDataFrame([("A", 1), ("B", 2)], "contract string, n int")
    replace_table(rows, warehouse, "t", key=("contract",))
    with pytest.raises(ValueError, match="several rows"):
        replace_table(rows.unionByName(rows), warehouse, "t", key=("contract",))
    assert read_table(spark, warehouse, "t").count() == 2


def test_write_profiles_folder_adds_the_month(spark, sf001):
    stored = jobs.write_profiles_folder_at(spark, sf001)
    assert stored.columns[-1] == "month"
    assert {r.month for r in stored.select("month").distinct().collect()} == {"2024-04"}
    assert_matches_sql(stored.drop("month"), sf001, viewing_sql.VIEWING_PROFILE)


def test_search_and_trending_jobs(spark, sf001):
    assert_matches_sql(jobs.search_profile_job_at(spark, sf001), sf001, search_sql.SEARCH_PROFILE)
    assert_matches_sql(jobs.trending_job_at(spark, sf001), sf001, search_sql.TRENDING)


def test_customer_360_batch_replaces_on_rerun(spark, sf001):
    jobs.customer_360_batch_at(spark, sf001)
    stored = jobs.customer_360_batch_at(spark, sf001)
    assert_matches_sql(stored, sf001, customer_sql.CUSTOMER_360)


def test_warehouse_append_doubles_and_upsert_does_not(spark, sf001, scratch_dir):
    assert_matches_sql(jobs.warehouse_append_at(spark, sf001), sf001, customer_sql.CUSTOMER_360)
    warehouse = FolderWarehouse(os.path.join(scratch_dir, "wh"))
    inputs = Inputs.in_folder(sf001)
    once = jobs.load_customer_360(spark, inputs, warehouse, "T1", mode="append").count()
    twice = jobs.load_customer_360(spark, inputs, warehouse, "t1 ", mode="append").count()
    assert twice == 2 * once
    jobs.load_customer_360(spark, inputs, warehouse, "t2", mode="replace")
    jobs.load_customer_360(spark, inputs, warehouse, "t2", mode="replace")
    assert_matches_sql(read_table(spark, warehouse, "t2"), sf001, customer_sql.CUSTOMER_360)
    assert_matches_sql(jobs.warehouse_upsert_profiles_at(spark, sf001), sf001, customer_sql.CUSTOMER_360)


def test_table_names_are_lower_cased_trimmed_and_plain():
    assert warehouse_table_name("  Customer_360 ") == "customer_360"
    for bad in ["a b", "x;drop", ""]:
        try:
            warehouse_table_name(bad)
        except ValueError:
            continue
        raise AssertionError(bad)


def test_feed_health_jobs(spark, sf001):
    assert_matches_sql(jobs.dedupe_view_logs_job_at(spark, sf001), sf001, quality_sql.DEDUPE_VIEW_LOGS)
    assert_matches_sql(jobs.quarantine_view_rows_job_at(spark, sf001), sf001, quality_sql.QUARANTINE_VIEW_ROWS)
    assert_matches_sql(
        jobs.quarantine_search_rows_job_at(spark, sf001), sf001, quality_sql.QUARANTINE_SEARCH_ROWS
    )


def test_daily_json_files_take_the_day_from_the_file_name(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "log_content")
    os.makedirs(folder)
    day1 = [
        {"_id": "d1", "_source": {"Contract": "A", "AppName": "CHANNEL", "TotalDuration": 100, "Extra": 1}},
        {"_id": "d2", "_source": {"Contract": "A", "AppName": "FIMS", "TotalDuration": 150}},
    ]
    day2 = [{"_id": "d3", "_source": {"Contract": "B", "AppName": "SPORT", "TotalDuration": 10}}]
    with open(os.path.join(folder, "20240401.json"), "w") as f:
        f.write("\n".join(json.dumps(r) for r in day1) + "\n")
    with open(os.path.join(folder, "20240402.json"), "w") as f:
        f.write("\n".join(json.dumps(r) for r in day2) + "\n{not json\n")
    views = read_view_logs_json(spark, folder)
    got = normalise(views.select("doc_id", "contract", "app_name", "total_duration", "log_date").collect())
    assert got == normalise(
        [
            ("d1", "A", "CHANNEL", 100, dt.date(2024, 4, 1)),
            ("d2", "A", "FIMS", 150, dt.date(2024, 4, 1)),
            ("d3", "B", "SPORT", 10, dt.date(2024, 4, 2)),
            (None, None, None, None, dt.date(2024, 4, 2)),
        ]
    )
    inputs = Inputs(folder, "", "", "", view_logs_format="json")
    config = AnalysisConfig(viewing_month=Period("2024-04", dt.date(2024, 4, 1), dt.date(2024, 4, 30)))
    stored = jobs.run_viewing_profile_job(spark, inputs, os.path.join(scratch_dir, "vp"), config)
    rows = {r.contract: (r.active_days, r.most_watched) for r in stored.collect()}
    assert rows == {"A": (1, "Phim_Truyện"), "B": (1, "Thể_Thao")}


def test_csv_dictionary_keeps_text_and_nulls(spark, scratch_dir):
    path = os.path.join(scratch_dir, "map_table.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("keyword,Category\nbiển trăng,Romance\nBiển Trăng ,Drama\nalpha,\n")
    got = read_keyword_dictionary(spark, path).orderBy(F.col("keyword")).collect()
    assert [tuple(r) for r in got] == [("Biển Trăng ", "Drama"), ("alpha", None), ("biển trăng", "Romance")]
