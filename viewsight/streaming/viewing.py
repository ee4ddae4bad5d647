"""Viewing results kept current while viewing records land.

Every job reads a landing folder as a stream, keeps its aggregate in Spark's state store and
writes the rows that a micro-batch changed (see ``streaming.common``); the function beside it
reads the result. The state has one row per contract and type, or per contract and day, so it
grows with the customer base, not with the number of records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from viewsight.config import DEFAULT, AnalysisConfig
from viewsight.functions import columns as C
from viewsight.plans import viewing as viewing_plans
from viewsight.streaming.common import current_rows, drop_copies_in_stream, run_updates, view_log_stream

# How long (in arrival time) document ids are remembered to drop re-delivered copies, and
# how late a record may arrive after the start of its day and still count.
COPY_HORIZON = "7 days"


def usage_by_type_stream(
    spark: SparkSession,
    landing: str,
    table_path: str,
    checkpoint: str,
    config: AnalysisConfig = DEFAULT,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    file_format: str = "parquet",
) -> StreamingQuery:
    """Keep total watch time per (contract, type) current as records land."""
    views = view_log_stream(spark, landing, max_files_per_trigger, file_format)
    valid = views.where(C.is_valid_viewing("contract", "app_name", "total_duration", config)).select(
        "doc_id",
        "contract",
        C.content_type("app_name", config).alias("type"),
        "total_duration",
        "ingested_at",
    )
    usage = (
        drop_copies_in_stream(valid, "doc_id", "ingested_at", COPY_HORIZON)
        .groupBy("contract", "type")
        .agg(F.sum("total_duration").alias("total_duration"))
    )
    return run_updates(usage, ("contract", "type"), table_path, checkpoint, available_now)


def current_usage_by_type(spark: SparkSession, table_path: str) -> DataFrame:
    """Total watch time per (contract, type) over all that has landed."""
    return current_rows(spark, table_path, ("contract", "type"))


def active_days_stream(
    spark: SparkSession,
    landing: str,
    table_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the active days of each real contract current as records land, one row per day."""
    views = view_log_stream(spark, landing, max_files_per_trigger)
    days = (
        views.where(C.is_real_contract("contract"))
        .groupBy("contract", "log_date")
        .agg(F.count("*").alias("n"))
    )

    return run_updates(days, ("contract", "log_date"), table_path, checkpoint, available_now)


def current_active_days(spark: SparkSession, table_path: str) -> DataFrame:
    """Each real contract's number of active days over all that has landed."""
    days = current_rows(spark, table_path, ("contract", "log_date"))
    return days.groupBy("contract").agg(F.count("*").cast("int").alias("active_days"))


def viewing_profile_stream(
    spark: SparkSession,
    landing: str,
    table_path: str,
    checkpoint: str,
    config: AnalysisConfig = DEFAULT,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the activity per (contract, day) current as records land, for the viewing profile."""
    views = view_log_stream(spark, landing, max_files_per_trigger)
    rows = viewing_plans.activity_rows(views, config, keep=("ingested_at",))
    daily = viewing_plans.daily_activity(
        drop_copies_in_stream(rows, "doc_id", "ingested_at", COPY_HORIZON), config
    )

    return run_updates(daily, ("contract", "log_date"), table_path, checkpoint, available_now)


def current_viewing_profile(spark: SparkSession, table_path: str, config: AnalysisConfig = DEFAULT) -> DataFrame:
    """The viewing profile over all that has landed.

    Quartiles are global and may move every contract's band, so they are worked out on reading.
    """
    daily = current_rows(spark, table_path, ("contract", "log_date"))
    return viewing_plans.profile_from_activity(viewing_plans.fold_daily_activity(daily, config), config)


def daily_viewing_refresh(
    spark: SparkSession,
    landing: str,
    table_path: str,
    checkpoint: str,
    config: AnalysisConfig = DEFAULT,
    max_files_per_trigger: int | None = None,
    file_format: str = "parquet",
) -> StreamingQuery:
    """Fold every daily file landed since the last run into the usage table, then stop.

    Run it after each day's files land (or after a pause, to catch up): files already
    folded are skipped, and a stop at any point resumes from the last committed batch
    without counting a record twice. All pending files are folded in one micro-batch, so
    a changed total is written once per run however many files a day brings;
    ``max_files_per_trigger`` caps the size of each batch for a long catch-up.
    ``file_format="json"`` reads daily JSON files.
    """
    return usage_by_type_stream(
        spark,
        landing,
        table_path,
        checkpoint,
        config,
        max_files_per_trigger=max_files_per_trigger,
        available_now=True,
        file_format=file_format,
    )
