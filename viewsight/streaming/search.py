"""Search results kept current while search events land.

Re-sent events repeat the whole row, the day of their file included, so copies are dropped
with a watermark on that day; ids are forgotten once it passes, which keeps the state
bounded. Files land in the order of their days, so an event counts however long after its
event time it arrives, and a device whose clock runs ahead drops nobody else's events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from viewsight.config import DEFAULT, AnalysisConfig
from viewsight.functions import columns as C
from viewsight.plans import search as search_plans
from viewsight.streaming.common import current_rows, drop_copies_in_stream, run_updates, search_log_stream

COPY_HORIZON = "7 days"


def _kept(stream: DataFrame) -> DataFrame:
    """Submitted searches with a user and a keyword, copies dropped across batches."""
    clean = stream.where(
        (F.col("action") == "enter") & F.col("user_id").isNotNull() & F.col("keyword").isNotNull()
    ).select("event_id", "user_id", "keyword", "event_time", "log_date")
    return drop_copies_in_stream(clean, "event_id", "log_date", COPY_HORIZON).drop("log_date")


def clean_search_stream(
    spark: SparkSession,
    landing: str,
    table_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Append each kept search event once to a clean Parquet table.

    The file sink records committed batches in its own log, so a restart neither loses nor
    repeats events.
    """
    kept = _kept(search_log_stream(spark, landing, max_files_per_trigger)).drop("_wm")
    writer = (
        kept.writeStream.outputMode("append")
        .format("parquet")
        .option("path", table_path)
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def hourly_keyword_counts_stream(
    spark: SparkSession,
    landing: str,
    table_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Searches per keyword in hourly event-time windows, any event date."""
    kept = _kept(search_log_stream(spark, landing, max_files_per_trigger))
    hourly = (
        kept.groupBy(F.window("event_time", "1 hour").alias("w"), "keyword")
        .agg(F.count("*").alias("n_searches"))
    )

    hourly = hourly.select(F.col("w.start").alias("window_start"), "keyword", "n_searches")
    return run_updates(hourly, ("window_start", "keyword"), table_path, checkpoint, available_now)


def current_hourly_keyword_counts(spark: SparkSession, table_path: str) -> DataFrame:
    """Searches per hour and keyword over all that has landed."""
    return current_rows(spark, table_path, ("window_start", "keyword"))


def trending_stream(
    spark: SparkSession,
    landing: str,
    table_path: str,
    checkpoint: str,
    config: AnalysisConfig = DEFAULT,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep each period's keyword counts current; late events count for their event month."""
    kept = _kept(search_log_stream(spark, landing, max_files_per_trigger))
    counts = (
        kept.withColumn("period", C.period_of(F.to_date("event_time"), config.periods))
        .where(F.col("period").isNotNull())
        .groupBy("period", "keyword")
        .agg(F.count("*").alias("n_searches"))
    )

    return run_updates(counts, ("period", "keyword"), table_path, checkpoint, available_now)


def current_trending(spark: SparkSession, table_path: str, config: AnalysisConfig = DEFAULT) -> DataFrame:
    """Each period's top keywords over all that has landed."""
    counts = current_rows(spark, table_path, ("period", "keyword"))
    return search_plans.ranked_top(counts, "n_searches", config.top_k)
