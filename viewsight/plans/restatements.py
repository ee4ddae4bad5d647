"""Viewing profiles that changed after the month's close, because records arrived late.

The profile is stored as the close saw it and as it finally is, so later questions about either
version need no viewing records.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewsight.config import DEFAULT, AnalysisConfig
from viewsight.functions import columns as C
from viewsight.operators.dedupe import drop_copies
from viewsight.plans.jobs import month_views
from viewsight.plans.viewing import activity_rows, band_totals, daily_activity, fold_daily_activity
from viewsight.session import checkpoint_root, output_root
from viewsight.sources.readers import view_logs_at

FACTS = ("duration", "days", "band", "tier")


def _facts(daily: DataFrame, config: AnalysisConfig) -> DataFrame:
    """Total duration, active days, band and tier of each contract."""
    base = band_totals(fold_daily_activity(daily, config))
    band = F.when(F.col("total_duration").isNotNull(), F.col("usage_band"))
    return base.select(
        "contract",
        F.col("total_duration").alias("duration"),
        F.col("active_days").alias("days"),
        band.alias("band"),
        C.engagement_tier(band, "active_days", config.tiers).alias("tier"),
    )


def store_both_versions(views: DataFrame, closed: str, final: str, config: AnalysisConfig = DEFAULT) -> None:
    """Store each contract's facts of the month: from records that arrived before its close, and from all.

    The records are read once, into sums per contract, day and whether they came in time.
    """
    checkpoint_root(views.sparkSession)
    close = F.lit(f"{config.viewing_month.end + dt.timedelta(days=1)} 00:00:00").cast("timestamp_ntz")
    rows = activity_rows(month_views(views, config.viewing_month), config, keep=("ingested_at",))
    rows = rows.withColumn("in_time", F.coalesce(F.col("ingested_at") < close, F.lit(False))).drop("ingested_at")
    rows = drop_copies(rows, "doc_id")
    sums = [*config.matrix_columns, "total_duration"]
    parts = daily_activity(rows, config, by=("in_time",)).checkpoint()
    everything = parts.groupBy("contract", "log_date").agg(*[F.sum(c).alias(c) for c in sums])
    _facts(parts.where("in_time").drop("in_time"), config).write.mode("overwrite").parquet(closed)
    _facts(everything, config).write.mode("overwrite").parquet(final)


def profile_restatements(closed: DataFrame, final: DataFrame) -> DataFrame:
    """Contracts with a fact that differs between two versions, NULL being equal to NULL."""
    versions = [
        table.select("contract", *[F.col(c).alias(f"{c}_{name}") for c in FACTS])
        for table, name in ((closed, "closed"), (final, "final"))
    ]
    same = [F.col(f"{c}_closed").eqNullSafe(F.col(f"{c}_final")) for c in FACTS]
    columns = [f"{c}_{name}" for c in FACTS for name in ("closed", "final")]
    return versions[0].join(versions[1], "contract", "full").where(~(same[0] & same[1] & same[2] & same[3])).select("contract", *columns)


def profile_restatements_at(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = f"{output_root(spark)}/viewing_facts"
    store_both_versions(view_logs_at(spark, data_dir), f"{folder}/closed", f"{folder}/final")
    return profile_restatements(spark.read.parquet(f"{folder}/closed"), spark.read.parquet(f"{folder}/final"))
