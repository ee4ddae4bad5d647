"""How many contracts any two content types or weeks share, estimated from stored daily summaries.

A summary is a theta sketch: the smallest hashes of an audience's contracts. Its size is bounded,
sketches of several days combine into one of their union, and two sketches tell how many contracts
both have. So the viewing records are read once, when a day is summarised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewsight.config import DEFAULT, AnalysisConfig, Period
from viewsight.plans.viewing import clean_viewing
from viewsight.session import output_root
from viewsight.sources.readers import view_logs_at

#: Log2 of the hashes in a sketch: 16,384 give estimates within 1 % as a rule, and 128 KB a sketch.
SKETCH_SIZE = 14


def store_daily_audiences(views: DataFrame, folder: str, config: AnalysisConfig = DEFAULT) -> None:
    """Summarise the audience of each day and content type of ``views`` under ``folder``.

    Only the days of ``views`` are written. Days stored before stay, or are replaced if they are
    among them.
    """
    daily = clean_viewing(views, config).where("log_date is not null").groupBy("log_date", "type").agg(
        F.theta_sketch_agg("contract", SKETCH_SIZE).alias("audience")
    )
    daily.write.partitionBy("log_date").option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(folder)


def audience_overlap(daily: DataFrame, month: Period) -> DataFrame:
    """Estimated sizes and overlap of every two audiences of one type and week.

    ``daily`` holds the stored summaries (log_date, type, audience). Weeks begin on Mondays, and
    only days of the month count.
    """
    monday = F.date_sub("log_date", F.weekday("log_date"))
    weekly = (
        daily.where(F.col("log_date").between(F.lit(month.start), F.lit(month.end)))
        .groupBy(monday.alias("week"), "type")
        .agg(F.theta_union_agg("audience", SKETCH_SIZE).alias("audience"))
    )
    # One list of some two dozen sketches: five types in each week of a month.
    listed = weekly.agg(F.array_sort(F.collect_list(F.struct("week", "type", "audience"))).alias("all"))
    pairs = listed.select(F.posexplode("all").alias("at", "a"), "all").select(
        "a", F.explode(F.slice("all", F.col("at") + 2, F.size("all"))).alias("b")
    )
    size = lambda sketch: F.theta_sketch_estimate(sketch).cast("double")
    return pairs.select(
        F.col("a.type").alias("type_a"),
        F.col("a.week").alias("week_a"),
        F.col("b.type").alias("type_b"),
        F.col("b.week").alias("week_b"),
        size("a.audience").alias("n_a_est"),
        size("b.audience").alias("n_b_est"),
        size(F.theta_intersection("a.audience", "b.audience")).alias("n_both_est"),
    )


def audience_overlap_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summaries of all viewing records, stored under the warehouse folder, and what they share."""
    folder = f"{output_root(spark)}/daily_audiences"
    store_daily_audiences(view_logs_at(spark, data_dir), folder)
    daily = spark.read.schema("type string, audience binary, log_date date").parquet(folder)
    return audience_overlap(daily, DEFAULT.viewing_month)
