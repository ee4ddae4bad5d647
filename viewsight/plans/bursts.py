"""Days on which a title was searched far more than usual for the weekday."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewsight.config import DEFAULT, AnalysisConfig
from viewsight.functions import columns as C
from viewsight.plans.search import clean_search, in_periods, with_normalized_keywords
from viewsight.sources.readers import search_logs_at

#: A day stands out if it has this many standard deviations more than expected, and more searches.
DEVIATIONS = 4


def search_bursts(searches: DataFrame, config: AnalysisConfig = DEFAULT) -> DataFrame:
    """Unbroken runs of days on which a keyword stood out, with searches and expected searches.

    Expected is the mean of the other days of the same weekday in the compared months; days
    without a search count as 0. Counts vary by about the root of their mean, which is taken as 1
    for rare keywords.

    Searches are counted per keyword and day first, so a keyword's timeline has at most one row a
    day, however often it is searched.
    """
    spans = sorted((p.start, p.end) for p in config.periods)
    days = [F.sequence(F.lit(start), F.lit(end)) for start, end in spans]
    calendar = searches.sparkSession.range(1).select(F.explode(F.flatten(F.array(*days))).alias("day"))
    weekdays = calendar.groupBy(F.weekday("day").alias("weekday")).agg(F.count("*").alias("n_days"))

    day = F.to_date("event_time")
    kept = clean_search(searches.where(in_periods(config))).where(C.period_of(day, config.periods).isNotNull())
    counts = (
        with_normalized_keywords(kept.select("keyword", day.alias("day")).groupBy("keyword", "day").agg(F.count("*").alias("n")))
        .groupBy("keyword", "day")
        .agg(F.sum("n").alias("n"))
        .withColumn("weekday", F.weekday("day"))
        # Seven rows.
        .join(F.broadcast(weekdays), "weekday")
    )
    alike = F.sum("n").over(Window.partitionBy("keyword", "weekday"))
    expected = F.when(F.col("n_days") > 1, (alike - F.col("n")) / (F.col("n_days") - 1)).otherwise(0.0)
    over = F.col("n") - F.col("expected") > DEVIATIONS * F.sqrt(F.greatest("expected", F.lit(1.0)))
    order = Window.partitionBy("keyword").orderBy("day")
    # Days of one run share their distance from their place in the list.
    run = F.date_sub("day", F.row_number().over(order))
    return (
        counts.withColumn("expected", expected)
        .where(over)
        .withColumn("run", run)
        .groupBy("keyword", "run")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.sum("n").alias("n_searches"),
            F.sum("expected").alias("n_expected"),
        )
        .drop("run")
    )


def search_bursts_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return search_bursts(search_logs_at(spark, data_dir))
