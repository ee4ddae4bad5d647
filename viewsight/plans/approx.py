"""Approximate variants for volumes where exact answers cost too much.

Each one states its error bound; the exact query of the same name without ``_approx`` is
the reference it is tested against.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewsight.config import DEFAULT, AnalysisConfig
from viewsight.plans import search as search_plans
from viewsight.plans import viewing as viewing_plans
from viewsight.sources.readers import search_logs_at, view_logs_at

# Rank error of the approximate quartiles is at most n / QUARTILE_ACCURACY.
QUARTILE_ACCURACY = 1_000
# Relative standard deviation of the HyperLogLog++ distinct counts.
DISTINCT_RSD = 0.01


def usage_quartiles_approx(views: DataFrame, config: AnalysisConfig = DEFAULT) -> DataFrame:
    """Quartiles of contracts' total watch time with a rank error of at most 0.1% of n."""
    return viewing_plans.quartile_bounds(
        viewing_plans.contract_totals(views, config), exact=False, accuracy=QUARTILE_ACCURACY
    )


def usage_band_approx(views: DataFrame, config: AnalysisConfig = DEFAULT) -> DataFrame:
    """Usage bands cut at the approximate quartiles; totals stay exact."""
    return viewing_plans.usage_band(views, config, exact=False, accuracy=QUARTILE_ACCURACY)


def distinct_contracts_approx(views: DataFrame, config: AnalysisConfig = DEFAULT) -> DataFrame:
    """Estimated watching contracts per day and content type (HyperLogLog++)."""
    return viewing_plans.clean_viewing(views, config).groupBy("log_date", "type").agg(
        F.approx_count_distinct("contract", DISTINCT_RSD).cast("double").alias("n_contracts_est")
    )


def distinct_searchers_approx(searches: DataFrame) -> DataFrame:
    """Estimated distinct searching users per event day (HyperLogLog++)."""
    return search_plans.clean_search(searches).groupBy(F.to_date("event_time").alias("day")).agg(
        F.approx_count_distinct("user_id", DISTINCT_RSD).cast("double").alias("n_users_est")
    )


def heavy_hitter_keywords_approx(kept: DataFrame, min_share: float = 0.0075, tracked: int = 10_000) -> DataFrame:
    """Keywords holding at least ``min_share`` of a period's searches, with estimated counts.

    One pass with at most ``tracked`` counters per period; no more than ``1 / min_share``
    keywords can hold that share, so asking for a few more than that loses none.
    """
    most = F.call_function("approx_top_k", F.col("keyword"), F.lit(int(1.5 / min_share)), F.lit(tracked))
    top = kept.groupBy("period").agg(most.alias("top"), F.count("*").alias("n"))
    found = top.select("period", "n", F.inline("top").alias("keyword", "n_searches"))
    return found.where(F.col("n_searches") >= min_share * F.col("n")).select(
        "period", "keyword", F.col("n_searches").cast("double").alias("n_searches_est")
    )


def usage_quartiles_approx_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage_quartiles_approx(view_logs_at(spark, data_dir))


def usage_band_approx_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage_band_approx(view_logs_at(spark, data_dir))


def distinct_contracts_approx_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_contracts_approx(view_logs_at(spark, data_dir))


def distinct_searchers_approx_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_searchers_approx(search_logs_at(spark, data_dir))


def heavy_hitter_keywords_approx_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return heavy_hitter_keywords_approx(search_plans.search_periods(search_logs_at(spark, data_dir)))
