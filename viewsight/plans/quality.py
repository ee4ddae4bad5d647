"""Feed health: duplicates, rejected records with their reason, unknown apps and lateness.

These reports let the team that owns the taxonomy and the dictionary see what the cleaning
rules drop and why, without rerunning the profiles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewsight.config import DEFAULT, PLACEHOLDER_CONTRACT, AnalysisConfig
from viewsight.functions import columns as C
from viewsight.operators.dedupe import drop_copies
from viewsight.sources.readers import search_logs_at, view_logs_at


def dedupe_view_logs(views: DataFrame) -> DataFrame:
    """Each viewing document once; copies share the whole row, so any copy will do."""
    return views.transform(drop_copies, "doc_id")


def view_rejection_reason(config: AnalysisConfig = DEFAULT) -> F.Column:
    """The first validation rule a viewing record breaks, or NULL when it is valid."""
    contract, dur = F.col("contract"), F.col("total_duration")
    return (
        F.when(contract.isNull(), "null_contract")
        .when(contract == PLACEHOLDER_CONTRACT, "placeholder_contract")
        .when(~C.is_mapped_app("app_name", config), "unmapped_app")
        .when(dur.isNull(), "null_duration")
        .when(dur < 0, "negative_duration")
    )


def quarantine_view_rows(views: DataFrame, config: AnalysisConfig = DEFAULT) -> DataFrame:
    """Documents that fail validation, each once, with the first rule it breaks."""
    return (
        views.select(
            "doc_id", "contract", "app_name", "total_duration", "log_date",
            view_rejection_reason(config).alias("reason"),
        )
        .where(F.col("reason").isNotNull())
        .transform(drop_copies, "doc_id")
    )


def search_rejection_reason(config: AnalysisConfig = DEFAULT) -> F.Column:
    """The first reason a search event is not used for profiles, or NULL when it is."""
    enter = F.coalesce(F.col("action") == "enter", F.lit(False))
    return (
        F.when(~enter, "not_enter")
        .when(F.col("user_id").isNull(), "null_user")
        .when(F.col("keyword").isNull(), "null_keyword")
        .when(
            F.col("event_time").isNotNull()
            & C.period_of(F.to_date("event_time"), config.periods).isNull(),
            "outside_periods",
        )
    )


def quarantine_search_rows(searches: DataFrame, config: AnalysisConfig = DEFAULT) -> DataFrame:
    """Search events not used for profiles, each once, with the first reason."""
    return (
        searches.select(
            "event_id", "user_id", "keyword", "event_time",
            search_rejection_reason(config).alias("reason"),
        )
        .where(F.col("reason").isNotNull())
        .transform(drop_copies, "event_id")
    )


def unmapped_apps(views: DataFrame, config: AnalysisConfig = DEFAULT) -> DataFrame:
    """App names outside the taxonomy with their document and contract counts."""
    docs = (
        views.where(~C.is_mapped_app("app_name", config))
        .select("doc_id", "app_name", "contract")
        .transform(drop_copies, "doc_id")
    )
    real = F.when(C.is_real_contract("contract"), F.col("contract"))
    return docs.groupBy("app_name").agg(
        F.count("*").alias("n_records"), F.count_distinct(real).alias("n_contracts")
    )


def late_rows_report(views: DataFrame, searches: DataFrame) -> DataFrame:
    """Per day and source, how many records arrived late.

    A viewing document is late when it reached the store two or more days after the start
    of its day; a search event is late when it arrived in a later day's file.
    """
    docs = views.select("doc_id", "log_date", "ingested_at").transform(drop_copies, "doc_id")
    deadline = F.date_add("log_date", 2).cast("timestamp_ntz")
    view_part = docs.groupBy(F.col("log_date").alias("day")).agg(
        F.count("*").alias("n_rows"),
        F.count(F.when(F.col("ingested_at") >= deadline, 1)).alias("n_late"),
    ).select(F.lit("view_logs").alias("source"), "day", "n_rows", "n_late")

    events = searches.select("event_id", "event_time", "log_date").transform(drop_copies, "event_id")
    search_part = events.groupBy(F.to_date("event_time").alias("day")).agg(
        F.count("*").alias("n_rows"),
        F.count(F.when(F.col("log_date") > F.to_date("event_time"), 1)).alias("n_late"),
    ).select(F.lit("search_logs").alias("source"), "day", "n_rows", "n_late")
    return view_part.unionByName(search_part)


def daily_quality_summary(views: DataFrame, config: AnalysisConfig = DEFAULT) -> DataFrame:
    """Per viewing day: stored rows, documents, repeats and counts of each defect.

    Copies of a document are whole-row repeats, so grouping by the projected row folds
    them into one document with its copy count: the stored-row count and the
    document-level flags then come out of one hash aggregate per day.
    """
    per_doc = views.groupBy("log_date", "doc_id", "contract", "app_name", "total_duration").agg(
        F.count("*").alias("copies")
    )

    def flag(cond: F.Column) -> F.Column:
        return F.count(F.when(cond, 1))

    contract, dur = F.col("contract"), F.col("total_duration")
    return per_doc.groupBy("log_date").agg(
        F.sum("copies").alias("n_rows"),
        F.count("*").alias("n_docs"),
        (F.sum("copies") - F.count("*")).alias("n_repeats"),
        flag(contract.isNull()).alias("n_null_contract"),
        flag(contract == PLACEHOLDER_CONTRACT).alias("n_placeholder"),
        flag(~C.is_mapped_app("app_name", config)).alias("n_unmapped_app"),
        flag(dur.isNull()).alias("n_null_duration"),
        flag(dur < 0).alias("n_negative_duration"),
    )


# --------------------------------------------------------------------------- stored tables


def dedupe_view_logs_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedupe_view_logs(view_logs_at(spark, data_dir))


def quarantine_view_rows_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return quarantine_view_rows(view_logs_at(spark, data_dir))


def quarantine_search_rows_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return quarantine_search_rows(search_logs_at(spark, data_dir))


def unmapped_apps_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return unmapped_apps(view_logs_at(spark, data_dir))


def late_rows_report_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_rows_report(view_logs_at(spark, data_dir), search_logs_at(spark, data_dir))


def daily_quality_summary_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_quality_summary(view_logs_at(spark, data_dir))
