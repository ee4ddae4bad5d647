"""Viewing analytics: from raw viewing records to one profile row per contract.

Input of every function is the flattened viewing log of ``sources.readers.read_view_logs``
(doc_id, contract, mac, app_name, total_duration, log_date, ingested_at).

Scale notes. A re-delivered document repeats its whole row, so filters may run before the
de-duplication on ``doc_id``; the de-duplication shuffles on document id, which is spread
evenly whatever the contract skew, and every later aggregate is combined map-side, so one
contract holding a third of the records does not pile up in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewsight.config import DEFAULT, AnalysisConfig
from viewsight.functions import columns as C
from viewsight.operators.dedupe import drop_copies
from viewsight.operators.grouping import top_k_global
from viewsight.operators.quantiles import approx_quantiles, exact_quantiles
from viewsight.sources.readers import view_logs_at



# --------------------------------------------------------------------------- cleaning


def classify_apps(views: DataFrame, config: AnalysisConfig = DEFAULT) -> DataFrame:
    """Every app name seen (NULL included) with its content type and document count."""
    docs = views.select("doc_id", "app_name").transform(drop_copies, "doc_id")
    return docs.groupBy("app_name").agg(F.count("*").alias("n_records")).select(
        "app_name", C.content_type("app_name", config).alias("type"), "n_records"
    )


def clean_viewing(
    views: DataFrame, config: AnalysisConfig = DEFAULT, lenient: bool = False, unique: bool = False
) -> DataFrame:
    """Valid records, each document once, with its content type.

    The default rule keeps a record when its app is mapped, its contract is real and its
    duration is present and non-negative. ``lenient=True`` applies the looser OR rule.
    ``unique=True`` is for tables that hold each document once: they need no shuffle.
    """
    rule = C.is_valid_viewing_lenient if lenient else C.is_valid_viewing
    valid = views.where(rule("contract", "app_name", "total_duration", config)).select(
        "doc_id",
        "contract",
        C.content_type("app_name", config).alias("type"),
        "total_duration",
        "log_date",
    )
    return valid if unique else drop_copies(valid, "doc_id")


def unbound_viewing(views: DataFrame, config: AnalysisConfig = DEFAULT) -> DataFrame:
    """Valid watch time on boxes without a contract, with the contract the box is bound to next.

    The contract is that of the box's earliest record with a real contract on the same day or
    later, ties to the smallest code. It is NULL for a box that is never bound, or not known.
    """
    real = C.is_real_contract("contract")
    usable = C.is_mapped_app("app_name", config) & (F.col("total_duration") >= 0)
    docs = (
        views.where(~real & usable)
        .select("doc_id", "mac", C.content_type("app_name", config).alias("type"), "total_duration", "log_date")
        .transform(drop_copies, "doc_id")
    )
    # One row per box and day, so the window grows with the days of the log, not with its records.
    days = views.where("mac is not null").groupBy("mac", "log_date").agg(F.min(F.when(real, F.col("contract"))).alias("bound"))
    from_here = Window.partitionBy("mac").orderBy(F.col("log_date").desc()).rowsBetween(Window.unboundedPreceding, 0)
    bindings = days.select("mac", "log_date", F.last("bound", ignorenulls=True).over(from_here).alias("contract"))
    return docs.join(bindings.where("contract is not null"), ["mac", "log_date"], "left").select(
        "doc_id", "contract", "type", "total_duration", "log_date"
    )


def usage_by_type(
    views: DataFrame, config: AnalysisConfig = DEFAULT, lenient: bool = False, unique: bool = False
) -> DataFrame:
    """Total watch time per (contract, type) over the valid records."""
    return (
        clean_viewing(views, config, lenient, unique)
        .groupBy("contract", "type")
        .agg(F.sum("total_duration").alias("total_duration"))
    )


def _matrix_sums(config: AnalysisConfig, valid: F.Column | None = None) -> list:
    cond = F.lit(True) if valid is None else valid
    return [
        F.sum(F.when(cond & (F.col("type") == t.label), F.col("total_duration"))).alias(t.column)
        for t in config.content_types
    ]


def usage_matrix(views: DataFrame, config: AnalysisConfig = DEFAULT) -> DataFrame:
    """One row per contract with its watch time in each content type.

    A type the contract never watched is NULL; a type whose records sum to 0 is 0.
    """
    return clean_viewing(views, config).groupBy("contract").agg(*_matrix_sums(config))


def taste(views: DataFrame, config: AnalysisConfig = DEFAULT) -> DataFrame:
    """The tags of the content types each contract watched, e.g. 'P.Truyện, T.Hình'."""
    return usage_matrix(views, config).select("contract", C.taste(config).alias("taste"))


def most_watched(views: DataFrame, config: AnalysisConfig = DEFAULT) -> DataFrame:
    """Each contract's favourite type; ties go to the smallest label."""
    cols = [F.col(c) for c in config.matrix_columns]
    return usage_matrix(views, config).select(
        "contract",
        C.favourite_type(config).alias("most_watched"),
        F.greatest(*cols).alias("total_duration"),
    )


def most_watched_ties(views: DataFrame, config: AnalysisConfig = DEFAULT) -> DataFrame:
    """Every favourite type of each contract, so tied types give several rows.

    The five totals of a contract sit in one matrix row, so the ties are found by
    unpivoting that row, without another shuffle.
    """
    matrix = usage_matrix(views, config)
    cols = [F.col(c) for c in config.matrix_columns]
    entries = F.array(
        *[
            F.struct(F.lit(t.label).alias("type"), F.col(t.column).alias("total"))
            for t in config.content_types
        ]
    )
    return (
        matrix.select("contract", F.greatest(*cols).alias("top"), F.explode(entries).alias("e"))
        .where(F.col("e.total") == F.col("top"))
        .select("contract", F.col("e.type").alias("most_watched"), F.col("e.total").alias("total_duration"))
    )


# --------------------------------------------------------------------------- bands and tiers


def contract_totals(views: DataFrame, config: AnalysisConfig = DEFAULT) -> DataFrame:
    """Total valid watch time of each contract that has valid records."""
    return clean_viewing(views, config).groupBy("contract").agg(
        F.sum("total_duration").alias("total_duration")
    )


def quartile_bounds(
    totals: DataFrame, column: str = "total_duration", exact: bool = True, accuracy: int = 10_000
) -> DataFrame:
    """One row: first and third quartiles of a per-key total, and the number of keys.

    Exact quartiles are discrete: the value at position ceil(0.25 n) and ceil(0.75 n).
    """
    fn = exact_quantiles if exact else approx_quantiles
    return fn(totals, column, [0.25, 0.75], ["q1", "q3"], accuracy=accuracy, count_name="n_contracts")


def usage_band(
    views: DataFrame, config: AnalysisConfig = DEFAULT, exact: bool = True, accuracy: int = 10_000
) -> DataFrame:
    """Lower, middle or upper band of each contract's total against the quartiles."""
    totals = contract_totals(views, config)
    return band_totals(totals, exact=exact, accuracy=accuracy)


def band_totals(
    totals: DataFrame, column: str = "total_duration", exact: bool = True, accuracy: int = 10_000
) -> DataFrame:
    """Add ``usage_band`` to a table of totals, cut at its own quartiles.

    The cut points enter as scalar subqueries: a one-row result that every task reads,
    so no join with the totals is needed.
    """
    bounds = quartile_bounds(totals.where(F.col(column).isNotNull()), column, exact, accuracy)
    q = bounds.select(F.struct("q1", "q3").alias("b")).scalar()
    with_bounds = totals.select("*", q.alias("_q"))
    return with_bounds.withColumn(
        "usage_band", C.usage_band(column, F.col("_q.q1"), F.col("_q.q3"))
    ).drop("_q")


def active_days(views: DataFrame) -> DataFrame:
    """Number of distinct viewing days of every real contract, any app or duration."""
    return (
        views.where(C.is_real_contract("contract"))
        .groupBy("contract")
        .agg(F.count_distinct("log_date").cast("int").alias("active_days"))
    )


def activity_rows(
    views: DataFrame, config: AnalysisConfig = DEFAULT, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Records of real contracts, with type and duration kept only where the record is
    valid, so one table feeds both usage sums and active days. ``keep`` names further
    columns to carry along."""
    valid = C.is_valid_viewing("contract", "app_name", "total_duration", config)
    return views.where(C.is_real_contract("contract")).select(
        "doc_id",
        "contract",
        "log_date",
        *keep,
        F.when(valid, C.content_type("app_name", config)).alias("type"),
        F.when(valid, F.col("total_duration")).alias("total_duration"),
    )


def daily_activity(rows: DataFrame, config: AnalysisConfig = DEFAULT, by: tuple[str, ...] = ()) -> DataFrame:
    """Per (contract, day): watch time of each type and in total over valid records.
    ``by`` names further columns to tell rows apart."""
    return rows.groupBy("contract", "log_date", *by).agg(
        *_matrix_sums(config), F.sum("total_duration").alias("total_duration")
    )


def fold_daily_activity(daily: DataFrame, config: AnalysisConfig = DEFAULT) -> DataFrame:
    """Per contract: summed matrix columns and total, and the number of active days."""
    return daily.groupBy("contract").agg(
        *[F.sum(c).alias(c) for c in config.matrix_columns],
        F.sum("total_duration").alias("total_duration"),
        F.count("*").cast("int").alias("active_days"),
    )


def contract_activity(views: DataFrame, config: AnalysisConfig = DEFAULT) -> DataFrame:
    """Per real contract in one pass: matrix sums over valid records, their total and the
    active days over all records.

    Records are de-duplicated by document id, then folded per (contract, day) and again
    per contract, so both aggregates are combined before their shuffles.
    """
    rows = activity_rows(views, config).transform(drop_copies, "doc_id")
    return fold_daily_activity(daily_activity(rows, config), config)


def engagement_tier(views: DataFrame, config: AnalysisConfig = DEFAULT) -> DataFrame:
    """Band, active days and engagement tier of every contract with activity."""
    base = band_totals(contract_activity(views, config))
    return base.select(
        "contract",
        F.when(F.col("total_duration").isNotNull(), F.col("usage_band")).alias("usage_band"),
        "active_days",
    ).withColumn("engagement_tier", C.engagement_tier("usage_band", "active_days", config.tiers))


def profile_from_activity(activity: DataFrame, config: AnalysisConfig = DEFAULT) -> DataFrame:
    """The viewing profile from per-contract activity (see ``contract_activity``)."""
    base = band_totals(activity)
    has_usage = F.col("total_duration").isNotNull()
    band = F.when(has_usage, F.col("usage_band"))
    return base.select(
        "contract",
        *config.matrix_columns,
        C.favourite_type(config).alias("most_watched"),
        band.alias("usage_band"),
        "active_days",
        C.engagement_tier(band, "active_days", config.tiers).alias("engagement_tier"),
        F.when(has_usage, C.taste(config)).alias("taste"),
    )


def viewing_profile(views: DataFrame, config: AnalysisConfig = DEFAULT) -> DataFrame:
    """One row per real contract: watch time per type, favourite type, usage band, active
    days, engagement tier and taste.

    All features come from one per-contract aggregate. A contract with activity but no
    valid record has only ``active_days``.
    """
    return profile_from_activity(contract_activity(views, config), config)


def band_tier_crosstab(views: DataFrame, config: AnalysisConfig = DEFAULT) -> DataFrame:
    """Number of contracts in each (usage band, engagement tier) combination."""
    return (
        engagement_tier(views, config)
        .groupBy("usage_band", "engagement_tier")
        .agg(F.count("*").alias("n_contracts"))
    )


# --------------------------------------------------------------------------- as-written variants


def usage_band_by_type(views: DataFrame, config: AnalysisConfig = DEFAULT) -> DataFrame:
    """Bands over (contract, type) totals of leniently cleaned records.

    A NULL contract is one group, negative durations count, a total of only NULL
    durations is NULL and lands in 'middle'.
    """
    usage = usage_by_type(views, config, lenient=True)
    return band_totals(usage).select("contract", "type", "total_duration", "usage_band")


def engagement_tier_by_type(views: DataFrame, config: AnalysisConfig = DEFAULT) -> DataFrame:
    """One tier per (contract, type) band, plus one row without type for each active
    contract that has no band."""
    bands = usage_band_by_type(views, config)
    days = active_days(views)
    joined = bands.join(days, "contract", "full")
    return joined.select(
        "contract",
        "type",
        "usage_band",
        "active_days",
        C.engagement_tier("usage_band", "active_days", config.tiers).alias("engagement_tier"),
    )


# --------------------------------------------------------------------------- reports


def daily_usage_by_type(views: DataFrame, config: AnalysisConfig = DEFAULT) -> DataFrame:
    """Watch time and number of watching contracts per day and content type."""
    return clean_viewing(views, config).groupBy("log_date", "type").agg(
        F.sum("total_duration").alias("total_duration"),
        F.count_distinct("contract").alias("n_contracts"),
    )


def app_usage_summary(views: DataFrame, config: AnalysisConfig = DEFAULT) -> DataFrame:
    """Documents, real contracts and watch time per raw app name, mapped or not."""
    docs = views.select("doc_id", "contract", "app_name", "total_duration").transform(drop_copies, "doc_id")
    real = F.when(C.is_real_contract("contract"), F.col("contract"))
    return docs.groupBy("app_name").agg(
        F.count("*").alias("n_records"),
        F.count_distinct(real).alias("n_contracts"),
        F.sum("total_duration").alias("total_duration"),
    ).select(
        "app_name",
        C.content_type("app_name", config).alias("type"),
        "n_records",
        "n_contracts",
        "total_duration",
    )


def top_contracts_by_usage(views: DataFrame, config: AnalysisConfig = DEFAULT, k: int = 100) -> DataFrame:
    """The k contracts with the most valid watch time, ranked; ties to the smaller code."""
    totals = contract_totals(views, config)
    return top_k_global(
        totals, [F.col("total_duration").desc(), F.col("contract").asc()], k
    ).select(F.col("rank").cast("int").alias("rank"), "contract", "total_duration")


def fading_contracts(
    views: DataFrame, config: AnalysisConfig = DEFAULT, first_half_days: int = 15
) -> DataFrame:
    """Contracts seen in the first ``first_half_days`` days of the viewing month and not
    after them: a list for retention follow-up.

    Each carries its days seen, its last day, its valid watch time in the month and its
    usage band among all contracts of the month (NULL without valid watch time). Records
    are folded per (contract, day) and then per contract, both combined map-side.
    """
    month = config.viewing_month
    cut = month.start + dt.timedelta(days=first_half_days - 1)
    in_month = views.where(F.col("log_date").between(F.lit(month.start), F.lit(month.end)))
    rows = activity_rows(in_month, config).transform(drop_copies, "doc_id")
    daily = rows.groupBy("contract", "log_date").agg(F.sum("total_duration").alias("total_duration"))
    early = F.col("log_date") <= F.lit(cut)
    per_contract = daily.groupBy("contract").agg(
        F.count(F.when(early, 1)).cast("int").alias("days_first_half"),
        F.count(F.when(~early, 1)).cast("int").alias("days_second_half"),
        F.max("log_date").alias("last_day"),
        F.sum("total_duration").alias("total_duration"),
    )
    banded = band_totals(per_contract)
    return banded.where((F.col("days_first_half") > 0) & (F.col("days_second_half") == 0)).select(
        "contract",
        "days_first_half",
        "last_day",
        "total_duration",
        F.when(F.col("total_duration").isNotNull(), F.col("usage_band")).alias("usage_band"),
    )


def contract_first_last_seen(views: DataFrame) -> DataFrame:
    """First and last viewing day and document count of every real contract."""
    return (
        views.where(C.is_real_contract("contract"))
        .groupBy("contract")
        .agg(
            F.min("log_date").alias("first_day"),
            F.max("log_date").alias("last_day"),
            F.count_distinct("doc_id").alias("n_records"),
        )
    )


# --------------------------------------------------------------------------- stored tables


def classify_apps_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return classify_apps(view_logs_at(spark, data_dir))


def clean_viewing_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_viewing(view_logs_at(spark, data_dir))


def unbound_viewing_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return unbound_viewing(view_logs_at(spark, data_dir))


def clean_viewing_lenient_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_viewing(view_logs_at(spark, data_dir), lenient=True)


def usage_by_type_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage_by_type(view_logs_at(spark, data_dir))


def most_watched_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return most_watched(view_logs_at(spark, data_dir))


def most_watched_ties_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return most_watched_ties(view_logs_at(spark, data_dir))


def usage_matrix_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage_matrix(view_logs_at(spark, data_dir))


def taste_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return taste(view_logs_at(spark, data_dir))


def quartile_bounds_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return quartile_bounds(contract_totals(view_logs_at(spark, data_dir)))


def usage_band_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage_band(view_logs_at(spark, data_dir))


def usage_band_by_type_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage_band_by_type(view_logs_at(spark, data_dir))


def active_days_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return active_days(view_logs_at(spark, data_dir))


def engagement_tier_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return engagement_tier(view_logs_at(spark, data_dir))


def engagement_tier_by_type_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return engagement_tier_by_type(view_logs_at(spark, data_dir))


def viewing_profile_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return viewing_profile(view_logs_at(spark, data_dir))


def daily_usage_by_type_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_usage_by_type(view_logs_at(spark, data_dir))


def app_usage_summary_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return app_usage_summary(view_logs_at(spark, data_dir))


def top_contracts_by_usage_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_contracts_by_usage(view_logs_at(spark, data_dir))


def band_tier_crosstab_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return band_tier_crosstab(view_logs_at(spark, data_dir))


def fading_contracts_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return fading_contracts(view_logs_at(spark, data_dir))


def contract_first_last_seen_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return contract_first_last_seen(view_logs_at(spark, data_dir))
