"""The stored jobs: read raw inputs, compute, write the results, return what was stored.

Every job takes its input paths and its output location as arguments and is safe to rerun:
profile tables are replaced (the viewing profile only for its month), while the warehouse
append deliberately adds rows, as a plain warehouse load does.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewsight.config import DEFAULT, AnalysisConfig, Period
from viewsight.plans import customer as customer_plans
from viewsight.plans import quality as quality_plans
from viewsight.plans import search as search_plans
from viewsight.plans import viewing as viewing_plans
from viewsight.plans.viewing import clean_viewing
from viewsight.session import output_root
from viewsight.sources.readers import (
    read_contract_users,
    read_keyword_dictionary,
    read_search_logs,
    read_view_logs,
    read_view_logs_json,
    table_path,
    zoned_timestamps,
)
from viewsight.sources.warehouse import (
    FolderWarehouse,
    Warehouse,
    append_table,
    read_table,
    replace_table,
)


@dataclass(frozen=True)
class Inputs:
    """Locations of the raw inputs of one run."""

    view_logs: str
    search_logs: str
    keyword_dictionary: str
    contract_users: str
    view_logs_format: str = "parquet"

    @classmethod
    def in_folder(cls, data_dir: str) -> Inputs:
        return cls(
            view_logs=table_path(data_dir, "view_logs"),
            search_logs=table_path(data_dir, "search_logs"),
            keyword_dictionary=table_path(data_dir, "keyword_genres"),
            contract_users=table_path(data_dir, "contract_users"),
        )

    def views(self, spark: SparkSession) -> DataFrame:
        if self.view_logs_format == "json":
            return read_view_logs_json(spark, self.view_logs)
        return read_view_logs(spark, self.view_logs)


def month_views(views: DataFrame, month: Period) -> DataFrame:
    """Viewing records of one month, by the day of the file they belong to."""
    return views.where(F.col("log_date").between(F.lit(month.start), F.lit(month.end)))


# --------------------------------------------------------------------------- viewing


def write_month_partition(df: DataFrame, folder: str, month: str) -> None:
    """Write ``df`` as the partition ``month=<month>`` of a folder, leaving other months.

    Without rows the month becomes empty: nothing of an earlier run stays.
    """
    df.write.mode("overwrite").parquet(f"{folder.rstrip('/')}/month={month}")


def read_month_partition(spark: SparkSession, folder: str, schema: T.StructType, month: str) -> DataFrame:
    """Read one month of a month-partitioned folder back, month column included."""
    full = T.StructType([*schema.fields, T.StructField("month", T.StringType())])
    return spark.read.schema(full).parquet(folder).where(F.col("month") == month)


def run_viewing_profile_job(
    spark: SparkSession, inputs: Inputs, profile_folder: str, config: AnalysisConfig = DEFAULT
) -> DataFrame:
    """Compute the viewing profile of the configured month and store it as that month's
    partition of ``profile_folder``. Returns the stored rows, with their month."""
    profile = viewing_plans.viewing_profile(month_views(inputs.views(spark), config.viewing_month), config)
    write_month_partition(profile, profile_folder, config.viewing_month.name)
    return read_month_partition(spark, profile_folder, profile.schema, config.viewing_month.name)


def run_search_profile_job(
    spark: SparkSession, inputs: Inputs, profile_path: str, config: AnalysisConfig = DEFAULT
) -> DataFrame:
    """Compute the search profile of the two configured months and store it, replacing the
    previous run. Returns the stored rows."""
    kept = search_plans.search_periods(read_search_logs(spark, inputs.search_logs), config)
    profile = search_plans.search_profile(kept, read_keyword_dictionary(spark, inputs.keyword_dictionary), config)
    profile.write.mode("overwrite").parquet(profile_path)
    return spark.read.parquet(profile_path)


def run_trending_job(
    spark: SparkSession, inputs: Inputs, trending_path: str, config: AnalysisConfig = DEFAULT
) -> DataFrame:
    """Store the top keywords of both months, replacing the previous run."""
    kept = search_plans.search_periods(read_search_logs(spark, inputs.search_logs), config)
    search_plans.trending(kept, config).write.mode("overwrite").parquet(trending_path)
    return spark.read.parquet(trending_path)


def customer_360_of(
    spark: SparkSession, inputs: Inputs, config: AnalysisConfig = DEFAULT
) -> tuple[DataFrame, DataFrame]:
    """The customer 360 rows of the configured month and periods, and the top lists."""
    viewing = viewing_plans.viewing_profile(month_views(inputs.views(spark), config.viewing_month), config)
    kept = search_plans.search_periods(read_search_logs(spark, inputs.search_logs), config)
    searching = search_plans.search_profile(
        kept, read_keyword_dictionary(spark, inputs.keyword_dictionary), config
    )
    links = read_contract_users(spark, inputs.contract_users)
    return customer_plans.customer_360(viewing, searching, links), search_plans.trending(kept, config)


def run_customer_360_batch(
    spark: SparkSession,
    inputs: Inputs,
    warehouse: Warehouse,
    table_name: str,
    trending_table: str | None = None,
    config: AnalysisConfig = DEFAULT,
) -> DataFrame:
    """The whole monthly job: both profiles, the link table and both top lists into the
    warehouse. Reruns replace the tables. Returns the stored customer 360 rows."""
    c360, trend = customer_360_of(spark, inputs, config)
    table = replace_table(c360, warehouse, table_name)
    replace_table(trend, warehouse, trending_table or f"{table}_trending")
    return read_table(spark, warehouse, table)


def load_customer_360(
    spark: SparkSession,
    inputs: Inputs,
    warehouse: Warehouse,
    table_name: str,
    mode: str = "append",
    config: AnalysisConfig = DEFAULT,
) -> DataFrame:
    """Compute customer 360 and load it into a warehouse table.

    ``mode="append"`` adds the rows (a second run doubles them); ``mode="replace"`` makes
    the table hold exactly this run's rows, keyed by (contract, user_id).
    """
    c360, _ = customer_360_of(spark, inputs, config)
    if mode == "append":
        table = append_table(c360, warehouse, table_name)
    elif mode == "replace":
        table = replace_table(c360, warehouse, table_name, key=("contract", "user_id"))
    else:
        raise ValueError(f"unknown load mode {mode!r}")
    return read_table(spark, warehouse, table)


# --------------------------------------------------------------------------- feed health


def run_dedupe_job(spark: SparkSession, inputs: Inputs, out_path: str) -> DataFrame:
    """Store every viewing document once."""
    quality_plans.dedupe_view_logs(inputs.views(spark)).write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


def run_view_quarantine_job(
    spark: SparkSession, inputs: Inputs, quarantine_path: str, clean_path: str,
    config: AnalysisConfig = DEFAULT,
) -> DataFrame:
    """Store rejected viewing documents with their reason, and the clean ones separately.
    Returns the quarantine table."""
    views = inputs.views(spark)
    quality_plans.quarantine_view_rows(views, config).write.mode("overwrite").parquet(quarantine_path)
    clean_viewing(views, config).write.mode("overwrite").parquet(clean_path)
    return spark.read.parquet(quarantine_path)


def run_search_quarantine_job(
    spark: SparkSession, inputs: Inputs, quarantine_path: str, config: AnalysisConfig = DEFAULT
) -> DataFrame:
    """Store search events not used for profiles, with their reason."""
    searches = read_search_logs(spark, inputs.search_logs)
    quality_plans.quarantine_search_rows(searches, config).write.mode("overwrite").parquet(quarantine_path)
    return spark.read.parquet(quarantine_path)


# --------------------------------------------------------------------------- stored tables
#
# The functions below run a job over the tables of one data folder and store the results
# under the session's warehouse folder.


def _out(spark: SparkSession, name: str) -> str:
    return f"{output_root(spark)}/{name}"


def viewing_profile_job_at(spark: SparkSession, data_dir: str) -> DataFrame:
    stored = run_viewing_profile_job(spark, Inputs.in_folder(data_dir), _out(spark, "viewing_profile_by_month"))
    return stored.drop("month")


def write_profiles_folder_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_viewing_profile_job(spark, Inputs.in_folder(data_dir), _out(spark, "profiles_by_month"))


def search_profile_job_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_search_profile_job(spark, Inputs.in_folder(data_dir), _out(spark, "search_profile"))


def trending_job_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_trending_job(spark, Inputs.in_folder(data_dir), _out(spark, "trending"))


def customer_360_batch_at(spark: SparkSession, data_dir: str) -> DataFrame:
    warehouse = FolderWarehouse(_out(spark, "warehouse"))
    return run_customer_360_batch(spark, Inputs.in_folder(data_dir), warehouse, " Customer_360 ")


def warehouse_append_at(spark: SparkSession, data_dir: str) -> DataFrame:
    warehouse = FolderWarehouse(_out(spark, "warehouse"))
    inputs = Inputs.in_folder(data_dir)
    # Start from an empty table, then append once.
    c360, _ = customer_360_of(spark, inputs)
    replace_table(c360.limit(0), warehouse, "customer_360_appended")
    return load_customer_360(spark, inputs, warehouse, " Customer_360_Appended ", mode="append")


def warehouse_upsert_profiles_at(spark: SparkSession, data_dir: str) -> DataFrame:
    warehouse = FolderWarehouse(_out(spark, "warehouse"))
    return load_customer_360(spark, Inputs.in_folder(data_dir), warehouse, "customer_360_current", mode="replace")


def dedupe_view_logs_job_at(spark: SparkSession, data_dir: str) -> DataFrame:
    stored = run_dedupe_job(spark, Inputs.in_folder(data_dir), _out(spark, "view_logs_deduplicated"))
    return zoned_timestamps(stored)


def quarantine_view_rows_job_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_view_quarantine_job(
        spark, Inputs.in_folder(data_dir), _out(spark, "view_quarantine"), _out(spark, "view_clean")
    )


def quarantine_search_rows_job_at(spark: SparkSession, data_dir: str) -> DataFrame:
    stored = run_search_quarantine_job(spark, Inputs.in_folder(data_dir), _out(spark, "search_quarantine"))
    return zoned_timestamps(stored)
