"""Readers for the raw inputs, each with a declared schema so no job pays for inference.

Every reader returns flat, snake_case columns. Text is returned exactly as stored: the
cleaning rules decide what to trim or drop, not the reader.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Raw viewing record: a search-index document whose record sits in the _source envelope.
VIEW_SOURCE_SCHEMA = T.StructType(
    [
        T.StructField("Contract", T.StringType()),
        T.StructField("Mac", T.StringType()),
        T.StructField("AppName", T.StringType()),
        T.StructField("TotalDuration", T.LongType()),
    ]
)

RAW_VIEW_SCHEMA = T.StructType(
    [
        T.StructField("_id", T.StringType()),
        T.StructField("_source", VIEW_SOURCE_SCHEMA),
        T.StructField("log_date", T.DateType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
    ]
)

RAW_SEARCH_SCHEMA = T.StructType(
    [
        T.StructField("eventID", T.StringType()),
        T.StructField("datetime", T.TimestampNTZType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("keyword", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("platform", T.StringType()),
        T.StructField("networkType", T.StringType()),
        T.StructField("userPlans", T.ArrayType(T.StringType())),
        T.StructField("log_date", T.DateType()),
    ]
)

RAW_DICTIONARY_SCHEMA = T.StructType(
    [T.StructField("keyword", T.StringType()), T.StructField("Category", T.StringType())]
)

RAW_LINK_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("contract", T.StringType()),
        T.StructField("linked_at", T.TimestampNTZType()),
        T.StructField("link_source", T.StringType()),
    ]
)


# A viewing record in a daily JSON file, whose name tells the day.
JSON_VIEW_SCHEMA = T.StructType(
    [
        T.StructField("_id", T.StringType()),
        T.StructField("_source", VIEW_SOURCE_SCHEMA),
        T.StructField("ingested_at", T.TimestampNTZType()),
    ]
)


def table_path(data_dir: str, name: str) -> str:
    """Location of a named input table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def flatten_view_logs(raw: DataFrame) -> DataFrame:
    """Unwrap the _source envelope into plain columns."""
    return raw.select(
        F.col("_id").alias("doc_id"),
        F.col("_source.Contract").alias("contract"),
        F.col("_source.Mac").alias("mac"),
        F.col("_source.AppName").alias("app_name"),
        F.col("_source.TotalDuration").alias("total_duration"),
        F.col("log_date"),
        F.col("ingested_at"),
    )


def read_view_logs(spark: SparkSession, path: str) -> DataFrame:
    """Viewing records stored as Parquet (one file, or a folder of daily files)."""
    raw = spark.read.schema(RAW_VIEW_SCHEMA).option("recursiveFileLookup", "true").parquet(path)
    return flatten_view_logs(raw)


def date_from_path(pattern: str = r"(\d{8})", fmt: str = "yyyyMMdd") -> Column:
    """The day a daily file belongs to, taken from its file name."""
    return F.to_date(F.regexp_extract(F.col("_metadata.file_path"), pattern, 1), fmt)


def read_view_logs_json(
    spark: SparkSession,
    path: str,
    day_pattern: str = r"(\d{8})",
    day_format: str = "yyyyMMdd",
) -> DataFrame:
    """Viewing records stored as JSON Lines, one file a day.

    The whole folder is read in one scan with a declared nested schema; a malformed line
    reads as NULL fields instead of failing the job. The day is taken from the file name,
    so a record's log_date is the day of the file it arrived in. A document delivered in
    several files counts once, on the first of their days.
    """
    raw = (
        spark.read.schema(JSON_VIEW_SCHEMA)
        .option("mode", "PERMISSIVE")
        .option("recursiveFileLookup", "true")
        .json(path)
        .withColumn("log_date", date_from_path(day_pattern, day_format))
    )
    first = F.min(F.struct("log_date", "ingested_at", "_source")).alias("first")
    return flatten_view_logs(raw.groupBy("_id").agg(first).select("_id", "first.*"))


def read_search_logs(spark: SparkSession, path: str) -> DataFrame:
    """Search events as one dataset, ids as text, the event kind renamed to ``action``.

    The event kind is renamed because Spark resolves column names case-insensitively and
    the genre dictionary has a ``Category`` column of its own.
    """
    raw = spark.read.schema(RAW_SEARCH_SCHEMA).option("recursiveFileLookup", "true").parquet(path)
    return raw.select(
        F.col("eventID").alias("event_id"),
        F.col("datetime").alias("event_time"),
        F.col("user_id").cast("string").alias("user_id"),
        F.col("keyword"),
        F.col("category").alias("action"),
        F.col("platform"),
        F.col("networkType").alias("network_type"),
        F.col("userPlans").alias("user_plans"),
        F.col("log_date"),
    )


def read_keyword_dictionary(spark: SparkSession, path: str) -> DataFrame:
    """The hand-made keyword-to-genre dictionary: CSV with a header row, or Parquet."""
    if path.lower().endswith(".csv"):
        # All columns are text; the two that matter are found by name, wherever they stand.
        raw = spark.read.option("header", "true").csv(path)
    else:
        raw = spark.read.schema(RAW_DICTIONARY_SCHEMA).parquet(path)
    return raw.select(F.col("keyword"), F.col("Category").alias("category"))


def read_contract_users(spark: SparkSession, path: str) -> DataFrame:
    """History of links between service contracts and app user ids."""
    return spark.read.schema(RAW_LINK_SCHEMA).parquet(path).select(
        F.col("user_id").cast("string").alias("user_id"),
        F.col("contract").cast("string").alias("contract"),
        "linked_at",
        "link_source",
    )


def zoned_timestamps(df: DataFrame) -> DataFrame:
    """The same rows with every time-zone-free timestamp column cast to TIMESTAMP.

    The feeds store wall-clock times without a zone and the jobs compute on them as such,
    so date ranges reach the Parquet scan as plain comparisons. Tables handed on to other
    tools carry Spark's TIMESTAMP type instead. The wall-clock value is read in the session
    time zone, so in a UTC session it is unchanged.
    """
    return df.select(
        *[
            F.col(f.name).cast("timestamp").alias(f.name)
            if isinstance(f.dataType, T.TimestampNTZType)
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def view_logs_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_view_logs(spark, table_path(data_dir, "view_logs"))


def search_logs_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_search_logs(spark, table_path(data_dir, "search_logs"))


def keyword_dictionary_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_keyword_dictionary(spark, table_path(data_dir, "keyword_genres"))


def contract_users_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_contract_users(spark, table_path(data_dir, "contract_users"))


def view_logs_table_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flattened viewing records as a table for other tools (zoned timestamps)."""
    return zoned_timestamps(view_logs_at(spark, data_dir))


def search_logs_table_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """The renamed search events as a table for other tools (zoned timestamps)."""
    return zoned_timestamps(search_logs_at(spark, data_dir))
