"""The daily JSON viewing files, landed as they come in.

One stream feeds three tables under one folder: each document once (``records``), lines that could
not be read (``broken``), and watch time per contract and type (``usage``). A micro-batch writes
only what it brought, in a folder of its own number. So readers never see a table being rewritten,
and a batch that is run again after a failure replaces its own files.

A document that stands in several files belongs to the day of the first. A batch compares its
documents with those of the days before it, not with all that was ever landed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from viewsight.config import DEFAULT, AnalysisConfig
from viewsight.plans.viewing import usage_by_type
from viewsight.sources.readers import JSON_VIEW_SCHEMA, date_from_path

RECORDS = "doc_id string, contract string, mac string, app_name string, total_duration bigint, batch bigint, log_date date"
BROKEN = "line string, batch bigint, log_date date"
USAGE = "contract string, type string, total_duration bigint, batch bigint"

#: Days after its first file in which a document may be delivered again.
REPEAT_DAYS = 7

BROKEN_LINE = "_broken"


def _table(spark: SparkSession, folder: str, name: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{folder.rstrip('/')}/{name}")


def land_daily_json(
    spark: SparkSession,
    landing: str,
    folder: str,
    checkpoint: str,
    config: AnalysisConfig = DEFAULT,
    day_pattern: str = r"(\d{8})",
    max_files_per_trigger: int | None = None,
    repeat_days: int = REPEAT_DAYS,
) -> StreamingQuery:
    """Land every file that came in since the last run, then stop.

    ``day_pattern`` finds the day in a file's path, as yyyyMMdd. Files are expected in the order of
    their days; several days may come at once. Documents without an id count as broken lines.
    """
    folder = folder.rstrip("/")
    # Empty tables to begin with, so that the first batch finds them.
    for name, schema in (("records", RECORDS), ("broken", BROKEN), ("usage", USAGE)):
        columns = [f for f in T.StructType.fromDDL(schema) if f.name not in ("batch", "log_date")]
        day = "/log_date=1970-01-01" if "log_date" in schema else ""
        spark.createDataFrame([], T.StructType(columns)).write.mode("ignore").parquet(f"{folder}/{name}/batch=-1{day}")

    def land(batch: DataFrame, number: int) -> None:
        # Several tables come from one reading of the files.
        batch.persist()
        try:
            land_tables(batch, number)
        finally:
            batch.unpersist()

    def land_tables(batch: DataFrame, number: int) -> None:
        session = batch.sparkSession
        lines = batch.where("_id is null").select(
            F.coalesce(BROKEN_LINE, F.to_json(F.struct("_id", "_source"))).alias("line"), "log_date"
        )
        _write(lines, folder, "broken", number)
        first = F.min(F.struct("log_date", "_source")).alias("first")
        documents = batch.where("_id is not null").groupBy(F.col("_id").alias("doc_id")).agg(first)
        documents = documents.select(
            "doc_id",
            F.col("first._source.Contract").alias("contract"),
            F.col("first._source.Mac").alias("mac"),
            F.col("first._source.AppName").alias("app_name"),
            F.col("first._source.TotalDuration").alias("total_duration"),
            F.col("first.log_date").alias("log_date"),
        )
        earliest = batch.agg(F.min("log_date")).first()[0]
        if earliest:
            stored = _table(session, folder, "records", RECORDS).where(F.col("batch") != number)
            recent = stored.where(F.col("log_date") >= F.lit(earliest - dt.timedelta(days=repeat_days)))
            documents = documents.join(recent.select("doc_id"), "doc_id", "left_anti")
        _write(documents, folder, "records", number)
        landed = _table(session, folder, "records", RECORDS).where(F.col("batch") == number)
        usage_by_type(landed, config, unique=True).write.mode("overwrite").parquet(f"{folder}/usage/batch={number}")

    schema = T.StructType([*JSON_VIEW_SCHEMA.fields, T.StructField(BROKEN_LINE, T.StringType())])
    reader = spark.readStream.schema(schema).option("columnNameOfCorruptRecord", BROKEN_LINE).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.json(landing).withColumn("log_date", date_from_path(day_pattern))
    # What a broken line still gave is not to be trusted.
    whole = F.col(BROKEN_LINE).isNull()
    lines = lines.select(F.when(whole, F.col("_id")).alias("_id"), F.when(whole, F.col("_source")).alias("_source"), BROKEN_LINE, "log_date")
    return lines.writeStream.foreachBatch(land).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def _write(rows: DataFrame, folder: str, name: str, number: int) -> None:
    rows.write.mode("overwrite").partitionBy("log_date").parquet(f"{folder}/{name}/batch={number}")


def landed_records(spark: SparkSession, folder: str) -> DataFrame:
    """Each document once, with the day of the first file that held it."""
    return _table(spark, folder, "records", RECORDS).drop("batch")


def broken_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that could not be read, with their day."""
    return _table(spark, folder, "broken", BROKEN).drop("batch")


def landed_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Watch time per contract and type over all that was landed."""
    return _table(spark, folder, "usage", USAGE).groupBy("contract", "type").agg(F.sum("total_duration").alias("total_duration"))
