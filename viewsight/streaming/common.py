"""Shared pieces of the streaming jobs: file-stream sources and tables of changed rows.

Sources read a landing folder of Parquet (or, for viewing records, JSON) files with a declared schema; the file source
records which files it has taken in the query's checkpoint, so a restart resumes after the
last committed batch and never reads a file twice.

Results are kept in stateful aggregations, whose state lives in the checkpoint too. A
micro-batch writes only the rows it changed, in a folder of its own number, and the newest row
of each key counts (``current_rows``). A batch shows once it is noted as done, so readers never
see half of one, and a batch that runs again after a failure replaces its own rows. Every
``SNAPSHOT_EVERY`` batches all current rows are written together, which bounds what is read.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from viewsight.sources.readers import (
    JSON_VIEW_SCHEMA,
    RAW_SEARCH_SCHEMA,
    RAW_VIEW_SCHEMA,
    date_from_path,
    flatten_view_logs,
)

#: Batches after which all current rows are written together.
SNAPSHOT_EVERY = 30


def _file_stream(
    spark: SparkSession, schema, landing: str, max_files_per_trigger: int | None, file_format: str = "parquet"
) -> DataFrame:
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.format(file_format).load(landing)


def view_log_stream(
    spark: SparkSession, landing: str, max_files_per_trigger: int | None = None, file_format: str = "parquet"
) -> DataFrame:
    """Viewing records landing as Parquet or daily JSON files, flattened like the batch reader.

    A JSON record's day comes from its file name; without an arrival time of its own it
    counts as arrived at the start of that day.
    """
    if file_format == "json":
        raw = _file_stream(spark, JSON_VIEW_SCHEMA, landing, max_files_per_trigger, file_format)
        raw = raw.withColumn("log_date", date_from_path())
        arrived = F.coalesce("ingested_at", F.col("log_date").cast("timestamp_ntz"))
        return flatten_view_logs(raw.withColumn("ingested_at", arrived))
    return flatten_view_logs(_file_stream(spark, RAW_VIEW_SCHEMA, landing, max_files_per_trigger))


def search_log_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Search events landing as Parquet files, with the batch reader's column names."""
    raw = _file_stream(spark, RAW_SEARCH_SCHEMA, landing, max_files_per_trigger)
    return raw.select(
        F.col("eventID").alias("event_id"),
        F.col("datetime").alias("event_time"),
        F.col("user_id").cast("string").alias("user_id"),
        F.col("keyword"),
        F.col("category").alias("action"),
        F.col("log_date"),
    )


def with_event_watermark(df: DataFrame, column: str, delay: str) -> DataFrame:
    """Watermark on a date or a timestamp without time zone (watermarks need a zoned one)."""
    return df.withColumn("_wm", F.col(column).cast("timestamp")).withWatermark("_wm", delay)


def drop_copies_in_stream(df: DataFrame, key: str, column: str, delay: str) -> DataFrame:
    """Drop re-sent copies of a row across micro-batches.

    Copies repeat the whole row, so they share ``column``; ids are remembered for ``delay``
    of its time and then forgotten, which bounds the state.
    """
    return with_event_watermark(df, column, delay).dropDuplicatesWithinWatermark([key])


def _latest(spark: SparkSession, table_path: str, before: int | None = None) -> tuple[int | None, int | None]:
    """Numbers of the last batch that is done and of the snapshot that it builds on."""
    done = spark.read.schema("snapshot bigint, batch bigint").parquet(f"{table_path}/done")
    if before is not None:
        done = done.where(F.col("batch") < before)
    last = done.agg(F.max(F.struct("batch", "snapshot"))).first()[0]
    return (last.batch, last.snapshot) if last else (None, None)


def _newest_rows(spark: SparkSession, table_path: str, keys: Sequence[str], last: int, snapshot: int | None) -> DataFrame:
    rows = spark.read.parquet(f"{table_path}/changes").where(F.col("batch") <= last)
    if snapshot is not None:
        older = spark.read.parquet(f"{table_path}/snapshots").where(F.col("batch") == snapshot)
        rows = rows.where(F.col("batch") > snapshot).unionByName(older)
    values = [c for c in rows.columns if c not in (*keys, "batch")]
    newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch").alias("newest"))
    return newest.select(*keys, *[F.col(f"newest.{c}").alias(c) for c in values])


def current_rows(spark: SparkSession, table_path: str, keys: Sequence[str]) -> DataFrame:
    """The newest row of each key in a table kept by ``run_updates``."""
    last, snapshot = _latest(spark, table_path)
    if last is None:
        raise ValueError(f"no batch has been written to {table_path} yet")
    return _newest_rows(spark, table_path, keys, last, snapshot)


def write_changes(table_path: str, keys: Sequence[str], snapshot_every: int = SNAPSHOT_EVERY) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` writer that adds a batch's rows to the table at ``table_path``."""

    def write(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        batch.write.mode("overwrite").parquet(f"{table_path}/changes/batch={number}")
        snapshot = _latest(spark, table_path, before=number)[1] if number else None
        if (number + 1) % snapshot_every == 0:
            rows = _newest_rows(spark, table_path, keys, number, snapshot)
            rows.write.mode("overwrite").parquet(f"{table_path}/snapshots/batch={number}")
            snapshot = number
        done = spark.range(1).select(F.lit(snapshot).cast("bigint").alias("snapshot"))
        done.write.mode("overwrite").parquet(f"{table_path}/done/batch={number}")

    return write


def run_updates(
    result: DataFrame,
    keys: Sequence[str],
    table_path: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start a query that writes the rows of ``result`` that each batch changed.

    A table belongs to one checkpoint; a new checkpoint needs a new table.
    ``available_now`` processes every landed file and stops, which suits scheduled
    refreshes; otherwise the query keeps running on ``processing_time`` triggers.
    """
    writer = (
        result.writeStream.outputMode("update")
        .foreachBatch(write_changes(table_path.rstrip("/"), keys))
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
