"""Intermediate tables in the folder that all executors share.

A stored table cuts the lineage: after a lost executor Spark reads files instead of running
everything again. Each run writes to a new folder under ``spark.checkpoint.dir``. The files
stay there, since results may be read later; clear that folder as for any checkpoint.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from viewsight.session import checkpoint_root


def fresh_folder(spark: SparkSession, name: str) -> str:
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"


def stored(table: DataFrame, name: str) -> DataFrame:
    """The table, written as Parquet and read again."""
    folder = fresh_folder(table.sparkSession, name)
    table.write.parquet(folder)
    return table.sparkSession.read.schema(table.schema).parquet(folder)
