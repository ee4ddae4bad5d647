"""Sinks for finished tables: a relational warehouse over JDBC, or Parquet folders.

Both expose the same three operations (append, replace, read), so a job can be pointed at
a database in production and at a folder in a test without changing its code. Connection
details are always arguments; nothing here names a host, database or account.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from viewsight.session import checkpoint_root

_TABLE_NAME = re.compile(r"^[a-z_][a-z0-9_]*$")


def warehouse_table_name(name: str) -> str:
    """The caller's table name, lower-cased and trimmed, checked to be a plain identifier."""
    clean = name.strip().lower()
    if not _TABLE_NAME.match(clean):
        raise ValueError(f"not a plain table name: {name!r}")
    return clean


@dataclass(frozen=True)
class JdbcWarehouse:
    """A relational warehouse reached over JDBC (for example MySQL).

    ``options`` carries any further JDBC writer options, such as ``batchsize`` or
    ``createTableColumnTypes``. ``read_options`` are for reading alone: ``partitionColumn``,
    ``lowerBound``, ``upperBound`` and ``numPartitions`` read a large table in parallel.
    """

    url: str
    driver: str
    user: str | None = None
    password: str | None = None
    options: dict[str, str] = field(default_factory=dict)
    read_options: dict[str, str] = field(default_factory=dict)

    def _conn(self) -> dict[str, str]:
        conn = {"url": self.url, "driver": self.driver, **self.options}
        if self.user is not None:
            conn["user"] = self.user
        if self.password is not None:
            conn["password"] = self.password
        return conn

    def write(self, df: DataFrame, table: str, mode: str) -> None:
        writer = df.write.format("jdbc").options(**self._conn()).option("dbtable", table)
        if mode == "overwrite":
            # Keep the table's definition and grants; only its rows are replaced.
            writer = writer.option("truncate", "true")
        writer.mode(mode).save()

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        reader = spark.read.format("jdbc").options(**self._conn(), **self.read_options)
        return reader.option("dbtable", table).load()


@dataclass(frozen=True)
class FolderWarehouse:
    """Tables stored as Parquet folders under one root folder."""

    root: str

    def path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}"

    def write(self, df: DataFrame, table: str, mode: str) -> None:
        df.write.mode(mode).parquet(self.path(table))

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        return spark.read.parquet(self.path(table))


Warehouse = JdbcWarehouse | FolderWarehouse


def append_table(df: DataFrame, warehouse: Warehouse, name: str) -> str:
    """Append rows to a warehouse table; rerunning appends them again. Returns the table."""
    table = warehouse_table_name(name)
    warehouse.write(df, table, "append")
    return table


def replace_table(df: DataFrame, warehouse: Warehouse, name: str, key: tuple[str, ...] = ()) -> str:
    """Make a warehouse table hold exactly ``df``: rows of keys that are produced again are
    replaced and keys no longer produced disappear, so reruns are idempotent.

    The rows are computed into the checkpoint folder first. If that fails, or if two rows
    share a ``key``, the table stays as it was.
    """
    table = warehouse_table_name(name)
    checkpoint_root(df.sparkSession)
    df = df.checkpoint()
    if key and not df.groupBy(*key).count().where("count > 1").isEmpty():
        raise ValueError(f"several rows for one {key} in {table}")
    warehouse.write(df, table, "overwrite")
    return table


def read_table(spark: SparkSession, warehouse: Warehouse, name: str) -> DataFrame:
    return warehouse.read(spark, warehouse_table_name(name))
