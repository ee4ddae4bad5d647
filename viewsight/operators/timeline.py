"""Looking back along each key's own timeline, also when one key holds a large share of all rows.

A window over a key sorts all its rows in one task. Here each key's time is cut into hours. The
last known value is looked up within the hour, and what an hour starts with comes from a small
table of the hours before: it has one row per key and hour, so its window grows with the length
of the log and not with the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def hour_of(time: str | Column) -> Column:
    """The clock hour of a timestamp without time zone, whatever the session's zone.

    Hours are numbered from 1970 on. Rows without a time share the lowest number.
    """
    return F.coalesce(24 * F.unix_date(F.to_date(time)) + F.hour(time), F.lit(-(1 << 31)))


def in_hours(rows: DataFrame, key: str, time: str) -> DataFrame:
    """The rows with their clock hour as ``_hour``, those of one key and hour in one partition.

    Steps that group by both, ``last_known`` among them, then need no shuffle of the rows.
    """
    return rows.withColumn("_hour", hour_of(time)).repartition(key, "_hour")


def last_known(
    rows: DataFrame, key: str, time: str, value: Column, out: str, order: Sequence[str] = (), before: bool = False
) -> DataFrame:
    """Add ``out``: the latest ``value`` that isn't NULL, of the same key, up to each row.

    Rows follow one another by ``time``, then by the columns in ``order``, which must tell rows
    of one moment apart where their order matters. With ``before``, a row's own value doesn't
    count. Neither key nor time may be NULL. Rows of ``in_hours`` keep their ``_hour``.
    """
    dealt = "_hour" in rows.columns
    rows = (rows if dealt else in_hours(rows, key, time)).withColumn("_value", value)
    last = F.max(F.when(F.col("_value").isNotNull(), F.struct(time, *order, "_value")))["_value"]
    hours = rows.groupBy(key, "_hour").agg(last.alias("_last"))
    earlier = Window.partitionBy(key).orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = hours.select(key, "_hour", F.last("_last", ignorenulls=True).over(earlier).alias("_carried"))
    within = Window.partitionBy(key, "_hour").orderBy(time, *order)
    within = within.rowsBetween(Window.unboundedPreceding, -1 if before else 0)
    # Looked up before the join, which then needs no sort of its own.
    found = (
        rows.withColumn("_value", F.last("_value", ignorenulls=True).over(within))
        .join(carried, [key, "_hour"])
        .withColumn(out, F.coalesce("_value", "_carried"))
        .drop("_value", "_carried")
    )
    return found if dealt else found.drop("_hour")
