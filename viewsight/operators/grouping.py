"""Per-group selection operators that stay safe when one group holds a large share of rows.

A window over a hot key puts the whole group into one sorted task; a hash aggregate is
combined on the map side first. So the favourite of a group is taken with an aggregate
(``min`` of a struct whose first field is the negated measure), and the list of ties is
taken with an aggregate plus an equi-join that adaptive execution can split when skewed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewsight.session import checkpoint_root


def top_item_per_group(
    df: DataFrame,
    keys: Sequence[str],
    measure: str,
    item: str,
    item_alias: str | None = None,
) -> DataFrame:
    """One row per group: the item with the largest non-negative ``measure``.

    Ties go to the smallest item in code-point order. The measure must be a
    non-negative integer (counts, durations), so negating it cannot overflow.
    """
    best = F.min(F.struct((-F.col(measure)).alias("neg"), F.col(item).alias("item")))
    return df.groupBy(*keys).agg(best.alias("_best")).select(
        *keys,
        F.col("_best.item").alias(item_alias or item),
        (-F.col("_best.neg")).alias(measure),
    )


def tied_top_items(
    df: DataFrame, keys: Sequence[str], measure: str
) -> DataFrame:
    """All rows of ``df`` whose measure equals the largest measure of their group."""
    best = df.groupBy(*keys).agg(F.max(measure).alias("_max"))
    return df.join(best, list(keys), "inner").where(F.col(measure) == F.col("_max")).drop("_max")


def top_k_per_group(
    df: DataFrame,
    partition: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """The first ``k`` rows of each partition in ``order``, numbered 1..k without gaps.

    A ``row_number`` filter next to its window lets Spark keep only the local top k of
    every partition before the shuffle, so each group sends at most k rows per task.
    """
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def top_k_global(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of the whole table, numbered 1..k.

    ``orderBy().limit()`` becomes a per-partition top-k merged in one place, so only
    k rows per partition move; the numbering then runs over those k rows only.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def number_rows(df: DataFrame, order: Sequence[Column], out: str = "rank") -> DataFrame:
    """All rows, numbered 1..n in ``order`` without sorting them in one task.

    Rows are dealt into ranges, numbered within each, and moved on by the rows of the ranges
    before. The ranges are checkpointed, so both steps see the same ones.
    """
    checkpoint_root(df.sparkSession)
    ranges = df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()).checkpoint()
    # One row per range, so this window is small.
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = ranges.groupBy("_range").agg(F.count("*").alias("_n"))
    before = before.select("_range", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    return ranges.join(before, "_range").withColumn(out, F.col("_before") + within).drop("_range", "_before")
