"""Exact and approximate quantiles of a numeric column, computed without a single-task merge.

Spark's ``percentile_disc`` merges a map of every distinct value in one task, which does not
hold for hundreds of millions of customers. The exact operator here instead:

1. takes approximate quantiles (Greenwald-Khanna, rank error ``1/accuracy``) at ``p`` minus
   and plus a margin, which bracket the exact answer;
2. in one more pass counts the values below each bracket and groups the values inside it;
3. walks the small bracket in order to the 1-based position ``ceil(p * n)``.

Only the bracketed values (a small fraction of the input) meet in one task, and all steps
are lazy DataFrame operations tied together with scalar subqueries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_ACCURACY = 10_000


def approx_quantiles(
    df: DataFrame,
    column: str,
    probs: Sequence[float],
    names: Sequence[str],
    accuracy: int = DEFAULT_ACCURACY,
    count_name: str = "n",
) -> DataFrame:
    """One row: approximate quantiles (rank error at most ``n / accuracy``) and the exact
    number of non-NULL values."""
    x = F.col(column)
    agg = df.agg(
        F.percentile_approx(x, list(probs), accuracy).alias("_q"),
        F.count(x).alias(count_name),
    )
    return agg.select(
        *[F.col("_q")[i].cast("double").alias(name) for i, name in enumerate(names)],
        F.col(count_name),
    )


def exact_quantiles(
    df: DataFrame,
    column: str,
    probs: Sequence[float],
    names: Sequence[str],
    accuracy: int = DEFAULT_ACCURACY,
    count_name: str = "n",
) -> DataFrame:
    """One row: discrete quantiles (the value at 1-based position ``ceil(p * n)`` of the
    ``n`` non-NULL values in ascending order) and ``n``. NULL quantiles when ``n`` is 0."""
    x = F.col(column)
    values = df.select(x.alias("x")).where(F.col("x").isNotNull())

    # Pass 1: size and brackets. A margin of three times the rank error keeps the exact
    # answer strictly inside; a bracket touching 0 or 1 is left open on that side.
    margin = 3.0 / accuracy
    lo_p = [p - margin for p in probs]
    hi_p = [p + margin for p in probs]
    ask = sorted({min(max(v, 0.0), 1.0) for v in lo_p + hi_p})
    stats = values.agg(
        F.count("*").alias("n"),
        F.percentile_approx("x", ask, accuracy).alias("q"),
    )
    bound_fields = []
    for i, (lo, hi) in enumerate(zip(lo_p, hi_p)):
        lo_v = F.lit(None) if lo <= 0 else F.col("q")[ask.index(lo)]
        hi_v = F.lit(None) if hi >= 1 else F.col("q")[ask.index(hi)]
        k = F.when(F.col("n") > 0, F.ceil(F.lit(probs[i]) * F.col("n")))
        bound_fields += [lo_v.alias(f"lo{i}"), hi_v.alias(f"hi{i}"), k.alias(f"k{i}")]
    # The bounds enter once, as a scalar subquery carried along as a column, so the first
    # pass runs once however many places read it.
    bounds = stats.select(F.struct(F.col("n"), *bound_fields).alias("b")).scalar()
    with_bounds = values.select("x", bounds.alias("b"))

    # Pass 2: for each quantile, values below the bracket collapse into one NULL-keyed
    # group; values inside it are grouped by value. Values above it are dropped. The
    # target position k and the size n ride along as constant grouping keys.
    entries = []
    for i in range(len(probs)):
        lo, hi = F.col(f"b.lo{i}"), F.col(f"b.hi{i}")
        below = lo.isNotNull() & (F.col("x") < lo)
        above = hi.isNotNull() & (F.col("x") > hi)
        entries.append(
            F.when(
                ~above,
                F.struct(
                    F.lit(i).alias("i"),
                    F.when(~below, F.col("x")).alias("v"),
                    F.col(f"b.k{i}").alias("k"),
                    F.col("b.n").alias("n"),
                ),
            )
        )
    bracketed = (
        with_bounds.select(F.explode(F.array(*entries)).alias("e"))
        .where(F.col("e").isNotNull())
        .groupBy(F.col("e.i").alias("i"), F.col("e.v").alias("v"), F.col("e.k").alias("k"), F.col("e.n").alias("n"))
        .agg(F.count("*").alias("c"))
    )

    # Pass 3: running count inside each (small) bracket, from the count below it.
    w = Window.partitionBy("i").orderBy(F.col("v").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    picked = (
        bracketed.withColumn("run", F.sum("c").over(w))
        .where(F.col("v").isNotNull() & (F.col("run") >= F.col("k")))
        .groupBy("i", "n")
        .agg(F.min("v").alias("v"))
    )
    return picked.agg(
        *[
            F.max(F.when(F.col("i") == i, F.col("v"))).cast("double").alias(name)
            for i, name in enumerate(names)
        ],
        F.coalesce(F.max("n"), F.lit(0)).cast("bigint").alias(count_name),
    )


def exact_quantiles_by(
    df: DataFrame, group: str, column: str, probs: Sequence[float], names: Sequence[str], accuracy: int = DEFAULT_ACCURACY
) -> DataFrame:
    """``exact_quantiles`` for each value of ``group``; groups without values have no row.

    The brackets of all groups are broadcast, so ``group`` must have few values by its nature,
    as the days of a month have.
    """
    values = df.select(group, F.col(column).alias("x")).where("x is not null")
    margin = 3.0 / accuracy
    ask = [min(max(p + side, 0.0), 1.0) for p in probs for side in (-margin, margin)]
    stats = values.groupBy(group).agg(F.count("*").alias("n"), F.percentile_approx("x", ask, accuracy).alias("q"))
    brackets = [
        F.struct(
            F.lit(i).alias("i"),
            F.col("q")[2 * i].alias("low"),
            F.col("q")[2 * i + 1].alias("high"),
            F.ceil(F.lit(p) * F.col("n")).alias("k"),
        )
        for i, p in enumerate(probs)
    ]
    brackets = stats.select(group, F.explode(F.array(*brackets)).alias("b")).select(group, "b.*")
    # Values below a bracket are only counted, under a NULL.
    counts = (
        values.join(F.broadcast(brackets), group)
        .where("x <= high")
        .groupBy(group, "i", "k", F.when(F.col("x") >= F.col("low"), F.col("x")).alias("v"))
        .agg(F.count("*").alias("c"))
    )
    upwards = Window.partitionBy(group, "i").orderBy(F.col("v").asc_nulls_first())
    reached = counts.withColumn("run", F.sum("c").over(upwards)).where("v is not null and run >= k")
    found = [F.min(F.when(F.col("i") == i, F.col("v"))).cast("double").alias(name) for i, name in enumerate(names)]
    return reached.groupBy(group).agg(*found)
