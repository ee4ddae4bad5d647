"""Mixing sources to target weights over a tree such as domain, language, source.

A token budget flows from the root to the leaves. Siblings share it by weight, none gets
more than its documents can give in the allowed epochs, and what one falls short of goes to
its siblings first. Only when all of them are full does the rest go to their parent's
siblings. A leaf then takes whole epochs of its documents, and of one more epoch the first
documents in that epoch's own seeded order, up to its budget. By default a mixture has as
many tokens as its documents, so that only the weights decide what is left out.

The tree and its budgets are small tables; texts are read, never shuffled, as long as the
table of leaves is small enough for Spark to broadcast.

Defined results: documents without words are never taken. A NULL branch is a branch of its
own. Repeated ids are taken or left together, so they may exceed the budget by their size.
An empty table gives an empty mixture.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewsight.llm.stored import stored

WORD = r"[^\x20\x09-\x0D]+"
#: A sibling without a given weight has its tokens to this power: small ones gain.
SIZE_POWER = 0.5
#: Parts of a seeded order that are summed before any document is looked at.
BUCKETS = 1 << 14

#: Branches of the documents table.
LEVELS = ("domain", "lang", "source")
WEIGHTS = {"lang": {"en": 0.55, "fr": 0.15, "de": 0.15, "es": 0.15}}


def n_tokens(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def seeded(seed: int, epoch: Column, doc_id: Column) -> Column:
    """Place of a document in an epoch's order, from 0 up to 2**62."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), epoch.cast("bigint"), doc_id), 2)


def share_out(siblings: DataFrame, parent: Sequence[str]) -> DataFrame:
    """Fill ``budget``: each row's part of its parent's ``given``, by ``weight`` up to ``room``."""
    order = Window.partitionBy(*parent).orderBy(F.col("room") / F.col("weight"), "branch")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    all_of_them = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.col("given") - F.coalesce(F.sum("room").over(before), F.lit(0.0))
    weights = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    return (
        siblings.withColumn("level", left / weights)
        .withColumn("level", F.first(F.when(F.col("level") * F.col("weight") < F.col("room"), F.col("level")), ignorenulls=True).over(all_of_them))
        .withColumn("budget", F.coalesce(F.least(F.col("level") * F.col("weight"), "room"), "room"))
        .drop("level")
    )


def budgets(leaves: DataFrame, levels: Sequence[str], weights: Mapping[str, Mapping[str, float]], budget: float, max_epochs: int) -> DataFrame:
    """The leaves (levels, ``tokens``) with their ``budget``, at most ``budget`` times all tokens."""
    total = leaves.agg((F.lit(float(budget)) * F.sum("tokens")).alias("given"))
    tree = total
    for depth, level in enumerate(levels):
        path, parent = list(levels[: depth + 1]), list(levels[:depth])
        nodes = leaves.groupBy(*path).agg(F.sum("tokens").cast("double").alias("size"))
        own = F.lit(None).cast("double")
        for name, weight in weights.get(level, {}).items():
            own = F.when(F.col(level) == name, F.lit(float(weight))).otherwise(own)
        nodes = nodes.select(
            *path,
            F.col(level).alias("branch"),
            (F.col("size") * max_epochs).alias("room"),
            F.coalesce(own, F.pow("size", F.lit(SIZE_POWER)) if not weights.get(level) else F.lit(min(weights[level].values()))).alias("weight"),
        )
        joined = nodes.join(tree, parent) if parent else nodes.join(F.broadcast(tree))
        tree = share_out(joined, parent).select(*path, F.col("budget").alias("given"))
    return leaves.join(tree.withColumnRenamed("given", "budget"), list(levels))


def mixture(
    docs: DataFrame,
    branches: Mapping[str, Column],
    weights: Mapping[str, Mapping[str, float]],
    budget: float = 1.0,
    max_epochs: int = 4,
    seed: int = 1,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Columns ``doc`` (the whole row), ``epoch`` and ``tokens``: a row each time a document is taken."""
    levels = list(branches)
    keyed = docs.select(
        F.struct(*[docs[c] for c in docs.columns]).alias("doc"),
        docs[id_column].alias("id"),
        docs[text_column].alias("text"),
        *[F.coalesce(c.cast("string"), F.lit("")).alias(name) for name, c in branches.items()],
    )
    measured = stored(keyed.select("id", *levels, n_tokens(F.col("text")).alias("tokens")).where("tokens > 0"), "measured")
    leaves = measured.groupBy(*levels).agg(F.sum("tokens").alias("tokens"))
    plan = budgets(leaves, levels, weights, budget, max_epochs)
    plan = plan.withColumn("epochs", F.floor(F.col("budget") / F.col("tokens") + 1e-9)).withColumn("rest", F.greatest(F.col("budget") - F.col("epochs") * F.col("tokens"), F.lit(0.0)))
    plan = stored(plan.select(*levels, "epochs", "rest"), "budgets")

    # Where the last epoch of a leaf ends: first the part of its order, then the document.
    width = (1 << 62) // BUCKETS
    placed = measured.join(plan, levels).where("rest >= 1").withColumn("place", seeded(seed, F.col("epochs"), F.col("id")))
    placed = placed.withColumn("bucket", F.expr(f"place div {width}"))
    sums = placed.groupBy(*levels, "bucket").agg(F.sum("tokens").alias("sum"), F.first("rest").alias("rest"))
    before = Window.partitionBy(*levels).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    last = sums.withColumn("before", F.coalesce(F.sum("sum").over(before), F.lit(0))).where("before < rest and before + sum >= rest")
    in_bucket = Window.partitionBy(*levels).orderBy("place").rangeBetween(Window.unboundedPreceding, -1)
    ends = (
        placed.select(*levels, "bucket", "place", "tokens")
        .join(last.select(*levels, "bucket", "rest", "before"), [*levels, "bucket"])
        .withColumn("before", F.col("before") + F.coalesce(F.sum("tokens").over(in_bucket), F.lit(0)))
        .where("before < rest")
        .groupBy(*levels)
        .agg(F.max("place").alias("end"))
    )
    plan = stored(plan.join(ends, levels, "left").withColumn("end", F.coalesce("end", F.lit(-1))), "mixture-plan")
    times = F.col("epochs") + (seeded(seed, F.col("epochs"), F.col("id")) <= F.col("end")).cast("int")
    return (
        keyed.join(plan, levels)
        .withColumn("tokens", n_tokens(F.col("text")))
        .where("tokens > 0")
        .withColumn("times", times)
        .where("times > 0")
        .select("doc", "tokens", *levels, F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("times") - 1)).alias("epoch"))
    )


def document_branches(docs: DataFrame, domains: Mapping[str, str] | None = None) -> dict[str, Column]:
    """Domain, language and source. ``domains`` names the domain of each source; others, and all
    sources without such a table, belong to the domain "other"."""
    domain = F.lit("other")
    if domains:
        known = F.create_map(*[F.lit(x) for pair in domains.items() for x in pair])
        domain = F.coalesce(F.try_element_at(known, F.coalesce(docs["source"], F.lit(""))), domain)
    return {"domain": domain, "lang": docs["lang"], "source": docs["source"]}


def mixed_documents(
    docs: DataFrame,
    budget: float = 1.0,
    max_epochs: int = 4,
    domains: Mapping[str, str] | None = None,
    weights: Mapping[str, Mapping[str, float]] = WEIGHTS,
) -> DataFrame:
    """The mixture of a table of documents, in the same columns."""
    return mixture(docs, document_branches(docs, domains), weights, budget, max_epochs).select("doc.*")


def mixture_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents of the ``documents`` table are taken, in which epoch."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return mixture(docs, document_branches(docs), WEIGHTS).select("doc.doc_id", *LEVELS, "tokens", "epoch")
