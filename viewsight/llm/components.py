"""Connected components of a graph given as links, by alternating star contraction.

Each round hangs every node on the smallest node known to be connected with it, first among
its larger neighbours, then among its smaller ones. It ends when the links no longer change:
then each links a node with the smallest node of its component. A node with very many links
is only ever aggregated (combined before the shuffle) and joined, never gathered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewsight.llm.stored import stored


def _to_larger(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _to_smaller(links: DataFrame) -> DataFrame:
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("m"))
    moved = down.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(least.withColumnRenamed("m", "b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (columns ``a``, ``b``; no NULLs).

    The component is its smallest node. A link of a node with itself counts for nothing.
    """
    links = stored(links.select("a", "b").where("a <> b").distinct(), "links")
    state = None
    while True:
        found = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == state:
            break
        state = found
        links = stored(_to_smaller(_to_larger(links)), "links")
    hung = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return hung.unionByName(hung.select(F.col("component").alias("node"), "component").distinct())
