"""Nearest dictionary key within a small edit distance, without comparing all pairs.

Cut a key into one piece more than edits are allowed: each edit spoils at most one piece, so
one stands unchanged in every close string, shifted by at most as many characters as there are
edits. Pieces of keys meet equal parts of queries in an equi-join, and only the pairs that meet
are measured with Spark's own ``levenshtein``. So no close pair is missed. A key has
``max_distance`` + 1 pieces and a query a fixed number of parts, however long they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _piece(length: Column, number: Column, pieces: int) -> tuple[Column, Column]:
    """Where a piece of a string of this length begins (from 0) and ends."""
    cut = lambda i: F.floor(i * length / pieces).cast("int")
    return cut(number), cut(number + 1)


def key_pieces(text: Column, max_distance: int) -> Column:
    """Array of (length of the text, number of the piece, piece)."""

    def piece(number: Column) -> Column:
        begin, end = _piece(F.length(text), number, max_distance + 1)
        return F.struct(F.length(text).alias("length"), number.alias("number"), F.substring(text, begin + 1, end - begin).alias("piece"))

    return F.transform(F.sequence(F.lit(0), F.lit(max_distance)), piece)


def query_parts(text: Column, max_distance: int) -> Column:
    """Array of all (length, number, piece) that a key within ``max_distance`` may share."""
    n = F.length(text)
    shifts = F.sequence(F.lit(-max_distance), F.lit(max_distance))

    def parts(length: Column, number: Column) -> Column:
        begin, end = _piece(length, number, max_distance + 1)
        inside = F.filter(shifts, lambda s: (begin + s >= 0) & (end + s <= n))
        return F.transform(
            inside,
            lambda s: F.struct(length.alias("length"), number.alias("number"), F.substring(text, begin + s + 1, end - begin).alias("piece")),
        )

    numbers = F.sequence(F.lit(0), F.lit(max_distance))
    lengths = F.sequence(F.greatest(n - max_distance, F.lit(0)), n + max_distance)
    return F.array_distinct(F.flatten(F.transform(lengths, lambda length: F.flatten(F.transform(numbers, lambda i: parts(length, i))))))


def nearest_within(
    queries: DataFrame,
    keys: DataFrame,
    max_distance: int = 2,
) -> DataFrame:
    """For each query, the nearest key within ``max_distance`` edits, ties to the smallest
    key; queries with no key that close are left out.

    ``queries`` has (query, query_form) and ``keys`` has (key, key_form); distances are
    measured between the forms. Returns (query, key, distance).
    """
    q = queries.select("query", "query_form", F.explode(query_parts(F.col("query_form"), max_distance)).alias("shared"))
    k = keys.select("key", "key_form", F.explode(key_pieces(F.col("key_form"), max_distance)).alias("shared"))
    distance = F.levenshtein("query_form", "key_form", max_distance)
    # Pairs that meet in several pieces are measured each time, which is cheaper than a shuffle.
    measured = q.join(k, "shared").withColumn("distance", distance).where("distance >= 0")
    best = measured.groupBy("query").agg(F.min(F.struct("distance", "key")).alias("b"))
    return best.select("query", F.col("b.key").alias("key"), F.col("b.distance").cast("int").alias("distance"))
