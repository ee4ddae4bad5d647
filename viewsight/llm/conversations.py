"""Training texts from logged conversations, without snapshots of longer ones.

A chat that goes on is often logged again after each answer. A hash rolls over the turns of
every conversation; where the whole hash of one equals the hash of another at the same turn,
and that one goes on, the first is only a snapshot and is left out. Of equal conversations
the smallest id stays. The rest is rendered.

Turns are compared and rendered in parts of ``PART_TURNS``, so that a long conversation is spread
over tasks. Only its finished parts meet in one row, which Spark limits to 2 GB.

Defined results: a NULL turn number counts as -1, a NULL role or text as empty; rows
without a conversation id are left out, repeated rows count once. Different rows of the
same turn number all stay, ordered by role and text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

PART_TURNS = 256
TURN = "<|{role}|>\n{text}<|end|>\n"


def rendered(template: str, role: Column, text: Column) -> Column:
    before, after = template.split("{role}")
    between, end = after.split("{text}")
    return F.concat(F.lit(before), role, F.lit(between), text, F.lit(end))


def clean_turns(turns: DataFrame) -> DataFrame:
    return (
        turns.where("conv_id is not null")
        .select(
            "conv_id",
            F.coalesce("turn", F.lit(-1)).cast("bigint").alias("turn"),
            F.coalesce("role", F.lit("")).alias("role"),
            F.coalesce("text", F.lit("")).alias("text"),
        )
        .withColumn("part", F.floor(F.col("turn") / PART_TURNS))
    )


def rolling_hashes(turns: DataFrame) -> DataFrame:
    """(conv_id, turn, h1, h2, last): hashes of all up to each turn, and is it the last one?"""
    names = ("h1", "h2")
    own = [F.xxhash64(F.lit(seed), "turn", "role", "text").alias(h) for seed, h in enumerate(names)]
    rows = turns.select("conv_id", "part", "turn", *own).distinct()
    by_turn = rows.groupBy("conv_id", "part", "turn").agg(*[F.bit_xor(h).alias(h) for h in names])
    parts = by_turn.groupBy("conv_id", "part").agg(*[F.bit_xor(h).alias(f"all_{h}") for h in names], F.max("turn").alias("end"))
    along = Window.partitionBy("conv_id").orderBy("part")
    parts = parts.select(
        "conv_id",
        "part",
        *[F.coalesce(F.bit_xor(f"all_{h}").over(along.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias(f"before_{h}") for h in names],
        F.when(F.lead("part").over(along).isNull(), F.col("end")).alias("end"),
    )
    within = Window.partitionBy("conv_id", "part").orderBy("turn").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return by_turn.join(parts, ["conv_id", "part"]).select(
        "conv_id", "turn", *[F.bit_xor(h).over(within).bitwiseXOR(F.col(f"before_{h}")).alias(h) for h in names], F.coalesce(F.col("turn") == F.col("end"), F.lit(False)).alias("last")
    )


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """(conv_id) of the conversations that no other one continues or repeats."""
    hashes = rolling_hashes(clean_turns(turns))
    whole = hashes.where("last").groupBy("turn", "h1", "h2").agg(F.min("conv_id").alias("conv_id"))
    going_on = hashes.where("not last").select("turn", "h1", "h2").distinct()
    return whole.join(going_on, ["turn", "h1", "h2"], "left_anti").select("conv_id")


def chat_texts(turns: DataFrame, template: str = TURN) -> DataFrame:
    """(conv_id, n_turns, text) of every maximal conversation, turns in order."""
    kept = clean_turns(turns).join(maximal_conversations(turns), "conv_id", "left_semi").distinct()
    rows = F.array_sort(F.collect_list(F.struct("turn", "role", "text")))
    parts = kept.groupBy("conv_id", "part").agg(rows.alias("rows"))
    text = F.array_join(F.transform("rows", lambda r: rendered(template, r["role"], r["text"])), "")
    parts = parts.select("conv_id", "part", F.size("rows").cast("bigint").alias("n_turns"), text.alias("text"))
    whole = parts.groupBy("conv_id").agg(F.sum("n_turns").alias("n_turns"), F.array_sort(F.collect_list(F.struct("part", "text"))).alias("parts"))
    return whole.select("conv_id", "n_turns", F.array_join("parts.text", "").alias("text"))


def chat_texts_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rendered conversations of the whole ``conversations`` table."""
    return chat_texts(spark.read.parquet(f"{data_dir}/conversations.parquet"))
