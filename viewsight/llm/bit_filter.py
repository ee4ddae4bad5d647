"""A test for membership in a large set, of one size however large the set is.

It passes every member and some others, more of them the larger the set, so it only thins
out rows ahead of a join that decides.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

BITS = 1 << 25
CHUNK = 1 << 18


def member_bits(places: DataFrame, size: int = BITS) -> np.ndarray:
    """The bits of all values in the only column of a table, as bytes.

    Executors make them in chunks, so the driver receives ``size`` bits and nothing else.
    """

    def chunk_bits(chunk: pa.Table) -> pa.Table:
        bits = np.zeros(CHUNK, np.uint8)
        bits[chunk["bit"].to_numpy() % CHUNK] = 1
        return pa.table({"chunk": chunk["chunk"][:1], "bits": pa.array([np.packbits(bits, bitorder="little").tobytes()], pa.binary())})

    bit = F.pmod("place", F.lit(size)).alias("bit")
    found = places.toDF("place").where("place is not null").select(bit).distinct().withColumn("chunk", F.expr(f"bit div {CHUNK}"))
    bits = np.zeros(size // 8, np.uint8)
    for row in found.groupBy("chunk").applyInArrow(chunk_bits, "chunk bigint, bits binary").collect():
        at = row["chunk"] * CHUNK // 8
        bits[at : at + CHUNK // 8] = np.frombuffer(row["bits"], np.uint8)
    return bits


def has_bit(bits: np.ndarray, places: np.ndarray) -> np.ndarray:
    bit = places.astype(np.int64) % (8 * len(bits))
    return (bits[bit // 8] >> (bit % 8).astype(np.uint8)) & np.uint8(1) == 1


def may_be_in(table: DataFrame, column: str) -> Column:
    """A condition on ``column``: true for each of its values in ``table``."""
    known = table.sparkSession.sparkContext.broadcast(member_bits(table.select(F.xxhash64(column))))

    def run(places: pa.Array) -> pa.Array:
        return pa.array(has_bit(known.value, places.to_numpy(zero_copy_only=False)))

    return F.arrow_udf(run, BooleanType())(F.xxhash64(column))
