"""Lines that many sites share, removed from their documents.

How far a line spreads is the number of distinct sites that carry it. A HyperLogLog sketch
per line hash, merged by aggregation, tells the lines of clearly enough sites. All others
that are on more than one site are counted exactly.

Lines are compared without the white space around them, short ones like all others; only
blank ones always stay. Defined results: a NULL text stays NULL, a NULL site is a
site of its own, repeated rows are each cleaned. Rows without an id count for the spread of
their lines, but stay as they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewsight.llm.arrays import SubstringHash, Texts, text_blocks, words_of
from viewsight.llm.bit_filter import has_bit, may_be_in, member_bits
from viewsight.llm.stored import stored

MIN_SITES = 5
#: Standard error of the sketches, and how far above the threshold an estimate is trusted.
SKETCH_ERROR = 0.14
TRUSTED = 2.0


def lines_of(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, begin, end and hash of the lines that are not blank; ends are before the line feed."""
    data = texts.data
    starts = np.unique(np.concatenate([texts.offsets[:-1], np.flatnonzero(data == 10) + 1]))
    starts = starts[starts < len(data)]
    ends = np.append(starts[1:], len(data))[: len(starts)]
    ends = ends - (data[ends - 1] == 10)
    hashes = SubstringHash(data)
    words = words_of(texts, hashes=hashes)
    first, after = np.searchsorted(words.start, starts), np.searchsorted(words.start, ends)
    told = after > first
    starts, ends, first, after = starts[told], ends[told], first[told], after[told]
    return np.searchsorted(texts.offsets, starts, "right") - 1, starts, ends, hashes.of(words.start[first], words.end[after - 1])


def lines_by(docs: DataFrame, keys: list[str], bits=None) -> DataFrame:
    """Distinct (keys, line) within each block of texts; with ``bits``, of lines that pass."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_blocks(batch.column("text")):
                text, _, _, line = lines_of(texts)
                if bits is not None:
                    passed = has_bit(bits.value, line.view(np.int64))
                    text, line = text[passed], line[passed]
                rows = batch.select(keys).take(pa.array(text + texts.first))
                table = pa.Table.from_arrays([*rows.columns, pa.array(line.view(np.int64))], [*keys, "line"])
                yield from table.group_by([*keys, "line"]).aggregate([]).to_batches()

    types = ", ".join(f"{k} {docs.schema[k].dataType.simpleString()}" for k in keys)
    return docs.select("text", *keys).mapInArrow(run, f"{types}, line bigint")


def shared_lines(docs: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """(line) for every line hash found on at least ``min_sites`` sites, from (site, text)."""
    place = F.xxhash64("site")
    spread = lines_by(docs, ["site"]).groupBy("line").agg(F.approx_count_distinct("site", SKETCH_ERROR).alias("sites"), F.min(place).alias("lowest"), F.max(place).alias("highest"))
    spread = stored(spread.where((F.col("lowest") < F.col("highest")) | F.lit(min_sites < 2)).select("line", "sites"), "line-spread")
    near = spread.where(F.col("sites") < min_sites * TRUSTED).select("line")
    bits = docs.sparkSession.sparkContext.broadcast(member_bits(near))
    exact = lines_by(docs, ["site"], bits).distinct().groupBy("line").agg(F.count("*").alias("sites")).where(F.col("sites") >= min_sites)
    return spread.where(F.col("sites") >= min_sites * TRUSTED).select("line").unionByName(exact.join(near, "line", "left_semi").select("line"))


def cleaned():
    """A text without some lines, and how many went."""

    def run(column: pa.Array, cuts: pa.Array) -> pa.Array:
        out = []
        for i in range(len(column)):
            (texts,) = text_blocks(column.slice(i, 1))
            _, start, end, line = lines_of(texts)
            gone = np.isin(line.view(np.int64), np.array(cuts[i].as_py() or [], np.int64))
            keep = np.ones(len(texts.data), bool)
            for a, b in zip(start[gone], end[gone]):
                keep[a : b + 1] = False
            text = texts.data[keep].tobytes().decode()
            if gone.any() and len(keep) and not keep[-1]:
                text = text.removesuffix("\n")  # what is now the last line ends the text
            out.append((text, int(gone.sum())))
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(zip(*out) if out else ((), ()), (pa.string(), pa.int64()))], ["text", "n_removed"])

    return F.arrow_udf(run, "text string, n_removed bigint")


def without_shared_lines(docs: DataFrame, min_sites: int = MIN_SITES, id_column: str = "doc_id", text_column: str = "text", site_column: str = "source") -> DataFrame:
    """(doc_id, text, n_removed) of every document."""
    docs = docs.select(F.col(id_column).alias("doc_id"), F.xxhash64(text_column).alias("version"), F.coalesce(F.col(site_column).cast("string"), F.lit("")).alias("site"), F.col(text_column).alias("text"))
    lines = stored(shared_lines(docs, min_sites), "shared-lines")
    bits = docs.sparkSession.sparkContext.broadcast(member_bits(lines))
    found = lines_by(docs.where("doc_id is not null"), ["doc_id", "version"], bits).distinct().join(lines, "line")
    cuts = stored(found.groupBy("doc_id", "version").agg(F.collect_list("line").alias("lines")), "line-cuts")
    touched = F.col("doc_id").isNotNull() & F.coalesce(may_be_in(cuts.select("doc_id"), "doc_id"), F.lit(False)) & F.col("text").isNotNull()
    cut = docs.where(touched).join(cuts, ["doc_id", "version"], "left").select("doc_id", cleaned()("text", "lines").alias("c"))
    return docs.where(~touched).select("doc_id", "text", F.lit(0).cast("bigint").alias("n_removed")).unionByName(cut.select("doc_id", "c.text", "c.n_removed"))


def without_shared_lines_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document of the ``documents`` table without the lines that many sources share."""
    return without_shared_lines(spark.read.parquet(f"{data_dir}/documents.parquet"))
