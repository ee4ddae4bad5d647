"""Quality rules as a bitmask ledger.

Every rule is evaluated once per document. The ledger keeps the measurements and one bit
per failed rule, so a policy (a named, versioned set of rules) is a mask: applying another
version, or asking what a rule costs, reads the ledger and never the texts again.

Defined results: a NULL, empty or blank text has zero measurements and fails ``too_short``;
repeated rows are judged one by one; extra columns are left alone. An empty table gives an
empty ledger.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from viewsight.llm.arrays import SubstringHash, mix, running, text_blocks, windows_of, words_of

REPEAT_WINDOW = 8
SYMBOLS = b"#*$%&|<>"

MEASURES = (
    "n_words",  # runs without white space
    "word_chars",  # code points in words
    "n_symbols",  # characters of SYMBOLS
    "n_dup_lines",  # lines with a word that equal an earlier line
    "n_repeat_words",  # words in 8-word windows found twice or more
    "n_lines",  # lines with a word
    "n_echo_words",  # words equal to the word before
    "n_shouts",  # exclamation marks
    "n_upper",  # A-Z
    "n_lower",  # a-z
)


def measure_block(texts) -> dict[str, np.ndarray]:
    data, n = texts.data, len(texts)
    hashes = SubstringHash(data)
    words = words_of(texts, hashes=hashes)
    per_text = np.diff(words.offsets)
    in_word = np.zeros(len(data) + 1, np.int8)
    in_word[words.start] += 1
    in_word[words.end] -= 1
    inside = np.cumsum(in_word[:-1], dtype=np.int8).astype(bool)

    # Windows: one found twice in a text marks all its words.
    first, window = windows_of(words, REPEAT_WINDOW)
    key = mix(window ^ mix(words.text[first].astype(np.uint64)))
    order = np.argsort(key)
    same = key[order][1:] == key[order][:-1]
    twice = np.zeros(len(key), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    marks = np.zeros(len(words.hash) + 1, np.int64)
    np.add.at(marks, first[twice], 1)
    np.add.at(marks, first[twice] + REPEAT_WINDOW, -1)
    repeated = running(np.cumsum(marks[:-1]) > 0)

    # Lines: cut at line feeds and at the ends of texts.
    breaks = np.flatnonzero(data == 10)
    starts = np.unique(np.concatenate([texts.offsets[:-1], breaks + 1]))
    starts = starts[starts < len(data)]
    ends = np.append(starts[1:], len(data))[: len(starts)]
    fed = data[ends - 1] == 10
    worded = np.searchsorted(words.start, ends) > np.searchsorted(words.start, starts)
    starts, ends = starts[worded], (ends - fed)[worded]
    line_text = np.searchsorted(texts.offsets, starts, "right") - 1
    line_key = mix(hashes.of(starts, ends) ^ mix(line_text.astype(np.uint64)))
    fresh = np.zeros(len(line_key), bool)
    fresh[np.unique(line_key, return_index=True)[1]] = True

    echo = np.zeros(len(words.hash), bool)
    echo[1:] = (words.hash[1:] == words.hash[:-1]) & (words.text[1:] == words.text[:-1])
    of_words = lambda sums: sums[words.offsets[1:]] - sums[words.offsets[:-1]]
    return {
        "n_words": per_text,
        "word_chars": texts.per_text(inside & ((data & 0xC0) != 0x80)),
        "n_symbols": texts.per_text(np.isin(data, np.frombuffer(SYMBOLS, np.uint8))),
        "n_dup_lines": np.bincount(line_text[~fresh], minlength=n),
        "n_repeat_words": of_words(repeated),
        "n_lines": np.bincount(line_text, minlength=n),
        "n_echo_words": of_words(running(echo)),
        "n_shouts": texts.per_text(data == ord("!")),
        "n_upper": texts.per_text((data >= 65) & (data <= 90)),
        "n_lower": texts.per_text((data >= 97) & (data <= 122)),
    }


def measure_texts(column: pa.Array) -> pa.Array:
    blocks = [measure_block(texts) for texts in text_blocks(column)]
    columns = [np.concatenate([b[name] for b in blocks]) if blocks else np.zeros(0) for name in MEASURES]
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], list(MEASURES))


def measures(text: Column) -> Column:
    """All measurements of a text as one struct, in one pass."""

    def run(column: pa.Array) -> pa.Array:
        return measure_texts(column)

    return F.arrow_udf(run, StructType([StructField(m, LongType()) for m in MEASURES]))(text)


#: Rule name -> does a document with these measurements fail it? A rule's bit is its place
#: in this table: add new rules at the end and never reuse a place.
RULES: dict[str, Callable[[Column], Column]] = {
    "too_short": lambda m: m.n_words < 20,
    "repeated_passages": lambda m: 100 * m.n_repeat_words > 30 * m.n_words,
    "symbols": lambda m: 100 * m.n_symbols > 20 * m.n_words,
    "repeated_lines": lambda m: 100 * m.n_dup_lines > 50 * m.n_lines,
    "echoed_words": lambda m: 100 * m.n_echo_words > 30 * m.n_words,
    "shouting": lambda m: (100 * m.n_shouts > 30 * m.n_words) & (2 * m.n_upper > m.n_lower),
    "word_length": lambda m: (m.word_chars < 2 * m.n_words) | (m.word_chars > 20 * m.n_words),
}

#: Policy version -> rules that reject a document.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("too_short", "repeated_passages"),
    "v1": tuple(RULES),
}


def mask(rules: tuple[str, ...]) -> int:
    names = list(RULES)
    return sum(1 << names.index(r) for r in rules)


def failed_bits(measured: Column) -> Column:
    bits = [F.when(fails(measured), F.lit(1 << i)).otherwise(F.lit(0)) for i, fails in enumerate(RULES.values())]
    total = bits[0]
    for bit in bits[1:]:
        total = total.bitwiseOR(bit)
    return total.cast("bigint")


def rule_ledger(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, ``measured`` (struct) and ``failed`` (rule bits)."""
    measured = docs.select(F.col(id_column), measures(F.col(text_column)).alias("measured"))
    return measured.withColumn("failed", failed_bits(F.col("measured")))


def passes(failed: Column, policy: str) -> Column:
    return failed.bitwiseAND(F.lit(mask(POLICIES[policy]))) == 0


def ablations(ledger: DataFrame, policy: str) -> DataFrame:
    """Per rule of a policy: documents failing it, and documents only it rejects.

    ``n_only`` is what dropping the rule would bring back. The ledger is first counted per
    distinct bitmask, so the rules are compared on a handful of rows.
    """
    masks = ledger.groupBy(F.col("failed").bitwiseAND(F.lit(mask(POLICIES[policy]))).alias("failed")).agg(F.count("*").alias("n"))
    rules = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(mask((r,))).alias("bit")) for r in POLICIES[policy]]))
    hit = F.col("r.bit").bitwiseAND(F.col("failed")) != 0
    return (
        masks.withColumn("r", rules)
        .groupBy("r.rule")
        .agg(
            F.coalesce(F.sum(F.when(hit, F.col("n"))), F.lit(0)).alias("n_failed"),
            F.coalesce(F.sum(F.when(F.col("failed") == F.col("r.bit"), F.col("n"))), F.lit(0)).alias("n_only"),
        )
    )


def keep_good(docs: DataFrame, policy: str = "v1", text_column: str = "text") -> DataFrame:
    """The documents that pass a policy, with all their columns."""
    return docs.where(passes(failed_bits(measures(F.col(text_column))), policy))


def quality_ledger_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements and verdict for every document of the ``documents`` table."""
    ledger = rule_ledger(spark.read.parquet(f"{data_dir}/documents.parquet"))
    m = F.col("measured")
    return ledger.select(
        "doc_id",
        m.n_words.alias("n_words"),
        *[m[name].alias(name) for name in ("word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        (~passes(F.col("failed"), "base")).alias("base_failed"),
        passes(F.col("failed"), "v1").alias("kept"),
        F.col("failed").alias("failed_rules"),
    )
