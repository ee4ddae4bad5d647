"""Spelling variants: rare words that are one edit away from a much more frequent word.

Near words are found with asymmetric chunks. One word of a pair gives two disjoint chunks, its
halves; the other gives the grams that stand where such a chunk may stand. A single edit hits
one half and leaves the other whole, moved by at most one place. So the join of chunks and
grams loses no pair, and an edit distance settles each one it finds.

Common halves, such as the ending ``-ation``, would gather very many words. Each half
therefore also takes along one half of the damaged side: again, one of the two is whole. The
words that still share a key differ in a quarter of their length, so no key is hot.

Defined results: NULL and empty texts have no words. A text of any length is read in pieces that
end between words. Repeated documents count again. An empty table gives no rows.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewsight.llm.stored import stored

LETTERS = "A-Za-zÀ-ÿ"
#: Words of fewer code points are left out: nearly all of them are near some other word.
MIN_LENGTH = 7
MIN_COUNT = 2
#: A form is this many times as frequent as its variant, or more.
RATIO = 10

PIECE = 1 << 20
HELD_WORDS = 200_000


def pieces(text: str, between: re.Pattern) -> Iterator[tuple[int, int]]:
    """Spans that cover the text and end where ``between`` matches."""
    start = 0
    while start < len(text):
        gap = between.search(text, start + PIECE)
        end = gap.start() if gap else len(text)
        yield start, end
        start = end


def _count_words(min_length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = re.compile(f"[{LETTERS}]{{{min_length},}}")
        between = re.compile(f"[^{LETTERS}]")
        counts: Counter = Counter()

        def table() -> pa.RecordBatch:
            return pa.record_batch({"word": pa.array(list(counts), pa.string()), "n": pa.array(list(counts.values()), pa.int64())})

        for batch in batches:
            for value in batch.column(0).cast(pa.large_binary()):
                # bytes.lower() changes A-Z only.
                text = (value.as_py() or b"").lower().decode()
                for start, end in pieces(text, between):
                    counts.update(words.findall(text, start, end))
                    if len(counts) > HELD_WORDS:
                        yield table()
                        counts.clear()
        yield table()

    return run


def word_counts(docs: DataFrame, text: str = "text", min_length: int = MIN_LENGTH) -> DataFrame:
    """(word, n): runs of letters of at least ``min_length`` code points, A-Z in lower case."""
    counted = docs.select(F.col(text).alias("text")).mapInArrow(_count_words(min_length), "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def _keys(length: Column, longer: int) -> Column:
    """Keys of the chunks of a word of ``length``, read off a word that is ``longer`` by 0 or 1.

    The word falls into four quarters, two for each half. Key i holds the half that lacks
    quarter i, and the other quarter of the damaged half. What follows the edit is shifted.
    """
    half = F.floor(length / 2).cast("int")
    cuts = [F.lit(0), F.floor(half / 2).cast("int"), half, half + F.floor((length - half) / 2).cast("int"), length]
    keys = []
    for i in range(4):
        before = F.substring(F.col("word"), F.lit(1), cuts[i])
        after = F.substring(F.col("word"), cuts[i + 1] + longer + 1, length)
        keys.append(F.xxhash64(F.lit(i), length, before, after))
    return F.array(*keys)


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, near_n): every word of (word, n) with every other one edit away."""
    length = F.length("word")
    chunks = words.select("word", "n", F.explode(_keys(length, 0)).alias("key"))
    shorter = words.where(length > 1).select("word", "n", F.explode(_keys(length - 1, 1)).alias("key"))
    grams = chunks.withColumn("same", F.lit(True)).unionByName(shorter.withColumn("same", F.lit(False)))
    a, b = chunks.alias("a"), grams.alias("b")
    once = ~F.col("b.same") | (F.col("a.word") < F.col("b.word"))
    one_edit = F.levenshtein("a.word", "b.word", 1) == 1
    pairs = (
        a.join(b, (F.col("a.key") == F.col("b.key")) & once & one_edit)
        .select(F.col("a.word").alias("a"), F.col("a.n").alias("a_n"), F.col("b.word").alias("b"), F.col("b.n").alias("b_n"))
        .distinct()
    )
    sides = F.array(
        F.struct(F.col("a").alias("word"), F.col("b").alias("near"), F.col("b_n").alias("near_n")),
        F.struct(F.col("b").alias("word"), F.col("a").alias("near"), F.col("a_n").alias("near_n")),
    )
    return pairs.select(F.inline(sides))


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) for every word of (word, form): where following its forms ends.

    Each round doubles the length of the jumps. A form is ``RATIO`` times as frequent as the word
    before it, so a chain is short and never closes.
    """
    jumps = stored(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        ahead = jumps.select(F.col("word").alias("root"), F.col("root").alias("_further"))
        longer = jumps.join(ahead, "root", "left")
        if longer.where("_further is not null").isEmpty():
            return jumps
        jumps = stored(longer.select("word", F.coalesce("_further", "root").alias("root")), "word-roots")


def spelling_variants(counts: DataFrame, min_count: int = MIN_COUNT, ratio: int = RATIO) -> DataFrame:
    """One row per word of (word, n) that occurs ``min_count`` times or more.

    ``form`` is the most frequent word one edit away (ties: the smallest), if it occurs at least
    ``ratio`` times as often, and ``form_n`` its count. ``root`` is where following the forms
    ends: the word itself without a form. ``n_near`` counts all words one edit away.
    """
    if ratio < 2:
        raise ValueError("a form must be more frequent than its variants: ratio must be 2 or more")
    words = stored(counts.where(F.col("word").isNotNull() & (F.col("n") >= min_count)).select("word", "n"), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("word")))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    frequent = -F.col("best.less") >= ratio * F.col("n")
    found = words.join(near, "word", "left").select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(frequent, F.col("best.word")).alias("form"),
        F.when(frequent, -F.col("best.less")).alias("form_n"),
    )
    found = stored(found, "spelling-variants")
    roots = _roots(found.where("form is not null"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
