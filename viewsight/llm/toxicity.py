"""Toxicity scores from the nearest labelled documents.

Terms are the beginnings of words, so that one insult is known in all its endings. Only terms that
tell labelled documents apart count. Each document is compared with labelled examples by the exact
cosine of their TF-IDF vectors, and its nearest examples vote with their cosines as weights. What
the votes of examples among each other were worth turns a document's vote into a probability. The
nearest examples are returned as evidence.

An inverted index finds the nearest examples. It keeps each term's largest weight in every block of
examples. These maxima bound the cosines of a block, and a search ends at the first block that can
no longer add a neighbour. Examples with equal vectors, such as copies, form one entry with the
counts of both labels, so no copied text outvotes the others.

Terms are chosen and examples taken from at most ``max_examples`` labelled documents, which also
bounds the index; document frequencies come from all documents. Of labelled texts that are nearly
the same only one counts, or else all words of a text with many copies would seem to tell labels apart.

Defined results: NULL, empty and unknown texts get the share of toxic examples among those without
any known term. Labels that are NULL or belong to no document count for nothing. Without labels
every score is 0.5. Texts of any length are read whole, in pieces that end between words. Repeated
documents are scored alike, each row on its own. An empty table gives no rows.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewsight.llm.arrays import mix, text_blocks, windows_of, words_of
from viewsight.llm.spelling import pieces
from viewsight.llm.stored import stored

MAX_EXAMPLES = 20_000
MAX_TERMS = 1_000
NEIGHBOURS = 10
THRESHOLD = 0.7

#: Letters of the beginnings that are terms. A blank closes a shorter word.
TERM_LENGTHS = range(3, 9)
#: Least likelihood ratio statistic of a term: chance gives it to one term in two million.
LEAST_EVIDENCE = 25.0
#: A term is so many times as common under one label as under the other. Frequent words differ less.
LEAST_RATIO = 3

#: Texts that share one of so many smallest hashes of word windows are taken for copies.
COPY_HASHES = 4
COPY_WINDOW = 5

BLOCK = 64
#: A search reads so many blocks first, then twice as many each time.
FIRST_BLOCKS = 4
HELD_TERMS = 500_000


# --------------------------------------------------------------------------- terms


def words_in(text: str | None) -> Counter:
    """How often each word stands in the text, in lower case."""
    found: Counter = Counter()
    words, between = re.compile(r"\w+"), re.compile(r"\W")
    text = (text or "").lower()
    for start, end in pieces(text, between):
        found.update(words.findall(text, start, end))
    return found


def _beginnings(word: str) -> list[str]:
    word += " "
    return [word[:k] for k in TERM_LENGTHS if k <= len(word)]


def _least_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, hashes): the smallest hash of the windows of each text, by several hash functions."""
    for batch in batches:
        for texts in text_blocks(batch.column(1)):
            words = words_of(texts, lower=True)
            first, window = windows_of(words, COPY_WINDOW)
            begins = np.searchsorted(words.text[first], np.arange(len(texts)))
            some = np.flatnonzero(np.diff(np.append(begins, len(first))))
            if len(some):
                least = [np.minimum.reduceat(mix(window ^ mix(np.uint64([seed]))), begins[some]) for seed in range(COPY_HASHES)]
                ids = batch.column(0).take(pa.array(some + texts.first))
                yield pa.record_batch({"id": ids, "hashes": pa.array(list(np.stack(least, 1).view(np.int64)))})


def copied(texts: DataFrame) -> set:
    """Ids of texts (id, text) that are nearly the same as one with a smaller id."""
    id_type = texts.schema["id"].dataType.simpleString()
    rows = texts.select("id", "text").mapInArrow(_least_windows, f"id {id_type}, hashes array<long>").collect()
    first: dict[tuple[int, int], object] = {}
    found = set()
    for id, hashes in sorted(rows):
        if any([first.setdefault(h, id) != id for h in enumerate(hashes)]):
            found.add(id)
    return found


def _labelled_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(term, toxic, n): in how many texts of either label each term stands."""
    counts: Counter = Counter()

    def table() -> pa.RecordBatch:
        terms, toxic = zip(*counts) if counts else ((), ())
        return pa.record_batch(
            {"term": pa.array(terms, pa.string()), "toxic": pa.array(toxic, pa.int32()), "n": pa.array(list(counts.values()), pa.int64())}
        )

    for batch in batches:
        for text, toxic in zip(batch.column(0), batch.column(1).to_pylist()):
            counts.update((term, toxic) for term in {t for word in words_in(text.as_py()) for t in _beginnings(word)})
            if len(counts) > HELD_TERMS:
                yield table()
                counts.clear()
    yield table()


def telling_terms(examples: DataFrame, max_terms: int) -> list[str]:
    """The terms of (text, toxic) whose presence goes most clearly with a label."""
    total = {r.toxic: r["count"] for r in examples.groupBy("toxic").count().collect()}
    if len(total) < 2:
        return []
    rows = sum(total.values())
    per_term = examples.mapInArrow(_labelled_terms, "term string, toxic int, n long").groupBy("term")
    counts = per_term.agg(*(F.sum(F.when(F.col("toxic") == y, F.col("n")).otherwise(0)).alias(f"n{y}") for y in (0, 1)))
    having = F.col("n0") + F.col("n1")

    def share(n, of, label):
        return F.when(n > 0, 2 * n * F.log(n * float(rows) / (of * total[label]))).otherwise(0.0)

    evidence = sum(
        share(F.col(f"n{y}"), having, y) + share(total[y] - F.col(f"n{y}"), rows - having, y) for y in (0, 1)
    )
    with_clean, with_toxic = F.col("n0") / total[0], F.col("n1") / total[1]
    apart = F.greatest(with_clean, with_toxic) >= LEAST_RATIO * F.least(with_clean, with_toxic)
    found = counts.withColumn("evidence", evidence).where(apart & (F.col("evidence") >= LEAST_EVIDENCE))
    return [r.term for r in found.orderBy(F.desc("evidence"), "term").limit(max_terms).collect()]


def _term_counts(terms: list[str]):
    """(row, terms, counts) of each text, with the terms numbered as listed."""
    number = {term: i for i, term in enumerate(terms)}
    starts = {term[:3] for term in terms}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, counts = [], []
            for text in batch.column(1):
                in_text: Counter = Counter()
                for word, n in words_in(text.as_py()).items() if terms else ():
                    if word[:3] in starts or len(word) < 3:
                        for term in _beginnings(word):
                            if term in number:
                                in_text[number[term]] += n
                ordered = sorted(in_text)
                found.append(ordered)
                counts.append([in_text[t] for t in ordered])
            yield pa.record_batch(
                {"id": batch.column(0), "terms": pa.array(found, pa.list_(pa.int32())), "counts": pa.array(counts, pa.list_(pa.int64()))}
            )

    return run


# --------------------------------------------------------------------------- nearest examples


def unit_vector(terms: np.ndarray, counts: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    weights = (1 + np.log(counts)) * rarity[terms]
    return weights / np.sqrt((weights**2).sum())


@dataclass
class Examples:
    """Distinct vectors of labelled documents as an inverted index with maxima per block."""

    rarity: np.ndarray
    #: Of each example: one document that has this vector, and how many have either label.
    ids: list
    labels: np.ndarray
    #: Postings by term, then example; those of term t in block b begin at ``starts[t, b]``.
    example: np.ndarray
    weight: np.ndarray
    starts: np.ndarray
    largest: np.ndarray

    @classmethod
    def of(cls, vectors: list[tuple], rarity: np.ndarray) -> Examples:
        """From (terms, counts, id, clean, toxic). Sorting brings alike vectors into one block."""
        vectors = sorted(vectors, key=lambda v: (v[0], v[1]))
        blocks = -(-len(vectors) // BLOCK)
        number = np.repeat(np.arange(len(vectors)), [len(v[0]) for v in vectors])
        term = np.concatenate([np.array(v[0], np.int64) for v in vectors] or [np.zeros(0, np.int64)])
        weight = np.concatenate([unit_vector(np.array(v[0]), np.array(v[1]), rarity) for v in vectors] or [np.zeros(0)])
        order = np.lexsort((number, term))
        number, term, weight = number[order], term[order], weight[order]
        cell = term * blocks + number // BLOCK
        largest = np.zeros(len(rarity) * blocks)
        np.maximum.at(largest, cell, weight)
        starts = np.searchsorted(cell, np.arange(len(rarity) * blocks + 1))
        starts = np.stack([starts[:-1], starts[1:]], 1).reshape(len(rarity), blocks, 2)
        labels = np.array([v[3:] for v in vectors], float).reshape(-1, 2)
        return cls(rarity, [v[2] for v in vectors], labels, number, weight, starts, largest.reshape(len(rarity), blocks))

    def nearest(self, terms: np.ndarray, counts: np.ndarray, k: int, without: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` examples of the largest cosines above zero, and these; ties in index order."""
        vector = unit_vector(terms, counts, self.rarity)
        bound = vector @ self.largest[terms]
        best, cosines = np.zeros(0, np.int64), np.zeros(0)
        order = np.argsort(-bound, kind="stable")
        order = order[: np.count_nonzero(bound > 0)]
        seen, step = 0, FIRST_BLOCKS
        # The margin covers rounding, and equal cosines are all seen.
        while seen < len(order) and (len(best) < k or bound[order[seen]] >= cosines[-1] - 1e-9):
            found, sums = self._cosines(terms, vector, np.sort(order[seen : seen + step]))
            seen, step = seen + step, 2 * step
            other = found != without
            best, cosines = np.concatenate([best, found[other]]), np.concatenate([cosines, sums[other]])
            top = np.lexsort((best, -np.round(cosines, 9)))[:k]
            best, cosines = best[top], cosines[top]
        return best, cosines

    def _cosines(self, terms: np.ndarray, vector: np.ndarray, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Examples of these blocks that share a term with the vector, and their cosines."""
        first, end = np.moveaxis(self.starts[terms[:, None], blocks], 2, 0)
        length = (end - first).ravel()
        posting = np.repeat(first.ravel() - np.cumsum(length) + length, length) + np.arange(length.sum())
        parts = self.weight[posting] * np.repeat(vector, (end - first).sum(1))
        place = np.repeat(np.tile(np.arange(len(blocks)) * BLOCK, len(terms)), length) + self.example[posting] % BLOCK
        sums = np.bincount(place, parts, len(blocks) * BLOCK)
        found = np.flatnonzero(sums)
        return blocks[found // BLOCK] * BLOCK + found % BLOCK, sums[found]

    def vote(self, best: np.ndarray, cosines: np.ndarray, usual: float) -> float:
        """Share of label 1 among neighbours weighted by cosine; the usual share counts as one more."""
        labels = self.labels[best] / self.labels[best].sum(1, keepdims=True)
        return float((cosines @ labels[:, 1] + usual) / (cosines.sum() + 1))


def calibration(votes: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve that turns votes into shares of label 1.

    ``labels`` has how many examples of either label gave each vote. One more example of the other
    label, spread over each side, keeps the curve finite where votes separate the labels.
    """
    clean, toxic = labels.sum(0)
    if not clean or not toxic:
        return 1.0, 0.0
    target = (labels @ np.array([1 / (clean + 2), (toxic + 1) / (toxic + 2)])) / labels.sum(1)
    x = np.stack([np.log(votes / (1 - votes)), np.ones(len(votes))], 1)
    curve = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ curve))
        slope = x.T @ (labels.sum(1) * (target - p)) - 1e-3 * (curve - [1.0, 0.0])
        bend = (x.T * (labels.sum(1) * p * (1 - p))) @ x + 1e-3 * np.eye(2)
        step = np.linalg.solve(bend, slope)
        curve = curve + step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < 1e-9:
            break
    return max(float(curve[0]), 0.0), float(curve[1])


# --------------------------------------------------------------------------- scores


def toxicity(
    docs: DataFrame, labels: DataFrame, id: str = "doc_id", max_examples: int = MAX_EXAMPLES, max_terms: int = MAX_TERMS
) -> DataFrame:
    """(id, score, evidence) for each document of (id, text), learnt from (id, toxic) with 0 and 1."""
    texts = docs.select(F.col(id).alias("id"), "text")
    usable = labels.where(F.col("toxic").isin(0, 1)).groupBy(F.col(id).alias("id")).agg(F.max("toxic").cast("int").alias("toxic"))
    # Any documents will do, so those of the smallest hashes: the choice is the same in every run.
    known = usable.join(texts.select("id").distinct(), "id", "left_semi")
    chosen = stored(known.orderBy(F.xxhash64("id"), "id").limit(max_examples), "labelled")
    examples = stored(texts.join(F.broadcast(chosen), "id"), "labelled-texts")
    copies = examples.sparkSession.createDataFrame([(i,) for i in copied(examples)], examples.select("id").schema)
    chosen = stored(chosen.join(F.broadcast(copies), "id", "left_anti"), "examples")
    terms = telling_terms(examples.join(F.broadcast(chosen.select("id")), "id").select("text", "toxic"), max_terms)

    id_type = texts.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, terms array<int>, counts array<long>"
    vectors = stored(texts.mapInArrow(_term_counts(terms), schema), "term-counts")
    frequency = np.zeros(len(terms))
    for r in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        frequency[r.term] = r["count"]
    rarity = np.log(1 + vectors.count() / np.maximum(frequency, 1))

    per_vector = (
        vectors.join(F.broadcast(chosen), "id")
        .groupBy("terms", "counts")
        .agg(F.min("id").alias("id"), F.count(F.when(F.col("toxic") == 0, 1)).alias("clean"), F.count(F.when(F.col("toxic") == 1, 1)).alias("toxic"))
        .collect()
    )
    blank = [(r.clean, r.toxic) for r in per_vector if not r.terms]
    clean, toxic = blank[0] if blank else (0, 0)
    unknown = (toxic + 1) / (clean + toxic + 2)
    examples = Examples.of([tuple(r) for r in per_vector if r.terms], rarity)

    asked = [(np.array(r.terms), np.array(r.counts), (r.clean, r.toxic), r.id) for r in per_vector if r.terms]
    number = {example: i for i, example in enumerate(examples.ids)}
    votes = [examples.vote(*examples.nearest(t, c, NEIGHBOURS, number[i]), unknown) for t, c, _, i in asked]
    slope, offset = calibration(np.array(votes), np.array([y for _, _, y, _ in asked], float)) if asked else (1.0, 0.0)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, evidence = [], []
            for terms, counts in zip(batch.column(1), batch.column(2)):
                best, cosines = np.zeros(0, np.int64), np.zeros(0)
                score = unknown
                if len(terms):
                    best, cosines = examples.nearest(terms.values.to_numpy(), counts.values.to_numpy(), NEIGHBOURS)
                    vote = examples.vote(best, cosines, unknown)
                    score = 1 / (1 + np.exp(-slope * np.log(vote / (1 - vote)) - offset))
                scores.append(float(score))
                evidence.append(
                    [
                        {"id": examples.ids[e], "cosine": float(c), "toxic": float(examples.labels[e, 1] / examples.labels[e].sum())}
                        for e, c in zip(best, cosines)
                    ]
                )
            kind = pa.list_(pa.struct([("id", batch.schema.field(0).type), ("cosine", pa.float64()), ("toxic", pa.float64())]))
            yield pa.record_batch({id: batch.column(0), "score": scores, "evidence": pa.array(evidence, kind)})

    evidence = f"array<struct<id: {id_type}, cosine: double, toxic: double>>"
    return vectors.mapInArrow(scored, f"{id} {id_type}, score double, evidence {evidence}")


def toxicity_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's score and the examples behind it, without the labels of a third of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out)
    scores = toxicity(spark.read.parquet(f"{data_dir}/documents.parquet"), labels)
    predicted = (F.col("score") >= THRESHOLD).cast("int")
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted"), "evidence")
