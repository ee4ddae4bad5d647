"""Removed bytes equal those of a plain search over all strings, on made-up texts."""

import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from viewsight.llm.repeats import PIECE, compare, without_repeats


def plain(texts, length):
    seen, kept = set(), {}
    for doc_id, text in sorted(texts.items()):
        data = (text or "").encode()
        gone = [False] * len(data)
        for i in range(len(data) - length + 1):
            string = data[i : i + length]
            if string in seen:
                gone[i : i + length] = [True] * length
            seen.add(string)
        spans = sum(g and not b for g, b in zip(gone, [False, *gone]))
        kept[doc_id] = (len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone) if not g))
    return kept


@pytest.mark.parametrize("common", [10_000, 2])
def test_equals_plain_search(spark, common):
    rng = random.Random(3)
    prose = lambda n: " ".join("".join(rng.choices("aeinorstü", k=rng.randint(1, 8))) for _ in range(n))
    passages = [prose(n) for n in (18, 25, 60, 200)]
    texts = {0: None, 1: "", 2: "short", 3: "ab" * 400, 4: "x" * 99, 5: "x" * 100, 6: "x" * 101, 7: "x" * 500}
    for i in range(10, 90):
        parts = [prose(rng.randint(0, 60))]
        for _ in range(rng.randint(0, 3)):
            passage = rng.choice(passages)
            cut = rng.randint(0, 40)
            parts += [passage[cut:], prose(rng.randint(0, 20))]
        texts[i] = rng.choice(["", " ", "\n"]).join(parts)
    texts[90], texts[91] = texts[20], texts[21] + "!"
    rows = [(i, t, 0) for i, t in texts.items()] + [(90, texts[90], 1), (None, texts[20], 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, version int").repartition(6)
    found = without_repeats(docs, common=common).collect()
    expected = plain(texts, 100)
    expected[None] = (len(texts[20].encode()), 0, 0, texts[20].encode())
    assert len(found) == len(rows)
    for r in found:
        assert (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) == expected[r.doc_id], r.doc_id
    assert without_repeats(docs.where("false")).count() == 0


def test_comparing_many_pieces_takes_little_memory():
    rng, per_batch = np.random.default_rng(5), 5_000

    def batches():
        for i in range(0, 100_000, per_batch):
            row = np.arange(i, i + per_batch)
            pieces = [rng.bytes(120) for _ in range(per_batch // 2)]
            columns = [np.full(per_batch, PIECE, np.int8), row // 2, row % 2, row * 0, row * 0, row * 0 + 120]
            both = pa.array([p for p in pieces for _ in range(2)], pa.binary())
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns), both], ["kind", "place", "doc_id", "version", "begin", "end", "piece"])

    tracemalloc.start()
    spans = list(compare(batches(), 100))
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    found = [tuple(s.values()) for batch in spans for s in batch.to_pylist()]
    assert found == [(1, 0, 0, 120)] * 50_000
    assert most < 200 << 20
