"""Byte strings that occur earlier in the corpus, removed from whole texts.

A byte goes if it lies in a string of ``LENGTH`` bytes that also starts earlier: in a
document of a smaller id, or earlier in the same one. Strings are judged on the input, so
the first occurrence of each always stays whole.

Sorting every suffix would move many times the corpus. Instead each string is told by its
anchor, the 32-byte piece in it with the smallest hash. Equal strings have equal anchors at
equal places, and neighbouring strings mostly share theirs. Only pieces of text around
anchors that occur twice are exchanged, by anchor, and all strings in them compared.

A passage in a third of all documents would bring as many pieces to one task. So repeats
within a block of text are settled where they are found, and only the earliest piece moves.
Anchors with more than ``COMMON`` pieces even then are split into their strings, which are
exchanged by their own hash and compared one after the other, without holding a group.

Defined results: NULL and empty texts stay empty. Rows of one id and text count as one
document, and each loses the same bytes. Rows without an id are neither compared nor cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewsight.llm.arrays import SubstringHash, Texts, mix, text_blocks
from viewsight.llm.bit_filter import has_bit, may_be_in, member_bits
from viewsight.llm.stored import stored

LENGTH = 100
ANCHOR = 32
ANCHOR_BITS = 1 << 26
#: Different pieces of text at one anchor that are still compared together.
COMMON = 10_000
#: Bits of a place in a block; the others order the pieces.
PLACE_BITS = np.uint64(28)
#: Bytes of text pieces that are compared at a time. Comparing takes some 30 times as much memory.
COMPARED_BYTES = 2 << 20
#: What an exchanged row holds: a piece of text at an anchor, one string, or a known repeat.
PIECE, STRING, REPEAT = 0, 1, 2
EXCHANGED = "kind tinyint, place bigint, doc_id bigint, version bigint, begin bigint, end bigint, piece binary"
SPAN = ["doc_id", "version", "begin", "end"]


def anchors(texts: Texts, hashes: SubstringHash, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For every anchor: its text, the first and last string it stands for, and its hash."""
    count = len(texts.data) - ANCHOR + 1
    none = np.zeros(0, np.int64)
    if count <= 0:
        return none, none, none, none.astype(np.uint64)
    at = np.arange(count)
    piece = hashes.of(at, at + ANCHOR)
    least = piece >> PLACE_BITS << PLACE_BITS | at.astype(np.uint64)
    span, wanted = 1, length - ANCHOR + 1
    while span < wanted:  # the smallest of the next 1, 2, 4, ... pieces, then of all wanted
        step = min(span, wanted - span)
        least = np.minimum(least[: len(least) - step], least[step:])
        span += step
    sizes = np.diff(texts.offsets)
    starts = np.maximum(sizes - length + 1, 0)
    text = np.repeat(np.arange(len(texts)), starts)
    start = np.arange(len(text)) - np.repeat(np.cumsum(starts) - starts, starts) + texts.offsets[text]
    if not len(start):
        return none, none, none, none.astype(np.uint64)
    anchor = (least[start] & np.uint64((1 << int(PLACE_BITS)) - 1)).astype(np.int64)
    first = np.flatnonzero(np.append(True, (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])))
    last = np.append(first[1:], len(start)) - 1
    return text[first], start[first], start[last], piece[anchor[first]]


def runs(covered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begins and ends of the stretches of true values."""
    edges = np.diff(np.concatenate([[0], covered.astype(np.int8), [0]]))
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


def later_strings(doc: np.ndarray, start: np.ndarray, pieces: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, begin and end of the repeats in text pieces that hold all strings of some anchors.

    Rows come in order of document and start, so strings are numbered as they follow in the
    corpus, and the smallest number of equal strings is the first occurrence.
    """
    sizes = np.array([len(p) for p in pieces])
    ends = np.cumsum(sizes)
    strings = sizes - length + 1
    row = np.repeat(np.arange(len(pieces)), strings)
    place = np.arange(len(row)) - np.repeat(np.cumsum(strings) - strings, strings)
    at = place + (ends - sizes)[row]
    string = SubstringHash(np.frombuffer(b"".join(pieces), np.uint8)).of(at, at + length)
    where = start[row] + place
    order = np.argsort(string)
    heads = np.flatnonzero(np.append(True, string[order[1:]] != string[order[:-1]]))
    first = np.empty(len(row), np.int64)
    first[order] = np.repeat(np.minimum.reduceat(order, heads), np.diff(np.append(heads, len(row))))
    later = np.flatnonzero((doc[row] != doc[row[first]]) | (where != where[first]))
    cut = np.flatnonzero(np.append(True, (later[1:] != later[:-1] + 1) | (row[later[1:]] != row[later[:-1]])))
    if not len(later):
        return row[:0], where[:0], where[:0]
    lasts = later[np.append(cut[1:], len(later)) - 1]
    return row[later[cut]], where[later[cut]], where[lasts] + length


def starts_later(key: np.ndarray, doc: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Which rows come after another row of the same key, in order of document and start?"""
    order = np.lexsort((start, doc, key))
    heads = np.flatnonzero(np.append(True, key[order[1:]] != key[order[:-1]])) if len(key) else order
    first = np.empty(len(key), np.int64)
    first[order] = np.repeat(order[heads], np.diff(np.append(heads, len(key))))
    return (doc != doc[first]) | (start != start[first])


def compared_pieces(held: list[pa.RecordBatch], length: int) -> pa.RecordBatch:
    """Repeats among all pieces of some anchors, which come in order of document and start."""
    table = pa.Table.from_batches(held)
    doc, version = table["doc_id"].to_numpy(), table["version"].to_numpy()
    row, begin, end = later_strings(doc, table["begin"].to_numpy(), table["piece"].to_pylist(), length)
    return pa.RecordBatch.from_arrays([pa.array(doc[row]), pa.array(version[row]), pa.array(begin), pa.array(end)], SPAN)


def compare(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Repeats among exchanged rows, which come in order of place, document and start."""
    held, size = [], 0
    earliest = None
    for batch in batches:
        kind = batch.column("kind").to_numpy()
        yield batch.filter(pa.array(kind == REPEAT)).select(SPAN)

        strings = batch.filter(pa.array(kind == STRING))
        if strings.num_rows:
            place, doc, begin = (strings.column(c).to_numpy() for c in ("place", "doc_id", "begin"))
            if earliest is not None:
                place, doc, begin = (np.append(e, c) for e, c in zip(earliest, (place, doc, begin)))
            later = starts_later(place, doc, begin)
            yield strings.filter(pa.array(later[len(later) - strings.num_rows :])).select(SPAN)
            head = int(np.searchsorted(place, place[-1]))
            earliest = place[head], doc[head], begin[head]

        # An anchor's pieces are compared together: cut only where the anchor changes.
        batch = batch.filter(pa.array(kind == PIECE))
        if held and size > COMPARED_BYTES:
            cut = int(np.searchsorted(batch.column("place").to_numpy(), held[-1].column("place")[-1].as_py(), "right"))
            if cut < batch.num_rows:
                yield compared_pieces([*held, batch.slice(0, cut)], length)
                held, size, batch = [], 0, batch.slice(cut)
        if batch.num_rows:
            held.append(batch)
            size += batch.nbytes
    if held:
        yield compared_pieces(held, length)


def repeated_spans(docs: DataFrame, length: int = LENGTH, common: int = COMMON) -> DataFrame:
    """(doc_id, version, spans) of the bytes to remove, from (doc_id, version, text)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_blocks(batch.column("text")):
                hashes = SubstringHash(texts.data)
                _, first, last, anchor = anchors(texts, hashes, length)
                _, at, n = np.unique(hashes.of(first, last + length), return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(anchor[at].view(np.int64)), pa.array(n.astype(np.int64))], ["anchor", "n"])

    counted = docs.select("text").mapInArrow(count, "anchor bigint, n bigint").groupBy("anchor").agg(F.sum("n").alias("n"), F.count("*").alias("pieces"))
    twice = stored(counted.where("n > 1"), "anchors")
    context = docs.sparkSession.sparkContext
    repeated = context.broadcast(member_bits(twice.select("anchor"), ANCHOR_BITS))
    split = context.broadcast(member_bits(twice.where(F.col("pieces") > common).select("anchor")))

    def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs_of, versions = (batch.column(c).to_numpy() for c in ("doc_id", "version"))
            for texts in text_blocks(batch.column("text")):
                hashes = SubstringHash(texts.data)
                text, first, last, anchor = anchors(texts, hashes, length)

                def rows(kind: int, place: np.ndarray, text: np.ndarray, begin: np.ndarray, end: np.ndarray, pieces: pa.Array | None = None) -> pa.RecordBatch:
                    row, offset = text + texts.first, texts.offsets[text]
                    columns = [np.full(len(text), kind, np.int8), place.view(np.int64), docs_of[row], versions[row], begin - offset, end - offset]
                    return pa.RecordBatch.from_arrays([*map(pa.array, columns), pa.nulls(len(text), pa.binary()) if pieces is None else pieces], ["kind", "place", "doc_id", "version", "begin", "end", "piece"])

                def later(key: np.ndarray, text: np.ndarray, begin: np.ndarray) -> np.ndarray:
                    return starts_later(key, docs_of[text + texts.first], begin - texts.offsets[text])

                kept = has_bit(repeated.value, anchor.view(np.int64))
                text, first, end, anchor = text[kept], first[kept], last[kept] + length, anchor[kept]
                known = later(hashes.of(first, end), text, first)
                # Known repeats only pass through the exchange: any even spread will do.
                yield rows(REPEAT, mix((anchor + first.astype(np.uint64))[known]), text[known], first[known], end[known])

                apart = has_bit(split.value, anchor.view(np.int64))
                whole = ~known & ~apart
                data = texts.data.tobytes()
                pieces = pa.array([data[a:b] for a, b in zip(first[whole].tolist(), end[whole].tolist())], pa.binary())
                yield rows(PIECE, anchor[whole], text[whole], first[whole], end[whole], pieces)

                apart &= ~known
                strings = (end - first - length + 1)[apart]
                of = np.repeat(text[apart], strings)
                begin = np.arange(len(of)) + np.repeat(first[apart] - np.cumsum(strings) + strings, strings)
                string = hashes.of(begin, begin + length)
                known = later(string, of, begin)
                for kind, some, place in ((REPEAT, known, mix(string + begin.astype(np.uint64))), (STRING, ~known, string)):
                    yield rows(kind, place[some], of[some], begin[some], begin[some] + length)

    exchanged = docs.mapInArrow(cut_out, EXCHANGED).repartition("place").sortWithinPartitions("place", "doc_id", "begin")
    spans = exchanged.mapInArrow(lambda batches: compare(batches, length), "doc_id bigint, version bigint, begin bigint, end bigint")
    return spans.distinct().groupBy("doc_id", "version").agg(F.collect_list(F.struct("begin", "end")).alias("spans"))


def remaining():
    """The bytes outside all spans, how many lie within, and in how many stretches."""

    def run(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for text, cut in zip(texts.cast(pa.binary()), spans):
            data = np.frombuffer(text.as_py() or b"", np.uint8)
            covered = np.zeros(len(data) + 1, np.int32)
            for span in cut.as_py() or ():
                covered[span["begin"]] += 1
                covered[span["end"]] -= 1
            gone = np.cumsum(covered[:-1]) > 0
            out.append((data[~gone].tobytes(), int(gone.sum()), len(runs(gone)[0])))
        columns = zip(*out) if out else ((), (), ())
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.binary(), pa.int64(), pa.int64()))], ["kept", "n_removed", "n_spans"])

    return F.arrow_udf(run, "kept binary, n_removed bigint, n_spans bigint")


def without_repeats(docs: DataFrame, length: int = LENGTH, id_column: str = "doc_id", text_column: str = "text", common: int = COMMON) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) of every document; ``kept`` may end within
    a character, so it is binary."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    docs = docs.select(F.col(id_column).cast("bigint").alias("doc_id"), F.xxhash64(text).alias("version"), text.alias("text"))
    spans = stored(repeated_spans(docs.where("doc_id is not null"), length, common), "repeats")
    touched = F.coalesce(may_be_in(spans.select("doc_id"), "doc_id"), F.lit(False)) & F.col("doc_id").isNotNull()
    size = F.octet_length("text").cast("bigint").alias("n_bytes")
    cut = docs.where(touched).join(spans, ["doc_id", "version"], "left").select("doc_id", size, remaining()("text", "spans").alias("r"))
    whole = docs.where(~touched).select("doc_id", size, F.lit(0).cast("bigint").alias("n_removed"), F.lit(0).cast("bigint").alias("n_spans"), F.col("text").cast("binary").alias("kept"))
    return whole.unionByName(cut.select("doc_id", "n_bytes", "r.n_removed", "r.n_spans", "r.kept"))


def without_repeats_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of every document of the ``documents`` table."""
    found = without_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
