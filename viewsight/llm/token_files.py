"""Token ids of whole documents, in packed binary files ordered by document id.

The files form one long stream of ids: each document's tokens and an end id, documents in
ascending id order. A file holds records of whole documents (see ``packing`` for the words
in them), each with its place in the file's part of the stream, so any document can be read
without decoding what lies before it.

Defined results: a NULL or empty text has only its end id. Rows without an id come first;
repeated ids are ordered by text. An empty table gives no files to read and no rows.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator
from hashlib import blake2b
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewsight.llm.arrays import Words, text_blocks, words_of
from viewsight.llm.packing import pack, unpack
from viewsight.llm.stored import fresh_folder

END_ID = 1
RECORD_IDS = 1 << 19
#: Words whose tokens a Python worker remembers, from one task to the next: some 70 MB.
REMEMBERED = 1 << 21

#: Stands between words that are encoded in one text, and how many these are.
SEPARATOR, TOGETHER = "\0", 128

RECORD = (
    "part int, start bigint, n_ids bigint, doc_ids array<bigint>, n_tokens array<bigint>, words binary, block_words binary"
)


class WordEncoder:
    """Token ids of many texts by one encoding per distinct word.

    Exact for tokenizers that never join characters across white space. If the tokenizer
    ignores case, so does the memory of words, but not for words with a special token in them:
    these tokens have a case.
    """

    def __init__(self, tokenizer: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.ignores_case = '"Lowercase"' in json.dumps(json.loads(tokenizer).get("normalizer"))
        special = [t["content"].encode() for t in json.loads(tokenizer).get("added_tokens") or []]
        self.special = [t.lower() for t in special if t.lower() != t.upper()] if self.ignores_case else []
        separator = self.tokenizer.encode(SEPARATOR, add_special_tokens=False).ids
        self.separator = separator[0] if len(separator) == 1 else None
        self.forget()

    def forget(self) -> None:
        """Known words by ascending hash, and where their ids lie in ``table``."""
        self.hash, self.begin, self.length = np.zeros(0, np.uint64), np.zeros(0, np.uint32), np.zeros(0, np.uint32)
        self.table, self.used = np.zeros(1, np.uint32), 0

    def ids_of(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, end to end, and how many each has."""
        found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        length = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), np.uint32, int(length.sum())), length

    def ids_of_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The same for words. Many words in one text take half the time of as many texts."""
        if self.separator is not None:
            between = f" {SEPARATOR} "
            ids, _ = self.ids_of([between.join([*words[i : i + TOGETHER], ""]) for i in range(0, len(words), TOGETHER)])
            ends = np.flatnonzero(ids == self.separator)
            # More of them than words: the separator's id is also that of something in a word.
            if len(ends) == len(words):
                return np.delete(ids, ends), np.diff(ends, prepend=-1) - 1
        return self.ids_of(words)

    def learn(self, hashes: np.ndarray, words: list[str]) -> None:
        """Encode new words, given with their ascending hashes."""
        ids, length = self.ids_of_words(words)
        begin = np.cumsum(length) - length + self.used
        at = np.searchsorted(self.hash, hashes)
        before, self.used = self.used, self.used + len(ids)
        if self.used > len(self.table):
            self.table = np.concatenate([self.table, np.zeros(self.used, np.uint32)])
        self.table[before : self.used] = ids
        self.hash = np.insert(self.hash, at, hashes)
        self.begin, self.length = np.insert(self.begin, at, begin), np.insert(self.length, at, length)

    def tell_apart(self, words: Words, data: bytes) -> None:
        """Give words that hold a special token, in any case, a hash of their exact bytes."""
        small = data.lower() if self.special else b""
        for token in self.special:
            at = small.find(token)
            while at >= 0:
                word = int(np.searchsorted(words.start, at, "right")) - 1
                exact = blake2b(data[words.start[word] : words.end[word]], digest_size=8).digest()
                words.hash[word] = int.from_bytes(exact, "little")
                at = small.find(token, at + 1)

    def encode(self, texts, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids, and how many each text has, with its end id."""
        words = words_of(texts, lower=self.ignores_case)
        data = texts.data.tobytes()
        self.tell_apart(words, data)
        distinct, first, which = np.unique(words.hash, return_index=True, return_inverse=True)
        if len(self.hash) > REMEMBERED:
            self.forget()
        at = np.searchsorted(self.hash, distinct)
        new = at == len(self.hash)
        new[~new] = self.hash[at[~new]] != distinct[~new]
        self.learn(distinct[new], [data[words.start[i] : words.end[i]].decode("utf-8", "replace") for i in first[new].tolist()])
        at = np.searchsorted(self.hash, distinct)
        # One more entry, of a single id, stands after the words of each text: the end id.
        begin, length = (np.append(v[at].astype(np.int64), end) for v, end in ((self.begin, 0), (self.length, 1)))
        entry = np.insert(which, words.offsets[1:], len(distinct))
        counts = length[entry]
        total = np.concatenate([[0], np.cumsum(counts)])
        ids = self.table[np.repeat(begin[entry] - total[:-1], counts) + np.arange(total[-1])]
        ends = total[words.offsets[1:] + np.arange(1, len(texts) + 1)]
        ids[ends - 1] = end_id
        return ids, np.diff(ends, prepend=0)


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = END_ID, id_column: str = "doc_id", text_column: str = "text") -> None:
    """Encode every document with a tokenizer (its JSON) and write the ordered files."""
    # A Python worker keeps this dictionary while it lives, and in it the words that it has encoded.
    held = docs.sparkSession.sparkContext.broadcast({"tokenizer": tokenizer})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept, part, start = held.value, TaskContext.get().partitionId(), 0
        encoder = kept.get("encoder") or WordEncoder(kept["tokenizer"])
        kept["encoder"] = encoder
        ids, sizes, names, waiting = [], [], [], 0

        def record() -> pa.RecordBatch:
            stream = np.concatenate(ids)
            words, blocks = pack(stream)
            columns = [part, start, len(stream), pa.concat_arrays(names).to_pylist(), np.concatenate(sizes).tolist(), words.astype("<u8").tobytes(), blocks.astype("<u4").tobytes()]
            types = [pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary(), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array([c], t) for c, t in zip(columns, types)], [f.split()[0] for f in RECORD.split(", ")])

        for batch in batches:
            for texts in text_blocks(batch.column("text")):
                found, size = encoder.encode(texts, end_id)
                ids.append(found)
                sizes.append(size)
                names.append(batch.column("doc_id").slice(texts.first, len(texts)))
                waiting += len(found)
                if waiting >= RECORD_IDS:
                    yield record()
                    start += waiting
                    ids, sizes, names, waiting = [], [], [], 0
        if names:
            yield record()

    ordered = docs.select(F.col(id_column).cast("bigint").alias("doc_id"), F.col(text_column).alias("text")).repartitionByRange("doc_id")
    ordered.sortWithinPartitions("doc_id", "text").mapInArrow(run, RECORD).write.option("compression", "none").parquet(folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start, ids) of every document: ``start`` counts the ids before it."""
    records = spark.read.schema(RECORD).parquet(folder)
    # One row for each written file, however many documents it has.
    totals = records.groupBy("part").agg(F.sum("n_ids").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                r = {name: batch.column(name)[row] for name in batch.schema.names}
                words, blocks = (np.frombuffer(r[c].as_buffer(), t) for c, t in (("words", "<u8"), ("block_words", "<u4")))
                ids = unpack(words, blocks, r["n_ids"].as_py()).astype(np.int32)
                ends = np.concatenate([[0], np.cumsum(r["n_tokens"].values.to_numpy())])
                starts = ends[:-1] + r["start"].as_py() + r["before"].as_py()
                yield pa.RecordBatch.from_arrays([r["doc_ids"].values, pa.array(starts), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids))], ["doc_id", "start", "ids"])

    # The records stay where they are: they hold the whole corpus, the offsets a number for each file.
    return records.join(F.broadcast(offsets), "part").mapInArrow(run, "doc_id bigint, start bigint, ids array<int>")


def checksum():
    """Unsigned CRC-32 of token ids as little-endian 32-bit integers."""

    def run(ids: pa.Array) -> pa.Array:
        values, offsets = ids.values.to_numpy().astype("<u4"), ids.offsets.to_numpy()
        return pa.array([zlib.crc32(values[a:b].tobytes()) for a, b in zip(offsets[:-1], offsets[1:])], pa.int64())

    return F.arrow_udf(run, "bigint")


def tokenizer_json(path: str | None = None) -> str:
    """A tokenizer's file; by default the word-level BPE in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def token_stream(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Write the documents as token files in a new shared folder and describe what is read
    back: (doc_id, start, n_tokens, ids_crc32)."""
    spark = docs.sparkSession
    folder = fresh_folder(spark, "token-files")
    write_token_files(docs, folder, tokenizer)
    found = read_token_files(spark, folder)
    return found.select("doc_id", "start", F.size("ids").cast("bigint").alias("n_tokens"), checksum()("ids").alias("ids_crc32"))


def token_stream_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token files of the whole ``documents`` table."""
    return token_stream(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer_json())
