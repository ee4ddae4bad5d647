"""Benchmark questions in training documents, also with other numbers, names or units.

Texts become templates: numbers, names and units turn into typed placeholders, other words
lose case and punctuation. As names show only by their capitals, texts are also read with the
names left as words, so that copies in another case are found, and word for word, so that
items of few words or of many numbers are. Hashed template windows of documents and benchmark items are
joined. A candidate counts as a leak if a long enough piece of the item lies in the document
and the slots of that piece are consistent: where it repeats a value, so does the document.

An item of fewer words than a window leaks where all of it occurs. One or two words say little,
so they must stand as a sentence of their own: an item "the" is found in no ordinary text. And a
document is only removed for an item of at least ``TELLING_WORDS`` words, or for one that makes up
half of the document.

Defined results: texts that are NULL or empty leak nothing. Texts of any length are read whole.
Repeated rows are reported once for each (document, item). A document id that stands for several
texts leaks what any of them does. An empty table of either kind gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from viewsight.llm.arrays import SubstringHash, Texts, Words, mix, running, text_blocks, windows_of, words_of
from viewsight.llm.bit_filter import has_bit, may_be_in, member_bits
from viewsight.llm.stored import stored

WINDOW = 8
#: Words of a window with placeholders that must be none.
WINDOW_LITERALS = 4
#: Template words in one piece that make a leak; shorter items must occur whole.
MIN_MATCH = 13
#: Items of fewer words only leak as a whole sentence.
PHRASE_WORDS = 3
#: Words of an item that make its leak a reason to remove a document.
TELLING_WORDS = 5

NUMBER, NAME, UNIT = 1, 2, 3
#: Slots that are placeholders in each reading, and those that the reading before had not.
READINGS = (((), ()), ((NUMBER, UNIT), (NUMBER, UNIT)), ((NUMBER, UNIT, NAME), (NAME,)))
UNITS = (
    "mm cm m km in ft yd mi mg g kg t lb oz ml cl l s sec min h hr hrs ms "
    "mph kmh kph % $ € £ usd eur gbp inch inches foot feet yard yards mile miles meter meters metre metres kilometer kilometers "
    "gram grams kilogram kilograms pound pounds ounce ounces liter liters litre litres second seconds minute minutes hour hours "
    "day days week weeks month months year years cent cents dollar dollars euro euros degree degrees percent"
).split()
#: Words that often begin sentences, and so have a capital, but name nothing.
NO_NAMES = (
    "a an the this that these those some any all each every no one both many much more most other another "
    "what which who whom whose when where why how i you he she it we they his her its our their my your "
    "if then than so but and or not as at by for from in into of on to with without after before during while since because although "
    "is are was were be been do does did has have had can could will would shall should may might must let there here"
).split()


@dataclass
class Template:
    """Words of a block, their slot type (0: a literal) and own value, names that begin a sentence, and all words that do."""

    words: Words
    slot: np.ndarray
    value: np.ndarray
    starts: np.ndarray
    opens: np.ndarray

    def sentences(self, first: np.ndarray, size: int) -> np.ndarray:
        """Which runs of ``size`` words, from word ``first`` on, are whole sentences."""
        return self.opens[first] & np.append(self.opens, True)[first + size]


def is_one_of(value: np.ndarray, words: list[str]) -> np.ndarray:
    (block,) = text_blocks(pa.array([" ".join(words)]))
    known = np.sort(words_of(block, lower=True).hash)
    return known[np.minimum(np.searchsorted(known, value), len(known) - 1)] == value


def template_of(texts: Texts) -> Template:
    data = texts.data
    accented = np.zeros(len(data), bool)  # À to Þ, whose small letters lie 32 further on
    accented[1:] = (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E)
    hashes = SubstringHash(np.where(accented, data + np.uint8(32), data), lower=True)
    words = words_of(texts, hashes=hashes)
    code = np.arange(256)
    mark = (code > 32) & (code < 128) & ~((code >= 48) & (code <= 57)) & ~((code >= 65) & (code <= 90)) & ~((code >= 97) & (code <= 122)) & ~np.isin(code, [ord("%"), ord("$")])
    start, end = words.start.copy(), words.end.copy()
    for _ in range(4):  # punctuation around a word
        start += (start < end) & mark[data[np.minimum(start, len(data) - 1)]]
        end -= (start < end) & mark[data[end - 1]]
    # A word begins a sentence after a full stop, a line break or the beginning.
    begins = np.ones(len(start), bool)
    stops = np.isin(data[words.end - 1], np.frombuffer(b'.!?:"', np.uint8))
    lines = np.concatenate([[0], np.cumsum(data == 10)])
    begins[1:] = stops[:-1] | (words.text[1:] != words.text[:-1]) | (lines[words.start[1:]] != lines[words.end[:-1]])
    real = start < end
    start, end, text, begins = start[real], end[real], words.text[real], begins[real]
    value = hashes.of(start, end)
    digits = np.concatenate([[0], np.cumsum((data >= 48) & (data <= 57))])
    capitals = np.concatenate([[0], np.cumsum(((data >= 65) & (data <= 90)) | accented)])
    second = start + 1 + (data[start] == 0xC3)
    # A capital and small letters; words in capitals only are as good as any other.
    titled = (capitals[np.minimum(second, end)] > capitals[start]) & (capitals[end] == capitals[np.minimum(second, end)]) & (end > second)
    slot = np.where(titled & ~is_one_of(value, NO_NAMES), NAME, 0)
    slot[is_one_of(value, UNITS)] = UNIT
    slot[digits[end] > digits[start]] = NUMBER
    # Units count only beside a number.
    beside = np.zeros(len(slot), bool)
    beside[1:] |= slot[:-1] == NUMBER
    beside[:-1] |= slot[1:] == NUMBER
    slot[(slot == UNIT) & ~beside] = 0
    return Template(Words(start, end, text, value, np.searchsorted(text, np.arange(len(texts) + 1))), slot, value, begins & (slot == NAME), begins)


def template_windows(template: Template, size: int, item: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of the windows of ``size`` words in each reading; of an item, those with enough literals."""
    firsts, windows = [], []
    for slots, fresh in READINGS:
        filled = np.isin(template.slot, slots)
        word = np.where(filled, mix(template.slot.astype(np.uint64) + np.uint64(1 << 32)), template.value)
        first, window = windows_of(replace(template.words, hash=word), size)
        # Without a placeholder of its own, a reading repeats the one before.
        held = running(np.isin(template.slot, fresh))
        told = (held[first + size] > held[first]) if fresh else np.ones(len(first), bool)
        if item and slots:
            literal = running(~filled | template.starts)
            told &= literal[first + size] - literal[first] >= WINDOW_LITERALS
        firsts.append(first[told])
        windows.append(window[told])
    return np.concatenate(firsts), np.concatenate(windows)


def windows_by_id(table: DataFrame, sizes: Sequence[int] = range(1, WINDOW + 1), bits=None) -> DataFrame:
    """(id, window, size) for a table (id, text): of items, or with ``bits`` those of documents that pass.

    An item of fewer words than ``WINDOW`` is one window.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_blocks(batch.column("text")):
                template = template_of(texts)
                for size in sizes:
                    first, window = template_windows(template, size, item=bits is None)
                    text = template.words.text[first]
                    if bits is None:
                        wanted = np.minimum(np.diff(template.words.offsets)[text], WINDOW) == size
                    else:
                        wanted = has_bit(bits.value, window.view(np.int64))
                        if size < PHRASE_WORDS:
                            wanted &= template.sentences(first, size)
                    ids = batch.column("id").take(pa.array(text[wanted] + texts.first))
                    window = pa.array(window[wanted].view(np.int64))
                    yield pa.RecordBatch.from_arrays([ids, window, pa.array(np.full(len(ids), size, np.int32))], ["id", "window", "size"])

    return table.mapInArrow(run, f"id {table.schema['id'].dataType.simpleString()}, window bigint, size int")


MATCH = StructType(
    [StructField("leaks", BooleanType())]
    + [StructField(name, LongType()) for name in ("matched", "item_words", "changed_slots", "document_words")]
)


def consistent_stretch(kind: np.ndarray, there: np.ndarray, here: np.ndarray) -> tuple[int, int]:
    """Begin and end of the longest stretch of matched words whose slots are consistent.

    Slots of one kind and value have one value in the other text, and the reverse.
    """
    seen: dict[tuple[int, int, int], tuple[int, int, int]] = {}
    begin, longest = 0, (0, 0)
    for at, (k, a, b) in enumerate(zip(kind.tolist(), there.tolist(), here.tolist())):
        for side, x, y in ((0, a, b), (1, b, a)) if k else ():
            # The last partner of a value, its place, and the last place of another partner.
            partner, last, other = seen.get((k, side, x), (y, -1, -1))
            other = other if partner == y else last
            seen[k, side, x] = y, at, other
            begin = max(begin, other + 1)
        if at + 1 - begin > longest[1] - longest[0]:
            longest = begin, at + 1
    return longest


def match(document: Template, item: Template) -> tuple[bool, int, int, int, int]:
    """Does the item leak; its words found in one piece, all of them, changed slots, the document's words."""
    size, words = len(item.slot), len(document.slot)
    best = (False, 0, size, 0, words)
    if not size:
        return best
    width = min(WINDOW, size)
    first, window = template_windows(item, width, item=True)
    order = np.argsort(window, kind="stable")
    first, window = first[order], window[order]
    there, wanted = template_windows(document, width)
    if size < PHRASE_WORDS:
        alone = document.sentences(there, size)
        there, wanted = there[alone], wanted[alone]
    low, high = np.searchsorted(window, wanted, "left"), np.searchsorted(window, wanted, "right")
    shifts = {int(there[j] - i) for j in np.flatnonzero(high > low) for i in first[low[j] : high[j]]}
    for shift in sorted(shifts):
        at = np.arange(max(0, -shift), min(size, len(document.slot) - shift))
        same = item.value[at] == document.value[at + shift]
        alike = running(same | ((item.slot[at] > 0) & (item.slot[at] == document.slot[at + shift])))
        firm = running(same | item.starts[at])
        begins = (alike[width:] - alike[:-width] == width) & (firm[width:] - firm[:-width] >= min(WINDOW_LITERALS, width))
        # Matched words lie in a window that is alike throughout.
        until = running(np.concatenate([begins, np.zeros(width - 1, bool)]))
        at = at[until[1:] > until[np.maximum(np.arange(len(at)) + 1 - width, 0)]]
        kind, a, b = item.slot[at], item.value[at], document.value[at + shift]
        begin, end = consistent_stretch(kind, a, b)
        found = (end - begin >= min(MIN_MATCH, size), end - begin, size, int(((kind > 0) & (a != b))[begin:end].sum()), words)
        best = max(best, found, key=lambda x: x[:2])
    return best


def compare():
    def run(texts: pa.Array, items: pa.Array) -> pa.Array:
        found = []
        for i in range(len(texts)):
            (document,), (item,) = text_blocks(texts.slice(i, 1)), text_blocks(items.slice(i, 1))
            found.append(match(template_of(document), template_of(item)))
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(zip(*found) if found else [()] * 5, [pa.bool_(), *[pa.int64()] * 4])], MATCH.names)

    return F.arrow_udf(run, MATCH)


def benchmark_leaks(
    docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """One row for each leaked item of each document: ``doc_id``, ``item_id``, the matched
    and all template words of the item, how many slots hold another value, and the document's words."""
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).where("id is not null")
    items = benchmark.select(F.col(item_column).alias("id"), F.col(item_text).alias("text")).where("id is not null")
    windows = stored(windows_by_id(items).distinct(), "item-windows")
    bits = docs.sparkSession.sparkContext.broadcast(member_bits(windows.select("window")))
    sizes = [row["size"] for row in windows.select("size").distinct().collect()]
    pairs = windows_by_id(docs, sizes, bits).distinct().join(windows.withColumnRenamed("id", "item_id"), ["window", "size"]).select("id", "item_id").distinct()
    pairs = stored(pairs, "candidates")
    texts = docs.where(may_be_in(pairs.select("id"), "id"))
    matched = (
        pairs.join(texts, "id")
        .join(items.select(F.col("id").alias("item_id"), F.col("text").alias("item")), "item_id")
        .select("id", "item_id", compare()("text", "item").alias("m"))
    )
    return (
        matched.groupBy(F.col("id").alias("doc_id"), "item_id")
        .agg(F.max("m").alias("m"))
        .where("m.leaks")
        .select("doc_id", "item_id", F.col("m.matched").alias("matched_words"), "m.item_words", "m.changed_slots", "m.document_words")
    )


def without_leaks(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents that leak no benchmark item that tells enough, with all their columns."""
    telling = (F.col("item_words") >= TELLING_WORDS) | (2 * F.col("matched_words") >= F.col("document_words"))
    leaks = benchmark_leaks(docs, benchmark, id_column, text_column).where(telling)
    return docs.join(leaks.select(F.col("doc_id").alias(id_column)).distinct(), id_column, "left_anti").select(docs.columns)


def benchmark_leaks_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaks of the ``benchmark`` table in the whole ``documents`` table."""
    return benchmark_leaks(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
