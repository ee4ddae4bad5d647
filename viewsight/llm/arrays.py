"""Whole texts as byte arrays: words, lines and substring hashes for many texts at once.

The helpers take an Arrow string column inside a task and work on blocks of a few
megabytes, so memory does not follow the batch size. A text is never cut: one longer than
a block forms a block of its own. NULL counts as the empty text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 19

#: An odd number and its inverse modulo 2**64, the base of the substring hashes.
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly; equal only for equal input."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def byte_values(lower: bool = False) -> np.ndarray:
    """A 64-bit value for each byte; with ``lower``, A-Z have those of a-z."""
    code = np.arange(256)
    if lower:
        code = np.where((code >= 65) & (code <= 90), code + 32, code)
    return mix((code + 1).astype(np.uint64))


def is_space() -> np.ndarray:
    """By byte: is it a space, tab, line feed, vertical tab, form feed or carriage return?"""
    return np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


@dataclass
class Texts:
    """Texts ``first`` to ``last`` (exclusive) of a column, laid end to end in ``data``."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return self.last - self.first

    def per_text(self, mask: np.ndarray) -> np.ndarray:
        """How many bytes of each text the mask marks."""
        return running(mask)[self.offsets[1:]] - running(mask)[self.offsets[:-1]]


def running(values: np.ndarray) -> np.ndarray:
    """Sums of the first 0, 1, ... n values."""
    sums = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=sums[1:])
    return sums


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[Texts]:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    n = len(column)
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + n + 1] if n else np.zeros(1, np.int64)
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + block_bytes, "right")) - 1)
        yield Texts(first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


class SubstringHash:
    """64-bit hashes of any substrings of a byte array, equal for equal bytes."""

    def __init__(self, data: np.ndarray, lower: bool = False):
        self.inverse = np.full(len(data) + 1, BASE_INVERSE, np.uint64)
        self.inverse[0] = 1
        np.multiply.accumulate(self.inverse, out=self.inverse)
        power = np.full(len(data), BASE, np.uint64)
        power[:1] = 1
        np.multiply.accumulate(power, out=power)
        power *= byte_values(lower)[data]
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(power, out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.inverse[start])


@dataclass
class Words:
    """Maximal runs without white space: byte span, text number within the block, hash."""

    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    hash: np.ndarray
    #: Words of the texts before text 0, 1, ... n.
    offsets: np.ndarray


def words_of(texts: Texts, lower: bool = False, hashes: SubstringHash | None = None) -> Words:
    inside = ~is_space()[texts.data]
    before = np.zeros_like(inside)
    before[1:] = inside[:-1]
    cuts = texts.offsets[texts.offsets < len(inside)]
    before[cuts] = False
    begins = inside & ~before
    start = np.flatnonzero(begins)
    after = np.zeros_like(inside)
    after[:-1] = inside[1:]
    after[cuts[cuts > 0] - 1] = False
    end = np.flatnonzero(inside & ~after) + 1
    offsets = np.searchsorted(start, texts.offsets)
    text = np.repeat(np.arange(len(texts)), np.diff(offsets))
    hashes = hashes or SubstringHash(texts.data, lower)
    return Words(start, end, text, hashes.of(start, end), offsets)


def windows_of(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every run of ``size`` words that lies within one text."""
    n = len(words.hash) - size + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    total = words.hash[:n].copy()
    for k in range(1, size):
        total = mix(total) * np.uint64(BASE) + words.hash[k : k + n]
    whole = words.text[:n] == words.text[size - 1 :]
    return np.flatnonzero(whole), mix(total[whole])


def fold(words: Words, first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Hash of each run of ``count`` words from word ``first``, as ``windows_of`` gives it."""
    out = np.zeros(len(first), np.uint64)
    for i, (a, n) in enumerate(zip(first, count)):
        total = words.hash[a : a + 1].copy()
        for k in range(1, n):
            total = mix(total) * np.uint64(BASE) + words.hash[a + k : a + k + 1]
        out[i : i + 1] = mix(total)
    return out
