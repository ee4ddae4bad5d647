"""Simple-8b: non-negative integers packed into 64-bit words.

The top 4 bits of a word select how many values of how many bits its other 60 bits hold.
A value of more than 60 bits is escaped: a word with selector 0 comes before the raw value.
Values form blocks of ``BLOCK``; no word spans two blocks, and the word at which each block
begins is kept. So all words of a block, or of many blocks, are decoded at once, and any
block alone. The last word of a block may have room left, which is filled with zeros.
"""

from __future__ import annotations

import numpy as np

BLOCK = 1024
#: By selector: number of values in a word, bits of each.
COUNTS = np.array([1, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
BITS = np.array([64, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
ROOM = 60


def pack(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words, and the place of each block's first word."""
    values = values.astype(np.uint64)
    blocks = -(-len(values) // BLOCK)
    # Each block is followed by room of zeros, so that no window looks into the next one.
    laid = np.zeros((blocks, BLOCK + ROOM), np.uint64)
    filled = np.zeros(blocks * BLOCK, np.uint64)
    filled[: len(values)] = values
    laid[:, :BLOCK] = filled.reshape(-1, BLOCK)
    laid = laid.ravel()
    # Bits of each value. Rounding may add one to values of over 53 bits, which is harmless.
    width = np.frexp(laid.astype(np.float64))[1].astype(np.uint8)

    widest = {1: width}  # of the next 1, 2, 4, ... values
    for span in (1, 2, 4, 8, 16):
        wide = widest[span].copy()
        np.maximum(wide[:-span], widest[span][span:], out=wide[:-span])
        widest[2 * span] = wide
    chosen = np.zeros(len(laid), np.uint8)
    for selector in range(len(COUNTS) - 1, 0, -1):
        count = int(COUNTS[selector])
        span = 1 << (count.bit_length() - 1)
        wide = widest[span].copy()
        if count > span:
            np.maximum(wide[: span - count], widest[span][count - span :], out=wide[: span - count])
        chosen[wide <= BITS[selector]] = selector

    # One step through all blocks at a time.
    sizes = np.full(blocks, BLOCK)
    sizes[-1:] = len(values) - (blocks - 1) * BLOCK
    block, place, steps = np.arange(blocks), np.zeros(blocks, np.int64), []
    while len(block):
        at = block * (BLOCK + ROOM) + place
        steps.append(at)
        place = place + COUNTS[chosen[at]]
        going = place < sizes[block]
        block, place = block[going], place[going]
    at = np.sort(np.concatenate(steps)) if steps else np.zeros(0, np.int64)
    selector = chosen[at]
    slot = np.arange(len(at)) + np.concatenate([[0], np.cumsum(selector == 0)])[:-1]
    words = np.zeros(len(at) + int((selector == 0).sum()), np.uint64)
    for s in np.unique(selector):
        mine = selector == s
        if s == 0:
            words[slot[mine] + 1] = laid[at[mine]]
            continue
        word = np.full(int(mine.sum()), int(s) << 60, np.uint64)
        for k in range(COUNTS[s]):
            word |= laid[at[mine] + k] << np.uint64(k * BITS[s])
        words[slot[mine]] = word
    firsts = slot[np.searchsorted(at, np.arange(blocks) * (BLOCK + ROOM))]
    return words, firsts.astype(np.uint32)


def unpack(words: np.ndarray, firsts: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` values of consecutive blocks."""
    selector = (words >> np.uint64(60)).astype(np.int64)
    raw = np.zeros(len(words), bool)
    if not selector.all():  # the word after an escape is a value, whatever its top bits say
        for i in np.flatnonzero(selector == 0):
            raw[i + 1 : i + 2] = not raw[i]
    at = np.flatnonzero(~raw)
    selector = selector[at]
    counts = COUNTS[selector]
    before = np.cumsum(counts) - counts
    block = np.searchsorted(firsts, at, "right") - 1
    place = before - before[np.searchsorted(at, firsts)][block] + block * BLOCK
    values = np.zeros(len(firsts) * BLOCK + ROOM, np.uint64)
    order = np.unique(selector)
    for s in order:
        mine = selector == s
        if s == 0:
            values[place[mine]] = words[at[mine] + 1]
            continue
        word, to = words[at[mine]], place[mine]
        end = (to // BLOCK + 1) * BLOCK
        for k in range(COUNTS[s]):
            inside = to + k < end
            values[to[inside] + k] = (word[inside] >> np.uint64(k * BITS[s])) & np.uint64((1 << int(BITS[s])) - 1)
    return values[:size]
