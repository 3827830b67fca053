"""Hashes of the words, and of runs of words, of many texts at once.

A word is a run of bytes other than space and the control characters 9 to
13.  All texts of an Arrow column are hashed together from the column's own
buffer, so the cost per word is a few vector operations.
"""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes hashed at a time; bounds memory, whatever the length of a text.
SLICE = 1 << 18
#: An odd base and its inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


class Words(NamedTuple):
    hashes: np.ndarray  #: one unsigned 64-bit hash for each word
    first: np.ndarray  #: of text i, words first[i] to first[i + 1]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads differences in any bit over all 64 bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@lru_cache(maxsize=4)
def _powers(base: int, length: int) -> np.ndarray:
    out = np.full(length, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def _power_tables(length: int) -> tuple[np.ndarray, np.ndarray]:
    size = 1 << max(12, int(length).bit_length())
    return _powers(BASE, size), _powers(INVERSE, size)


@lru_cache(maxsize=2)
def _byte_values(fold_case: bool) -> np.ndarray:
    values = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
    if fold_case:
        values[65:91] = values[97:123]
    return values


def _range_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A polynomial hash of values[start:end] for each pair of bounds."""
    powers, inverses = _power_tables(len(values) + 1)
    total = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * powers[: len(values)], out=total[1:])
    return mixed((total[end] - total[start]) * inverses[start] + (end - start).astype(np.uint64))


def hash_words(texts: pa.Array, fold_case: bool = False) -> Words:
    """Hashes every word of every text; a null text has no words.

    With ``fold_case`` the letters A to Z count as a to z.
    """
    column = texts.cast(pa.large_string()).fill_null("")
    if not len(column):
        return Words(np.zeros(0, np.uint64), np.zeros(1, np.int64))
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, dtype=np.uint8)[bounds[0] : bounds[-1]] if data is not None else np.zeros(0, np.uint8)
    bounds = bounds - bounds[0]
    inside = (raw != 32) & ((raw < 9) | (raw > 13))
    opens, closes = inside.copy(), inside.copy()
    cuts = bounds[(bounds > 0) & (bounds < len(raw))]
    opens[1:] &= ~inside[:-1]
    opens[cuts] = inside[cuts]
    closes[:-1] &= ~inside[1:]
    closes[cuts - 1] = inside[cuts - 1]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    hashes = np.empty(len(start), dtype=np.uint64)
    table, at = _byte_values(fold_case), 0
    while at < len(start):
        upto = max(at + 1, int(np.searchsorted(end, start[at] + SLICE, side="right")))
        low = start[at]
        hashes[at:upto] = _range_hashes(table[raw[low : end[upto - 1]]], start[at:upto] - low, end[at:upto] - low)
        at = upto
    return Words(hashes, np.searchsorted(start, bounds))


def hash_runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """The hash of each run of ``length`` consecutive words."""
    count = max(0, len(hashes) - length + 1)
    start = np.arange(count)
    return _range_hashes(hashes, start, start + length)
