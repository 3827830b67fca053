"""Suffix arrays by a difference cover, and how far neighbours in them agree."""

from __future__ import annotations

import numpy as np


def _keys(*columns: np.ndarray) -> np.ndarray:
    """One number for each row, ordered as the rows are column by column."""
    key = columns[0].astype(np.int64)
    for column in columns[1:]:
        width = int(column.max()) + 1
        if int(key.max()) >= (1 << 62) // width:
            key = np.unique(key, return_inverse=True)[1]
        key = key * width + column
    return key


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Where the suffixes of an array of positive integers begin, in their order.

    Suffixes at two of every three positions are sorted by their first three
    symbols.  Where these don't tell all of them apart, their ranks are names in
    a text two thirds as long, whose suffixes are sorted the same way.  The
    remaining suffixes are sorted by their first symbol and the rank of what
    follows, and merged in.
    """
    n = len(symbols)
    if n < 4:
        return np.array(sorted(range(n), key=lambda i: symbols[i:].tolist()), dtype=np.int64)
    padded = np.concatenate([symbols.astype(np.int64), np.zeros(4, np.int64)])
    # With one position more where n % 3 is 1, the two thirds never run into each other.
    sample = np.concatenate([np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3)])
    names = np.unique(_keys(padded[sample], padded[sample + 1], padded[sample + 2]), return_inverse=True)[1] + 1
    if names.max() < len(sample):
        order = suffix_array(names)
    else:
        order = np.argsort(names)
    sampled = sample[order]
    rank = np.zeros(n + 4, np.int64)
    rank[sampled] = np.arange(1, len(sampled) + 1)
    sampled = sampled[sampled < n]
    rest = np.arange(0, n, 3)
    rest = rest[np.argsort(_keys(padded[rest], rank[rest + 1]))]
    before = np.arange(len(rest))
    for kind in (1, 2):  # how many sampled suffixes of each kind come before each of the rest
        others = sampled[sampled % 3 == kind]
        both = np.concatenate([rest, others])
        if len(others):
            keys = _keys(*(padded[both + i] for i in range(kind)), rank[both + kind])
            before = before + np.searchsorted(keys[len(rest) :], keys[: len(rest)])
    out = np.empty(n, np.int64)
    free = np.ones(n, bool)
    out[before], free[before] = rest, False
    out[free] = sampled
    return out


def eight_bytes(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on, as one number."""
    return np.ndarray((max(0, len(data) - 7),), "<u8", np.ascontiguousarray(data), strides=(1,))


def agree(data: np.ndarray, suffixes: np.ndarray, length: int) -> np.ndarray:
    """Whether each of the sorted ``suffixes`` begins with the same ``length`` bytes as the one before it.

    If two suffixes agree for a while, so do the ones a byte further on, so only
    the first of each such series is compared.
    """
    before = np.full(len(data) + 1, -1, np.int64)
    before[suffixes[1:]] = suffixes[:-1]
    at = np.flatnonzero(before >= 0)
    other = before[at]
    series = np.ones(len(at), bool)
    series[1:] = (np.diff(at) != 1) | (np.diff(other) != 1) | (data[at[:-1]] != data[other[:-1]])
    first = np.flatnonzero(series)
    here, there = at[first], other[first]
    words = eight_bytes(np.concatenate([data, np.zeros(8, np.uint8)]))
    shared = np.zeros(len(first), np.int64)
    open_ = np.arange(len(first))
    while len(open_):
        a, b = here[open_] + shared[open_], there[open_] + shared[open_]
        inside = np.maximum(a, b) < len(data)
        open_, a, b = open_[inside], a[inside], b[inside]
        differ = words[a] ^ words[b]
        same = differ == 0
        # The lowest set bit tells the first byte that differs.
        lowest = differ & (~differ + np.uint64(1))
        shared[open_] += np.where(same, 8, np.log2(np.maximum(lowest, 1).astype(np.float64)).astype(np.int64) // 8)
        open_ = open_[same]
    left = shared[np.cumsum(series) - 1] - (at - at[first][np.cumsum(series) - 1])
    alike = np.zeros(len(data) + 1, bool)
    alike[at] = left >= length
    return alike[suffixes]
