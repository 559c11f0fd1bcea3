"""Words and word n-grams of whole texts as 64-bit hashes.

A word is a run of bytes other than blank and the control characters 9 to 13;
A to Z count as a to z.  All words of a slice of texts are hashed together
with array operations, so no Python code runs per word.  Two different words
share a hash with a chance of about one in 10^19.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_CODES = np.random.default_rng(20250101).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_CODES[ord("A"):ord("Z") + 1] = _CODES[ord("a"):ord("z") + 1]

_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    """base^0 .. base^(n-1), modulo 2^64; kept for the next slice."""
    table = _powers.get(base)
    if table is None or len(table) < n:
        size = max(n, 1 << 16)
        table = np.full(size, base, dtype=np.uint64)
        table[0] = 1
        np.multiply.accumulate(table, out=table)
        if size <= 8 << 20:
            _powers[base] = table
    return table[:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """The numbers with their bits scattered, so that any of them can be used alone."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word in order, and per text the index of its first
    word (with the number of all words at the end).  A null text has no words."""
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(texts) or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    inside = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    before = np.concatenate(([False], inside))
    after = np.concatenate((inside, [False]))
    starts = np.flatnonzero(after & (~before | edge))
    ends = np.flatnonzero(before & (~after | edge))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    coded = _CODES[data]
    coded *= _power_table(_BASE, len(data))
    np.cumsum(coded, out=sums[1:])
    del coded
    hashes = mixed((sums[ends] - sums[starts]) * _power_table(_INVERSE, len(data))[starts])
    return hashes, np.searchsorted(starts, offsets)


def ngrams(words: np.ndarray, n: int) -> np.ndarray:
    """One hash per run of ``n`` neighbouring words; the whole sequence as one
    if it is shorter, nothing if it is empty."""
    size = min(n, len(words))
    if not size:
        return words
    count = len(words) - size + 1
    out = words[:count]
    for k in range(1, size):
        out = mixed(out + np.uint64(k)) + words[k:k + count]
    return mixed(out + np.uint64(size))


def shingle_sets(texts: pa.Array, n: int) -> list[np.ndarray]:
    """Per text the sorted distinct hashes of its ``n``-word shingles."""
    words, first = word_hashes(texts)
    found = ngrams(words, n) if len(words) >= n else words[:0]
    out = []
    for start, end in zip(first[:-1].tolist(), first[1:].tolist()):
        if end - start >= n:
            s = np.sort(found[start:end - n + 1])
            out.append(s[np.concatenate(([True], s[1:] != s[:-1]))])
        else:
            out.append(ngrams(words[start:end], n))
    return out
