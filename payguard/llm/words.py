"""Words and word shingles of whole Arrow batches as numpy arrays.

A word is a run of bytes other than space and the control characters 0x09 to
0x0D; A to Z count as a to z. Texts are read in slices of about ``SLICE`` bytes,
so memory follows the longest text, not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE = 1 << 19

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: Bytes of words, and bytes of words without punctuation.
WORD = np.ones(256, dtype=bool)
WORD[[9, 10, 11, 12, 13, 32]] = False
LETTERS = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])

_BASE = 0x9E3779B97F4A7C15
_BYTES = np.random.default_rng(20250101).integers(1, 2**63, 256, dtype=np.uint64)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


class Words(NamedTuple):
    """Words of consecutive rows: ``first[i]:first[i + 1]`` are those of row i."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray

    def text(self, i: int) -> bytes:
        return self.data[self.start[i] : self.end[i]].tobytes()


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(name: str, n: int) -> np.ndarray:
    """Powers 0 to n - 1 of the hash base ("up") or of its inverse ("down"), modulo 2**64."""
    known = _powers[name]
    if len(known) < n:
        base = _BASE if name == "up" else pow(_BASE, -1, 2**64)
        known = np.full(max(n, 2 * len(known)), base, np.uint64)
        known[0] = 1
        known = _powers[name] = np.multiply.accumulate(known)
    return known[:n]


def slices(texts: pa.Array | pa.ChunkedArray, size: int = SLICE) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``(from row, to row, bytes, offsets)`` for runs of rows of about ``size`` bytes; null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    _, places, data = texts.buffers()
    offsets = np.frombuffer(places, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        to = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        yield row, to, data[offsets[row] : offsets[to]], offsets[row : to + 1] - offsets[row]
        row = to


def split(data: np.ndarray, offsets: np.ndarray, letters: np.ndarray = WORD) -> Words:
    """The runs of ``letters`` of one slice, with 64-bit hashes that are the same in every process."""
    n = len(data)
    data = _LOWER[data]
    inside = np.zeros(n + 1, bool)
    inside[:n] = letters[data]
    starts = inside[:n].copy()
    starts[1:] &= ~inside[: n - 1]
    ends = inside[:n] & ~inside[1:]
    edges = offsets[:-1][np.diff(offsets) > 0]
    starts[edges] = inside[edges]
    edges = edges[edges > 0]
    ends[edges - 1] = inside[edges - 1]
    start, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return Words(data, start, end, range_hashes(data, start, end), np.searchsorted(start, offsets))


def range_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte ranges ``data[start:end]``."""
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTES[data] * _power("up", len(data)), out=total[1:])
    return mix((total[end] - total[start]) * _power("down", len(data) + 1)[start])


def gathered(start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The positions ``start[i]`` to ``start[i] + count[i] - 1`` of every i, one after another."""
    ends = np.cumsum(count)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(start - ends + count, count)


def shingle_sets(words: Words, n: int) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of the n-word shingles of each row.

    A row of fewer than n words has its whole sequence as its one shingle, a row
    without words has none.
    """
    factors = mix(np.arange(1, n + 1, dtype=np.uint64)) | np.uint64(1)
    count = len(words.hash)
    joined = np.zeros(max(0, count - n + 1), np.uint64)
    for k in range(n):
        joined += words.hash[k : count - n + 1 + k] * factors[k] if count >= n else 0
    joined = mix(joined)
    for a, b in zip(words.first[:-1], words.first[1:], strict=True):
        if b - a >= n:
            row = np.sort(joined[a : b - n + 1])
            fresh = np.ones(len(row), bool)
            np.not_equal(row[1:], row[:-1], out=fresh[1:])
            yield row[fresh]
        elif b > a:
            yield mix((words.hash[a:b] * factors[: b - a]).sum(keepdims=True) + np.uint64(b - a))
        else:
            yield np.zeros(0, np.uint64)
