"""Words, lines and n-grams of many documents at once, as numpy arrays.

A :class:`TextBlock` lays the UTF-8 bytes of several documents end to end and
finds their words with a handful of array operations, so tasks spend
nanoseconds per byte.  Hashes are 64-bit: every byte value has a random
64-bit weight, positions are powers of an odd constant, and differences of
prefix sums give the hash of any span.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes worked on at once; a longer document makes one block by itself.
BLOCK_BYTES = 1_000_000

_WHITE = np.zeros(256, bool)
_WHITE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_WEIGHT = np.random.default_rng(20_240_229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_powers: list[np.ndarray] = []


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n-1 of the base and of its inverse modulo 2**64."""
    if not _powers or len(_powers[0]) < n:
        size = max(n, BLOCK_BYTES + 65_536)
        tables = []
        for base in (_BASE, pow(_BASE, -1, 2**64)):
            t = np.full(size, base, np.uint64)
            t[0] = 1
            tables.append(np.cumprod(t, dtype=np.uint64))
        _powers[:] = tables
    return _powers[0], _powers[1]


def mix(h: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every input bit."""
    h = h ^ (h >> np.uint64(31))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(29)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(32)
    return h


def _span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    up, down = _power_tables(len(values) + 1)
    prefix = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=prefix[1:])
    return (prefix[ends] - prefix[starts]) * down[starts]


def ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of each run of ``n`` consecutive values (``len - n + 1`` of them)."""
    m = len(hashes) - n + 1
    if m <= 0:
        return np.zeros(0, np.uint64)
    up, down = _power_tables(len(hashes) + 1)
    prefix = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * up[: len(hashes)], out=prefix[1:])
    return mix((prefix[n:] - prefix[:m]) * down[:m] ^ np.uint64(n))


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``starts[i], starts[i] + 1, ...`` (``counts[i]`` values) for every i, end to end."""
    total = int(counts.sum())
    offsets = np.cumsum(counts) - counts
    return np.arange(total) + np.repeat(starts - offsets, counts)


def repeated(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values of a sorted array and how often each occurs."""
    first = np.flatnonzero(np.concatenate([[True], sorted_values[1:] != sorted_values[:-1]])) if len(sorted_values) else np.zeros(0, np.int64)
    return first, np.diff(np.append(first, len(sorted_values)))


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values (for large arrays much faster than ``np.unique``)."""
    ordered = np.sort(values)
    return ordered[repeated(ordered)[0]]


class HashSet:
    """Membership in a set of hashes: a bit table first, then binary search."""

    def __init__(self, values: np.ndarray):
        self.values = np.sort(values)
        self.table = np.zeros(1 << 20, bool)
        self.table[(values & np.uint64(0xFFFFF)).astype(np.int64)] = True

    def where(self, hashes: np.ndarray) -> np.ndarray:
        """Positions of the hashes that are in the set."""
        if not len(self.values):
            return np.zeros(0, np.int64)
        maybe = np.flatnonzero(self.table[(hashes & np.uint64(0xFFFFF)).astype(np.int64)])
        found = np.minimum(np.searchsorted(self.values, hashes[maybe]), len(self.values) - 1)
        return maybe[self.values[found] == hashes[maybe]]


class TextBlock:
    """Some documents' texts: ``data`` their bytes, each text followed by a
    line feed, text i at ``[bounds[i], bounds[i + 1] - 1)``."""

    def __init__(self, texts: pa.Array, lower: bool = False):
        nothing, end = pa.scalar("", pa.large_string()), pa.scalar("\n", pa.large_string())
        closed = pc.binary_join_element_wise(pc.fill_null(texts.cast(pa.large_string()), nothing), nothing, end)
        _, offsets, data = closed.buffers()
        bounds = np.frombuffer(offsets, np.int64)[closed.offset : closed.offset + len(closed) + 1]
        raw = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]] if len(closed) else np.zeros(0, np.uint8)
        self.bounds = bounds - bounds[0] if len(closed) else np.zeros(1, np.int64)
        self.data = _LOWER[raw] if lower else raw
        self.n = len(closed)
        self.white = white = _WHITE[self.data]
        edges = np.flatnonzero(white[1:] != white[:-1]) + 1
        if len(white) and not white[0]:
            edges = np.concatenate([[0], edges])
        self.starts, self.ends = edges[0::2], edges[1::2]
        # Words of document i: [word_bounds[i], word_bounds[i + 1]).
        self.word_bounds = np.searchsorted(self.starts, self.bounds)
        self.n_words = np.diff(self.word_bounds)

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of byte spans; equal spans have equal hashes in every block."""
        return mix(_span_hashes(_WEIGHT[self.data], starts, ends) ^ (ends - starts).astype(np.uint64))

    def words(self) -> np.ndarray:
        return self.spans(self.starts, self.ends)

    def sum_by_doc(self, values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Sums of ``values`` over ``[bounds[i], bounds[i + 1])``."""
        total = np.zeros(len(values) + 1, np.int64)
        np.cumsum(values, out=total[1:])
        return total[bounds[1:]] - total[bounds[:-1]]


def slices(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Cut an array of texts into row ranges of at most ``limit`` bytes, or one row."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    ends = np.cumsum(sizes)
    at = 0
    while at < len(sizes):
        done = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, done + limit, side="right")))
        yield at, to
        at = to


def binary(values: np.ndarray) -> bytes:
    return np.ascontiguousarray(values).tobytes()


def column(array) -> pa.Array:
    """One array from a table's column, however many chunks it has."""
    if isinstance(array, pa.ChunkedArray):
        return array.combine_chunks() if array.num_chunks != 1 else array.chunk(0)
    return array
