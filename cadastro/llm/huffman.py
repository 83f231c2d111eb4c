"""Canonical Huffman codes of limited length for token ids, in numpy.

Ids are packed into bits block by block.  Every block notes the bit where each
run of ``RUN`` ids begins, so a reader can start there, and so that decoding
advances through all runs of a block at once, one table look-up per id.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Codes of up to 50,000 or so ids have this many bits at most; larger vocabularies
# get longer ones, which a reader's 32-bit window holds up to 24.
MOST_BITS = 16
RUN = 512


def code_lengths(counts: np.ndarray) -> np.ndarray:
    """Optimal code lengths of limited size for positive counts (package-merge)."""
    n = len(counts)
    if n < 2:
        return np.ones(n, np.int64)
    most = MOST_BITS if n <= 1 << MOST_BITS else n.bit_length() + 1
    if most > 24:
        raise ValueError(f"{n} symbols need codes of more than 24 bits")
    order = np.argsort(counts, kind="stable")
    items = counts[order].astype(np.float64)
    merged, levels = items, [np.ones(n, bool)]
    for _ in range(most - 1):
        pairs = merged[: len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
        every = np.concatenate([items, pairs])
        place = np.argsort(every, kind="stable")
        merged = every[place]
        levels.append(place < n)
    lengths = np.zeros(n, np.int64)
    take = 2 * n - 2
    for is_item in levels[::-1]:
        single = int(is_item[:take].sum())
        lengths[:single] += 1
        take = 2 * (take - single)
    out = np.empty(n, np.int64)
    out[order] = lengths
    return out


@dataclass(frozen=True)
class Code:
    """Codes in canonical order: by length, then by id."""

    lengths: np.ndarray  # by id, 0 for ids that never occur
    codes: np.ndarray
    symbols: np.ndarray  # by the next ``bits`` bits
    bits: int

    @classmethod
    def of(cls, lengths: np.ndarray) -> Code:
        bits = max(MOST_BITS, int(lengths.max(initial=0)))
        used = np.flatnonzero(lengths)
        order = used[np.argsort(lengths[used], kind="stable")]
        spans = 1 << (bits - lengths[order])
        starts = np.cumsum(spans) - spans
        codes = np.zeros(len(lengths), np.int64)
        codes[order] = starts >> (bits - lengths[order])
        symbols = np.zeros(1 << bits, np.int64)
        symbols[: spans.sum()] = np.repeat(order, spans)
        return cls(lengths, codes, symbols, bits)

    def encode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The packed bits as bytes, and the bit where every run of ids begins."""
        size = self.lengths[ids]
        ends = np.cumsum(size)
        at = ends - size
        # Each code lies in one 32-bit word or reaches into the next; fields don't overlap, so they add up.
        wide = self.codes[ids] << (64 - (at & 31) - size)
        words = int(ends[-1] if len(ends) else 0) // 32 + 2
        high = np.bincount(at >> 5, (wide >> 32) & 0xFFFFFFFF, words)
        low = np.bincount((at >> 5) + 1, wide & 0xFFFFFFFF, words)
        return (high + low).astype(np.int64).astype(">u4").view(np.uint8), at[::RUN].astype("<u8")

    def decode(self, data: np.ndarray, runs: np.ndarray, n: int) -> np.ndarray:
        """The ``n`` ids of a block."""
        padded = np.concatenate([data, np.zeros(8, np.uint8)]).astype(np.uint32)
        windows = padded[:-3] << 24 | padded[1:-2] << 16 | padded[2:-1] << 8 | padded[3:]
        length_of = self.lengths[self.symbols]
        out = np.empty((RUN, len(runs)), np.uint32)
        at = runs.astype(np.int64)
        last = len(windows) - 1
        for i in range(RUN):
            next_bits = (windows[np.minimum(at >> 3, last)] << (at & 7).astype(np.uint32)) >> np.uint32(32 - self.bits)
            out[i] = self.symbols[next_bits]
            at += length_of[next_bits]
        return out.T.ravel()[:n]
