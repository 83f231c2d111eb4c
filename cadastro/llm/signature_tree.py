"""Finding all pairs of similar sets with a tree of bitmaps.

Every set has a bitmap of its hashed tokens.  A node of the tree holds the
OR of its members' bitmaps and the range of their sizes, which bounds how many
tokens any member of one node can share with any member of another.  The tree
is joined with itself from the root down; node pairs whose bound cannot reach
the threshold are dropped with everything below them, and the remaining pairs
of sets are compared exactly.  Sets already known to be connected are not
compared again, so thousands of mutual near copies cost about one comparison
each.
"""

from __future__ import annotations

import numpy as np

from cadastro.llm.text_blocks import ranges

FAN_OUT = 8
BITS = 1024


class _Level:
    def __init__(self, bits: np.ndarray, low: np.ndarray, high: np.ndarray, excess: np.ndarray):
        self.bits, self.low, self.high, self.excess = bits, low, high, excess

    def above(self) -> _Level:
        at = np.arange(0, len(self.low), FAN_OUT)
        return _Level(
            np.bitwise_or.reduceat(self.bits, at), np.minimum.reduceat(self.low, at), np.maximum.reduceat(self.high, at), np.maximum.reduceat(self.excess, at)
        )

    def possible(self, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
        """Whether a member of ``a[i]`` and one of ``b[i]`` can reach the threshold.

        Shared tokens lie in shared bits; ``excess``, the tokens of a set
        beyond its distinct bits, covers those that share a bit.
        """
        common = np.bitwise_count(self.bits[a] & self.bits[b]).sum(axis=1, dtype=np.int64)
        most = np.minimum(common + np.minimum(self.excess[a], self.excess[b]), np.minimum(self.high[a], self.high[b]))
        sizes = (100 * self.high[a] >= percent * self.low[b]) & (100 * self.high[b] >= percent * self.low[a])
        return sizes & ((100 + percent) * most >= percent * (self.low[a] + self.low[b]))


def _leaf_pairs(leaves: _Level, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of leaves (first <= second) that may hold similar sets."""
    levels = [leaves]
    while len(levels[-1].low) > 1:
        levels.append(levels[-1].above())
    a = b = np.zeros(1, np.int64)
    for level in levels[-2::-1]:
        step = np.arange(FAN_OUT)
        a2 = (a[:, None, None] * FAN_OUT + step[:, None] + 0 * step).ravel()
        b2 = (b[:, None, None] * FAN_OUT + step + 0 * step[:, None]).ravel()
        keep = (a2 <= b2) & (b2 < len(level.low))
        a, b = a2[keep], b2[keep]
        keep = np.concatenate([level.possible(a[i : i + 65_536], b[i : i + 65_536], percent) for i in range(0, len(a), 65_536)] or [np.zeros(0, bool)])
        a, b = a[keep], b[keep]
    order = np.lexsort((b, a))
    return a[order], b[order]


def connect_similar(sets: list[np.ndarray], percent: int, known: np.ndarray | None = None) -> np.ndarray:
    """Label sets so that those linked by chains of similar pairs share a label.

    Two sets are similar when ``100 * intersection >= percent * union``.
    ``sets`` hold distinct 64-bit token hashes.  ``known`` may give labels of
    sets that are already connected.
    """
    sizes = np.array([len(s) for s in sets], np.int64)
    flat = np.concatenate(sets)
    least = np.minimum.reduceat(flat, np.cumsum(sizes) - sizes)
    order = np.lexsort((sizes, least))  # near copies mostly have the same least token
    sets, sizes = [sets[i] for i in order], sizes[order]
    flat = np.concatenate(sets)
    starts = np.cumsum(sizes) - sizes
    tokens, flat = np.unique(flat, return_inverse=True)
    held = np.zeros((len(sets), BITS), bool)
    held[np.repeat(np.arange(len(sets)), sizes), (tokens[flat] % np.uint64(BITS)).astype(np.int64)] = True
    bits = np.packbits(held, axis=1).view(np.uint64)
    excess = sizes - np.bitwise_count(bits).sum(axis=1, dtype=np.int64)
    docs = _Level(bits, sizes, sizes, excess)
    label = np.arange(len(sets)) if known is None else np.unique(known[order], return_inverse=True)[1]
    first, second = _leaf_pairs(docs.above(), percent)
    marked = np.zeros(len(tokens), bool)
    cuts = np.searchsorted(first, np.arange(-(-len(sets) // FAN_OUT) + 1))
    for leaf in range(len(cuts) - 1):
        others = (second[cuts[leaf] : cuts[leaf + 1], None] * FAN_OUT + np.arange(FAN_OUT)).ravel()
        others = others[others < len(sets)]
        for x in range(leaf * FAN_OUT, min((leaf + 1) * FAN_OUT, len(sets))):
            y = others[(others > x) & (label[others] != label[x])]
            y = y[docs.possible(np.full(len(y), x), y, percent)] if len(y) else y
            if not len(y):
                continue
            mine = flat[starts[x] : starts[x] + sizes[x]]
            marked[mine] = True
            shared = np.add.reduceat(marked[flat[ranges(starts[y], sizes[y])]].astype(np.int64), np.cumsum(sizes[y]) - sizes[y])
            marked[mine] = False
            linked = y[100 * shared >= percent * (sizes[x] + sizes[y] - shared)]
            if len(linked):
                label[np.isin(label, label[linked])] = label[x]
    out = np.empty(len(sets), np.int64)
    out[order] = label
    return out
