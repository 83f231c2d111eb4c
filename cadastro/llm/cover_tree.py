"""Cover trees over integer vectors, built and searched with array operations.

Every node stands for a contiguous run of points that lie within ``radius`` of
its centre.  Its children cover half that radius each, and their centres are
further apart than that.  Running totals over the points in tree order give
the sum of any node's points by one subtraction.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# A node with so few points is not divided further.
LEAF_POINTS = 8


def squared(a: np.ndarray) -> np.ndarray:
    """Exact squared lengths of integer vectors (last axis)."""
    return np.einsum("...i,...i->...", a, a)


@dataclass
class CoverTree:
    order: np.ndarray  # points in tree order
    centre: np.ndarray  # for each node a point,
    radius: np.ndarray  # the greatest distance of its points from it,
    start: np.ndarray  # its run in ``order``
    end: np.ndarray
    child: np.ndarray  # and its children: nodes child to child + children
    children: np.ndarray

    @classmethod
    def of(cls, points: np.ndarray) -> CoverTree:
        order = np.arange(len(points))
        centre, start, end = np.zeros(1, np.int64), np.zeros(1, np.int64), np.full(1, len(points))
        radius = np.sqrt(squared(points - points[0]).max(keepdims=True).astype(float))
        levels, total = [], 0
        while len(centre):
            divided = np.flatnonzero((end - start > LEAF_POINTS) & (radius > 0))
            at = _runs(start[divided], end[divided])
            sizes = end[divided] - start[divided]
            own = order[at]
            node, number, distance = _cover(points, own, np.repeat(np.arange(len(divided)), sizes), centre[divided], radius[divided] / 2)
            # The points of one child side by side, within their parent's run.
            moved = np.lexsort((number, node))
            order[at] = own[moved]
            key = node[moved] * (len(own) + 1) + number[moved]
            first = np.flatnonzero(np.diff(key, prepend=-1))
            counts = np.bincount(node[moved][first], minlength=len(divided))
            child, children = np.zeros(len(centre), np.int64), np.zeros(len(centre), np.int64)
            child[divided], children[divided] = total + len(centre) + np.cumsum(counts) - counts, counts
            levels.append((centre, radius, start, end, child, children))
            total += len(centre)
            last = np.append(first[1:], len(own))
            start, end = at[first], at[last - 1] + 1 if len(first) else first
            radius = np.maximum.reduceat(distance[moved], first) if len(first) else np.zeros(0)
            # A child's centre is the only point at distance 0 that was chosen, or equals it.
            nearest = np.lexsort((distance[moved], key))
            centre = own[moved][nearest][first] if len(first) else first
        return cls(order, *(np.concatenate(x) for x in zip(*levels, strict=True)))

    def nearest(self, points: np.ndarray, totals: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Every point's nearest entry (the first among equals), and for each
        entry how many points it has and their sum.

        ``totals`` are the running totals of the points in tree order.  A node
        goes to one entry as a whole when, by the triangle inequality, no other
        entry can be as near to any of its points; otherwise its children are
        looked at, and in the end single points.
        """
        found = np.zeros(len(points), np.int64)
        counts, sums = np.zeros(len(entries), np.int64), np.zeros(entries.shape, np.int64)
        nodes = np.zeros(1, np.int64)
        while len(nodes):
            exact = squared(points[self.centre[nodes]][:, None] - entries)
            best = exact.argmin(1)
            distance = np.sqrt(exact.astype(float))
            least = distance[np.arange(len(nodes)), best]
            distance[np.arange(len(nodes)), best] = np.inf
            radius = self.radius[nodes]
            # The margin is far above the rounding of square roots.
            clear = (radius == 0) | (distance.min(1) - least > 2 * radius + 1e-6 * (1 + radius + least))
            whole, entry = nodes[clear], best[clear]
            a, b = self.start[whole], self.end[whole]
            np.add.at(counts, entry, b - a)
            np.add.at(sums, entry, totals[b] - totals[a])
            step = np.zeros(len(points) + 1, np.int64)
            np.add.at(step, a, entry + 1)
            np.add.at(step, b, -entry - 1)
            inside = np.cumsum(step[:-1])
            found[self.order[inside > 0]] = inside[inside > 0] - 1
            open_ = nodes[~clear]
            leaves = open_[self.children[open_] == 0]
            single = self.order[_runs(self.start[leaves], self.end[leaves])]
            if len(single):
                entry = squared(points[single][:, None] - entries).argmin(1)
                found[single] = entry
                np.add.at(counts, entry, 1)
                np.add.at(sums, entry, points[single])
            nodes = _runs(self.child[open_], self.child[open_] + self.children[open_])
        return found, counts, sums


def _runs(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """``starts[i], ..., ends[i] - 1`` for every i, end to end."""
    sizes = ends - starts
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def _cover(points: np.ndarray, own: np.ndarray, node: np.ndarray, centre: np.ndarray, reach: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Deal the points ``own`` of several nodes to centres at most ``reach`` away.

    A node's first centre is its own; then the first point out of reach of all
    centres so far becomes the next one.  Returns node, number of the centre
    within it, and distance, for every point.
    """
    number, distance = np.zeros(len(own), np.int64), np.zeros(len(own))
    left, turn = np.arange(len(own)), 0
    while len(left):
        away = np.sqrt(squared(points[own[left]] - points[centre[node[left]]]).astype(float))
        near = away <= reach[node[left]]
        number[left[near]], distance[left[near]] = turn, away[near]
        left, turn = left[~near], turn + 1
        nodes, first = np.unique(node[left], return_index=True)
        centre = centre.copy()
        centre[nodes] = own[left[first]]
    return node, number, distance
