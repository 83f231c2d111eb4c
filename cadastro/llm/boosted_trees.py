"""Gradient-boosted decision trees for yes/no labels, in numpy.

Trees are complete and stored as flat node arrays, so scoring a table is a
few array look-ups per level.  Features can be constrained: along them the
score then never rises (-1) or never falls (+1), whatever the training rows say.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class TreeModel:
    feature: np.ndarray  # trees x inner nodes
    threshold: np.ndarray  # a row goes right when its value is greater
    value: np.ndarray  # trees x leaves
    base: float

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probability of the label 1 for each row."""
        total = np.full(len(x), self.base)
        rows = np.arange(len(x))
        for f, t, v in zip(self.feature, self.threshold, self.value, strict=True):
            node = np.zeros(len(x), np.int64)
            while len(node) and node[0] < len(f):
                node = 2 * node + 1 + (x[rows, f[node]] > t[node])
            total += v[node - len(f)]
        return 1 / (1 + np.exp(-total))


def _splits(g: np.ndarray, h: np.ndarray, cells: np.ndarray, shape: tuple, penalty: float, monotone: np.ndarray, bounds: np.ndarray):
    """Best feature and bin of every node of a level: sums of gradients on both
    sides of each cut, and the gain of cuts that keep the constraints."""
    G = np.bincount(cells, np.repeat(g, shape[1]), np.prod(shape)).reshape(shape).cumsum(axis=2)
    H = np.bincount(cells, np.repeat(h, shape[1]), np.prod(shape)).reshape(shape).cumsum(axis=2)
    g_all, h_all = G[:, :, -1:], H[:, :, -1:]
    low, high = bounds[:, 0, None, None], bounds[:, 1, None, None]
    left = np.clip(-G / (H + penalty), low, high)
    right = np.clip(-(g_all - G) / (h_all - H + penalty), low, high)
    whole = np.clip(-g_all / (h_all + penalty), low, high)
    loss = lambda w, a, b: a * w + 0.5 * (b + penalty) * w * w
    gain = loss(whole, g_all, h_all) - loss(left, G, H) - loss(right, g_all - G, h_all - H)
    gain[(H < 1) | (h_all - H < 1) | ((right - left) * monotone[None, :, None] < 0)] = 0
    flat = gain.reshape(shape[0], -1)
    best = flat.argmax(axis=1)
    at = np.arange(shape[0])
    cut = (at, best // shape[2], best % shape[2])
    return cut[1], np.where(flat[at, best] > 1e-9, cut[2], shape[2] - 1), left[cut], right[cut]


def fit(x: np.ndarray, y: np.ndarray, monotone: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15, bins: int = 64, penalty: float = 2.0) -> TreeModel:
    """Fit to labels 0 and 1 with logistic loss.  Without rows the model says 0.5."""
    share = np.clip(y.mean(), 1e-3, 1 - 1e-3) if len(y) else 0.5
    base = float(np.log(share / (1 - share)))
    inner = 2**depth - 1
    if not len(y) or y.min() == y.max():
        return TreeModel(np.zeros((0, inner), np.int64), np.zeros((0, inner)), np.zeros((0, inner + 1)), base)
    edges = np.quantile(x, np.linspace(0, 1, bins + 1)[1:-1], axis=0, method="lower").T  # features x (bins - 1)
    binned = np.stack([np.searchsorted(np.unique(e), c, side="left") for e, c in zip(edges, x.T, strict=True)], axis=1)
    cuts = [np.append(u := np.unique(e), np.full(bins - len(u), np.inf)) for e in edges]
    score = np.full(len(y), base)
    features, thresholds, values = [], [], []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-score))
        g, h = p - y, p * (1 - p)
        node = np.zeros(len(y), np.int64)
        bounds = np.array([[-4.0, 4.0]])
        feature, threshold = [], []
        for level in range(depth):
            shape = (2**level, x.shape[1], bins)
            cells = ((node[:, None] * shape[1] + np.arange(shape[1])) * bins + binned).ravel()
            f, b, left, right = _splits(g, h, cells, shape, penalty, monotone, bounds)
            feature.append(f)
            threshold.append(np.array([cuts[i][j] for i, j in zip(f, b, strict=True)]))
            node = 2 * node + (binned[np.arange(len(y)), f[node]] > b[node])
            middle = (left + right) / 2
            sign = monotone[f] * (b < bins - 1)
            lower, upper = bounds.copy(), bounds.copy()  # of the left and the right child
            lower[sign > 0, 1] = upper[sign > 0, 0] = middle[sign > 0]
            lower[sign < 0, 0] = upper[sign < 0, 1] = middle[sign < 0]
            bounds = np.stack([lower, upper], axis=1).reshape(-1, 2)
        leaf = -np.bincount(node, g, 2**depth) / (np.bincount(node, h, 2**depth) + penalty)
        leaf = rate * np.clip(leaf, bounds[:, 0], bounds[:, 1])
        score += leaf[node]
        features.append(np.concatenate(feature))
        thresholds.append(np.concatenate(threshold))
        values.append(leaf)
    return TreeModel(np.array(features), np.array(thresholds), np.array(values), base)
