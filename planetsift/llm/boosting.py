"""Gradient-boosted trees for small binary problems: logistic loss, shallow trees,
splits at quantiles.  All nodes of a level are looked up at once when predicting."""

from __future__ import annotations

import numpy as np


class BoostedTrees:
    def __init__(self, n_trees: int = 60, depth: int = 4, rate: float = 0.2, least: float = 1.0):
        self.n_trees, self.depth, self.rate, self.least = n_trees, depth, rate, least
        self.trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        self.start = 0.0

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        self.start = float(np.log((y.mean() + 1e-6) / (1 - y.mean() + 1e-6)))
        cuts = [np.unique(np.quantile(c, np.linspace(0, 1, 33)[1:-1])) for c in x.T]
        bins = np.stack([np.searchsorted(c, v, "left") for c, v in zip(cuts, x.T)], 1)
        score = np.full(len(y), self.start)
        for _ in range(self.n_trees):
            p = 1 / (1 + np.exp(-score))
            grad, hess = y - p, p * (1 - p)
            feature = np.zeros((1 << self.depth) - 1, np.int64)
            limit = np.full(len(feature), np.inf)
            node = np.zeros(len(y), np.int64)
            for level in range(self.depth):
                width, first = 1 << level, (1 << level) - 1
                best = np.full(width, 1e-9)
                for f, c in enumerate(cuts):
                    if not len(c):
                        continue
                    cell, shape = (node - first) * (len(c) + 1) + bins[:, f], (width, len(c) + 1)
                    g = np.bincount(cell, grad, width * (len(c) + 1)).reshape(shape).cumsum(1)
                    h = np.bincount(cell, hess, width * (len(c) + 1)).reshape(shape).cumsum(1)
                    rest_g, rest_h = g[:, -1:] - g[:, :-1], h[:, -1:] - h[:, :-1]
                    gain = g[:, :-1] ** 2 / (h[:, :-1] + self.least) + rest_g**2 / (rest_h + self.least)
                    gain -= g[:, -1:] ** 2 / (h[:, -1:] + self.least)
                    at = gain.argmax(1)
                    top = gain[np.arange(width), at]
                    for i in np.flatnonzero(top > best):
                        best[i], feature[first + i], limit[first + i] = top[i], f, c[at[i]]
                node = 2 * node + 1 + (x[np.arange(len(y)), feature[node]] > limit[node])
            leaf = node - len(feature)
            g, h = (np.bincount(leaf, w, 1 << self.depth) for w in (grad, hess))
            value = self.rate * g / (h + self.least)
            self.trees.append((feature, limit, value))
            score += value[leaf]
        return self

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        total, rows = np.full(len(x), self.start), np.arange(len(x))
        for feature, limit, value in self.trees:
            node = np.zeros(len(x), np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (x[rows, feature[node]] > limit[node])
            total += value[node - len(feature)]
        return total
