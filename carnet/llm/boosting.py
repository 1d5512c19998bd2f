"""Gradient-boosted trees for two classes, small enough to fit on the driver from a bounded sample."""

from __future__ import annotations

import numpy as np


class BoostedTrees:
    """Logistic boosting with trees of fixed depth; predict() gives probabilities."""

    def __init__(self, trees: int = 40, depth: int = 3, rate: float = 0.3, cuts: int = 24):
        self.trees, self.depth, self.rate, self.cuts = trees, depth, rate, cuts

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        self.start = float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1)))
        self.grown = []
        bounds = [np.unique(np.quantile(column, np.linspace(0, 1, self.cuts + 1)[:-1])) for column in x.T]
        score = np.full(len(y), self.start)
        for _ in range(self.trees):
            chance = 1 / (1 + np.exp(-score))
            nodes = self._grow(x, y - chance, chance * (1 - chance), bounds)
            self.grown.append(nodes)
            score += self._leaves(nodes, x)
        return self

    def _grow(self, x, slope, curve, bounds) -> list[tuple[int, float, float]]:
        """Nodes in heap order as (column, bound, value); rows above the bound go right."""
        nodes, at = [], np.zeros(len(x), dtype=np.int64)
        for node in range(2 ** (self.depth + 1) - 1):
            rows = np.flatnonzero(at == node)
            value = self.rate * slope[rows].sum() / (curve[rows].sum() + 1)
            best = (1e-6, 0, np.inf)
            if len(rows) > 1 and node < 2**self.depth - 1:
                for column, own in enumerate(bounds):
                    right = x[rows, column][:, None] > own
                    g, h = slope[rows] @ right, curve[rows] @ right
                    rest_g, rest_h = slope[rows].sum() - g, curve[rows].sum() - h
                    gain = g**2 / (h + 1) + rest_g**2 / (rest_h + 1) - slope[rows].sum() ** 2 / (curve[rows].sum() + 1)
                    k = int(gain.argmax())
                    best = max(best, (float(gain[k]), column, float(own[k])))
            nodes.append((best[1], best[2], float(value)))
            if node < 2**self.depth - 1:
                at[rows] = 2 * node + 1 + (x[rows, best[1]] > best[2])
        return nodes

    def _leaves(self, nodes, x) -> np.ndarray:
        columns, bounds, values = map(np.array, zip(*nodes))
        at = np.zeros(len(x), dtype=np.int64)
        for _ in range(self.depth):
            at = 2 * at + 1 + (x[np.arange(len(x)), columns[at]] > bounds[at])
        return values[at]

    def predict(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.start - sum(self._leaves(nodes, x) for nodes in self.grown)))
