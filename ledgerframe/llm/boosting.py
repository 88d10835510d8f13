"""Small gradient-boosted trees for two classes: logistic loss, second-order splits on binned features."""

from __future__ import annotations

import numpy as np

BINS = 32


class BoostedTrees:
    """``probabilities`` of class 1 for rows of numeric features."""

    def __init__(self, x: np.ndarray, y: np.ndarray, rounds: int = 60, depth: int = 4, rate: float = 0.3, least: float = 5.0):
        self.base = float(np.log((y.mean() + 1e-6) / (1 - y.mean() + 1e-6)))
        self.depth, self.trees = depth, []
        cuts = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in x.T]
        binned = np.column_stack([np.searchsorted(c, column, side="left") for c, column in zip(cuts, x.T, strict=True)])
        margin = np.full(len(x), self.base)
        for _ in range(rounds):
            p = 1 / (1 + np.exp(-margin))
            slope, curve = p - y, p * (1 - p)
            # a full tree in heap order: children of node k are 2k + 1 and 2k + 2
            feature, cut, leaf = np.zeros(2**depth - 1, np.int64), np.full(2**depth - 1, np.inf), np.zeros(2**depth)
            node = np.zeros(len(x), np.int64)
            for k in range(2**depth - 1):
                rows = np.flatnonzero(node == k)
                if len(rows):
                    feature[k], cut[k] = self._split(binned[rows], slope[rows], curve[rows], cuts, least)
                node[rows] = 2 * k + 1 + (x[rows, feature[k]] > cut[k])
            node -= 2**depth - 1
            g, h = np.bincount(node, slope, 2**depth), np.bincount(node, curve, 2**depth)
            leaf = -rate * g / (h + 1)
            margin += leaf[node]
            self.trees.append((feature, cut, leaf))

    @staticmethod
    def _split(binned: np.ndarray, slope: np.ndarray, curve: np.ndarray, cuts: list[np.ndarray], least: float) -> tuple[int, float]:
        best, found = 1e-3, (0, np.inf)
        total_g, total_h = slope.sum(), curve.sum()
        for f, values in enumerate(cuts):
            g, h = (np.bincount(binned[:, f], w, len(values) + 1).cumsum()[:-1] for w in (slope, curve))
            gain = g**2 / (h + 1) + (total_g - g) ** 2 / (total_h - h + 1) - total_g**2 / (total_h + 1)
            gain[(h < least / 20) | (total_h - h < least / 20)] = 0
            if len(gain) and gain.max() > best:
                best, found = gain.max(), (f, float(values[int(gain.argmax())]))
        return found

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        margin, rows = np.full(len(x), self.base), np.arange(len(x))
        for feature, cut, leaf in self.trees:
            node = np.zeros(len(x), np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (x[rows, feature[node]] > cut[node])
            margin += leaf[node - (2**self.depth - 1)]
        return 1 / (1 + np.exp(-margin))
