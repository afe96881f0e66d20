"""Small gradient-boosted regression trees for yes/no labels, fitted on a bounded sample."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Trees:
    """Complete binary trees as arrays: row t holds tree t; node i has the children 2i+1 and 2i+2."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    start: float

    def margin(self, rows: np.ndarray) -> np.ndarray:
        """Log-odds of every row."""
        total = np.full(len(rows), self.start)
        inner = self.feature.shape[1]
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf, strict=True):
            node = np.zeros(len(rows), dtype=np.int64)
            while len(rows) and node[0] < inner:
                node = 2 * node + 1 + (rows[np.arange(len(rows)), feature[node]] > threshold[node])
            total += leaf[node - inner]
        return total


def _best_split(rows: np.ndarray, slope: np.ndarray, bend: np.ndarray) -> tuple[int, float]:
    """The feature and threshold with the largest gain; (0, infinity) if none gains."""
    best, found = 1e-9, (0, np.inf)
    whole = slope.sum() ** 2 / (bend.sum() + 1)
    for j in range(rows.shape[1]):
        for cut in np.unique(np.quantile(rows[:, j], np.linspace(0.05, 0.95, 10))) if len(rows) else ():
            right = rows[:, j] > cut
            g, h = slope[right].sum(), bend[right].sum()
            gain = g**2 / (h + 1) + (slope.sum() - g) ** 2 / (bend.sum() - h + 1) - whole
            if gain > best:
                best, found = gain, (j, float(cut))
    return found


def fit(rows: np.ndarray, labels: np.ndarray, trees: int = 30, depth: int = 3, step: float = 0.3) -> Trees:
    """Fit by Newton steps on the logistic loss."""
    inner = (1 << depth) - 1
    feature, threshold = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf)
    leaf, start = np.zeros((trees, inner + 1)), float(np.log((labels.mean() + 1e-3) / (1 - labels.mean() + 1e-3)))
    margin = np.full(len(rows), start)
    for t in range(trees):
        chance = 1 / (1 + np.exp(-margin))
        slope, bend, node = labels - chance, chance * (1 - chance), np.zeros(len(rows), np.int64)
        for i in range(inner):
            here = node == i
            feature[t, i], threshold[t, i] = _best_split(rows[here], slope[here], bend[here])
            node[here] = 2 * i + 1 + (rows[here, feature[t, i]] > threshold[t, i])
        for i in range(inner + 1):
            here = node == inner + i
            leaf[t, i] = step * slope[here].sum() / (bend[here].sum() + 1)
        margin += leaf[t, node - inner]
    return Trees(feature, threshold, leaf, start)
