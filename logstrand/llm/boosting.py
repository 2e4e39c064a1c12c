"""Histogram gradient-boosted trees for two classes, in numpy.

Trees are complete binary trees kept in flat arrays: node i has the children 2i + 1 and
2i + 2, so one numpy step moves all rows one level down.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS, DEPTH, ROUNDS, RATE = 64, 4, 80, 0.2
#: L2 penalty of a leaf's value, and the least curvature on either side of a split.
PENALTY, LEAST = 1.0, 5.0


@dataclass
class Trees:
    """``start`` is the log-odds before the first tree; the arrays have one row for each tree."""

    start: float
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The probability of class 1 for every row of features."""
        odds, all_rows = np.full(len(rows), self.start), np.arange(len(rows))
        for feature, threshold, value in zip(self.feature, self.threshold, self.value, strict=True):
            node = np.zeros(len(rows), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (rows[all_rows, feature[node]] > threshold[node])
            odds += value[node - len(feature)]
        return 1 / (1 + np.exp(-odds))


def fit(rows: np.ndarray, labels: np.ndarray, rounds: int = ROUNDS) -> Trees:
    """Fit trees to rows of features and labels 0 and 1. With one class only, no tree is grown."""
    share = (labels.sum() + 1) / (len(labels) + 2)
    start = float(np.log(share / (1 - share)))
    inner, leaves, width = 2**DEPTH - 1, 2**DEPTH, rows.shape[1]
    if len(np.unique(labels)) < 2:
        return Trees(start, np.zeros((0, inner), int), np.zeros((0, inner)), np.zeros((0, leaves)))
    edges = np.quantile(rows, np.linspace(0, 1, BINS + 1)[1:-1], axis=0)
    binned = np.stack([np.searchsorted(edges[:, j], rows[:, j]) for j in range(width)], 1)
    odds = np.full(len(rows), start)
    features, thresholds, values = [], [], []
    for _ in range(rounds):
        chance = 1 / (1 + np.exp(-odds))
        slope, curve = labels - chance, chance * (1 - chance)
        feature, threshold = np.zeros(inner, int), np.full(inner, np.inf)
        node = np.zeros(len(rows), np.int64)
        for level in range(DEPTH):
            first, count = 2**level - 1, 2**level
            cell = (node - first)[:, None] * (width * BINS) + np.arange(width) * BINS + binned
            total = lambda w: np.bincount(
                cell.ravel(), np.repeat(w, width), count * width * BINS
            ).reshape(count, width, BINS)
            g, h = total(slope).cumsum(2), total(curve).cumsum(2)
            gain = lambda a, b: a * a / (b + PENALTY)
            better = gain(g, h) + gain(g[..., -1:] - g, h[..., -1:] - h) - gain(g[..., -1:], h[..., -1:])
            better[(h < LEAST) | (h[..., -1:] - h < LEAST)] = 0
            better[..., -1] = 0
            best = better.reshape(count, -1).argmax(1)
            cut = better.reshape(count, -1).max(1) > 1e-6
            feature[first : first + count] = best // BINS
            at = np.minimum(best % BINS, BINS - 2)
            threshold[first : first + count] = np.where(cut, edges[at, best // BINS], np.inf)
            node = 2 * node + 1 + (rows[np.arange(len(rows)), feature[node]] > threshold[node])
        leaf = node - inner
        value = RATE * np.bincount(leaf, slope, leaves) / (np.bincount(leaf, curve, leaves) + PENALTY)
        odds += value[leaf]
        features.append(feature), thresholds.append(threshold), values.append(value)
    return Trees(start, np.array(features), np.array(thresholds), np.array(values))
