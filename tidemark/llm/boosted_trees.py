"""Gradient-boosted trees on histograms, kept as flat arrays so that numpy walks all rows at once."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Trees:
    """Complete binary trees: ``feature`` and ``threshold`` by tree and inner node, ``value`` by tree and leaf."""

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        margin, at, inner = np.full(len(rows), self.base), np.arange(len(rows)), self.feature.shape[1]
        for feature, threshold, value in zip(self.feature, self.threshold, self.value, strict=True):
            node = np.zeros(len(rows), np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (rows[at, feature[node]] >= threshold[node])
            margin += value[node - inner]
        return 1 / (1 + np.exp(-margin))


def fit(rows: np.ndarray, labels: np.ndarray, trees: int = 80, depth: int = 4, bins: int = 64,
        rate: float = 0.15, l2: float = 1.0) -> Trees:
    """Logistic loss, Newton steps.  One label only, or no rows, gives a constant score."""
    inner, share = 2**depth - 1, (labels.sum() + 0.5) / (len(labels) + 1)
    out = Trees(float(np.log(share / (1 - share))), np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf),
                np.zeros((trees, inner + 1)))
    if len(set(labels.tolist())) < 2:
        return out
    n, width = rows.shape
    edges = [np.unique(np.quantile(rows[:, f], np.linspace(0, 1, bins + 1)[1:-1])) for f in range(width)]
    binned = np.stack([np.searchsorted(e, rows[:, f], side="right") for f, e in enumerate(edges)], axis=1)
    column, margin = binned + np.arange(width) * bins, np.full(n, out.base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-margin))
        slope, bend, node = p - labels, p * (1 - p), np.zeros(n, np.int64)
        for level in range(depth):
            first, wide = 2**level - 1, 2**level
            cell = ((node - first)[:, None] * (width * bins) + column).ravel()
            shape = (wide, width, bins)
            g, h = (np.bincount(cell, np.repeat(x, width), wide * width * bins).reshape(shape).cumsum(2) for x in (slope, bend))
            whole_g, whole_h = g[:, :, -1:], h[:, :, -1:]
            gain = g**2 / (h + l2) + (whole_g - g)**2 / (whole_h - h + l2) - whole_g**2 / (whole_h + l2)
            gain[(h < 1e-3) | (whole_h - h < 1e-3)] = 0
            best = gain.reshape(wide, -1).argmax(1)
            for k, cut in enumerate(best):
                f, b = divmod(int(cut), bins)
                if gain[k, f, b] > 1e-9 and b < len(edges[f]):
                    out.feature[t, first + k], out.threshold[t, first + k] = f, edges[f][b]
            node = 2 * node + 1 + (rows[np.arange(n), out.feature[t, node]] >= out.threshold[t, node])
        leaf = node - inner
        out.value[t] = -rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, bend, inner + 1) + l2)
        margin += out.value[t, leaf]
    return out
