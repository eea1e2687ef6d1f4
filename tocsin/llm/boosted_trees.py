"""Histogram gradient-boosted trees for a 0/1 label, in NumPy.

Columns are cut into at most 64 quantile bins; each level of a tree is chosen
from per-bin sums of gradients and hessians. A fitted model is four flat
arrays, so scoring walks all rows of a batch down every tree with array
lookups and no per-row Python.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 64


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees laid out level by level: the children of node
    ``i`` are ``2 i + 1`` and ``2 i + 2``. A row goes right if its column
    ``column[tree, i]`` is above ``threshold[tree, i]``."""

    column: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    base: float

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of statistics."""
        at = np.arange(len(rows))
        total = np.full(len(rows), self.base)
        inner = self.column.shape[1]
        for column, threshold, leaf in zip(self.column, self.threshold, self.leaf):
            node = np.zeros(len(rows), dtype=np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (rows[at, column[node]] > threshold[node])
            total += leaf[node - inner] if len(node) else 0.0
        return 1.0 / (1.0 + np.exp(-total))


def fit_boosted_trees(
    rows: np.ndarray,
    labels: np.ndarray,
    trees: int = 80,
    depth: int = 4,
    rate: float = 0.15,
    ridge: float = 1.0,
    least_hessian: float = 5.0,
) -> BoostedTrees:
    """Fit to statistics ``rows`` (n x columns) and 0/1 ``labels``.

    Without rows the model gives 0.5 to everything; with one class only, that
    class's smoothed share. Rows that tie in all columns share a leaf.
    """
    n, width = rows.shape
    inner = 2**depth - 1
    column = np.zeros((trees, inner), dtype=np.int64)
    threshold = np.full((trees, inner), np.inf)
    leaf = np.zeros((trees, inner + 1))
    share = (labels.sum() + 1.0) / (n + 2.0)
    base = float(np.log(share / (1.0 - share)))
    if n == 0:
        return BoostedTrees(column, threshold, leaf, base)

    edges = [np.unique(np.quantile(rows[:, c], np.arange(1, BINS) / BINS)) for c in range(width)]
    binned = np.stack([np.searchsorted(edges[c], rows[:, c], side="left") for c in range(width)], axis=1)
    cell = binned + np.arange(width) * BINS
    score = np.full(n, base)
    for t in range(trees):
        p = 1.0 / (1.0 + np.exp(-score))
        gradient, hessian = labels - p, p * (1.0 - p)
        node = np.zeros(n, dtype=np.int64)
        for level in range(depth):
            first, count = 2**level - 1, 2**level
            where = ((node - first)[:, None] * (width * BINS) + cell).ravel()
            size = count * width * BINS
            g = np.bincount(where, np.repeat(gradient, width), size).reshape(count, width, BINS).cumsum(axis=2)
            h = np.bincount(where, np.repeat(hessian, width), size).reshape(count, width, BINS).cumsum(axis=2)
            all_g, all_h = g[:, :, -1:], h[:, :, -1:]
            gain = g**2 / (h + ridge) + (all_g - g) ** 2 / (all_h - h + ridge) - all_g**2 / (all_h + ridge)
            gain[(h < least_hessian) | (all_h - h < least_hessian)] = 0.0
            best = gain.reshape(count, -1).argmax(axis=1)
            for k in range(count):
                c, b = divmod(int(best[k]), BINS)
                if gain[k, c, b] > 1e-9 and b < len(edges[c]):
                    column[t, first + k], threshold[t, first + k] = c, edges[c][b]
            node = 2 * node + 1 + (rows[np.arange(n), column[t, node]] > threshold[t, node])
        g = np.bincount(node - inner, gradient, inner + 1)
        h = np.bincount(node - inner, hessian, inner + 1)
        leaf[t] = rate * g / (h + ridge)
        score += leaf[t, node - inner]
    return BoostedTrees(column, threshold, leaf, base)
