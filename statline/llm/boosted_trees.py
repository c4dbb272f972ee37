"""Gradient-boosted trees for two classes on a bounded training matrix."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 32


@dataclass(frozen=True)
class BoostedTrees:
    """Complete trees of one depth: node k of a tree splits at ``feature <= cut`` into 2k + 1 and 2k + 2."""

    start: float
    features: np.ndarray  # (trees, inner nodes)
    cuts: np.ndarray
    leaves: np.ndarray

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row."""
        total = np.full(len(x), self.start)
        rows = np.arange(len(x))
        for features, cuts, leaves in zip(self.features, self.cuts, self.leaves):
            node = np.zeros(len(x), dtype=np.int64)
            while len(x) and node[0] < len(features):
                node = 2 * node + 1 + (x[rows, features[node]] > cuts[node])
            total += leaves[node - len(features)]
        return 1 / (1 + np.exp(-total))


def fit_boosted_trees(x: np.ndarray, y: np.ndarray, trees: int = 40, depth: int = 3, rate: float = 0.2, ridge: float = 1.0) -> BoostedTrees:
    """Fit by Newton steps on the logistic loss, with splits between quantiles of each feature."""
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in x.T]
    binned = np.column_stack([np.searchsorted(e, column, side="left") for e, column in zip(edges, x.T)])
    share = np.clip(y.mean(), 0.01, 0.99)
    start = float(np.log(share / (1 - share)))
    total = np.full(len(y), start)
    inner = 2**depth - 1
    features, cuts, leaves = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1))
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-total))
        gradient, weight = y - chance, chance * (1 - chance)
        node = np.zeros(len(y), dtype=np.int64)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            best = np.full(width, 1e-6)
            for f, own in enumerate(edges):
                if not len(own):
                    continue
                place = (node - first) * BINS + binned[:, f]
                g, h = (np.bincount(place, weights=w, minlength=width * BINS).reshape(width, BINS).cumsum(axis=1) for w in (gradient, weight))
                fit = lambda a, b: a**2 / (b + ridge)
                gain = fit(g, h) + fit(g[:, -1:] - g, h[:, -1:] - h) - fit(g[:, -1:], h[:, -1:])
                gain = gain[:, :len(own)]
                for k in np.flatnonzero(gain.max(axis=1) > best):
                    best[k] = gain[k].max()
                    features[tree, first + k], cuts[tree, first + k] = f, own[gain[k].argmax()]
            node = 2 * node + 1 + (x[np.arange(len(x)), features[tree, node]] > cuts[tree, node])
        g, h = (np.bincount(node - inner, weights=w, minlength=inner + 1) for w in (gradient, weight))
        leaves[tree] = rate * g / (h + ridge)
        total += leaves[tree][node - inner]
    return BoostedTrees(start, features, cuts, leaves)
