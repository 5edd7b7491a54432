"""Histogram gradient-boosted trees for two classes.

Values are binned once by quantiles; each level of a tree is then found from
sums of gradients per node, feature and bin. All trees are complete and kept as
three flat arrays, so a batch of rows walks one level of a tree with a few numpy
operations.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class BoostedTrees:
    prior: float
    feature: np.ndarray  # trees x inner nodes
    cut: np.ndarray  # trees x inner nodes; larger values go right
    value: np.ndarray  # trees x leaves

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Chance of label 1 for each row."""
        total, every = np.full(len(rows), self.prior), np.arange(len(rows))
        inner = self.feature.shape[1]
        for feature, cut, value in zip(self.feature, self.cut, self.value):
            node = np.zeros(len(rows), np.int64)
            for _ in range(inner.bit_length()):
                node = 2 * node + 1 + (rows[every, feature[node]] > cut[node])
            total += value[node - inner]
        return 1 / (1 + np.exp(-total))


def fitted(
    rows: np.ndarray, labels: np.ndarray, trees: int = 40, depth: int = 4, bins: int = 64, rate: float = 0.2, smooth: float = 2.0
) -> BoostedTrees:
    """Boosted trees for ``labels`` of 0 and 1; without labels every row scores one half."""
    inner, n_features = 2**depth - 1, rows.shape[1]
    positive = (labels.sum() + 1) / (len(labels) + 2)
    model = BoostedTrees(
        float(np.log(positive / (1 - positive))), np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1))
    )
    if not len(rows):
        return model
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins)[1:-1])) for column in rows.T]
    binned = np.stack([np.searchsorted(e, column, side="left") for e, column in zip(edges, rows.T)], axis=1)
    total = np.full(len(rows), model.prior)
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-total))
        slope, bend = labels - chance, chance * (1 - chance)
        node = np.zeros(len(rows), np.int64)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            place = ((node - first)[:, None] * n_features + np.arange(n_features)) * bins + binned
            sums = [
                np.bincount(place.ravel(), np.repeat(w, n_features), width * n_features * bins).reshape(width, n_features, bins)
                for w in (slope, bend)
            ]
            left = [np.cumsum(s, axis=2) for s in sums]
            whole = [x[:, :, -1:] for x in left]
            gain = left[0] ** 2 / (left[1] + smooth) + (whole[0] - left[0]) ** 2 / (whole[1] - left[1] + smooth)
            best = gain.reshape(width, -1).argmax(axis=1)
            for k, (feature, at) in enumerate(zip(best // bins, best % bins)):
                if at < len(edges[feature]):
                    model.feature[tree, first + k], model.cut[tree, first + k] = feature, edges[feature][at]
            node = 2 * node + 1 + (rows[np.arange(len(rows)), model.feature[tree, node]] > model.cut[tree, node])
        leaf = node - inner
        model.value[tree] = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, bend, inner + 1) + smooth)
        total += model.value[tree, leaf]
    return model
