"""Small gradient-boosted trees for yes-or-no questions about a few thousand rows."""

from __future__ import annotations

import numpy as np

#: A tree: for each inner node its feature and threshold, then the leaves' values.
Tree = tuple[np.ndarray, np.ndarray, np.ndarray]


class BoostedTrees:
    """Trees of one depth, fitted one after another to what the earlier ones leave unexplained."""

    def __init__(self, trees: int = 30, depth: int = 3, rate: float = 0.3, smoothing: float = 1.0) -> None:
        self.count, self.depth, self.rate, self.smoothing = trees, depth, rate, smoothing
        self.trees: list[Tree] = []
        self.start = 0.0

    def fit(self, rows: np.ndarray, labels: np.ndarray) -> BoostedTrees:
        share = (labels.sum() + 0.5) / (len(labels) + 1)
        self.start = float(np.log(share / (1 - share)))
        cuts = [np.unique(np.quantile(column, np.linspace(0, 1, 17)[:-1])) for column in rows.T]
        score = np.full(len(rows), self.start)
        for _ in range(self.count):
            p = 1 / (1 + np.exp(-score))
            tree = self._grow(rows, cuts, labels - p, p * (1 - p))
            self.trees.append(tree)
            score += self._leaves(tree, rows)
        return self

    def _grow(self, rows: np.ndarray, cuts: list[np.ndarray], residual: np.ndarray, weight: np.ndarray) -> Tree:
        inner = 2**self.depth - 1
        features, thresholds = np.zeros(inner, np.int64), np.full(inner, np.inf)
        node = np.zeros(len(rows), np.int64)
        gain = lambda r, w: r * r / (w + self.smoothing)
        for at in range(inner):
            own = node == at
            r, w, part, best = residual[own], weight[own], rows[own], 1e-6
            for feature, options in enumerate(cuts if own.any() else []):
                right = part[:, feature, None] > options
                r_right, w_right = r @ right, w @ right
                gains = gain(r_right, w_right) + gain(r.sum() - r_right, w.sum() - w_right) - gain(r.sum(), w.sum())
                if gains.max() > best:
                    best, features[at], thresholds[at] = gains.max(), feature, options[gains.argmax()]
            node[own] = 2 * at + 1 + (part[:, features[at]] > thresholds[at])
        leaf = node - inner
        sums = lambda values: np.bincount(leaf, values, inner + 1)
        return features, thresholds, self.rate * sums(residual) / (sums(weight) + self.smoothing)

    def _leaves(self, tree: Tree, rows: np.ndarray) -> np.ndarray:
        features, thresholds, values = tree
        node = np.zeros(len(rows), np.int64)
        for _ in range(self.depth):
            node = 2 * node + 1 + (rows[np.arange(len(rows)), features[node]] > thresholds[node])
        return values[node - len(features)]

    def probability(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.start + sum(self._leaves(t, rows) for t in self.trees))))
