"""Gradient-boosted regression trees for two classes, in numpy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Tree:
    """A full binary tree by level: the feature and threshold of each inner
    node and the value of each leaf."""

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray

    def __call__(self, x: np.ndarray) -> np.ndarray:
        at = np.zeros(len(x), dtype=np.int64)
        rows = np.arange(len(x))
        while len(at) and at[0] < len(self.feature):
            at = 2 * at + 1 + (x[rows, self.feature[at]] > self.threshold[at])
        return self.value[at - len(self.feature)]


@dataclass
class Boosted:
    trees: list[Tree]
    base: float

    def __call__(self, x: np.ndarray) -> np.ndarray:
        """Log-odds of the positive class."""
        return self.base + sum((tree(x) for tree in self.trees), np.zeros(len(x)))


def _split(x: np.ndarray, g: np.ndarray, h: np.ndarray, cuts: list[np.ndarray]) -> tuple[int, float]:
    """The cut with the largest gain of the second-order loss."""
    best = (1e-9, 0, np.inf)
    total = g.sum() ** 2 / (h.sum() + 1)
    for f, own in enumerate(cuts):
        if len(own):
            place = np.searchsorted(own, x[:, f])
            left_g, left_h = (np.cumsum(np.bincount(place, v, len(own) + 1))[:-1] for v in (g, h))
            gain = left_g**2 / (left_h + 1) + (g.sum() - left_g) ** 2 / (h.sum() - left_h + 1) - total
            i = int(gain.argmax())
            best = max(best, (float(gain[i]), f, float(own[i])))
    return best[1], best[2]


def fit(x: np.ndarray, y: np.ndarray, rounds: int = 40, depth: int = 4, rate: float = 0.3, bins: int = 24) -> Boosted:
    """Fit by Newton boosting; cuts are taken from the features' quantiles."""
    share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    model = Boosted([], float(np.log(share / (1 - share))))
    cuts = [np.unique(np.quantile(c, np.linspace(0, 1, bins), method="lower"))[:-1] for c in x.T]
    score = model(x)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-score))
        g, h = y - p, p * (1 - p)
        inner = 2**depth - 1
        feature, threshold = np.zeros(inner, dtype=np.int64), np.full(inner, np.inf)
        at = np.zeros(len(x), dtype=np.int64)
        for node in range(inner):
            rows = np.flatnonzero(at == node)
            if len(rows):
                feature[node], threshold[node] = _split(x[rows], g[rows], h[rows], cuts)
                at[rows] = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            # An empty node has no rows to pass on.
        leaf = at - inner
        value = rate * np.bincount(leaf, g, inner + 1) / (np.bincount(leaf, h, inner + 1) + 1)
        model.trees.append(Tree(feature, threshold, value))
        score = score + value[leaf]
    return model
