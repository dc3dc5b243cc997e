"""A small regression forest for per-company series, run inside grouped pandas tasks.

Each company's annual series has at most a handful of rows, so its model is fitted in the
task that holds the company's rows (``applyInPandas``); Spark distributes the companies.
Trees are grown to purity on bootstrap samples with every feature considered at every
split, the classic random-forest regressor. A leaf predicts the mean of its training
targets, so predictions stay within the training range.
"""

from __future__ import annotations

import numpy as np


def _grow(x: np.ndarray, y: np.ndarray, min_leaf: int = 1):
    if len(y) <= min_leaf or np.all(y == y[0]):
        return float(y.mean())
    best = None
    for f in range(x.shape[1]):
        order = np.argsort(x[:, f], kind="stable")
        xs, ys = x[order, f], y[order]
        csum = np.cumsum(ys)
        csq = np.cumsum(ys * ys)
        n = len(ys)
        for i in range(1, n):
            if xs[i] == xs[i - 1]:
                continue
            left_sse = csq[i - 1] - csum[i - 1] ** 2 / i
            right_sse = (csq[-1] - csq[i - 1]) - (csum[-1] - csum[i - 1]) ** 2 / (n - i)
            sse = left_sse + right_sse
            if best is None or sse < best[0] - 1e-12:
                best = (sse, f, (xs[i] + xs[i - 1]) / 2.0)
    if best is None:
        return float(y.mean())
    _, f, thr = best
    mask = x[:, f] <= thr
    return (f, thr, _grow(x[mask], y[mask], min_leaf), _grow(x[~mask], y[~mask], min_leaf))


def _predict_one(node, row) -> float:
    while isinstance(node, tuple):
        f, thr, left, right = node
        node = left if row[f] <= thr else right
    return node


class SmallForest:
    def __init__(self, n_trees: int = 200, seed: int = 42):
        self.n_trees = n_trees
        self.seed = seed
        self.trees: list = []

    def fit(self, x: np.ndarray, y: np.ndarray) -> "SmallForest":
        """Grow one tree per bootstrap sample. A tree depends only on the multiset of rows
        drawn, and short series repeat multisets often, so equal draws reuse one tree."""
        rng = np.random.default_rng(self.seed)
        n = len(y)
        grown: dict[tuple, object] = {}
        self.trees = []
        for _ in range(self.n_trees):
            idx = np.sort(rng.integers(0, n, size=n))
            key = tuple(idx.tolist())
            if key not in grown:
                grown[key] = _grow(x[idx], y[idx])
            self.trees.append(grown[key])
        return self

    def predict(self, x: np.ndarray) -> np.ndarray:
        return np.array([np.mean([_predict_one(t, row) for t in self.trees]) for row in x])
