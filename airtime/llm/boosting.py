"""Gradient-boosted decision trees for two classes on small tables, in numpy."""

from __future__ import annotations

import numpy as np


def _chance(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def _grow(x: np.ndarray, slope: np.ndarray, bend: np.ndarray, depth: int) -> tuple | float:
    """A tree as nested ``(feature, cut, below, above)``, leaves being steps in log-odds."""
    leaf = -float(slope.sum() / (bend.sum() + 1))
    if depth == 0 or len(x) < 10:
        return leaf
    score = lambda g, h: g * g / (h + 1)
    best = (1e-3, None, None)
    for feature in range(x.shape[1]):
        order = np.argsort(x[:, feature], kind="stable")
        values, g, h = x[order, feature], slope[order].cumsum(), bend[order].cumsum()
        ends = np.flatnonzero(values[1:] > values[:-1])
        if len(ends):
            gain = score(g[ends], h[ends]) + score(g[-1] - g[ends], h[-1] - h[ends]) - score(g[-1], h[-1])
            k = int(gain.argmax())
            if gain[k] > best[0]:
                best = (float(gain[k]), feature, float(values[ends[k]] + values[ends[k] + 1]) / 2)
    _, feature, cut = best
    if feature is None:
        return leaf
    low = x[:, feature] <= cut
    return feature, cut, _grow(x[low], slope[low], bend[low], depth - 1), _grow(x[~low], slope[~low], bend[~low], depth - 1)


def _step(tree: tuple | float, x: np.ndarray) -> np.ndarray:
    if isinstance(tree, float):
        return np.full(len(x), tree)
    feature, cut, below, above = tree
    return np.where(x[:, feature] <= cut, _step(below, x), _step(above, x))


def fit_trees(x: np.ndarray, labels: np.ndarray, count: int = 40, depth: int = 3, rate: float = 0.3) -> list:
    """Each tree steps towards what the trees before it still get wrong."""
    trees, margin = [], np.zeros(len(x))
    for _ in range(count):
        chance = _chance(margin)
        trees.append(_grow(x, chance - labels, chance * (1 - chance), depth))
        margin += rate * _step(trees[-1], x)
    return trees


def tree_chances(trees: list, x: np.ndarray, rate: float = 0.3) -> np.ndarray:
    return _chance(rate * sum((_step(tree, x) for tree in trees), np.zeros(len(x))))
