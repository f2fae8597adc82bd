"""Generalised additive model with pairwise interactions, as lookup tables over binned features.

Cyclic boosting visits the features in turn, each time adding a small step of a
shallow tree that sees that feature alone; the trees of a feature add up to one
table over its bins.  The pairs of features whose residuals a joint table fits
best then get tables over two features.  A score is the sum of one entry from
each table, so scoring is vectorised lookups.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np

BINS = 32
PAIR_BINS = 8


@dataclass
class AdditiveModel:
    edges: list[np.ndarray]
    base: float
    tables: list[np.ndarray]
    pairs: list[tuple[int, int, np.ndarray]]

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, x[:, j], "right") for j, e in enumerate(self.edges)], 1)

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of features."""
        at = self.bins(x)
        total = np.full(len(x), self.base)
        for j, table in enumerate(self.tables):
            total += table[at[:, j]]
        for i, j, table in self.pairs:
            total += table[at[:, i] * PAIR_BINS // BINS, at[:, j] * PAIR_BINS // BINS]
        return 1 / (1 + np.exp(-total))


def _edges(values: np.ndarray) -> np.ndarray:
    """BINS - 1 edges at most: between all values if they are few, else half by rows and half by distinct values."""
    distinct = np.unique(values)
    if len(distinct) <= BINS:
        return (distinct[1:] + distinct[:-1]) / 2
    steps = np.linspace(0, 1, BINS // 2 + 1)[1:-1]
    return np.unique(np.concatenate([np.quantile(values, steps), np.quantile(distinct, steps)]))


def _tree(grad: np.ndarray, hess: np.ndarray, depth: int, ridge: float = 1.0) -> np.ndarray:
    """Leaf values per bin of the tree that best fits the binned gradients, greedily split."""
    value = np.full(len(grad), grad.sum() / (hess.sum() + ridge))
    if depth == 0 or len(grad) < 2:
        return value
    g, h = np.cumsum(grad), np.cumsum(hess)
    gain = g[:-1] ** 2 / (h[:-1] + ridge) + (g[-1] - g[:-1]) ** 2 / (h[-1] - h[:-1] + ridge)
    cut = int(gain.argmax()) + 1
    if gain[cut - 1] <= g[-1] ** 2 / (h[-1] + ridge) + 1e-9:
        return value
    return np.concatenate([_tree(grad[:cut], hess[:cut], depth - 1, ridge), _tree(grad[cut:], hess[cut:], depth - 1, ridge)])


def fit_additive(x: np.ndarray, y: np.ndarray, rounds: int = 150, rate: float = 0.15, depth: int = 2, pairs: int = 6) -> AdditiveModel:
    """Fit on features (rows by columns) and 0/1 labels; with one class only, the score is constant."""
    columns = x.shape[1]
    if not len(x):
        x, y = np.zeros((1, columns)), np.full(1, 0.5)
    edges = [_edges(x[:, j]) for j in range(columns)]
    share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    model = AdditiveModel(edges, float(np.log(share / (1 - share))), [np.zeros(BINS) for _ in edges], [])
    at = model.bins(x)
    total = np.full(len(x), model.base)

    def residuals() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return y - p, p * (1 - p)

    for _ in range(rounds):
        for j in range(columns):
            r, w = residuals()
            step = rate * _tree(np.bincount(at[:, j], r, BINS), np.bincount(at[:, j], w, BINS), depth)
            model.tables[j] += step
            total += step[at[:, j]]
    r, w = residuals()
    cells = {(i, j): at[:, i] * PAIR_BINS // BINS * PAIR_BINS + at[:, j] * PAIR_BINS // BINS for i, j in combinations(range(columns), 2)}

    def fit(pair: tuple[int, int]) -> float:
        return float((np.bincount(cells[pair], r, PAIR_BINS**2) ** 2 / (np.bincount(cells[pair], w, PAIR_BINS**2) + 1)).sum())

    chosen = sorted(cells, key=fit, reverse=True)[:pairs]
    tables = {pair: np.zeros(PAIR_BINS**2) for pair in chosen}
    for _ in range(rounds // 5):
        for pair, table in tables.items():
            r, w = residuals()
            step = rate * np.bincount(cells[pair], r, PAIR_BINS**2) / (np.bincount(cells[pair], w, PAIR_BINS**2) + 1)
            table += step
            total += step[cells[pair]]
    model.pairs = [(i, j, table.reshape(PAIR_BINS, PAIR_BINS)) for (i, j), table in tables.items()]
    return model
