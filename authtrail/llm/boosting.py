"""Gradient-boosted trees with monotonic constraints, in numpy.

Trees are grown on binned features for the logistic loss and kept as flat
arrays of nodes, so that a block of rows is scored with a few array operations
per tree level. Training takes a bounded sample that fits in memory; scoring
runs inside tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class TreeEnsemble:
    """All trees in shared node arrays; a leaf points to itself."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    base: float
    depth: int

    def probability(self, rows: np.ndarray) -> np.ndarray:
        """The chance of class 1 for every row of features."""
        total = np.full(len(rows), self.base)
        at_row = np.arange(len(rows))
        for root in self.roots:
            node = np.full(len(rows), root)
            for _ in range(self.depth):
                goes_left = rows[at_row, self.feature[node]] <= self.threshold[node]
                node = np.where(goes_left, self.left[node], self.right[node])
            total += self.value[node]
        return 1.0 / (1.0 + np.exp(-total))


def fit_trees(
    rows: np.ndarray,
    labels: np.ndarray,
    constraints: list[int],
    n_trees: int = 60,
    depth: int = 3,
    rate: float = 0.2,
    bins: int = 64,
    ridge: float = 1.0,
    least_rows: int = 5,
) -> TreeEnsemble:
    """Fit to 0/1 ``labels``. ``constraints``: per feature 1 (chance may only rise with it), -1 (only fall) or 0.

    With no rows, or one class only, the ensemble has no trees and answers the
    (smoothed) share of class 1.
    """
    share = (labels.sum() + 0.5) / (len(labels) + 1.0)
    base = float(np.log(share / (1.0 - share)))
    nodes: list[list[float]] = []
    roots: list[int] = []
    if len(labels) and 0 < labels.sum() < len(labels):
        grid = np.linspace(0, 1, bins + 1)[1:-1]
        cuts = [np.unique(np.quantile(column, grid, method="lower")) for column in rows.T]
        codes = np.stack([np.searchsorted(c, column) for c, column in zip(cuts, rows.T)], axis=1)
        score = np.full(len(labels), base)
        for _ in range(n_trees):
            chance = 1.0 / (1.0 + np.exp(-score))
            tree = _Grower(codes, cuts, labels - chance, chance * (1 - chance), constraints, rate, ridge, least_rows, nodes)
            roots.append(tree.grow(np.arange(len(labels)), depth, -np.inf, np.inf, score))
    table = np.array(nodes or [[0, 0, 0, 0, 0]], dtype=float)
    whole = table[:, [0, 2, 3]].astype(np.int64)
    return TreeEnsemble(
        np.array(roots, np.int64), whole[:, 0], table[:, 1], whole[:, 1], whole[:, 2], table[:, 4], base, depth
    )


class _Grower:
    def __init__(self, codes, cuts, gradient, curvature, constraints, rate, ridge, least_rows, nodes):
        self.codes, self.cuts, self.gradient, self.curvature = codes, cuts, gradient, curvature
        self.constraints, self.rate, self.ridge, self.least_rows, self.nodes = constraints, rate, ridge, least_rows, nodes

    def grow(self, members, depth, low, high, score) -> int:
        """Add the subtree of ``members``, whose leaf values stay within [low, high]; returns its root."""
        own = len(self.nodes)
        self.nodes.append([0, 0.0, own, own, 0.0])
        split = self._best_split(members, low, high) if depth else None
        if split is None:
            value = self._weight(self.gradient[members].sum(), self.curvature[members].sum(), low, high) * self.rate
            self.nodes[own][4] = value
            score[members] += value
            return own
        feature, code, left_weight, right_weight = split
        middle = (left_weight + right_weight) / 2
        sign = self.constraints[feature]
        goes_left = self.codes[members, feature] <= code
        # Values below a constrained split stay on their side of its middle.
        left = self.grow(members[goes_left], depth - 1, middle if sign < 0 else low, middle if sign > 0 else high, score)
        right = self.grow(members[~goes_left], depth - 1, middle if sign > 0 else low, middle if sign < 0 else high, score)
        self.nodes[own] = [feature, self.cuts[feature][code], left, right, 0.0]
        return own

    def _weight(self, gradient, curvature, low, high):
        return np.clip(gradient / (curvature + self.ridge), low, high)

    def _best_split(self, members, low, high):
        gradient, curvature = self.gradient[members], self.curvature[members]
        all_g, all_c = gradient.sum(), curvature.sum()

        def gain(g, c, w):
            return g * w - 0.5 * (c + self.ridge) * w * w

        least = gain(all_g, all_c, self._weight(all_g, all_c, low, high)) + 1e-6
        best = None
        for f, cuts in enumerate(self.cuts):
            codes = self.codes[members, f]
            size = len(cuts) + 1
            left_g = np.bincount(codes, gradient, size).cumsum()[:-1]
            left_c = np.bincount(codes, curvature, size).cumsum()[:-1]
            left_n = np.bincount(codes, minlength=size).cumsum()[:-1]
            left_w = self._weight(left_g, left_c, low, high)
            right_w = self._weight(all_g - left_g, all_c - left_c, low, high)
            gains = gain(left_g, left_c, left_w) + gain(all_g - left_g, all_c - left_c, right_w)
            allowed = (left_n >= self.least_rows) & (len(members) - left_n >= self.least_rows)
            if self.constraints[f]:
                allowed &= (right_w - left_w) * self.constraints[f] >= 0
            gains = np.where(allowed, gains, -np.inf)
            if len(gains) and gains.max() > least:
                k = int(gains.argmax())
                least, best = gains[k], (f, k, left_w[k], right_w[k])
        return best
