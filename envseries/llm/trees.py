"""Gradient-boosted trees in flat numpy arrays, with monotonic constraints.

Every tree is complete: node ``i`` has the children ``2 i + 1`` and ``2 i + 2``, so a whole batch
descends one level with one lookup.  A node that was not split sends all rows to the left.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

BINS = 64


class Forest(NamedTuple):
    """``feature`` and ``cut`` hold a row of inner nodes per tree, ``leaf`` a row of leaves."""

    prior: float
    feature: np.ndarray
    cut: np.ndarray
    leaf: np.ndarray

    def probability(self, x: np.ndarray) -> np.ndarray:
        """Chance of class 1 for each row of ``x``."""
        rows, total = np.arange(len(x)), np.full(len(x), self.prior)
        inner = self.feature.shape[1]
        for feature, cut, leaf in zip(self.feature, self.cut, self.leaf):
            node = np.zeros(len(x), np.int64)
            while inner and len(node) and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > cut[node])
            total += leaf[node - inner]
        return 1 / (1 + np.exp(-total))


def fit(x: np.ndarray, y: np.ndarray, direction: np.ndarray, trees: int = 60, depth: int = 3,
        rate: float = 0.2, ridge: float = 1.0) -> Forest:
    """Fit class 1 of ``y``; the score never falls (1) or never rises (-1) with a constrained feature.

    Without rows, or with one class only, the forest is a constant near that class's share.
    """
    share = (np.sum(y) + 0.5) / (len(y) + 1)
    prior, inner = float(np.log(share / (1 - share))), 2**depth - 1
    if len(np.unique(y)) < 2:
        return Forest(prior, np.zeros((0, inner), np.int64), np.zeros((0, inner)), np.zeros((0, inner + 1)))
    cuts = [np.unique(np.quantile(c, np.linspace(0, 1, BINS + 1)[1:-1])) for c in x.T]
    binned = np.stack([np.searchsorted(c, v, "left") for c, v in zip(cuts, x.T)], 1)
    score, grown = np.full(len(y), prior), []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-score))
        feature, cut, leaf, at = _grow(binned, cuts, p - y, p * (1 - p), direction, depth, ridge)
        grown.append((feature, cut, rate * leaf))
        score += rate * leaf[at]
    return Forest(prior, *(np.stack(part) for part in zip(*grown)))


def _grow(binned, cuts, slope, curve, direction, depth, ridge):
    """One tree; each node's value stays within the bounds that splits above it have set."""
    inner = 2**depth - 1
    feature, cut, value = np.zeros(inner, np.int64), np.full(inner, np.inf), np.zeros(2 * inner + 1)
    low, high = np.full(2 * inner + 1, -np.inf), np.full(2 * inner + 1, np.inf)
    node = np.zeros(len(slope), np.int64)
    value[0] = -slope.sum() / (curve.sum() + ridge)
    for i in range(inner):
        rows = np.flatnonzero(node == i)
        left, right = 2 * i + 1, 2 * i + 2
        low[[left, right]], high[[left, right]], value[[left, right]] = low[i], high[i], value[i]
        best = _best_split(binned[rows], slope[rows], curve[rows], direction, low[i], high[i], ridge)
        if best is None:
            node[rows] = left
            continue
        f, b, value[left], value[right] = best
        feature[i], cut[i] = f, cuts[f][b]
        middle = (value[left] + value[right]) / 2
        if direction[f] > 0:
            high[left] = low[right] = middle
        elif direction[f] < 0:
            low[left] = high[right] = middle
        node[rows] = np.where(binned[rows, f] <= b, left, right)
    return feature, cut, value[inner:], node - inner


def _best_split(binned, slope, curve, direction, low, high, ridge, least_rows=20):
    best, most = None, 1e-6
    if len(slope) < 2 * least_rows:
        return None
    for f in range(binned.shape[1]):
        n, g, h = (np.cumsum(np.bincount(binned[:, f], w, BINS)) for w in (None, slope, curve))
        a, b = (np.clip(-s / (c + ridge), low, high) for s, c in ((g, h), (g[-1] - g, h[-1] - h)))
        gain = -(g * a + (h + ridge) * a * a / 2) - ((g[-1] - g) * b + (h[-1] - h + ridge) * b * b / 2)
        whole = np.clip(-g[-1] / (h[-1] + ridge), low, high)
        gain += g[-1] * whole + (h[-1] + ridge) * whole * whole / 2
        gain[(n < least_rows) | (n[-1] - n < least_rows) | (direction[f] * (b - a) < 0)] = -np.inf
        if gain.max() > most:
            k = int(gain.argmax())
            best, most = (f, k, a[k], b[k]), gain[k]
    return best
