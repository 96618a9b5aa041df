"""Factorisation machine over sparse rows: weights, and pairwise interactions of low rank.

The sum over all pairs of a row's features, x_i * x_j * <v_i, v_j>, is half of (sum of v_i * x_i)
squared minus the sum of (v_i * x_i) squared, so a row costs as much as it has features.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

RANK = 8


class Rows(NamedTuple):
    """Sparse rows one after another: features and their values, and where each row starts and ends."""

    feature: np.ndarray
    value: np.ndarray
    first: np.ndarray


class Machine(NamedTuple):
    """``weight[i, 0]`` is feature i's own weight, the other columns its vector."""

    prior: float
    weight: np.ndarray


def _sums(x: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of ``x`` over each row's features; 0 for a row without any."""
    out, some = np.zeros((len(first) - 1, x.shape[1]), x.dtype), np.flatnonzero(np.diff(first))
    if len(some):
        out[some] = np.add.reduceat(x, first[some])
    return out


def _scores(machine: Machine, rows: Rows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    part = machine.weight[rows.feature] * rows.value[:, None]
    total = _sums(part, rows.first)
    squares = _sums(part[:, 1:] ** 2, rows.first)
    return machine.prior + total[:, 0] + (total[:, 1:] ** 2 - squares).sum(1) / 2, total[:, 1:], part[:, 1:]


def probability(machine: Machine, rows: Rows) -> np.ndarray:
    """Chance of class 1 for each row."""
    return 1 / (1 + np.exp(-np.clip(_scores(machine, rows)[0].astype(float), -50, 50)))


def fit(rows: Rows, y: np.ndarray, features: int, epochs: int = 10, least_steps: int = 500, batch: int = 200, rate: float = 0.03, ridge: float = 1e-4, seed: int = 0) -> Machine:
    """Fit class 1 of ``y`` by logistic loss, with steps scaled by each weight's past gradients.

    Few rows are seen more often than ``epochs`` times, for ``least_steps`` in all.

    Without rows, or with one class only, every row gets that class's smoothed share.
    """
    share = (y.sum() + 0.5) / (len(y) + 1)
    rng = np.random.default_rng(seed)
    weight = np.concatenate([np.zeros((features, 1)), 0.05 * rng.normal(size=(features, RANK))], 1).astype(np.float32)
    prior = float(np.log(share / (1 - share)))
    if not len(y) or y.min() == y.max():
        return Machine(prior, np.zeros_like(weight))
    past, past_prior, width = np.full_like(weight, 1e-8), 1e-8, np.diff(rows.first)
    for _ in range(max(epochs, -(-least_steps * batch // len(y)))):
        order = rng.permutation(len(y))
        for a in range(0, len(y), batch):
            some = order[a:a + batch]
            own = width[some]
            first = np.concatenate([[0], np.cumsum(own)])
            at = np.arange(first[-1]) + np.repeat(rows.first[some] - first[:-1], own)
            part = Rows(rows.feature[at], rows.value[at], first)
            score, total, each = _scores(Machine(prior, weight), part)
            error = (1 / (1 + np.exp(-np.clip(score, -50, 50))) - y[some]) / len(some)
            slope = np.repeat(error, own)[:, None] * part.value[:, None]
            slope = np.concatenate([slope, slope * (np.repeat(total, own, 0) - each)], 1)
            by_feature = np.argsort(part.feature, kind="stable")
            touched, start = np.unique(part.feature[by_feature], return_index=True)
            if len(touched):
                gradient = np.add.reduceat(slope[by_feature], start) + ridge * weight[touched]
                past[touched] += gradient**2
                weight[touched] -= rate * gradient / np.sqrt(past[touched])
            past_prior += error.sum() ** 2
            prior -= rate * error.sum() / np.sqrt(past_prior)
    return Machine(float(prior), weight)
