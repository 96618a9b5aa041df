"""Hierarchical navigable small-world graphs over unit vectors, built and searched in batches.

All searches of a batch advance together: each step expands every query's best open candidate, so the
work is a few large array operations instead of a walk per vector.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

LINKS = 16
BUILD_BEAM = 64
BATCH = 1024


class Graph(NamedTuple):
    """``layers[0]`` links all vectors, each higher one a sample; a row holds neighbours, then -1."""

    unit: np.ndarray
    layers: list[np.ndarray]
    entry: int


def beam_search(unit: np.ndarray, links: np.ndarray, queries: np.ndarray, entry: np.ndarray, beam: int):
    """The ``beam`` most similar vectors that each query reaches, with their similarity (-1: none)."""
    n, rows = len(queries), np.arange(len(queries))
    seen = np.zeros((n, len(unit)), bool)
    ids, near, done = np.full((n, beam), -1), np.full((n, beam), -np.inf, np.float32), np.zeros((n, beam), bool)
    ids[:, 0], near[:, 0] = entry, np.einsum("qd,qd->q", queries, unit[entry])
    seen[rows, entry] = True
    while len(rows):
        open_ = np.where(done[rows], -np.inf, near[rows])
        best = open_.argmax(1)
        rows, best = (x[open_[np.arange(len(rows)), best] > -np.inf] for x in (rows, best))
        done[rows, best] = True
        found = links[ids[rows, best]]
        fresh = (found >= 0) & ~seen[rows[:, None], found]
        some = fresh.any(1)
        at, found, fresh = rows[some], found[some], fresh[some]
        seen[np.repeat(at, fresh.sum(1)), found[fresh]] = True
        sims = np.where(fresh, np.einsum("qd,qmd->qm", queries[at], unit[found]), -np.inf)
        every = np.concatenate([near[at], sims], 1)
        top = np.argpartition(-every, beam - 1, axis=1)[:, :beam]
        near[at] = np.take_along_axis(every, top, 1)
        ids[at] = np.take_along_axis(np.concatenate([ids[at], np.where(fresh, found, -1)], 1), top, 1)
        done[at] = np.take_along_axis(np.concatenate([done[at], np.zeros_like(fresh)], 1), top, 1)
    return np.where(near > -np.inf, ids, -1), near


def _spread(unit: np.ndarray, ids: np.ndarray, near: np.ndarray, most: int) -> np.ndarray:
    """Choose up to ``most`` of each row's candidates: first those nearer to it than to a chosen one, then the nearest.

    The first kind leads out of tight clusters, so that every vector stays within reach.
    """
    order = np.argsort(-near, 1, kind="stable")
    ids, near = np.take_along_axis(ids, order, 1), np.take_along_axis(near, order, 1)
    rows, count = np.arange(len(ids)), np.zeros(len(ids), np.int64)
    chosen, taken = np.zeros((len(ids), most, unit.shape[1]), np.float32), np.zeros(ids.shape, bool)
    for c in range(ids.shape[1]):
        own = unit[ids[:, c]]
        rival = np.einsum("bd,bmd->bm", own, chosen)
        rival[np.arange(most) >= count[:, None]] = -np.inf
        good = np.flatnonzero((ids[:, c] >= 0) & (near[:, c] > -np.inf) & (count < most) & (rival.max(1) < near[:, c]))
        chosen[good, count[good]] = own[good]
        taken[good, c] = True
        count[good] += 1
    usable = (ids >= 0) & (near > -np.inf)
    first = np.argsort(np.where(taken, 0, np.where(usable, 1, 2)), 1, kind="stable")[:, :most]
    return np.where(np.take_along_axis(usable, first, 1), np.take_along_axis(ids, first, 1), -1)


def _join(unit: np.ndarray, links: np.ndarray, new: np.ndarray, ids: np.ndarray, near: np.ndarray) -> None:
    """Link ``new`` vectors to chosen candidates, and those back to them."""
    most = links.shape[1]
    links[new, :] = -1
    chosen = _spread(unit, ids, near, most)
    links[new, :chosen.shape[1]] = chosen
    source, target = np.repeat(new, chosen.shape[1])[chosen.ravel() >= 0], chosen.ravel()[chosen.ravel() >= 0]
    sims = np.einsum("ed,ed->e", unit[source], unit[target])
    order = np.lexsort((-sims, target))
    source, target = source[order], target[order]
    hubs, first, count = np.unique(target, return_index=True, return_counts=True)
    place = np.arange(len(target)) - np.repeat(first, count)
    back = np.full((len(hubs), most), -1)
    keep = place < most
    back[np.repeat(np.arange(len(hubs)), count)[keep], place[keep]] = source[keep]
    for a in range(0, len(hubs), BATCH):
        hub, own = hubs[a:a + BATCH], np.concatenate([links[hubs[a:a + BATCH]], back[a:a + BATCH]], 1)
        own[:, most:][(own[:, most:, None] == own[:, None, :most]).any(2)] = -1
        links[hub] = _spread(unit, own, np.where(own >= 0, np.einsum("hd,hmd->hm", unit[hub], unit[own]), -np.inf), most)


def build(unit: np.ndarray, seed: int = 0) -> Graph:
    """Insert all vectors, in batches no larger than what is already linked."""
    n = len(unit)
    level = np.minimum(-np.log(np.random.default_rng(seed).random(n) + 1e-12) / np.log(LINKS), 8).astype(np.int64)
    order = np.argsort(-level, kind="stable")
    layers = [np.full((n, LINKS * 2 if k == 0 else LINKS), -1) for k in range(int(level.max(initial=0)) + 1)]
    entry, at = int(order[0]), 1
    while at < n:
        new = order[at:at + min(BATCH, max(at, 64))]
        here = np.full(len(new), entry)
        for k in range(len(layers) - 1, -1, -1):
            inner = level[new] >= k
            ids, near = beam_search(unit, layers[k], unit[new], here, BUILD_BEAM if inner.any() else 1)
            here = ids[np.arange(len(new)), near.argmax(1)]
            if inner.any():
                own = new[inner]
                among = unit[own] @ unit[own].T
                np.fill_diagonal(among, -np.inf)
                few = min(len(own), LINKS)
                peers = np.argpartition(-among, few - 1, 1)[:, :few]
                sims = np.take_along_axis(among, peers, 1)
                _join(unit, layers[k], own, np.concatenate([ids[inner], np.where(sims > -np.inf, own[peers], -1)], 1), np.concatenate([near[inner], sims], 1))
        at += len(new)
    return Graph(unit, layers, entry)


def search(graph: Graph, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``beam`` most similar vectors that each query reaches from the top layer down, with their similarity (-1: none)."""
    here = np.full(len(queries), graph.entry)
    for links in graph.layers[:0:-1]:
        here = beam_search(graph.unit, links, queries, here, 1)[0][:, 0]
    return beam_search(graph.unit, graph.layers[0], queries, here, beam)


def within(graph: Graph, queries: np.ndarray, least: float, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a query and a vector at least ``least`` alike, as a beam of this width finds them.

    A query whose whole beam is that similar has more partners than the beam holds.  It gets the
    widest beam, the whole graph, which is a comparison with every vector.
    """
    found = []
    beam = min(beam, len(graph.unit))
    for a in range(0, len(queries), BATCH):
        block = queries[a:a + BATCH]
        ids, near = search(graph, block, beam)
        good = (near >= least) & (ids >= 0)
        full = good.all(1)
        asked, at = np.nonzero(good & ~full[:, None])
        found.append((asked + a, ids[asked, at]))
        crowded = np.flatnonzero(full)
        asked, at = compared(graph.unit, block[crowded], least)
        found.append((crowded[asked] + a, at))
    return _joined(found)


def compared(unit: np.ndarray, queries: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a query and a vector at least ``least`` alike, by comparing each query with all vectors."""
    found = []
    for a in range(0, len(queries), BATCH):
        asked, at = np.nonzero(queries[a:a + BATCH] @ unit.T >= least)
        found.append((asked + a, at))
    return _joined(found)


def _joined(found: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    none = np.zeros(0, np.int64)
    return np.concatenate([none, *(q for q, _ in found)]), np.concatenate([none, *(v for _, v in found)])
