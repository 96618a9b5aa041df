"""Cover trees for inner products, searched for many queries at once.

Vectors get one more component that gives all of them the same length.  Then the distance from a
node's centre to the farthest vector below it, its covering radius, bounds how far their inner
products with a query can be from the centre's.
"""

from __future__ import annotations

import heapq
from typing import NamedTuple

import numpy as np

#: A level's covering radius is at most that of the level above divided by this.
RATIO = 1.3
LEAF = 64
CHUNK = 512
#: Products of smaller numbers are exact in double precision.
EXACT = 2.0**53


class Tree(NamedTuple):
    """Node i's centre, its radius, and the ends of its parts of ``listed`` (vectors it verifies) and of its child nodes.

    Node 0 is the root; child nodes follow one another, from 1.
    """

    centre: np.ndarray
    radius: np.ndarray
    listed_to: np.ndarray
    child_to: np.ndarray
    listed: np.ndarray


def _cover(y: np.ndarray, centre: int, rest: np.ndarray, least: float) -> tuple[list, list]:
    """Centres that cover ``rest``, the node's own first, each with the vectors it takes.

    A vector is taken if its product with the centre is at least ``least``; centres lie farther apart.
    """
    near = y[rest] @ y[centre] >= least
    centres, taken, rest = [centre], [rest[near]], rest[~near]
    while len(rest):
        block = rest[:CHUNK]
        close, open_ = y[block] @ y[rest].T >= least, np.ones(len(rest), bool)
        for i in range(len(block)):
            if open_[i]:
                open_[i] = False
                own = close[i] & open_
                open_ &= ~own
                centres.append(block[i])
                taken.append(rest[own])
        rest = rest[open_]
    return centres, taken


def build(x: np.ndarray) -> Tree:
    """A tree over the rows of ``x``, at least one."""
    x = x.astype(np.float64)
    square = np.einsum("nd,nd->n", x, x)
    top = square.max()
    y = np.concatenate([x, np.sqrt(top - square)[:, None]], 1)
    slack = 1e-9 * top

    def radius(centre: int, below: np.ndarray) -> float:
        return float(np.sqrt(max(0.0, 2 * (top - (y[below] @ y[centre]).min())) + slack)) if len(below) else 0.0

    nodes, at = [(0, np.arange(1, len(x)))], 0
    radii, listed, child_to = [radius(*nodes[0])], [], []
    while at < len(nodes):
        centre, below = nodes[at]
        if len(below) <= LEAF or radii[at] ** 2 <= 4 * slack:
            listed.append(below)
        else:
            centres, taken = _cover(y, centre, below, top - (radii[at] / RATIO) ** 2 / 2)
            listed.append(np.array(centres[1:], np.int64))
            for child, own in zip(centres, taken):
                if len(own):
                    nodes.append((child, own))
                    radii.append(radius(child, own))
        child_to.append(len(nodes))
        at += 1
    return Tree(np.array([n[0] for n in nodes]), np.array(radii), np.cumsum([len(p) for p in listed]), np.array(child_to), np.concatenate(listed).astype(np.int64))


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of the integer rows of ``a`` and ``b``."""
    most = [float(np.abs(m.astype(np.float64)).max(initial=0)) for m in (a, b)]
    return a.astype(np.float64) @ b.astype(np.float64).T if most[0] * most[1] * a.shape[1] < EXACT else a @ b.T


class Asked(NamedTuple):
    """What is sought, one entry each: the query's row, the least and the greatest score, and the label to have or to avoid."""

    query: np.ndarray
    low: np.ndarray
    high: np.ndarray
    label: np.ndarray


def search(tree: Tree, x: np.ndarray, ids: np.ndarray, labels: np.ndarray, queries: np.ndarray, own: np.ndarray, asked: Asked, same: bool, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``most`` best vectors for every entry of ``asked``: entry, score and row of ``x``.

    Scores are inner products within the entry's limits; ties go to the smaller id.  With ``same``
    only vectors of its label count, else only those of others; none with the query's own id does.
    The node with the highest bound is opened first, and for those entries only whose limits and
    results so far leave room for it.
    """
    length = np.sqrt(np.einsum("qd,qd->q", queries.astype(np.float64), queries.astype(np.float64))) * (1 + 1e-9)
    best, row = np.full((len(asked.query), most), -np.inf), np.full((len(asked.query), most), -1)

    def verify(entries: np.ndarray, points: np.ndarray) -> None:
        rows, place = np.unique(asked.query[entries], return_inverse=True)
        for a in range(0, len(points), CHUNK):
            part = points[a:a + CHUNK]
            score = products(queries[rows], x[part])[place]
            good = (score >= np.maximum(asked.low[entries], best[entries, -1])[:, None]) & (score <= asked.high[entries][:, None])
            e, p = np.nonzero(good)
            fits = ((labels[part[p]] == asked.label[entries[e]]) == same) & (ids[part[p]] != own[asked.query[entries[e]]])
            e, p = e[fits], p[fits]
            if len(e):
                touched = np.unique(entries[e])
                entry = np.concatenate([entries[e], np.repeat(touched, most)])
                scores, found = np.concatenate([score[e, p], best[touched].ravel()]), np.concatenate([part[p], row[touched].ravel()])
                order = np.lexsort((ids[found], -scores, entry))
                entry, scores, found = entry[order], scores[order], found[order]
                rank = np.arange(len(entry)) - np.searchsorted(entry, entry)
                first = rank < most
                best[entry[first], rank[first]], row[entry[first], rank[first]] = scores[first], found[first]

    every = np.arange(len(asked.query))
    verify(every, tree.centre[:1])
    heap = [(-np.inf, 0, every, np.full(len(every), np.inf))]
    while heap:
        _, node, entries, bound = heapq.heappop(heap)
        entries = entries[best[entries, -1] <= np.minimum(bound, asked.high[entries])]
        if not len(entries):
            continue
        verify(entries, tree.listed[tree.listed_to[node - 1] if node else 0:tree.listed_to[node]])
        children = np.arange(tree.child_to[node - 1] if node else 1, tree.child_to[node])
        for a in range(0, len(children), CHUNK):
            part = children[a:a + CHUNK]
            rows, place = np.unique(asked.query[entries], return_inverse=True)
            near = products(queries[rows], x[tree.centre[part]]).astype(np.float64)[place]
            reach = length[asked.query[entries]][:, None] * tree.radius[part]
            open_ = (near + reach >= np.maximum(asked.low[entries], best[entries, -1])[:, None]) & (near - reach <= asked.high[entries][:, None])
            for k in np.flatnonzero(open_.any(0)).tolist():
                high = (near[:, k] + reach[:, k])[open_[:, k]]
                heapq.heappush(heap, (-float(high.max()), int(part[k]), entries[open_[:, k]], high))
    entry, place = np.nonzero(row >= 0)
    return entry, best[entry, place], row[entry, place]
