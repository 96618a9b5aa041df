"""A linear-chain conditional random field over words, fitted and applied in numpy.

A word's evidence for each label is the sum of hashed feature weights: its first and last letters,
its letter n-grams, and the word itself where a lexicon knows it.  Learned transitions tie
neighbouring words, and forward-backward gives each word's chance of each label in its chain.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from envseries.llm.text import LOWER, Texts, Words, hashes, mix, texts, words

BUCKETS = 1 << 16
AFFIXES = (1, 2, 3, 4)
NGRAMS = (2, 3)
#: A chain has at most so many words; longer texts are several chains.
CHAIN = 128


class Field(NamedTuple):
    """``weights`` has a row per feature bucket, ``lexicon`` the sorted hashes of known words."""

    labels: list[str]
    weights: np.ndarray
    transitions: np.ndarray
    lexicon: np.ndarray


class Vocabulary(NamedTuple):
    """The different words of a block, and each word's place among them."""

    key: np.ndarray
    place: np.ndarray
    bucket: np.ndarray
    first: np.ndarray


def vocabulary(block: Texts, found: Words, lexicon: np.ndarray) -> Vocabulary:
    """Feature buckets of every different word in lower case (A-Z only)."""
    data = LOWER[block.data]
    key, sample, place = np.unique(hashes(data, found.start, found.end), return_index=True, return_inverse=True)
    start, end = found.start[sample], found.end[sample]
    width, at = end - start, np.arange(len(key))
    owner, feature = [at], [np.zeros(len(key), np.uint64)]
    for n in AFFIXES:
        for side, (a, b) in enumerate(((start, np.minimum(start + n, end)), (np.maximum(end - n, start), end))):
            owner.append(at)
            feature.append(mix(hashes(data, a, b) + np.uint64(2 * n + side + 1)))
    for n in NGRAMS:
        many = np.maximum(width - n + 1, 0)
        own = np.repeat(at, many)
        a = start[own] + np.arange(len(own)) - np.repeat(np.cumsum(many) - many, many)
        owner.append(own)
        feature.append(mix(hashes(data, a, a + n) + np.uint64(100 + n)))
    known = np.flatnonzero(np.isin(key, lexicon))
    owner.append(known)
    feature.append(mix(key[known] + np.uint64(200)))
    owner, bucket = np.concatenate(owner), (np.concatenate(feature) % np.uint64(BUCKETS)).astype(np.int64)
    order = np.argsort(owner, kind="stable")
    return Vocabulary(key, place, bucket[order], np.searchsorted(owner[order], at))


def evidence(own: Vocabulary, weights: np.ndarray) -> np.ndarray:
    """A score for each different word and label."""
    return np.add.reduceat(weights[own.bucket], own.first, axis=0) if len(own.key) else np.zeros((0, weights.shape[1]))


def chains(row: np.ndarray, first: np.ndarray, chain: int = CHAIN) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of each chain: a row's words, cut after every ``chain`` words."""
    place = np.arange(len(row)) - first[row]
    start = np.flatnonzero(place % chain == 0)
    return start, np.diff(np.append(start, len(row)))


def forward_backward(scores: np.ndarray, transitions: np.ndarray, start: np.ndarray, length: np.ndarray):
    """Each word's chance of each label, and the expected number of each transition.

    All chains advance together, longest first, one word at a time.
    """
    order = np.argsort(-length, kind="stable")
    start, length = start[order], length[order]
    step, base = np.exp(transitions), np.exp(scores - scores.max(1, keepdims=True))
    ahead, behind = np.empty_like(base), np.ones_like(base)
    active = np.searchsorted(-length, -np.arange(length[0] if len(length) else 0), "left")
    for t, n in enumerate(active):
        at = start[:n] + t
        now = base[at] if t == 0 else (ahead[at - 1] @ step) * base[at]
        ahead[at] = now / now.sum(1, keepdims=True)
    moves = np.zeros_like(step)
    for t in range(len(active) - 1, 0, -1):
        at = start[:active[t]] + t
        pull = base[at] * behind[at]
        back = pull @ step.T
        moves += step * ((ahead[at - 1] / np.maximum((ahead[at - 1] * back).sum(1, keepdims=True), 1e-300)).T @ pull)
        behind[at - 1] = back / back.sum(1, keepdims=True)
    chance = ahead * behind
    return chance / chance.sum(1, keepdims=True), moves


def fit(samples: list[str], langs: list[str], steps: int = 150, batch: int = 400, rate: float = 0.3,
        known_words: int = 5_000, seed: int = 0) -> Field:
    """Fit on texts of one language each, joined in short stretches so that chains switch language."""
    import pyarrow as pa

    labels = sorted(set(langs))
    block = next(texts(pa.array(samples, pa.large_string()), 1 << 62), None)
    found = words(block) if block else None
    if not labels or not len(found.start):
        return Field(labels, np.zeros((BUCKETS, len(labels))), np.zeros((len(labels),) * 2), np.zeros(0, np.uint64))
    key, times = np.unique(hashes(LOWER[block.data], found.start, found.end), return_counts=True)
    lexicon = np.sort(key[np.argsort(-times, kind="stable")[:known_words]])
    own, truth = vocabulary(block, found, lexicon), np.array([labels.index(x) for x in langs])[found.row]
    ends = np.append(own.first[1:], len(own.bucket))
    rng, n = np.random.default_rng(seed), len(labels)
    weights, transitions = np.zeros((BUCKETS, n)), np.zeros((n, n))
    seen, seen_moves = np.full_like(weights, 1e-8), np.full_like(transitions, 1e-8)
    by_label = [np.flatnonzero(truth == k) for k in range(n)]
    for _ in range(steps):
        parts, chain = [], []
        for c in range(batch):
            for _ in range(rng.integers(1, 4)):
                pool = by_label[rng.integers(n)]
                at = rng.integers(len(pool))
                parts.append(pool[at:at + rng.integers(4, 30)])
                chain.append(np.full(len(parts[-1]), c))
        at, chain = np.concatenate(parts), np.concatenate(chain)
        start = np.flatnonzero(np.diff(chain, prepend=-1))
        word, back = np.unique(own.place[at], return_inverse=True)
        width = ends[word] - own.first[word]
        bucket = own.bucket[np.repeat(own.first[word] - np.cumsum(width) + width, width) + np.arange(width.sum())]
        scores = np.add.reduceat(weights[bucket], np.cumsum(width) - width, axis=0)[back]
        chance, moves = forward_backward(scores, transitions, start, np.diff(np.append(start, len(at))))
        chance[np.arange(len(at)), truth[at]] -= 1
        inner = np.flatnonzero(np.diff(chain) == 0)
        np.subtract.at(moves, (truth[at[inner]], truth[at[inner + 1]]), 1)
        by_word = np.stack([np.bincount(back, c, len(word)) for c in chance.T], 1)
        slope = np.stack([np.bincount(bucket, np.repeat(c, width), BUCKETS) for c in by_word.T], 1) / batch
        moves /= batch
        seen += slope**2
        seen_moves += moves**2
        weights -= rate * slope / np.sqrt(seen)
        transitions -= rate * moves / np.sqrt(seen_moves)
    return Field(labels, weights, transitions, lexicon)


def label_chances(block: Texts, found: Words, field: Field) -> np.ndarray:
    """Each word's chance of each label."""
    own = vocabulary(block, found, field.lexicon)
    return forward_backward(evidence(own, field.weights)[own.place], field.transitions, *chains(found.row, found.first))[0]
