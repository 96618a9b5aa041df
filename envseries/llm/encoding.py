"""Token ids of whole texts, in memory that doesn't grow with the number of different words."""

from __future__ import annotations

import functools
import json
from collections.abc import Callable

import numpy as np

from envseries.llm.text import Texts, hashes
from envseries.llm.tokens import _ends_safely, _json_tokenizer, _pieces, _strings

#: Pieces of text are remembered in so many places, a later one instead of an earlier one.
PLACES = 1 << 19
#: Their token ids are kept in a row of so many; when it is full, all are forgotten.
KEPT = 1 << 21

#: New pieces are encoded as texts of so many.
TOGETHER = 100


class _Memory:
    """Token ids by 64-bit hash."""

    def __init__(self) -> None:
        self.key, self.start, self.size = np.zeros(PLACES, np.uint64), np.zeros(PLACES, np.int32), np.full(PLACES, -1, np.int32)
        self.ids, self.used = np.zeros(KEPT, np.int32), 0

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the ids of each key start in ``ids``, and how many there are (-1: forgotten or new)."""
        place = (keys % np.uint64(PLACES)).astype(np.int64)
        return self.start[place].astype(np.int64), np.where(self.key[place] == keys, self.size[place], -1).astype(np.int64)

    def add(self, keys: np.ndarray, sizes: np.ndarray, ids: np.ndarray) -> None:
        if self.used + len(ids) > KEPT:
            self.size[:], self.used = -1, 0
        if len(ids) <= KEPT:
            place = (keys % np.uint64(PLACES)).astype(np.int64)
            self.ids[self.used:self.used + len(ids)] = ids
            start = self.used + np.cumsum(sizes) - sizes
            # Of several keys for one place numpy keeps the last, in all three arrays.
            self.key[place], self.start[place], self.size[place] = keys, start, sizes
            self.used += len(ids)


def _widths(content: bytes, size: int) -> np.ndarray:
    """UTF-8 length of each token of a byte-level vocabulary, whose texts have a character for each byte."""
    settings = json.loads(content)
    out = np.zeros(size, np.int64)
    for token, i in settings["model"]["vocab"].items():
        out[i] = len(token)
    for token in settings.get("added_tokens", []):
        out[token["id"]] = len(token["content"].encode())
    return out


def _flat(encoded: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.array([len(x) for x in encoded], np.int64)
    return np.concatenate([np.zeros(0, np.int32), *(np.array(x, np.int32) for x in encoded)]), sizes


def _gathered(ids: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The ids of one range after another."""
    return ids[np.arange(size.sum()) + np.repeat(start - np.cumsum(size) + size, size)]


@functools.lru_cache(maxsize=1)
def encoder(content: bytes, is_model: bool) -> Callable[[Texts], tuple[np.ndarray, np.ndarray]]:
    """A function from a block of texts to all their token ids, and how many each row has.

    ``content`` is that of a ``.json`` file (tokenizers), or with ``is_model`` of a ``.model`` file
    (sentencepiece).  Where the tokenizer works byte by byte, texts are cut into pieces that it
    never joins, and each is encoded once for as long as it is remembered, also by later tasks of the
    same process.
    """
    if is_model:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_proto=content)
        return lambda block: _flat(model.encode(_strings(block), num_threads=1))
    encode, in_pieces = _json_tokenizer(content)
    if not in_pieces:
        return lambda block: _flat(encode(_strings(block)))
    widths = _widths(content, 1 + max(i for i in [*json.loads(content)["model"]["vocab"].values(), *(t["id"] for t in json.loads(content).get("added_tokens", []))]))
    memory = _Memory()

    def fresh(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode pieces.  Those that begin with a space and may be followed by one go as one text."""
        plain = (data[start] == 0x20) & _ends_safely(data, end)
        order = np.concatenate([np.flatnonzero(plain), np.flatnonzero(~plain)])
        n, width = int(plain.sum()), end - start
        ids, _ = _flat(encode([_gathered(data, start[some], width[some]).tobytes().decode() for some in np.split(order[:n], range(TOGETHER, n, TOGETHER))]))
        ends = np.searchsorted(np.cumsum(widths[ids]), np.cumsum(width[order[:n]])) + 1
        whole = data.tobytes()
        others, sizes = _flat(encode([whole[start[i]:end[i]].decode() for i in order[n:]]))
        size = np.zeros(len(order), np.int64)
        size[order] = np.concatenate([np.diff(ends, prepend=0), sizes])
        first = np.zeros(len(order), np.int64)
        first[order] = np.cumsum(size[order]) - size[order]
        return _gathered(np.concatenate([ids, others]), first, size), size

    def run(block: Texts) -> tuple[np.ndarray, np.ndarray]:
        start, end, row = _pieces(block)
        keys, first, piece = np.unique(hashes(block.data, start, end), return_index=True, return_inverse=True)
        at, size = memory.look_up(keys)
        new = np.flatnonzero(size < 0)
        ids, sizes = fresh(block.data, start[first[new]], end[first[new]])
        at[new], size[new] = memory.used + np.cumsum(sizes) - sizes, sizes
        found = _gathered(np.concatenate([memory.ids[:memory.used], ids]), at[piece], size[piece])
        memory.add(keys[new], sizes, ids)
        return found, np.bincount(row, size[piece], len(block)).astype(np.int64)

    return run
