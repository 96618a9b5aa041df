"""Words of many texts at once, as numpy arrays over Arrow's UTF-8 buffers.

A word is a run of bytes other than the ASCII white space 0x09-0x0D and 0x20.  Texts are taken in
blocks of bounded size, so memory follows the longest single text and not the batch.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 19
LONG_WORD = 256

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: Masks that keep the first 0 to 8 bytes of a little-endian word.
KEEP = np.array([(1 << (8 * n)) - 1 for n in range(9)], np.uint64)


class Texts(NamedTuple):
    """Neighbouring rows of a batch: their bytes, and where each row starts and ends."""

    data: np.ndarray
    offsets: np.ndarray
    first: int

    def __len__(self) -> int:
        return len(self.offsets) - 1


class Words(NamedTuple):
    """Words in text order: byte range, row within the block, and the row's first word."""

    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    first: np.ndarray


def texts(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[Texts]:
    """Cut a string column into blocks of whole rows; a null counts as an empty text."""
    column = column.fill_null("") if column.null_count else column
    wide = pa.types.is_large_string(column.type)
    _, raw, data = column.buffers()
    offsets = np.frombuffer(raw, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + block_bytes, "right")) - 1)
        yield Texts(data[offsets[at]:offsets[to]], offsets[at:to + 1] - offsets[at], at)
        at = to


def words(block: Texts) -> Words:
    """Find the words of every row; none crosses from one row into the next."""
    data, offsets = block.data, block.offsets
    solid = ~SPACE[data]
    joined = np.empty(len(data) + 1, bool)
    joined[0] = joined[-1] = False
    np.logical_and(solid[1:], solid[:-1], out=joined[1:-1])
    joined[offsets] = False
    start = np.flatnonzero(solid & ~joined[:-1])
    end = np.flatnonzero(solid & ~joined[1:]) + 1
    first = np.searchsorted(start, offsets)
    return Words(start, end, np.repeat(np.arange(len(block)), np.diff(first)), first)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all others (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range, the same in every process."""
    length = end - start
    padded = np.zeros(len(data) + 8, np.uint8)
    padded[:len(data)] = data
    eights = np.lib.stride_tricks.as_strided(padded[:8].view(np.uint64), (len(data) + 1,), (1,))
    out = mix(length.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15))
    out = mix(out ^ (eights[start] & KEEP[np.minimum(length, 8)]))
    rest = np.flatnonzero((length > 8) & (length <= LONG_WORD))
    at = 8
    while len(rest):
        out[rest] = mix(out[rest] ^ (eights[start[rest] + at] & KEEP[np.minimum(length[rest] - at, 8)]))
        at += 8
        rest = rest[length[rest] > at]
    for i in np.flatnonzero(length > LONG_WORD):
        out[i] = int.from_bytes(hashlib.blake2b(data[start[i]:end[i]].tobytes(), digest_size=8).digest(), "little")
    return out


def shingles(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` neighbouring words; ``len(word_hashes) - size + 1`` of them."""
    n = max(0, len(word_hashes) - size + 1)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out = out * np.uint64(0x9FB21C651E98DF25) + word_hashes[k:k + n]
    return mix(out)


def mapped(columns: Callable[[pa.RecordBatch], dict], schema: pa.Schema) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Turn a function from a batch to named columns into one for ``DataFrame.mapInArrow``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = columns(batch)
                yield pa.RecordBatch.from_arrays([as_array(found[f.name], f.type) for f in schema], schema=schema)

    return run


def as_array(values: object, kind: pa.DataType) -> pa.Array:
    return values.cast(kind) if isinstance(values, pa.Array) else pa.array(values, kind)
