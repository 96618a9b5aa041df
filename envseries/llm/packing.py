"""Pack documents into training sequences of several permitted lengths."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from envseries.llm.encoding import encoder
from envseries.llm.tables import in_arrow
from envseries.llm.text import texts
from envseries.llm.tokens import BATCH_BYTES, default_tokenizer
from envseries.session import read_table

CAPACITIES = (512, 1024, 2048, 4096, 8192)
#: A sequence of n tokens costs n, a fixed part, and attention's n * n / ATTENTION_TOKENS.
SEQUENCE_COST = 64
ATTENTION_TOKENS = 32_768
#: Documents are packed together until they have so many tokens.
GROUP_TOKENS = 2_000_000


def _cost(capacity: int) -> float:
    return SEQUENCE_COST + capacity + capacity**2 / ATTENTION_TOKENS


def pack(lengths: np.ndarray, capacities: tuple = CAPACITIES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bin and place in the bin of each length (none above the largest capacity), and each bin's capacity.

    Longest first, each goes to the open bin with the least room that takes it.  If there is none, a
    bin opens at the capacity with the least cost for a token, counting on the shorter items still to
    come to fill its room.  In the end every bin shrinks to the least capacity that holds its contents.
    """
    sizes = sorted(capacities)
    bins, places = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    room: list[int] = []
    full: list[int] = []
    open_bins: list[list[int]] = [[] for _ in range(sizes[-1] + 1)]
    rooms = 0  # bit r is set while a bin has room r
    left = int(lengths.sum())
    for i in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[i])
        left -= need
        fits = rooms >> need
        if fits:
            r = need + (fits & -fits).bit_length() - 1
            b = open_bins[r].pop()
            if not open_bins[r]:
                rooms ^= 1 << r
        else:
            size = min((s for s in sizes if s >= need), key=lambda s: (_cost(s) / (need + min(s - need, left)), s))
            b, r = len(room), size
            room.append(0)
            full.append(size)
        bins[i], places[i] = b, full[b] - r
        room[b] = r = r - need
        if r:
            open_bins[r].append(b)
            rooms |= 1 << r
    held = np.array(full, np.int64) - np.array(room, np.int64)
    return bins, places, np.array(sizes)[np.searchsorted(sizes, held)]


def _pieces(column: pa.Array, encode: Callable, most: int) -> Iterator[tuple[np.ndarray, np.ndarray, pa.ListArray]]:
    """Row, start and token ids of every text in pieces of ``most`` tokens, the last one shorter; one without tokens has one."""
    for block in texts(column, BATCH_BYTES):
        ids, size = encode(block)
        pieces = np.maximum(-(-size // most), 1)
        row = np.repeat(np.arange(len(block)), pieces)
        start = (np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * most
        ends = np.cumsum(np.minimum(size[row] - start, most))
        yield row + block.first, start, pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(ids))


def pack_texts(docs: DataFrame, tokenizer: str, carried: tuple = (), capacities: tuple = CAPACITIES, group_tokens: int = GROUP_TOKENS) -> DataFrame:
    """Encode every text and place its tokens in sequences; each returned row is a piece of a document.

    ``start`` and ``n_tokens`` say which tokens of the document ``doc_id`` the piece holds, ``tokens``
    are their ids, ``bin_id`` and ``place`` say where they go, ``capacity`` how long that sequence is;
    ``carried`` names columns of ``docs`` to keep beside them.  A sequence is the ``tokens`` of one
    ``bin_id`` in the order of ``place``.

    Texts are packed by the task that encodes them, about ``group_tokens`` at a time, so tokens are
    neither shuffled nor joined.  A document longer than the largest capacity fills sequences of its
    own, and its rest is packed with others.  A null text counts as empty; one without tokens has a row
    without a bin.  Repeated rows are each packed, and an empty table gives an empty result.
    """
    with open(tokenizer, "rb") as f:
        content = f.read()
    kept = docs.select(F.col("doc_id").cast("long"), *(F.col(c) for c in carried), F.col("text").cast("string"))
    names = ["start", "n_tokens", "bin_id", "place", "capacity"]

    def packed(held: list[pa.Table], bins_before: int) -> tuple[pa.Table, int]:
        table = pa.concat_tables(held)
        size = table["n_tokens"].to_numpy()
        some = np.flatnonzero(size)
        bins, places, fitted = pack(size[some], capacities)
        found = np.zeros((3, len(size)), np.int64)
        found[:, some] = bins + bins_before, places, fitted[bins] if len(bins) else bins
        for name, column in zip(names[2:], found):
            table = table.append_column(name, pa.array(column, mask=size == 0))
        return table.select(["doc_id", *carried, *names, "tokens"]), bins_before + len(fitted)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, held, tokens, bins = encoder(content, tokenizer.endswith(".model")), [], 0, TaskContext.get().partitionId() << 32
        for batch in batches:
            own = pa.Table.from_batches([batch.select(range(batch.num_columns - 1))])
            for row, start, ids in _pieces(batch.column(batch.num_columns - 1), encode, max(capacities)) if batch.num_rows else []:
                held.append(own.take(pa.array(row)).append_column("start", pa.array(start)).append_column("n_tokens", ids.value_lengths().cast(pa.int64())).append_column("tokens", ids))
                tokens += len(ids.values)
                if tokens >= group_tokens:
                    table, bins = packed(held, bins)
                    held, tokens = [], 0
                    yield from table.to_batches()
        if held:
            yield from packed(held, bins)[0].to_batches()

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema if f.name != "text"]
    return kept.transform(in_arrow, run, ", ".join([*fields, *(f"{n} long" for n in names), "tokens array<int>"]))


def pack_all_documents(spark: SparkSession, base: str) -> DataFrame:
    """Pack the table ``documents``."""
    return pack_texts(read_table(spark, base, "documents"), default_tokenizer())
