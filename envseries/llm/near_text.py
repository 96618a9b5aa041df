"""Near-duplicate documents by MinHash signatures, posted and counted by coordinate.

Each document is posted under every (coordinate, value) pair of its signature.  Two documents whose
word shingles overlap enough agree in at least ``LEAST_MATCHES`` of the ``COORDINATES``, so they meet
in the first ``COORDINATES - LEAST_MATCHES + 1`` pairs of both, whatever order all documents share.
Rare pairs come first in that order: frequent ones, with their long lists, are skipped unless a
document has little else.  Documents that meet are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from envseries.llm.components import components
from envseries.llm.tables import give_back, in_arrow, looked_up, split_by_ids, stored
from envseries.llm.text import LOWER, Texts, hashes, mapped, mix, shingles, texts, words
from envseries.session import read_table

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 75
COORDINATES = 64
#: At a similarity of 75 % a pair agrees in 48 coordinates on average, with a deviation of 3.5.
LEAST_MATCHES = 32
#: Documents that meet are compared in blocks of about so many shingles.
BLOCK_SHINGLES = 300_000

_SEEDS = mix(np.arange(1, 2 * COORDINATES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def shingle_sets(block: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The different shingles of every row, row after row, and where each row starts.

    A text of fewer words than a shingle has one: all its words.  One without words has none.
    """
    found = words(block)
    own, n = hashes(LOWER[block.data], found.start, found.end), np.diff(found.first)
    whole = np.flatnonzero(found.row[:max(0, len(own) - SHINGLE_WORDS + 1)] == found.row[SHINGLE_WORDS - 1:])
    keys, rows = [shingles(own, SHINGLE_WORDS)[whole]], [found.row[whole]]
    for size in range(1, SHINGLE_WORDS):
        short = np.flatnonzero(n == size)
        keys.append(mix(shingles(own, size)[found.first[short]] + np.uint64(size)) if len(short) else own[:0])
        rows.append(short)
    key, row = np.concatenate(keys), np.concatenate(rows)
    order = np.lexsort((key, row))
    key, row = key[order], row[order]
    new = np.ones(len(key), bool)
    new[1:] = (key[1:] != key[:-1]) | (row[1:] != row[:-1])
    return key[new], np.searchsorted(row[new], np.arange(len(block) + 1))


def signatures(key: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The least of each of ``COORDINATES`` hashes over every row's shingles (rows without any: unspecified)."""
    out = np.zeros((len(first) - 1, COORDINATES), np.uint32)
    some = np.flatnonzero(np.diff(first))
    if len(some):
        for k in range(COORDINATES):
            values = (key ^ _SEEDS[2 * k]) * (_SEEDS[2 * k + 1] | np.uint64(1))
            out[some, k] = np.minimum.reduceat(values, first[some]) >> np.uint64(32)
    return out


def sketches(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``nameless``, number of shingles, a 128-bit hash of the set, and the signature's bytes."""
    schema = pa.schema([("doc_id", pa.int64()), ("nameless", pa.bool_()), ("n_shingles", pa.int64()), ("set_a", pa.int64()), ("set_b", pa.int64()), ("signature", pa.binary())])

    def columns(batch: pa.RecordBatch) -> dict:
        out: dict[str, list] = {f.name: [] for f in schema}
        for block in texts(batch.column(1)):
            key, first = shingle_sets(block)
            total = np.zeros((2, len(key) + 1), np.uint64)
            np.cumsum(mix(key + np.uint64(7)), out=total[0, 1:])
            np.cumsum(mix(key + np.uint64(11)), out=total[1, 1:])
            out["n_shingles"].append(np.diff(first))
            out["set_a"].append(np.diff(total[0][first]).view(np.int64))
            out["set_b"].append(np.diff(total[1][first]).view(np.int64))
            out["signature"] += [s.tobytes() for s in signatures(key, first)]
        return {k: np.concatenate(v) if k not in ("doc_id", "nameless", "signature") else v for k, v in out.items()} | {"doc_id": batch.column(0), "nameless": batch.column(2)}

    return docs.select("doc_id", "text", "nameless").transform(in_arrow,
        mapped(columns, schema), "doc_id long, nameless boolean, n_shingles long, set_a long, set_b long, signature binary")


def _postings(classes: DataFrame) -> DataFrame:
    """A row for each document and coordinate: ``token`` stands for the coordinate and its value."""
    schema = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("token", pa.int64())])

    def columns(batch: pa.RecordBatch) -> dict:
        signature = np.frombuffer(b"".join(batch.column(2).to_pylist()), np.uint32).reshape(-1, COORDINATES)
        token = signature.astype(np.uint64) | (np.arange(COORDINATES, dtype=np.uint64) << np.uint64(32))
        return {"doc_id": np.repeat(np.array(batch.column(0)), COORDINATES),
                "n_shingles": np.repeat(np.array(batch.column(1)), COORDINATES), "token": token.ravel().view(np.int64)}

    return classes.select("doc_id", "n_shingles", "signature").transform(in_arrow, mapped(columns, schema), "doc_id long, n_shingles long, token long")


def _meetings(postings: DataFrame) -> DataFrame:
    """Where documents meet: ``doc_id`` and ``place``, the first document of a list both are posted in.

    A document's pairs are ordered by list length (in powers of two), then by the list's first
    document, so that it meets its likes in few places.
    """
    lists = stored(postings.groupBy("token").agg(F.count("*").alias("n"), F.min("doc_id").alias("place")).where("n > 1"), "lists")
    shared = looked_up(postings, lists, ["token"], "n").groupBy("doc_id", "n_shingles").agg(
        F.sort_array(F.collect_list(F.struct(F.floor(F.log2("n")).alias("rank"), "place", "token"))).alias("pairs"))
    prefix = COORDINATES - LEAST_MATCHES + 1
    return (shared.withColumn("taken", prefix - COORDINATES + F.size("pairs")).where("taken > 0")
            .select("doc_id", "n_shingles", F.explode(F.array_distinct(F.expr("slice(pairs, 1, taken).place"))).alias("place")))


def _comparisons(meetings: DataFrame) -> DataFrame:
    """Split each meeting place into blocks: ``doc_id``, ``place``, ``left``, ``right`` and the document's ``block``.

    Every two blocks of a place are compared once, and so is each block with itself.
    """
    meetings = stored(meetings, "meetings")
    blocks = stored(meetings.groupBy("place").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("total")).where("n > 1").select(
        "place", "n", F.ceil(F.col("total") / BLOCK_SHINGLES).cast("int").alias("blocks")), "places")
    own = looked_up(meetings, blocks, ["place"], "n").withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    return own.select("doc_id", "place", "block", other).select(
        "doc_id", "place", "block", F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right"))


def _linked(key: np.ndarray, first: np.ndarray, side: np.ndarray) -> Iterator[tuple[int, int]]:
    """Links between rows of similar sets that join all rows that such links connect.

    With two sides, only rows of different sides are compared.
    """
    rows, signature = len(first) - 1, signatures(key, first)
    number, size, group = np.unique(key, return_inverse=True)[1], np.diff(first), np.arange(rows)
    mark, two = np.zeros(len(key) + 1, bool), side.min() != side.max()
    for i in range(rows - 1):
        rest = slice(i + 1, rows)
        open_ = group[rest] != group[i]
        if two:
            open_ &= side[rest] != side[i]
        near = i + 1 + np.flatnonzero(open_)
        near = near[(signature[near] == signature[i]).sum(1) >= LEAST_MATCHES]
        if not len(near):
            continue
        mark[number[first[i]:first[i + 1]]] = True
        width = size[near]
        ends = np.cumsum(width)
        at = np.repeat(first[near] - ends + width, width) + np.arange(ends[-1])
        both = np.add.reduceat(mark[number[at]].astype(np.int64), ends - width)
        mark[number[first[i]:first[i + 1]]] = False
        near = near[100 * both >= SIMILAR_PERCENT * (size[i] + width - both)]
        for j in near:
            if group[j] != group[i]:
                group[group == group[j]] = group[i]
                yield i, int(j)


def _compare(table: pa.Table) -> pa.Table:
    """Links among the documents of one comparison."""
    column = table["text"].combine_chunks()
    column = column if isinstance(column, pa.Array) else pa.concat_arrays(column.chunks)
    key, first = shingle_sets(next(texts(column, 1 << 62)))
    ids = table["doc_id"].to_numpy()
    found = np.array(list(_linked(key, first, table["block"].to_numpy())), np.int64).reshape(-1, 2)
    del column, key, first
    give_back()
    return pa.table({"a": ids[found[:, 0]], "b": ids[found[:, 1]]})


def _node(doc_id: str, text: str) -> Column:
    """What a row is compared under: its id, or without one a number from its text, above usual ids."""
    return F.coalesce(F.col(doc_id).cast("long"), F.lit((1 << 63) - 1) - F.shiftrightunsigned(F.xxhash64(F.col(text).cast("string")), 4))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every document.

    Two documents are linked when their sets of 5-word shingles are at least 75 % alike;
    ``component_id`` is the smallest ``doc_id`` that links reach, and that document is kept.
    Documents with equal sets are compared as one.  A null text, or one without words, is linked
    with nothing.  Repeated rows share a component; all rows of its smallest id are kept.  A row
    without an id stands under a number made from its text, so that equal texts count as repeated.
    """
    return _near_duplicates(docs).select(F.when(~F.col("nameless"), F.col("doc_id")).alias("doc_id"), "n_shingles", "component_id", "kept")


def _near_duplicates(docs: DataFrame) -> DataFrame:
    """``near_duplicates`` with every row's node as ``doc_id``; ``nameless`` marks those made from the text."""
    docs = docs.select(_node("doc_id", "text").alias("doc_id"), F.col("text").cast("string"), F.col("doc_id").cast("long").isNull().alias("nameless"))
    sketched = stored(sketches(docs), "sketches")
    some = sketched.where("n_shingles > 0")
    classes = stored(some.groupBy("set_a", "set_b").agg(F.min(F.struct("doc_id", "n_shingles", "signature")).alias("least")).select("set_a", "set_b", "least.*"), "classes")
    compared = stored(_comparisons(_meetings(_postings(classes))), "comparisons")
    # A document's repeated rows would only be compared with themselves.
    some, _ = split_by_ids(docs.select("doc_id", "text"), compared)
    met = some.join(compared, "doc_id")
    links = met.groupBy("place", "left", "right").applyInArrow(_compare, "a long, b long")
    reached = components(links)
    found = classes.join(reached, classes["doc_id"] == reached["node"], "left").select(
        "set_a", "set_b", F.coalesce("component", "doc_id").alias("component"))
    return (sketched.select("doc_id", "nameless", "n_shingles", "set_a", "set_b").join(found, ["set_a", "set_b"], "left")
            .select("doc_id", "nameless", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each group of near duplicates: that with the smallest ``doc_id``.

    Of repeated rows of that id one stays, and so does one of equal texts without an id.  Rows that
    have neither an id nor words all stay.
    """
    found = stored(_near_duplicates(docs).where("not nameless or n_shingles > 0").groupBy("doc_id")
                   .agg(F.max("kept").alias("kept"), F.count("*").alias("n")).where("not kept or n > 1"), "decisions")
    some, rest = split_by_ids(docs, found, _node("doc_id", "text"))
    decided = some.select(_node("doc_id", "text").alias("node"), F.struct("*").alias("whole")).join(
        found.select(F.col("doc_id").alias("node"), "kept"), "node", "left")
    once = decided.where("kept").dropDuplicates(["node"])
    return rest.union(decided.where("kept is null").select("whole.*")).union(once.select("whole.*"))


def find_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Find the near duplicates of the table ``documents``."""
    return near_duplicates(read_table(spark, base, "documents"))
