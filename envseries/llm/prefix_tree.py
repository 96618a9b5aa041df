"""Prefix tree of conversations: which opening turns they share, and what storing each once would save.

A node is a distinct sequence of turns, known by a 128-bit running hash.  Totals over subtrees come
from parallel tree contraction.  A round splices out every second node of each unary chain and rakes
all leaves; afterwards the spliced nodes are put back in reverse order, each with its child's total.
The number of rounds follows the logarithm of the depth, so neither long conversations nor popular
openings end up in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from envseries.llm.tables import in_arrow, looked_up, stored

#: Odd multipliers of the two running hashes.
BASES = np.array([[0x9E3779B97F4A7C15], [0xC2B2AE3D27D4EB4F]], np.uint64)
ORDER = ["conv_id", "turn", "key_a", "key_b"]
RUNNING = ["part", "conv_id", "position", "key_a", "key_b", "n_bytes", "a", "b", "up_a", "up_b"]


def turn_keys(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``turn``, a 128-bit key of role and text, and the text's UTF-8 length.

    A null role or text counts as empty.  Rows without a ``conv_id`` belong to no conversation and go.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    return turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.xxhash64(role, text).alias("key_a"),
        F.xxhash64(F.lit(1), text, role).alias("key_b"), F.octet_length(text).cast("long").alias("n_bytes"))


def _powers(exponent: np.ndarray) -> np.ndarray:
    """Both ``BASES`` to the power of each exponent, modulo 2**64."""
    out, square = np.ones((2, len(exponent)), np.uint64), BASES.copy()
    while exponent.any():
        out = np.where(exponent & 1, out * square, out)
        square, exponent = square * square, exponent >> 1
    return out


def _sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Position and running hash of each turn within its conversation, as far as this task holds it.

    The hash of turns 1 to n is the sum of key times base**(position - 1); ``up_a`` and ``up_b`` are
    that of the turns before.
    """
    part, conv, n, carried = TaskContext.get().partitionId(), None, 0, np.zeros((2, 1), np.uint64)
    for batch in batches:
        if not batch.num_rows:
            continue
        ids = batch.column(0).to_numpy()
        first = np.flatnonzero(np.concatenate([[True], ids[1:] != ids[:-1]]))
        length = np.diff(np.append(first, len(ids)))
        before = np.arange(len(ids)) - np.repeat(first, length)
        goes_on = slice(0, length[0] if ids[0] == conv else 0)
        before[goes_on] += n
        own = np.stack([batch.column(k).to_numpy() for k in (2, 3)]).view(np.uint64) * _powers(before)
        total = np.cumsum(own, 1)
        up = total - own
        start = np.repeat(up[:, first], length, 1)
        total, up = total - start, up - start
        total[:, goes_on] += carried
        up[:, goes_on] += carried
        conv, n, carried = ids[-1], before[-1] + 1, total[:, -1:]
        columns = [np.full(len(ids), part), ids, before + 1, *batch.columns[2:], *total.view(np.int64), *up.view(np.int64)]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], RUNNING)


def _starts(rows: DataFrame) -> dict[int, tuple]:
    """Where each task's first conversation stood when the task before ended, one entry per task at most."""
    ends = rows.groupBy("part").agg(F.min("conv_id").alias("first"), F.max(F.struct("conv_id", "position", "a", "b")).alias("last")).orderBy("part").collect()
    starts, carried = {}, None
    for end in ends:
        conv, n, *sums = end["last"]
        if carried and carried[0] == end["first"]:
            starts[end["part"]] = carried
            if conv == end["first"]:
                sums = [(c + pow(int(k), carried[1], 1 << 64) * s) % (1 << 64) for c, k, s in zip(carried[2:], BASES[:, 0], sums)]
                n += carried[1]
        carried = (conv, n, *(s % (1 << 64) for s in sums))
    return starts


def running(turns: DataFrame) -> DataFrame:
    """Number the turns of ``turn_keys`` in order (``position``, from 1) and hash each with all before it.

    Turns go by ``turn``, null first; those with equal numbers by the hash of role and text.  A long
    conversation may lie in several tasks: each sums its part, and the parts' sums are added up.
    """
    keyed = stored(turns.select(*ORDER, "n_bytes"), "turn-keys")
    names = ", ".join(f"{c} long" for c in RUNNING)
    rows = stored(keyed.repartitionByRange(*ORDER).sortWithinPartitions(*ORDER).transform(in_arrow, _sums, names), "turn-sums")
    starts = _starts(rows)

    def moved(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = {c: batch.column(c).to_numpy().copy() for c in RUNNING}
            for part in np.unique(table["part"]).tolist():
                if part in starts:
                    conv, n, *sums = starts[part]
                    own = np.flatnonzero((table["part"] == part) & (table["conv_id"] == conv))
                    table["position"][own] += n
                    for (k,), s, names in zip(BASES, sums, (("a", "up_a"), ("b", "up_b"))):
                        factor = np.uint64(pow(int(k), n, 1 << 64))
                        for c in names:
                            table[c].view(np.uint64)[own] = table[c].view(np.uint64)[own] * factor + np.uint64(s)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in table.values()], RUNNING)

    return rows.transform(in_arrow, moved, names) if starts else rows


def _digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending, comma-joined ``conv_id`` values of each node (``depth``, ``a``, ``b``).

    Sorted ids are first joined to texts batch by batch, in many tasks, so that the task which hashes
    a popular node reads few rows, one at a time.
    """
    key = ["depth", "a", "b"]

    def runs(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        node = np.stack([batch.column(c).to_numpy() for c in key])
        return node, np.flatnonzero(np.concatenate([[True], (node[:, 1:] != node[:, :-1]).any(0)]))

    def joined(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                (node, first), ids = runs(batch), batch.column("conv_id").to_pylist()
                texts = [",".join(map(str, ids[i:j])) for i, j in zip(first, [*first[1:], len(ids)])]
                yield pa.RecordBatch.from_arrays([*(pa.array(x[first]) for x in node), pa.array([ids[i] for i in first]), pa.array(texts)], [*key, "conv_id", "ids"])

    def hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([*((c, pa.int64()) for c in key), ("ends_sha256", pa.string())])
        node, digest, out = None, None, []
        for batch in batches:
            for *at, ids in zip(*(batch.column(c).to_pylist() for c in [*key, "ids"])):
                if at == node:
                    digest.update(f",{ids}".encode())
                else:
                    if node:
                        out.append((*node, digest.hexdigest()))
                    node, digest = at, hashlib.sha256(ids.encode())
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*out)], schema=schema)
                out = []
        if node:
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (*node, digest.hexdigest())], schema=schema)

    order, typed = [*key, "conv_id"], "depth long, a long, b long"
    chunks = ends.select(*order).repartitionByRange(*order).sortWithinPartitions(*order).transform(in_arrow, joined, f"{typed}, conv_id long, ids string")
    return chunks.repartition(*key).sortWithinPartitions(*order).transform(in_arrow, hashed, f"{typed}, ends_sha256 string")


def _sent(when: Column, node: Column, **values: Column) -> Column:
    """A message to ``node`` (null unless ``when``) with the given values and null for the others."""
    names = ["parent", "depth", "above", "leaves", "saved", "edge_leaves", "edge_saved", "kid"]
    return F.struct(F.when(when, node).alias("node"), *(values.get(c, F.lit(None)).cast("long").alias(c) for c in names))


def subtree_totals(tree: DataFrame) -> DataFrame:
    """``node``, ``leaves`` and ``saved`` summed over every subtree of ``tree`` (``node``, ``parent``, ``depth``, ``leaves``, ``saved``).

    ``parent`` is null for a root; a node's depth is above its parent's.
    """
    c, none = F.col, F.lit(None).cast("long")
    now = tree.select("node", "parent", "depth", (c("depth") - 1).alias("above"), "leaves", "saved", F.lit(0).alias("edge_leaves"), F.lit(0).alias("edge_saved"), F.lit(1).alias("kids"))
    bits = max(1, int(tree.agg(F.max("depth")).first()[0] or 0).bit_length())
    rounds: list[DataFrame] = []
    while not rounds or rounds[-1].where("kids > 0").limit(1).count():
        # Every node hears from its children: those just raked send their totals, the others report.
        alive = c("kids") > 0
        own = _sent(alive, c("node"), **{x: c(x) for x in ("parent", "depth", "above", "leaves", "saved", "edge_leaves", "edge_saved")})
        up = _sent(F.lit(True), c("parent"), kid=F.when(alive, c("node")),
                   leaves=F.when(~alive, c("leaves") + c("edge_leaves")), saved=F.when(~alive, c("saved") + c("edge_saved")))
        heard = now.select(F.inline(F.array(own, up))).where("node is not null").groupBy("node").agg(
            *(F.max(x).alias(x) for x in ("parent", "depth", "above", "edge_leaves", "edge_saved")), F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"),
            F.count("kid").alias("kids"), F.min("kid").alias("kid"))
        # Of two neighbours in a chain at most one differs from its parent in this way in this bit of its depth.
        bit = F.lit(1 << (len(rounds) % bits))
        goes = (c("kids") == 1) & c("parent").isNotNull() & (c("depth").bitwiseAND(bit) > 0) & (c("above").bitwiseAND(bit) == 0)
        told = heard.select(
            F.when(goes, c("kid")).otherwise(c("node")).alias("node"),
            *(F.when(~goes, c(x)).alias(x) for x in ("parent", "depth", "above", "leaves", "saved", "edge_leaves", "edge_saved", "kids")),
            *(F.when(goes, x).alias(n) for n, x in {
                "spliced": c("node"), "new_parent": c("parent"), "new_above": c("above"), "gone_leaves": c("leaves"), "gone_saved": c("saved"),
                "more_leaves": c("leaves") + c("edge_leaves"), "more_saved": c("saved") + c("edge_saved")}.items()))
        met = told.groupBy("node").agg(*(F.max(x).alias(x) for x in told.columns if x != "node"))
        zero = F.lit(0)
        now = stored(met.select(
            "node", F.coalesce("new_parent", "parent").alias("parent"), "depth", F.coalesce("new_above", "above").alias("above"), "leaves", "saved",
            (c("edge_leaves") + F.coalesce("more_leaves", zero)).alias("edge_leaves"), (c("edge_saved") + F.coalesce("more_saved", zero)).alias("edge_saved"), "kids",
            "spliced", (c("gone_leaves") + c("edge_leaves")).alias("gone_leaves"), (c("gone_saved") + c("edge_saved")).alias("gone_saved")), "contracted")
        rounds.append(now)
    totals = tree.select("node", "leaves", "saved").limit(0)
    for done in reversed(rounds):
        totals = totals.union(done.where("kids = 0").select("node", "leaves", "saved"))
        back = done.where("spliced is not null").select("node", "spliced", "gone_leaves", "gone_saved")
        totals = totals.union(stored(back.join(totals, "node").select(
            c("spliced").alias("node"), (c("gone_leaves") + c("leaves")).alias("leaves"), (c("gone_saved") + c("saved")).alias("saved")), "expanded"))
    return totals


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The prefix tree of all conversations, a row per node.

    ``turns`` is as ``turn_keys`` gives it; ``conversations`` names every ``conv_id``, also those
    without turns (by default those of ``turns``).  A node at depth d stands for the conversations
    that share their first d turns: ``n_convs`` of them, ``conv_id`` the smallest.  ``parent_conv_id``
    names its parent, ``n_children`` counts its children, ``n_leaves`` the childless nodes of its
    subtree, and ``saved_tokens`` the bytes of text that storing each of the subtree's turns once
    saves.  ``ends_sha256`` identifies the conversations that end here.  The root has depth 0.
    Without conversations there is no tree.  Turns are ordered as in ``running``; repeated rows count
    as further turns.
    """
    turns = running(turns)
    ids = turns.select("conv_id").union((turns if conversations is None else conversations).where("conv_id is not null").select(F.col("conv_id").cast("long"))).distinct()
    roots = ids.select("conv_id", *(F.lit(0).cast("long").alias(c) for c in ("depth", "a", "b")), *(F.lit(None).cast("long").alias(c) for c in ("up_a", "up_b")), F.lit(0).cast("long").alias("n_bytes"))
    paths = turns.select("conv_id", F.col("position").alias("depth"), "a", "b", "up_a", "up_b", "n_bytes").union(roots)
    nodes = stored(paths.groupBy("depth", "a", "b").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), *(F.max(c).alias(c) for c in ("up_a", "up_b", "n_bytes")),
    ).withColumn("node", F.monotonically_increasing_id()), "nodes")
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    hung = stored(looked_up(nodes.where("depth > 0"), parents, ["depth", "up_a", "up_b"]).unionByName(nodes.where("depth = 0"), allowMissingColumns=True), "hung")
    children = hung.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    tree = stored(hung.join(children, "node", "left").fillna(0, "n_children"), "tree")
    totals = subtree_totals(tree.select("node", "parent", "depth", (F.col("n_children") == 0).cast("long").alias("leaves"), ((F.col("n_convs") - 1) * F.col("n_bytes")).alias("saved")))
    ends = paths.groupBy("conv_id").agg(F.max(F.struct("depth", "a", "b")).alias("end")).select("conv_id", "end.*")
    return (tree.join(totals.select("node", F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens")), "node")
            .join(_digests(ends), ["depth", "a", "b"], "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256")))
