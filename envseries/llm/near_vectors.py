"""Near-duplicate embeddings: a navigable graph per shard, which every vector of the same label searches."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from envseries.llm import hnsw
from envseries.llm.components import components
from envseries.llm.tables import in_arrow, stored
from envseries.llm.text import mapped
from envseries.session import read_table

SIMILAR = 0.93
#: A label's vectors are split into shards of about so many.
SHARD_ROWS = 10_000
#: Beams widen until they hold this share of the ``NEAREST`` vectors nearest to each of ``AUDITED`` queries,
#: as an exact search gives them.  Near duplicates are nearer than most of these, and found more surely.
RECALL = 0.95
AUDITED, NEAREST = 256, 10
FIRST_BEAM = 32


def _packed(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``label`` and the vector's doubles as bytes, where it can be compared at all."""
    schema = pa.schema([("vec_id", pa.int64()), ("label", pa.string()), ("vector", pa.binary())])

    def columns(batch: pa.RecordBatch) -> dict:
        out = []
        for x in batch.column(2):
            v = None if x.values is None or x.values.null_count else x.values.to_numpy(zero_copy_only=False).astype(np.float64)
            out.append(v.tobytes() if v is not None and np.isfinite(v).all() and v.any() else None)
        return {"vec_id": batch.column(0), "label": batch.column(1), "vector": out}

    return (vectors.where("label is not null and vec_id is not null and embedding is not null")
            .select(F.col("vec_id").cast("long"), F.col("label").cast("string"), "embedding")
            .transform(in_arrow, mapped(columns, schema), "vec_id long, label string, vector binary").where("vector is not null"))


def _units(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The vectors in double precision, and at length 1 in single precision."""
    raw = np.stack([np.frombuffer(v, np.float64) for v in column.to_pylist()])
    raw = raw / np.abs(raw).max(1, keepdims=True)
    raw /= np.linalg.norm(raw, axis=1, keepdims=True)
    return raw, raw.astype(np.float32)


def _build(table: pa.Table) -> pa.Table:
    """One shard's vectors with their neighbours in each layer of its graph."""
    table = table.sort_by("vec_id")
    graph = hnsw.build(_units(table["vector"])[1])
    links = np.concatenate(graph.layers, 1).astype(np.int32)
    return (table.append_column("links", pa.array([x.tobytes() for x in links], pa.binary()))
            .append_column("place", pa.array(np.arange(len(links))))
            .append_column("entry", pa.array(np.full(len(links), graph.entry))))


def _graph(table: pa.Table, unit: np.ndarray) -> hnsw.Graph:
    links = np.stack([np.frombuffer(x, np.int32) for x in table["links"].to_pylist()]).astype(np.int64)
    cuts = [0, *range(2 * hnsw.LINKS, links.shape[1] + 1, hnsw.LINKS)]
    return hnsw.Graph(unit, [links[:, a:b] for a, b in zip(cuts, cuts[1:])], table["entry"][0].as_py())


def _search(graph: hnsw.Graph, queries: np.ndarray, least: float, own: bool) -> tuple[np.ndarray, np.ndarray]:
    """Search with ever wider beams until the audit passes; a beam as wide as the shard compares with all.

    With ``own``, the queries are the graph's vectors, and none is audited for finding itself.
    """
    size, beam = len(graph.unit), FIRST_BEAM
    sample = np.random.default_rng(len(queries)).permutation(len(queries))[:AUDITED]
    exact = queries[sample] @ graph.unit.T
    if own:
        exact[np.arange(len(sample)), sample] = -np.inf
    nearest = np.argpartition(-exact, min(NEAREST, size - 1), 1)[:, :NEAREST]
    while beam < size:
        found = hnsw.search(graph, queries[sample], beam)[0]
        if (found[:, :, None] == nearest[:, None, :]).any(1).mean() >= RECALL:
            return hnsw.within(graph, queries, least, beam)
        beam *= 2
    return hnsw.compared(graph.unit, queries, least)


def _partners(table: pa.Table) -> pa.Table:
    """Search the left shard's graph for the right shard's vectors.

    Each vector with partners gives a row: how many vectors it is linked with here, and the smallest
    one that it reaches here.
    """
    table = table.sort_by([("shard", "ascending"), ("place", "ascending")])
    left, shard = table["left"][0].as_py(), table["shard"].to_numpy()
    ids, size = table["vec_id"].to_numpy(), table["copies"].to_numpy()
    exact, unit = _units(table["vector"])
    cut = int((shard == left).sum())
    own = cut == len(ids)
    if not cut or (not own and table["right"][0].as_py() == left):
        return pa.table({"vec_id": ids[:0], "n_links": size[:0], "linked": ids[:0]})
    start = 0 if own else cut
    asked, found = _search(_graph(table.slice(0, cut), unit[:cut]), unit[start:], SIMILAR - 1e-5, own)
    a, b = np.minimum(asked + start, found), np.maximum(asked + start, found)
    pair = np.unique((a * len(ids) + b)[a != b])
    a, b = pair // len(ids), pair % len(ids)
    sure = np.concatenate([np.zeros(0, bool), *(np.einsum("pd,pd->p", exact[a[k:k + 100_000]], exact[b[k:k + 100_000]]) >= SIMILAR for k in range(0, len(a), 100_000))])
    a, b = a[sure], b[sure]
    links = np.bincount(a, size[b], len(ids)) + np.bincount(b, size[a], len(ids))
    least, before = ids.copy(), None
    while before is None or (least != before).any():
        before = least.copy()
        np.minimum.at(least, a, before[b])
        np.minimum.at(least, b, before[a])
    some = np.flatnonzero(links)
    return pa.table({"vec_id": ids[some], "n_links": links[some].astype(np.int64), "linked": least[some]})


def near_duplicate_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row of ``vectors`` (``vec_id``, ``embedding``, ``label``).

    Vectors of one label with a cosine of at least 0.93 are linked; ``n_links`` counts them, copies
    included.  ``component_id`` is the smallest ``vec_id`` that links reach.  Vectors that are null,
    zero, or hold null or non-finite components, and those without a label, are linked with nothing;
    neither are vectors of different lengths.
    """
    packed = stored(_packed(vectors), "vectors")
    classes = packed.groupBy("label", "vector").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
    classes = stored(classes.withColumn("width", F.octet_length("vector")), "vector-classes")
    shards = classes.groupBy("label", "width").agg(F.ceil(F.count("*") / SHARD_ROWS).cast("int").alias("shards"))
    sharded = classes.join(shards, ["label", "width"]).withColumn("shard", F.pmod(F.xxhash64("vec_id"), "shards").cast("int"))
    columns = "vec_id long, copies long, vector binary, label string, width int, shards int, shard int"
    indexed = stored(sharded.select(*(c.split()[0] for c in columns.split(", "))).groupBy("label", "width", "shard").applyInArrow(
        _build, f"{columns}, links binary, place long, entry long"), "vector-graphs")
    other = indexed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("shards") - 1)))
    paired = other.withColumns({"left": F.least("shard", "other"), "right": F.greatest("shard", "other")})
    found = stored(paired.groupBy("label", "width", "left", "right").applyInArrow(_partners, "vec_id long, n_links long, linked long"), "vector-links")
    reached = components(found.select(F.col("vec_id").alias("a"), F.col("linked").alias("b")))
    by_class = (classes.join(found.groupBy("vec_id").agg(F.sum("n_links").alias("others")), "vec_id", "left")
                .join(reached, F.col("vec_id") == F.col("node"), "left")
                .select("label", "vector", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "vec_id").alias("component")))
    linked = packed.join(by_class, ["label", "vector"]).select("vec_id", "n_links", "component").dropDuplicates(["vec_id"])
    return (vectors.select(F.col("vec_id").cast("long")).join(linked, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def find_near_duplicate_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Find the near duplicates of the table ``embeddings``."""
    return near_duplicate_vectors(read_table(spark, base, "embeddings"))
