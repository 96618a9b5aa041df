"""Hard negatives: vectors of other labels that score almost as high with an anchor as its positives do."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from envseries.llm import cover_tree
from envseries.llm.tables import stored

SCALE = 256
POSITIVES = NEGATIVES = 5
#: A negative scores at least this share of the positive's score, and at most as much.
LEAST_PERCENT = 80
#: Vectors of one tree, and anchors that search it together, are about so many.
SHARD_ROWS, BLOCK_ROWS = 4_096, 500

_TREE = "width long, shard long, ids binary, labels binary, vectors binary, centre binary, radius binary, listed_to binary, child_to binary, listed binary"


def quantised(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id``, a 64-bit hash of ``label``, and ``vector``: floor(``scale`` * x) for each component x.

    Rows with a null id, label or vector, or with a null or non-finite component, are left out.
    """
    def usable(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf"))

    return (vectors.where("vec_id is not null and label is not null and embedding is not null").where(F.forall("embedding", usable))
            .select(F.col("vec_id").cast("long"), F.xxhash64(F.col("label").cast("string")).alias("label"),
                    F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("vector"))
            .withColumn("width", F.size("vector").cast("long")))


def _rows(column: pa.ChunkedArray, width: int) -> np.ndarray:
    values = column.combine_chunks()
    values = values if isinstance(values, pa.Array) else pa.concat_arrays(values.chunks)
    return values.flatten().to_numpy().reshape(len(values), width)


def _build(table: pa.Table) -> pa.Table:
    """One shard's vectors and their tree in a row."""
    table = table.sort_by("vec_id")
    width = table["width"][0].as_py()
    vectors = _rows(table["vector"], width)
    arrays = [table["vec_id"].to_numpy(), table["label"].to_numpy(), vectors, *cover_tree.build(vectors)]
    return pa.table([table["width"][:1], table["shard"][:1], *(pa.array([np.ascontiguousarray(a).tobytes()], pa.binary()) for a in arrays)], [c.split()[0] for c in _TREE.split(", ")])


def _asking(same: bool, most: int):
    """Search a tree for a block of anchors, each with a list of score limits (``places``: number, low, high)."""
    def run(tree: pa.Table, block: pa.Table) -> pa.Table:
        if not tree.num_rows or not block.num_rows:
            return pa.table({c: np.zeros(0, np.int64) for c in ("anchor_id", "place", "vec_id", "score")})
        row = {c: tree[c][0].as_py() for c in tree.column_names}
        kinds = [float if c == "radius" else np.int64 for c in tree.column_names[2:]]
        ids, labels, vectors, *parts = (np.frombuffer(row[c], k) for c, k in zip(tree.column_names[2:], kinds))
        places = block["places"].combine_chunks()
        places = places if isinstance(places, pa.Array) else pa.concat_arrays(places.chunks)
        query, limits, own = np.repeat(np.arange(len(places)), places.value_lengths().to_numpy()), places.flatten(), block["vec_id"].to_numpy()
        number, low, high = (limits.field(c).to_numpy() for c in ("place", "low", "high"))
        asked = cover_tree.Asked(query, low, high, block["label"].to_numpy()[query])
        entry, score, found = cover_tree.search(cover_tree.Tree(*parts), vectors.reshape(len(ids), row["width"]), ids, labels, _rows(block["vector"], row["width"]), own, asked, same, most)
        return pa.table({"anchor_id": own[query[entry]], "place": number[entry], "vec_id": ids[found], "score": score.astype(np.int64)})

    return run


def _best(trees: DataFrame, anchors: DataFrame, same: bool, most: int) -> DataFrame:
    """The ``most`` best vectors for each place of each anchor, from all trees: ``anchor_id``, ``place``, ``rank``, ``vec_id``, ``score``."""
    sizes = trees.groupBy("width").agg((F.max("shard") + 1).alias("shards")).join(
        anchors.groupBy("width").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks")), "width")
    sizes = F.broadcast(stored(sizes, "widths"))  # one row for each length of vectors
    given = anchors.join(sizes, "width").withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks")).withColumn("shard", F.explode(F.sequence(F.lit(0), F.col("shards") - 1)))
    searched = trees.join(sizes, "width").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    key = ["width", "shard", "block"]
    found = searched.select(*trees.columns, "block").groupBy(*key).cogroup(given.select(*key, "vec_id", "label", "vector", "places").groupBy(*key)).applyInArrow(
        lambda tree, block: _asking(same, most)(tree.drop(["block"]), block), "anchor_id long, place long, vec_id long, score long")
    order = Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "vec_id")
    return stored(found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most), "best")


def hard_negatives(vectors: DataFrame, anchors: DataFrame) -> DataFrame:
    """Negatives for every anchor and each of its positives.

    ``vectors`` and ``anchors`` hold ``vec_id``, ``label`` and ``embedding``.  A score is the inner
    product of two vectors in whole numbers (``quantised``), so reruns agree and ties are real; they go
    to the smaller id.  An anchor's positives are the ``POSITIVES`` best vectors of its label.  For
    each, the ``NEGATIVES`` best vectors of other labels that score 80 % to 100 % of the positive are
    returned: ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score``, ``negative_score``.
    All vectors are searched, through one tree for each shard of them.

    Vectors that ``quantised`` leaves out take no part.  Only vectors of equal length are compared.
    A repeated row is a further candidate, and of anchors with the same id the first in order counts.
    A positive with a negative score has no negatives.  Empty tables give no rows.
    """
    rows = stored(quantised(vectors), "whole-vectors")
    counted = rows.groupBy("width").agg(F.ceil(F.count("*") / SHARD_ROWS).alias("shards"))
    sharded = rows.join(F.broadcast(counted), "width").withColumn("shard", F.pmod(F.xxhash64("vec_id"), "shards"))
    trees = stored(sharded.select("width", "shard", "vec_id", "label", "vector").groupBy("width", "shard").applyInArrow(_build, _TREE), "cover-trees")
    asked = stored(quantised(anchors).groupBy("vec_id").agg(F.min(F.struct("label", "vector", "width")).alias("row")).select("vec_id", "row.*"), "anchors")
    limits = F.struct(F.lit(0).cast("long").alias("place"), F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high"))
    positives = _best(trees, asked.withColumn("places", F.array(limits)), True, POSITIVES)
    score = F.col("score")
    windows = positives.where("score >= 0").groupBy("anchor_id").agg(F.collect_list(F.struct(
        F.col("rank").cast("long").alias("place"), F.ceil(score * LEAST_PERCENT / 100).cast("double").alias("low"), score.cast("double").alias("high"))).alias("places"))
    negatives = _best(trees, asked.join(windows, asked["vec_id"] == windows["anchor_id"]).drop("anchor_id"), False, NEGATIVES)
    return negatives.select("anchor_id", F.col("place").cast("int").alias("place"), "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score")).join(
        positives.select("anchor_id", F.col("rank").alias("place"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), ["anchor_id", "place"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
