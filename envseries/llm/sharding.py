"""Shards of bounded size by extendible hashing.

A document's place is the hash of its id.  The directory lists hash prefixes; a prefix that holds too
many bytes is split on its next bit, and only such a prefix, until all fit.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from envseries.llm.tables import stored
from envseries.operators.ranking import global_rank
from envseries.session import read_table

SHARD_BYTES = 64 << 20
#: Bits of a hash that can tell documents apart.
BITS = 63


def _prefix(bits: int | Column) -> Column:
    """The first ``bits`` of the 63-bit column ``key``."""
    return F.call_function("shiftright", F.col("key"), (F.lit(BITS) - (F.lit(bits) if isinstance(bits, int) else bits)).cast("int"))


def directory(sized: DataFrame, limit: int = SHARD_BYTES) -> DataFrame:
    """The directory of ``sized`` (``key``, ``n_bytes``).

    An entry covers the keys that start with the ``cell_bits`` bits ``cell``, and names their shard:
    its first ``depth`` bits and its bytes.  ``page_rows`` is set where one key alone is over the
    limit: so many of its rows fit a page.
    """
    total = sized.agg(F.sum("n_bytes")).first()[0] or 0
    step = min(20, 4 + max(0, math.ceil(math.log2(max(1, total / limit)))))
    entries, bits, rest = None, 0, sized
    while True:
        level = min(BITS, bits + step)
        cells = stored(rest.groupBy(_prefix(level).alias("cell")).agg(
            F.sum("n_bytes").alias("n_bytes"), F.max("n_bytes").alias("largest"), (F.min("key") == F.max("key")).alias("one_key")), "cells")
        each = cells.withColumn("depth", F.explode(F.sequence(F.lit(bits), F.lit(level)))).withColumn(
            "prefix", F.call_function("shiftright", "cell", F.lit(level) - F.col("depth")))
        fitting = each.groupBy("depth", "prefix").agg(F.sum("n_bytes").alias("shard_bytes")).where(F.col("shard_bytes") <= limit)
        shortest = each.join(fitting, ["depth", "prefix"]).groupBy("cell").agg(F.min(F.struct("depth", "prefix", "shard_bytes")).alias("s"))
        alone = F.col("s").isNull() & (F.col("one_key") | F.lit(level == BITS))
        placed = cells.join(shortest, "cell", "left").select(
            F.lit(level).alias("cell_bits"), "cell",
            F.coalesce("s.depth", F.lit(level)).alias("depth"), F.coalesce("s.prefix", "cell").alias("prefix"),
            F.coalesce("s.shard_bytes", "n_bytes").alias("shard_bytes"),
            F.when(alone, F.greatest(F.lit(1), F.floor(F.lit(limit) / F.col("largest")))).cast("long").alias("page_rows"),
            (F.col("s").isNull() & ~alone).alias("open"))
        placed = stored(placed, "directory")
        done = placed.where("not open").drop("open")
        entries = done if entries is None else entries.union(done)
        unsettled = placed.where("open").select("cell")
        if unsettled.isEmpty():
            return entries
        rest = stored(rest.withColumn("cell", _prefix(level)).join(unsettled, "cell", "left_semi").drop("cell"), "unsettled")
        bits, step = level, 8


def assign_shards(docs: DataFrame, limit: int = SHARD_BYTES) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``shard`` (the bits of its prefix), ``page`` and ``shard_bytes`` for every document.

    Bytes are those of the text in UTF-8; a null text has none.  ``page`` is 0 except where rows of
    one id alone are over the limit: those fill pages of the shard, each within the limit unless a
    single document is not.  An empty table gives an empty result.
    """
    # One bit less than the hash has, so that keys are never negative.
    key = F.shiftrightunsigned(F.xxhash64("doc_id"), 1).alias("key")
    sized = stored(docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), key), "sizes")
    entries = directory(sized, limit)
    levels = [r[0] for r in entries.select("cell_bits").distinct().collect()]
    placed = sized.withColumn("cell_bits", F.explode(F.array(*map(F.lit, levels)).cast("array<int>"))).withColumn("cell", _prefix(F.col("cell_bits")))
    placed = placed.join(entries, ["cell_bits", "cell"])
    shard = F.when(F.col("depth") == 0, "").otherwise(F.lpad(F.bin("prefix"), F.col("depth"), F.lit("0")))
    columns = ["doc_id", "n_bytes", shard.alias("shard")]
    simple = placed.where("page_rows is null").select(*columns, F.lit(0).cast("long").alias("page"), "shard_bytes")
    if entries.where("page_rows is not null").isEmpty():
        return simple
    ranked = global_rank(placed.where("page_rows is not null").withColumn("row", F.monotonically_increasing_id()), [F.col("prefix"), F.col("row")], "rank")
    first = ranked.groupBy("prefix").agg(F.min("rank").alias("first"))
    paged = ranked.join(first, "prefix").withColumn("page", F.floor((F.col("rank") - F.col("first")) / F.col("page_rows")))
    return simple.union(paged.select(*columns, "page", "shard_bytes"))


def write_shards(docs: DataFrame, path: str, limit: int = SHARD_BYTES) -> None:
    """Write ``docs`` to a new folder, a sub-folder for each shard; rows that share an id stay together."""
    shards = assign_shards(docs, limit).groupBy("doc_id").agg(F.min(F.concat_ws("-", F.concat(F.lit("s"), "shard"), "page")).alias("shard"))
    packed = docs.select(F.col("doc_id").alias("own_id"), F.struct("*").alias("row"))
    (packed.join(shards, F.col("own_id").eqNullSafe(F.col("doc_id"))).select("shard", "row")
     .repartition("shard").write.partitionBy("shard").parquet(path))


def shard_documents(spark: SparkSession, base: str) -> DataFrame:
    """Assign the rows of the table ``documents`` to shards."""
    return assign_shards(read_table(spark, base, "documents"))
