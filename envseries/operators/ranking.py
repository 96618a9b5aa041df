"""Exact 1-based ranks over a total order, computed without a single-task window.

The rows are range-partitioned on the order and sorted inside each
partition; each row then gets its place inside its partition, and each
partition the number of rows before it.  Only the per-partition counts, one
row per partition, are combined in one place, and that table is broadcast
because its size is the partition count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from envseries.session import cut_lineage

_LOCAL_MASK = (1 << 33) - 1


def global_rank(df: DataFrame, order: Sequence[Column], out: str = "rnk") -> DataFrame:
    """Add ``out``: the row's 1-based place in ``order`` (order should be a total order)."""
    order = list(order)
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order)
    tagged = cut_lineage(
        ordered.withColumn("_pid", F.spark_partition_id()).withColumn(
            "_local", F.monotonically_increasing_id().bitwiseAND(F.lit(_LOCAL_MASK)))
    )
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        tagged.groupBy("_pid").agg(F.count("*").alias("_n"))
        .withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
        .select("_pid", "_before")
    )
    return tagged.join(F.broadcast(offsets), "_pid").withColumn(
        out, (F.col("_before") + F.col("_local") + 1).cast("long")
    ).drop("_pid", "_local", "_before")
