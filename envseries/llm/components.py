"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from envseries.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node it reaches) for every node of ``links`` (``a``, ``b``).

    Each pass hangs a node's larger neighbours on its smallest one, then its smaller neighbours and
    itself; the number of links never grows, and the passes end when nothing moves.  Neighbours are
    never gathered: a node's minimum is aggregated and joined back.
    """
    edges = stored(_downward(links.select("a", "b")), "links")
    before = None
    while (now := edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()) != before:
        before = now
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        raised = _hung(both, F.col("b") > F.col("a"))
        edges = stored(_downward(_hung(_downward(raised), F.lit(True), with_self=True)), "links")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def _downward(links: DataFrame) -> DataFrame:
    """Each link once, from its larger to its smaller end."""
    return links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _hung(links: DataFrame, moved, with_self: bool = False) -> DataFrame:
    """Link the chosen neighbours ``b`` of each ``a`` (and ``a``) to the smallest of ``a`` and its neighbours."""
    least = links.groupBy("a").agg(F.min(F.least("a", "b")).alias("least"))
    hung = links.where(moved).join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return hung.union(least.select("a", F.col("least").alias("b"))) if with_self else hung
