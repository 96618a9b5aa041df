"""Mix sources to target weights by repeating and thinning documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from envseries.llm.tables import stored
from envseries.operators.ranking import global_rank
from envseries.session import read_table

#: Sources in code-point order weigh 5, 2, 1, 5, 2, 1, ...; a null source comes last.
WEIGHTS = (5, 2, 1)
#: The mix holds so many times the words of all documents.
GROWTH = 1.5
#: No source is taken more often than this.
MOST_REPEATS = 2.0


def source_targets(sizes: DataFrame, weights: tuple = WEIGHTS, growth: float = GROWTH, most: float = MOST_REPEATS) -> DataFrame:
    """``source``, ``source_size`` and ``target``: its share of the mix by weight.

    A target stops at ``most`` times the source's size; what is left over goes to the other sources
    by weight, until none is above.  Each pass aggregates one row per source and finds further
    sources at their cap.
    """
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = [F.col("source").isNull().cast("int"), F.col("source")]
    place = ((F.col("place") - 1) % len(weights) + 1).cast("int")
    ranked = stored(global_rank(by_source, order, "place").withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), place)), "sources")
    budget = growth * (ranked.agg(F.sum("source_size")).first()[0] or 0)
    level, capped = 0.0, -1
    while True:
        full = F.col("weight") * level > most * F.col("source_size")
        n, used, open_weight = ranked.agg(
            F.count_if(full), F.sum(F.when(full, most * F.col("source_size")).otherwise(0.0)), F.sum(F.when(full, 0).otherwise(F.col("weight")))).first()
        if n == capped or not open_weight:
            break
        level, capped = (budget - used) / open_weight, n
    target = F.least(F.col("weight") * F.lit(float(level)), F.lit(float(most)) * F.col("source_size"))
    return ranked.select("source", "source_size", target.alias("target"))


def _with_copies(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """Add ``copies``: the source's rate rounded down, plus one with the chance of the fraction.

    The draw is a hash of ``seed``, so a rerun takes the same documents.
    """
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    draw = F.shiftrightunsigned(F.xxhash64("seed", F.lit("copy")), 11) / F.lit(float(2**53))
    own = sources.withColumnRenamed("source", "of_source")
    return (rows.join(own, rows["source"].eqNullSafe(own["of_source"]), "left")
            .withColumn("copies", (F.floor(rate) + (draw < rate - F.floor(rate)).cast("int")).cast("int")).drop("of_source"))


def _size() -> Column:
    """Words of the text: runs of characters other than the ASCII white space 0x09-0x0D and 0x20."""
    return F.coalesce(F.regexp_count("text", F.lit("[^\\x20\\x09-\\x0D]+")), F.lit(0)).cast("long")


def _seed() -> Column:
    return F.xxhash64("doc_id", "source", "text")


def plan_mix(docs: DataFrame) -> DataFrame:
    """How often the mix takes each document: ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``copies``, ``taken``.

    A null text has size 0.  Repeated rows share one draw.
    """
    sized = stored(docs.select("doc_id", "source", _size().alias("size"), _seed().alias("seed")), "sizes")
    return _with_copies(sized, source_targets(sized)).select(
        "doc_id", "source", "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken"))


def mix(docs: DataFrame) -> DataFrame:
    """The mixed documents themselves, with their columns; a document taken twice appears twice."""
    packed = docs.select("source", _seed().alias("seed"), F.struct("*").alias("row"))
    chosen = _with_copies(packed, source_targets(docs.select("source", _size().alias("size"))))
    return chosen.select(F.explode(F.array_repeat("row", F.col("copies"))).alias("row")).select("row.*")


def mix_documents(spark: SparkSession, base: str) -> DataFrame:
    """Plan the mix of the table ``documents``."""
    return plan_mix(read_table(spark, base, "documents")).drop("source")
