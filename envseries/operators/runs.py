"""Gaps and islands over integer-indexed time axes.

Days are indexed by ``unix_date`` and ISO weeks by the number of whole weeks
since the Monday 1969-12-29, so both become runs of consecutive integers.
A run is found with the classic ``index - row_number()`` trick inside one
key, over distinct indexes only: a key's work is bounded by its calendar
span, however many rows the key holds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from envseries.functions.calendar import ColumnOrName, _col, iso_epiweek


def day_index(d: ColumnOrName) -> Column:
    return F.unix_date(_col(d))


def day_of_index(i: ColumnOrName) -> Column:
    return F.date_from_unix_date(_col(i).cast("int"))


def week_index(monday: ColumnOrName) -> Column:
    return F.floor((F.unix_date(_col(monday)) + 3) / 7).cast("long")


def monday_of_index(i: ColumnOrName) -> Column:
    return F.date_from_unix_date((_col(i) * 7 - 3).cast("int"))


def week_of_index(i: ColumnOrName) -> Column:
    return iso_epiweek(monday_of_index(i))


def index_runs(df: DataFrame, keys: Sequence[str], idx: str) -> DataFrame:
    """Maximal runs of consecutive ``idx`` values per key: ``run_lo``, ``run_hi``, ``n``.

    Repeated indexes are removed first, so repeats change nothing.
    """
    keys = list(keys)
    distinct = df.select(*keys, idx).filter(F.col(idx).isNotNull()).distinct()
    w = Window.partitionBy(*keys).orderBy(idx)
    grouped = distinct.withColumn("_grp", F.col(idx) - F.row_number().over(w))
    return grouped.groupBy(*keys, "_grp").agg(
        F.min(idx).alias("run_lo"), F.max(idx).alias("run_hi"), F.count("*").cast("int").alias("n")
    ).drop("_grp")


def interior_gaps(runs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Runs of absent indexes between a key's consecutive present runs: ``gap_lo``, ``gap_hi``."""
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy("run_lo")
    return (
        runs.withColumn("_prev_hi", F.lag("run_hi").over(w))
        .filter(F.col("_prev_hi").isNotNull())
        .select(*keys, (F.col("_prev_hi") + 1).alias("gap_lo"), (F.col("run_lo") - 1).alias("gap_hi"))
    )


def missing_index_runs(keys_df: DataFrame, present: DataFrame, keys: Sequence[str], idx: str,
                       lo: Column, hi: Column) -> DataFrame:
    """Per key of ``keys_df``, the maximal runs of indexes in ``[lo, hi]`` absent from ``present``.

    This is the anti-join of a full key-by-index spine with ``present``,
    computed as the complement of the present runs so that only missing
    stretches are ever materialised.  Each key is left-joined to its present
    runs and one window pass yields the gap before each run and, after the
    last run, the gap up to ``hi``; a key with nothing present misses the
    whole range.
    """
    keys = list(keys)
    runs = index_runs(present.filter(F.col(idx).between(lo, hi)), keys, idx)
    joined = keys_df.select(*keys).distinct().join(runs, keys, "left")
    w = Window.partitionBy(*keys).orderBy("run_lo")
    joined = joined.withColumn("_prev_hi", F.lag("run_hi").over(w)).withColumn(
        "_is_last", F.lead("run_lo").over(w).isNull())
    prev_hi, is_last = F.col("_prev_hi"), F.col("_is_last")
    gap = F.struct
    candidates = F.when(
        F.col("run_lo").isNull(), F.array(gap(lo.alias("gap_lo"), hi.alias("gap_hi")))
    ).otherwise(F.array(
        gap(F.coalesce(prev_hi + 1, lo).alias("gap_lo"), (F.col("run_lo") - 1).alias("gap_hi")),
        gap(F.when(is_last, F.col("run_hi") + 1).alias("gap_lo"), F.when(is_last, hi).alias("gap_hi")),
    ))
    return (
        joined.select(*keys, F.explode(candidates).alias("_g"))
        .select(*keys, "_g.gap_lo", "_g.gap_hi")
        .filter(F.col("gap_lo").isNotNull() & (F.col("gap_lo") <= F.col("gap_hi")))
    )
