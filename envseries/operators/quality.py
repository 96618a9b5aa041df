"""Data-quality checks: each returns the offending rows and passes when there are none."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from envseries.session import shares


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL."""
    return df.filter(F.col(column).isNull())


def check_non_negative(df: DataFrame, column: str) -> DataFrame:
    """Values below zero, returned as ``value``; NULL and zero pass."""
    return df.filter(F.col(column) < 0).select(F.col(column).alias("value"))


def check_accepted_values(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Each non-NULL value outside ``values`` with ``n``, its number of rows."""
    c = F.col(column)
    return df.filter(c.isNotNull() & ~c.isin(*values)).groupBy(column).agg(F.count("*").alias("n"))


def check_unique_combination(df: DataFrame, columns: str | Sequence[str]) -> DataFrame:
    """Key tuples occurring in more than one row, with ``n``; NULLs group together."""
    cols = [c.strip() for c in columns.split(",")] if isinstance(columns, str) else list(columns)
    # Most tuples occur once, so they are shared out before they are counted, in tables of a bounded size.
    return df.select(*cols).repartition(shares(df), *cols).groupBy(*cols).agg(F.count("*").alias("n")).filter("n > 1")


def failure_counts(model_name: str, df: DataFrame, checks: Sequence[tuple]) -> DataFrame:
    """Failure counts of several row-level checks on one model, in one pass over it.

    ``checks`` holds ``(check_name, column, arg)`` with check names
    ``not_null``, ``non_negative`` and ``accepted_values`` (``arg`` the list).
    """
    aggs = []
    for i, (name, column, arg) in enumerate(checks):
        c = F.col(column)
        if name == "not_null":
            bad = c.isNull()
        elif name == "non_negative":
            bad = c < 0
        elif name == "accepted_values":
            bad = c.isNotNull() & ~c.isin(*arg)
        else:
            raise ValueError(f"unknown check {name}")
        aggs.append(F.count_if(F.coalesce(bad, F.lit(False))).alias(f"c{i}"))
    wide = df.agg(*aggs)
    rows = [
        F.struct(F.lit(name).alias("check_name"), F.lit(column).alias("column_name"), F.col(f"c{i}").alias("failures"))
        for i, (name, column, _arg) in enumerate(checks)
    ]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select(
        F.lit(model_name).alias("model"), "r.check_name", "r.column_name", F.col("r.failures").cast("long").alias("failures"))


def unique_failures(model_name: str, df: DataFrame, columns: str) -> DataFrame:
    """Number of key tuples of ``columns`` that occur more than once."""
    return check_unique_combination(df, columns).agg(F.count("*").alias("failures")).select(
        F.lit(model_name).alias("model"), F.lit("unique_combination").alias("check_name"),
        F.lit(columns).alias("column_name"), F.col("failures").cast("long"))
