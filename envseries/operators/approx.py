"""Approximate aggregates: mergeable sketches computed map-side, so no group is gathered whole."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUANTILE_ACCURACY = 10_000


def approx_quantiles(df: DataFrame, keys: Sequence[str], column: str, qs: Sequence[float],
                     names: Sequence[str], accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per key: ``n`` non-NULL values and approximate quantiles that are values of the group.

    The rank error is at most ``n / accuracy``.
    """
    data = df.filter(F.col(column).isNotNull())
    agg = data.groupBy(*keys).agg(
        F.count("*").alias("n"), F.percentile_approx(column, list(qs), accuracy).alias("_q"))
    return agg.select(*keys, "n", *[F.col("_q")[i].alias(nm) for i, nm in enumerate(names)])


def approx_distinct(df: DataFrame, keys: Sequence[str], column: str, out: str, rsd: float = 0.01) -> DataFrame:
    """Per key: approximate number of distinct ``column`` values (HyperLogLog++) and exact ``readings``."""
    return df.groupBy(*keys).agg(
        F.approx_count_distinct(column, rsd).alias(out), F.count("*").alias("readings"))
