"""Calendar generators: days, ISO weeks, month windows and week chunks.

Each generator expands one input row into many with ``sequence`` and
``explode``, so the expansion runs in parallel across the input rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from envseries.functions.calendar import ColumnOrName, _col, epiweek_start, iso_epiweek


def _guarded_sequence(a: Column, b: Column, step: Column | None = None) -> Column:
    seq = F.sequence(a, b) if step is None else F.sequence(a, b, step)
    return F.when(a.isNotNull() & b.isNotNull() & (a <= b), seq)


def day_spine(df: DataFrame, start: ColumnOrName, end: ColumnOrName, out: str = "date") -> DataFrame:
    """Every day from ``start`` to ``end`` inclusive per input row; a reversed range gives none."""
    keep = [c for c in df.columns]
    return df.select(*keep, F.explode(_guarded_sequence(_col(start), _col(end))).alias(out))


def week_spine(df: DataFrame, start_week: ColumnOrName, end_week: ColumnOrName, out: str = "epiweek") -> DataFrame:
    """Every ISO week from ``start_week`` to ``end_week`` inclusive, stepping by calendar weeks."""
    a, b = epiweek_start(start_week), epiweek_start(end_week)
    mondays = _guarded_sequence(a, b, F.expr("INTERVAL 7 DAYS"))
    return df.select(*df.columns, F.explode(mondays).alias("_monday")).withColumn(
        out, iso_epiweek("_monday")).drop("_monday")


def month_windows(df: DataFrame, start: ColumnOrName, end: ColumnOrName,
                  out_start: str = "window_start", out_end: str = "window_end") -> DataFrame:
    """Cut each row's day range at month boundaries, clipping the two ends."""
    a, b = _col(start), _col(end)
    months = F.when(a <= b, F.sequence(F.trunc(a, "month"), b, F.expr("INTERVAL 1 MONTH")))
    return (
        df.select(*df.columns, a.alias("_a"), b.alias("_b"), F.explode(months).alias("_m"))
        .withColumn(out_start, F.greatest("_m", "_a"))
        .withColumn(out_end, F.least(F.last_day("_m"), F.col("_b")))
        .drop("_a", "_b", "_m")
    )


def _check_size(size: int) -> None:
    if size < 1:
        raise ValueError(f"chunk size must be at least 1, got {size}")


def week_chunks(df: DataFrame, start_week: ColumnOrName, end_week: ColumnOrName, size: int,
                out_start: str = "chunk_start", out_end: str = "chunk_end") -> DataFrame:
    """Cut each row's week range into chunks of at most ``size`` weeks from its own start."""
    _check_size(size)
    a, b = epiweek_start(start_week), epiweek_start(end_week)
    starts = _guarded_sequence(a, b, F.expr(f"INTERVAL {7 * size} DAYS"))
    return (
        df.select(*df.columns, b.alias("_b"), F.explode(starts).alias("_c"))
        .withColumn(out_start, iso_epiweek("_c"))
        .withColumn(out_end, iso_epiweek(F.least(F.date_add("_c", 7 * size - 7), F.col("_b"))))
        .drop("_b", "_c")
    )
