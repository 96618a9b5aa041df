"""Coverage of keyed daily and weekly series: stored runs, missing runs, request windows.

Weather is keyed by ``point_id`` and dated by day; flu is keyed by region and
dated by ISO week.  Missing stretches are computed as the complement of the
stored runs inside the requested range, so the work per key is bounded by
its calendar span and only the missing stretches are materialised.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from envseries import settings
from envseries.functions.calendar import align_monday, epiweek_add, epiweek_start, iso_epiweek, lit_date, week_monday_py
from envseries.functions.text import region_code
from envseries.operators import runs as R
from envseries.operators import spines as S

# Daily series.


def stored_days(stored: DataFrame, key: str = "point_id", date_col: str = "date") -> DataFrame:
    """Distinct (key, date) pairs of a stored daily table."""
    return stored.select(key, date_col).filter(F.col(key).isNotNull() & F.col(date_col).isNotNull()).distinct()


def scan_key_range(stored: DataFrame, lo: _dt.date, hi: _dt.date, key: str = "point_id",
                   date_col: str = "date") -> DataFrame:
    """The dates stored for each key within ``[lo, hi]``, one row per (key, date)."""
    d = F.col(date_col)
    return stored.filter(d.between(lit_date(lo), lit_date(hi))).select(key, date_col).distinct()


def day_ranges(stored: DataFrame, key: str = "point_id", date_col: str = "date") -> DataFrame:
    """Maximal runs of consecutive stored days per key: ``run_start``, ``run_end``, ``days``."""
    indexed = stored.select(key, R.day_index(date_col).alias("_i"))
    return R.index_runs(indexed, [key], "_i").select(
        key, R.day_of_index("run_lo").alias("run_start"), R.day_of_index("run_hi").alias("run_end"),
        F.col("n").alias("days"))


def missing_day_runs(keys: DataFrame, stored: DataFrame, lo: _dt.date, hi: _dt.date,
                     key: str = "point_id", date_col: str = "date") -> DataFrame:
    """Per key of ``keys``, maximal runs of days in ``[lo, hi]`` with no stored row."""
    present = stored.select(key, R.day_index(date_col).alias("_i"))
    gaps = R.missing_index_runs(keys, present, [key], "_i", R.day_index(lit_date(lo)), R.day_index(lit_date(hi)))
    return gaps.select(key, R.day_of_index("gap_lo").alias("gap_start"), R.day_of_index("gap_hi").alias("gap_end"))


def missing_days(keys: DataFrame, stored: DataFrame, lo: _dt.date, hi: _dt.date,
                 key: str = "point_id", date_col: str = "date") -> DataFrame:
    """One row per (key, day in ``[lo, hi]``) with no stored row."""
    runs = missing_day_runs(keys, stored, lo, hi, key, date_col)
    return S.day_spine(runs, "gap_start", "gap_end", out=date_col).select(key, date_col)


def gap_windows(keys: DataFrame, stored: DataFrame, lo: _dt.date, hi: _dt.date,
                key: str = "point_id", date_col: str = "date") -> DataFrame:
    """Runs of missing days cut at month ends: the windows to request, ``chunk_start``/``chunk_end``."""
    runs = missing_day_runs(keys, stored, lo, hi, key, date_col)
    return S.month_windows(runs, "gap_start", "gap_end", "chunk_start", "chunk_end").select(
        key, "chunk_start", "chunk_end")


def gaps_left(windows: DataFrame, filled: DataFrame, window: list[str]) -> DataFrame:
    """The runs of days that are still missing in ``windows`` after some days (``date``) of each were ``filled``.

    ``window`` names a window's key, first and last day, in both tables; other columns of ``windows`` are kept.
    """
    key, first, last = window
    present = filled.select(*window, R.day_index("date").alias("_i"))
    left = R.missing_index_runs(windows, present, window, "_i", R.day_index(first), R.day_index(last))
    return left.join(windows, window).withColumns({first: R.day_of_index("gap_lo"), last: R.day_of_index("gap_hi")}).drop("gap_lo", "gap_hi")


def month_windows(keys: DataFrame, lo: _dt.date, hi: _dt.date, key: str = "point_id") -> DataFrame:
    """Each key's range ``[lo, hi]`` cut at month boundaries: ``window_start``, ``window_end``."""
    ranged = keys.select(key).distinct().select(key, lit_date(lo).alias("_lo"), lit_date(hi).alias("_hi"))
    return S.month_windows(ranged, "_lo", "_hi").select(key, "window_start", "window_end")


def day_spine(stored: DataFrame, key: str = "point_id", date_col: str = "date") -> DataFrame:
    """Every day between each key's first and last stored day."""
    span = stored.groupBy(key).agg(F.min(date_col).alias("_first"), F.max(date_col).alias("_last"))
    return S.day_spine(span, "_first", "_last", out=date_col).select(key, date_col)


def interior_day_gaps(stored: DataFrame, key: str, date_col: str) -> DataFrame:
    """Runs of days with no row between each key's first and last day: ``gap_start``, ``gap_end``, ``days``."""
    indexed = stored.select(key, R.day_index(date_col).alias("_i"))
    gaps = R.interior_gaps(R.index_runs(indexed, [key], "_i"), [key])
    return gaps.select(
        key, R.day_of_index("gap_lo").alias("gap_start"), R.day_of_index("gap_hi").alias("gap_end"),
        (F.col("gap_hi") - F.col("gap_lo") + 1).cast("int").alias("days"))


def distinct_dates(stored: DataFrame, date_col: str = "date") -> DataFrame:
    return stored.select(date_col).filter(F.col(date_col).isNotNull()).distinct()


def iso_epiweek_of_dates(stored: DataFrame) -> DataFrame:
    """Each distinct stored date with its ISO week number."""
    return distinct_dates(stored).select("date", iso_epiweek("date").alias("epiweek"))


def align_monday_of_dates(stored: DataFrame) -> DataFrame:
    """Each distinct stored date with the Monday of its week."""
    return distinct_dates(stored).select("date", align_monday("date").alias("monday"))


# Weekly series.


def flu_regions(*tables: DataFrame, col: str = "region") -> DataFrame:
    """Distinct trimmed, lower-cased regions found in any of ``tables``."""
    parts = [t.select(region_code(col).alias("region")) for t in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.filter(F.col("region").isNotNull()).distinct()


def _week_idx(week_col: str):
    return R.week_index(epiweek_start(week_col))


def week_ranges(stored: DataFrame, key: str = "region", week_col: str = "epiweek") -> DataFrame:
    """Maximal runs of calendar-consecutive stored ISO weeks per key."""
    indexed = stored.select(key, _week_idx(week_col).alias("_i"))
    return R.index_runs(indexed, [key], "_i").select(
        key, R.week_of_index("run_lo").alias("run_start"), R.week_of_index("run_hi").alias("run_end"),
        F.col("n").alias("weeks"))


def missing_week_runs(keys: DataFrame, stored: DataFrame, lo_week: int, hi_week: int,
                      normalise_key: bool = True) -> DataFrame:
    """Per region of ``keys``, maximal runs of ISO weeks in range with no stored row.

    Stored regions are compared trimmed and lower-cased when ``normalise_key``.
    """
    reg = region_code("region") if normalise_key else F.col("region")
    present = stored.select(reg.alias("region"), _week_idx("epiweek").alias("_i"))
    lo = R.week_index(lit_date(week_monday_py(lo_week)))
    hi = R.week_index(lit_date(week_monday_py(hi_week)))
    return R.missing_index_runs(keys, present, ["region"], "_i", lo, hi)


def missing_weeks(keys: DataFrame, stored: DataFrame, lo_week: int, hi_week: int) -> DataFrame:
    """One row per (region, ISO week in range) with no stored row."""
    runs = missing_week_runs(keys, stored, lo_week, hi_week)
    return runs.select("region", F.explode(F.sequence("gap_lo", "gap_hi")).alias("_i")).select(
        "region", R.week_of_index("_i").alias("epiweek"))


def flu_gap_chunks(keys: DataFrame, stored: DataFrame, lo_week: int, hi_week: int,
                   size: int = settings.WEEKS_PER_CHUNK) -> DataFrame:
    """Runs of missing weeks, each cut into chunks of at most ``size`` weeks from the run start."""
    S._check_size(size)
    runs = missing_week_runs(keys, stored, lo_week, hi_week)
    starts = runs.select("region", "gap_hi", F.explode(F.sequence("gap_lo", "gap_hi", F.lit(size).cast("long"))).alias("_c"))
    return starts.select(
        "region", R.week_of_index("_c").alias("chunk_start"),
        R.week_of_index(F.least(F.col("_c") + (size - 1), F.col("gap_hi"))).alias("chunk_end"))


def week_chunks(stored: DataFrame, size: int = settings.WEEKS_PER_CHUNK, key: str = "region",
                week_col: str = "epiweek") -> DataFrame:
    """Each key's span from least to greatest week cut into chunks of at most ``size`` weeks."""
    span = stored.groupBy(key).agg(F.min(week_col).alias("_lo"), F.max(week_col).alias("_hi"))
    return S.week_chunks(span, "_lo", "_hi", size).select(key, "chunk_start", "chunk_end")


def week_spine(stored: DataFrame, key: str = "region", week_col: str = "epiweek") -> DataFrame:
    """Every ISO week between each key's least and greatest stored week."""
    span = stored.groupBy(key).agg(F.min(week_col).alias("_lo"), F.max(week_col).alias("_hi"))
    return S.week_spine(span, "_lo", "_hi", out=week_col).select(key, week_col)


def existing_weeks(stored: DataFrame, lo_week: int, hi_week: int) -> DataFrame:
    """Distinct (region, epiweek) stored with the week in ``[lo_week, hi_week]``; region as stored."""
    return stored.filter(F.col("epiweek").between(lo_week, hi_week)).select("region", "epiweek").distinct()


def epiweek_moves(stored: DataFrame) -> DataFrame:
    """Each distinct stored week with the weeks 1, -1 and 26 calendar weeks away."""
    w = stored.select("epiweek").filter(F.col("epiweek").isNotNull()).distinct()
    return w.select("epiweek", epiweek_add("epiweek", 1).alias("plus_1"), epiweek_add("epiweek", -1).alias("minus_1"),
                    epiweek_add("epiweek", 26).alias("plus_26"))


# Reference SQL (DuckDB) over views named after the stored tables.
DAY_RANGES_SQL = """
WITH d AS (SELECT DISTINCT point_id, date FROM weather_stored),
g AS (SELECT point_id, date, date - CAST(row_number() OVER (PARTITION BY point_id ORDER BY date) AS INTEGER) AS grp FROM d)
SELECT point_id, min(date) AS run_start, max(date) AS run_end, CAST(count(*) AS INTEGER) AS days
FROM g GROUP BY point_id, grp
"""

MISSING_DAYS_SQL = """
WITH spine AS (
  SELECT p.point_id, CAST(s.d AS DATE) AS date
  FROM weather_points p, generate_series(TIMESTAMP '2020-12-01', TIMESTAMP '2024-12-31', INTERVAL 1 DAY) s(d))
SELECT point_id, date FROM spine
WHERE NOT EXISTS (SELECT 1 FROM weather_stored w WHERE w.point_id = spine.point_id AND w.date = spine.date)
"""

WEATHER_GAP_RANGES_SQL = f"""
WITH m AS ({MISSING_DAYS_SQL}),
g AS (SELECT point_id, date, date_trunc('month', date) AS mon,
             date - CAST(row_number() OVER (PARTITION BY point_id, date_trunc('month', date) ORDER BY date) AS INTEGER) AS grp FROM m)
SELECT point_id, min(date) AS chunk_start, max(date) AS chunk_end FROM g GROUP BY point_id, mon, grp
"""

MONTH_WINDOWS_SQL = """
SELECT p.point_id, greatest(CAST(s.m AS DATE), DATE '2020-12-03') AS window_start,
       least(CAST(last_day(s.m) AS DATE), DATE '2024-12-30') AS window_end
FROM weather_points p, generate_series(TIMESTAMP '2020-12-01', TIMESTAMP '2024-12-30', INTERVAL 1 MONTH) s(m)
"""

SCAN_KEY_RANGE_SQL = """
SELECT DISTINCT point_id, date FROM weather_stored WHERE date BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'
"""

DAY_SPINE_SQL = """
SELECT point_id, CAST(s.d AS DATE) AS date
FROM (SELECT point_id, min(date) AS a, max(date) AS b FROM weather_stored GROUP BY point_id) r,
     generate_series(CAST(r.a AS TIMESTAMP), CAST(r.b AS TIMESTAMP), INTERVAL 1 DAY) s(d)
"""

ISO_EPIWEEK_SQL = """
SELECT DISTINCT date, CAST(yearweek(date) AS BIGINT) AS epiweek FROM weather_stored
"""

ALIGN_MONDAY_SQL = """
SELECT DISTINCT date, CAST(date_trunc('week', date) AS DATE) AS monday FROM weather_stored
"""

EXISTING_WEEKS_SQL = """
SELECT DISTINCT region, epiweek FROM flu_stored WHERE epiweek BETWEEN 202049 AND 202452
"""

_FLU_MONDAY = "(date_trunc('week', make_date(CAST(epiweek // 100 AS INTEGER), 1, 4)) + to_days(CAST(7 * (epiweek % 100 - 1) AS INTEGER)))"

WEEK_SPINE_SQL = f"""
WITH r AS (SELECT region, min(epiweek) AS a, max(epiweek) AS b FROM flu_stored GROUP BY region),
m AS (SELECT region, CAST({_FLU_MONDAY.replace('epiweek', 'a')} AS TIMESTAMP) AS ma,
             CAST({_FLU_MONDAY.replace('epiweek', 'b')} AS TIMESTAMP) AS mb FROM r)
SELECT region, CAST(yearweek(CAST(s.d AS DATE)) AS BIGINT) AS epiweek
FROM m, generate_series(m.ma, m.mb, INTERVAL 7 DAY) s(d)
"""

MISSING_WEEKS_SQL = """
WITH regions AS (
  SELECT DISTINCT lower(trim(region)) AS region FROM flu_stored
  UNION SELECT DISTINCT lower(trim(region)) FROM flu_landed),
weeks AS (SELECT CAST(yearweek(CAST(s.d AS DATE)) AS BIGINT) AS epiweek
          FROM generate_series(TIMESTAMP '2020-11-30', TIMESTAMP '2024-12-23', INTERVAL 7 DAY) s(d))
SELECT r.region, w.epiweek FROM regions r, weeks w
WHERE NOT EXISTS (SELECT 1 FROM flu_stored f WHERE lower(trim(f.region)) = r.region AND f.epiweek = w.epiweek)
"""

WEEK_RANGES_SQL = f"""
WITH d AS (SELECT DISTINCT region, epiweek, {_FLU_MONDAY} AS monday FROM flu_stored),
g AS (SELECT region, epiweek, monday,
             (epoch(monday) // 604800) - row_number() OVER (PARTITION BY region ORDER BY monday) AS grp FROM d)
SELECT region, arg_min(epiweek, monday) AS run_start, arg_max(epiweek, monday) AS run_end,
       CAST(count(*) AS INTEGER) AS weeks
FROM g GROUP BY region, grp
"""

EPIWEEK_ADD_SQL = f"""
WITH d AS (SELECT DISTINCT epiweek, {_FLU_MONDAY} AS monday FROM flu_stored)
SELECT epiweek,
       CAST(yearweek(CAST(monday + INTERVAL 7 DAY AS DATE)) AS BIGINT) AS plus_1,
       CAST(yearweek(CAST(monday - INTERVAL 7 DAY AS DATE)) AS BIGINT) AS minus_1,
       CAST(yearweek(CAST(monday + INTERVAL 182 DAY AS DATE)) AS BIGINT) AS plus_26
FROM d
"""

WEEK_CHUNKS_SQL = f"""
WITH r AS (SELECT region, min(epiweek) AS a, max(epiweek) AS b FROM flu_stored GROUP BY region),
m AS (SELECT region, CAST({_FLU_MONDAY.replace('epiweek', 'a')} AS TIMESTAMP) AS ma,
             CAST({_FLU_MONDAY.replace('epiweek', 'b')} AS TIMESTAMP) AS mb FROM r)
SELECT region, CAST(yearweek(CAST(s.c AS DATE)) AS BIGINT) AS chunk_start,
       CAST(yearweek(CAST(least(s.c + INTERVAL 175 DAY, m.mb) AS DATE)) AS BIGINT) AS chunk_end
FROM m, generate_series(m.ma, m.mb, INTERVAL 182 DAY) s(c)
"""

FLU_GAP_CHUNKS_SQL = f"""
WITH mw AS ({MISSING_WEEKS_SQL}),
x AS (SELECT region, epiweek, {_FLU_MONDAY} AS monday FROM mw),
g AS (SELECT region, monday, (epoch(monday) // 604800) - row_number() OVER (PARTITION BY region ORDER BY monday) AS grp FROM x),
runs AS (SELECT region, CAST(min(monday) AS TIMESTAMP) AS a, CAST(max(monday) AS TIMESTAMP) AS b FROM g GROUP BY region, grp)
SELECT region, CAST(yearweek(CAST(s.c AS DATE)) AS BIGINT) AS chunk_start,
       CAST(yearweek(CAST(least(s.c + INTERVAL 175 DAY, runs.b) AS DATE)) AS BIGINT) AS chunk_end
FROM runs, generate_series(runs.a, runs.b, INTERVAL 182 DAY) s(c)
"""
