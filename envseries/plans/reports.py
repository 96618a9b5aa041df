"""Reports over the stored tables and landed replies."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from envseries import settings
from envseries.functions.calendar import epiweek_start, iso_epiweek, utc_date
from envseries.functions.text import label_code, region_code, title_case
from envseries.operators.approx import approx_distinct, approx_quantiles
from envseries.operators.latest import top_per_key
from envseries.plans import coverage as cov
from envseries.plans import ingest as ing
from envseries.plans import models as m
from envseries.session import cut_lineage
from envseries.sources import replies as rp
from envseries.sources.schemas import WEATHER_COLUMNS


def normalize_text(sites: DataFrame, flu_landed: DataFrame, points: DataFrame) -> DataFrame:
    """Distinct raw names, regions and labels with their normalised forms."""
    names = sites.filter(F.col("name") != "").select(
        F.lit("site_name").alias("kind"), F.col("name").alias("raw"), title_case("name").alias("normalized"))
    regions = flu_landed.select(F.lit("region").alias("kind"), F.col("region").alias("raw"),
                                region_code("region").alias("normalized"))
    labels = points.select(F.lit("label").alias("kind"), F.col("region_label").alias("raw"),
                           label_code("region_label").alias("normalized"))
    return names.unionByName(regions).unionByName(labels).filter(F.col("raw").isNotNull()).distinct()


def pm25_missing_day_ranges(pm25_stored: DataFrame) -> DataFrame:
    """Per sensor, runs of UTC days with no reading between its first and last reading day."""
    return cov.interior_day_gaps(_reading_days(pm25_stored), "sensor_id", "day")


def _reading_days(pm25_stored: DataFrame) -> DataFrame:
    return pm25_stored.filter(F.col("sensor_id").isNotNull() & F.col("datetime_utc").isNotNull()).select(
        "sensor_id", utc_date("datetime_utc").alias("day"))


def pm25_sensor_coverage(pm25_stored: DataFrame) -> DataFrame:
    """Per sensor and month of its reporting span: days with readings, missing days and their runs.

    Runs are cut at month ends, so each row says what to fetch again for that month.  The lists are
    bounded by the days of a month.
    """
    def months(first: str, last: str):
        return F.explode(F.sequence(F.trunc(first, "month"), F.trunc(last, "month"), F.expr("interval 1 month"))).alias("month")

    def inside(first: str, last: str):
        return F.greatest(F.col(first), F.col("month")), F.least(F.col(last), F.last_day("month"))

    days = _reading_days(pm25_stored).distinct()
    spans = days.groupBy("sensor_id").agg(F.min("day").alias("first"), F.max("day").alias("last")).select(
        "*", months("first", "last"))
    covered = days.groupBy("sensor_id", F.trunc("day", "month").alias("month")).agg(F.count("*").cast("int").alias("covered_days"))
    start, end = inside("gap_start", "gap_end")
    runs = pm25_missing_day_ranges(pm25_stored).select("sensor_id", "gap_start", "gap_end", months("gap_start", "gap_end")).select(
        "sensor_id", "month", F.struct(start.alias("gap_start"), end.alias("gap_end"), (F.datediff(end, start) + 1).alias("days")).alias("gap"))
    gaps = runs.groupBy("sensor_id", "month").agg(F.max("gap.days").alias("longest_gap"), F.sort_array(F.collect_list("gap")).alias("gaps"))
    start, end = inside("first", "last")
    n, have = F.datediff(end, start) + 1, F.coalesce("covered_days", F.lit(0))
    return spans.join(covered, ["sensor_id", "month"], "left").join(gaps, ["sensor_id", "month"], "left").select(
        "sensor_id", "month", n.alias("days"), have.alias("covered_days"), (n - have).alias("missing_days"),
        F.coalesce("longest_gap", F.lit(0)).alias("longest_gap"),
        F.coalesce("gaps", F.array().cast(gaps.schema["gaps"].dataType)).alias("gaps"))


def flu_release_lag(stored: DataFrame, clipped: DataFrame) -> DataFrame:
    """Per region and week: days from the week's Sunday to its first and to its last release.

    Stored rows and landed records count alike; undated ones add no release.
    """
    records = stored.select("region", "epiweek", "release_date").unionByName(clipped.select("region", "epiweek", "release_date"))
    end = F.date_add(epiweek_start("epiweek"), 6)
    return (records.groupBy(region_code("region").alias("region"), "epiweek")
            .agg(F.min("release_date").alias("first"), F.max("release_date").alias("last"))
            .select("region", "epiweek", end.alias("week_end"), F.datediff(utc_date("first"), end).alias("first_lag_days"),
                    F.datediff(utc_date("last"), end).alias("last_lag_days"))
            .where("week_end is not null"))


def pm25_daily_approx_quantiles(measurements: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile of PM2.5 per site and UTC day."""
    return approx_quantiles(measurements, ["measurement_date", "location_id"], "pm25_value", [0.5, 0.9],
                            ["p50", "p90"])


def sensors_per_day_approx_distinct(pm25_stored: DataFrame) -> DataFrame:
    """Approximate distinct sensors reporting each UTC day, with the exact row count."""
    rows = pm25_stored.filter(F.col("sensor_id").isNotNull() & F.col("datetime_utc").isNotNull()).withColumn(
        "day", utc_date("datetime_utc"))
    return approx_distinct(rows, ["day"], "sensor_id", "sensors")


def weather_revision_drift(stored: DataFrame, landed: DataFrame) -> DataFrame:
    """Stored days compared with the newest landed reply for the same day."""
    landed_rows = ing.latest_day_rows(rp.weather_payload_rows(landed)).select(
        "point_id", "date", *[F.col(c).alias(f"l_{c}") for c in ("temp_mean", "temp_max", "temp_min")])
    latest_stored = top_per_key(stored, ["point_id", "date"], [F.col("inserted_at"), F.col("temp_mean")],
                                columns=["temp_mean", "temp_max", "temp_min"]).select(
        "point_id", "date", *[F.col(c).alias(f"s_{c}") for c in ("temp_mean", "temp_max", "temp_min")])
    j = latest_stored.join(landed_rows, ["point_id", "date"])
    changed = ~(F.col("s_temp_mean").eqNullSafe(F.col("l_temp_mean"))
                & F.col("s_temp_max").eqNullSafe(F.col("l_temp_max"))
                & F.col("s_temp_min").eqNullSafe(F.col("l_temp_min")))
    return j.select("point_id", "date", F.col("s_temp_mean").alias("stored_mean"),
                    F.col("l_temp_mean").alias("landed_mean"),
                    (F.col("l_temp_mean") - F.col("s_temp_mean")).alias("diff_mean"), changed.alias("changed"))


def weekly_env_health_panel(models: dict[str, DataFrame], regions=settings.FLU_REGIONS) -> DataFrame:
    """Weekly flu rows with that week's temperatures and all-site PM2.5 average.

    PM2.5 is rolled up to one row per ISO week before the join, so the week
    table is bounded by the calendar and broadcast.
    """
    flu_rows = models["flu_weekly"].filter(F.col("region").isin(*regions)).select(
        "region", "epiweek", "week_start", "wili", "ili")
    temps = models["weather_epiweek"].select("region", "epiweek", "temp_mean_epiwk")
    pm = models["pm25_measurements"].groupBy(iso_epiweek("measurement_date").alias("epiweek")).agg(
        F.avg("pm25_value").alias("pm25_week_avg"), F.count("pm25_value").alias("pm25_readings"))
    return (
        flu_rows.join(F.broadcast(temps), ["region", "epiweek"], "left")
        .join(F.broadcast(pm), "epiweek", "left")
        .select("region", "epiweek", "week_start", "wili", "ili", "temp_mean_epiwk", "pm25_week_avg",
                F.coalesce("pm25_readings", F.lit(0)).cast("long").alias("pm25_readings"))
    )


def backfill_coverage_report(points: DataFrame, stored: DataFrame, landed: DataFrame,
                             lo: _dt.date = settings.DAY_RANGE[0], hi: _dt.date = settings.DAY_RANGE[1]) -> DataFrame:
    """Per point and month: days, stored, missing, fillable from replies, and failed windows."""
    months = cov.month_windows(points, lo, hi).select(
        "point_id", F.trunc("window_start", "month").alias("month"),
        (F.datediff("window_end", "window_start") + 1).cast("int").alias("days"))
    inside = cov.stored_days(stored).filter(F.col("date").between(F.lit(lo), F.lit(hi)))
    stored_n = inside.groupBy("point_id", F.trunc("date", "month").alias("month")).agg(
        F.count("*").cast("int").alias("stored_days"))
    fill = ing.weather_fill(points, stored, landed, lo, hi)
    fillable = fill.batch.groupBy("point_id", F.trunc("date", "month").alias("month")).agg(
        F.count("*").cast("int").alias("fillable_days"))
    failed = ing.weather_failed_windows(fill).groupBy("point_id", F.trunc("chunk_start", "month").alias("month")).agg(
        F.count("*").cast("int").alias("failed_windows"))
    out = months.join(stored_n, ["point_id", "month"], "left").join(fillable, ["point_id", "month"], "left").join(
        failed, ["point_id", "month"], "left")
    stored_days = F.coalesce("stored_days", F.lit(0))
    return out.select(
        "point_id", "month", "days", stored_days.alias("stored_days"),
        (F.col("days") - stored_days).cast("int").alias("missing_days"),
        F.coalesce("fillable_days", F.lit(0)).alias("fillable_days"),
        F.coalesce("failed_windows", F.lit(0)).alias("failed_windows"))


def weather_backfill_rounds(spark: SparkSession, points: DataFrame, stored: DataFrame, landed: DataFrame,
                            lo: _dt.date = settings.DAY_RANGE[0], hi: _dt.date = settings.DAY_RANGE[1],
                            run_ts: _dt.datetime = settings.RUN_TS, block: int = 1000,
                            max_rounds: int | None = None) -> DataFrame:
    """Repeat the weather fill, offering replies a thousand arrivals at a time.

    Round ``k`` offers the replies among the ``k``-th block of the smallest
    arrivals together with all earlier blocks, and fills the gaps that are open
    then; the rows it adds have ``rounds_used = k``.  The rounds end once every
    reply has been offered and one adds nothing.

    A gap window fills in the first round that offers a day of it, whatever
    happens to other windows, so all windows are filled together, each as in its
    own round.  What they leave open is filled by the next pass.  There are as many passes
    as the longest chain of windows inside windows, not as many as rounds.
    """
    from envseries.operators.ranking import global_rank

    ranked = global_rank(landed.select("arrival").distinct(), [F.col("arrival").asc()])
    offer = ranked.select("arrival", (F.floor((F.col("rnk") - 1) / block) + 1).cast("int").alias("offer_round"))
    parsed = ing.good_weather_replies(landed)
    holding = rp.weather_days(parsed).filter(F.col("date").between(F.col("chunk_start"), F.col("chunk_end"))).select("arrival").distinct()
    replies = cut_lineage(parsed.join(holding, "arrival", "left_semi").join(offer, "arrival"))
    window = ing.WEATHER_WINDOW
    gaps = cut_lineage(cov.gap_windows(points, stored, lo, hi).withColumn("since", F.lit(0)))
    table = stored.select(*WEATHER_COLUMNS).withColumn("rounds_used", F.lit(0))
    while True:
        due = replies.join(gaps, window).groupBy(*window).agg(
            F.min(F.greatest("offer_round", F.col("since") + 1)).alias("rounds_used"))
        due = cut_lineage(due if max_rounds is None else due.filter(F.col("rounds_used") <= max_rounds))
        if due.isEmpty():
            return table
        offered = replies.join(due, window).filter("offer_round <= rounds_used").drop("offer_round", "rounds_used")
        fill = ing.weather_fill(points, stored, None, lo, hi, run_ts, parsed=offered, gaps=gaps.select(*window))
        added = cut_lineage(fill.batch.join(due, window).select(*WEATHER_COLUMNS, "rounds_used"))
        table = table.unionByName(added)
        gaps = cut_lineage(cov.gaps_left(due, added, window).withColumnRenamed("rounds_used", "since"))


# Reference SQL (DuckDB) over views named after the stored tables.
PM25_MISSING_DAY_RANGES_SQL = """
WITH d AS (SELECT DISTINCT sensor_id, CAST(timezone('UTC', datetime_utc) AS DATE) AS day FROM pm25_stored
           WHERE sensor_id IS NOT NULL AND datetime_utc IS NOT NULL),
n AS (SELECT sensor_id, day, lead(day) OVER (PARTITION BY sensor_id ORDER BY day) AS nxt FROM d)
SELECT sensor_id, CAST(day + INTERVAL 1 DAY AS DATE) AS gap_start, CAST(nxt - INTERVAL 1 DAY AS DATE) AS gap_end,
       CAST(nxt - day - 1 AS INTEGER) AS days
FROM n WHERE nxt - day > 1
"""

WEEKLY_ENV_HEALTH_PANEL_SQL = f"""
WITH w AS ({m.WEATHER_EPIWEEK_SQL}),
p AS (SELECT CAST(yearweek(measurement_date) AS BIGINT) AS epiweek, avg(pm25_value) AS pm25_week_avg,
             count(pm25_value) AS pm25_readings FROM ({m.PM25_MEASUREMENTS_SQL}) GROUP BY 1)
SELECT f.region, f.epiweek, f.week_start, f.wili, f.ili, w.temp_mean_epiwk, p.pm25_week_avg,
       CAST(coalesce(p.pm25_readings, 0) AS BIGINT) AS pm25_readings
FROM flu_stored f
LEFT JOIN w ON f.region = w.region AND f.epiweek = w.epiweek
LEFT JOIN p ON f.epiweek = p.epiweek
WHERE f.region IN ('ca', 'state:ca')
"""
