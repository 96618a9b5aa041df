"""Runnable jobs over a folder of tables, one per named query.

Every job takes a SparkSession and the folder holding the stored and landed
tables (``<folder>/<table>.parquet``) and returns a DataFrame.  Jobs that
write tables put them in fresh folders under the cluster's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import datetime as _dt

from envseries import settings
from envseries.plans import coverage as cov
from envseries.plans import flu
from envseries.plans import forecast as fc
from envseries.plans import ingest as ing
from envseries.operators import quality as qc
from envseries.plans import air_quality, clean, ili, pm25_forecast as pf, refresh, sites
from envseries.plans import models as m
from envseries.plans import nightly
from envseries.plans import reports as rep
from envseries.plans import sensors as sn
from envseries.sources import replies as rp
from envseries.sources import tables as tb
from envseries.sources.schemas import FLU_SCHEMA, LANDED_SCHEMAS
from envseries.session import cut_lineage, new_work_dir, read_table, table_path, use_utc
from envseries.streaming import rollups, upserts


def _replies(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Landed replies with their declared schema, whatever types the files would suggest."""
    return spark.read.schema(LANDED_SCHEMAS[name]).parquet(table_path(base, name))


def _models(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    return m.build_models(
        read_table(spark, base, "weather_stored"), read_table(spark, base, "flu_stored"),
        read_table(spark, base, "pm25_stored"), spark)


# Silver and gold models.

def pm25_measurements(spark: SparkSession, base: str) -> DataFrame:
    """Silver PM2.5 readings: rows with a time, title-cased site names, pm25_value and the UTC date."""
    use_utc(spark)
    return m.pm25_measurements(read_table(spark, base, "pm25_stored"))


def pm25_daily(spark: SparkSession, base: str) -> DataFrame:
    """Silver daily PM2.5 per UTC date and site: average, maximum and minimum over all readings."""
    use_utc(spark)
    return m.pm25_daily(m.pm25_measurements(read_table(spark, base, "pm25_stored")))


def filter_region_label(spark: SparkSession, base: str) -> DataFrame:
    """Stored weather rows whose label upper-cases to CA, with the label lower-cased as region."""
    use_utc(spark)
    return m.filter_region_label(read_table(spark, base, "weather_stored"))


def weather_daily(spark: SparkSession, base: str) -> DataFrame:
    """Silver daily weather: per date and region, the average of each temperature over points."""
    use_utc(spark)
    return m.weather_daily(m.filter_region_label(read_table(spark, base, "weather_stored")))


def weather_epiweek(spark: SparkSession, base: str) -> DataFrame:
    """Silver weekly weather: per region and ISO week, temperature averages over point-days."""
    use_utc(spark)
    return m.weather_epiweek(m.filter_region_label(read_table(spark, base, "weather_stored")))


def weeks_in_order(spark: SparkSession, base: str) -> DataFrame:
    """The weekly weather model with its explicit place in (epiweek, region) order."""
    use_utc(spark)
    return m.weeks_in_order(weather_epiweek(spark, base))


def flu_weekly(spark: SparkSession, base: str) -> DataFrame:
    """Silver flu rows of the configured regions, matched without regard to case."""
    use_utc(spark)
    return m.flu_weekly(read_table(spark, base, "flu_stored"))


def pm25_with_weather(spark: SparkSession, base: str) -> DataFrame:
    """Gold: daily PM2.5 per site with that date's regional temperatures."""
    use_utc(spark)
    return _models(spark, base)["pm25_with_weather"]


def flu_with_weather(spark: SparkSession, base: str) -> DataFrame:
    """Gold: weekly flu rows of ca and state:ca with that week's average temperatures."""
    use_utc(spark)
    return _models(spark, base)["flu_with_weather"]


def dim_epiweeks(spark: SparkSession, base: str) -> DataFrame:
    """The ISO-week calendar back from the calendar date: first and last day of each week."""
    use_utc(spark)
    return m.dim_epiweeks(spark)


# Coverage of the daily weather series.

def _points(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "weather_points").select("point_id")


def missing_days(spark: SparkSession, base: str) -> DataFrame:
    """Per weather point, each day of the range with no stored row."""
    use_utc(spark)
    lo, hi = settings.DAY_RANGE
    return cov.missing_days(_points(spark, base), read_table(spark, base, "weather_stored"), lo, hi)


def weather_gap_ranges(spark: SparkSession, base: str) -> DataFrame:
    """Per weather point, runs of missing days cut at month ends: the windows to request."""
    use_utc(spark)
    lo, hi = settings.DAY_RANGE
    return cov.gap_windows(_points(spark, base), read_table(spark, base, "weather_stored"), lo, hi)


def day_ranges(spark: SparkSession, base: str) -> DataFrame:
    """Per weather point, maximal runs of consecutive stored days."""
    use_utc(spark)
    return cov.day_ranges(read_table(spark, base, "weather_stored"))


def month_windows(spark: SparkSession, base: str) -> DataFrame:
    """Each weather point's request range cut into calendar-month windows."""
    use_utc(spark)
    return cov.month_windows(_points(spark, base), _dt.date(2020, 12, 3), _dt.date(2024, 12, 30))


def scan_key_range(spark: SparkSession, base: str) -> DataFrame:
    """The dates stored per weather point within a date range."""
    use_utc(spark)
    return cov.scan_key_range(read_table(spark, base, "weather_stored"), _dt.date(2024, 1, 1), _dt.date(2024, 3, 31))


def day_spine(spark: SparkSession, base: str) -> DataFrame:
    """Every day between each weather point's first and last stored day."""
    use_utc(spark)
    return cov.day_spine(read_table(spark, base, "weather_stored"))


def iso_epiweek(spark: SparkSession, base: str) -> DataFrame:
    """Each stored weather date with its ISO week number."""
    use_utc(spark)
    return cov.iso_epiweek_of_dates(read_table(spark, base, "weather_stored"))


def align_monday(spark: SparkSession, base: str) -> DataFrame:
    """Each stored weather date with the Monday of its week."""
    use_utc(spark)
    return cov.align_monday_of_dates(read_table(spark, base, "weather_stored"))


# Coverage of the weekly flu series.

def _flu_regions(spark: SparkSession, base: str) -> DataFrame:
    return cov.flu_regions(read_table(spark, base, "flu_stored"), _replies(spark, base, "flu_landed"))


def missing_weeks(spark: SparkSession, base: str) -> DataFrame:
    """Per flu region, each ISO week of the range with no stored row."""
    use_utc(spark)
    lo, hi = settings.WEEK_RANGE
    return cov.missing_weeks(_flu_regions(spark, base), read_table(spark, base, "flu_stored"), lo, hi)


def flu_gap_chunks(spark: SparkSession, base: str) -> DataFrame:
    """Per flu region, runs of missing weeks cut into chunks of at most 26 weeks: the chunks to request."""
    use_utc(spark)
    lo, hi = settings.WEEK_RANGE
    return cov.flu_gap_chunks(_flu_regions(spark, base), read_table(spark, base, "flu_stored"), lo, hi)


def week_ranges(spark: SparkSession, base: str) -> DataFrame:
    """Per flu region, maximal runs of calendar-consecutive stored weeks."""
    use_utc(spark)
    return cov.week_ranges(read_table(spark, base, "flu_stored"))


def week_chunks(spark: SparkSession, base: str) -> DataFrame:
    """Each flu region's stored week span cut into chunks of at most 26 weeks."""
    use_utc(spark)
    return cov.week_chunks(read_table(spark, base, "flu_stored"))


def week_spine(spark: SparkSession, base: str) -> DataFrame:
    """Every ISO week between each flu region's first and last stored week."""
    use_utc(spark)
    return cov.week_spine(read_table(spark, base, "flu_stored"))


def existing_weeks(spark: SparkSession, base: str) -> DataFrame:
    """Distinct stored (region, week) pairs within the week range."""
    use_utc(spark)
    lo, hi = settings.WEEK_RANGE
    return cov.existing_weeks(read_table(spark, base, "flu_stored"), lo, hi)


def epiweek_add(spark: SparkSession, base: str) -> DataFrame:
    """Each stored week with the weeks 1, -1 and 26 calendar weeks away."""
    use_utc(spark)
    return cov.epiweek_moves(read_table(spark, base, "flu_stored"))


# Landed replies.

def _landed(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    return {name: _replies(spark, base, name) for name in LANDED_SCHEMAS}


def scan_payloads(spark: SparkSession, base: str) -> DataFrame:
    """Every landed reply of every feed with its usable flag."""
    use_utc(spark)
    return rp.scan_payloads(_landed(spark, base))


def weather_payload_rows(spark: SparkSession, base: str) -> DataFrame:
    """One row per day of each usable, non-ragged weather reply."""
    use_utc(spark)
    return rp.weather_payload_rows(_replies(spark, base, "weather_landed"))


def flu_payload_rows(spark: SparkSession, base: str) -> DataFrame:
    """One row per record of each usable flu reply, fields kept as text."""
    use_utc(spark)
    return rp.flu_payload_rows(_replies(spark, base, "flu_landed"))


def location_rows(spark: SparkSession, base: str) -> DataFrame:
    """One row per listed site of each usable location page."""
    use_utc(spark)
    return rp.location_rows(_replies(spark, base, "aq_location_pages"))


def sensor_rows(spark: SparkSession, base: str) -> DataFrame:
    """One row per sensor of each usable sensor page, parameter spellings resolved."""
    use_utc(spark)
    return rp.sensor_rows(_replies(spark, base, "aq_sensor_pages"))


def measurement_rows(spark: SparkSession, base: str) -> DataFrame:
    """One row per measurement of each usable reading page: value, unit and time."""
    use_utc(spark)
    return rp.measurement_rows(_replies(spark, base, "aq_reading_pages"))


def pick_timestamp(spark: SparkSession, base: str) -> DataFrame:
    """The picked time text of every element of usable reading and latest pages."""
    use_utc(spark)
    return rp.measurement_time_texts(_replies(spark, base, "aq_reading_pages")).unionByName(
        rp.measurement_time_texts(_replies(spark, base, "aq_latest_pages")))


def _flu_typed(spark: SparkSession, base: str) -> DataFrame:
    return flu.flu_coerce_types(rp.flu_payload_rows(_replies(spark, base, "flu_landed")))


def flu_coerce_types(spark: SparkSession, base: str) -> DataFrame:
    """Flu record text typed: whole numbers, finite rates and UTC release times."""
    use_utc(spark)
    return _flu_typed(spark, base)


def flu_clip_to_chunk(spark: SparkSession, base: str) -> DataFrame:
    """Typed flu records with a key and a real week inside the requested chunk, with the week's Monday."""
    use_utc(spark)
    return flu.flu_clip_to_chunk(_flu_typed(spark, base))


def latest_release(spark: SparkSession, base: str) -> DataFrame:
    """One flu record per region and week: the last in release order."""
    use_utc(spark)
    return flu.latest_release(flu.flu_clip_to_chunk(_flu_typed(spark, base)))


def epiweek_start(spark: SparkSession, base: str) -> DataFrame:
    """Each week number found in landed flu records with its Monday, NULL if it does not exist."""
    use_utc(spark)
    return flu.epiweek_starts(_flu_typed(spark, base))


def flu_revision_history(spark: SparkSession, base: str) -> DataFrame:
    """Per flu region and week: releases, records and the rate at the first and last release."""
    use_utc(spark)
    return flu.revision_history(flu.flu_clip_to_chunk(_flu_typed(spark, base)))


def flu_release_lag(spark: SparkSession, base: str) -> DataFrame:
    """Per flu region and week: days from the week's end to its first and last release."""
    use_utc(spark)
    return rep.flu_release_lag(read_table(spark, base, "flu_stored"), flu.flu_clip_to_chunk(_flu_typed(spark, base)))


# The PM2.5 sensor sweep.

def _sites(spark: SparkSession, base: str) -> DataFrame:
    return rp.location_rows(_replies(spark, base, "aq_location_pages"))


def _sensors(spark: SparkSession, base: str) -> DataFrame:
    return rp.sensor_rows(_replies(spark, base, "aq_sensor_pages"))


def _readings(spark: SparkSession, base: str) -> DataFrame:
    return rp.measurement_rows(_replies(spark, base, "aq_reading_pages"))


def _pairs(spark: SparkSession, base: str) -> DataFrame:
    return sn.location_sensors(_sites(spark, base), _sensors(spark, base))


def filter_pm25_sensors(spark: SparkSession, base: str) -> DataFrame:
    """Sensors that measure PM2.5."""
    use_utc(spark)
    return sn.filter_pm25_sensors(_sensors(spark, base))


def filter_site_blocklist(spark: SparkSession, base: str) -> DataFrame:
    """Listed sites whose name contains no blocklisted word."""
    use_utc(spark)
    return sn.filter_site_blocklist(_sites(spark, base))


def filter_lookback(spark: SparkSession, base: str) -> DataFrame:
    """Measurements inside the lookback window ending at the sweep time."""
    use_utc(spark)
    return sn.filter_lookback(_readings(spark, base))


def page_caps(spark: SparkSession, base: str) -> DataFrame:
    """Each box's site listing capped at its first 1,000 entries."""
    use_utc(spark)
    return sn.page_caps(_sites(spark, base))


def locations_in_bbox(spark: SparkSession, base: str) -> DataFrame:
    """Each box with the listed sites inside it, edges included."""
    use_utc(spark)
    return sn.locations_in_bbox(read_table(spark, base, "aq_boxes"), _sites(spark, base))


def location_sensors(spark: SparkSession, base: str) -> DataFrame:
    """PM2.5 sensors with their listed site's name and coordinates."""
    use_utc(spark)
    return _pairs(spark, base)


def sensor_quota(spark: SparkSession, base: str) -> DataFrame:
    """The first twenty PM2.5 sensors of each box in listing order."""
    use_utc(spark)
    return sn.sensor_quota(_pairs(spark, base))


def latest_reading_asof(spark: SparkSession, base: str) -> DataFrame:
    """Each sensor's newest reading in the lookback window ending at the sweep time."""
    use_utc(spark)
    return sn.latest_reading_asof(_readings(spark, base))


def location_latest(spark: SparkSession, base: str) -> DataFrame:
    """Each site's latest value when its first latest item is PM2.5."""
    use_utc(spark)
    return sn.location_latest(rp.latest_first_items(_replies(spark, base, "aq_latest_pages")))


def reading_with_fallback(spark: SparkSession, base: str) -> DataFrame:
    """Each picked sensor's reading from the first tier with a value and a time."""
    use_utc(spark)
    return sn.reading_with_fallback(
        _pairs(spark, base), _readings(spark, base), rp.latest_first_items(_replies(spark, base, "aq_latest_pages")))


def resolve_unit(spark: SparkSession, base: str) -> DataFrame:
    """Each picked sensor's unit from its newest reading, its hint or the default."""
    use_utc(spark)
    return sn.resolve_unit(_pairs(spark, base), _readings(spark, base))


def readings_newest_first(spark: SparkSession, base: str) -> DataFrame:
    """Every measurement ranked newest first, missing times last."""
    use_utc(spark)
    return sn.readings_newest_first(_readings(spark, base))


# Staging, stored tables and upserts.

def stamp_lineage(spark: SparkSession, base: str) -> DataFrame:
    """Weather day rows with the request's lineage and the load time."""
    use_utc(spark)
    return ing.stamp_lineage(rp.weather_payload_rows(_replies(spark, base, "weather_landed")))


def union_batches(spark: SparkSession, base: str) -> DataFrame:
    """Stored weather rows followed by all stamped reply rows, duplicates kept."""
    use_utc(spark)
    stamped = ing.stamp_lineage(rp.weather_payload_rows(_replies(spark, base, "weather_landed")))
    return ing.union_batches(read_table(spark, base, "weather_stored"), stamped)


def _staging(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "pm25_staging")


def pm25_cast_rename(spark: SparkSession, base: str) -> DataFrame:
    """Staged PM2.5 rows renamed and typed; rows without a readable time dropped."""
    use_utc(spark)
    return tb.pm25_cast_rename(_staging(spark, base))


def utc_date(spark: SparkSession, base: str) -> DataFrame:
    """Each staged time text with its timestamp and UTC date."""
    use_utc(spark)
    return tb.staged_utc_dates(_staging(spark, base))


def ndjson_staging(spark: SparkSession, base: str) -> DataFrame:
    """The PM2.5 batch written as newline-delimited JSON and read back with an inferred schema."""
    use_utc(spark)
    staging = _staging(spark, base)
    root = new_work_dir(spark, "pm25-staging")
    tb.stage_ndjson(staging, root)
    return tb.read_staged(spark, tb.current_batch(spark, root), staging.schema)


def write_partitioned(spark: SparkSession, base: str) -> DataFrame:
    """The stored weather table written partitioned by month and clustered by point, read back."""
    use_utc(spark)
    path = ing.create_weather_table(read_table(spark, base, "weather_stored"), new_work_dir(spark, "weather-table"))
    return ing.read_weather_table(spark, path)


def upsert_weather(spark: SparkSession, base: str) -> DataFrame:
    """All usable weather reply rows merged into the stored table on (date, point_id)."""
    use_utc(spark)
    path = ing.create_weather_table(read_table(spark, base, "weather_stored"), new_work_dir(spark, "weather-table"))
    stamped = ing.stamp_lineage(rp.weather_payload_rows(_replies(spark, base, "weather_landed")))
    ing.upsert_weather_table(spark, path, stamped)
    return ing.read_weather_table(spark, path)


def upsert_flu(spark: SparkSession, base: str) -> DataFrame:
    """All usable flu records, latest release per key, merged into the stored table on (region, epiweek)."""
    use_utc(spark)
    path = ing.create_flu_table(read_table(spark, base, "flu_stored"), new_work_dir(spark, "flu-table"))
    ing.upsert_flu_table(spark, path, ing.flu_batch(_replies(spark, base, "flu_landed")))
    return ing.read_flu_table(spark, path)


def upsert_pm25(spark: SparkSession, base: str) -> DataFrame:
    """The staged PM2.5 batch merged into the stored readings on their key."""
    use_utc(spark)
    path = ing.create_pm25_table(read_table(spark, base, "pm25_stored"), new_work_dir(spark, "pm25-table"))
    ing.upsert_pm25_table(spark, path, tb.pm25_cast_rename(_staging(spark, base)))
    return ing.read_pm25_table(spark, path)


# PM2.5 sites: faults, weather, health, forecasts and clean tables.

def pm25_neighbour_check(spark: SparkSession, base: str) -> DataFrame:
    """Each PM2.5 site against the sites within 25 km in the same hours, month by month."""
    use_utc(spark)
    return sites.neighbour_check(read_table(spark, base, "pm25_stored"))


def pm25_site_weather(spark: SparkSession, base: str) -> DataFrame:
    """PM2.5 per site and local day with the temperature at its nearest weather point."""
    use_utc(spark)
    return sites.site_weather(*(read_table(spark, base, t) for t in ("pm25_stored", "weather_points", "weather_stored")))


def pm25_ili_lag(spark: SparkSession, base: str) -> DataFrame:
    """Correlation of weekly flu rates with PM2.5 up to eight weeks earlier, per region."""
    use_utc(spark)
    return sites.ili_lags(*(read_table(spark, base, t) for t in ("flu_stored", "pm25_stored", "weather_stored")))


def pm25_clean_table(spark: SparkSession, base: str) -> DataFrame:
    """Stored readings written as a clean table and a quarantine, returned with the reason for each rejected row."""
    use_utc(spark)
    return clean.clean_table(spark, read_table(spark, base, "pm25_stored"), new_work_dir(spark, "pm25-clean"))


def pm25_daily_refresh(spark: SparkSession, base: str) -> DataFrame:
    """A staged batch merged into the readings and the daily table; the site-days it touched, before and after."""
    use_utc(spark)
    stored = read_table(spark, base, "pm25_stored")
    readings = ing.create_pm25_table(stored, new_work_dir(spark, "pm25-table"))
    daily = refresh.create_daily_table(stored, new_work_dir(spark, "pm25-daily"))
    return refresh.refresh_daily(spark, readings, daily, tb.pm25_cast_rename(_staging(spark, base)))


def pm25_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Next-day forecasts per PM2.5 site for two months the saved model hasn't seen, and for the day after."""
    use_utc(spark)
    return pf.forecast(spark, read_table(spark, base, "pm25_stored"), new_work_dir(spark, "pm25-forecast"))


def pm25_aqi(spark: SparkSession, base: str) -> DataFrame:
    """Each PM2.5 site's air quality index hour by hour, from its last twelve hours."""
    use_utc(spark)
    return air_quality.hourly_index(read_table(spark, base, "pm25_stored"))


def pm25_episodes(spark: SparkSession, base: str) -> DataFrame:
    """Smoke and pollution episodes across neighbouring sites, each with its start, end, reach and peak."""
    use_utc(spark)
    return air_quality.episodes(read_table(spark, base, "pm25_stored"))


def ili_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Regions and weeks with more influenza-like illness than the same season brought in earlier years."""
    use_utc(spark)
    return ili.alerts(read_table(spark, base, "flu_stored"))


def ili_training_set(spark: SparkSession, base: str) -> DataFrame:
    """What was known on each week's Monday beside the figure finally reported, written as a table."""
    use_utc(spark)
    rows = ili.training_set(read_table(spark, base, "flu_stored"), _replies(spark, base, "flu_landed"),
                            read_table(spark, base, "weather_stored"), read_table(spark, base, "pm25_stored"))
    path = new_work_dir(spark, "ili-training-set")
    rows.write.parquet(path)
    return spark.read.parquet(path)


# Ingestion runs and their reports.

def _weather_inputs(spark: SparkSession, base: str):
    return (read_table(spark, base, "weather_points"), read_table(spark, base, "weather_stored"),
            _replies(spark, base, "weather_landed"))


def ingest_weather(spark: SparkSession, base: str, tables: str | None = None) -> DataFrame:
    """The weather fill: missing days filled from landed replies and upserted; returns the table.

    ``tables`` is the folder that keeps the loaded tables and their reports
    from run to run; by default each run starts a fresh one from the stored rows.
    """
    use_utc(spark)
    points, stored, landed = _weather_inputs(spark, base)
    path, _fill = ing.ingest_weather(spark, points, stored, landed, f"{tables or new_work_dir(spark, 'tables')}/weather")
    return ing.read_weather_table(spark, path)


def ingest_flu(spark: SparkSession, base: str, tables: str | None = None) -> DataFrame:
    """The flu fill: missing weeks filled with the latest releases and upserted; returns the table.

    ``tables`` as in :func:`ingest_weather`.
    """
    use_utc(spark)
    path, _fill = ing.ingest_flu(spark, read_table(spark, base, "flu_stored"), _replies(spark, base, "flu_landed"),
                                 f"{tables or new_work_dir(spark, 'tables')}/flu")
    return ing.read_flu_table(spark, path)


def _sweep_rows(spark: SparkSession, base: str) -> tuple[DataFrame, ...]:
    return ing.pm25_sweep_rows(*[_replies(spark, base, t) for t in (
        "aq_location_pages", "aq_sensor_pages", "aq_reading_pages", "aq_latest_pages")])


def _sweep_batch(spark: SparkSession, base: str) -> DataFrame:
    return ing.pm25_sweep_batch(*_sweep_rows(spark, base))


def ingest_pm25(spark: SparkSession, base: str, tables: str | None = None) -> DataFrame:
    """The PM2.5 sweep: picked sensors' readings staged, cast and merged; returns the table.

    ``tables`` as in :func:`ingest_weather`.
    """
    use_utc(spark)
    path, _rows = ing.ingest_pm25(spark, read_table(spark, base, "pm25_stored"), _sweep_batch(spark, base),
                                  f"{tables or new_work_dir(spark, 'tables')}/pm25", new_work_dir(spark, "pm25-staging"))
    return ing.read_pm25_table(spark, path)


def nightly_runs_from_empty(spark: SparkSession, base: str, tables: str | None = None) -> DataFrame:
    """Three nightly loads into tables that start empty: replies, failures and rows per series and night."""
    use_utc(spark)
    parsed = [cut_lineage(rows) for rows in _sweep_rows(spark, base)]
    return nightly.nightly_runs(
        spark, _replies(spark, base, "weather_landed"), _replies(spark, base, "flu_landed"),
        lambda as_of: ing.pm25_sweep_batch(*parsed, as_of), tables or new_work_dir(spark, "tables"))


def failed_windows(spark: SparkSession, base: str) -> DataFrame:
    """Requested weather windows and flu chunks that got no usable reply."""
    use_utc(spark)
    points, stored, landed = _weather_inputs(spark, base)
    wfill = ing.weather_fill(points, stored, landed)
    ffill = ing.flu_fill(read_table(spark, base, "flu_stored"), _replies(spark, base, "flu_landed"))
    return ing.failed_windows(ing.weather_failed_windows(wfill), ing.flu_failed_chunks(ffill))


def load_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per weather point: chunks used and rows loaded, inserted and updated by the fill, plus a total."""
    use_utc(spark)
    points, stored, landed = _weather_inputs(spark, base)
    return ing.load_summary(ing.weather_fill(points, stored, landed), stored)


ROW_COUNT_SQL = """
SELECT 'weather_stored' AS table_name, count(*) AS rows FROM weather_stored
UNION ALL SELECT 'flu_stored', count(*) FROM flu_stored
UNION ALL SELECT 'pm25_stored', count(*) FROM pm25_stored
"""


def row_count(spark: SparkSession, base: str) -> DataFrame:
    """Row count of each stored table."""
    use_utc(spark)
    parts = [read_table(spark, base, t).agg(F.count("*").alias("rows")).select(
        F.lit(t).alias("table_name"), "rows") for t in ("weather_stored", "flu_stored", "pm25_stored")]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# Data-quality checks.

def check_not_null(spark: SparkSession, base: str) -> DataFrame:
    """Silver PM2.5 rows with a NULL reading value."""
    use_utc(spark)
    return qc.check_not_null(m.pm25_measurements(read_table(spark, base, "pm25_stored")), "pm25_value")


def check_non_negative(spark: SparkSession, base: str) -> DataFrame:
    """Silver PM2.5 values below zero."""
    use_utc(spark)
    return qc.check_non_negative(m.pm25_measurements(read_table(spark, base, "pm25_stored")), "pm25_value")


def check_accepted_values(spark: SparkSession, base: str) -> DataFrame:
    """Stored PM2.5 units outside the accepted list, with their counts."""
    use_utc(spark)
    return qc.check_accepted_values(read_table(spark, base, "pm25_stored"), "unit", settings.PM25_ACCEPTED_UNITS)


def check_unique_combination(spark: SparkSession, base: str) -> DataFrame:
    """Stored PM2.5 merge keys occurring more than once, with their counts."""
    use_utc(spark)
    return qc.check_unique_combination(read_table(spark, base, "pm25_stored"), ["sensor_id", "location_id", "datetime_utc"])


def quality_report(spark: SparkSession, base: str) -> DataFrame:
    """Failure count of each of the sixteen declared model checks."""
    use_utc(spark)
    return m.quality_report(_models(spark, base))


def publish_models(spark: SparkSession, base: str) -> DataFrame:
    """The eight models published (calendar as a table, the rest as views) with their row counts."""
    use_utc(spark)
    return m.publish_models(spark, _models(spark, base), new_work_dir(spark, "models"))


# Reports.

def normalize_text(spark: SparkSession, base: str) -> DataFrame:
    """Raw site names, flu regions and weather labels with their normalised forms."""
    use_utc(spark)
    return rep.normalize_text(_sites(spark, base), _replies(spark, base, "flu_landed"),
                              read_table(spark, base, "weather_points"))


def pm25_missing_day_ranges(spark: SparkSession, base: str) -> DataFrame:
    """Per PM2.5 sensor, runs of UTC days with no reading inside its reporting span."""
    use_utc(spark)
    return rep.pm25_missing_day_ranges(read_table(spark, base, "pm25_stored"))


def pm25_sensor_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Per PM2.5 sensor and month: covered and missing UTC days, to plan what to fetch again."""
    use_utc(spark)
    return rep.pm25_sensor_coverage(read_table(spark, base, "pm25_stored"))


def pm25_daily_approx_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median and 90th percentile of PM2.5 per site and UTC day."""
    use_utc(spark)
    return rep.pm25_daily_approx_quantiles(m.pm25_measurements(read_table(spark, base, "pm25_stored")))


def sensors_per_day_approx_distinct(spark: SparkSession, base: str) -> DataFrame:
    """Approximate distinct PM2.5 sensors per UTC day, with the exact row count."""
    use_utc(spark)
    return rep.sensors_per_day_approx_distinct(read_table(spark, base, "pm25_stored"))


def weather_revision_drift(spark: SparkSession, base: str) -> DataFrame:
    """Stored weather days compared with the newest landed reply for the same day."""
    use_utc(spark)
    return rep.weather_revision_drift(read_table(spark, base, "weather_stored"), _replies(spark, base, "weather_landed"))


def weekly_env_health_panel(spark: SparkSession, base: str) -> DataFrame:
    """Weekly ILI rates with that week's temperatures and all-site PM2.5 average."""
    use_utc(spark)
    return rep.weekly_env_health_panel(_models(spark, base))


def backfill_coverage_report(spark: SparkSession, base: str) -> DataFrame:
    """Per weather point and month: days stored, missing, fillable and failed windows."""
    use_utc(spark)
    return rep.backfill_coverage_report(*_weather_inputs(spark, base))


def weather_backfill_rounds(spark: SparkSession, base: str) -> DataFrame:
    """The weather fill repeated in rounds of a thousand arrivals until nothing more fills."""
    use_utc(spark)
    return rep.weather_backfill_rounds(spark, *_weather_inputs(spark, base))


# Forecast and the nightly run.

def ili_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Next week's weighted ILI per region from lagged rates and temperature, for the latest weeks."""
    use_utc(spark)
    return fc.ili_forecast(read_table(spark, base, "flu_stored"), weather_epiweek(spark, base))


def nightly_refresh(spark: SparkSession, base: str, tables: str | None = None) -> DataFrame:
    """Weather, flu and PM2.5 ingestion in sequence, then model publication and quality checks.

    Returns the run log: rows in each table after loading, rows of each
    published model, and failures of each quality check.  Given the same folder
    ``tables`` every night, each night builds on the tables of the one before.
    """
    tables = tables or new_work_dir(spark, "tables")
    loaded_tables = {"weather_stored": ingest_weather(spark, base, tables), "flu_stored": ingest_flu(spark, base, tables),
                     "pm25_stored": ingest_pm25(spark, base, tables)}
    models = m.build_models(*loaded_tables.values(), spark)
    published = m.publish_models(spark, models, new_work_dir(spark, "models"))
    loaded = [t.agg(F.count("*").alias("rows")).select(F.lit("ingest").alias("step"), F.lit(n).alias("name"), "rows")
              for n, t in loaded_tables.items()]
    log = loaded[0].unionByName(loaded[1]).unionByName(loaded[2])
    log = log.unionByName(published.select(F.lit("publish").alias("step"), F.col("model").alias("name"), "rows"))
    checks = m.quality_report({name: spark.table(name) for name in m.MODEL_LAYERS})
    return log.unionByName(checks.select(
        F.lit("quality").alias("step"), F.concat_ws(".", "model", "check_name", "column_name").alias("name"),
        F.col("failures").alias("rows")))


EVOLVE_SCHEMA_SQL = "SELECT * FROM flu_stored"


def evolve_schema(spark: SparkSession, base: str) -> DataFrame:
    """The stored flu table aligned to the job's schema: missing columns added, extras kept, conflicts fail."""
    use_utc(spark)
    return tb.evolve_schema(read_table(spark, base, "flu_stored"), FLU_SCHEMA)


# Streams: the landed files are read as they are, from where the last run stopped.

def pm25_stream_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Staged PM2.5 rows merged into the stored readings as a stream; the same table as :func:`upsert_pm25`."""
    use_utc(spark)
    live = upserts.pm25_stream_upsert(spark, read_table(spark, base, "pm25_stored"), table_path(base, "pm25_staging"),
                                      new_work_dir(spark, "pm25-stream"))
    return upserts.read_pm25_live(spark, live)


def weather_stream_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Weather gaps filled from replies as they land; the same table as :func:`ingest_weather`."""
    use_utc(spark)
    live = upserts.weather_stream_ingest(spark, read_table(spark, base, "weather_points"), read_table(spark, base, "weather_stored"),
                                         table_path(base, "weather_landed"), new_work_dir(spark, "weather-stream"))
    return upserts.read_weather_live(spark, live)


def flu_release_stream_latest(spark: SparkSession, base: str) -> DataFrame:
    """The latest release per region and week, kept up to date as flu replies land."""
    use_utc(spark)
    return rollups.read_flu_latest(spark, rollups.flu_release_stream_latest(
        spark, table_path(base, "flu_landed"), new_work_dir(spark, "flu-stream")))


def pm25_hourly_stream_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Hourly PM2.5 per site from readings in order of arrival, with the number that came late."""
    use_utc(spark)
    return rollups.read_hourly_rollup(spark, rollups.pm25_hourly_stream_rollup(
        spark, table_path(base, "pm25_stored"), new_work_dir(spark, "hourly-stream")))
