"""Ingestion runs: fill gaps from landed replies and merge them into the stored tables.

Each run is two lazy plans with the fetch between them: stored keys become a
table of missing windows, and landed replies for those windows become a
batch that is upserted.  Reruns with the same replies change nothing,
because filled windows are no longer missing.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from envseries import settings
from envseries.functions.calendar import epiweek_start, lit_ts, utc_date
from envseries.operators.latest import top_per_key
from envseries.operators.upsert import one_per_key, upsert_table
from envseries.plans import coverage as cov
from envseries.plans import flu as flu_plan
from envseries.session import cut_lineage
from envseries.sources import replies as rp
from envseries.sources import tables as tb
from envseries.sources.schemas import (
    FLU_COLUMNS, FLU_KEY, FLU_SCHEMA, PM25_COLUMNS, PM25_KEY, PM25_SCHEMA, PM25_STAGING_SCHEMA, WEATHER_COLUMNS,
    WEATHER_KEY, WEATHER_SCHEMA,
)

def write_report(report: DataFrame, table_path: str, name: str, run_ts: _dt.datetime) -> None:
    """Append one run's report to ``<table_path>-reports/<name>``, stamped with the run's time."""
    report.withColumn("run_ts", lit_ts(run_ts)).write.mode("append").parquet(f"{table_path.rstrip('/')}-reports/{name}")


WEATHER_WINDOW = ["point_id", "chunk_start", "chunk_end"]
FLU_CHUNK = ["region", "chunk_start", "chunk_end"]

# Weather.


def stamp_lineage(day_rows: DataFrame, run_ts: _dt.datetime = settings.RUN_TS) -> DataFrame:
    """Weather day rows with the request's lineage and the load time ``inserted_at``."""
    return day_rows.withColumn("inserted_at", lit_ts(run_ts))


def weather_rows_as_stored(stamped: DataFrame) -> DataFrame:
    return stamped.select(*WEATHER_COLUMNS)


def union_batches(stored: DataFrame, stamped: DataFrame) -> DataFrame:
    """Stored rows (``arrival`` NULL) followed by stamped reply rows, by column name."""
    cols = [*WEATHER_COLUMNS, "arrival"]
    return stored.withColumn("arrival", F.lit(None).cast("long")).select(*cols).unionByName(stamped.select(*cols))


def latest_day_rows(rows: DataFrame) -> DataFrame:
    """One row per (point_id, date): the largest arrival, then the largest position."""
    return top_per_key(rows.filter(F.col("date").isNotNull()), ["point_id", "date"],
                       [F.col("arrival"), F.col("pos")], columns=rows.columns).select(*rows.columns)


def good_weather_replies(landed: DataFrame) -> DataFrame:
    """Usable, non-ragged weather replies with their daily arrays parsed."""
    return rp.weather_replies(landed).filter(~F.col("ragged"))


@dataclass
class WeatherFill:
    gaps: DataFrame       # point_id, chunk_start, chunk_end
    answered: DataFrame   # gap windows with a usable, non-ragged reply
    batch: DataFrame      # stored layout, one row per filled (point_id, date), with arrival


def weather_fill(points: DataFrame, stored: DataFrame, landed: DataFrame | None,
                 lo: _dt.date = settings.DAY_RANGE[0], hi: _dt.date = settings.DAY_RANGE[1],
                 run_ts: _dt.datetime = settings.RUN_TS, parsed: DataFrame | None = None,
                 gaps: DataFrame | None = None) -> WeatherFill:
    """Gap windows, the replies that answer them, and the rows they fill.

    A reply answers a window when it is usable, not ragged, and requested
    exactly that window; it fills the days of the window it holds.  When
    several replies give a day, the largest arrival wins.  ``parsed`` may
    hold replies already parsed by :func:`good_weather_replies` instead of
    ``landed``, and ``gaps`` the gap windows if they are known.
    """
    gaps = cov.gap_windows(points, stored, lo, hi) if gaps is None else gaps
    replies = parsed if parsed is not None else good_weather_replies(landed)
    used = replies.join(gaps, WEATHER_WINDOW, "left_semi")
    days = rp.weather_days(used).filter(F.col("date").between(F.col("chunk_start"), F.col("chunk_end")))
    batch = stamp_lineage(latest_day_rows(days), run_ts).select(*WEATHER_COLUMNS, "arrival")
    answered = gaps.join(used.select(*WEATHER_WINDOW).distinct(), WEATHER_WINDOW, "left_semi")
    return WeatherFill(gaps, answered, batch)


WEATHER_PARTITION = ("date", "month")

WEATHER_CLUSTER = ("point_id", "date")


def create_weather_table(stored: DataFrame, path: str, grain: str = WEATHER_PARTITION[1]) -> str:
    """Write the stored weather rows as a table partitioned by date at ``grain``, clustered by point."""
    return tb.write_partitioned(stored.select(*WEATHER_COLUMNS), path, tb.partition_column("date", grain),
                                tb.partition_expr("date", grain), WEATHER_CLUSTER)


def upsert_weather_table(spark: SparkSession, path: str, batch: DataFrame, grain: str = WEATHER_PARTITION[1]) -> int:
    """Merge weather rows on (date, point_id) into the table; the largest arrival wins a repeated key."""
    order = [F.col("arrival"), F.col("pos")] if "pos" in batch.columns else [F.col("arrival")]
    one = one_per_key(batch.filter(F.col("date").isNotNull() & F.col("point_id").isNotNull()),
                      WEATHER_KEY, order if "arrival" in batch.columns else None)
    part = tb.partition_column("date", grain)
    return upsert_table(spark, path, one, WEATHER_KEY, part, tb.partition_expr("date", grain),
                        WEATHER_CLUSTER, WEATHER_COLUMNS)


def read_weather_table(spark: SparkSession, path: str) -> DataFrame:
    return tb.read_partitioned(spark, path, WEATHER_SCHEMA)


def ingest_weather(spark: SparkSession, points: DataFrame, stored: DataFrame, landed: DataFrame,
                   table_path: str, lo: _dt.date = settings.DAY_RANGE[0], hi: _dt.date = settings.DAY_RANGE[1],
                   run_ts: _dt.datetime = settings.RUN_TS) -> tuple[str, WeatherFill]:
    """Create the weather table if absent, fill its gaps from ``landed`` and upsert the rows.

    The gaps, answered windows and batch are checkpointed before the merge,
    so they stay readable after the merge rewrites the table's partitions and
    a retried merge task never recomputes them from rewritten files.  An
    existing table is kept and ``stored`` ignored.  The reports
    ``failed_windows`` and ``load_summary`` are written beside the table.
    Returns the folder of the table's version and the fill.
    """
    path = create_weather_table(stored, table_path)
    current = read_weather_table(spark, path)
    fill = weather_fill(points, current, landed, lo, hi, run_ts)
    fill = WeatherFill(cut_lineage(fill.gaps), cut_lineage(fill.answered), cut_lineage(fill.batch))
    summary = cut_lineage(load_summary(fill, current))
    upsert_weather_table(spark, path, fill.batch)
    write_report(weather_failed_windows(fill), table_path, "failed_windows", run_ts)
    write_report(summary, table_path, "load_summary", run_ts)
    return path, fill


def weather_failed_windows(fill: WeatherFill) -> DataFrame:
    """Gap windows with no usable, non-ragged reply."""
    return fill.gaps.join(fill.answered, WEATHER_WINDOW, "left_anti")


def load_summary(fill: WeatherFill, stored: DataFrame) -> DataFrame:
    """Per point with a used reply: chunks, rows loaded, inserted and updated; plus a total row."""
    keys = stored.select(*WEATHER_KEY).distinct().withColumn("_stored", F.lit(True))
    rows = fill.batch.join(keys, list(WEATHER_KEY), "left")
    per_point_rows = rows.groupBy("point_id").agg(
        F.count("*").alias("rows_loaded"),
        F.count_if(F.col("_stored").isNull()).alias("rows_inserted"),
        F.count_if(F.col("_stored").isNotNull()).alias("rows_updated"))
    chunks = fill.answered.groupBy("point_id").agg(F.count("*").alias("chunks"))
    per_point = chunks.join(per_point_rows, "point_id", "left").select(
        "point_id", F.col("chunks").cast("long"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("rows_loaded", "rows_inserted", "rows_updated")])
    total = per_point.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c)
                            for c in ("chunks", "rows_loaded", "rows_inserted", "rows_updated")]).select(
        F.lit(None).cast("string").alias("point_id"), "chunks", "rows_loaded", "rows_inserted", "rows_updated")
    return per_point.unionByName(total)


# Influenza.


def flu_batch(landed: DataFrame, run_ts: _dt.datetime = settings.RUN_TS) -> DataFrame:
    """All usable flu records, typed, clipped and reduced to the latest release, in stored layout."""
    latest = flu_plan.latest_release(flu_plan.flu_clip_to_chunk(flu_plan.flu_coerce_types(rp.flu_payload_rows(landed))))
    return flu_plan.as_stored_rows(latest, run_ts)


@dataclass
class FluFill:
    chunks: DataFrame     # region, chunk_start, chunk_end
    answered: DataFrame   # chunks with a usable reply
    batch: DataFrame      # stored layout


def flu_fill(stored: DataFrame, landed: DataFrame, lo_week: int = settings.WEEK_RANGE[0],
             hi_week: int = settings.WEEK_RANGE[1], size: int = settings.WEEKS_PER_CHUNK,
             run_ts: _dt.datetime = settings.RUN_TS) -> FluFill:
    """Gap chunks of every region, the usable replies that requested them, and the latest records."""
    regions = cov.flu_regions(stored, landed)
    chunks = cov.flu_gap_chunks(regions, stored, lo_week, hi_week, size)
    usable = rp.with_usable(landed, "flu_landed").filter("usable").withColumn(
        "region", rp.region_code("region"))
    used = usable.join(chunks, FLU_CHUNK, "left_semi")
    records = rp.flu_records(used)
    latest = flu_plan.latest_release(flu_plan.flu_clip_to_chunk(flu_plan.flu_coerce_types(records)))
    answered = chunks.join(used.select(*FLU_CHUNK).distinct(), FLU_CHUNK, "left_semi")
    return FluFill(chunks, answered, flu_plan.as_stored_rows(latest, run_ts))


FLU_CLUSTER = ("region", "epiweek")
#: Derived from the key and not from the row's own ``week_start``, so that equal keys share a partition.
FLU_PART = "week_monday"


def create_flu_table(stored: DataFrame, path: str) -> str:
    """Write the stored flu rows partitioned by the Monday of their week, clustered by region and week."""
    return tb.write_partitioned(stored.select(*FLU_COLUMNS), path, FLU_PART, epiweek_start("epiweek"), FLU_CLUSTER)


def upsert_flu_table(spark: SparkSession, path: str, batch: DataFrame) -> int:
    """Merge typed flu rows on (region, epiweek); the batch must hold one row per key."""
    return upsert_table(spark, path, one_per_key(batch, FLU_KEY, None), FLU_KEY, FLU_PART,
                        epiweek_start("epiweek"), FLU_CLUSTER, FLU_COLUMNS)


def read_flu_table(spark: SparkSession, path: str) -> DataFrame:
    return tb.read_partitioned(spark, path, FLU_SCHEMA)


def ingest_flu(spark: SparkSession, stored: DataFrame, landed: DataFrame, table_path: str,
               lo_week: int = settings.WEEK_RANGE[0], hi_week: int = settings.WEEK_RANGE[1],
               size: int = settings.WEEKS_PER_CHUNK, run_ts: _dt.datetime = settings.RUN_TS) -> tuple[str, FluFill]:
    """Create the flu table if absent, fill its missing weeks and upsert the latest records.

    An existing table is kept and ``stored`` ignored.  The reports
    ``failed_chunks`` and ``load_summary`` are written beside the table.
    """
    path = create_flu_table(stored, table_path)
    current = read_flu_table(spark, path)
    fill = flu_fill(current, landed, lo_week, hi_week, size, run_ts)
    fill = FluFill(cut_lineage(fill.chunks), cut_lineage(fill.answered), cut_lineage(fill.batch))
    upsert_flu_table(spark, path, fill.batch)
    write_report(flu_failed_chunks(fill), table_path, "failed_chunks", run_ts)
    write_report(flu_load_summary(fill), table_path, "load_summary", run_ts)
    return path, fill


def flu_failed_chunks(fill: FluFill) -> DataFrame:
    return fill.chunks.join(fill.answered, FLU_CHUNK, "left_anti")


def flu_load_summary(fill: FluFill) -> DataFrame:
    """Per region: chunks answered and rows loaded by the run."""
    rows = fill.batch.groupBy("region").agg(F.count("*").alias("rows_loaded"))
    return fill.answered.groupBy("region").agg(F.count("*").alias("chunks")).join(rows, "region", "left").select(
        "region", "chunks", F.coalesce("rows_loaded", F.lit(0)).alias("rows_loaded"))


def failed_windows(weather: DataFrame, flu: DataFrame) -> DataFrame:
    """Unanswered weather windows and flu chunks, ends written as text."""
    w = weather.select(F.lit("weather").alias("feed"), F.col("point_id").alias("series_key"),
                       F.date_format("chunk_start", "yyyy-MM-dd").alias("window_start"),
                       F.date_format("chunk_end", "yyyy-MM-dd").alias("window_end"))
    f = flu.select(F.lit("flu").alias("feed"), F.col("region").alias("series_key"),
                   F.col("chunk_start").cast("string").alias("window_start"),
                   F.col("chunk_end").cast("string").alias("window_end"))
    return w.unionByName(f)


# PM2.5.

PM25_PARTITION = ("datetime_utc", "day")
PM25_CLUSTER = ("location_id", "sensor_id", "datetime_utc")


def pm25_batch_order() -> list:
    """Which of several batch rows for one key wins: greatest value (NULL lowest), unit, name, coordinates."""
    return [F.col("value"), F.col("unit"), F.col("location_name"), F.col("latitude"), F.col("longitude")]


PM25_PART = "datetime_utc_day"


def create_pm25_table(stored: DataFrame, path: str) -> str:
    """Write the stored readings partitioned by UTC day of ``datetime_utc``, clustered by site and sensor."""
    return tb.write_partitioned(stored.select(*PM25_COLUMNS), path, PM25_PART, utc_date("datetime_utc"), PM25_CLUSTER)


def upsert_pm25_table(spark: SparkSession, path: str, batch: DataFrame) -> int:
    """Merge readings on (sensor_id, location_id, datetime_utc); a repeated batch key keeps one row."""
    one = one_per_key(batch.select(*PM25_COLUMNS), PM25_KEY, pm25_batch_order())
    return upsert_table(spark, path, one, PM25_KEY, PM25_PART, utc_date("datetime_utc"), PM25_CLUSTER, PM25_COLUMNS)


def read_pm25_table(spark: SparkSession, path: str) -> DataFrame:
    return tb.read_partitioned(spark, path, PM25_SCHEMA)


def pm25_sweep_rows(location_pages: DataFrame, sensor_pages: DataFrame, reading_pages: DataFrame,
                    latest_pages: DataFrame, per_box: int = settings.SENSORS_PER_BOX) -> tuple[DataFrame, ...]:
    """What a sweep reads, whatever its time: sites with sensors, picked sensors, readings, sites' latest values."""
    from envseries.plans import sensors as sn

    pairs = sn.location_sensors(rp.location_rows(location_pages), rp.sensor_rows(sensor_pages))
    return (pairs, sn.sensor_quota(pairs, per_box), rp.measurement_rows(reading_pages),
            rp.latest_first_items(latest_pages))


def pm25_sweep_batch(pairs: DataFrame, picked: DataFrame, readings: DataFrame, latest: DataFrame,
                     as_of: _dt.datetime = settings.SWEEP_AS_OF, lookback_hours: int = settings.LOOKBACK_HOURS,
                     fallback_days: int = settings.FALLBACK_DAYS) -> DataFrame:
    """One reading per picked sensor by the fallback tiers, in stored layout, from :func:`pm25_sweep_rows`."""
    from envseries.plans import sensors as sn

    return sn.sweep_batch(picked, sn.reading_with_fallback(pairs, readings, latest, as_of, lookback_hours, fallback_days))


def ingest_pm25(spark: SparkSession, stored: DataFrame, batch: DataFrame, table_path: str,
                staging_root: str, run_ts: _dt.datetime = settings.SWEEP_AS_OF) -> tuple[str, int]:
    """Stage the batch as text records, cast it back, and merge it into the stored readings.

    An existing table is kept and ``stored`` ignored.  The table's row count
    after the load is written beside it as the report ``row_count``.
    Returns the folder of the table's version and that count.
    """
    path = create_pm25_table(stored, table_path)
    zone = spark.conf.get("spark.sql.session.timeZone")
    version = tb.stage_ndjson(tb.to_staging_layout(batch, zone), staging_root)
    staged = tb.read_staged(spark, version, PM25_STAGING_SCHEMA)
    upsert_pm25_table(spark, path, tb.pm25_cast_rename(staged))
    rows = read_pm25_table(spark, path).count()
    write_report(spark.range(1).select(F.lit(rows).cast("long").alias("rows")), table_path, "row_count", run_ts)
    return path, rows
