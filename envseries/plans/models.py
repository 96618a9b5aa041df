"""Silver and gold models over the stored tables.

Silver cleans and rolls up one feed; gold joins rolled-up feeds.  Each model
is a function of its input DataFrames, so dependencies follow from the calls.
Aggregation happens before any join, so the joins see one row per date or
week of weather rather than one per point.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from envseries import settings
from envseries.functions.calendar import iso_epiweek, lit_date, utc_date
from envseries.functions.text import title_case
from envseries.operators.ranking import global_rank


def pm25_measurements(pm25_stored: DataFrame) -> DataFrame:
    """Readings with a time: title-cased site name, ``pm25_value`` and the UTC ``measurement_date``."""
    return pm25_stored.filter(F.col("datetime_utc").isNotNull()).select(
        "sensor_id", "location_id", title_case("location_name").alias("location_name"),
        "latitude", "longitude", F.col("value").alias("pm25_value"), "unit", "datetime_utc",
        utc_date("datetime_utc").alias("measurement_date"),
    )


def pm25_daily(measurements: DataFrame) -> DataFrame:
    """Per UTC date and site: average, maximum and minimum of all readings of all sensors.

    Name, coordinates and unit are each the least non-NULL value of the group.
    """
    return measurements.groupBy("measurement_date", "location_id").agg(
        F.min("location_name").alias("location_name"),
        F.min("latitude").alias("latitude"),
        F.min("longitude").alias("longitude"),
        F.avg("pm25_value").alias("pm25_avg"),
        F.max("pm25_value").alias("pm25_max"),
        F.min("pm25_value").alias("pm25_min"),
        F.min("unit").alias("unit"),
    )


def filter_region_label(weather_stored: DataFrame, label: str = settings.DEFAULT_REGION_LABEL) -> DataFrame:
    """Rows whose upper-cased label equals ``label``; the label is output lower-cased as ``region``."""
    return weather_stored.filter(F.upper("region_label") == label.upper()).select(
        "date", "point_id", F.lower("region_label").alias("region"), "temp_mean", "temp_max", "temp_min")


def weather_daily(labelled: DataFrame) -> DataFrame:
    """Per date and region, the average of each temperature over the point rows."""
    return labelled.groupBy("date", "region").agg(
        F.avg("temp_mean").alias("temp_mean"), F.avg("temp_max").alias("temp_max"), F.avg("temp_min").alias("temp_min"))


def weather_epiweek(labelled: DataFrame) -> DataFrame:
    """Per region and ISO week, the average of each temperature over the raw point-days."""
    return labelled.groupBy("region", iso_epiweek("date").alias("epiweek")).agg(
        F.avg("temp_mean").alias("temp_mean_epiwk"),
        F.avg("temp_max").alias("temp_max_epiwk"),
        F.avg("temp_min").alias("temp_min_epiwk"),
    )


def weeks_in_order(weekly: DataFrame) -> DataFrame:
    """The weekly weather model with ``rnk``, its place in (epiweek, region) order."""
    return global_rank(weekly, [F.col("epiweek").asc(), F.col("region").asc()])


def flu_weekly(flu_stored: DataFrame, regions=settings.FLU_REGIONS) -> DataFrame:
    """Stored flu rows whose lower-cased region is in ``regions``; stored text is kept."""
    return flu_stored.filter(F.lower("region").isin(*[r.lower() for r in regions]))


def dim_epiweeks(spark: SparkSession, as_of: _dt.date = settings.CALENDAR_AS_OF,
                 weeks_back: int = settings.CALENDAR_WEEKS) -> DataFrame:
    """First and last day of each ISO week from ``as_of - weeks_back`` weeks to ``as_of``.

    The two end weeks are clipped to that range.
    """
    start = as_of - _dt.timedelta(weeks=weeks_back)
    days = spark.range(1).select(F.explode(F.sequence(lit_date(start), lit_date(as_of))).alias("d"))
    return days.groupBy(iso_epiweek("d").alias("epiweek")).agg(
        F.min("d").alias("start_date"), F.max("d").alias("end_date"))


def pm25_with_weather(daily: DataFrame, weather_by_day: DataFrame, region: str = "ca") -> DataFrame:
    """Daily PM2.5 per site with that date's regional temperatures, joined on the date alone.

    The weather side holds one row per date of one region, so its size is
    bounded by the calendar span and it is broadcast.
    """
    w = weather_by_day.filter(F.col("region") == region).select(
        F.col("date").alias("_wdate"), "temp_mean", "temp_max", "temp_min")
    return daily.join(F.broadcast(w), daily.measurement_date == w._wdate, "left").drop("_wdate")


FLU_WITH_WEATHER_COLUMNS = (
    "region", "epiweek", "week_start", "wili", "ili", "num_ili", "num_patients", "release_date",
    "temp_mean_epiwk", "temp_max_epiwk", "temp_min_epiwk",
)


def flu_with_weather(weekly_flu: DataFrame, weather_by_week: DataFrame,
                     regions=settings.FLU_REGIONS) -> DataFrame:
    """Flu rows of exactly ``regions`` (case-sensitive) with that week's average temperatures.

    The weekly weather side has one row per region and week, bounded by the
    calendar times the few labelled regions, and is broadcast.
    """
    f = weekly_flu.filter(F.col("region").isin(*regions))
    return f.join(F.broadcast(weather_by_week), ["region", "epiweek"], "left").select(*FLU_WITH_WEATHER_COLUMNS)


def build_models(weather_stored: DataFrame, flu_stored: DataFrame, pm25_stored: DataFrame,
                 spark: SparkSession, label: str = settings.DEFAULT_REGION_LABEL,
                 regions=settings.FLU_REGIONS, as_of: _dt.date = settings.CALENDAR_AS_OF,
                 weeks_back: int = settings.CALENDAR_WEEKS) -> dict[str, DataFrame]:
    """All eight models, keyed by name, as lazy DataFrames."""
    meas = pm25_measurements(pm25_stored)
    daily = pm25_daily(meas)
    labelled = filter_region_label(weather_stored, label)
    wd = weather_daily(labelled)
    we = weather_epiweek(labelled)
    fw = flu_weekly(flu_stored, regions)
    return {
        "pm25_measurements": meas,
        "pm25_daily": daily,
        "weather_daily": wd,
        "weather_epiweek": we,
        "flu_weekly": fw,
        "dim_epiweeks": dim_epiweeks(spark, as_of, weeks_back),
        "pm25_with_weather": pm25_with_weather(daily, wd, label.lower()),
        "flu_with_weather": flu_with_weather(fw, we, regions),
    }


MODEL_LAYERS = {
    "pm25_measurements": "silver", "pm25_daily": "silver", "weather_daily": "silver",
    "weather_epiweek": "silver", "flu_weekly": "silver", "dim_epiweeks": "silver",
    "pm25_with_weather": "gold", "flu_with_weather": "gold",
}
TABLE_MODELS = ("dim_epiweeks",)


def publish_models(spark: SparkSession, models: dict[str, DataFrame], table_root: str) -> DataFrame:
    """Publish each model under its name: the calendar as a table, the rest as views.

    A rebuild replaces every model.  Returns one row per model with its layer,
    kind and row count; the counts are aggregated lazily in one union.
    """
    published = {}
    for name, df in models.items():
        if name in TABLE_MODELS:
            path = f"{table_root.rstrip('/')}/{name}"
            df.write.mode("overwrite").parquet(path)
            spark.read.parquet(path).createOrReplaceTempView(name)
            published[name] = ("table", spark.table(name))
        else:
            df.createOrReplaceTempView(name)
            published[name] = ("view", spark.table(name))
    parts = [
        view.agg(F.count("*").alias("rows")).select(
            F.lit(name).alias("model"), F.lit(MODEL_LAYERS.get(name, "silver")).alias("layer"),
            F.lit(kind).alias("kind"), F.col("rows").cast("long"))
        for name, (kind, view) in published.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


QUALITY_CHECKS = {
    "pm25_measurements": [
        ("not_null", "sensor_id", None), ("not_null", "datetime_utc", None),
        ("not_null", "pm25_value", None), ("non_negative", "pm25_value", None),
    ],
    "pm25_daily": [
        ("not_null", "measurement_date", None), ("not_null", "location_id", None),
        ("not_null", "pm25_avg", None), ("non_negative", "pm25_avg", None),
    ],
    "flu_with_weather": [
        ("not_null", "epiweek", None), ("non_negative", "wili", None), ("non_negative", "ili", None),
        ("accepted_values", "region", settings.FLU_REGIONS),
    ],
    "pm25_with_weather": [
        ("not_null", "measurement_date", None), ("not_null", "location_id", None),
        ("non_negative", "pm25_avg", None),
    ],
}
UNIQUE_CHECKS = {"pm25_daily": "measurement_date,location_id"}


def quality_report(models: dict[str, DataFrame]) -> DataFrame:
    """Failure count of each of the sixteen declared checks, with ``passed``."""
    from envseries.operators.quality import failure_counts, unique_failures

    parts = [failure_counts(name, models[name], checks) for name, checks in QUALITY_CHECKS.items()]
    parts += [unique_failures(name, models[name], cols) for name, cols in UNIQUE_CHECKS.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("failures") == 0)


# Reference SQL (DuckDB) for the models, over views named after the stored tables.
PM25_MEASUREMENTS_SQL = """
SELECT sensor_id, location_id,
       CASE WHEN location_name IS NULL THEN NULL ELSE
         array_to_string(list_transform(string_split(location_name, ' '),
           lambda w: upper(substr(w, 1, 1)) || lower(substr(w, 2))), ' ') END AS location_name,
       latitude, longitude, value AS pm25_value, unit, datetime_utc,
       CAST(timezone('UTC', datetime_utc) AS DATE) AS measurement_date
FROM pm25_stored WHERE datetime_utc IS NOT NULL
"""

PM25_DAILY_SQL = f"""
WITH m AS ({PM25_MEASUREMENTS_SQL})
SELECT measurement_date, location_id, min(location_name) AS location_name,
       min(latitude) AS latitude, min(longitude) AS longitude,
       avg(pm25_value) AS pm25_avg, max(pm25_value) AS pm25_max, min(pm25_value) AS pm25_min,
       min(unit) AS unit
FROM m GROUP BY measurement_date, location_id
"""

FILTER_REGION_LABEL_SQL = """
SELECT date, point_id, lower(region_label) AS region, temp_mean, temp_max, temp_min
FROM weather_stored WHERE upper(region_label) = 'CA'
"""

WEATHER_DAILY_SQL = f"""
SELECT date, region, avg(temp_mean) AS temp_mean, avg(temp_max) AS temp_max, avg(temp_min) AS temp_min
FROM ({FILTER_REGION_LABEL_SQL}) GROUP BY date, region
"""

WEATHER_EPIWEEK_SQL = f"""
SELECT region, CAST(isoyear(date) * 100 + week(date) AS BIGINT) AS epiweek,
       avg(temp_mean) AS temp_mean_epiwk, avg(temp_max) AS temp_max_epiwk, avg(temp_min) AS temp_min_epiwk
FROM ({FILTER_REGION_LABEL_SQL}) GROUP BY ALL
"""

WEEKS_IN_ORDER_SQL = f"""
SELECT *, row_number() OVER (ORDER BY epiweek, region) AS rnk FROM ({WEATHER_EPIWEEK_SQL})
"""

FLU_WEEKLY_SQL = """
SELECT * FROM flu_stored WHERE lower(region) IN ('ca', 'state:ca')
"""

PM25_WITH_WEATHER_SQL = f"""
SELECT d.*, w.temp_mean, w.temp_max, w.temp_min
FROM ({PM25_DAILY_SQL}) d
LEFT JOIN (SELECT * FROM ({WEATHER_DAILY_SQL}) WHERE region = 'ca') w ON d.measurement_date = w.date
"""

FLU_WITH_WEATHER_SQL = f"""
SELECT f.region, f.epiweek, f.week_start, f.wili, f.ili, f.num_ili, f.num_patients, f.release_date,
       w.temp_mean_epiwk, w.temp_max_epiwk, w.temp_min_epiwk
FROM ({FLU_WEEKLY_SQL}) f
LEFT JOIN ({WEATHER_EPIWEEK_SQL}) w ON f.region = w.region AND f.epiweek = w.epiweek
WHERE f.region IN ('ca', 'state:ca')
"""

DIM_EPIWEEKS_SQL = """
SELECT CAST(yearweek(CAST(d AS DATE)) AS BIGINT) AS epiweek, CAST(min(d) AS DATE) AS start_date,
       CAST(max(d) AS DATE) AS end_date
FROM generate_series(TIMESTAMP '2024-12-31' - INTERVAL 2184 DAY, TIMESTAMP '2024-12-31', INTERVAL 1 DAY) s(d)
GROUP BY 1
"""

CHECK_NOT_NULL_SQL = f"SELECT * FROM ({PM25_MEASUREMENTS_SQL}) WHERE pm25_value IS NULL"

CHECK_NON_NEGATIVE_SQL = f"SELECT pm25_value AS value FROM ({PM25_MEASUREMENTS_SQL}) WHERE pm25_value < 0"

CHECK_ACCEPTED_VALUES_SQL = """
SELECT unit, count(*) AS n FROM pm25_stored WHERE unit IS NOT NULL AND unit NOT IN ('µg/m³') GROUP BY unit
"""

CHECK_UNIQUE_COMBINATION_SQL = """
SELECT sensor_id, location_id, datetime_utc, count(*) AS n FROM pm25_stored
GROUP BY sensor_id, location_id, datetime_utc HAVING count(*) > 1
"""

QUALITY_REPORT_SQL = f"""
WITH m AS ({PM25_MEASUREMENTS_SQL}), d AS ({PM25_DAILY_SQL}), f AS ({FLU_WITH_WEATHER_SQL}),
g AS ({PM25_WITH_WEATHER_SQL}),
c AS (
  SELECT 'pm25_measurements' AS model, 'not_null' AS check_name, 'sensor_id' AS column_name, count_if(sensor_id IS NULL) AS failures FROM m
  UNION ALL SELECT 'pm25_measurements', 'not_null', 'datetime_utc', count_if(datetime_utc IS NULL) FROM m
  UNION ALL SELECT 'pm25_measurements', 'not_null', 'pm25_value', count_if(pm25_value IS NULL) FROM m
  UNION ALL SELECT 'pm25_measurements', 'non_negative', 'pm25_value', count_if(pm25_value < 0) FROM m
  UNION ALL SELECT 'pm25_daily', 'not_null', 'measurement_date', count_if(measurement_date IS NULL) FROM d
  UNION ALL SELECT 'pm25_daily', 'not_null', 'location_id', count_if(location_id IS NULL) FROM d
  UNION ALL SELECT 'pm25_daily', 'not_null', 'pm25_avg', count_if(pm25_avg IS NULL) FROM d
  UNION ALL SELECT 'pm25_daily', 'non_negative', 'pm25_avg', count_if(pm25_avg < 0) FROM d
  UNION ALL SELECT 'pm25_daily', 'unique_combination', 'measurement_date,location_id',
    (SELECT count(*) FROM (SELECT 1 FROM d GROUP BY measurement_date, location_id HAVING count(*) > 1))
  UNION ALL SELECT 'flu_with_weather', 'not_null', 'epiweek', count_if(epiweek IS NULL) FROM f
  UNION ALL SELECT 'flu_with_weather', 'non_negative', 'wili', count_if(wili < 0) FROM f
  UNION ALL SELECT 'flu_with_weather', 'non_negative', 'ili', count_if(ili < 0) FROM f
  UNION ALL SELECT 'flu_with_weather', 'accepted_values', 'region',
    count_if(region IS NOT NULL AND region NOT IN ('ca', 'state:ca')) FROM f
  UNION ALL SELECT 'pm25_with_weather', 'not_null', 'measurement_date', count_if(measurement_date IS NULL) FROM g
  UNION ALL SELECT 'pm25_with_weather', 'not_null', 'location_id', count_if(location_id IS NULL) FROM g
  UNION ALL SELECT 'pm25_with_weather', 'non_negative', 'pm25_avg', count_if(pm25_avg < 0) FROM g)
SELECT model, check_name, column_name, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM c
"""
