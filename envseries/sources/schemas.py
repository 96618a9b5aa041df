"""Schemas, merge keys and partition layouts of the stored tables."""

from __future__ import annotations

from pyspark.sql import types as T

WEATHER_SCHEMA = T.StructType([
    T.StructField("date", T.DateType(), False),
    T.StructField("region_label", T.StringType(), False),
    T.StructField("point_id", T.StringType(), False),
    T.StructField("lat", T.DoubleType(), False),
    T.StructField("lon", T.DoubleType(), False),
    T.StructField("temp_min", T.DoubleType()),
    T.StructField("temp_max", T.DoubleType()),
    T.StructField("temp_mean", T.DoubleType()),
    T.StructField("inserted_at", T.TimestampType(), False),
    T.StructField("source_url", T.StringType()),
    T.StructField("chunk_start", T.DateType()),
    T.StructField("chunk_end", T.DateType()),
])
WEATHER_KEY = ("date", "point_id")
WEATHER_COLUMNS = tuple(f.name for f in WEATHER_SCHEMA.fields)

FLU_SCHEMA = T.StructType([
    T.StructField("region", T.StringType(), False),
    T.StructField("epiweek", T.LongType(), False),
    T.StructField("week_start", T.DateType(), False),
    T.StructField("wili", T.DoubleType()),
    T.StructField("ili", T.DoubleType()),
    T.StructField("num_ili", T.LongType()),
    T.StructField("num_patients", T.LongType()),
    T.StructField("release_date", T.TimestampType()),
    T.StructField("source_url", T.StringType()),
    T.StructField("chunk_start", T.LongType()),
    T.StructField("chunk_end", T.LongType()),
    T.StructField("inserted_at", T.TimestampType(), False),
])
FLU_KEY = ("region", "epiweek")
FLU_COLUMNS = tuple(f.name for f in FLU_SCHEMA.fields)

PM25_SCHEMA = T.StructType([
    T.StructField("sensor_id", T.LongType()),
    T.StructField("location_id", T.LongType()),
    T.StructField("location_name", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("unit", T.StringType()),
    T.StructField("datetime_utc", T.TimestampType()),
])
PM25_KEY = ("sensor_id", "location_id", "datetime_utc")
PM25_COLUMNS = tuple(f.name for f in PM25_SCHEMA.fields)

PM25_STAGING_SCHEMA = T.StructType([
    T.StructField("SensorId", T.LongType()),
    T.StructField("LocationId", T.LongType()),
    T.StructField("LocationName", T.StringType()),
    T.StructField("Lat", T.DoubleType()),
    T.StructField("Lon", T.DoubleType()),
    T.StructField("Value", T.DoubleType()),
    T.StructField("Unit", T.StringType()),
    T.StructField("DateTimeUTC", T.StringType()),
])

# Landed replies: request columns, then status, body, source_url and arrival.
_ENVELOPE = [
    T.StructField("status", T.IntegerType(), False),
    T.StructField("body", T.StringType()),
    T.StructField("source_url", T.StringType()),
    T.StructField("arrival", T.LongType(), False),
]
WEATHER_LANDED_SCHEMA = T.StructType([
    T.StructField("point_id", T.StringType(), False),
    T.StructField("region_label", T.StringType(), False),
    T.StructField("lat", T.DoubleType(), False),
    T.StructField("lon", T.DoubleType(), False),
    T.StructField("chunk_start", T.DateType(), False),
    T.StructField("chunk_end", T.DateType(), False),
    *_ENVELOPE,
])
FLU_LANDED_SCHEMA = T.StructType([
    T.StructField("region", T.StringType(), False),
    T.StructField("chunk_start", T.LongType(), False),
    T.StructField("chunk_end", T.LongType(), False),
    *_ENVELOPE,
])
LOCATION_PAGES_SCHEMA = T.StructType([
    T.StructField("bbox_id", T.StringType(), False),
    T.StructField("page", T.IntegerType(), False),
    *_ENVELOPE,
])
SENSOR_PAGES_SCHEMA = T.StructType([T.StructField("location_id", T.LongType(), False), *_ENVELOPE])
READING_PAGES_SCHEMA = T.StructType([
    T.StructField("sensor_id", T.LongType(), False),
    T.StructField("date_from", T.TimestampType(), False),
    T.StructField("date_to", T.TimestampType(), False),
    *_ENVELOPE,
])
LATEST_PAGES_SCHEMA = T.StructType([T.StructField("location_id", T.LongType(), False), *_ENVELOPE])

LANDED_SCHEMAS = {
    "weather_landed": WEATHER_LANDED_SCHEMA,
    "flu_landed": FLU_LANDED_SCHEMA,
    "aq_location_pages": LOCATION_PAGES_SCHEMA,
    "aq_sensor_pages": SENSOR_PAGES_SCHEMA,
    "aq_reading_pages": READING_PAGES_SCHEMA,
    "aq_latest_pages": LATEST_PAGES_SCHEMA,
}

# Declared shape of a flu reply: records keep their fields as text.
FLU_BODY_SCHEMA = T.StructType([
    T.StructField("epidata", T.ArrayType(T.StructType([
        T.StructField(name, T.StringType())
        for name in ("epiweek", "wili", "ili", "num_ili", "num_patients", "release_date")
    ]))),
])
