"""Landed HTTP replies: which are usable, and the rows inside them.

A landed table has the request columns, then ``status``, ``body`` (the reply
text, possibly NULL, truncated or not JSON), ``source_url`` and ``arrival``
(landing order).  Each function flattens the nested JSON of many replies at
once; list positions become explicit ``pos`` columns so later steps never rely
on row order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from envseries import settings
from envseries.functions.calendar import parse_iso_utc
from envseries.functions.json_paths import (
    is_json_object, pick_timestamp, vget, vinteger, vnumber, vstring, vtype,
)
from envseries.functions.text import non_empty, region_code
from envseries.sources.schemas import FLU_BODY_SCHEMA


def usable(status: Column, body: Column, *, need_result_one: bool = False) -> Column:
    """HTTP success and a body that is one JSON object; for flu also ``result`` = 1."""
    ok = status.between(200, 299) & F.coalesce(is_json_object(body), F.lit(False))
    if need_result_one:
        v = F.try_parse_json(body)
        t = vtype(v, "result")
        numeric = t.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | t.startswith("DECIMAL")
        ok = ok & F.coalesce(numeric & (vget(v, "result", "double") == 1.0), F.lit(False))
    return ok


def with_usable(landed: DataFrame, feed: str) -> DataFrame:
    return landed.withColumn(
        "usable", usable(F.col("status"), F.col("body"), need_result_one=(feed == "flu_landed"))
    )


def scan_payloads(landed_tables: dict[str, DataFrame]) -> DataFrame:
    """One row per landed reply of every feed with its ``usable`` flag."""
    parts = [
        with_usable(df, feed).select(F.lit(feed).alias("feed"), "arrival", "status", "usable")
        for feed, df in landed_tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _usable_parsed(landed: DataFrame, feed: str) -> DataFrame:
    return with_usable(landed, feed).filter("usable").withColumn("v", F.try_parse_json("body"))


_METRICS = ("temperature_2m_max", "temperature_2m_min", "temperature_2m_mean")


def weather_replies(landed: DataFrame) -> DataFrame:
    """Usable weather replies with their daily arrays and a ``ragged`` flag.

    A reply is ragged when a metric array is present but its length differs
    from that of ``daily.time``; such a reply counts as failed.
    """
    df = _usable_parsed(landed, "weather_landed")
    df = df.withColumn("time_arr", vget(F.col("v"), "daily.time", "array<string>"))
    for m in _METRICS:
        df = df.withColumn(m, vget(F.col("v"), f"daily.{m}", "array<double>"))
    ragged = F.lit(False)
    for m in _METRICS:
        ragged = ragged | F.coalesce(F.size(m) != F.size("time_arr"), F.lit(False))
    return df.withColumn("ragged", F.col("time_arr").isNotNull() & ragged).drop("v", "body")


def weather_payload_rows(landed: DataFrame) -> DataFrame:
    """One row per day of each usable, non-ragged weather reply."""
    return weather_days(weather_replies(landed).filter(~F.col("ragged")))


def weather_days(df: DataFrame) -> DataFrame:
    """One row per position of ``daily.time`` of already-parsed weather replies."""
    return df.select(
        "*", F.posexplode("time_arr").alias("pos", "time_text")
    ).select(
        "arrival", F.col("pos").cast("int").alias("pos"),
        F.col("time_text").try_cast("date").alias("date"),
        "point_id", "region_label", "lat", "lon",
        F.get("temperature_2m_max", F.col("pos")).alias("temp_max"),
        F.get("temperature_2m_min", F.col("pos")).alias("temp_min"),
        F.get("temperature_2m_mean", F.col("pos")).alias("temp_mean"),
        "source_url", "chunk_start", "chunk_end",
    )


def flu_payload_rows(landed: DataFrame) -> DataFrame:
    """One row per ``epidata`` record of each usable flu reply, fields kept as text.

    ``region`` is the requested region, trimmed and lower-cased; the record's
    own region is ignored.
    """
    return flu_records(with_usable(landed, "flu_landed").filter("usable"))


def flu_records(df: DataFrame) -> DataFrame:
    """Explode the records of usable flu replies."""
    df = df.withColumn("j", F.from_json("body", FLU_BODY_SCHEMA))
    return df.select(
        "arrival", region_code("region").alias("region"), "chunk_start", "chunk_end", "source_url",
        F.posexplode("j.epidata").alias("pos", "r"),
    ).select(
        "arrival", F.col("pos").cast("int").alias("pos"), "region",
        "r.epiweek", "r.wili", "r.ili", "r.num_ili", "r.num_patients", "r.release_date",
        "chunk_start", "chunk_end", "source_url",
    )


def _results(df: DataFrame, *keep: str, with_time: bool = False) -> DataFrame:
    """One row per element of ``results`` with its 0-based ``pos``.

    With ``with_time`` the time text of each element is picked inside the
    array transform, before the explode, so later filters on the parsed time
    cannot inline the twenty-path pick into their own expressions.
    """
    arr = vget(F.col("v"), "results", "array<variant>")
    if with_time:
        arr = F.transform(arr, lambda el: F.struct(el.alias("el"), pick_timestamp(el).alias("time_text")))
        return df.select(*keep, F.posexplode(arr).alias("pos", "_e")).select(
            *keep, F.col("pos").cast("int").alias("pos"), F.col("_e.el").alias("el"), F.col("_e.time_text").alias("time_text"))
    return df.select(
        *keep, F.posexplode(arr).alias("pos", "el")
    ).withColumn("pos", F.col("pos").cast("int"))


def location_rows(pages: DataFrame) -> DataFrame:
    """One row per listed site of each usable location page."""
    df = _results(_usable_parsed(pages, "aq_location_pages"), "arrival", "bbox_id", "page")
    el = F.col("el")
    return df.select(
        "arrival", "pos", "bbox_id", "page",
        vinteger(el, "id").alias("location_id"),
        F.coalesce(vget(el, "name", "string"), F.lit("")).alias("name"),
        vget(el, "coordinates.latitude", "double").alias("latitude"),
        vget(el, "coordinates.longitude", "double").alias("longitude"),
    )


def _nonzero(c: Column) -> Column:
    return F.when(c != 0, c)


def sensor_rows(pages: DataFrame) -> DataFrame:
    """One row per sensor of each usable sensor page, parameter spellings resolved."""
    df = _results(_usable_parsed(pages, "aq_sensor_pages"), "arrival", "location_id")
    el = F.col("el")
    return df.select(
        "arrival", "pos", "location_id",
        vget(el, "id", "long").alias("sensor_id"),
        F.coalesce(
            _nonzero(vget(el, "parameter_id", "long")),
            _nonzero(vget(el, "parameter.id", "long")),
            _nonzero(vget(el, "parameterId", "long")),
        ).alias("parameter_id"),
        vget(el, "parameter_id", "long").alias("flat_parameter_id"),
        F.coalesce(
            non_empty(vget(el, "parameter.code", "string")),
            non_empty(vget(el, "parameterCode", "string")),
        ).alias("parameter_code"),
        F.coalesce(
            non_empty(vget(el, "unit", "string")),
            non_empty(vget(el, "parameter.preferredUnit", "string")),
            non_empty(vget(el, "parameter.unit", "string")),
        ).alias("unit_hint"),
    )


def _reading_columns(el: Column) -> list[Column]:
    return [
        vnumber(el, "value").alias("value"),
        F.coalesce(non_empty(vget(el, "unit", "string")), vget(el, "parameter.units", "string")).alias("unit"),
        F.col("time_text"),
    ]


def _with_ts(df: DataFrame) -> DataFrame:
    """Add ``ts`` parsed from ``time_text`` in its own projection, so the path pick runs once."""
    return df.withColumn("ts", parse_iso_utc("time_text"))


def measurement_rows(pages: DataFrame) -> DataFrame:
    """One row per measurement of each usable reading page: value, unit and time."""
    df = _results(_usable_parsed(pages, "aq_reading_pages"), "arrival", "sensor_id", "date_from", "date_to",
                  with_time=True)
    return _with_ts(df.select("arrival", "pos", "sensor_id", "date_from", "date_to", *_reading_columns(F.col("el"))))


def measurement_time_texts(pages: DataFrame) -> DataFrame:
    """``arrival``, ``pos`` and picked ``time_text`` of each element of usable pages."""
    df = _results(_usable_parsed(pages, "aq_reading_pages"), "arrival", with_time=True)
    return df.select("arrival", "pos", "time_text")


def latest_first_items(pages: DataFrame) -> DataFrame:
    """Per site, element 0 of its usable latest page with the largest arrival, with PM2.5 flag."""
    df = _usable_parsed(pages, "aq_latest_pages")
    newest = df.groupBy("location_id").agg(F.max("arrival").alias("arrival"))
    df = df.join(newest, ["location_id", "arrival"], "left_semi")
    first = _results(df, "location_id", "arrival", with_time=True).filter(F.col("pos") == 0)
    el = F.col("el")
    pid = F.coalesce(_nonzero(vget(el, "parameter_id", "long")), vget(el, "parameter.id", "long"))
    code = F.lower(vget(el, "parameter.code", "string"))
    is_pm25 = F.coalesce(pid == settings.PM25_PARAMETER_ID, F.lit(False)) | F.coalesce(
        code.isin(*settings.PM25_CODES), F.lit(False))
    return _with_ts(first.select("location_id", "arrival", is_pm25.alias("is_pm25"), *_reading_columns(el)))


__all__ = [
    "usable", "with_usable", "scan_payloads", "weather_replies", "weather_payload_rows",
    "flu_payload_rows", "location_rows", "sensor_rows", "measurement_rows",
    "measurement_time_texts", "latest_first_items", "vstring",
]
