"""Edge cases on small rows built here; all replies and readings below are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from envseries.functions.calendar import parse_iso_utc
from envseries.functions.json_paths import is_json_object
from envseries.operators.latest import top_per_key
from envseries.operators.upsert import merge_rows
from envseries.plans import flu as flu_plan
from envseries.plans import ingest as ing
from envseries.plans import models as m
from envseries.session import new_work_dir
from envseries.sources import replies as rp
from envseries.sources.schemas import (
    FLU_LANDED_SCHEMA, FLU_SCHEMA, PM25_SCHEMA, READING_PAGES_SCHEMA, WEATHER_LANDED_SCHEMA,
)

D = dt.date
UTC = dt.timezone.utc
AS_OF = dt.datetime(2024, 12, 31, 9, 0, tzinfo=UTC)


def flu_reply(spark, records, region="ca", start=202401, end=202410, arrival=1, status=200, result=1):
    body = json.dumps({"result": result, "message": "ok", "epidata": records})
    return spark.createDataFrame([(region, start, end, status, body, "u", arrival)], FLU_LANDED_SCHEMA)


def test_flu_counts_rates_and_release_parsing(spark):
    recs = [{"epiweek": 202318, "num_ili": "41.000", "num_patients": " 3070 ", "wili": "\t2.75", "ili": 1e-1, "release_date": "05/12/2023"},
            {"epiweek": "202319", "num_ili": "41.0000001", "num_patients": "many", "wili": "Infinity", "release_date": "\n2023-05-19"},
            {"epiweek": "202320", "num_patients": 0, "release_date": "2023-05-26T06:30z"}]
    landed = flu_reply(spark, recs, region="nv", start=202318, end=202320)
    rows = {r.epiweek: r for r in flu_plan.flu_coerce_types(rp.flu_payload_rows(landed)).collect()}
    assert [(r.num_ili, r.num_patients, r.wili, r.ili) for _, r in sorted(rows.items())] == [
        (41, 3070, 2.75, 0.1), (None, None, None, None), (None, 0, None, None)]
    assert [r.release_date for _, r in sorted(rows.items())] == [
        dt.datetime(2023, 5, 12), dt.datetime(2023, 5, 19), dt.datetime(2023, 5, 26, 6, 30)]


def test_flu_reply_with_result_minus_two_is_not_usable(spark):
    landed = flu_reply(spark, [{"epiweek": "202401"}], result=-2)
    assert rp.flu_payload_rows(landed).count() == 0
    assert not rp.with_usable(landed, "flu_landed").first().usable


def test_undated_release_wins_then_later_arrival(spark):
    def recs(rel):
        return [{"epiweek": "202401", "wili": "1", "release_date": rel}]

    landed = flu_reply(spark, recs("2024-01-02"), arrival=1).unionByName(
        flu_reply(spark, recs(None), arrival=2)).unionByName(flu_reply(spark, recs("2024-01-09"), arrival=3))
    latest = flu_plan.latest_release(flu_plan.flu_clip_to_chunk(flu_plan.flu_coerce_types(rp.flu_payload_rows(landed))))
    row = latest.first()
    assert latest.count() == 1 and row.release_date is None and row.arrival == 2


def test_flu_clip_rejects_weeks_that_do_not_exist_or_lie_outside(spark):
    recs = [{"epiweek": "202153"}, {"epiweek": "202411"}, {"epiweek": None}, {"epiweek": "202405"}]
    landed = flu_reply(spark, recs, start=202101, end=202410)
    clipped = flu_plan.flu_clip_to_chunk(flu_plan.flu_coerce_types(rp.flu_payload_rows(landed))).collect()
    assert [(r.epiweek, r.week_start) for r in clipped] == [(202405, D(2024, 1, 29))]


def weather_reply(spark, daily, arrival=1, status=200, start=D(2024, 1, 1), end=D(2024, 1, 2)):
    body = json.dumps({"latitude": 41.25, "longitude": -119.5, "daily": daily})
    return spark.createDataFrame([("ap", "CA", 41.25, -119.5, start, end, status, body, "u", arrival)],
                                 WEATHER_LANDED_SCHEMA)


def test_weather_reply_shapes(spark):
    ok = weather_reply(spark, {"time": ["2023-07-30", "2023-07-31", "2023-08-01"], "temperature_2m_min": [16.5, None, 18],
                               "temperature_2m_mean": [None, None, 24.25], "temperature_2m_max": [33, 35.5, None]})
    rows = sorted(rp.weather_payload_rows(ok).collect(), key=lambda r: r.date)
    assert [(r.date, r.temp_min, r.temp_mean, r.temp_max) for r in rows] == [
        (D(2023, 7, 30), 16.5, None, 33.0), (D(2023, 7, 31), None, None, 35.5), (D(2023, 8, 1), 18.0, 24.25, None)]
    absent = weather_reply(spark, {"time": ["2024-01-01"], "temperature_2m_max": [3]})
    assert [(r.temp_max, r.temp_min, r.temp_mean) for r in rp.weather_payload_rows(absent).collect()] == [(3.0, None, None)]
    ragged = weather_reply(spark, {"time": ["2024-01-01", "2024-01-02"], "temperature_2m_max": [3]})
    assert rp.weather_payload_rows(ragged).count() == 0
    assert rp.weather_replies(ragged).first().ragged
    truncated = weather_reply(spark, {"time": ["2024-01-01"]}).withColumn("body", F.lit('{"daily": {"time": ['))
    assert rp.weather_payload_rows(truncated).count() == 0
    no_time = weather_reply(spark, {"temperature_2m_max": [1]})
    assert rp.weather_payload_rows(no_time).count() == 0


def test_time_pick_skips_empty_and_numeric_values(spark):
    el = {"value": 1.0, "datetime": {"utc": ""}, "time": 1700000000, "date": {"iso": "2024-12-23T12:04:27Z"}}
    body = json.dumps({"results": [el]})
    pages = spark.createDataFrame([(7, AS_OF - dt.timedelta(days=30), AS_OF, 200, body, "u", 1)], READING_PAGES_SCHEMA)
    row = rp.measurement_rows(pages).first()
    assert row.time_text == "2024-12-23T12:04:27Z"
    assert row.ts == dt.datetime(2024, 12, 23, 12, 4, 27)


def _readings(spark, items, arrival):
    body = json.dumps({"results": items})
    return spark.createDataFrame([(7, AS_OF - dt.timedelta(hours=720), AS_OF, 200, body, "u", arrival)],
                                 READING_PAGES_SCHEMA)


def test_top_per_key_with_null_order_values(spark):
    df = spark.createDataFrame([("a", None, 1), ("a", 5, 2), ("b", None, 3), ("b", None, 4)], "k string, o int, v int")
    got = {r.k: r.v for r in top_per_key(df, ["k"], [F.col("o"), F.col("v")]).collect()}
    assert got == {"a": 2, "b": 4}


def test_merge_replaces_every_copy_and_keeps_null_keys(spark):
    target = spark.createDataFrame([(1, "x", 1.0), (1, "x", 2.0), (None, "x", 3.0), (2, "y", 4.0)],
                                   "k long, s string, v double")
    batch = spark.createDataFrame([(1, "x", None), (None, "x", 9.0), (3, "z", 5.0)], "k long, s string, v double")
    got = sorted(merge_rows(target, batch, ["k", "s"]).collect(), key=repr)
    assert sorted(map(tuple, got), key=repr) == sorted(
        [(1, "x", None), (None, "x", 3.0), (None, "x", 9.0), (2, "y", 4.0), (3, "z", 5.0)], key=repr)
    again = merge_rows(merge_rows(target, batch, ["k", "s"]), batch, ["k", "s"])
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(map(tuple, got), key=repr)


def test_state_ca_rows_are_kept_with_null_temperatures(spark):
    flu = spark.createDataFrame([("ca", 202401), ("state:ca", 202401), ("CA", 202401)], "region string, epiweek long")
    flu = flu.select("*", *[F.lit(None).cast(t).alias(c) for c, t in (
        ("week_start", "date"), ("wili", "double"), ("ili", "double"), ("num_ili", "long"), ("num_patients", "long"),
        ("release_date", "timestamp"))])
    weekly = spark.createDataFrame([("ca", 202401, 10.0, 15.0, 5.0)],
                                   "region string, epiweek long, temp_mean_epiwk double, temp_max_epiwk double, temp_min_epiwk double")
    got = {r.region: r.temp_mean_epiwk for r in m.flu_with_weather(m.flu_weekly(flu), weekly).collect()}
    assert got == {"ca": 10.0, "state:ca": None}


def test_null_values_pass_non_negative_and_accepted_checks(spark):
    from envseries.operators.quality import check_accepted_values, check_non_negative
    df = spark.createDataFrame([(None, None), (0.0, "µg/m³"), (-1.0, "ug/m3")], "v double, unit string")
    assert [r.value for r in check_non_negative(df, "v").collect()] == [-1.0]
    assert [(r.unit, r.n) for r in check_accepted_values(df, "unit", ["µg/m³"]).collect()] == [("ug/m3", 1)]


def test_only_a_single_json_object_is_usable(spark):
    bodies = ['{"a":1}', ' {"a":{}} \n', '{"a":1} junk }', '{"a":1} {"b":2}', '{"a":1},{"b":2}', '[{"a":1}]', '{"a":', "", None]
    rows = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "i int, body string")
    assert [r.i for r in rows.filter(is_json_object(F.col("body"))).orderBy("i").collect()] == [0, 1]


def test_times_without_seconds_and_with_a_small_z(spark):
    times = ["2024-12-01T20:30Z", "2024-12-01T20:30+05:00", "2024-12-01 20:30", "2024-12-01T20:30:15z", "2024-12-01T20Z"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(times)], "i int, t string").orderBy("i")
    assert [r[0] for r in rows.select(F.date_format(parse_iso_utc("t"), "HH:mm:ss")).collect()] == ["20:30:00", "15:30:00", "20:30:00", "20:30:15", None]


def test_merge_keeps_stored_repeats_of_null_keys(spark):
    stored = spark.createDataFrame([(None, 1.0), (None, 1.0), (2, 5.0)], "k long, v double")
    batch = spark.createDataFrame([(None, 1.0), (None, 7.0)], "k long, v double")
    got = merge_rows(stored, batch, ["k"])
    assert sorted(map(tuple, got.collect()), key=repr) == [(2, 5.0), (None, 1.0), (None, 1.0), (None, 7.0)]


def test_tables_start_empty_and_keep_one_row_per_week(spark):
    empty = spark.createDataFrame([], FLU_SCHEMA)
    path = ing.create_flu_table(empty, new_work_dir(spark, "flu"))
    assert ing.read_flu_table(spark, path).count() == 0
    row = dict.fromkeys(empty.columns) | {"region": "nv", "epiweek": 202318, "inserted_at": AS_OF}
    for day, rate in ((D(2023, 5, 2), 1.5), (D(2023, 5, 1), 2.5)):
        batch = spark.createDataFrame([tuple((row | {"week_start": day, "wili": rate}).values())], FLU_SCHEMA)
        ing.upsert_flu_table(spark, path, batch)
    assert [(r.week_start, r.wili) for r in ing.read_flu_table(spark, path).collect()] == [(D(2023, 5, 1), 2.5)]


def test_readings_without_a_time_survive_a_merge(spark):
    row = dict.fromkeys(PM25_SCHEMA.names) | {"sensor_id": 4, "location_id": 9}
    stored, new = (spark.createDataFrame([tuple((row | {"value": v}).values())], PM25_SCHEMA) for v in (3.0, 8.0))
    path = ing.create_pm25_table(stored, new_work_dir(spark, "pm25"))
    ing.upsert_pm25_table(spark, path, new)
    assert sorted(r.value for r in ing.read_pm25_table(spark, path).collect()) == [3.0, 8.0]
