"""Nightly loads into tables that persist. All replies are made up for these tests."""

from __future__ import annotations

import datetime as dt
import json

from envseries.plans import ingest as ing
from envseries.plans import nightly, reports
from envseries.session import new_work_dir
from envseries.sources.schemas import FLU_LANDED_SCHEMA, PM25_SCHEMA, WEATHER_LANDED_SCHEMA, WEATHER_SCHEMA

D = dt.date
UTC = dt.timezone.utc
NIGHTS = tuple(dt.datetime(2023, 5, n, 9, tzinfo=UTC) for n in (1, 2, 3))


def weather_reply(arrival, point, days, temps, status=200):
    body = json.dumps({"daily": {"time": days, "temperature_2m_max": temps}})
    return (point, "CA", 1.0, 2.0, D(2023, 4, 1), D(2023, 4, 30), status, body, "u", arrival)


def flu_reply(arrival, region, week, result=1):
    body = json.dumps({"result": result, "epidata": [{"epiweek": week, "wili": 1.5, "release_date": "2023-04-20"}]})
    return (region, 202301, 202320, 200, body, "u", arrival)


def readings(spark, as_of):
    """One sensor reports anew each night; the other repeats its only reading."""
    rows = [(1, 10, "a", 0.0, 0.0, 5.0, "x", as_of), (2, 10, "a", 0.0, 0.0, 6.0, "x", NIGHTS[0])]
    return spark.createDataFrame(rows, PM25_SCHEMA)


def run(spark, tables):
    weather = spark.createDataFrame([
        weather_reply(11, "p", ["2023-04-01", "2023-04-02"], [1.0, 2.0]),
        weather_reply(12, "p", ["2023-04-02", "2023-04-03"], [7.0, 8.0]),
        weather_reply(13, "q", ["2023-04-01"], [1.0, 2.0]),
    ], WEATHER_LANDED_SCHEMA)
    flu = spark.createDataFrame([flu_reply(5, " CA", 202310), flu_reply(6, "ca", 202310), flu_reply(7, "ca", 202311, -2)],
                                FLU_LANDED_SCHEMA)
    return nightly.nightly_runs(spark, weather, flu, lambda as_of: readings(spark, as_of), tables, NIGHTS)


def tables_of(spark, tables):
    feeds = (nightly.WEATHER, nightly.FLU, nightly.PM25)
    return {f.name: sorted(map(repr, f.read(spark, f.create(spark.createDataFrame([], f.schema), f"{tables}/{f.name}"))
                               .drop("inserted_at").collect())) for f in feeds}


def test_three_nights_from_empty_tables(spark):
    tables = new_work_dir(spark, "nights")
    assert sorted(map(tuple, run(spark, tables).collect())) == [
        (1, "flu", "ca", 1, 0, 1, 0, 1),
        (1, "pm25", "1", None, None, 1, 0, 1),
        (1, "pm25", "2", None, None, 1, 0, 1),
        (1, "weather", "p", 1, 0, 2, 0, 2),
        (2, "flu", "ca", 1, 0, 0, 1, 1),
        (2, "pm25", "1", None, None, 1, 0, 2),
        (2, "pm25", "2", None, None, 0, 1, 1),
        (2, "weather", "p", 1, 0, 1, 1, 3),
        (3, "flu", "ca", 1, 1, 0, 0, 1),
        (3, "pm25", "1", None, None, 1, 0, 3),
        (3, "pm25", "2", None, None, 0, 1, 1),
        (3, "weather", "q", 1, 1, 0, 0, 0),
    ]
    failed = spark.read.parquet(f"{tables}/weather-reports/failed_windows").collect()
    assert [(r.point_id, r.run_ts.day) for r in failed] == [("q", 3)]
    assert spark.read.parquet(f"{tables}/flu-reports/failed_chunks").count() == 1
    before = tables_of(spark, tables)
    again = run(spark, tables)
    assert again.filter("rows_inserted > 0").count() == 0
    assert tables_of(spark, tables) == before


def test_a_second_fill_builds_on_the_first_and_reports(spark):
    points = spark.createDataFrame([("p", "CA", 1.0, 2.0)], "point_id string, region_label string, lat double, lon double")
    none = spark.createDataFrame([], WEATHER_SCHEMA)
    path = f"{new_work_dir(spark, 'fills')}/weather"

    def fill(night, replies):
        landed = spark.createDataFrame(replies, WEATHER_LANDED_SCHEMA)
        version, _ = ing.ingest_weather(spark, points, none, landed, path, D(2023, 4, 1), D(2023, 5, 31), NIGHTS[night])
        return sorted((r.date, r.temp_max) for r in ing.read_weather_table(spark, version).collect())

    april = [f"2023-04-{d:02d}" for d in range(1, 31)]
    first = fill(0, [weather_reply(1, "p", april, [1.0] * 30)])
    assert first == [(D(2023, 4, d), 1.0) for d in range(1, 31)]
    assert fill(1, [weather_reply(2, "p", april, [9.0] * 30)]) == first
    may = (D(2023, 5, 1), D(2023, 5, 31))
    failed = spark.read.parquet(f"{path}-reports/failed_windows").collect()
    assert sorted((r.run_ts.day, r.chunk_start, r.chunk_end) for r in failed) == [(1, *may), (2, *may)]
    loaded = spark.read.parquet(f"{path}-reports/load_summary").filter("point_id IS NULL").collect()
    assert sorted((r.run_ts.day, r.chunks, r.rows_loaded) for r in loaded) == [(1, 1, 30), (2, 0, 0)]


def test_backfill_takes_no_pass_for_each_round(spark, monkeypatch):
    """With one reply a round: a window is filled in its own round, and what that leaves open in a later one."""
    def reply(arrival, point, first, last, *days):
        return (*weather_reply(arrival, point, [f"2023-04-{d:02d}" for d in days], [1.0] * len(days))[:4], D(2023, 4, first), D(2023, 4, last),
                *weather_reply(arrival, point, [f"2023-04-{d:02d}" for d in days], [1.0] * len(days))[6:])

    landed = [reply(1, "p", 1, 30, 10), reply(2, "p", 1, 9, *range(1, 10)), reply(3, "p", 11, 30, 5), reply(4, "p", 12, 30, 30), reply(21, "p", 11, 30, 11)]
    landed += [reply(n, "other", 1, 30, 1) for n in range(5, 21)]
    passes, fill = [], ing.weather_fill
    monkeypatch.setattr(ing, "weather_fill", lambda *a, **k: passes.append(1) or fill(*a, **k))
    found = reports.weather_backfill_rounds(
        spark, spark.createDataFrame([("p",)], "point_id string"), spark.createDataFrame([], WEATHER_SCHEMA),
        spark.createDataFrame(landed, WEATHER_LANDED_SCHEMA), D(2023, 4, 1), D(2023, 4, 30), block=1).collect()
    assert {r.date.day: r.rounds_used for r in found} == {10: 1, **dict.fromkeys(range(1, 10), 2), 11: 21, 30: 22}
    assert len(found) == 12 and len(passes) == 3
