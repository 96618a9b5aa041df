"""Stored tables: partitioned writes, staging round trips, upserts and ingestion laws."""

from __future__ import annotations

import collections
import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import brute as B
from helpers import _norm, rows_of
from envseries import jobs
from envseries.functions import json_paths
from envseries.operators import upsert
from envseries.plans import ingest as ing
from envseries.session import new_work_dir, read_table
from envseries.sources import tables as tb
from envseries.sources.schemas import FLU_COLUMNS, PM25_COLUMNS, PM25_SCHEMA, PM25_STAGING_SCHEMA, WEATHER_COLUMNS

RUN_TS = dt.datetime(2025, 1, 1)


def norm(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def stored(base, name, cols):
    return [tuple(r[c] for c in cols) for r in B.table(base, name)]


def test_write_partitioned_layout_and_rows(spark, base):
    out = jobs.write_partitioned(spark, base)
    assert rows_of(out) == norm(stored(base, "weather_stored", WEATHER_COLUMNS))
    path = out.inputFiles()[0].split("/date_month=")[0].replace("file:", "")
    months = [d for d in os.listdir(path) if d.startswith("date_month=")]
    assert months and all(d.endswith("-01") for d in months)
    for d in months[:5]:
        for f in os.listdir(os.path.join(path, d)):
            if f.endswith(".parquet"):
                t = pq.read_table(os.path.join(path, d, f), columns=["point_id", "date"]).to_pylist()
                keys = [(r["point_id"], r["date"]) for r in t]
                assert keys == sorted(keys)


def test_a_table_keeps_its_rows_when_its_layout_changes(spark, small_base):
    df = read_table(spark, small_base, "weather_stored")
    path = new_work_dir(spark, "reuse")
    first = ing.create_weather_table(df, path)
    assert ing.create_weather_table(df.limit(0), path) == first
    by_day = ing.create_weather_table(df.limit(0), path, grain="day")
    assert by_day != first and ing.create_weather_table(df.limit(0), path, grain="day") == by_day
    assert rows_of(ing.read_weather_table(spark, by_day)) == rows_of(df.select(*WEATHER_COLUMNS))
    assert ing.read_weather_table(spark, first).count() == df.count()


def test_the_newest_complete_batch_is_the_staged_one(spark):
    root = new_work_dir(spark, "stage")
    assert tb.current_batch(spark, root) is None
    for n in (3, 2):
        tb.stage_ndjson(spark.range(n), root)
    os.makedirs(f"{root.removeprefix('file:')}/batch-000009-stopped")
    assert spark.read.json(tb.current_batch(spark, root)).count() == 2


def test_one_json_object_and_nothing_else(spark):
    """Made-up replies; only the first two are one whole object."""
    bodies = ['{"a": 1}', ' {"a": {"b": [1, 2]}}\n', '{"a":1},"b":{"c":2}', '{"a":1},{"b":2}', '{"a":1}{"b":2}', '[{"a":1}]', '{"a":1}]', '"{}"', '', None, '{"a":']
    rows = spark.createDataFrame([(b,) for b in bodies], "body string")
    assert [bool(r[0]) for r in rows.select(json_paths.is_json_object(F.col("body"))).collect()] == [True, True] + [False] * 9


def test_staging_an_empty_batch(spark):
    empty = spark.createDataFrame([], PM25_STAGING_SCHEMA)
    version = tb.stage_ndjson(empty, new_work_dir(spark, "stage"))
    back = tb.read_staged(spark, version, empty.schema)
    assert back.dtypes == empty.dtypes and back.count() == 0


def test_ndjson_staging_round_trip(spark, base):
    got = jobs.ndjson_staging(spark, base)
    assert got.columns == ["SensorId", "LocationId", "LocationName", "Lat", "Lon", "Value", "Unit", "DateTimeUTC"]
    assert dict(got.dtypes) == {"SensorId": "bigint", "LocationId": "bigint", "LocationName": "string",
                                "Lat": "double", "Lon": "double", "Value": "double", "Unit": "string",
                                "DateTimeUTC": "string"}
    assert rows_of(got) == norm(stored(base, "pm25_staging", got.columns))


def test_pm25_cast_rename(spark, base):
    want = []
    for r in B.table(base, "pm25_staging"):
        ts = B.parse_iso(r["DateTimeUTC"])
        if ts is not None:
            want.append((r["SensorId"], r["LocationId"], r["LocationName"], r["Lat"], r["Lon"], r["Value"], r["Unit"], ts))
    assert rows_of(jobs.pm25_cast_rename(spark, base)) == norm(want)


def test_utc_date(spark, base):
    texts = {r["DateTimeUTC"] for r in B.table(base, "pm25_staging") if r["DateTimeUTC"] is not None}
    want = [(t, B.parse_iso(t), B.parse_iso(t).date() if B.parse_iso(t) else None) for t in texts]
    assert rows_of(jobs.utc_date(spark, base)) == norm(want)


def test_union_batches_keeps_everything(spark, base):
    n = jobs.union_batches(spark, base).count()
    assert n == read_table(spark, base, "weather_stored").count() + jobs.stamp_lineage(spark, base).count()


def test_upsert_weather(spark, base):
    stamped = jobs.stamp_lineage(spark, base).collect()
    best = {}
    for r in stamped:
        if r.date is None:
            continue
        k = (r.point_id, r.date)
        if k not in best or (r.arrival, r.pos) > (best[k].arrival, best[k].pos):
            best[k] = r
    batch = [tuple(getattr(r, c) for c in WEATHER_COLUMNS) for r in best.values()]
    keep = [row for row in stored(base, "weather_stored", WEATHER_COLUMNS) if (row[2], row[0]) not in best]
    assert rows_of(jobs.upsert_weather(spark, base)) == norm(keep + batch)


def test_upsert_is_idempotent_and_touches_only_batch_partitions(spark, small_base):
    df = read_table(spark, small_base, "weather_stored")
    path = ing.create_weather_table(df, new_work_dir(spark, "idem"))
    local = path[len("file:"):] if path.startswith("file:") else path
    batch = ing.stamp_lineage(jobs.weather_payload_rows(spark, small_base))
    months = {r[0] for r in batch.select(F.trunc("date", "month")).distinct().collect() if r[0] is not None}
    before = {d: os.listdir(os.path.join(local, d)) for d in os.listdir(local) if d.startswith("date_month=")}
    ing.upsert_weather_table(spark, path, batch)
    once = rows_of(ing.read_weather_table(spark, path))
    after = {d: os.listdir(os.path.join(local, d)) for d in os.listdir(local) if d.startswith("date_month=")}
    for d, files in before.items():
        if dt.date.fromisoformat(d.split("=")[1]) not in months:
            assert after[d] == files
    ing.upsert_weather_table(spark, path, batch)
    assert rows_of(ing.read_weather_table(spark, path)) == once
    ing.upsert_weather_table(spark, path, batch.limit(0))
    assert rows_of(ing.read_weather_table(spark, path)) == once


def test_upsert_flu(spark, base):
    latest = {(r.region, r.epiweek): r for r in jobs.latest_release(spark, base).collect()}
    batch = [(r.region, r.epiweek, r.week_start, r.wili, r.ili, r.num_ili, r.num_patients, r.release_date,
              r.source_url, r.chunk_start, r.chunk_end, RUN_TS) for r in latest.values()]
    keep = [row for row in stored(base, "flu_stored", FLU_COLUMNS) if (row[0], row[1]) not in latest]
    assert rows_of(jobs.upsert_flu(spark, base)) == norm(keep + batch)


def test_upsert_pm25(spark, base):
    rows = jobs.pm25_cast_rename(spark, base).collect()
    best, loose = {}, set()
    for r in rows:
        k = (r.sensor_id, r.location_id, r.datetime_utc)
        if None in k:
            loose.add(norm([tuple(r)])[0])
            continue
        rank = tuple((x is not None, x) for x in (r.value, r.unit, r.location_name, r.latitude, r.longitude))
        if k not in best or rank > best[k][0]:
            best[k] = (rank, tuple(r))
    keep = [row for row in stored(base, "pm25_stored", PM25_COLUMNS)
            if (row[0], row[1], row[7].replace(tzinfo=None) if row[7] else None) not in best]
    new = loose - set(norm(keep))
    assert rows_of(jobs.upsert_pm25(spark, base)) == norm(keep + [v for _, v in best.values()] + list(new))


def _readings(spark, *values):
    """Made-up readings of a sensor without an id, at one time, and one of sensor 1."""
    at = dt.datetime(2024, 5, 1, 12)
    rows = [(None, 7, "Site", 1.0, 2.0, v, "µg/m³", at) for v in values] + [(1, 7, "Site", 1.0, 2.0, float(len(values)), "µg/m³", at)]
    return spark.createDataFrame(rows, PM25_SCHEMA)


def test_readings_without_a_full_key_merge_once(spark):
    path = ing.create_pm25_table(_readings(spark, 1.0), new_work_dir(spark, "loose"))
    for _ in range(2):
        ing.upsert_pm25_table(spark, path, _readings(spark, 1.0, 3.0, 8.0, 8.0))
        got = sorted(((r.sensor_id, r.value) for r in ing.read_pm25_table(spark, path).collect()), key=repr)
        assert got == [(1, 4.0), (None, 1.0), (None, 3.0), (None, 8.0)]


@pytest.mark.parametrize("step", ["write_layout", "merge_rows"])
def test_a_stopped_merge_leaves_the_old_table(spark, monkeypatch, step):
    """A merge that stops while it writes its files, or before it, changes nothing; the next one is whole."""
    path = ing.create_pm25_table(_readings(spark, 1.0), new_work_dir(spark, "stopped"))
    before, whole = rows_of(ing.read_pm25_table(spark, path)), getattr(upsert, step)

    def stopped(*args, **kwargs):
        whole(*args, **kwargs)
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(upsert, step, stopped)
        with pytest.raises(RuntimeError, match="stopped"):
            ing.upsert_pm25_table(spark, path, _readings(spark, 5.0))
    assert rows_of(ing.read_pm25_table(spark, path)) == before
    reader = ing.read_pm25_table(spark, path)
    ing.upsert_pm25_table(spark, path, _readings(spark, 5.0))
    assert rows_of(reader) == before and len(rows_of(ing.read_pm25_table(spark, path))) == 3


def test_files_follow_the_size_of_a_partition(spark, monkeypatch):
    """A heavy day is split over more files as the table grows, without a changed setting; light days stay whole."""
    def files(rows: int) -> collections.Counter:
        days = F.when(F.col("id") % 10 > 0, F.lit("2024-01-01")).otherwise(F.concat(F.lit("2024-02-1"), (F.col("id") % 70 / 10).cast("int").cast("string")))
        path = new_work_dir(spark, "sizes")
        upsert.write_layout(spark.range(rows).select(days.cast("date").alias("day"), F.rand(1).alias("x")), path, "day", ["x"], "errorifexists")
        return collections.Counter(f.split("/day=")[1].split("/")[0] for f in spark.read.parquet(path).inputFiles())

    monkeypatch.setattr(upsert, "TASK_BYTES", 100_000)
    small, large = files(10_000), files(200_000)
    assert large["2024-01-01"] >= 2 * small["2024-01-01"] and max(n for d, n in large.items() if d != "2024-01-01") <= 4


def _key_counts(df, keys):
    return collections.Counter(tuple(r) for r in df.select(*keys).collect())


def test_ingest_weather_laws(spark, base):
    points, st, landed = (read_table(spark, base, t) for t in ("weather_points", "weather_stored", "weather_landed"))
    path, fill = ing.ingest_weather(spark, points, st, landed, new_work_dir(spark, "ingest"))
    after = ing.read_weather_table(spark, path)
    before_rows = norm(stored(base, "weather_stored", WEATHER_COLUMNS))
    after_rows = rows_of(after)
    added = collections.Counter(after_rows) - collections.Counter(before_rows)
    assert sum(added.values()) == len(after_rows) - len(before_rows)
    missing = {(r.point_id, r.date) for r in jobs.missing_days(spark, base).collect()}
    new_keys = [(r[2], r[0]) for r in added.elements()]
    assert len(new_keys) == len(set(new_keys)) and set(new_keys) <= missing
    summary = {r.point_id: r for r in jobs.load_summary(spark, base).collect()}
    assert summary[None].rows_loaded == len(new_keys) == summary[None].rows_inserted
    assert all(r.rows_loaded == r.rows_inserted + r.rows_updated for r in summary.values())
    gaps = jobs.weather_gap_ranges(spark, base).count()
    failed = jobs.failed_windows(spark, base).filter("feed = 'weather'").count()
    assert failed + summary[None].chunks == gaps
    path2, _ = ing.ingest_weather(spark, points, after, landed, new_work_dir(spark, "ingest"))
    assert rows_of(ing.read_weather_table(spark, path2)) == after_rows


def test_ingest_flu_laws(spark, base):
    st, landed = read_table(spark, base, "flu_stored"), read_table(spark, base, "flu_landed")
    path, fill = ing.ingest_flu(spark, st, landed, new_work_dir(spark, "ingest"))
    after = ing.read_flu_table(spark, path)
    assert after.count() == st.count() + fill.batch.count()
    assert after.groupBy(F.lower(F.trim("region")), "epiweek").count().filter("count > 1").count() == 0
    path2, _ = ing.ingest_flu(spark, after, landed, new_work_dir(spark, "ingest"))
    assert rows_of(ing.read_flu_table(spark, path2)) == rows_of(after)


def test_ingest_pm25_laws(spark, base):
    got = jobs.ingest_pm25(spark, base)
    st = read_table(spark, base, "pm25_stored")
    batch = jobs._sweep_batch(spark, base)
    keys = batch.select("sensor_id", "location_id", "datetime_utc")
    kept = st.join(keys, ["sensor_id", "location_id", "datetime_utc"], "left_anti").select(*PM25_COLUMNS)
    assert rows_of(got) == norm([tuple(r) for r in kept.collect()] + [tuple(r) for r in batch.select(*PM25_COLUMNS).collect()])
    path2, _ = ing.ingest_pm25(spark, got, batch, new_work_dir(spark, "ingest"), new_work_dir(spark, "stage"))
    assert rows_of(ing.read_pm25_table(spark, path2)) == rows_of(got)


def test_row_count(spark, base):
    got = {r.table_name: r.rows for r in jobs.row_count(spark, base).collect()}
    assert got == {t: len(B.table(base, t)) for t in ("weather_stored", "flu_stored", "pm25_stored")}


def test_schema_evolution(spark):
    from envseries.sources.schemas import FLU_SCHEMA
    differing = spark.createDataFrame([], "region string, epiweek string")
    with pytest.raises(tb.SchemaConflictError):
        tb.evolve_schema(differing, FLU_SCHEMA)
    partial = spark.createDataFrame([], "region string, epiweek bigint, extra string")
    evolved = tb.evolve_schema(partial, FLU_SCHEMA)
    assert set(evolved.columns) == set(FLU_COLUMNS) | {"extra"}
