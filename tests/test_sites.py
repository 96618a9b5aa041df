"""Spatial joins, site analyses, forecasts and the daily refresh against plain Python; rows that aren't read are made up."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from helpers import rows_of
from envseries import jobs
from envseries.plans import ingest as ing, models, pm25_forecast, refresh
from envseries import session
from envseries.operators.quality import check_unique_combination
from envseries.session import new_work_dir, read_table, stored
from envseries.sources import tables as tb
from envseries.sources.schemas import PM25_SCHEMA


def km(a, b):
    la, lo, lb, mo = map(math.radians, (*a, *b))
    half = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((mo - lo) / 2) ** 2
    return 2 * 6371.0 * math.asin(math.sqrt(min(1.0, half)))


def _readings(spark, rows):
    return spark.createDataFrame([(1, site, "Site", lat, lon, v, "µg/m³", at) for site, lat, lon, v, at in rows], PM25_SCHEMA)


def _partial(x, y, t):
    """Correlation of what is left of both series after a straight line through ``t``."""
    a = np.stack([np.ones(len(t)), t], 1)
    rest = [s - a @ np.linalg.lstsq(a, s, rcond=None)[0] for s in (x, y)]
    return np.corrcoef(*rest)[0, 1]


def test_larger_tables_are_counted_by_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(session, "SHARE_BYTES", 200)
    tasks, split = [], type(spark.range(1)).repartition
    monkeypatch.setattr(type(spark.range(1)), "repartition", lambda df, n, *cols: tasks.append(n) or split(df, n, *cols))
    for rows in (1000, 4000):
        found = check_unique_combination(stored(spark.range(rows).selectExpr("if(id < 3, null, id) as a", "id % 2 as b"), "rows"), "a,b")
        assert sorted(map(tuple, found.collect())) == [(None, 0, 2)]
    assert 8 < tasks[0] < tasks[1]


def test_daily_refresh(spark, small_base):
    """Both tables are as if computed anew, only touched days are written, and a second refresh changes nothing."""
    stored = read_table(spark, small_base, "pm25_stored")
    batch = tb.pm25_cast_rename(read_table(spark, small_base, "pm25_staging"))
    readings, daily = ing.create_pm25_table(stored, new_work_dir(spark, "r")), refresh.create_daily_table(stored, new_work_dir(spark, "d"))
    before = {(r.measurement_date, r.location_id): r.pm25_avg for r in refresh.read_daily(spark, daily).collect()}
    files = set(refresh.read_daily(spark, daily).inputFiles())
    found = refresh.refresh_daily(spark, readings, daily, batch).collect()
    want = rows_of(models.pm25_daily(models.pm25_measurements(jobs.upsert_pm25(spark, small_base))))
    assert rows_of(refresh.read_daily(spark, daily)) == want
    touched = {(r.datetime_utc.date(), r.location_id) for r in batch.collect()}
    assert {(r.measurement_date, r.location_id) for r in found} == touched and len(found) == len(touched)
    for r in found:
        key = (r.measurement_date, r.location_id)
        assert r.is_new == (key not in before) and (r.avg_before == pytest.approx(before.get(key)) if before.get(key) is not None else r.avg_before is None)
    days = {d.isoformat() for d, _ in touched}
    untouched = {f for f in files if f.split("measurement_day=")[1][:10] not in days}
    assert files & set(refresh.read_daily(spark, daily).inputFiles()) == untouched and untouched
    refresh.refresh_daily(spark, readings, daily, batch)
    assert rows_of(refresh.read_daily(spark, daily)) == want


def test_forecast_beats_the_last_value_and_ignores_the_future(spark, small_base):
    stored, path = read_table(spark, small_base, "pm25_stored"), new_work_dir(spark, "forecast")
    found = pm25_forecast.forecast(spark, stored, path)
    errors = spark.read.parquet(f"{path}/errors").first()
    assert errors.forecast < errors.last_value
    rows = {(r.location_id, r.date): r for r in found.collect()}
    assert all(r.forecast >= 0 and r.last_value is not None for r in rows.values())
    assert {r.actual for r in rows.values() if r.date == dt.date(2025, 1, 1)} == {None}
    cut = dt.date(2024, 12, 1)
    changed = stored.withColumn("value", F.when(F.col("datetime_utc") >= F.lit("2024-12-01 00:00:00+00").cast("timestamp"), F.col("value") * 3 + 50).otherwise(F.col("value")))
    again = {(r.location_id, r.date): r.forecast for r in pm25_forecast.forecast(spark, changed, new_work_dir(spark, "forecast")).collect()}
    early = [k for k in rows if k[1] <= cut]
    assert early and all(again[k] == pytest.approx(rows[k].forecast, abs=1e-9) for k in early)
