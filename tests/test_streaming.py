"""Streaming jobs reach the batch result whatever the batch split, and when they are stopped halfway."""

import collections
import datetime as dt

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from conftest import data_dir
from helpers import rows_of
from envseries import jobs, session
from envseries.plans import ingest as ing
from envseries.session import new_work_dir, read_table
from envseries.sources import tables as tb
from envseries.streaming import rollups, upserts


@pytest.fixture(scope="module")
def base():
    return data_dir("odd")


def land(spark, df, order=None, files=3):
    """A new folder with the rows as ``files`` files, written one after another in ``order`` (by default their own)."""
    rows, landing = (df if order is None else df.orderBy(order)).collect(), new_work_dir(spark, "landing")
    size = -(-len(rows) // files)
    for k in range(files):
        spark.createDataFrame(rows[k * size:(k + 1) * size], df.schema).coalesce(1).write.mode("append").parquet(landing)
    return landing


def in_file_order(spark, base, name):
    return read_table(spark, base, name).orderBy("_metadata.row_index")


def stopped_then_resumed(monkeypatch, module, step, after, run):
    """Run a stream whose ``step`` fails after some calls, then run it again to the end."""
    real, calls = getattr(module, step), []

    def failing(*args, **kwargs):
        calls.append(1)
        if len(calls) > after:
            raise OSError("lost machine")
        return real(*args, **kwargs)

    with monkeypatch.context() as patch:
        patch.setattr(module, step, failing)
        with pytest.raises(StreamingQueryException):
            run()
    return run()


def test_pm25_stream_upsert_matches_batch_across_restart(spark, base, monkeypatch):
    """Each batch switches the state and then the table; the stops lie within and between batches."""
    staging = in_file_order(spark, base, "pm25_staging")
    stored = read_table(spark, base, "pm25_stored").where("datetime_utc is null or day(datetime_utc) = 7")
    staging = staging.where("DateTimeUTC is null or DateTimeUTC like '%-07T%'")
    table = ing.create_pm25_table(stored, new_work_dir(spark, "pm25-table"))
    ing.upsert_pm25_table(spark, table, tb.pm25_cast_rename(staging))
    landing = land(spark, staging)
    for after in (1, 2):
        work = new_work_dir(spark, "pm25-stream")
        live = stopped_then_resumed(monkeypatch, upserts, "replace_partitions", after, lambda: upserts.pm25_stream_upsert(
            spark, stored, landing, work, max_files_per_trigger=1))
        assert rows_of(upserts.read_pm25_live(spark, live)) == rows_of(ing.read_pm25_table(spark, table))


def test_weather_stream_matches_batch_across_restart(spark, base, monkeypatch):
    landing, work = land(spark, read_table(spark, base, "weather_landed"), F.col("arrival").desc()), new_work_dir(spark, "weather-stream")
    live = stopped_then_resumed(monkeypatch, upserts, "replace_partitions", 3, lambda: upserts.weather_stream_ingest(
        spark, read_table(spark, base, "weather_points"), read_table(spark, base, "weather_stored"), landing, work, max_files_per_trigger=1))
    assert rows_of(upserts.read_weather_live(spark, live)) == rows_of(jobs.ingest_weather(spark, base))
    failed = upserts.stream_failed_windows(spark, work)
    assert rows_of(failed) == rows_of(jobs.failed_windows(spark, base).filter("feed = 'weather'").select(
        F.col("series_key").alias("point_id"), F.col("window_start").cast("date").alias("chunk_start"),
        F.col("window_end").cast("date").alias("chunk_end")))


def test_flu_stream_latest_matches_batch_across_restart(spark, base, monkeypatch):
    landing, work = land(spark, read_table(spark, base, "flu_landed"), F.col("arrival").desc()), new_work_dir(spark, "flu-stream")
    result = stopped_then_resumed(monkeypatch, rollups, "upsert_table", 1, lambda: rollups.flu_release_stream_latest(
        spark, landing, work, max_files_per_trigger=1))
    want = jobs.latest_release(spark, base).select(*rollups.FLU_LATEST_COLUMNS)
    assert rows_of(rollups.read_flu_latest(spark, result)) == rows_of(want)


def test_streams_of_whole_tables(spark, base):
    """A table that is one file is read where it lies."""
    assert rows_of(jobs.pm25_stream_upsert(spark, base)) == rows_of(jobs.upsert_pm25(spark, base))
    assert rows_of(jobs.weather_stream_ingest(spark, base)) == rows_of(jobs.ingest_weather(spark, base))
    assert rows_of(jobs.flu_release_stream_latest(spark, base)) == rows_of(
        jobs.latest_release(spark, base).select(*rollups.FLU_LATEST_COLUMNS))


def test_hourly_rollup_matches_brute_force(spark, base, monkeypatch):
    import pyarrow.parquet as pq
    rows = pq.read_table(f"{base}/pm25_stored.parquet").to_pylist()
    running, agg = None, collections.defaultdict(lambda: [0, 0.0, 0, 0])
    for r in rows:
        ts = r["datetime_utc"]
        if ts is None:
            continue
        ts = ts.astimezone(dt.timezone.utc).replace(tzinfo=None)
        k = (r["location_id"], ts.replace(minute=0, second=0, microsecond=0))
        a = agg[k]
        a[0] += 1
        if r["value"] is not None:
            a[1] += r["value"]
            a[2] += 1
        if running is not None and ts < running - dt.timedelta(hours=72):
            a[3] += 1
        running = ts if running is None else max(running, ts)
    landing, work = land(spark, in_file_order(spark, base, "pm25_stored"), files=4), new_work_dir(spark, "hourly-stream")
    partials = stopped_then_resumed(monkeypatch, rollups, "write_epoch_once", 3, lambda: rollups.pm25_hourly_stream_rollup(
        spark, landing, work, max_files_per_trigger=1))
    got = {(r.location_id, r.hour): r for r in rollups.read_hourly_rollup(spark, partials).collect()}
    assert rows_of(jobs.pm25_hourly_stream_rollup(spark, base)) == rows_of(rollups.read_hourly_rollup(spark, partials))
    assert set(got) == set(agg)
    for k, (n, s, c, late) in agg.items():
        g = got[k]
        assert g.readings == n and g.late_rows == late
        assert (g.pm25_avg is None) if c == 0 else abs(g.pm25_avg - s / c) < 1e-9


def test_larger_batches_are_shared_among_more_tasks(spark, monkeypatch):
    """One reading a minute; every hundredth is made up to be from long before, so it comes late."""
    monkeypatch.setattr(session, "SHARE_BYTES", 400)
    tasks, split = [], type(spark.range(1)).repartition
    monkeypatch.setattr(type(spark.range(1)), "repartition", lambda df, n, *cols: tasks.append(n) or split(df, n, *cols))
    most = []
    for rows in (1000, 4000):
        landing = new_work_dir(spark, "landing")
        spark.range(0, rows, 1, 1).selectExpr(
            "id as sensor_id", "id % 3 as location_id", "'a' as location_name", "1D as latitude", "1D as longitude", "double(id) as value",
            "'ppm' as unit", "timestamp_seconds(1700000000 + id * 60 - if(id % 100 = 99, 90000000, 0)) as datetime_utc").write.parquet(landing)
        partials = rollups.pm25_hourly_stream_rollup(spark, landing, new_work_dir(spark, "hourly-stream"))
        total = rollups.read_hourly_rollup(spark, partials).agg(F.sum("readings"), F.sum("late_rows")).first()
        assert tuple(total) == (rows, rows // 100)
        most.append(min(tasks))
        tasks.clear()
    assert 8 < most[0] < most[1]
