"""Month coverage and release lags on small rows, and streams whose first copy was cut short."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from envseries.plans import reports
from envseries.streaming.upserts import copy_base

D = dt.date


def test_sensor_coverage_cuts_gaps_at_month_ends(spark):
    times = ["2023-01-30 05:00", "2023-01-30 05:00", "2023-03-02 23:59", "2023-03-04 00:00", None]
    rows = spark.createDataFrame([(7, t) for t in times] + [(None, times[0]), (8, times[0])], "sensor_id long, t string")
    got = reports.pm25_sensor_coverage(rows.select("sensor_id", F.to_timestamp("t").alias("datetime_utc"))).collect()
    assert sorted((r[0], r[1], *r[2:6], [tuple(g) for g in r.gaps]) for r in got) == [
        (7, D(2023, 1, 1), 2, 1, 1, 1, [(D(2023, 1, 31), D(2023, 1, 31), 1)]),
        (7, D(2023, 2, 1), 28, 0, 28, 28, [(D(2023, 2, 1), D(2023, 2, 28), 28)]),
        (7, D(2023, 3, 1), 4, 2, 2, 1, [(D(2023, 3, 1), D(2023, 3, 1), 1), (D(2023, 3, 3), D(2023, 3, 3), 1)]),
        (8, D(2023, 1, 1), 1, 1, 0, 0, []),
    ]


def test_release_lag_joins_stored_and_landed_records(spark):
    def records(rows):
        return spark.createDataFrame(rows, "region string, epiweek long, t string").select(
            "region", "epiweek", F.to_timestamp("t").alias("release_date"))

    stored = records([(" CA", 202301, "2023-01-13 00:00"), ("ca", 202153, "2023-01-13 00:00"), ("nv", 202301, None)])
    landed = records([("ca", 202301, "2023-01-07 12:00"), ("ca", 202301, None)])
    assert sorted(map(tuple, reports.flu_release_lag(stored, landed).collect())) == [
        ("ca", 202301, D(2023, 1, 8), -1, 5), ("nv", 202301, D(2023, 1, 8), None, None)]


def test_a_copy_cut_short_is_written_again(spark, tmp_path):
    (tmp_path / "base" / "version-000001-stopped" / "part=a").mkdir(parents=True)
    stored = spark.range(5).withColumn("day", F.lit("a"))
    first = copy_base(stored, f"{tmp_path}/base", f"{tmp_path}/live", "part", F.col("day"), ["id"])
    assert first[0].startswith(f"{tmp_path}/base/version-000002-")
    assert all(spark.read.parquet(p).count() == 5 for p in first)
    assert copy_base(stored.limit(0), f"{tmp_path}/base", f"{tmp_path}/live", "part", F.col("day"), ["id"]) == first
