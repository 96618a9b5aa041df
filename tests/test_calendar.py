"""Literal calendar cases: ISO weeks across year ends, spines, windows, chunks and runs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

import brute as B
from envseries.functions.calendar import align_monday, epiweek_add, epiweek_start, iso_epiweek
from envseries.operators import spines as S
from envseries.plans import coverage as cov

D = dt.date


def one(spark, expr):
    return spark.range(1).select(expr.alias("x")).first().x


@pytest.mark.parametrize("d,week", [(D(2021, 1, 3), 202053), (D(2022, 1, 1), 202152), (D(2024, 12, 30), 202501)])
def test_iso_epiweek(spark, d, week):
    assert one(spark, iso_epiweek(F.lit(d))) == week


@pytest.mark.parametrize("week,monday", [(202053, D(2020, 12, 28)), (202401, D(2024, 1, 1)), (202153, None),
                                         (202553, None), (202400, None), (202454, None)])
def test_epiweek_start(spark, week, monday):
    assert one(spark, epiweek_start(F.lit(week))) == monday


@pytest.mark.parametrize("week,n,out", [(202053, 1, 202101), (202101, -1, 202053), (202152, 1, 202201),
                                        (202401, 26, 202427)])
def test_epiweek_add(spark, week, n, out):
    assert one(spark, epiweek_add(F.lit(week), n)) == out


def test_iso_week_round_trip_over_decades(spark):
    days = spark.range(1).select(F.explode(F.sequence(F.lit(D(1990, 1, 1)), F.lit(D(2040, 12, 31)))).alias("d"))
    got = days.select("d", iso_epiweek("d").alias("w"), align_monday("d").alias("m"),
                      epiweek_start(iso_epiweek("d")).alias("s")).collect()
    for r in got:
        assert r.w == B.iso_week(r.d)
        assert r.m == r.d - dt.timedelta(days=r.d.weekday())
        assert r.s == r.m


def test_align_monday(spark):
    assert one(spark, align_monday(F.lit(D(2024, 1, 3)))) == D(2024, 1, 1)


def test_month_windows_over_a_year_end(spark):
    df = spark.createDataFrame([(D(2021, 11, 30), D(2022, 1, 1)), (D(2022, 6, 9), D(2022, 6, 9))], "a date, b date")
    got = sorted(tuple(r) for r in S.month_windows(df, "a", "b").select("window_start", "window_end").collect())
    assert got == [(D(2021, 11, 30), D(2021, 11, 30)), (D(2021, 12, 1), D(2021, 12, 31)), (D(2022, 1, 1), D(2022, 1, 1)), (D(2022, 6, 9), D(2022, 6, 9))]


def test_day_spine_reversed_is_empty(spark):
    df = spark.createDataFrame([(D(2024, 2, 1), D(2024, 1, 31))], "a date, b date")
    assert S.day_spine(df, "a", "b").count() == 0


def test_week_spine_over_a_long_year(spark):
    df = spark.createDataFrame([(202651, 202702)], "a long, b long")
    assert sorted(r.epiweek for r in S.week_spine(df, "a", "b").collect()) == [202651, 202652, 202653, 202701, 202702]


def test_week_chunks_over_a_long_year(spark):
    df = spark.createDataFrame([(202650, 202703)], "a long, b long")
    got = sorted(tuple(r) for r in S.week_chunks(df, "a", "b", 5).select("chunk_start", "chunk_end").collect())
    assert got == [(202650, 202701), (202702, 202703)]


def test_week_chunks_rejects_size_below_one(spark):
    df = spark.createDataFrame([(202310, 202333)], "a long, b long")
    with pytest.raises(ValueError):
        S.week_chunks(df, "a", "b", 0)


def test_day_ranges_per_point(spark):
    days = [("reno", D(2023, 2, 27)), ("elko", D(2023, 2, 28)), ("reno", D(2023, 3, 1)), ("reno", D(2023, 2, 28)), ("elko", D(2023, 2, 28))]
    got = sorted((r.point_id, r.run_start, r.run_end, r.days) for r in cov.day_ranges(spark.createDataFrame(days, "point_id string, date date")).collect())
    assert got == [("elko", D(2023, 2, 28), D(2023, 2, 28), 1), ("reno", D(2023, 2, 27), D(2023, 3, 1), 3)]


def test_gap_windows_end_with_the_month(spark):
    points = spark.createDataFrame([("reno",), ("elko",)], "point_id string")
    stored = spark.createDataFrame([("reno", D(2023, 4, 28)), ("elko", D(2023, 5, 1)), ("elko", D(2023, 4, 27))], "point_id string, date date")
    got = sorted((r.point_id, r.chunk_start, r.chunk_end) for r in cov.gap_windows(points, stored, D(2023, 4, 27), D(2023, 5, 2)).collect())
    assert got == [("elko", D(2023, 4, 28), D(2023, 4, 30)), ("elko", D(2023, 5, 2), D(2023, 5, 2)), ("reno", D(2023, 4, 27), D(2023, 4, 27)),
                   ("reno", D(2023, 4, 29), D(2023, 4, 30)), ("reno", D(2023, 5, 1), D(2023, 5, 2))]


def test_flu_gap_chunks_restart_after_stored_weeks(spark):
    regions = spark.createDataFrame([("nv",)], "region string")
    stored = spark.createDataFrame([("nv", 202314)], "region string, epiweek long")
    got = sorted((r.chunk_start, r.chunk_end) for r in cov.flu_gap_chunks(regions, stored, 202309, 202317, 4).collect())
    assert got == [(202309, 202312), (202313, 202313), (202315, 202317)]


def test_week_ranges_cross_year_end(spark):
    df = spark.createDataFrame([("ca", w) for w in (202052, 202053, 202101, 202103)], "region string, epiweek long")
    got = sorted((r.run_start, r.run_end, r.weeks) for r in cov.week_ranges(df).collect())
    assert got == [(202052, 202101, 3), (202103, 202103, 1)]


def test_dim_epiweeks_row_count(spark):
    from envseries.plans.models import dim_epiweeks
    rows = dim_epiweeks(spark, D(2023, 6, 15), 312).collect()
    assert len(rows) == 313
    ends = sorted(rows, key=lambda r: r.epiweek)
    assert ends[0].epiweek == 201725 and ends[-1].epiweek == 202324
    assert (ends[0].end_date - ends[0].start_date).days == 3 and (ends[-1].end_date - ends[-1].start_date).days == 3
