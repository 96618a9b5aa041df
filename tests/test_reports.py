"""Checks and reports against brute-force computations over the shipped tables."""

from __future__ import annotations

import collections
import datetime as dt
import math

import brute as B
from helpers import _norm, rows_of
from envseries import jobs
from envseries.plans import forecast

UTC = dt.timezone.utc


def norm(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def pm25(base):
    return B.table(base, "pm25_stored")


def day_of(ts):
    return ts.astimezone(UTC).date() if ts.tzinfo else ts.date()


def test_check_not_null_and_non_negative(spark, base):
    rows = [r for r in pm25(base) if r["datetime_utc"] is not None]
    assert jobs.check_not_null(spark, base).count() == sum(r["value"] is None for r in rows)
    assert rows_of(jobs.check_non_negative(spark, base)) == norm(
        (r["value"],) for r in rows if r["value"] is not None and r["value"] < 0)


def test_check_accepted_values(spark, base):
    c = collections.Counter(r["unit"] for r in pm25(base) if r["unit"] is not None and r["unit"] != "µg/m³")
    assert rows_of(jobs.check_accepted_values(spark, base)) == norm(c.items())


def test_check_unique_combination(spark, base):
    c = collections.Counter((r["sensor_id"], r["location_id"], r["datetime_utc"]) for r in pm25(base))
    assert rows_of(jobs.check_unique_combination(spark, base)) == norm((*k, n) for k, n in c.items() if n > 1)


def test_quality_report_agrees_with_checks(spark, base):
    rep = {(r.model, r.check_name, r.column_name): (r.failures, r.passed) for r in jobs.quality_report(spark, base).collect()}
    assert len(rep) == 16
    assert rep[("pm25_measurements", "not_null", "pm25_value")][0] == jobs.check_not_null(spark, base).count()
    assert rep[("pm25_measurements", "non_negative", "pm25_value")][0] == jobs.check_non_negative(spark, base).count()
    assert all(passed == (f == 0) for f, passed in rep.values())


def test_publish_models(spark, base):
    got = {r.model: r for r in jobs.publish_models(spark, base).collect()}
    assert set(got) == {"pm25_measurements", "pm25_daily", "weather_daily", "weather_epiweek", "flu_weekly",
                        "dim_epiweeks", "pm25_with_weather", "flu_with_weather"}
    assert got["dim_epiweeks"].kind == "table" and got["dim_epiweeks"].rows == 313
    assert got["pm25_daily"].rows == jobs.pm25_daily(spark, base).count() == spark.table("pm25_daily").count()
    again = {r.model: r.rows for r in jobs.publish_models(spark, base).collect()}
    assert again == {k: v.rows for k, v in got.items()}


def test_normalize_text(spark, base):
    got = {(r.kind, r.raw): r.normalized for r in jobs.normalize_text(spark, base).collect()}
    for r in B.table(base, "flu_landed"):
        assert got[("region", r["region"])] == r["region"].strip().lower()
    for r in B.table(base, "weather_points"):
        assert got[("label", r["region_label"])] == r["region_label"].upper()
    for (kind, raw), out in got.items():
        if kind == "site_name":
            assert out == " ".join(w[:1].upper() + w[1:].lower() for w in raw.split(" "))


def test_pm25_missing_day_ranges(spark, base):
    days = collections.defaultdict(set)
    for r in pm25(base):
        if r["sensor_id"] is not None and r["datetime_utc"] is not None:
            days[r["sensor_id"]].add(day_of(r["datetime_utc"]))
    want = []
    for s, ds in days.items():
        ds = sorted(ds)
        for a, b in zip(ds, ds[1:]):
            if (b - a).days > 1:
                want.append((s, a + dt.timedelta(days=1), b - dt.timedelta(days=1), (b - a).days - 1))
    assert rows_of(jobs.pm25_missing_day_ranges(spark, base)) == norm(want)


def test_approx_quantiles_within_rank_tolerance(spark, base):
    groups = collections.defaultdict(list)
    for r in pm25(base):
        if r["datetime_utc"] is not None and r["value"] is not None:
            groups[(day_of(r["datetime_utc"]), r["location_id"])].append(r["value"])
    got = jobs.pm25_daily_approx_quantiles(spark, base).collect()
    assert len(got) == len(groups)
    for r in got:
        vals = sorted(groups[(r.measurement_date, r.location_id)])
        n = len(vals)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= max(0.01 * n, 0)


def test_approx_distinct_within_five_percent(spark, base):
    sensors, readings = collections.defaultdict(set), collections.Counter()
    for r in pm25(base):
        if r["sensor_id"] is not None and r["datetime_utc"] is not None:
            d = day_of(r["datetime_utc"])
            sensors[d].add(r["sensor_id"])
            readings[d] += 1
    got = jobs.sensors_per_day_approx_distinct(spark, base).collect()
    assert len(got) == len(sensors)
    for r in got:
        assert abs(r.sensors - len(sensors[r.day])) <= 0.05 * len(sensors[r.day])
        assert r.readings == readings[r.day]


def test_weather_revision_drift(spark, base):
    landed = {}
    for r in jobs.weather_payload_rows(spark, base).collect():
        if r.date is None:
            continue
        k = (r.point_id, r.date)
        if k not in landed or (r.arrival, r.pos) > landed[k][0]:
            landed[k] = ((r.arrival, r.pos), (r.temp_mean, r.temp_max, r.temp_min))
    stored = {}
    for r in B.table(base, "weather_stored"):
        k = (r["point_id"], r["date"])
        rank = (r["inserted_at"], r["temp_mean"] is not None, r["temp_mean"] or 0)
        if k not in stored or rank > stored[k][0]:
            stored[k] = (rank, (r["temp_mean"], r["temp_max"], r["temp_min"]))
    want = []
    for k in set(landed) & set(stored):
        s, l = stored[k][1], landed[k][1]
        diff = None if s[0] is None or l[0] is None else l[0] - s[0]
        want.append((*k, s[0], l[0], diff, s != l))
    assert rows_of(jobs.weather_revision_drift(spark, base)) == norm(want)


def test_backfill_coverage_laws(spark, base):
    rows = jobs.backfill_coverage_report(spark, base).collect()
    points = len(B.table(base, "weather_points"))
    assert len(rows) == points * 49
    assert all(r.stored_days + r.missing_days == r.days and r.fillable_days <= r.missing_days for r in rows)
    filled = sum(r.fillable_days for r in rows)
    summary = {r.point_id: r for r in jobs.load_summary(spark, base).collect()}
    assert filled == summary[None].rows_loaded
    assert sum(r.missing_days for r in rows) == jobs.missing_days(spark, base).count()


def test_weather_backfill_rounds(spark, base):
    out = jobs.weather_backfill_rounds(spark, base)
    added = out.filter("rounds_used > 0")
    assert added.groupBy("point_id", "date").count().filter("count > 1").count() == 0
    assert out.filter("rounds_used = 0").count() == len(B.table(base, "weather_stored"))
    once = jobs.ingest_weather(spark, base).count() - len(B.table(base, "weather_stored"))
    assert added.count() >= once


def test_weekly_env_health_panel(spark, base):
    panel = jobs.weekly_env_health_panel(spark, base)
    assert panel.count() == sum(r["region"] in ("ca", "state:ca") for r in B.table(base, "flu_stored"))
    weeks = collections.defaultdict(list)
    for r in pm25(base):
        if r["datetime_utc"] is not None:
            weeks[B.iso_week(day_of(r["datetime_utc"]))].append(r["value"])
    for r in panel.collect():
        vals = [v for v in weeks.get(r.epiweek, []) if v is not None]
        assert r.pm25_readings == len(vals)
        if vals:
            assert abs(r.pm25_week_avg - sum(vals) / len(vals)) < 1e-6
        else:
            assert r.pm25_week_avg is None


def test_flu_revision_history(spark, base):
    got = {(r.region, r.epiweek): r for r in jobs.flu_revision_history(spark, base).collect()}
    clipped = jobs.flu_clip_to_chunk(spark, base).collect()
    by = collections.defaultdict(list)
    for r in clipped:
        by[(r.region, r.epiweek)].append(r)
    assert set(got) == set(by)
    for k, recs in by.items():
        dated = [r for r in recs if r.release_date is not None]
        g = got[k]
        assert g.records == len(recs) and g.releases == len({r.release_date for r in dated})
        if dated:
            first = min(dated, key=lambda r: (r.release_date, -r.arrival, -r.pos))
            last = max(dated, key=lambda r: (r.release_date, r.arrival, r.pos))
            assert (g.first_wili, g.last_wili) == (first.wili, last.wili)
        else:
            assert g.first_release is None and g.first_wili is None


def test_ili_forecast_scores_latest_weeks(spark, base):
    out = jobs.ili_forecast(spark, base).collect()
    regions = {r["region"] for r in B.table(base, "flu_stored") if r["wili"] is not None}
    assert {r.region for r in out} == regions
    assert all(r.wili_forecast is not None and math.isfinite(r.wili_forecast) for r in out)


def test_ili_features_go_by_calendar_week_and_send_only_temperatures_to_every_task(spark):
    """Regions are many and calendar weeks are few; the rates are made up."""
    flu = spark.createDataFrame(
        [("ca", 202052, 1.0), ("ca", 202053, 2.0), ("ca", 202053, 4.0), ("ca", 202101, 5.0), ("ca", 202103, 6.0), ("ca", 202153, 7.0),
         ("ca", None, 8.0), ("nv", 202101, 9.0), ("nv", 202102, None), (None, 202101, 10.0), (None, 202102, 11.0)],
        "region string, epiweek long, wili double")
    temps = spark.createDataFrame([("ca", 202101, 12.5), ("nv", 202102, 20.0)], "region string, epiweek long, temp_mean_epiwk double")
    features = forecast.ili_features(flu, temps)
    got = features.select("region", "epiweek", "wili", "wili_lag1", "wili_lag2", "wili_next", "temp_mean_epiwk")
    assert {tuple(r) for r in got.collect()} == {
        ("ca", 202052, 1.0, None, None, 3.0, None), ("ca", 202053, 3.0, 1.0, None, 5.0, None), ("ca", 202101, 5.0, 3.0, 1.0, None, 12.5),
        ("ca", 202103, 6.0, None, 5.0, None, None), ("ca", 202153, 7.0, None, None, None, None), ("ca", None, 8.0, None, None, None, None),
        ("nv", 202101, 9.0, None, None, None, 12.5), (None, 202101, 10.0, None, None, None, 12.5), (None, 202102, 11.0, None, None, None, None)}
    assert features._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 1
