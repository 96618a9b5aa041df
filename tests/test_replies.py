"""Landed-reply flattening checked against plain-Python readings of the same bodies."""

from __future__ import annotations

import pytest

import brute as B
from helpers import _norm as norm_value
from helpers import rows_of
from envseries import jobs

FEEDS = ("weather_landed", "flu_landed", "aq_location_pages", "aq_sensor_pages", "aq_reading_pages",
         "aq_latest_pages")


def _norm(rows):
    return sorted((tuple(norm_value(x) for x in r) for r in rows), key=repr)


def test_scan_payloads(spark, base):
    want = []
    for feed in FEEDS:
        for r in B.table(base, feed):
            want.append((feed, r["arrival"], r["status"], B.usable(r, flu=(feed == "flu_landed"))))
    assert rows_of(jobs.scan_payloads(spark, base)) == _norm(want)


def test_weather_payload_rows(spark, base):
    want = []
    for r in B.table(base, "weather_landed"):
        if not B.usable(r):
            continue
        daily = B.parse_object(r["body"]).get("daily") or {}
        times = daily.get("time")
        if not isinstance(times, list) or not times:
            continue
        metrics = {m: daily.get(m) for m in ("temperature_2m_max", "temperature_2m_min", "temperature_2m_mean")}
        if any(isinstance(v, list) and len(v) != len(times) for v in metrics.values()):
            continue
        for i, t in enumerate(times):
            def at(m):
                v = metrics[m]
                return float(v[i]) if isinstance(v, list) and v[i] is not None else None
            try:
                d = __import__("datetime").date.fromisoformat(t) if isinstance(t, str) else None
            except ValueError:
                d = None
            want.append((r["arrival"], i, d, r["point_id"], r["region_label"], r["lat"], r["lon"],
                         at("temperature_2m_max"), at("temperature_2m_min"), at("temperature_2m_mean"),
                         r["source_url"], r["chunk_start"], r["chunk_end"]))
    assert rows_of(jobs.weather_payload_rows(spark, base)) == _norm(want)


FLU_FIELDS = ("epiweek", "wili", "ili", "num_ili", "num_patients", "release_date")


def _flu_records(base):
    out = []
    for r in B.table(base, "flu_landed"):
        if not B.usable(r, flu=True):
            continue
        obj = B.parse_object(r["body"], raw_numbers=True)
        for i, rec in enumerate(obj.get("epidata") or []):
            rec = rec if isinstance(rec, dict) else {}
            vals = [None if rec.get(f) is None else str(rec.get(f)) for f in FLU_FIELDS]
            out.append((r["arrival"], i, r["region"].strip().lower(), *vals, r["chunk_start"], r["chunk_end"],
                        r["source_url"]))
    return out


def test_flu_payload_rows(spark, base):
    assert rows_of(jobs.flu_payload_rows(spark, base)) == _norm(_flu_records(base))


def _typed(base):
    out = []
    for (a, p, region, ew, wili, ili, n1, n2, rel, cs, ce, url) in _flu_records(base):
        out.append((a, p, region, B.whole(ew), B.finite(wili), B.finite(ili), B.whole(n1), B.whole(n2),
                    B.parse_release(rel), cs, ce, url))
    return out


def test_flu_coerce_types(spark, base):
    assert rows_of(jobs.flu_coerce_types(spark, base)) == _norm(_typed(base))


def _clipped(base):
    out = []
    for (a, p, region, ew, wili, ili, n1, n2, rel, cs, ce, url) in _typed(base):
        if region is None or ew is None or B.week_monday(ew) is None or not (cs <= ew <= ce):
            continue
        out.append((a, p, region, ew, B.week_monday(ew), wili, ili, n1, n2, rel, cs, ce, url))
    return out


def test_flu_clip_to_chunk(spark, base):
    assert rows_of(jobs.flu_clip_to_chunk(spark, base)) == _norm(_clipped(base))


def test_latest_release(spark, base):
    best = {}
    for row in _clipped(base):
        a, p, region, ew, ws, wili, ili, n1, n2, rel, cs, ce, url = row
        rank = (rel is None, rel or __import__("datetime").datetime.min, a, p)
        if (region, ew) not in best or rank > best[(region, ew)][0]:
            best[(region, ew)] = (rank, (region, ew, ws, wili, ili, n1, n2, rel, cs, ce, url, a, p))
    assert rows_of(jobs.latest_release(spark, base)) == _norm(v for _, v in best.values())


def test_epiweek_start(spark, base):
    weeks = {row[3] for row in _typed(base) if row[3] is not None}
    assert rows_of(jobs.epiweek_start(spark, base)) == _norm((w, B.week_monday(w)) for w in weeks)


def _results(base, name, usable_only=True):
    for r in B.table(base, name):
        if usable_only and not B.usable(r):
            continue
        res = B.parse_object(r["body"]).get("results")
        if isinstance(res, list):
            for i, el in enumerate(res):
                yield r, i, el if isinstance(el, dict) else {}


def test_location_rows(spark, base):
    want = []
    for r, i, el in _results(base, "aq_location_pages"):
        lid = el.get("id")
        lid = lid if isinstance(lid, int) and not isinstance(lid, bool) else None
        name = el.get("name")
        coords = el.get("coordinates") if isinstance(el.get("coordinates"), dict) else {}
        lat, lon = coords.get("latitude"), coords.get("longitude")
        want.append((r["arrival"], i, r["bbox_id"], r["page"], lid, "" if name is None else str(name),
                     None if lat is None else float(lat), None if lon is None else float(lon)))
    assert rows_of(jobs.location_rows(spark, base)) == _norm(want)


def _first(*vals):
    for v in vals:
        if v is not None and v != "":
            return v
    return None


def _nz(v):
    return None if v is None or v == 0 else v


def test_sensor_rows(spark, base):
    want = []
    for r, i, el in _results(base, "aq_sensor_pages"):
        par = el.get("parameter") if isinstance(el.get("parameter"), dict) else {}
        want.append((
            r["arrival"], i, r["location_id"], el.get("id"),
            _nz(el.get("parameter_id")) or _nz(par.get("id")) or _nz(el.get("parameterId")),
            el.get("parameter_id"), _first(par.get("code"), el.get("parameterCode")),
            _first(el.get("unit"), par.get("preferredUnit"), par.get("unit")),
        ))
    assert rows_of(jobs.sensor_rows(spark, base)) == _norm(want)


def _measurements(base):
    out = []
    for r, i, el in _results(base, "aq_reading_pages"):
        v = el.get("value")
        v = float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None
        par = el.get("parameter") if isinstance(el.get("parameter"), dict) else {}
        unit = el.get("unit") if el.get("unit") not in (None, "") else par.get("units")
        t = B.pick_time(el)
        out.append((r["arrival"], i, r["sensor_id"], r["date_from"], r["date_to"], v, unit, t, B.parse_iso(t)))
    return out


def test_measurement_rows(spark, base):
    assert rows_of(jobs.measurement_rows(spark, base)) == _norm(_measurements(base))


def test_pick_timestamp(spark, base):
    want = [(r["arrival"], i, B.pick_time(el)) for name in ("aq_reading_pages", "aq_latest_pages")
            for r, i, el in _results(base, name)]
    assert rows_of(jobs.pick_timestamp(spark, base)) == _norm(want)


@pytest.mark.parametrize("text,expected", [
    ("2024-12-01T20:30:00-08:00", (2024, 12, 2, 4, 30)),
    ("2024-12-01 20:30:00", (2024, 12, 1, 20, 30)),
    ("2024-12-01T20:30:00Z", (2024, 12, 1, 20, 30)),
    ("x", None), ("", None),
])
def test_parse_iso_in_another_session_zone(spark, text, expected):
    from pyspark.sql import functions as F
    from envseries.functions.calendar import parse_iso_utc, utc_date
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        r = spark.createDataFrame([(text,)], "t string").select(
            F.unix_seconds(parse_iso_utc("t")).alias("s"), utc_date(parse_iso_utc("t")).alias("d")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    if expected is None:
        assert r.s is None
    else:
        import datetime as dt
        want = dt.datetime(*expected, tzinfo=dt.timezone.utc)
        assert r.s == int(want.timestamp())
        assert r.d == want.date()
