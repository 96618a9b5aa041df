"""The PM2.5 sweep checked against a plain-Python sweep over the same landed pages."""

from __future__ import annotations

import datetime as dt

import brute as B
from helpers import _norm, rows_of
from envseries import jobs

AS_OF = dt.datetime(2024, 12, 31, 9, 0)
CODES = ("pm25", "pm2.5", "pm2_5")
WORDS = ("ebam", "temporary", "decommissioned", "pilot", "test", "unit", "mammoth", "gbuapcd")


def norm(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def results(base, name):
    for r in B.table(base, name):
        if not B.usable(r):
            continue
        res = B.parse_object(r["body"]).get("results")
        if isinstance(res, list):
            for i, el in enumerate(res):
                yield r, i, el if isinstance(el, dict) else {}


def nz(v):
    return None if v is None or v == 0 else v


def first(*vals):
    for v in vals:
        if v is not None and v != "":
            return v
    return None


def sites(base):
    out = []
    for r, i, el in results(base, "aq_location_pages"):
        lid = el.get("id")
        lid = lid if isinstance(lid, int) and not isinstance(lid, bool) else None
        c = el.get("coordinates") if isinstance(el.get("coordinates"), dict) else {}
        out.append(dict(arrival=r["arrival"], pos=i, bbox_id=r["bbox_id"], page=r["page"], location_id=lid,
                        name="" if el.get("name") is None else str(el.get("name")),
                        latitude=c.get("latitude"), longitude=c.get("longitude")))
    return out


def sensors(base):
    out = []
    for r, i, el in results(base, "aq_sensor_pages"):
        par = el.get("parameter") if isinstance(el.get("parameter"), dict) else {}
        out.append(dict(arrival=r["arrival"], pos=i, location_id=r["location_id"], sensor_id=el.get("id"),
                        parameter_id=nz(el.get("parameter_id")) or nz(par.get("id")) or nz(el.get("parameterId")),
                        flat_parameter_id=el.get("parameter_id"),
                        parameter_code=first(par.get("code"), el.get("parameterCode")),
                        unit_hint=first(el.get("unit"), par.get("preferredUnit"), par.get("unit"))))
    return out


def reading(el):
    v = el.get("value")
    v = float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None
    par = el.get("parameter") if isinstance(el.get("parameter"), dict) else {}
    unit = el.get("unit") if el.get("unit") not in (None, "") else par.get("units")
    return v, unit, B.parse_iso(B.pick_time(el))


def measurements(base):
    out = []
    for r, i, el in results(base, "aq_reading_pages"):
        v, unit, ts = reading(el)
        out.append(dict(arrival=r["arrival"], pos=i, sensor_id=r["sensor_id"],
                        date_to=r["date_to"].replace(tzinfo=None), value=v, unit=unit, ts=ts))
    return out


def is_pm25(s):
    return s["parameter_id"] == 2 or (s["parameter_code"] is not None and s["parameter_code"].lower() in CODES)


def blocked(name):
    return any(w in (name or "").lower() for w in WORDS)


def first_pages(rows, keys):
    best = {}
    for r in rows:
        k = tuple(r[c] for c in keys)
        best[k] = min(best.get(k, r["arrival"]), r["arrival"])
    return [r for r in rows if r["arrival"] == best[tuple(r[c] for c in keys)]]


def pairs(base):
    listed = [s for s in first_pages(sites(base), ("bbox_id", "page")) if not blocked(s["name"]) and s["location_id"] is not None]
    sens = [s for s in first_pages(sensors(base), ("location_id",)) if is_pm25(s)]
    return [dict(bbox_id=l["bbox_id"], page=l["page"], loc_pos=l["pos"], location_id=l["location_id"], name=l["name"],
                 latitude=l["latitude"], longitude=l["longitude"], sensor_pos=s["pos"], sensor_id=s["sensor_id"],
                 unit_hint=s["unit_hint"], flat_parameter_id=s["flat_parameter_id"])
            for l in listed for s in sens if s["location_id"] == l["location_id"]]


def latest_asof(base, lookback):
    best = {}
    for m in measurements(base):
        if m["date_to"] != AS_OF or m["ts"] is None or not (AS_OF - lookback <= m["ts"] <= AS_OF):
            continue
        rank = (m["ts"], m["arrival"], -m["pos"])
        if m["sensor_id"] not in best or rank > best[m["sensor_id"]][0]:
            best[m["sensor_id"]] = (rank, (m["sensor_id"], m["value"], m["unit"], m["ts"]))
    return {k: v for k, (_, v) in best.items()}


def location_latest(base):
    newest = {}
    for r in B.table(base, "aq_latest_pages"):
        if B.usable(r) and (r["location_id"] not in newest or r["arrival"] > newest[r["location_id"]]["arrival"]):
            newest[r["location_id"]] = r
    out = {}
    for lid, r in newest.items():
        res = B.parse_object(r["body"]).get("results")
        if not isinstance(res, list) or not res or not isinstance(res[0], dict):
            continue
        el = res[0]
        par = el.get("parameter") if isinstance(el.get("parameter"), dict) else {}
        pid = nz(el.get("parameter_id")) or par.get("id")
        code = par.get("code")
        if pid == 2 or (isinstance(code, str) and code.lower() in CODES):
            v, unit, ts = reading(el)
            out[lid] = (lid, v, unit, ts)
    return out


def test_filter_pm25_sensors(spark, base):
    want = [tuple(s.values()) for s in sensors(base) if is_pm25(s)]
    assert rows_of(jobs.filter_pm25_sensors(spark, base)) == norm(want)


def test_filter_site_blocklist(spark, base):
    want = [tuple(s.values()) for s in sites(base) if not blocked(s["name"])]
    assert rows_of(jobs.filter_site_blocklist(spark, base)) == norm(want)


def test_filter_lookback(spark, base):
    got = jobs.filter_lookback(spark, base).select("arrival", "pos")
    want = [(m["arrival"], m["pos"]) for m in measurements(base)
            if m["ts"] is not None and AS_OF - dt.timedelta(hours=720) <= m["ts"] <= AS_OF]
    assert rows_of(got) == norm(want)


def test_page_caps(spark, base):
    rows = sorted(first_pages(sites(base), ("bbox_id", "page")), key=lambda s: (s["bbox_id"], s["page"], s["pos"]))
    want, seen = [], {}
    for s in rows:
        k = seen.get(s["bbox_id"], 0)
        seen[s["bbox_id"]] = k + 1
        if k < 1000:
            want.append((s["bbox_id"], k, s["location_id"], s["name"]))
    assert rows_of(jobs.page_caps(spark, base)) == norm(want)


def test_locations_in_bbox(spark, base):
    boxes = B.table(base, "aq_boxes")
    best = {}
    for s in sites(base):
        if s["location_id"] is None or s["latitude"] is None or s["longitude"] is None:
            continue
        for b in boxes:
            if b["min_lon"] <= s["longitude"] <= b["max_lon"] and b["min_lat"] <= s["latitude"] <= b["max_lat"]:
                k = (b["bbox_id"], s["location_id"])
                if k not in best or (s["arrival"], s["pos"]) < best[k][0]:
                    best[k] = ((s["arrival"], s["pos"]), (*k, s["name"], s["latitude"], s["longitude"]))
    assert rows_of(jobs.locations_in_bbox(spark, base)) == norm(v for _, v in best.values())


def test_location_sensors(spark, base):
    assert rows_of(jobs.location_sensors(spark, base)) == norm(tuple(p.values()) for p in pairs(base))


def test_sensor_quota(spark, base):
    want = []
    by_box = {}
    for p in sorted(pairs(base), key=lambda p: (p["bbox_id"], p["page"], p["loc_pos"], p["sensor_pos"])):
        slot = by_box.get(p["bbox_id"], 0) + 1
        by_box[p["bbox_id"]] = slot
        if slot <= 20 and p["sensor_id"] is not None:
            want.append((p["bbox_id"], slot, p["location_id"], p["sensor_id"], p["name"], p["latitude"],
                         p["longitude"], p["unit_hint"], p["flat_parameter_id"]))
    assert rows_of(jobs.sensor_quota(spark, base)) == norm(want)


def test_latest_reading_asof(spark, base):
    assert rows_of(jobs.latest_reading_asof(spark, base)) == norm(latest_asof(base, dt.timedelta(hours=720)).values())


def test_location_latest(spark, base):
    assert rows_of(jobs.location_latest(spark, base)) == norm(location_latest(base).values())


def _unit(u, hint, flat):
    return first(u, hint, "µg/m³" if flat == 2 else None)


def test_reading_with_fallback_and_resolve_unit(spark, base):
    t1 = latest_asof(base, dt.timedelta(hours=720))
    t2 = latest_asof(base, dt.timedelta(days=3650))
    t3 = location_latest(base)
    sens = {}
    for p in pairs(base):
        if p["sensor_id"] is not None:
            sens.setdefault((p["location_id"], p["sensor_id"]), p)
    want, units = [], []
    for (lid, sid), p in sens.items():
        tiers = [(1, t1.get(sid)), (2, t2.get(sid)), (3, t3.get(lid))]
        pick = next(((n, r) for n, r in tiers if r is not None and r[1] is not None and r[3] is not None), None)
        tier, r = pick if pick else (None, t1.get(sid))
        value, unit, ts = (r[1], r[2], r[3]) if r else (None, None, None)
        want.append((lid, sid, tier, value, _unit(unit, p["unit_hint"], p["flat_parameter_id"]), ts))
        r1 = t1.get(sid)
        units.append((lid, sid, _unit(r1[2] if r1 else None, p["unit_hint"], p["flat_parameter_id"])))
    assert rows_of(jobs.reading_with_fallback(spark, base)) == norm(want)
    assert rows_of(jobs.resolve_unit(spark, base)) == norm(units)


def test_readings_newest_first(spark, base):
    ms = measurements(base)
    ms.sort(key=lambda m: (m["ts"] is None, -(m["ts"].timestamp()) if m["ts"] else 0,
                           m["sensor_id"], m["arrival"], m["pos"]))
    want = [(m["arrival"], m["pos"], m["sensor_id"], m["ts"], i + 1) for i, m in enumerate(ms)]
    assert rows_of(jobs.readings_newest_first(spark, base)) == norm(want)
