"""Episodes, the index and the ILI training table against plain Python; rows that aren't read are made up."""

from __future__ import annotations

import collections
import datetime as dt

import pytest

from helpers import duck
from test_sites import _readings, km
from envseries import jobs
from envseries.functions.calendar import week_monday_py
from envseries.plans import ili
from envseries.session import read_table
from envseries.sources.schemas import FLU_LANDED_SCHEMA


def _plain_episodes(rows):
    """Flood fill over (site, hour) from readings (site, lat, lon, value, time)."""
    sums, places = collections.defaultdict(list), {}
    for site, lat, lon, value, at in rows:
        if None in (site, value, at) or not 0 <= value < float("inf"):
            continue
        sums[site, int(at.replace(tzinfo=dt.timezone.utc).timestamp()) // 3600].append(value)
        old = places.get(site, (None, None))
        places[site] = tuple(min((v for v in pair if v is not None), default=None) for pair in zip(old, (lat, lon)))
    high = {k: sum(v) / len(v) for k, v in sums.items() if sum(v) / len(v) > 35}
    near = {a: [b for b in places if b == a or (None not in places[a] + places[b] and km(places[a], places[b]) <= 25)] for a in places}
    left, out = set(high), []
    while left:
        group, todo = set(), [left.pop()]
        while todo:
            site, hour = todo.pop()
            group.add((site, hour))
            for other in near[site]:
                for h in range(hour - 6, hour + 7):
                    if (other, h) in left:
                        left.remove((other, h))
                        todo.append((other, h))
        start, end = min(h for _, h in group), max(h for _, h in group)
        top = min(group, key=lambda k: (-high[k], k[1], k[0]))
        out.append((start, min(s for s, h in group if h == start), end, len({s for s, _ in group}), len(group), round(high[top], 6), top[0]))
    return sorted(out)


def _found(frame):
    def hour(t):
        return int(t.replace(tzinfo=dt.timezone.utc).timestamp()) // 3600

    return sorted((hour(r.start_hour), r.first_location_id, hour(r.end_hour), r.sites, r.site_hours, round(r.peak, 6), r.peak_location_id) for r in frame.collect())


def test_episodes_are_all_that_hangs_together(spark, small_base):
    rows = [tuple(r) for r in read_table(spark, small_base, "pm25_stored").select("location_id", "latitude", "longitude", "value", "datetime_utc").collect()]
    assert _found(jobs.pm25_episodes(spark, small_base)) == _plain_episodes(rows)


def test_alerts(spark, base):
    """Against SQL; means may differ in their last digits."""
    got = sorted(map(tuple, jobs.ili_alerts(spark, base).collect()))
    want = sorted(duck(base).execute(ili.ALERTS_SQL).fetchall())
    assert len(got) == len(want) and any(r[-1] > 1 for r in got)
    for g, w in zip(got, want):
        assert g[:4] == w[:4] and g[6:] == w[6:] and g[4:6] == (pytest.approx(w[4:6]) if None not in w[4:6] else w[4:6])


def test_equal_years_raise_no_alert(spark):
    weeks = [w for year in range(2020, 2025) for w in range(year * 100 + 1, year * 100 + 53)]
    flu = spark.createDataFrame([("a", w, 0.1) for w in weeks] + [("a", 202499, 5.0), ("b", 202401, float("nan"))], "region string, epiweek long, wili double")
    got = ili.alerts(flu).collect()
    assert len(got) == len(weeks) and {r.above for r in got} == {None, False} and {r.weeks_above for r in got} == {0}


def _plain_training_rows(figures):
    """The columns that come from figures (region, week, release, wili), by reading all of them for every row."""
    weeks = {(r, w) for r, w, _, _ in figures} | {(r, 202501) for r, *_ in figures}
    out = {}
    for region, week in weeks:
        monday = week_monday_py(week)
        start = dt.datetime(monday.year, monday.month, monday.day)

        def value(of, released_before=dt.datetime.max):
            return max(((rel, x) for r, w, rel, x in figures if r == region and w == of and rel < released_before), default=(None, None))[1]

        def back(from_week, n):
            year, number, _ = (week_monday_py(from_week) - dt.timedelta(weeks=n)).isocalendar()
            return year * 100 + number

        known = max((w for r, w, rel, _ in figures if r == region and w < week and rel < start), default=None)
        out[region, week] = (value(week), known, *((value(known, start), value(back(known, 1), start)) if known else (None, None)), value(back(week, 52), start))
    return out


def test_training_rows_hold_what_was_known(spark, small_base):
    flu_stored, landed = (read_table(spark, small_base, t) for t in ("flu_stored", "flu_landed"))
    region = "ca"
    figures = [tuple(r) for r in ili.figures(flu_stored, landed).where(f"region = '{region}'").select("region", "epiweek", "release_date", "wili").distinct().collect()]
    got = {(r.region, r.epiweek): (r.target, r.known_week, r.known_wili, r.previous_wili, r.last_year_wili)
           for r in jobs.ili_training_set(spark, small_base).where(f"region = '{region}'").collect()}
    assert figures and got == _plain_training_rows(figures)


def test_later_releases_change_the_target_only(spark):
    """Made-up figures: one released before its own week, one revised later, and weeks around a year of 53."""
    def stored(rows):
        return spark.createDataFrame([(" CA ", w, dt.datetime.fromisoformat(rel), x) for w, rel, x in rows], "region string, epiweek long, release_date timestamp, wili double")

    rows = [(202052, "2020-12-30", 1.0), (202053, "2021-01-04", 2.0), (202101, "2021-01-08", 3.0), (202102, "2020-12-01", 4.0), (202153, "2021-01-01", 9.0)]
    none = spark.createDataFrame([], FLU_LANDED_SCHEMA)
    weather = spark.createDataFrame([], "date date, point_id string, region_label string, temp_mean double, temp_max double, temp_min double")

    def table(rows):
        return {r.epiweek: r for r in ili.training_set(stored(rows), none, weather, _readings(spark, [])).collect()}

    first, revised = table(rows), table(rows + [(202053, "2021-06-01", 7.0)])
    assert {w: (r.target, r.known_week, r.known_wili, r.previous_wili) for w, r in first.items() if w < 202501} == {
        202052: (1.0, None, None, None), 202053: (2.0, None, None, None), 202101: (3.0, 202052, 1.0, None), 202102: (4.0, 202101, 3.0, 2.0)}
    assert revised[202053].target == 7.0 and revised[202101] == first[202101] and revised[202102] == first[202102]
    assert first[202501].region == "ca" and first[202501].target is None and first[202501].pm25 is None
