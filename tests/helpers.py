"""Comparison helpers: DuckDB views over the shipped tables and order-insensitive row comparison."""

from __future__ import annotations

import math

import duckdb

TABLES = (
    "aq_boxes", "weather_points", "weather_stored", "weather_landed", "flu_stored", "flu_landed",
    "aq_location_pages", "aq_sensor_pages", "aq_reading_pages", "aq_latest_pages",
    "pm25_stored", "pm25_staging",
)


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{base}/{t}.parquet'")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None) if v.utcoffset() is None else (v - v.utcoffset()).replace(tzinfo=None)
    return v


def rows_of(df) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)


def duck_rows(con, sql: str) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()), key=repr)


def assert_same(df, con, sql: str) -> None:
    got = rows_of(df)
    want = duck_rows(con, sql)
    assert len(got) == len(want), f"row counts differ: {len(got)} vs {len(want)}"
    cols = con.execute(sql).description
    assert len(df.columns) == len(cols), (df.columns, [c[0] for c in cols])
    assert list(df.columns) == [c[0] for c in cols]
    for g, w in zip(got, want):
        assert g == w, f"first difference: {g} != {w}"
