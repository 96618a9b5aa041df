"""Plain-Python readings of landed replies, used as brute-force references in tests."""

from __future__ import annotations

import datetime as dt
import json
import math
import re

import pyarrow.parquet as pq

TIME_PATHS = (
    "datetime.utc", "datetime.UTC", "datetime", "period.datetimeTo.utc", "period.datetimeTo.UTC",
    "period.datetimeFrom.utc", "period.datetimeFrom.UTC", "datetime_utc", "date_utc", "observed_at",
    "observedAt", "lastUpdated", "last_updated", "time", "timestamp", "date.utc", "date.UTC", "date.iso",
    "period.to", "period.end",
)


def table(base: str, name: str) -> list[dict]:
    return pq.read_table(f"{base}/{name}.parquet").to_pylist()


def parse_object(body, raw_numbers: bool = False):
    if body is None:
        return None
    try:
        if raw_numbers:
            v = json.loads(body, parse_float=str, parse_int=str)
        else:
            v = json.loads(body)
    except (ValueError, TypeError):
        return None
    return v if isinstance(v, dict) else None


def usable(row: dict, flu: bool = False) -> bool:
    if not (200 <= row["status"] <= 299):
        return False
    obj = parse_object(row["body"])
    if obj is None:
        return False
    if flu:
        r = obj.get("result")
        return isinstance(r, (int, float)) and not isinstance(r, bool) and r == 1
    return True


def get_path(obj, path: str):
    cur = obj
    for part in path.split("."):
        if not isinstance(cur, dict) or part not in cur:
            return None
        cur = cur[part]
    return cur


def pick_time(el) -> str | None:
    for p in TIME_PATHS:
        v = get_path(el, p)
        if isinstance(v, str) and v != "":
            return v
    return None


_ISO = re.compile(r"^(\d{4})-(\d{2})-(\d{2})(?:[T ](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d{1,9}))?)?)?"
                  r"(Z|z|[+-]\d{2}(?::?\d{2})?)?$")


def parse_iso(text):
    if text is None:
        return None
    t = text.strip()
    m = _ISO.match(t)
    if not m:
        return None
    y, mo, d, hh, mi, ss, frac, off = m.groups()
    try:
        base = dt.datetime(int(y), int(mo), int(d), int(hh or 0), int(mi or 0), int(ss or 0),
                           int((frac or "0")[:6].ljust(6, "0")))
    except ValueError:
        return None
    if off and off not in ("Z", "z"):
        sign = 1 if off[0] == "+" else -1
        digits = off[1:].replace(":", "")
        minutes = int(digits[:2]) * 60 + (int(digits[2:4]) if len(digits) > 2 else 0)
        base = base - sign * dt.timedelta(minutes=minutes)
    return base


def parse_release(text):
    if text is None:
        return None
    t = text.strip()
    m = re.match(r"^(\d{2})/(\d{2})/(\d{4})$", t)
    if m:
        try:
            return dt.datetime(int(m.group(3)), int(m.group(1)), int(m.group(2)))
        except ValueError:
            return None
    return parse_iso(t)


def whole(text):
    if text is None:
        return None
    try:
        from decimal import Decimal, InvalidOperation
        d = Decimal(text.strip())
    except Exception:
        return None
    if not d.is_finite() or d != d.to_integral_value():
        return None
    return int(d)


def finite(text):
    if text is None:
        return None
    t = text.strip()
    if not re.match(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$", t):
        return None
    v = float(t)
    return v if math.isfinite(v) else None


def iso_week(d: dt.date) -> int:
    y, w, _ = d.isocalendar()
    return y * 100 + w


def week_monday(week: int):
    try:
        m = dt.date.fromisocalendar(week // 100, week % 100, 1)
    except ValueError:
        return None
    return m if iso_week(m) == week else None
