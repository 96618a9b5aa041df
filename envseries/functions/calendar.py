"""ISO-week and UTC calendar expressions.

Weeks are ISO weeks: they start on Monday and week 1 holds the year's first
Thursday.  A week number is ``ISO year * 100 + ISO week`` as a long, so the
week of 2021-01-03 is 202053.  Every expression here is independent of the
session time zone.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_epiweek(d: ColumnOrName) -> Column:
    """Date to ISO year * 100 + ISO week."""
    d = _col(d)
    return (F.extract(F.lit("YEAROFWEEK"), d) * 100 + F.weekofyear(d)).cast("long")


def align_monday(d: ColumnOrName) -> Column:
    """The latest Monday on or before the date."""
    return F.trunc(_col(d), "week")


def epiweek_start(week: ColumnOrName) -> Column:
    """Monday of an ISO week number; NULL when the week does not exist.

    The Monday of week 1 is the Monday on or before 4 January.  The naive
    formula maps 202553 onto the Monday of 202601, so the result is kept only
    when mapping the Monday back gives the same number.
    """
    w = _col(week).cast("long")
    year = (w / 100).cast("int")
    wk = (w % 100).cast("int")
    jan4 = F.make_date(F.when(year.between(1, 9998), year), F.lit(1), F.lit(4))
    monday = F.date_add(F.trunc(jan4, "week"), (F.when(wk.between(1, 53), wk) - 1) * 7)
    return F.when(iso_epiweek(monday) == w, monday)


def epiweek_add(week: ColumnOrName, n: int | Column) -> Column:
    """The ISO week ``n`` calendar weeks away (negative moves back)."""
    n = n if isinstance(n, Column) else F.lit(n)
    return iso_epiweek(F.date_add(epiweek_start(week), (n * 7).cast("int")))


def utc_date(ts: ColumnOrName) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(86_400_000_000)).cast("int"))


def utc_hour(ts: ColumnOrName) -> Column:
    """Timestamp truncated to its UTC hour."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(F.floor(micros / F.lit(3_600_000_000)) * F.lit(3_600_000_000))


#: White space that may surround a value.
BLANKS = " \t\n\r\x0b\f"

_OFFSET = r"([Zz]|[+-][0-9]{2}(:?[0-9]{2})?)$"
_DATE_ONLY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_ISO_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?)?" + r"([Zz]|[+-][0-9]{2}(:?[0-9]{2})?)?$"


def parse_iso_utc(text: ColumnOrName) -> Column:
    """ISO-8601 text to a timestamp; an offset is honoured and none means UTC.

    'T' or a space may separate date and time, seconds and a fraction are
    optional, and surrounding white space is ignored.  Empty or unreadable text gives NULL.
    """
    t = F.upper(F.trim(_col(text), F.lit(BLANKS)))
    t = F.regexp_replace(t, r"([T ][0-9]{2}:[0-9]{2})(?=$|Z|[+-])", "$1:00")
    with_zone = (
        F.when(t.rlike(_DATE_ONLY), F.concat(t, F.lit("T00:00:00Z")))
        .when(t.rlike(_OFFSET), t)
        .otherwise(F.concat(t, F.lit("Z")))
    )
    return F.when(t.rlike(_ISO_SHAPE), with_zone.try_cast("timestamp"))


def parse_release(text: ColumnOrName) -> Column:
    """Release text to a UTC timestamp.

    Accepts 'YYYY-MM-DD' (midnight UTC), ISO date-time with optional fraction
    and offset, and 'MM/DD/YYYY' (midnight UTC); anything else is NULL.
    """
    t = F.trim(_col(text), F.lit(BLANKS))
    us_date = r"^([0-9]{2})/([0-9]{2})/([0-9]{4})$"
    as_iso = F.when(t.rlike(us_date), F.regexp_replace(t, us_date, "$3-$1-$2")).otherwise(t)
    return parse_iso_utc(as_iso)


def lit_date(d: _dt.date) -> Column:
    return F.lit(d).cast("date")


def lit_ts(ts: _dt.datetime) -> Column:
    """A timestamp literal for an aware datetime, independent of the session zone."""
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=_dt.timezone.utc)
    micros = int(round(ts.timestamp() * 1_000_000))
    return F.timestamp_micros(F.lit(micros))


def week_monday_py(week: int) -> _dt.date:
    """Monday of an ISO week number, for literal parameters."""
    return _dt.date.fromisocalendar(week // 100, week % 100, 1)
