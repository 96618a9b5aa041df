"""Lenient number parsing for payload text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from envseries.functions.calendar import BLANKS, ColumnOrName, _col


def whole_number(text: ColumnOrName) -> Column:
    """Text read as a decimal number; a whole value gives that long, else NULL.

    '5' and '5.0' give 5; '5.5', '5.0000001' and 'x' give NULL.
    """
    t = F.trim(_col(text), F.lit(BLANKS))
    d = t.try_cast("decimal(38,6)")
    # A fraction too small for the decimal's digits still shows in the text.
    return F.when((d == F.floor(d)) & ~t.rlike(r"\.[0-9]*[1-9][0-9]*$"), d.try_cast("long"))


def finite_double(text: ColumnOrName) -> Column:
    """Text read as a finite double; NaN, infinities and unreadable text give NULL."""
    t = F.trim(_col(text), F.lit(BLANKS))
    d = t.try_cast("double")
    ok = t.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")
    return F.when(ok & ~F.isnan(d) & (F.abs(d) != F.lit(float("inf"))), d)
