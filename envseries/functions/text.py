"""Text normalisation for names, region codes and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from envseries.functions.calendar import ColumnOrName, _col


def title_case(c: ColumnOrName) -> Column:
    """Upper-case the first character of each space-separated word, lower-case the rest.

    Only the space character separates words; other white space is kept as it
    is.  Non-ASCII letters change case too.
    """
    return F.initcap(_col(c))


def region_code(c: ColumnOrName) -> Column:
    """Flu region as compared everywhere: surrounding white space removed, lower-cased."""
    return F.lower(F.trim(_col(c), F.lit(" \t\n\r")))


def label_code(c: ColumnOrName) -> Column:
    """Weather region label upper-cased without trimming."""
    return F.upper(_col(c))


def non_empty(c: ColumnOrName) -> Column:
    """NULL for an empty string, the value otherwise."""
    c = _col(c)
    return F.when(c != "", c)


def contains_any(c: ColumnOrName, words) -> Column:
    """Whether the lower-cased text contains any of ``words`` as a substring."""
    low = F.lower(_col(c))
    cond = F.lit(False)
    for w in words:
        cond = cond | F.contains(low, F.lit(w.lower()))
    return cond
