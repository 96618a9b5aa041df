"""Expressions over parsed JSON replies held as VARIANT values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from envseries import settings
from envseries.functions.text import non_empty

_INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def _path(path: str) -> str:
    return "$" + "".join(f"['{p}']" for p in path.split("."))


def vtype(v: Column, path: str) -> Column:
    """The JSON type name of the value at ``path`` ('STRING', 'BIGINT', 'OBJECT<...>', ...)."""
    return F.schema_of_variant(F.try_variant_get(v, _path(path), "variant"))


def vget(v: Column, path: str, type_: str) -> Column:
    """The value at ``path`` cast to ``type_``; NULL when absent or not castable."""
    return F.try_variant_get(v, _path(path), type_)


def vstring(v: Column, path: str) -> Column:
    """The value at ``path`` when it is a JSON string, else NULL."""
    return F.when(vtype(v, path) == "STRING", vget(v, path, "string"))


def vinteger(v: Column, path: str) -> Column:
    """The value at ``path`` when it is a JSON integer, else NULL."""
    t = vtype(v, path)
    return F.when(t.isin(*_INTEGER_TYPES) | t.rlike(r"^DECIMAL\([0-9]+,0\)$"), vget(v, path, "long"))


def vnumber(v: Column, path: str) -> Column:
    """The value at ``path`` when it is a JSON number, as a double, else NULL."""
    t = vtype(v, path)
    return F.when(t.isin(*_INTEGER_TYPES, "DOUBLE", "FLOAT") | t.startswith("DECIMAL"), vget(v, path, "double"))


def pick_timestamp(v: Column, paths=settings.TIME_PATHS) -> Column:
    """The first path whose value is a non-empty JSON string; numbers and objects are skipped."""
    return F.coalesce(*[non_empty(vstring(v, p)) for p in paths])


def is_json_object(body: Column) -> Column:
    """Whether the text is one complete JSON object with nothing after it; one with a repeated key isn't.

    The parser stops after the first value, so the text is read as the only element of an array, where
    anything that follows it is an error or a second element.
    """
    t = F.trim(body, F.lit(" \t\n\r"))
    alone = F.try_parse_json(F.concat(F.lit("["), body, F.lit("]")))
    return (
        alone.isNotNull()
        & F.try_variant_get(alone, "$[1]", "variant").isNull()
        & F.startswith(t, F.lit("{"))
        & F.endswith(t, F.lit("}"))
    )
