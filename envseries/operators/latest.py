"""One row per key chosen by an ordering, as an aggregate rather than a window.

``max(struct(order..., payload))`` is computed with partial aggregation on
the map side, so a key holding a large share of the rows never has to be
gathered and sorted in one task, unlike ``row_number()`` over a window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def top_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                columns: Sequence[str] | None = None, lowest: bool = False) -> DataFrame:
    """The row with the greatest ``order`` tuple per key (the least with ``lowest``).

    ``order`` compares field by field; a NULL field sorts below every value.
    The output has the keys followed by ``columns`` (all other columns by
    default).
    """
    keys = list(keys)
    columns = [c for c in (columns or df.columns) if c not in keys]
    packed = F.struct(
        *[o.alias(f"_o{i}") for i, o in enumerate(order)],
        F.struct(*[F.col(c) for c in columns]).alias("_p"),
    )
    agg = F.min(packed) if lowest else F.max(packed)
    return df.groupBy(*keys).agg(agg.alias("_top")).select(*keys, *[F.col(f"_top._p.{c}").alias(c) for c in columns])
