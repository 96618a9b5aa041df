"""Intermediate tables in the shared work folder."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from envseries.session import stored

ARROW_BYTES = 8 << 20
#: Bits of the bitmap that stands for a set of ids (4 MB), and of each part that Spark builds.
MARKS, PART_MARKS = 1 << 25, 1 << 15

#: Keys with a larger share of the rows than one in so many are joined apart.
HOT_KEYS = 1_000


def in_arrow(df: DataFrame, run: Callable, schema: object) -> DataFrame:
    """``df.mapInArrow(run, schema)`` with batches limited by bytes, so that long texts don't add up."""
    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from run(batches)
        give_back()

    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(ARROW_BYTES))
    return df.mapInArrow(whole, schema)


def give_back() -> None:
    """Return freed memory to the system.  Spark keeps a task's Python process for later tasks, and the heap beside it needs the room."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only glibc has it
    if trim:
        trim(0)


def looked_up(rows: DataFrame, table: DataFrame, keys: list[str], counted: str | None = None) -> DataFrame:
    """Join ``rows`` to the row of ``table`` with the same ``keys``, of which ``table`` has at most one.

    Keys that more than one in ``HOT_KEYS`` of the rows share are looked up in a broadcast of their at
    most ``HOT_KEYS`` rows of ``table``, so that no task gets all rows of such a key.  ``counted`` names
    a column of ``table`` that already holds the number of rows for each key.
    """
    counts = rows.groupBy(*keys).agg(F.count("*").alias("n")) if counted is None else table.select(*keys, F.col(counted).alias("n"))
    total = counts.agg(F.sum("n")).first()[0] or 0
    hot = stored(counts.where(F.col("n") * HOT_KEYS > total).select(*keys), "hot-keys")
    common = rows.join(F.broadcast(table.join(F.broadcast(hot), keys, "left_semi")), keys)
    return common.unionByName(rows.join(F.broadcast(hot), keys, "left_anti").join(table, keys))


def bitmap(spots: DataFrame) -> np.ndarray:
    """The bytes of a bitmap of ``MARKS`` bits in which every ``spot`` (from 1) is set."""
    parts = spots.groupBy(F.bitmap_bucket_number("spot").alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("spot")).alias("marks")).collect()
    marks = np.zeros((MARKS // PART_MARKS, PART_MARKS // 8), np.uint8)
    for row in parts:
        marks[row["part"] - 1] = np.frombuffer(row["marks"], np.uint8)
    return marks.ravel()


def split_by_ids(docs: DataFrame, ids: DataFrame, own: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """Split ``docs`` into rows whose ``doc_id`` may be in ``ids``, and rows for which it surely isn't.

    ``own`` stands for the documents' ``doc_id`` if it is given.
    Only the first part then needs a join, so the other rows' texts aren't shuffled.  The ids mark a
    bitmap by their hash; its size is fixed, however many there are, and a mark may stand for others.
    """
    def spot(key: Column) -> Column:
        return (F.pmod(F.xxhash64(key.cast("long")), F.lit(MARKS)) + 1).alias("spot")

    marks = bitmap(ids.select(spot(F.col("doc_id"))))

    def rows(marked: int) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                at = batch.column(batch.num_columns - 1).to_numpy() - 1
                yield batch.filter(pa.array((marks[at >> 3] >> (at & 7)) & 1 == marked)).select(range(batch.num_columns - 1))

        return docs.select("*", spot(F.col("doc_id") if own is None else own)).transform(in_arrow, run, docs.schema)

    return rows(1), rows(0)
