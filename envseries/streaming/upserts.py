"""Streaming merges into stored tables.

The stored table as it was when the stream started is kept as the base.
The stream maintains, per merge key, the winning row of everything it has
seen (its state, a partitioned table), and each micro-batch recomputes only
the partitions it touches as ``base minus winner keys plus winners``.  State
and table each switch to a batch's files in one step.  The result is the same
however the input is split into batches, and replaying a batch after a restart
recomputes the same partitions.
"""

from __future__ import annotations

import datetime as _dt
import itertools
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from envseries import settings
from envseries.functions.calendar import utc_date
from envseries.operators.upsert import (
    merge_rows, one_per_key, partition_folders, partition_names, path_exists, read_folders, replace_partitions,
)
from envseries.plans import coverage as cov
from envseries.plans import ingest as ing
from envseries.session import stored as written
from envseries.sources import replies as rp
from envseries.sources import tables as tb
from envseries.sources.schemas import PM25_COLUMNS, PM25_KEY, PM25_STAGING_SCHEMA, WEATHER_COLUMNS, WEATHER_KEY, WEATHER_LANDED_SCHEMA
from envseries.streaming.common import landed_stream, read_epochs, run_available, write_epoch_once


def merge_batch_into(spark: SparkSession, batch: DataFrame, *, base_path: str, state_path: str, live_path: str,
                     keys: Sequence[str], order: Sequence[Column], columns: Sequence[str], part_col: str,
                     part_value: Column, cluster: Sequence[str], table_columns: Sequence[str] | None = None) -> None:
    """Fold one micro-batch into the winners state and recompute the touched live partitions.

    Rows without a full key are kept and merged as in a batch merge.  The state keeps
    ``columns``; the live table keeps ``table_columns`` (``columns`` by default).
    """
    keys, columns = list(keys), list(columns)
    table_columns = list(table_columns or columns)
    batch = batch.select(*columns)
    names = partition_names(part_col, [r[0] for r in batch.select(part_value.alias("part")).distinct().collect()])
    if not names:
        return

    def rows_in(path: str, names_of: Sequence[str]) -> DataFrame:
        folders = partition_folders(spark, path)
        return read_folders(spark, [folders[n] for n in names if n in folders], batch.select(*names_of).schema)

    winners = one_per_key(rows_in(state_path, columns).unionByName(batch), keys, list(order))
    replace_partitions(spark, state_path, winners, part_col, part_value, cluster)
    merged = merge_rows(rows_in(base_path, table_columns), rows_in(state_path, table_columns), keys)
    replace_partitions(spark, live_path, merged, part_col, part_value, cluster)


def written_once(spark: SparkSession, path: str, write: Callable[[str], object]) -> str:
    """The folder of a starting set of rows: ``path``, or the next ``path-1``, ``path-2``, ... that is complete.

    Spark marks a folder when all its files are in place.  One without the mark is left from a run
    that stopped while writing; it is passed over, and the rows are written to the next free folder.
    """
    for folder in itertools.chain([path], (f"{path}-{n}" for n in itertools.count(1))):
        if not path_exists(spark, folder):
            write(folder)
            return folder
        if path_exists(spark, f"{folder}/_SUCCESS"):
            return folder


def copy_base(stored: DataFrame, base_path: str, live_path: str, part_col: str, part_value: Column,
              cluster: Sequence[str]) -> tuple[str, str]:
    """Write the starting table twice, the base (kept as it is) and the live table; returns their folders."""
    return (tb.write_partitioned(stored, base_path, part_col, part_value, cluster),
            tb.write_partitioned(stored, live_path, part_col, part_value, cluster))


# PM2.5 staging rows into the stored readings.


def pm25_stream_upsert(spark: SparkSession, stored: DataFrame, landing: str, work: str,
                       max_files_per_trigger: int | None = None) -> str:
    """Merge staging files landing in ``landing`` into the stored readings; returns the live table folder.

    ``work`` holds the base, state, live table and stream checkpoint, so a
    call with the same ``work`` continues where the previous one stopped.
    """
    part_col, part_value = ing.PM25_PART, utc_date("datetime_utc")
    base, state, live = f"{work}/base", f"{work}/state", f"{work}/live"
    base, live = copy_base(stored.select(*PM25_COLUMNS), base, live, part_col, part_value, ing.PM25_CLUSTER)
    stream = landed_stream(spark, landing, PM25_STAGING_SCHEMA, max_files_per_trigger)

    def process(batch: DataFrame, epoch: int) -> None:
        merge_batch_into(spark, tb.pm25_cast_rename(batch), base_path=base, state_path=state, live_path=live, keys=PM25_KEY,
                         order=ing.pm25_batch_order(), columns=PM25_COLUMNS, part_col=part_col,
                         part_value=part_value, cluster=ing.PM25_CLUSTER)

    run_available(stream.writeStream.foreachBatch(process), f"{work}/checkpoint")
    return live


# Weather replies into the stored daily table.


def weather_stream_ingest(spark: SparkSession, points: DataFrame, stored: DataFrame, landing: str, work: str,
                          lo: _dt.date = settings.DAY_RANGE[0], hi: _dt.date = settings.DAY_RANGE[1],
                          run_ts: _dt.datetime = settings.RUN_TS, max_files_per_trigger: int | None = None) -> str:
    """Fill weather gaps from replies landing in ``landing``; returns the live table folder.

    Gap windows are fixed from ``stored`` when the stream first starts and
    kept in ``work``.  Unusable and ragged replies of each batch are
    quarantined under ``work/quarantine``.
    """
    part_col, part_value = tb.partition_column("date", "month"), tb.partition_expr("date", "month")
    base, state, live = f"{work}/base", f"{work}/state", f"{work}/live"
    gaps_path = written_once(spark, f"{work}/gaps", cov.gap_windows(points, stored, lo, hi).write.parquet)
    gaps = spark.read.parquet(gaps_path)
    base, live = copy_base(stored.select(*WEATHER_COLUMNS), base, live, part_col, part_value, ing.WEATHER_CLUSTER)
    stream = landed_stream(spark, landing, WEATHER_LANDED_SCHEMA, max_files_per_trigger)
    cols = [*WEATHER_COLUMNS, "arrival", "pos"]

    def process(batch: DataFrame, epoch: int) -> None:
        replies = rp.weather_replies(batch)
        good = replies.filter(~F.col("ragged"))
        bad = batch.join(good.select("arrival"), "arrival", "left_anti")
        write_epoch_once(bad.select("point_id", "chunk_start", "chunk_end", "status", "arrival"), f"{work}/quarantine", epoch)
        used = good.join(gaps, ing.WEATHER_WINDOW, "left_semi")
        write_epoch_once(used.select(*ing.WEATHER_WINDOW).distinct(), f"{work}/answered", epoch)
        days = rp.weather_days(used).filter(F.col("date").between(F.col("chunk_start"), F.col("chunk_end")))
        rows = written(ing.stamp_lineage(days, run_ts).select(*cols), "weather-days")
        merge_batch_into(spark, rows, base_path=base, state_path=state, live_path=live, keys=WEATHER_KEY,
                         order=[F.col("arrival"), F.col("pos")], columns=cols, part_col=part_col,
                         part_value=part_value, cluster=ing.WEATHER_CLUSTER, table_columns=WEATHER_COLUMNS)

    run_available(stream.writeStream.foreachBatch(process), f"{work}/checkpoint")
    return live


def read_weather_live(spark: SparkSession, live: str) -> DataFrame:
    return ing.read_weather_table(spark, live)


def read_pm25_live(spark: SparkSession, live: str) -> DataFrame:
    return ing.read_pm25_table(spark, live)


def stream_failed_windows(spark: SparkSession, work: str) -> DataFrame:
    """Gap windows fixed at the start that no used reply filled; the stream must have started in ``work``."""
    def missing(folder: str) -> None:
        raise FileNotFoundError(f"no stream has fixed its gap windows in {work}")

    gaps = spark.read.parquet(written_once(spark, f"{work}/gaps", missing))
    answered = read_epochs(spark, f"{work}/answered", gaps.schema)
    return gaps.join(answered, ing.WEATHER_WINDOW, "left_anti")


__all__ = ["pm25_stream_upsert", "weather_stream_ingest", "read_weather_live", "read_pm25_live",
           "stream_failed_windows", "read_epochs"]
