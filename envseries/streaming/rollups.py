"""Streaming aggregations: latest flu release per week, hourly PM2.5 with late-row counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from envseries.functions.calendar import utc_hour
from envseries.operators.upsert import partition_folders, read_folders, upsert_table
from envseries.plans import flu as flu_plan
from envseries.session import shares
from envseries.sources import replies as rp
from envseries.sources.schemas import FLU_LANDED_SCHEMA, PM25_SCHEMA
from envseries.streaming.common import landed_stream, read_epochs, run_available, write_epoch_once

FLU_LATEST_COLUMNS = ("region", "epiweek", "week_start", "wili", "ili", "num_ili", "num_patients",
                      "release_date", "arrival")


def flu_release_stream_latest(spark: SparkSession, landing: str, work: str,
                              max_files_per_trigger: int | None = None) -> str:
    """Keep the latest release per (region, epiweek) as flu replies land; returns the result folder.

    The per-key maximum in release order is a streaming aggregation whose
    state lives in Spark's state store under the checkpoint; each trigger's
    updated keys are merged into the result table.
    """
    landed = landed_stream(spark, landing, FLU_LANDED_SCHEMA, max_files_per_trigger)
    records = flu_plan.flu_clip_to_chunk(flu_plan.flu_coerce_types(rp.flu_payload_rows(landed)))
    payload = [c for c in FLU_LATEST_COLUMNS if c not in ("region", "epiweek")]
    rd = F.col("release_date")
    best = records.groupBy("region", "epiweek").agg(F.max(F.struct(
        rd.isNull().cast("int").alias("_o0"), rd.alias("_o1"), F.col("arrival").alias("_o2"), F.col("pos").alias("_o3"),
        F.struct(*payload).alias("_p"))).alias("_top"))
    result = f"{work}/latest"

    def process(batch: DataFrame, epoch: int) -> None:
        rows = batch.select("region", "epiweek", *[F.col(f"_top._p.{c}").alias(c) for c in payload])
        upsert_table(spark, result, rows, ["region", "epiweek"], "week_monday", F.col("week_start"),
                     ["region", "epiweek"], list(FLU_LATEST_COLUMNS))

    run_available(best.writeStream.outputMode("update").foreachBatch(process), f"{work}/checkpoint")
    return result


def read_flu_latest(spark: SparkSession, result: str) -> DataFrame:
    return read_folders(spark, partition_folders(spark, result).values(), None).select(*FLU_LATEST_COLUMNS)


LATE_AFTER_HOURS = 72
BLOCK_ROWS = 1 << 18

_PARTIAL_SCHEMA = T.StructType([
    T.StructField("location_id", T.LongType()), T.StructField("hour", T.TimestampType()),
    T.StructField("readings", T.LongType()), T.StructField("value_sum", T.DoubleType()),
    T.StructField("value_n", T.LongType()), T.StructField("late_rows", T.LongType()),
])
_MAX_SCHEMA = T.StructType([T.StructField("max_ts", T.TimestampType())])


def flag_late(rows: DataFrame, before_max: F.Column | None, late_after_hours: int = LATE_AFTER_HOURS,
              block_rows: int = BLOCK_ROWS, tasks: int | None = None) -> DataFrame:
    """Flag rows more than ``late_after_hours`` before the greatest earlier time in arrival order.

    ``rows`` carry ``_file`` (sortable, in order of arrival) and ``_row`` (row index in
    the file).  The running maximum is exact and distributed: rows are cut
    into blocks of ``block_rows``; each block's maximum is combined over the
    earlier blocks (one row per block) and each row's maximum over earlier
    rows is taken inside its own block only.  The blocks are shared out among
    ``tasks`` (by default as many as Spark shuffles with).
    """
    blocked = rows.withColumn("_blk", F.floor(F.col("_row") / block_rows))
    block_max = blocked.groupBy("_file", "_blk").agg(F.max("datetime_utc").alias("_bmax"))
    earlier_blocks = Window.orderBy("_file", "_blk").rowsBetween(Window.unboundedPreceding, -1)
    prefix = block_max.withColumn("_pmax", F.max("_bmax").over(earlier_blocks)).select("_file", "_blk", "_pmax")
    in_block = Window.partitionBy("_file", "_blk").orderBy("_row").rowsBetween(Window.unboundedPreceding, -1)
    dealt = blocked.repartition(tasks, "_file", "_blk") if tasks else blocked
    with_prior = dealt.withColumn("_wmax", F.max("datetime_utc").over(in_block)).join(prefix, ["_file", "_blk"], "left")
    prior = F.greatest(F.col("_wmax"), F.col("_pmax"), before_max) if before_max is not None else F.greatest(
        F.col("_wmax"), F.col("_pmax"))
    late = F.coalesce(F.col("datetime_utc") < prior - F.expr(f"INTERVAL {late_after_hours} HOURS"), F.lit(False))
    return with_prior.withColumn("late", late).drop("_blk", "_wmax", "_pmax")


def pm25_hourly_stream_rollup(spark: SparkSession, landing: str, work: str,
                              max_files_per_trigger: int | None = None) -> str:
    """Hourly PM2.5 per site from readings landing in arrival order, counting late rows.

    Each micro-batch writes its partial sums and its greatest time once per
    epoch; the greatest time of all earlier epochs carries the running
    maximum across batches.  Returns the folder of partials.
    """
    stream = landed_stream(spark, landing, PM25_SCHEMA, max_files_per_trigger).select(
        "location_id", "value", "datetime_utc",
        F.struct("_metadata.file_modification_time", "_metadata.file_name").alias("_file"),
        F.col("_metadata.row_index").alias("_row")).filter(F.col("datetime_utc").isNotNull())
    partials, maxima = f"{work}/partials", f"{work}/maxima"

    def process(batch: DataFrame, epoch: int) -> None:
        earlier = read_epochs(spark, maxima, _MAX_SCHEMA, below=epoch).agg(F.max("max_ts")).first()[0]
        tasks = shares(batch)
        flagged = flag_late(batch, F.lit(earlier).cast("timestamp") if earlier is not None else None, tasks=tasks)
        hours = flagged.select("location_id", utc_hour("datetime_utc").alias("hour"), "value", "late")
        part = hours.repartition(tasks, "location_id", "hour").groupBy("location_id", "hour").agg(
            F.count("*").alias("readings"), F.sum("value").alias("value_sum"), F.count("value").alias("value_n"),
            F.count_if("late").alias("late_rows"))
        write_epoch_once(part, partials, epoch)
        write_epoch_once(batch.agg(F.max("datetime_utc").alias("max_ts")), maxima, epoch)

    run_available(stream.writeStream.foreachBatch(process), f"{work}/checkpoint")
    return partials


def read_hourly_rollup(spark: SparkSession, partials: str) -> DataFrame:
    """Final hourly table: partial sums of every committed epoch added up."""
    p = read_epochs(spark, partials, _PARTIAL_SCHEMA)
    return p.repartition(shares(p), "location_id", "hour").groupBy("location_id", "hour").agg(
        F.sum("readings").alias("readings"),
        F.try_divide(F.sum("value_sum"), F.sum("value_n")).alias("pm25_avg"),
        F.sum("late_rows").alias("late_rows"))
