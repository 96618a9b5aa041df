"""Keep the daily PM2.5 table up to date as batches of readings arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from envseries.functions.calendar import utc_date
from envseries.operators import upsert
from envseries.plans import ingest as ing
from envseries.plans import models
from envseries.session import cut_lineage, stored
from envseries.sources import tables as tb
from envseries.sources.schemas import PM25_SCHEMA

DAILY_PART = "measurement_day"
DAILY_CLUSTER = ("location_id",)


def create_daily_table(readings: DataFrame, path: str) -> str:
    """Write the daily averages of ``readings`` by UTC day; an existing table stays as it is."""
    return tb.write_partitioned(models.pm25_daily(models.pm25_measurements(readings)), path, DAILY_PART, F.col("measurement_date"), DAILY_CLUSTER)


def refresh_daily(spark: SparkSession, readings_path: str, daily_path: str, batch: DataFrame) -> DataFrame:
    """Merge ``batch`` into the stored readings, then compute the days it touches again; other days are neither read nor written.

    Returns the touched site-days with their new averages, ``avg_before``, and
    whether they are new.  A run that stopped after the merge is made good by
    running it again with the same batch.
    """
    batch = cut_lineage(batch)
    touched = batch.select(utc_date("datetime_utc").alias("measurement_date"), "location_id").where("measurement_date is not null").distinct()
    days = [r[0] for r in touched.select("measurement_date").distinct().collect()]  # bounded by the calendar
    before_folders = upsert.partition_folders(spark, daily_path)
    schema = models.pm25_daily(models.pm25_measurements(spark.createDataFrame([], PM25_SCHEMA))).schema
    before = upsert.read_folders(spark, [before_folders[n] for n in upsert.partition_names(DAILY_PART, days) if n in before_folders], schema)
    ing.upsert_pm25_table(spark, readings_path, batch)
    folders = upsert.partition_folders(spark, readings_path)
    readings = upsert.read_folders(spark, [folders[n] for n in upsert.partition_names(ing.PM25_PART, days) if n in folders], PM25_SCHEMA)
    after = stored(models.pm25_daily(models.pm25_measurements(readings)), "daily")
    if days:
        upsert.replace_partitions(spark, daily_path, after, DAILY_PART, F.col("measurement_date"), DAILY_CLUSTER)

    def same(other: str):
        return [F.col(f"a.{c}").eqNullSafe(F.col(f"{other}.{c}")) for c in ("measurement_date", "location_id")]

    old = before.select("measurement_date", "location_id", F.col("pm25_avg").alias("avg_before"), F.lit(False).alias("new"))
    return (after.alias("a").join(touched.alias("t"), same("t"), "left_semi").join(old.alias("o"), same("o"), "left")
            .select("a.*", "o.avg_before", F.coalesce("o.new", F.lit(True)).alias("is_new")))


def read_daily(spark: SparkSession, path: str) -> DataFrame:
    """The daily table."""
    return upsert.read_folders(spark, upsert.partition_folders(spark, path).values(), None)
