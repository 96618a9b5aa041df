"""Nightly loads of all three feeds into tables that persist, with a report per series and night."""

from __future__ import annotations

import datetime as _dt
import functools
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from envseries import settings
from envseries.functions.text import region_code
from envseries.operators.ranking import global_rank
from envseries.operators.upsert import no_rows
from envseries.plans import ingest as ing
from envseries.session import cut_lineage
from envseries.sources import replies as rp
from envseries.sources.schemas import FLU_KEY, FLU_SCHEMA, PM25_KEY, PM25_SCHEMA, WEATHER_KEY, WEATHER_SCHEMA

def split_by_arrival(landed: DataFrame, nights: int) -> list[DataFrame]:
    """The landed replies of each night: equal shares in arrival order, the first shares being no larger.

    Only the arrivals are ranked; the replies are then selected by range.
    """
    arrivals = cut_lineage(global_rank(landed.select("arrival"), [F.col("arrival")]))
    n = arrivals.count()
    ends = dict(arrivals.groupBy(F.ceil(F.col("rnk") * nights / max(n, 1)).cast("int").alias("night")).agg(
        F.max("arrival")).collect())
    out, after = [], None
    for night in range(1, nights + 1):
        share = landed.filter(F.col("arrival") <= ends[night]) if night in ends else landed.filter(F.lit(False))
        out.append(share if after is None else share.filter(F.col("arrival") > after))
        after = ends.get(night, after)
    return out


def weather_reply_counts(landed: DataFrame) -> DataFrame:
    """Per point: replies, and those that are unusable or have arrays of unequal length."""
    good = ing.good_weather_replies(landed).groupBy("point_id").agg(F.count("*").alias("good"))
    return landed.groupBy("point_id").agg(F.count("*").alias("replies")).join(good, "point_id", "left").select(
        F.col("point_id").alias("series_key"), "replies",
        (F.col("replies") - F.coalesce("good", F.lit(0))).alias("failed"))


def flu_reply_counts(landed: DataFrame) -> DataFrame:
    """Per region: replies, and those that are unusable."""
    return rp.with_usable(landed, "flu_landed").groupBy(region_code("region").alias("series_key")).agg(
        F.count("*").alias("replies"), F.count_if(~F.col("usable")).alias("failed"))


def new_and_known_keys(batch: DataFrame, table: DataFrame, keys: Sequence[str], series: str) -> DataFrame:
    """Per series: distinct batch keys that the table lacks and those that it holds."""
    keys = list(keys)
    known = table.select(*keys).distinct().withColumn("_known", F.lit(True))
    return batch.select(*keys).dropna().distinct().join(known, keys, "left").groupBy(
        F.col(series).cast("string").alias("series_key")).agg(
        F.count_if(F.col("_known").isNull()).alias("rows_inserted"),
        F.count_if(F.col("_known").isNotNull()).alias("rows_updated"))


def load_report(replies: DataFrame | None, changes: DataFrame, table: DataFrame, series: str) -> DataFrame:
    """One row per series with a reply or a loaded row: replies, failures, rows changed and rows held now."""
    none = F.lit(None).cast("long")
    seen = changes.withColumns({"replies": none, "failed": none}) if replies is None else replies.join(
        changes, "series_key", "full")
    totals = table.groupBy(F.col(series).cast("string").alias("series_key")).agg(F.count("*").alias("rows_total"))
    zero = F.lit(0).cast("long")
    return seen.join(totals, "series_key", "left").select(
        "series_key", "replies", "failed",
        *[F.coalesce(c, zero).alias(c) for c in ("rows_inserted", "rows_updated", "rows_total")])


def failed_requests(landed: DataFrame, good: DataFrame, window: Sequence[str]) -> DataFrame:
    """Requested windows of the landed replies that no good reply answers."""
    return landed.select(*window).distinct().join(good.select(*window), list(window), "left_anti")


@dataclass(frozen=True)
class Feed:
    """How one feed's table is created, merged into and read, and the column that names its series."""

    name: str
    schema: T.StructType
    keys: Sequence[str]
    series: str
    create: Callable[[DataFrame, str], str]
    upsert: Callable[[SparkSession, str, DataFrame], int]
    read: Callable[[SparkSession, str], DataFrame]


WEATHER = Feed("weather", WEATHER_SCHEMA, WEATHER_KEY, "point_id",
               ing.create_weather_table, ing.upsert_weather_table, ing.read_weather_table)
FLU = Feed("flu", FLU_SCHEMA, FLU_KEY, "region", ing.create_flu_table, ing.upsert_flu_table, ing.read_flu_table)
PM25 = Feed("pm25", PM25_SCHEMA, PM25_KEY, "sensor_id",
            ing.create_pm25_table, ing.upsert_pm25_table, ing.read_pm25_table)


def load(spark: SparkSession, feed: Feed, rows: DataFrame, replies: DataFrame | None, path: str) -> DataFrame:
    """Merge ``rows`` into the feed's table, created empty if missing; returns the load report, saved."""
    version = feed.create(no_rows(spark, feed.schema), path)
    batch = cut_lineage(rows)
    changes = cut_lineage(new_and_known_keys(batch, feed.read(spark, version), feed.keys, feed.series))
    feed.upsert(spark, version, batch)
    return cut_lineage(load_report(replies, changes, feed.read(spark, version), feed.series))


def nightly_runs(spark: SparkSession, weather_landed: DataFrame, flu_landed: DataFrame,
                 sweep: Callable[[_dt.datetime], DataFrame], tables: str,
                 nights: Sequence[_dt.datetime] = settings.NIGHTS) -> DataFrame:
    """Load each night's replies and PM2.5 sweep into the tables under ``tables``; returns the load report.

    The tables are created empty where they are missing, and each night works
    on what the last one left.  Replies are dealt to the nights in arrival
    order; ``sweep`` gives the PM2.5 readings as of a night.  Each night's
    load report and failed windows or chunks are also written beside the
    tables.  Loading the same night again leaves the tables as they are.
    """
    reports = []
    shares = zip(nights, split_by_arrival(weather_landed, len(nights)), split_by_arrival(flu_landed, len(nights)))
    for run, (as_of, weather, flu) in enumerate(shares, start=1):
        for feed, rows, replies in (
                (WEATHER, ing.stamp_lineage(rp.weather_payload_rows(weather), as_of), weather_reply_counts(weather)),
                (FLU, ing.flu_batch(flu, as_of), flu_reply_counts(flu)),
                (PM25, sweep(as_of), None)):
            report = load(spark, feed, rows, replies, f"{tables}/{feed.name}")
            ing.write_report(report, f"{tables}/{feed.name}", "nightly_load", as_of)
            reports.append(report.select(F.lit(run).alias("run"), F.lit(feed.name).alias("feed"), "*"))
        ing.write_report(failed_requests(weather, ing.good_weather_replies(weather), ing.WEATHER_WINDOW),
                         f"{tables}/weather", "failed_windows", as_of)
        regions = rp.with_usable(flu, "flu_landed").withColumn("region", region_code("region"))
        ing.write_report(failed_requests(regions, regions.filter("usable"), ing.FLU_CHUNK),
                         f"{tables}/flu", "failed_chunks", as_of)
    return functools.reduce(DataFrame.unionByName, reports)
