"""Influenza-like-illness records: typing, clipping, latest release, revision history."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from envseries.functions.calendar import epiweek_start, lit_ts
from envseries.functions.numbers import finite_double, whole_number
from envseries.functions.calendar import parse_release
from envseries.operators.latest import top_per_key
from envseries.sources.schemas import FLU_COLUMNS

TYPED_COLUMNS = ("arrival", "pos", "region", "epiweek", "wili", "ili", "num_ili", "num_patients",
                 "release_date", "chunk_start", "chunk_end", "source_url")


def flu_coerce_types(records: DataFrame) -> DataFrame:
    """Type record text: whole numbers for week and counts, finite doubles for rates, UTC releases."""
    return records.select(
        "arrival", "pos", "region",
        whole_number("epiweek").alias("epiweek"),
        finite_double("wili").alias("wili"),
        finite_double("ili").alias("ili"),
        whole_number("num_ili").alias("num_ili"),
        whole_number("num_patients").alias("num_patients"),
        parse_release("release_date").alias("release_date"),
        "chunk_start", "chunk_end", "source_url",
    )


CLIPPED_COLUMNS = ("arrival", "pos", "region", "epiweek", "week_start", "wili", "ili", "num_ili",
                   "num_patients", "release_date", "chunk_start", "chunk_end", "source_url")


def flu_clip_to_chunk(typed: DataFrame) -> DataFrame:
    """Keep records with a key, a real ISO week inside the requested chunk; add ``week_start``."""
    monday = epiweek_start("epiweek")
    return (
        typed.withColumn("week_start", monday)
        .filter(F.col("region").isNotNull() & F.col("epiweek").isNotNull() & F.col("week_start").isNotNull()
                & F.col("epiweek").between(F.col("chunk_start"), F.col("chunk_end")))
        .select(*CLIPPED_COLUMNS)
    )


def release_order(df: DataFrame) -> list:
    """Release order: an undated release ranks above every date, then later dates, arrival, pos."""
    rd = F.col("release_date")
    return [rd.isNull().cast("int"), rd, F.col("arrival"), F.col("pos")]


LATEST_COLUMNS = ("region", "epiweek", "week_start", "wili", "ili", "num_ili", "num_patients",
                  "release_date", "chunk_start", "chunk_end", "source_url", "arrival", "pos")


def latest_release(clipped: DataFrame) -> DataFrame:
    """One record per (region, epiweek): the last in release order."""
    return top_per_key(clipped, ["region", "epiweek"], release_order(clipped), columns=list(LATEST_COLUMNS)).select(
        *LATEST_COLUMNS)


def epiweek_starts(typed: DataFrame) -> DataFrame:
    """Each distinct non-NULL week of typed records with its Monday, NULL if the week does not exist."""
    return typed.select("epiweek").filter(F.col("epiweek").isNotNull()).distinct().select(
        "epiweek", epiweek_start("epiweek").alias("week_start"))


def as_stored_rows(latest: DataFrame, run_ts: _dt.datetime) -> DataFrame:
    """Latest records in the stored weekly layout, stamped with the load time."""
    return latest.withColumn("inserted_at", lit_ts(run_ts)).select(*FLU_COLUMNS)


def revision_history(clipped: DataFrame) -> DataFrame:
    """Per (region, epiweek): releases, records, first and last release and their rates.

    First and last are by release date, ties to the larger arrival and then the
    later position; undated records count only in ``records``.
    """
    rd = F.col("release_date")
    dated = rd.isNotNull()
    first = F.min(F.when(dated, F.struct(rd.alias("r"), (-F.col("arrival")).alias("a"), (-F.col("pos")).alias("p"),
                                         F.col("wili").alias("w"))))
    last = F.max(F.when(dated, F.struct(rd.alias("r"), F.col("arrival").alias("a"), F.col("pos").alias("p"),
                                        F.col("wili").alias("w"))))
    return clipped.groupBy("region", "epiweek").agg(
        F.countDistinct(rd).alias("releases"),
        F.count("*").alias("records"),
        F.min(rd).alias("first_release"),
        F.max(rd).alias("last_release"),
        first.alias("_f"), last.alias("_l"),
    ).select("region", "epiweek", "releases", "records", "first_release", "last_release",
             F.col("_f.w").alias("first_wili"), F.col("_l.w").alias("last_wili"))
