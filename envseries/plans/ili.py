"""Influenza-like illness (ILI) by week: warnings against earlier seasons, and a table to train forecasts on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from envseries.functions.calendar import epiweek_add, epiweek_start, iso_epiweek
from envseries.functions.text import region_code
from envseries.plans import flu
from envseries.plans.sites import weekly_pm25, weekly_temperature
from envseries.sources import replies as rp

#: Weeks back that belong to the same season: two on either side of one, two and three years.
SEASON = tuple(year * 52 + near for year in (1, 2, 3) for near in range(-2, 3))
LEAST_REFERENCE_WEEKS = 5
NEXT_WEEK = 202501


def finite(c: str) -> Column:
    return F.col(c).isNotNull() & (F.abs(F.col(c)) < float("inf"))


def week_number(week: str) -> Column:
    """Weeks since 1970, so that neighbouring calendar weeks differ by one; NULL for a week that doesn't exist."""
    return F.floor((F.unix_date(epiweek_start(week)) + 3) / 7)


def alerts(flu_stored: DataFrame) -> DataFrame:
    """Whether each region's weekly ILI is above what the same season brought in earlier years, and for how many weeks.

    The limit is the mean of the season's earlier weeks plus two standard deviations.  Only earlier
    weeks of the same region count, so a warning never changes afterwards.
    """
    rates = flu_stored.where(finite("wili")).withColumn("week", week_number("epiweek")).where("week is not null").groupBy(
        "region", "epiweek", "week").agg(F.max("wili").alias("wili"))
    earlier = rates.select("region", F.explode(F.array(*(F.col("week") + n for n in SEASON))).alias("week"), F.col("wili").alias("past"))
    # Equal rates are their own mean, whatever a sum of them would round to.
    mean = F.when(F.min("past") == F.max("past"), F.min("past")).otherwise(F.avg("past"))
    usual = earlier.groupBy("region", "week").agg(F.count("*").cast("int").alias("n"), mean.alias("mean"), F.stddev_samp("past").alias("spread"))
    enough = F.col("n") >= LEAST_REFERENCE_WEEKS
    judged = rates.join(usual, ["region", "week"], "left").select(
        "region", "epiweek", "week", "wili", F.coalesce("n", F.lit(0)).alias("reference_weeks"), F.when(enough, F.col("mean")).alias("expected"),
        F.when(enough, F.col("mean") + 2 * F.col("spread")).alias("upper_limit")).withColumn("above", F.col("wili") > F.col("upper_limit"))
    region = Window.partitionBy("region").orderBy("week")  # one row for each calendar week
    goes_on = F.coalesce(F.lag("above").over(region) & (F.lag("week").over(region) == F.col("week") - 1), F.lit(False))
    began = F.last(F.when(F.col("above") & ~goes_on, F.col("week")), ignorenulls=True)
    counted = judged.withColumn("goes_on", goes_on).withColumn("began", began.over(region))
    return counted.select("region", "epiweek", "wili", "reference_weeks", "expected", "upper_limit", "above",
                          F.when(F.col("above"), F.col("week") - F.col("began") + 1).otherwise(0).cast("int").alias("weeks_above"))


def figures(flu_stored: DataFrame, flu_landed: DataFrame) -> DataFrame:
    """Every dated ILI figure ever released: ``region``, ``epiweek``, ``release_date`` and ``wili``."""
    landed = flu.flu_clip_to_chunk(flu.flu_coerce_types(rp.flu_payload_rows(flu_landed)))
    columns = [region_code("region").alias("region"), "epiweek", "release_date", "wili"]
    return flu_stored.select(*columns).unionByName(landed.select(*columns)).where(
        finite("wili") & F.col("release_date").isNotNull() & epiweek_start("epiweek").isNotNull() & F.col("region").isNotNull())


def training_set(flu_stored: DataFrame, flu_landed: DataFrame, weather_stored: DataFrame, pm25_stored: DataFrame,
                 next_week: int = NEXT_WEEK) -> DataFrame:
    """Per region and week what was known on its Monday, beside the figure finally reported.

    Figures are revised for weeks after their first release, so a model trained on final ones would
    look better than it is.  Here a later release changes ``target`` only.  ``next_week`` is the week to predict.
    """
    known = figures(flu_stored, flu_landed)
    newest = F.max(F.struct("release_date", "wili"))
    final = known.groupBy("region", "epiweek").agg(newest["wili"].alias("target"))
    rows = final.unionByName(known.select("region").distinct().select("region", F.lit(next_week).cast("long").alias("epiweek"), F.lit(None).cast("double").alias("target"))).groupBy(
        "region", "epiweek").agg(F.max("target").alias("target")).withColumn("week_start", epiweek_start("epiweek"))

    # A figure counts from its release, and for later weeks than its own.  Per week only the first one matters here.
    first = known.groupBy("region", "epiweek").agg(F.min("release_date").alias("release"))
    monday = F.unix_date(F.col("week_start")) * F.lit(86_400_000_000)
    events = first.select("region", F.col("epiweek").alias("seen"), F.lit(None).cast("long").alias("epiweek"),
                          F.greatest(F.unix_micros("release"), F.unix_date(epiweek_start("epiweek")) * F.lit(86_400_000_000)).alias("at"))
    asked = rows.select("region", F.lit(None).cast("long").alias("seen"), "epiweek", monday.alias("at"))
    before = Window.partitionBy("region").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)  # two rows for each calendar week
    latest = events.unionByName(asked).withColumn("known_week", F.max("seen").over(before)).where("epiweek is not null")

    wanted = latest.join(rows.select("region", "epiweek", "week_start"), ["region", "epiweek"]).select(
        "region", F.col("epiweek").alias("row"), "week_start", F.explode(F.map_from_arrays(
            F.array(*map(F.lit, ("known", "previous", "last_year"))),
            F.array("known_week", epiweek_add("known_week", -1), epiweek_add("epiweek", -52)))).alias("name", "epiweek"))
    in_time = F.unix_micros("release_date") < monday
    past = wanted.join(known, ["region", "epiweek"]).where(in_time).groupBy("region", F.col("row").alias("epiweek")).agg(
        *(F.max(F.when(F.col("name") == n, F.struct("release_date", "wili")))["wili"].alias(f"{n}_wili") for n in ("known", "previous", "last_year")))
    # Weather and PM2.5 have one row for each calendar week.
    week_before = iso_epiweek(F.date_sub("week_start", 7))
    return (rows.join(latest.select("region", "epiweek", "known_week"), ["region", "epiweek"]).join(past, ["region", "epiweek"], "left")
            .withColumn("before", week_before).join(weekly_temperature(weather_stored).withColumnRenamed("epiweek", "before"), "before", "left")
            .join(weekly_pm25(pm25_stored).withColumnRenamed("epiweek", "before"), "before", "left")
            .select("region", "epiweek", "week_start", "target", "known_week", "known_wili", "previous_wili", "last_year_wili", "temp", "pm25"))


ALERTS_SQL = """
WITH r AS (SELECT DISTINCT region, epiweek, wili, CAST(date_diff('day', DATE '1970-01-05', CAST(week_start AS DATE)) / 7 AS INT) AS w FROM
           (SELECT *, date_trunc('week', make_date(CAST(epiweek // 100 AS INT), 1, 4)) + to_days(CAST(epiweek % 100 - 1 AS INT) * 7) AS week_start
            FROM (SELECT region, epiweek, wili FROM flu_stored))
           WHERE isfinite(wili) AND epiweek % 100 >= 1 AND isoyear(week_start) * 100 + week(week_start) = epiweek),
j AS (SELECT a.region, a.epiweek, a.w, a.wili, count(b.wili) AS n, avg(b.wili) AS m, avg(b.wili) + 2 * stddev_samp(b.wili) AS u
      FROM r a LEFT JOIN r b ON a.region = b.region AND (a.w - b.w BETWEEN 50 AND 54 OR a.w - b.w BETWEEN 102 AND 106 OR a.w - b.w BETWEEN 154 AND 158)
      GROUP BY ALL),
l AS (SELECT region, epiweek, w, wili, CAST(n AS INT) AS reference_weeks, CASE WHEN n >= 5 THEN m END AS expected, CASE WHEN n >= 5 THEN u END AS upper_limit FROM j),
g AS (SELECT *, wili > upper_limit AS above FROM l),
i AS (SELECT region, w, w - row_number() OVER (PARTITION BY region ORDER BY w) AS run FROM g WHERE above),
c AS (SELECT region, w, row_number() OVER (PARTITION BY region, run ORDER BY w) AS weeks FROM i)
SELECT g.region, epiweek, wili, reference_weeks, expected, upper_limit, above, CAST(coalesce(weeks, 0) AS INT) AS weeks_above
FROM g LEFT JOIN c ON g.region = c.region AND g.w = c.w"""
