"""Next-week weighted ILI forecast from lagged rates and weekly temperature.

Features are looked up by calendar week (not by row lags), so a missing week
never shifts a lag onto the wrong week.  The model is a Spark ML
linear regression trained on all regions at once; the latest weeks of each
region are scored.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from envseries.functions.calendar import epiweek_add, epiweek_start

FEATURES = ("wili", "wili_lag1", "wili_lag2", "temp_mean_epiwk")


def ili_features(flu_stored: DataFrame, weekly_temps: DataFrame, region_label: str = "ca") -> DataFrame:
    """Per (region, epiweek): the rate, its two previous calendar weeks, the week's temperature and next week's rate."""
    rates = flu_stored.filter(F.col("wili").isNotNull()).groupBy("region", "epiweek").agg(F.avg("wili").alias("wili"))
    monday = F.unix_date(epiweek_start("epiweek"))
    weeks = Window.partitionBy("region").orderBy(monday)  # a region has one row for each calendar week

    def rate_after(n: int) -> Column:
        """The region's rate ``n`` calendar weeks later; rows without a region or with a week that does not exist have none."""
        return F.when(F.col("region").isNotNull() & monday.isNotNull(), F.max("wili").over(weeks.rangeBetween(7 * n, 7 * n)))

    temps = weekly_temps.filter(F.col("region") == region_label).select("epiweek", "temp_mean_epiwk")
    return rates.select(
        "region", "epiweek", "wili", rate_after(-1).alias("wili_lag1"), rate_after(-2).alias("wili_lag2"), rate_after(1).alias("wili_next"),
    ).join(F.broadcast(temps), "epiweek", "left")


def _filled(df: DataFrame, temp_mean: float) -> DataFrame:
    return df.withColumn("wili_lag1", F.coalesce("wili_lag1", "wili")).withColumn(
        "wili_lag2", F.coalesce("wili_lag2", "wili_lag1")).withColumn(
        "temp_mean_epiwk", F.coalesce("temp_mean_epiwk", F.lit(temp_mean)))


def ili_forecast(flu_stored: DataFrame, weekly_temps: DataFrame, latest_weeks: int = 4,
                 reg_param: float = 0.1) -> DataFrame:
    """Train on weeks with a known next week; score each region's ``latest_weeks`` most recent weeks."""
    feats = ili_features(flu_stored, weekly_temps)
    temp_mean = feats.agg(F.avg("temp_mean_epiwk")).first()[0] or 0.0
    feats = _filled(feats, float(temp_mean))
    train = feats.filter(F.col("wili_next").isNotNull())
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="wili_next", regParam=reg_param,
                         predictionCol="wili_forecast"),
    ])
    model = pipeline.fit(train)
    recent = Window.partitionBy("region").orderBy(F.col("epiweek").desc())
    latest = feats.withColumn("_r", F.row_number().over(recent)).filter(F.col("_r") <= latest_weeks).drop("_r")
    return model.transform(latest).select(
        "region", "epiweek", epiweek_add("epiweek", 1).alias("target_epiweek"), "wili", "wili_next",
        "wili_forecast")
