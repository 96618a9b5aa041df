"""Next-day PM2.5 forecast per site, from a saved model that is judged on months it hasn't seen."""

from __future__ import annotations

import datetime as _dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from envseries.functions.calendar import lit_date, utc_date
from envseries.plans.sites import measured

FEATURES = ("last_value", "week_avg", "month_avg", "usual", "region_last")


def daily_averages(pm25_stored: DataFrame) -> DataFrame:
    """``location_id``, UTC ``date`` and the average of the day's usable readings."""
    usable = pm25_stored.where(F.col("location_id").isNotNull() & F.col("datetime_utc").isNotNull() & measured())
    return usable.groupBy("location_id", utc_date("datetime_utc").alias("date")).agg(F.avg("value").alias("actual"))


def features(daily: DataFrame, next_day: _dt.date) -> DataFrame:
    """Every site-day, and ``next_day`` for every site, with what was known the day before.

    ``last_value`` is the latest earlier average, the others are means over the
    last 7 and 28 days, over all earlier days, and over all sites on the latest
    earlier day.  Days without an earlier one are left out.  A site has at most
    one row for each calendar day, so its window is small.
    """
    asked = daily.where(F.col("date") < lit_date(next_day)).unionByName(
        daily.where(F.col("date") < lit_date(next_day)).select("location_id").distinct().select(
            "location_id", lit_date(next_day).alias("date"), F.lit(None).cast("double").alias("actual")))
    day = F.datediff("date", lit_date(_dt.date(1970, 1, 1)))
    site = Window.partitionBy("location_id").orderBy(day)
    earlier = site.rangeBetween(Window.unboundedPreceding, -1)
    everywhere = daily.groupBy("date").agg(F.avg("actual").alias("region"))  # one row for each calendar day
    known = asked.withColumns({
        "last_value": F.last("actual", ignorenulls=True).over(earlier), "usual": F.avg("actual").over(earlier),
        "week_avg": F.avg("actual").over(site.rangeBetween(-7, -1)), "month_avg": F.avg("actual").over(site.rangeBetween(-28, -1)),
    }).where("last_value is not null").join(F.broadcast(everywhere.select(F.date_add("date", 1).alias("date"), F.col("region").alias("region_last"))), "date", "left")
    return known.withColumns({c: F.coalesce(c, "last_value") for c in ("week_avg", "month_avg", "region_last")})


def train(rows: DataFrame, first_unseen: _dt.date, model_path: str) -> None:
    """Fit the model on days before ``first_unseen`` and save it."""
    known = rows.where(F.col("date") < lit_date(first_unseen))
    Pipeline(stages=[VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
                     LinearRegression(labelCol="actual", predictionCol="estimate", regParam=0.01)]).fit(known).write().save(model_path)


def forecast(spark: SparkSession, pm25_stored: DataFrame, path: str, first_unseen: _dt.date = _dt.date(2024, 11, 1),
             next_day: _dt.date = _dt.date(2025, 1, 1)) -> DataFrame:
    """Forecasts for every site-day from ``first_unseen`` on, and for ``next_day``.

    ``path`` gets the ``model``, the ``forecasts`` and ``errors``: the mean
    absolute error of the forecast and of repeating the last value.  If no day
    can be learned from, there is no model and the last value is the forecast.
    """
    rows = features(daily_averages(pm25_stored), next_day)
    unseen = rows.where(F.col("date") >= lit_date(first_unseen))
    if rows.where(F.col("date") < lit_date(first_unseen)).limit(1).count():
        train(rows, first_unseen, f"{path}/model")
        unseen = PipelineModel.load(f"{path}/model").transform(unseen)
    else:
        unseen = unseen.withColumn("estimate", F.col("last_value"))
    unseen.select("location_id", "date", "actual", "last_value", F.greatest("estimate", F.lit(0.0)).alias("forecast")).write.parquet(f"{path}/forecasts")
    found = spark.read.parquet(f"{path}/forecasts")
    found.agg(*(F.avg(F.abs(F.col(c) - F.col("actual"))).alias(c) for c in ("forecast", "last_value"))).write.parquet(f"{path}/errors")
    return found
