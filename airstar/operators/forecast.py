"""Forecast a city's fine particles a day ahead from what it measured until now.

The forecast for an hour weighs the value a day before, the mean of the day and of the week
up to then, and the mean of the same hour over the week up to then. The weights are one linear model for all
cities, fitted by least squares on hours that lie before everything it is tried on.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airstar.functions import columns as fc

AHEAD = 24  # hours between the last reading that a forecast uses and its own hour
TRIED_DAYS, GAP_DAYS = 7, 8  # days before the latest hour that are forecast, and that the model never learns from
FEATURES = ["day_before", "day_mean", "week_mean", "same_hour_mean"]


def day_ahead(latest: DataFrame, measure: str = "pm2_5") -> DataFrame:
    """For each hour with a value a day before: ``ville, at`` (hours since 1970), the features and the ``actual`` value, if any.

    ``latest`` has one reading per city and hour. Features use only readings up to a day before the hour.
    """
    hours = latest.where(F.col(measure).isNotNull() & ~F.isnan(measure)).select(
        "ville", fc.epoch_hour("date_heure").alias("h"), F.col(measure).alias("day_before"))
    city = Window.partitionBy("ville").orderBy("h")
    same_hour = Window.partitionBy("ville", F.pmod("h", F.lit(24))).orderBy("h")

    def mean(window, span: int) -> Column:
        return F.avg("day_before").over(window.rangeBetween(-span, 0))

    return hours.select(
        "ville", (F.col("h") + AHEAD).alias("at"), "day_before", mean(city, 23).alias("day_mean"), mean(city, 167).alias("week_mean"),
        mean(same_hour, 167).alias("same_hour_mean"), F.max("day_before").over(city.rangeBetween(AHEAD, AHEAD)).alias("actual"))


def learn(rows: DataFrame, last_hour: int) -> PipelineModel | None:
    """The model fitted on hours up to ``GAP_DAYS`` before ``last_hour``; None if there are none."""
    past = rows.where(F.col("actual").isNotNull() & (F.col("at") <= last_hour - GAP_DAYS * 24))
    if past.isEmpty():
        return None
    return Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        LinearRegression(labelCol="actual", predictionCol="forecast", regParam=0.1, elasticNetParam=0.0)]).fit(past)


def forecast(rows: DataFrame, model: PipelineModel | None, last_hour: int) -> DataFrame:
    """``ville, hour, forecast, actual, day_before`` for the last week and the day after ``last_hour``; without a model, the value a day before."""
    recent = rows.where(F.col("at") > last_hour - TRIED_DAYS * 24)
    told = model.transform(recent) if model else recent.withColumn("forecast", F.col("day_before"))
    return told.select("ville", F.timestamp_seconds(F.col("at") * 3600).alias("hour"), F.greatest("forecast", F.lit(0.0)).alias("forecast"),
                       "actual", "day_before")


def errors(forecasts: DataFrame) -> DataFrame:
    """Mean absolute error of the forecasts, beside that of taking the value a day before."""
    return forecasts.where("actual is not null").agg(
        F.count(F.lit(1)).alias("n_hours"), F.avg(F.abs(F.col("forecast") - F.col("actual"))).alias("forecast_error"),
        F.avg(F.abs(F.col("day_before") - F.col("actual"))).alias("day_before_error"))
