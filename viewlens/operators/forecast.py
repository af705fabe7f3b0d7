"""Forecast of views per hour from the same hours of earlier weeks.

The forecast is the mean over the last few weeks. How many of them is decided on the
last known week, for which the weeks before it make the same forecast; one week,
which repeats the views of 7 days earlier, is the baseline.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewlens.functions.time import hour_start
from viewlens.operators.events import arrivals
from viewlens.session import checkpoint_dir

#: Weeks that a mean may go back.
WEEKS = 6
BASELINE = 1


def hourly_counts(events: DataFrame) -> DataFrame:
    """Views for every clock hour from the first to the last date, 0 without any: ``(hour_start, views)``."""
    counts = arrivals(events.where(F.col("ts").isNotNull())).groupBy(hour_start(F.col("ts")).alias("hour_start")).agg(F.count(F.lit(1)).alias("views"))
    span = counts.agg(F.min(F.to_date("hour_start")).alias("first"), F.max(F.to_date("hour_start")).alias("last")).where("first is not null")
    days = span.select(F.explode(F.sequence("first", "last")).alias("day"))
    hours = days.select(F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"), "day").select(_at(F.col("day"), F.col("hour")).alias("hour_start"))
    return hours.join(counts, "hour_start", "left").select("hour_start", F.coalesce("views", F.lit(0)).alias("views"))


def _at(day: Column, hour: Column) -> Column:
    return day.cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), hour)


def _means(hours: DataFrame) -> DataFrame:
    """For each hour up to a week ahead, the mean of the same hour in the last 1 to 6 weeks, with its views where known."""
    back = hours.select(F.explode(F.sequence(F.lit(1), F.lit(WEEKS))).alias("back"), "hour_start", F.col("views").alias("earlier"))
    back = back.withColumn("hour_start", F.col("hour_start") + F.make_dt_interval(7 * F.col("back")))
    means = [F.avg(F.when(F.col("back") <= n, F.col("earlier"))).alias(f"mean_{n}") for n in range(1, WEEKS + 1)]
    return hours.join(back.groupBy("hour_start").agg(*means), "hour_start", "full")


def _errors(means: DataFrame, first: date) -> dict[int, float]:
    """Mean absolute error of each mean over the week from ``first``; without a mean there is nothing to expect."""
    week = means.where(F.to_date("hour_start").between(F.lit(first), F.lit(first + timedelta(days=6))))
    row = week.agg(*[F.avg(F.abs(F.coalesce(f"mean_{n}", F.lit(0.0)) - F.col("views"))).alias(str(n)) for n in range(1, WEEKS + 1)]).first()
    return {n: row[str(n)] if row[str(n)] is not None else float("inf") for n in range(1, WEEKS + 1)}


def hourly_forecast(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Forecasts for the last known week and the one after it, and their errors.

    The first result has a row for each of the 336 hours: ``(hour_start, views, views_pred)``, without
    views in the week to come. Forecasts for the known week use only views before it. The second one,
    ``(model, mean_abs_error)``, compares the forecast of the known week with the baseline. Without views both are empty.
    """
    spark = events.sparkSession
    checkpoint_dir(spark)
    # One row per hour, however many views there are.
    means = _means(hourly_counts(events)).checkpoint()
    last = means.where(F.col("views").isNotNull()).agg(F.max(F.to_date("hour_start"))).first()[0]
    known = (last or date(1970, 1, 1)) - timedelta(days=6)
    errors = _errors(means, known)
    pick = lambda found: min(found, key=lambda n: (found[n], n))
    for_known, for_next = pick(_errors(means, known - timedelta(days=7))), pick(errors)
    predicted = F.when(F.to_date("hour_start") <= F.lit(last), F.col(f"mean_{for_known}")).otherwise(F.col(f"mean_{for_next}"))
    weeks = F.to_date("hour_start").between(F.lit(known), F.lit(known + timedelta(days=13)))
    result = means.where(weeks).select("hour_start", "views", F.coalesce(predicted, F.lit(0.0)).alias("views_pred"))
    rows = [("forecast", errors[for_known]), ("same_hour_last_week", errors[BASELINE])] if last else []
    return result, spark.createDataFrame(rows, "model string, mean_abs_error double")
