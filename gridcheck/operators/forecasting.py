"""Load forecasts from the meters' own history.

The all-meter load per clock hour is an aggregate with one row per hour, so the
feature tables grow with the time span, not with the number of meters. The
models see only loads from before the forecast window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcheck.functions import HOUR_US, epoch_us, from_epoch_us


def hourly_load(clean: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Energy per clock hour ``[h, h + 1 hour)`` (and per ``by`` keys).

    Every hour with a usable reading has a row; null readings add 0.
    """
    hour_us = F.floor(epoch_us("ts") / F.lit(HOUR_US)) * F.lit(HOUR_US)
    return clean.groupBy(*by, from_epoch_us(hour_us.cast("long")).alias("hour")).agg(
        F.coalesce(F.sum("kwh"), F.lit(0.0)).alias("load")
    )


def load_forecast(clean: DataFrame, cutoff: str, end: str, half_life_days: float = 7.0) -> DataFrame:
    """Hourly all-meter load for ``[cutoff, end)``, learnt from all readings before ``cutoff``.

    The model is a daily profile: for every clock hour, the weighted median of all
    earlier loads at that hour, where a day counts half as much as the one
    ``half_life_days`` after it. Medians resist the day-to-day swing of daily
    meters that report at midnight, which makes this beat repeating the load of
    two weeks earlier.
    """
    lo = F.to_timestamp_ntz(F.lit(cutoff))
    hi = F.to_timestamp_ntz(F.lit(end))
    hod = F.hour("hour")
    age = (F.lit(cutoff).cast("date").cast("timestamp_ntz") - F.col("hour")).cast("interval day to second")
    days = F.extract(F.lit("DAY"), age).cast("double")
    past = hourly_load(clean.where(F.col("ts") < lo)).select(
        hod.alias("hod"), "load", "hour", F.pow(F.lit(0.5), days / F.lit(half_life_days)).alias("_w")
    )
    # One row per hour of the past, so each clock hour's window has one row per day.
    rising = Window.partitionBy("hod").orderBy("load", "hour").rowsBetween(Window.unboundedPreceding, 0)
    reached = past.withColumn("_upto", F.sum("_w").over(rising)).withColumn("_all", F.sum("_w").over(Window.partitionBy("hod")))
    profile = reached.where(F.col("_upto") >= F.col("_all") / 2).groupBy("hod").agg(F.min("load").alias("predicted_kwh"))
    test = hourly_load(clean.where((F.col("ts") >= lo) & (F.col("ts") < hi)))
    return test.join(F.broadcast(profile), F.hour(test["hour"]) == profile["hod"], "left").select(
        "hour",
        F.coalesce("predicted_kwh", F.lit(0.0)).alias("predicted_kwh"),
        F.col("load").alias("actual_kwh"),
    )


def peak_hour_forecast(area_clean: DataFrame, cutoff: str, end: str, half_life_days: float = 28.0) -> DataFrame:
    """Predicted peak hour per grid area for every day of ``[cutoff, end)``.

    The forecast needs readings from before the cutoff only. For every area and
    hour of the day it weighs how often that hour was the day's peak; a day counts
    half as much as the one ``half_life_days`` after it, and days of the same
    weekday count double. ``predicted_kwh`` is the weighted mean load of that hour.
    ``actual_hour``, ``actual_kwh`` and ``hit`` are null until a day has readings.
    """
    lo = F.to_timestamp_ntz(F.lit(cutoff))
    hi = F.to_timestamp_ntz(F.lit(end))
    load = hourly_load(area_clean.where(F.col("ts") < hi), ("area",)).withColumn("date", F.to_date("hour"))
    day = Window.partitionBy("area", "date")
    ranked = load.withColumn("_r", F.row_number().over(day.orderBy(F.col("load").desc(), "hour")))
    weight = F.pow(F.lit(0.5), F.datediff(F.lit(cutoff).cast("date"), "date") / F.lit(half_life_days))
    # One row per area, weekday and hour, whatever the length of the history.
    habit = ranked.where(F.col("hour") < lo).groupBy("area", F.dayofweek("date").alias("dow"), F.hour("hour").alias("hod")).agg(
        F.sum(F.when(F.col("_r") == 1, weight).otherwise(0.0)).alias("_peaks"),
        F.sum(weight).alias("_w"),
        F.sum(weight * F.col("load")).alias("_load"),
    )
    last = F.date_sub(F.lit(end).cast("date"), 1)
    days = habit.select("area").distinct().withColumn("date", F.explode(F.sequence(F.lit(cutoff).cast("date"), last)))
    same = F.when(F.dayofweek("date") == F.col("dow"), 2.0).otherwise(1.0)
    votes = days.join(habit, "area").groupBy("area", "date", "hod").agg(
        F.sum(same * F.col("_peaks")).alias("_votes"),
        (F.sum(same * F.col("_load")) / F.sum(same * F.col("_w"))).alias("predicted_kwh"),
    )
    best = day.orderBy(F.col("_votes").desc(), F.col("predicted_kwh").desc(), "hod")
    predicted = votes.withColumn("_r", F.row_number().over(best)).where("_r = 1")
    actual = ranked.where((F.col("hour") >= lo) & (F.col("_r") == 1))
    actual = actual.select("area", "date", F.hour("hour").alias("actual_hour"), F.col("load").alias("actual_kwh"))
    return predicted.join(actual, ["area", "date"], "left").select(
        F.col("area").cast("int").alias("area"),
        "date",
        F.col("hod").alias("predicted_hour"),
        "predicted_kwh",
        "actual_hour",
        "actual_kwh",
        (F.col("hod") == F.col("actual_hour")).alias("hit"),
    )
