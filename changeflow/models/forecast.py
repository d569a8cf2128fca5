"""Forecast each wiki's hourly activity one day ahead."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changeflow.functions.clock import (
    HOUR,
    midnight_epoch_seconds,
    period_index,
    period_start,
)
from changeflow.functions.events import event_period, has_event_time, sum_columns
from changeflow.sources.scratch import materialize

_HOURS_PER_DAY = 24

# A wiki's own daily seasonality outweighs the global prior once it has this many events.
_SEASONALITY_PRIOR_EVENTS = 200

# A day's weight decays with the inverse square of its age, to a quarter after this many days.
_DECAY_DAYS = 28

# Weights by hour offset, used to smooth counts when estimating daily seasonality.
_SMOOTHING_KERNEL = {-2: 0.1, -1: 0.25, 0: 0.3, 1: 0.25, 2: 0.1}


def hourly_counts(events: DataFrame) -> DataFrame:
    """Return the event ``count`` per wiki and ``hour`` since the epoch."""
    valid_events = events.where(has_event_time() & F.col("wiki").isNotNull())
    return valid_events.groupBy("wiki", event_period(HOUR).alias("hour")).count()


def forecast_day(counts: DataFrame, day: date) -> DataFrame:
    """Return a ``forecast`` for all 24 hours of ``day`` for each wiki with earlier hourly counts.

    The forecast is the wiki's mean daily volume, distributed by its daily seasonality. Seasonality
    is smoothed over adjacent hours so a single bot run causes no spike, and is shrunk towards the
    global pattern for small wikis. All earlier events contribute, with weights that decay by age.
    """
    first_hour = midnight_epoch_seconds(day) // HOUR
    age_days = period_index(first_hour - 1 - F.col("hour"), _HOURS_PER_DAY)
    weighted_count = F.col("count") / F.pow(1 + age_days / _DECAY_DAYS, 2)
    history = counts.where(F.col("hour") < first_hour).withColumn(
        "weighted", weighted_count
    )
    effective_days = _effective_days(history)
    total_events = history.agg(F.sum("weighted")).scalar()

    wiki_profiles = _smooth_by_hour_of_day(history)
    global_profile = wiki_profiles.groupBy("hour_of_day").agg(
        F.sum("events").alias("common_events")
    )
    hour_of_day = F.explode(F.sequence(F.lit(0), F.lit(_HOURS_PER_DAY - 1))).alias(
        "hour_of_day"
    )

    volume = F.sum("events").over(Window.partitionBy("wiki"))
    prior = _SEASONALITY_PRIOR_EVENTS * F.col("common_events") / total_events
    seasonality = (F.col("events") + prior) / (volume + _SEASONALITY_PRIOR_EVENTS)
    return (
        history.select("wiki")
        .distinct()
        .select("wiki", hour_of_day)
        .join(wiki_profiles, ["wiki", "hour_of_day"], "left")
        .join(global_profile, "hour_of_day", "left")
        .fillna(0.0, ["events", "common_events"])
        .select(
            "wiki",
            (F.col("hour_of_day") + F.lit(first_hour).cast("long")).alias("hour"),
            F.coalesce(
                F.try_divide(volume * seasonality, effective_days), F.lit(0.0)
            ).alias("forecast"),
        )
    )


def backtest(events: DataFrame, day: date) -> DataFrame:
    """Compare a past day's hourly forecast with actual counts and a previous-day baseline."""
    counts = materialize(hourly_counts(events))
    lagged_counts = counts.withColumn("hour", F.col("hour") + _HOURS_PER_DAY)
    return (
        forecast_day(counts, day)
        .join(counts.withColumnRenamed("count", "actual"), ["wiki", "hour"], "left")
        .join(
            lagged_counts.withColumnRenamed("count", "previous_day"),
            ["wiki", "hour"],
            "left",
        )
        .fillna(0, ["actual", "previous_day"])
        .withColumn("hour_start", period_start(F.col("hour"), HOUR))
        .select("wiki", "hour_start", "actual", "previous_day", "forecast")
    )


def _effective_days(counts: DataFrame) -> Column:
    """Return the decay-weighted number of days with events, downweighting sparse days."""
    daily_counts = counts.groupBy(period_index(F.col("hour"), _HOURS_PER_DAY)).agg(
        *sum_columns("count", "weighted")
    )
    sum_of_squares = F.sum(F.col("weighted") * F.col("count"))
    return daily_counts.agg(F.pow(F.sum("weighted"), 2) / sum_of_squares).scalar()


def _smooth_by_hour_of_day(counts: DataFrame) -> DataFrame:
    kernel = F.map_from_arrays(
        F.lit(list(_SMOOTHING_KERNEL)), F.lit(list(_SMOOTHING_KERNEL.values()))
    )
    return (
        counts.select("*", F.explode(kernel).alias("shift", "weight"))
        .groupBy(
            "wiki",
            F.pmod(F.col("hour") + F.col("shift"), _HOURS_PER_DAY).alias("hour_of_day"),
        )
        .agg(F.sum(F.col("weighted") * F.col("weight")).alias("events"))
    )
