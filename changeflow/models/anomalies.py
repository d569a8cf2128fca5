"""Score gold windows for anomalies against each wiki's baseline."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeflow.functions.clock import utc_hour_of_day
from changeflow.functions.events import EVENT_TYPES, sum_where
from changeflow.operators.joins import join_on_keys
from changeflow.operators.windows import WINDOW_START
from changeflow.sources.scratch import materialize

_TYPE_COUNT_COLUMNS = [f"{event_type}_events" for event_type in (*EVENT_TYPES, "other")]
_ASPECTS = ("volume", "bots", "types")

# Prior weight, in windows, for shrinking an hour's expected volume towards the wiki's overall mean.
_VOLUME_PRIOR_WINDOWS = 30


def window_anomalies(gold: DataFrame) -> DataFrame:
    """Return one row per wiki and non-empty window, scored on volume, bot share and type mix.

    Each aspect is a deviance, twice the log-likelihood ratio against the baseline: Poisson for
    the volume at that hour of day, multinomial for bot share and type mix. It is divided by the
    wiki's mean deviance to correct for overdispersion, so noisy wikis are not always flagged.
    Scores are about 1 or less in a typical window. ``anomaly_score`` is their sum and
    ``main_cause`` names the largest. Empty windows are not scored; use ``feed_silences`` to
    detect outages.
    """
    deviances = materialize(_with_deviances(materialize(_window_profiles(gold))))
    dispersions = deviances.groupBy("wiki").agg(
        *[
            F.greatest(F.avg(aspect), F.lit(1.0)).alias(f"usual_{aspect}")
            for aspect in _ASPECTS
        ]
    )
    scores = {aspect: F.col(aspect) / F.col(f"usual_{aspect}") for aspect in _ASPECTS}
    causes = [
        F.struct(score.alias("score"), F.lit(aspect).alias("aspect"))
        for aspect, score in scores.items()
    ]
    return join_on_keys(deviances, dispersions, ["wiki"], "inner").select(
        WINDOW_START,
        "wiki",
        "event_count",
        "usual_count",
        (F.col("bot_events") / F.col("event_count")).alias("bot_share"),
        "usual_bot_share",
        *[score.alias(f"{aspect}_score") for aspect, score in scores.items()],
        reduce(operator.add, scores.values()).alias("anomaly_score"),
        F.greatest(*causes)["aspect"].alias("main_cause"),
    )


def _window_profiles(gold: DataFrame) -> DataFrame:
    event_type = F.when(F.col("type").isin(*EVENT_TYPES), F.col("type")).otherwise(
        "other"
    )
    conditions = {
        "event_count": F.lit(True),
        "bot_events": F.col("is_bot"),
        "human_events": ~F.col("is_bot"),
        **{f"{name}_events": event_type == name for name in (*EVENT_TYPES, "other")},
    }
    return (
        gold.groupBy(WINDOW_START, "wiki")
        .agg(
            *[
                sum_where("event_count", condition).alias(name)
                for name, condition in conditions.items()
            ]
        )
        .withColumn("hour_of_day", utc_hour_of_day(F.unix_seconds(WINDOW_START)))
    )


def _with_deviances(windows: DataFrame) -> DataFrame:
    columns_by_aspect = {
        "bots": ["bot_events", "human_events"],
        "types": _TYPE_COUNT_COLUMNS,
    }
    # Laplace smoothing avoids zero probabilities for classes a wiki has never had.
    shares = [
        ((F.sum(column) + 1) / (F.sum("event_count") + len(columns))).alias(
            f"share_of_{column}"
        )
        for columns in columns_by_aspect.values()
        for column in columns
    ]
    wiki_stats = windows.groupBy("wiki").agg(
        F.avg("event_count").alias("mean_count"), *shares
    )
    hourly_stats = windows.groupBy("wiki", "hour_of_day").agg(
        F.sum("event_count").alias("hour_events"), F.count("*").alias("hour_windows")
    )

    observed_count = F.col("event_count")
    expected_count = (
        F.col("hour_events") + _VOLUME_PRIOR_WINDOWS * F.col("mean_count")
    ) / (F.col("hour_windows") + _VOLUME_PRIOR_WINDOWS)
    with_hourly_stats = join_on_keys(
        windows, hourly_stats, ["wiki", "hour_of_day"], "inner"
    )
    return join_on_keys(with_hourly_stats, wiki_stats, ["wiki"], "inner").select(
        WINDOW_START,
        "wiki",
        "event_count",
        "bot_events",
        expected_count.alias("usual_count"),
        F.col("share_of_bot_events").alias("usual_bot_share"),
        _poisson_deviance(observed_count, expected_count).alias("volume"),
        *[
            _multinomial_deviance(columns).alias(aspect)
            for aspect, columns in columns_by_aspect.items()
        ],
    )


def _multinomial_deviance(count_columns: Sequence[str]) -> Column:
    """Return the multinomial deviance of a window's event counts across ``count_columns``."""
    total = F.col("event_count")
    deviances = [
        _poisson_deviance(F.col(column), total * F.col(f"share_of_{column}"))
        for column in count_columns
    ]
    return reduce(operator.add, deviances)


def _poisson_deviance(observed: Column, expected: Column) -> Column:
    """Return the Poisson deviance of a single count."""
    log_term = F.when(observed > 0, observed * F.log(observed / expected)).otherwise(
        0.0
    )
    return F.greatest(2 * (log_term - observed + expected), F.lit(0.0))
