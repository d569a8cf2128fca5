"""Sliding event-time window aggregations that transform silver events into gold counts."""

from collections.abc import Sequence
from dataclasses import dataclass
from math import gcd

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeflow.functions.clock import (
    MINUTE,
    event_time,
    period_index,
    period_start,
    utc_date,
)
from changeflow.functions.events import (
    event_period,
    has_event_time,
    is_bot,
    sum_columns,
)

WINDOW_START = "window_start_timestamp"
WINDOW_END = "window_end_timestamp"

# The payload fields required to build gold, and the keys its counts are grouped by.
GOLD_FIELDS = ("timestamp", "wiki", "bot", "type")
GOLD_GROUP_KEYS = ("wiki", "is_bot", "type")


@dataclass(frozen=True)
class TimeWindowSpec:
    """Size and slide of epoch-aligned time windows with an exclusive end.

    When windows overlap, an event is counted in each of them, so sums across windows exceed the
    number of events. Set the slide equal to the size (tumbling windows) to count each event once.
    """

    size_seconds: int = 5 * MINUTE
    slide_seconds: int = 2 * MINUTE

    def __post_init__(self) -> None:
        if not 0 < self.slide_seconds <= self.size_seconds:
            raise ValueError("the slide must be positive and no longer than the window")

    def pane(self) -> Column:
        """Return the start of an event's pane, an interval whose events share the same windows."""
        pane_seconds = gcd(self.size_seconds, self.slide_seconds)
        return period_start(event_period(pane_seconds), pane_seconds).alias("pane")

    def number_containing(self, epoch_seconds: Column) -> Column:
        """Return the number of windows that contain the given time."""
        last_ended_index = period_index(
            epoch_seconds - self.size_seconds, self.slide_seconds
        )
        return period_index(epoch_seconds, self.slide_seconds) - last_ended_index

    def containing(self, time_column: Column | str) -> Column:
        """Return the ``window`` struct column, which expands a row into one row per window."""
        return F.window(
            time_column, f"{self.size_seconds} seconds", f"{self.slide_seconds} seconds"
        )


def filter_timestamped_events(events: DataFrame) -> DataFrame:
    """Keep events with a valid event time, and add ``event_timestamp`` and ``is_bot``."""
    return events.where(has_event_time()).withColumns(
        {"event_timestamp": event_time(F.col("timestamp")), "is_bot": is_bot()}
    )


def count_by_window(
    timestamped_events: DataFrame,
    keys: Sequence[str] = GOLD_GROUP_KEYS,
    windows: TimeWindowSpec = TimeWindowSpec(),
    count_exprs: Sequence[Column] = (),
) -> DataFrame:
    """Compute ``event_count``, or the given named counts, grouped by ``window`` and ``keys``.

    Null keys form their own groups. Batch input is pre-aggregated by pane, so only the partial
    counts are expanded into overlapping windows (Li et al., 2005). Streaming input is aggregated
    directly, so that it needs only one stateful operator.
    """
    count_exprs = count_exprs or [F.count("*").alias("event_count")]
    if timestamped_events.isStreaming:
        return timestamped_events.groupBy(
            windows.containing("event_timestamp"), *keys
        ).agg(*count_exprs)
    pane_counts = timestamped_events.groupBy(windows.pane(), *keys).agg(*count_exprs)
    measures = pane_counts.drop("pane", *keys).columns
    return pane_counts.groupBy(windows.containing("pane"), *keys).agg(
        *sum_columns(*measures)
    )


def with_window_bounds(df: DataFrame) -> DataFrame:
    """Flatten the ``window`` struct into leading start and end timestamp columns."""
    bounds = F.col("window.start").alias(WINDOW_START), F.col("window.end").alias(
        WINDOW_END
    )
    return df.select(*bounds, "*").drop("window")


def compute_gold_counts(
    events: DataFrame, windows: TimeWindowSpec = TimeWindowSpec()
) -> DataFrame:
    """Count events by window, wiki, bot flag and type, including late-arriving events."""
    return with_window_bounds(
        count_by_window(filter_timestamped_events(events), GOLD_GROUP_KEYS, windows)
    )


def window_date() -> Column:
    """Return the UTC date of the window start, which is used to partition window counts."""
    return utc_date(F.unix_seconds(WINDOW_START))
