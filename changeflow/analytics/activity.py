"""Activity by time and wiki. Unlike on the dashboard, each event is counted once unless noted."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changeflow.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    period_index,
    period_start,
    utc_hour_of_day,
)
from changeflow.functions.events import (
    event_counts,
    event_date,
    event_period,
    sum_columns,
)
from changeflow.operators.columns import enable_exchange_reuse
from changeflow.operators.ordered import BlockedOrder, with_rolling_aggregates
from changeflow.operators.ranking import top_per_group
from changeflow.operators.windows import (
    WINDOW_START,
    TimeWindowSpec,
    filter_timestamped_events,
    count_by_window,
    with_window_bounds,
)

# Maps each known event type to its count column.
_EVENT_TYPE_COLUMNS = {
    "edit": "edits",
    "new": "new_pages",
    "log": "log_events",
    "categorize": "categorizations",
}


def activity_by_wiki(
    events: DataFrame, window_spec: TimeWindowSpec = TimeWindowSpec()
) -> DataFrame:
    """Return each wiki's dashboard total, actual event count and share of all events."""
    windows_per_event = window_spec.number_containing(F.col("timestamp"))
    counts = enable_exchange_reuse(
        filter_timestamped_events(events)
        .groupBy("wiki")
        .agg(
            F.sum(windows_per_event).alias("total_edits"),
            F.count("*").alias("event_count"),
        )
    )
    total_events = counts.agg(F.sum("event_count")).scalar()
    return counts.withColumn("share", F.col("event_count") / total_events)


def events_per_minute(events: DataFrame) -> DataFrame:
    """Count events per non-empty minute, with a trailing one-hour sum and a running total."""
    minute = event_period(MINUTE).alias("minute")
    minute_counts = enable_exchange_reuse(
        filter_timestamped_events(events).groupBy(minute).agg(*event_counts())
    )
    blocked_order = BlockedOrder(
        [], period_index(F.col("minute"), DAY // MINUTE), ["minute"]
    )
    totals = blocked_order.running_sum(
        minute_counts, F.col("event_count"), "running_total"
    )
    rolling = with_rolling_aggregates(
        totals, [], "minute", HOUR // MINUTE, {"trailing_hour": F.sum("event_count")}
    )
    return rolling.select(
        period_start(F.col("minute"), MINUTE).alias("minute_start"),
        "event_count",
        "bot_events",
        "trailing_hour",
        "running_total",
    )


def activity_by_domain(events: DataFrame) -> DataFrame:
    """Count events per domain, with one column for each event type."""
    event_type = F.col("type")
    return events.groupBy(F.coalesce("meta.domain", "server_name").alias("domain")).agg(
        F.count("*").alias("event_count"),
        *[
            F.count_if(event_type == name).alias(column)
            for name, column in _EVENT_TYPE_COLUMNS.items()
        ],
        F.count_if(event_type.isNull() | ~event_type.isin(*_EVENT_TYPE_COLUMNS)).alias(
            "other_events"
        ),
    )


def bot_share_by_hour(events: DataFrame) -> DataFrame:
    """Return each wiki's bot and human event counts and bot share for all 24 hours of the day."""
    hour = utc_hour_of_day(F.col("timestamp")).alias("hour_of_day")
    map_entry = F.struct("hour_of_day", F.struct("event_count", "bot_events"))
    total_events = F.col("counts.event_count")
    bot_events = F.col("counts.bot_events")
    return (
        filter_timestamped_events(events)
        .groupBy("wiki", hour)
        .agg(*event_counts())
        .groupBy("wiki")
        .agg(F.map_from_entries(F.collect_list(map_entry)).alias("hours"))
        .withColumn("hour_of_day", F.explode(F.sequence(F.lit(0), F.lit(23))))
        .withColumn("counts", F.col("hours")[F.col("hour_of_day")])
        .select(
            "wiki",
            "hour_of_day",
            F.zeroifnull(bot_events).alias("bot_events"),
            F.zeroifnull(total_events - bot_events).alias("human_events"),
            (bot_events / total_events).alias("bot_share"),
        )
    )


def activity_cube(events: DataFrame) -> DataFrame:
    """Count events and distinct editors over a cube of date, wiki, type and bot flag.

    ``rolled_up`` is the grouping ID: one bit per rolled-up dimension, with date as the highest bit.
    """
    dimensions = ["event_date", "wiki", "type", "is_bot"]
    # Pre-aggregate per editor because the cube expands each row into sixteen.
    editor_counts = (
        filter_timestamped_events(events)
        .withColumn("event_date", event_date())
        .groupBy(*dimensions, "user")
        .agg(F.count("*").alias("event_count"))
    )
    cube = editor_counts.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        *sum_columns("event_count"),
        F.count_distinct("user").alias("editors"),
    )
    return cube.select("rolled_up", *dimensions, "event_count", "editors")


def top_wikis_per_window(
    events: DataFrame, k: int = 10, window_spec: TimeWindowSpec = TimeWindowSpec()
) -> DataFrame:
    """Return each window's top ``k`` wikis by event count, with their share of its events."""
    counts = with_window_bounds(
        count_by_window(filter_timestamped_events(events), ["wiki"], window_spec)
    )
    share = F.col("event_count") / F.sum("event_count").over(
        Window.partitionBy(WINDOW_START)
    )
    order = [F.desc("event_count"), F.asc_nulls_last("wiki")]
    top_wikis = top_per_group(
        counts.withColumn("share", share), [WINDOW_START], order, k
    )
    return top_wikis.select(WINDOW_START, "wiki", "position", "event_count", "share")


def wiki_daily_trend(events: DataFrame) -> DataFrame:
    """Compare each wiki's daily event count and rank with the previous calendar day."""
    rank_window = Window.partitionBy("event_date").orderBy(F.desc("event_count"))
    date_window = Window.partitionBy("wiki").orderBy(F.unix_date("event_date"))
    previous_day_window = date_window.rangeBetween(-1, -1)
    count = F.col("event_count")
    previous_count = F.col("previous_count")
    return (
        filter_timestamped_events(events)
        .groupBy(event_date().alias("event_date"), "wiki")
        .agg(F.count("*").alias("event_count"))
        .withColumn("day_rank", F.rank().over(rank_window).cast("long"))
        .withColumns(
            {
                "previous_count": F.coalesce(
                    F.max(count).over(previous_day_window), F.lit(0)
                ),
                "previous_rank": F.max("day_rank").over(previous_day_window),
            }
        )
        .withColumn("growth", F.try_divide(count - previous_count, previous_count))
    )


def activity_spikes(
    events: DataFrame, min_events: int = 10, factor: int = 4, baseline_hours: int = 24
) -> DataFrame:
    """Find the hours when a wiki's event count exceeded ``factor`` times its trailing mean."""
    baseline_window = (
        Window.partitionBy("wiki").orderBy("hour").rangeBetween(-baseline_hours, -1)
    )
    count = F.col("event_count")
    baseline_total = F.col("earlier")
    return (
        filter_timestamped_events(events)
        .groupBy("wiki", event_period(HOUR).alias("hour"))
        .agg(*event_counts())
        .withColumn("earlier", F.coalesce(F.sum(count).over(baseline_window), F.lit(0)))
        .where(
            (count >= min_events) & (count * baseline_hours > baseline_total * factor)
        )
        .select(
            "wiki",
            period_start(F.col("hour"), HOUR).alias("hour_start"),
            "event_count",
            (baseline_total / baseline_hours).alias("baseline"),
            "bot_events",
        )
    )
