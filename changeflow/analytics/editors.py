"""Editor reports: edit volume, rankings, bot detection, retention and cross-wiki overlap."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changeflow.functions.clock import MINUTE
from changeflow.functions.events import (
    all_not_null,
    event_counts,
    event_date,
    has_event_time,
    is_bot,
    is_content_change,
    is_human_page_change,
    sum_columns,
)
from changeflow.operators.joins import join_on_keys
from changeflow.operators.ordered import with_rolling_aggregates
from changeflow.operators.ranking import top_per_group
from changeflow.sources.scratch import materialize


def edit_volume_by_namespace(events: DataFrame) -> DataFrame:
    """Aggregate change counts and bytes added and removed by wiki, namespace and bot flag."""
    old_length = F.coalesce("length.old", F.when(F.col("type") == "new", 0))
    byte_delta = F.col("length.new") - old_length
    return (
        events.where(is_content_change())
        .groupBy("wiki", "namespace", is_bot().alias("is_bot"))
        .agg(
            F.count("*").alias("changes"),
            F.count_if("minor").alias("minor_changes"),
            F.count_if(~F.col("patrolled")).alias("unpatrolled"),
            _sum_of_positive(byte_delta).alias("bytes_added"),
            _sum_of_positive(-byte_delta).alias("bytes_removed"),
        )
    )


def top_editors_per_wiki(events: DataFrame, k: int = 10) -> DataFrame:
    """Return each wiki's ``k`` most active accounts, with their cumulative share of its events."""
    user_events = events.where(F.col("user").isNotNull())
    editors = user_events.groupBy("wiki", "user").agg(
        *event_counts(), F.count_distinct("title").alias("pages")
    )
    top_editors = top_per_group(editors, ["wiki"], [F.desc("event_count"), "user"], k)
    totals = user_events.groupBy("wiki").agg(F.count("*").alias("total"))
    running_total = F.sum("event_count").over(
        Window.partitionBy("wiki").orderBy("position")
    )
    return join_on_keys(
        top_editors.withColumn("so_far", running_total), totals, ["wiki"], "inner"
    ).select(
        "wiki",
        "user",
        "position",
        "event_count",
        "bot_events",
        "pages",
        (F.col("so_far") / F.col("total")).alias("cumulative_share"),
    )


def hot_pages_daily(events: DataFrame, k: int = 10) -> DataFrame:
    """Return each day's top ``k`` pages by number of distinct human editors."""
    pages = (
        events.where(is_human_page_change() & has_event_time())
        .groupBy(event_date().alias("event_date"), "wiki", "title")
        .agg(F.count_distinct("user").alias("editors"), F.count("*").alias("changes"))
    )
    order = [F.desc("editors"), F.desc("changes"), "wiki", "title"]
    top_pages = top_per_group(pages, ["event_date"], order, k)
    return top_pages.select(
        "event_date", "wiki", "title", "position", "editors", "changes"
    )


def unflagged_bot_suspects(
    events: DataFrame, min_events: int = 10, window_seconds: int = MINUTE
) -> DataFrame:
    """Find accounts never flagged as bots with a burst of distinct events in a sliding window."""
    user_events = events.where(has_event_time() & all_not_null("user", "meta.id"))
    # The few flagged bots produce many of the events, so excluding them early shrinks the shuffle.
    flagged_bots = materialize(user_events.where("bot").select("user").distinct())
    per_second = (
        join_on_keys(user_events, flagged_bots, ["user"], "left_anti")
        .groupBy("user", "meta.id")
        .agg(F.min("timestamp").alias("second"))
        .groupBy("user", "second")
        .agg(F.count("*").alias("event_count"))
    )
    # Negate the timestamp to turn the trailing window into one that starts at each second.
    time_reversed = per_second.withColumn("reversed", -F.col("second"))
    aggregates = {"events": F.sum("event_count")}
    rolling_counts = with_rolling_aggregates(
        time_reversed, ["user"], "reversed", window_seconds, aggregates
    )
    return (
        rolling_counts.groupBy("user")
        .agg(
            F.max(F.struct("events", "reversed")).alias("peak"),
            *sum_columns("event_count")
        )
        .where(F.col("peak.events") >= min_events)
        .select(
            "user",
            F.col("peak.events").alias("peak_events"),
            F.timestamp_seconds(-F.col("peak.reversed")).alias("peak_start"),
            "event_count",
        )
    )


def editor_retention(events: DataFrame) -> DataFrame:
    """Compute daily retention of human editors, grouped into cohorts by first-seen date.

    Each editor's distinct dates are collected into one array, bounded by the input's date range.
    """
    first_date = F.array_min("dates")
    active_days = (
        events.where(has_event_time() & ~is_bot() & F.col("user").isNotNull())
        .groupBy("user")
        .agg(F.collect_set(event_date()).alias("dates"))
        .select(first_date.alias("cohort_date"), F.explode("dates").alias("date"))
    )
    # Every member is active on the cohort's first day, so the maximum equals the cohort size.
    cohort_size = F.max("active_editors").over(Window.partitionBy("cohort_date"))
    return (
        active_days.groupBy(
            "cohort_date", F.datediff("date", "cohort_date").alias("day_offset")
        )
        .agg(F.count("*").alias("active_editors"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", F.col("active_editors") / F.col("cohort_size"))
    )


def wiki_editor_overlap(events: DataFrame) -> DataFrame:
    """Compute the shared human editor count and Jaccard similarity for each pair of wikis.

    Editors with the same set of wikis are aggregated first to avoid generating pairs per editor.
    Each set is then exploded and shuffled, so no single task has to generate all of its pairs.
    """
    wiki_sets = (
        events.where(~is_bot() & all_not_null("wiki", "user"))
        .groupBy("user")
        .agg(F.sort_array(F.collect_set("wiki")).alias("wikis"))
        .groupBy("wikis")
        .agg(F.count("*").alias("editors"))
    )
    suffix = F.slice("wikis", F.col("index") + 1, F.array_size("wikis")).alias(
        "partners"
    )
    suffix_counts = (
        wiki_sets.select("*", F.posexplode("wikis").alias("index", "wiki_a"))
        .groupBy("wiki_a", suffix)
        .agg(*sum_columns("editors"))
    )
    pair_counts = (
        suffix_counts.select("wiki_a", F.explode("partners").alias("wiki_b"), "editors")
        .where(F.col("wiki_a") != F.col("wiki_b"))
        .groupBy("wiki_a", "wiki_b")
        .agg(F.sum("editors").alias("shared_editors"))
    )
    editors_per_wiki = suffix_counts.groupBy("wiki_a").agg(*sum_columns("editors"))
    union_size = F.col("editors_a") + F.col("editors_b") - F.col("shared_editors")
    jaccard = (F.col("shared_editors") / union_size).alias("jaccard")
    return (
        pair_counts.join(editors_per_wiki.toDF("wiki_a", "editors_a"), "wiki_a")
        .join(editors_per_wiki.toDF("wiki_b", "editors_b"), "wiki_b")
        .select("wiki_a", "wiki_b", "shared_editors", jaccard)
    )


def _sum_of_positive(value: Column) -> Column:
    return F.sum(F.greatest(value, F.lit(0)))
