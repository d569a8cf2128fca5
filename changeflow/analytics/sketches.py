"""Approximate aggregations that use bounded-size sketches to avoid shuffling every event."""

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeflow.functions.clock import HOUR, period_start
from changeflow.functions.events import (
    all_not_null,
    event_date,
    event_period,
    has_event_time,
)
from changeflow.operators.entities import filter_entity_events
from changeflow.operators.ordered import with_rolling_aggregates
from changeflow.operators.parse import parse_fields

# 2**14 registers give a standard error of 0.8% and use at most 16 KiB.
_REGISTER_BITS = 14

# The relative rank error of each quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000

# Per-partition frequent-items sketches are merged into this many groups before the final merge.
_SKETCH_GROUPS = 256

_LAG_QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}


def editor_sketches(events: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog ``sketch`` of editors for each date and wiki."""
    return (
        events.where(has_event_time() & all_not_null("wiki", "user"))
        .groupBy(event_date().alias("event_date"), "wiki")
        .agg(_distinct_sketch("user").alias("sketch"))
    )


def distinct_editors(sketches: DataFrame) -> DataFrame:
    """Estimate distinct editors over a cube of date and wiki; rolled-up dimensions are null."""
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return sketches.cube("event_date", "wiki").agg(estimate.alias("editors"))


def rolling_entities(events: DataFrame, hours: int = 24) -> DataFrame:
    """For each hour, count entity events and estimate distinct entities over the last ``hours``."""
    hourly = (
        filter_entity_events(events.where(has_event_time()))
        .groupBy(event_period(HOUR).alias("hour"))
        .agg(F.count("*").alias("events"), _distinct_sketch("qid").alias("sketch"))
    )
    aggregates = {"event_count": F.sum("events"), "merged": F.hll_union_agg("sketch")}
    return with_rolling_aggregates(hourly, [], "hour", hours, aggregates).select(
        period_start(F.col("hour"), HOUR).alias("hour_start"),
        "event_count",
        F.hll_sketch_estimate("merged").alias("entities"),
    )


def lag_quantiles(messages: DataFrame) -> DataFrame:
    """Estimate per-wiki percentiles of the lag from event time to broker time, in milliseconds."""
    lag_ms = F.unix_millis("broker_time") - 1000 * F.col("timestamp")
    quantiles = F.percentile_approx(
        lag_ms, list(_LAG_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        parse_fields(messages, ["wiki", "timestamp"], keep=["broker_time"])
        .where(has_event_time())
        .groupBy("wiki")
        .agg(
            F.count("*").alias("messages"),
            *[
                quantiles[index].alias(name)
                for index, name in enumerate(_LAG_QUANTILES)
            ],
            F.max(lag_ms).alias("max_ms"),
        )
    )


def heavy_hitter_pages(
    events: DataFrame, share: float = 0.002, error: float = 0.001
) -> DataFrame:
    """Find pages with at least ``share`` of all events using a frequent-items sketch.

    Pages below ``share - error`` are never returned, and estimates are within ``error`` of the
    true share. Each task keeps a fixed number of counters regardless of page cardinality.
    """
    # Sketch error is at most 3.5 / num_counters of the total, well under half the allowed error.
    num_counters = ceil(10 / error)
    max_pages = ceil(1 / (share - error))
    page_key = F.concat(F.length("wiki").cast("string"), F.lit(" "), "wiki", "title")
    partial_sketch = F.call_function(
        "approx_top_k_accumulate", page_key, F.lit(num_counters)
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), F.lit(num_counters)
    )
    frequent_items = F.call_function(
        "approx_top_k_estimate", merged_sketch, F.lit(max_pages)
    )

    key_parts = F.split("item", " ", 2)
    wiki_length = key_parts[0].cast("int")
    wiki_and_title = key_parts[1]
    return (
        events.where(all_not_null("wiki", "title"))
        .groupBy(F.spark_partition_id() % _SKETCH_GROUPS)
        .agg(partial_sketch.alias("sketch"), F.count("*").alias("events"))
        .groupBy(F.lit("all"))
        .agg(frequent_items.alias("frequent"), F.sum("events").alias("total"))
        .select(F.inline("frequent"), "total")
        .where(F.col("count") >= (share - error / 2) * F.col("total"))
        .select(
            F.left(wiki_and_title, wiki_length).alias("wiki"),
            F.substr(wiki_and_title, wiki_length + 1).alias("title"),
            F.col("count").alias("estimated_events"),
        )
    )


def _distinct_sketch(column: str) -> Column:
    # Hash first so that empty strings are counted; the sketch would otherwise skip them.
    return F.hll_sketch_agg(F.xxhash64(column), _REGISTER_BITS)
