"""Incremental sessionization of each user's edits from the message stream."""

import operator
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeflow.functions.clock import DAY, MINUTE, utc_date
from changeflow.functions.events import (
    event_counts,
    event_period,
    has_event_time,
    sum_columns,
)
from changeflow.operators.parse import parse_fields
from changeflow.schemas import LONG, STRING, STRING_ARRAY, struct_of
from changeflow.sources.keyed import KeyedTable
from changeflow.sources.partitioned import Partitioning
from changeflow.sources.scratch import cached
from changeflow.streaming.job import MicroBatchJob

_SESSION_SCHEMA = struct_of(
    {
        "user": STRING,
        "start": LONG,
        "end": LONG,
        "event_count": LONG,
        "bot_events": LONG,
        "wikis": STRING_ARRAY,
    }
)


class EditorSessions(MicroBatchJob):
    """Maintains one row per user session, splitting on inactivity longer than ``gap_seconds``.

    Late events are never dropped: one that bridges stored sessions merges them, and the merged
    row replaces the originals. Sessions store their wiki names (low cardinality) but no events.
    The table is partitioned by session end date, so a batch skips older partitions.
    """

    def __init__(
        self, spark: SparkSession, folder: str, gap_seconds: int = 30 * MINUTE
    ):
        super().__init__(folder)
        by_end_date = Partitioning("end_date", utc_date(F.col("end")))
        self._table = KeyedTable(
            spark, f"{folder}/sessions", _SESSION_SCHEMA, ["user", "end"], by_end_date
        )
        self._gap = gap_seconds

    def read(self) -> DataFrame:
        """Return all sessions so far, including those that may still be open."""
        return self._table.read().select(
            "user",
            F.timestamp_seconds("start").alias("session_start"),
            F.timestamp_seconds("end").alias("session_end"),
            "event_count",
            "bot_events",
            F.array_size("wikis").cast("long").alias("wikis"),
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        events_df = parse_fields(stream_df, ["user", "timestamp", "bot", "wiki"])
        return events_df.where(has_event_time() & F.col("user").isNotNull())

    def process(self, batch_df: DataFrame, batch_id: str) -> None:
        if batch_id in self._table.applied():
            return
        with cached(batch_df) as events_df:
            stored_df = self._within_reach(events_df).withColumn(
                "stored_end", F.col("end")
            )
            intervals_df = self._fragments(events_df).unionByName(
                stored_df, allowMissingColumns=True
            )
            changes_df = (
                self._changed_sessions(intervals_df)
                .withColumn(
                    "end", F.explode(F.array_union(F.array("new_end"), "stored_ends"))
                )
                .withColumn("is_superseded", F.col("end") != F.col("new_end"))
            )
            self._table.upsert(changes_df, batch_id, delete_where="is_superseded")

    def _fragments(self, events_df: DataFrame) -> DataFrame:
        """Pre-aggregate by user and gap-sized time bucket to bound row counts, even for busy bots."""
        return (
            events_df.groupBy("user", event_period(self._gap).alias("period"))
            .agg(
                F.min("timestamp").alias("start"),
                F.max("timestamp").alias("end"),
                *event_counts(),
                F.collect_set("wiki").alias("wikis"),
            )
            .drop("period")
        )

    def _within_reach(self, events_df: DataFrame) -> DataFrame:
        """Return the stored sessions that the events could merge into.

        Uses one time range per year (at most 131), so an outlier date does not select everything.
        """
        yearly_bounds_df = events_df.groupBy(event_period(365 * DAY)).agg(
            F.min("timestamp"), F.max("timestamp")
        )
        ranges = [
            (start - self._gap, end + self._gap)
            for _, start, end in yearly_bounds_df.collect()
        ]
        min_date = (
            f"{datetime.fromtimestamp(min(ranges, default=(0, 0))[0], UTC):%Y-%m-%d}"
        )
        overlaps = (
            (F.col("end") >= start) & (F.col("start") <= end) for start, end in ranges
        )
        return (
            self._table.read(
                [date for date in self._table.partitions() if date >= min_date]
            )
            .where(reduce(operator.or_, overlaps, F.lit(False)))
            .join(events_df.select("user").distinct(), "user", "left_semi")
        )

    def _changed_sessions(self, intervals_df: DataFrame) -> DataFrame:
        """Merge intervals within the session gap and return the sessions that have new events."""
        user_window = Window.partitionBy("user").orderBy("start", "stored_end")
        previous_max_end = F.max("end").over(
            user_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            intervals_df.withColumn(
                "opens", F.col("start") - previous_max_end > self._gap
            )
            .withColumn("session", F.count_if("opens").over(user_window))
            .groupBy("user", "session")
            .agg(
                F.min("start").alias("start"),
                F.max("end").alias("new_end"),
                *sum_columns("event_count", "bot_events"),
                F.array_distinct(F.flatten(F.collect_set("wikis"))).alias("wikis"),
                F.collect_list("stored_end").alias("stored_ends"),
                F.bool_or(F.col("stored_end").isNull()).alias("has_news"),
            )
            .where("has_news")
        )
