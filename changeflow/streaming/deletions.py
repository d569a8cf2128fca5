"""Detect pages that were deleted soon after they were created."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.functions.clock import HOUR, dates_within
from changeflow.functions.events import (
    all_not_null,
    event_date,
    event_period,
    has_event_time,
)
from changeflow.operators.parse import parse_fields
from changeflow.schemas import DATE, BOOLEAN, LONG, STRING, TIMESTAMP, struct_of
from changeflow.sources.batch_tables import BatchTable
from changeflow.sources.scratch import materialize
from changeflow.streaming.job import MicroBatchJob

_PAGE_KEYS = ["wiki", "title"]

_PAGE_EVENT_SCHEMA = struct_of(
    {
        "wiki": STRING,
        "title": STRING,
        "is_creation": BOOLEAN,
        "timestamp": LONG,
        "event_date": DATE,
    }
)
_MATCH_SCHEMA = struct_of(
    {
        "wiki": STRING,
        "title": STRING,
        "created_at": TIMESTAMP,
        "deleted_at": TIMESTAMP,
        "lifetime_seconds": LONG,
    }
)


class ShortLivedPages(MicroBatchJob):
    """Appends each creation-deletion pair within ``lifetime_seconds`` to ``matches`` exactly once.

    Events may arrive out of order and arbitrarily late, so a stream-stream join would need
    unbounded state. Past events are stored in a table instead, and each batch reads only a few dates.
    """

    def __init__(self, spark: SparkSession, folder: str, lifetime_seconds: int = HOUR):
        super().__init__(folder)
        self.matches = BatchTable(spark, f"{folder}/matches", _MATCH_SCHEMA)
        self._seen = BatchTable(
            spark, f"{folder}/seen", _PAGE_EVENT_SCHEMA, "event_date"
        )
        self._lifetime = lifetime_seconds

    def read(self) -> DataFrame:
        """Return all matches found so far."""
        return self.matches.read()

    def prepare(self, stream: DataFrame) -> DataFrame:
        is_creation = F.col("type") == "new"
        is_deletion = (
            (F.col("type") == "log")
            & (F.col("log_type") == "delete")
            & (F.col("log_action") == "delete")
        )
        return (
            parse_fields(
                stream, [*_PAGE_KEYS, "type", "log_type", "log_action", "timestamp"]
            )
            .where(
                (is_creation | is_deletion)
                & has_event_time()
                & all_not_null(*_PAGE_KEYS)
            )
            .withColumns({"is_creation": is_creation, "event_date": event_date()})
            .select(*_PAGE_EVENT_SCHEMA.names)
        )

    def process(self, batch_df: DataFrame, batch: str) -> None:
        events = materialize(batch_df.distinct())
        nearby_dates = F.explode(dates_within(F.col("timestamp"), self._lifetime))
        history = self._seen.read_others(
            batch, events.select(nearby_dates.alias("event_date"))
        )
        past_events = history.join(events.select(*_PAGE_KEYS), _PAGE_KEYS, "left_semi")
        new_events = events.join(past_events, _PAGE_EVENT_SCHEMA.names, "left_anti")

        pairs = self._pairs(
            new_events, new_events.unionByName(past_events)
        ).unionByName(self._pairs(past_events, new_events))
        self.matches.append(pairs, batch)
        self._seen.append(new_events, batch)

    def _pairs(self, left_df: DataFrame, right_df: DataFrame) -> DataFrame:
        """Join creations in ``left_df`` to their deletions in ``right_df`` on page and period."""
        period = event_period(self._lifetime)
        creations = left_df.where("is_creation").select(
            *_PAGE_KEYS,
            F.explode(F.array(period, period + 1)).alias("period"),
            F.col("timestamp").alias("created"),
        )
        deletions = right_df.where(~F.col("is_creation")).select(
            *_PAGE_KEYS, period.alias("period"), F.col("timestamp").alias("deleted")
        )
        lifetime = F.col("deleted") - F.col("created")
        return (
            creations.join(deletions, [*_PAGE_KEYS, "period"])
            .where(lifetime.between(0, self._lifetime))
            .select(
                *_PAGE_KEYS,
                F.timestamp_seconds("created").alias("created_at"),
                F.timestamp_seconds("deleted").alias("deleted_at"),
                lifetime.alias("lifetime_seconds"),
            )
        )
