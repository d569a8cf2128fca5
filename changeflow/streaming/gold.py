"""Streaming gold aggregations: finalized windows after a delay, or up-to-date provisional counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from changeflow.functions.clock import MINUTE, dates_within
from changeflow.functions.events import (
    event_date,
    has_watermark_safe_time,
    is_bot,
    sum_columns,
)
from changeflow.operators.columns import create_empty_df
from changeflow.operators.joins import join_on_keys
from changeflow.operators.parse import parse_fields
from changeflow.operators.windows import (
    GOLD_FIELDS,
    GOLD_GROUP_KEYS,
    WINDOW_END,
    WINDOW_START,
    TimeWindowSpec,
    filter_timestamped_events,
    count_by_window,
    with_window_bounds,
)
from changeflow.plans.gold import IncrementalGold
from changeflow.schemas import DATE, BOOLEAN, GOLD_SCHEMA, STRING, TIMESTAMP, struct_of
from changeflow.sources import filesystem
from changeflow.sources.batch_tables import BatchTable
from changeflow.sources.scratch import cached
from changeflow.streaming.job import ARRIVAL_ORDER, MicroBatchJob, StreamJob

WATERMARK_DELAY_SECONDS = 10 * MINUTE

_SEEN_EVENT_SCHEMA = struct_of(
    {
        "meta_id": STRING,
        "pane": TIMESTAMP,
        "wiki": STRING,
        "is_bot": BOOLEAN,
        "type": STRING,
        "event_date": DATE,
    }
)


class FinalWindowCounts(StreamJob):
    """Appends each window to a table once the watermark passes it, then evicts its state.

    Events later than the watermark delay may be dropped. Events timestamped after their arrival
    time are filtered out, since a single one would close all open windows.
    """

    order = ARRIVAL_ORDER

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        lateness_seconds: int = WATERMARK_DELAY_SECONDS,
        windows: TimeWindowSpec = TimeWindowSpec(),
    ):
        super().__init__(folder)
        self._spark = spark
        self._path = f"{folder}/gold"
        self._lateness_seconds = lateness_seconds
        self._windows = windows

    def read(self) -> DataFrame:
        """Return the windows finalized so far."""
        if not filesystem.exists(self._spark, self._path):
            return create_empty_df(self._spark, GOLD_SCHEMA)
        return self._spark.read.schema(GOLD_SCHEMA).parquet(self._path)

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        events_df = (
            parse_fields(stream_df, GOLD_FIELDS, keep=["broker_time"])
            .where(has_watermark_safe_time())
            .withColumns(
                {
                    "event_timestamp": F.timestamp_seconds("timestamp"),
                    "is_bot": is_bot(),
                }
            )
            .withWatermark("event_timestamp", f"{self._lateness_seconds} seconds")
        )
        counts_df = with_window_bounds(
            count_by_window(events_df, GOLD_GROUP_KEYS, self._windows)
        )
        return self._writer(counts_df, every).start(self._path, "parquet", "append")


class GoldUpsert(MicroBatchJob):
    """Updates ``gold`` after every batch, deduplicating events and accepting any late data.

    Counted events are tracked in a table partitioned by date, so a batch reads only the
    partitions for its own event dates.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        windows: TimeWindowSpec = TimeWindowSpec(),
    ):
        super().__init__(folder)
        self.gold = IncrementalGold(spark, f"{folder}/gold")
        self._counted = BatchTable(
            spark, f"{folder}/counted", _SEEN_EVENT_SCHEMA, "event_date"
        )
        self._windows = windows

    def read(self) -> DataFrame:
        """Return the current counts for all windows."""
        return self.gold.read()

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return filter_timestamped_events(
            parse_fields(stream_df, [*GOLD_FIELDS, "meta.id"])
        ).select(
            F.col("meta.id").alias("meta_id"),
            self._windows.pane(),
            *GOLD_GROUP_KEYS,
            event_date().alias("event_date"),
        )

    def process(self, batch_df: DataFrame, batch_id: str) -> None:
        group_keys = [WINDOW_START, WINDOW_END, *GOLD_GROUP_KEYS]
        with cached(batch_df) as events_df:
            with_id_df = events_df.where(F.col("meta_id").isNotNull())
            counted_df = self._members(self._counted_before(with_id_df, batch_id))
            new_df = join_on_keys(
                self._members(events_df),
                counted_df,
                [*group_keys, "meta_id"],
                "left_anti",
            )
            self.gold.add(
                new_df.groupBy(*group_keys).agg(*sum_columns("event_count")), batch_id
            )
            self._counted.append(with_id_df.distinct(), batch_id)

    def _counted_before(self, events_df: DataFrame, batch_id: str) -> DataFrame:
        """Return already counted events with matching IDs, close enough in time to share a window."""
        nearby_dates = dates_within(F.unix_seconds("pane"), self._windows.size_seconds)
        dates_df = events_df.select(F.explode(nearby_dates).alias("event_date"))
        ids_df = events_df.select("meta_id").distinct()
        return self._counted.read_others(batch_id, dates_df).join(
            ids_df, "meta_id", "left_semi"
        )

    def _members(self, events_df: DataFrame) -> DataFrame:
        """Return each event's contribution per window: 1, or the row count when the ID is null."""
        event_count = F.when(F.col("meta_id").isNull(), F.count("*")).otherwise(1)
        grouped = events_df.groupBy(
            self._windows.containing("pane"), *GOLD_GROUP_KEYS, "meta_id"
        )
        return with_window_bounds(grouped.agg(event_count.alias("event_count")))
