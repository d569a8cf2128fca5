"""Streaming alerts for time windows in which bots flood a wiki."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.functions.events import event_counts
from changeflow.operators.parse import parse_fields
from changeflow.operators.windows import (
    WINDOW_START,
    TimeWindowSpec,
    filter_timestamped_events,
    count_by_window,
    with_window_bounds,
)
from changeflow.plans.gold import add_stored_counts, window_date_partitioning
from changeflow.schemas import LONG, STRING, TIMESTAMP, struct_of
from changeflow.sources.keyed import KeyedTable
from changeflow.sources.partitioned import PartitionedTable
from changeflow.sources.scratch import materialize_with_metric
from changeflow.streaming.job import MicroBatchJob

_GROUP_KEYS = [WINDOW_START, "wiki"]
_COUNTS_SCHEMA = struct_of(
    {WINDOW_START: TIMESTAMP, "wiki": STRING, "event_count": LONG, "bot_events": LONG}
)


class BotFloodAlerts(MicroBatchJob):
    """Maintains one alert per window and wiki that meets the event count and bot share thresholds.

    Late events are counted, so they may raise or retract an alert.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_events: int = 10,
        min_bot_share: float = 0.8,
        windows: TimeWindowSpec = TimeWindowSpec(),
    ):
        super().__init__(folder)
        self._counts = KeyedTable(
            spark,
            f"{folder}/counts",
            _COUNTS_SCHEMA,
            _GROUP_KEYS,
            window_date_partitioning(),
        )
        self._alerts = PartitionedTable(
            spark, f"{folder}/alerts", _COUNTS_SCHEMA, window_date_partitioning()
        )
        self._min_events = min_events
        self._min_bot_share = min_bot_share
        self._windows = windows

    def read(self) -> DataFrame:
        """Return the current alerts."""
        bot_share = F.col("bot_events") / F.col("event_count")
        return self._alerts.read().withColumn("bot_share", bot_share)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_timestamped_events(
            parse_fields(stream, ["timestamp", "wiki", "bot"])
        )

    def process(self, batch_df: DataFrame, batch: str) -> None:
        counts = with_window_bounds(
            count_by_window(batch_df, ["wiki"], self._windows, event_counts())
        )
        counts, dates = materialize_with_metric(
            counts, window_date_partitioning().names()
        )
        if batch not in self._counts.applied():
            totals = add_stored_counts(
                self._counts, counts, ["event_count", "bot_events"]
            )
            self._counts.upsert(totals, batch)

        event_count = F.col("event_count")
        bot_events = F.col("bot_events")
        is_flood = (event_count >= self._min_events) & (
            bot_events / event_count >= self._min_bot_share
        )
        self._alerts.replace(dates, self._counts.read(dates).where(is_flood))
