"""Deduplicate redelivered events in the message stream."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from changeflow.functions.clock import HOUR, MICROS_PER_SECOND, period_index
from changeflow.operators.parse import POSITION_COLUMNS, parse_fields
from changeflow.schemas import (
    LONG,
    MESSAGE_SCHEMA,
    PAYLOAD_SCHEMA,
    STRING,
    fields_of,
    prune_schema,
    struct_of,
)
from changeflow.sources.batch_tables import BatchTable
from changeflow.sources.keyed import KeyedTable
from changeflow.sources.scratch import cached, materialize
from changeflow.streaming.job import ARRIVAL_ORDER, MicroBatchJob, require_arrival_order

_LAST_SEEN_SCHEMA = struct_of({"meta_id": STRING, "arrival": LONG})


class RedeliveryFilter(MicroBatchJob):
    """Appends a message to ``passed`` unless its event was seen in the last ``memory_seconds``.

    Unlike Spark's built-in deduplication, every delivery refreshes the event's TTL, even if it
    is dropped. Messages without an event id are always kept. A batch that is more than
    ``slack_seconds`` out of order with earlier batches is rejected. ``fields`` lists top-level
    payload fields to store alongside each envelope.
    """

    order = ARRIVAL_ORDER

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        memory_seconds: int = HOUR,
        fields: Sequence[str] = (),
        slack_seconds: int = 0,
    ):
        super().__init__(folder)
        self._fields = fields
        self._schema = struct_of(
            {
                **fields_of(MESSAGE_SCHEMA),
                "meta_id": STRING,
                **fields_of(prune_schema(PAYLOAD_SCHEMA, fields)),
            }
        )
        self._memory = memory_seconds * MICROS_PER_SECOND
        self._slack_seconds = slack_seconds
        self.passed = BatchTable(spark, f"{folder}/passed", self._schema)
        self.remembered = KeyedTable.for_state(
            spark, f"{folder}/remembered", _LAST_SEEN_SCHEMA
        )

    def read(self) -> DataFrame:
        """Return the deduplicated messages, each with its event's ``meta_id``."""
        return self.passed.read()

    def prepare(self, stream: DataFrame) -> DataFrame:
        return (
            parse_fields(stream, ["meta.id", *self._fields], keep=MESSAGE_SCHEMA.names)
            .withColumn("meta_id", F.col("meta.id"))
            .select(*self._schema.names, F.unix_micros("broker_time").alias("arrival"))
        )

    def process(self, batch_df: DataFrame, batch: str) -> None:
        if batch in self.remembered.applied():
            return
        metrics = F.array(F.min("earliest_new"), F.max("reached"), F.max("last"))
        with cached(batch_df) as messages:
            deliveries = self._deliveries(messages)
            observation = Observation()
            period_stats = self._spells(deliveries).observe(
                observation, metrics.alias("times")
            )
            duplicate_groups = materialize(
                period_stats.where((F.col("copies") > 1) | ~F.col("is_news"))
            )
            min_new_arrival, max_state_arrival, max_arrival = observation.get["times"]
            require_arrival_order(
                min_new_arrival, max_state_arrival, self._slack_seconds
            )
            self.passed.append(self._without_repeats(messages, duplicate_groups), batch)

            unexpired = deliveries.where(
                F.col("arrival") >= F.lit(max_arrival).cast(LONG) - self._memory
            )
            last_seen = unexpired.groupBy("meta_id").agg(
                F.max("arrival").alias("arrival")
            )
            self.remembered.replace(last_seen, batch)

    def _deliveries(self, messages: DataFrame) -> DataFrame:
        """Union the new deliveries that have an event id with those stored in state."""
        return (
            messages.where(F.col("meta_id").isNotNull())
            .select("meta_id", "arrival", *POSITION_COLUMNS)
            .unionByName(self.remembered.read(), allowMissingColumns=True)
        )

    def _spells(self, deliveries: DataFrame) -> DataFrame:
        """Return each event's first and last delivery per TTL-length period.

        Only the first delivery in a period can be kept, so duplicates are aggregated to one row
        before the shuffle. Deliveries from state have a null partition and offset and sort first.
        """
        previous_arrival = F.lag("last").over(
            Window.partitionBy("meta_id").orderBy("period")
        )
        is_unseen_or_expired = previous_arrival.isNull() | (
            F.col("first.arrival") - previous_arrival > self._memory
        )
        is_new = F.col("offset_no").isNotNull()
        return (
            deliveries.groupBy("meta_id", self._period())
            .agg(
                F.min(_arrival_sort_key()).alias("first"),
                F.max("arrival").alias("last"),
                F.count("*").alias("copies"),
                F.min(F.when(is_new, F.col("arrival"))).alias("earliest_new"),
                F.max(F.when(~is_new, F.col("arrival"))).alias("reached"),
            )
            .withColumn("is_news", is_unseen_or_expired)
        )

    def _without_repeats(
        self, messages: DataFrame, duplicate_groups: DataFrame
    ) -> DataFrame:
        """Drop duplicates. Payloads are not shuffled if ``duplicate_groups`` can be broadcast."""
        is_first_delivery = F.col("is_news") & (F.col("first") == _arrival_sort_key())
        joined = messages.select("*", self._period()).join(
            duplicate_groups, ["meta_id", "period"], "left"
        )
        return joined.where(F.col("copies").isNull() | is_first_delivery)

    def _period(self) -> Column:
        return period_index(F.col("arrival"), self._memory).alias("period")


def _arrival_sort_key() -> Column:
    """Return a struct that sorts deliveries in arrival order."""
    return F.struct("arrival", *POSITION_COLUMNS)
