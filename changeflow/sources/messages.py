"""The message log between the relay and ingest: a Kafka topic or a file-based equivalent."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.schemas import MESSAGE_SCHEMA
from changeflow.sources import filesystem
from changeflow.sources.batch_tables import BatchTable
from changeflow.sources.file_stream import UNLIMITED_BATCH_OPTIONS, stream_parquet

# Kafka's timestamp type for a timestamp set by the producer.
TIMESTAMP_TYPE_CREATE_TIME = 0


class MessageLog(Protocol):
    """A single topic of keyed messages."""

    def publish(self, messages: DataFrame, batch: str) -> None:
        """Publish the output of ``operators.frames.frames_to_messages`` as a named batch."""

    def stream(self) -> DataFrame:
        """Stream the topic from its earliest offset, with schema ``MESSAGE_SCHEMA``."""

    def backlog(self) -> DataFrame:
        """Stream the topic with no batch size limit, for use by ``OrderedReplay``."""


@dataclass(frozen=True)
class FileLog:
    """A topic stored as Parquet under ``path``. Publishing a batch is idempotent.

    A message's partition is its capture id and its offset is its line number, so both are stable
    across relay restarts. ``options`` are passed to Spark's file source.
    """

    spark: SparkSession
    path: str
    topic: str
    options: Mapping[str, str] = field(default_factory=dict)

    def publish(self, messages: DataFrame, batch: str) -> None:
        envelopes = _encode_messages(messages, self.topic).withColumns(
            {
                "partition_no": F.col("capture_id"),
                "offset_no": F.col("line_no"),
                "broker_time": F.col("received_at"),
                "broker_time_type": F.lit(TIMESTAMP_TYPE_CREATE_TIME),
            }
        )
        self._table().append(envelopes, batch)

    def stream(self) -> DataFrame:
        filesystem.make_folder(self.spark, self._folder())
        options = {"recursiveFileLookup": "true", **self.options}
        return stream_parquet(self.spark, self._folder(), MESSAGE_SCHEMA, options)

    def backlog(self) -> DataFrame:
        return replace(
            self, options=_drop_trigger_limits(self.options) | UNLIMITED_BATCH_OPTIONS
        ).stream()

    def read(self) -> DataFrame:
        """Return all messages published so far."""
        return self._table().read()

    def _folder(self) -> str:
        return f"{self.path}/{self.topic}"

    def _table(self) -> BatchTable:
        return BatchTable(self.spark, self._folder(), MESSAGE_SCHEMA)


@dataclass(frozen=True)
class KafkaLog:
    """A Kafka topic; requires Spark's Kafka connector. ``options`` set brokers, auth and limits.

    Delivery is at-least-once: a relay that crashes while publishing may resend the batch.
    ``streaming.dedup`` drops the resulting duplicates.
    """

    spark: SparkSession
    topic: str
    options: Mapping[str, str] = field(repr=False)

    def publish(self, messages: DataFrame, batch: str) -> None:
        records = _encode_messages(messages, self.topic).select("topic", "key", "value")
        records.write.format("kafka").options(**self.options).mode("append").save()

    def stream(self) -> DataFrame:
        options = {
            "startingOffsets": "earliest",
            **self.options,
            "subscribe": self.topic,
        }
        records = self.spark.readStream.format("kafka").options(**options).load()
        return records.select(
            F.col("offset").alias("offset_no"),
            F.col("partition").cast("long").alias("partition_no"),
            "topic",
            "key",
            "value",
            F.col("timestamp").alias("broker_time"),
            F.col("timestampType").alias("broker_time_type"),
        )

    def backlog(self) -> DataFrame:
        return replace(self, options=_drop_trigger_limits(self.options)).stream()


def _drop_trigger_limits(options: Mapping[str, str]) -> dict[str, str]:
    return {
        key: value
        for key, value in options.items()
        if not key.lower().endswith("pertrigger")
    }


def _encode_messages(messages: DataFrame, topic: str) -> DataFrame:
    return messages.withColumns(
        {
            "topic": F.lit(topic),
            "key": F.col("message_key").cast("binary"),
            "value": F.col("json_payload").cast("binary"),
        }
    )
