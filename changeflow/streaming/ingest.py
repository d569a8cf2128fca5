"""Jobs that ingest the message stream or raw capture files into an events table."""

import logging
from collections import deque
from collections.abc import Sequence
from contextlib import nullcontext
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from changeflow.functions.documents import parse_json_object
from changeflow.operators.columns import flatten, add_missing_columns
from changeflow.operators.frames import filter_message_frames
from changeflow.operators.parse import with_rejection_reason
from changeflow.plans.dimension import EntityDimension
from changeflow.plans.silver import append_messages
from changeflow.schemas import (
    LONG,
    MESSAGE_SCHEMA,
    PAYLOAD_SCHEMA,
    SILVER_SCHEMA,
    STRING,
    fields_of,
    prune_schema,
    struct_of,
)
from changeflow.sources.captures import capture_frames
from changeflow.sources.entity_service import EntityService
from changeflow.sources.scratch import cached
from changeflow.sources.tables import FolderTable, Table
from changeflow.streaming.job import MicroBatchJob

CAPTURED_EVENT_SCHEMA = struct_of({"capture_id": LONG, **fields_of(PAYLOAD_SCHEMA)})

_MAX_RETAINED_REPORTS = 100


@dataclass(frozen=True)
class BatchReport:
    """Ingestion metrics for one batch: the number of IDs looked up and whether a write occurred."""

    batch: str
    ids_requested: int = 0
    wrote: bool = False

    def with_stored_rows(self, silver: FolderTable) -> DataFrame:
        """Return the report as one row, with the batch's total and labeled row counts in silver."""
        return silver.read([self.batch] if self.batch in silver.batches() else []).agg(
            F.lit(self.ids_requested).cast("long").alias("ids_requested"),
            F.count("*").alias("rows_written"),
            F.count("label").alias("resolved_rows"),
            F.lit(self.wrote).alias("wrote"),
        )


class SilverIngest(MicroBatchJob):
    """Appends one parsed and enriched row per message to silver, including malformed messages.

    With an ``EntityService``, every batch looks up its own IDs, so entity text is always current.
    With an ``EntityDimension``, only previously unresolved IDs are looked up, and each row's
    ``origin`` records the source of its text.

    ``keep`` lists envelope columns to store alongside the ``payload`` fields; missing columns are
    added to the silver schema. If a ``rejected`` dead-letter table is given, messages unusable for
    reporting are routed there instead, unmodified and with a rejection reason.

    Each batch is scanned more than once. ``fetch_once`` caches its messages on the executors to
    reduce broker load; file sources are just as fast to reread.

    Empty batches trigger no lookups or writes. ``reports`` holds metrics for recent batches.
    """

    def __init__(
        self,
        folder: str,
        silver: Table,
        entities: EntityService | EntityDimension,
        keep: Sequence[str] = (),
        payload: StructType = PAYLOAD_SCHEMA,
        rejected: Table | None = None,
        fetch_once: bool = False,
    ):
        super().__init__(folder)
        self._silver = silver
        self._entities = entities
        self._keep = keep
        self._payload = payload
        self._rejected = rejected
        self._held = cached if fetch_once else nullcontext
        self.reports: deque[BatchReport] = deque(maxlen=_MAX_RETAINED_REPORTS)
        silver.create(self._schema())

    def read(self) -> DataFrame:
        """Return the silver table with all of this job's columns, even before the first batch."""
        return add_missing_columns(self._silver.read(), self._schema())

    def process(self, batch_df: DataFrame, batch_id: str) -> None:
        with self._held(batch_df) as messages_df:
            report = (
                BatchReport(batch_id)
                if messages_df.isEmpty()
                else self._append(messages_df, batch_id)
            )
        logging.getLogger(__name__).info("Ingested %s", report)
        self.reports.append(report)

    def _append(self, messages_df: DataFrame, batch_id: str) -> BatchReport:
        if self._rejected is not None:
            checked_df = with_rejection_reason(messages_df)
            is_valid = F.col("reason").isNull()
            self._rejected.append(checked_df.where(~is_valid), batch_id)
            messages_df = checked_df.where(is_valid)
        ids_requested = append_messages(
            messages_df,
            self._entities,
            self._silver,
            batch_id,
            self._keep,
            self._payload,
        )
        return BatchReport(batch_id, ids_requested, wrote=True)

    def _schema(self) -> StructType:
        output_fields = fields_of(SILVER_SCHEMA) | fields_of(self._payload)
        output_fields |= fields_of(prune_schema(MESSAGE_SCHEMA, self._keep))
        if isinstance(self._entities, EntityDimension):
            output_fields["origin"] = STRING
        return struct_of(output_fields)


class CaptureIngest(MicroBatchJob):
    """Appends events from capture files read by ``stream_capture_text`` to a table."""

    def __init__(self, folder: str, events: Table):
        super().__init__(folder)
        self._events = events

    def read(self) -> DataFrame:
        """Return the events from all files ingested so far."""
        return self._events.read()

    def process(self, batch_df: DataFrame, batch_id: str) -> None:
        frames_df = filter_message_frames(capture_frames(batch_df))
        events_df = flatten(
            frames_df, parse_json_object(F.col("data"), PAYLOAD_SCHEMA), "capture_id"
        )
        self._events.append(events_df, batch_id)
