"""Base classes for starting, draining and resuming streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from concurrent.futures import Future

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from changeflow.functions.clock import MICROS_PER_SECOND
from changeflow.sources.scratch import scratch_scope

ARRIVAL_ORDER = ("broker_time", "partition_no", "offset_no")


class OutOfOrderError(RuntimeError):
    """Raised when a batch contains rows that precede the job's last processed position."""


def require_arrival_order(
    earliest_us: int | None, processed_us: int | None, slack_seconds: int
) -> None:
    """Raise if a batch's earliest arrival (microseconds) lags too far behind an earlier batch."""
    if (
        None not in (earliest_us, processed_us)
        and processed_us - earliest_us > slack_seconds * MICROS_PER_SECOND
    ):
        raise OutOfOrderError(
            f"a message arrived {(processed_us - earliest_us) / MICROS_PER_SECOND} seconds before one that "
            "was processed earlier; set slack_seconds above that to take it as it comes"
        )


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and state in one folder on shared storage.

    Reusing the folder of an earlier run resumes from that run's checkpoint. If batches must be
    ordered by the input columns in ``order``, wrap the job in an ``OrderedReplay``.
    """

    order: Sequence[str] = ()

    def __init__(self, folder: str):
        self.folder = folder

    @abstractmethod
    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Process the backlog and stop, or run at a trigger interval such as ``"30 seconds"``."""

    def drain(self, stream_df: DataFrame) -> StreamingQuery:
        """Process the backlog, block until the query terminates and propagate any failure."""
        query = self.start(stream_df)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return query

    def _writer(self, df: DataFrame, every: str | None) -> DataStreamWriter:
        writer = df.writeStream.option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        return (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )


class MicroBatchJob(StreamJob):
    """A job that processes each micro-batch with batch operators and stores its state in tables.

    Unlike a state store, tables need no watermark to limit their cost and let a hot key be spread
    across many tasks. After a crash, Spark replays the same rows with the same batch ID, so a job
    is exactly-once if it reads its tables as of before that batch and writes under that ID.
    """

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Parse and project the stream; column pruning cannot cross ``foreachBatch``."""
        return stream_df

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: str) -> None:
        """Process one micro-batch of prepared rows."""

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        # The query ID persists in the checkpoint. Every job numbers its batches from zero, so
        # prefixing batch IDs with it prevents collisions when jobs share a table.
        query_id: Future[str] = Future()

        def process_batch(batch_df: DataFrame, batch_number: int) -> None:
            with scratch_scope(stream_df.sparkSession):
                self.process(batch_df, f"{query_id.result()}-{batch_number}")

        query = (
            self._writer(self.prepare(stream_df), every)
            .foreachBatch(process_batch)
            .start()
        )
        query_id.set_result(query.id)
        return query
