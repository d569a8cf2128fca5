"""Helpers for sending test input to streaming jobs and injecting failures."""

from collections.abc import Callable
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from changeflow.schemas import MESSAGE_SCHEMA
from changeflow.sources.file_stream import stream_parquet
from changeflow.streaming.job import ARRIVAL_ORDER, MicroBatchJob, StreamJob
from changeflow.streaming.replay import OrderedReplay
from tests.builders import NOON, make_arrow_table, make_message


class Topic:
    """A file-backed test topic that writes one Parquet file per send."""

    def __init__(self, spark: SparkSession, topic_dir: Path):
        self._spark = spark
        self._folder = topic_dir
        self._sent = 0
        topic_dir.mkdir()

    def send(self, *payloads, arrival: float = NOON) -> DataFrame:
        """Append messages and return a streaming DataFrame over the whole topic."""
        rows = [
            make_message(payload, self._sent + i, arrival)
            for i, payload in enumerate(payloads)
        ]
        pq.write_table(
            make_arrow_table(rows, MESSAGE_SCHEMA),
            self._folder / f"{self._sent}.parquet",
        )
        self._sent += len(rows) + 1
        return self.stream()

    def stream(self) -> DataFrame:
        return stream_parquet(self._spark, str(self._folder), MESSAGE_SCHEMA)


def crash_after_writing(job: MicroBatchJob, stream_df: DataFrame) -> None:
    """Process the next micro-batch, then fail before Spark commits it to the checkpoint."""
    original_process = job.process

    def process_and_fail(batch_df: DataFrame, batch_id: str) -> None:
        original_process(batch_df, batch_id)
        raise RuntimeError("made to crash")

    job.process = process_and_fail
    with pytest.raises(StreamingQueryException, match="made to crash"):
        job.drain(stream_df)


def run_with_restarts(
    job_factory: Callable[[], StreamJob],
    backlog_factory: Callable[[], DataFrame],
    batch_rows: int,
) -> StreamJob:
    """Replay a backlog in three runs that share only their on-disk state.

    The first crashes in its second batch, the second completes, and the third finds no new data.
    """
    drain_calls = []

    def run_replay() -> None:
        job, backlog_df = job_factory(), backlog_factory()
        job.order = job.order or ARRIVAL_ORDER

        def drain(stream_df: DataFrame) -> None:
            drain_calls.append(stream_df)
            if len(drain_calls) == 2 and isinstance(job, MicroBatchJob):
                crash_after_writing(job_factory(), stream_df)
            else:
                job_factory().drain(stream_df)
            if len(drain_calls) == 2:
                raise RuntimeError("made to stop")

        job.drain = drain
        OrderedReplay(backlog_df.sparkSession, job, batch_rows).drain(backlog_df)

    with pytest.raises(StreamingQueryException, match="made to stop"):
        run_replay()
    run_replay()
    calls_after_recovery = len(drain_calls)
    run_replay()
    assert 3 <= calls_after_recovery == len(drain_calls)
    return job_factory()
