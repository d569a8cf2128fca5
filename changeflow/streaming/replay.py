"""Ordered replay for jobs that need sorted batches from unordered files or partitions."""

import secrets
from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.sources import filesystem
from changeflow.sources.batch_folders import BatchFolders
from changeflow.sources.file_stream import UNLIMITED_BATCH_OPTIONS, stream_parquet
from changeflow.streaming.job import MicroBatchJob, StreamJob

BATCH_ROWS = 200_000_000

_ROWS_PER_FILE = 1_000_000

_SLICE_NAME_FORMAT = "%09d"


class OrderedReplay(MicroBatchJob):
    """Range-partitions a stream's new rows into slices and runs a job on each slice in order.

    The stream must deliver its entire backlog in one batch, since splitting before sorting would
    put earlier rows after later ones. Slices are staged in the job's folder, so a restart resumes
    with the same slices, and the stream's own checkpoint ensures that no input is sorted twice.
    """

    def __init__(
        self, spark: SparkSession, job: StreamJob, batch_rows: int = BATCH_ROWS
    ):
        super().__init__(f"{job.folder}/replay")
        self._spark = spark
        self._job = job
        self._batch_rows = batch_rows
        self._waiting = BatchFolders(spark, f"{self.folder}/waiting")

    def read(self) -> DataFrame:
        """Return the wrapped job's result, if it stores one."""
        return self._job.read()

    def process(self, batch_df: DataFrame, batch_id: str) -> None:
        if batch_id not in self._waiting.locations():
            self._waiting.add(
                self._sliced(batch_df, self._job.order), batch_id, split_by="slice"
            )
        pending_paths = filesystem.glob_paths(
            self._spark, f"{self._waiting.locations()[batch_id]}/slice=*"
        )

        input_folder = filesystem.OwnedFolder(
            self._spark, f"{self.folder}/due/{secrets.token_hex(8)}"
        )
        stream_df = stream_parquet(
            self._spark,
            f"{self.folder}/due/*/*",
            batch_df.schema,
            UNLIMITED_BATCH_OPTIONS,
        )
        for slice_index, slice_path in enumerate(pending_paths):
            filesystem.move(
                self._spark, slice_path, f"{input_folder.location}/{slice_index}"
            )
            self._job.drain(stream_df)
        if not pending_paths:
            # A previous run may have crashed after moving the last slice but before processing it.
            self._job.drain(stream_df)
        input_folder.remove()

    def _sliced(self, df: DataFrame, sort_columns: Sequence[str]) -> DataFrame:
        """Add a ``slice`` column with each row's range index, zero-padded to sort as a string."""
        row_count = df.count()
        if row_count <= self._batch_rows:
            # Each slice is processed as one batch, so ordering only matters between slices.
            return df.withColumn("slice", F.lit(_SLICE_NAME_FORMAT % 0))
        num_slices = ceil(row_count / self._batch_rows)
        parallelism = self._spark.sparkContext.defaultParallelism
        files_per_slice = max(
            parallelism, ceil(row_count / num_slices / _ROWS_PER_FILE)
        )
        slice_name = F.format_string(
            _SLICE_NAME_FORMAT, F.floor(F.spark_partition_id() / files_per_slice)
        )
        return df.repartitionByRange(
            num_slices * files_per_slice, *sort_columns
        ).withColumn("slice", slice_name)
