"""Idempotent appends to a Parquet folder, using named batches.

Each batch is written to a hidden staging folder, then committed with a single rename to a partition
like ``batch=000000007-monday``. Any Parquet reader therefore sees each committed batch exactly once
and never sees a partial one. A table supports only one writer at a time.
"""

import re
import secrets
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from changeflow.operators.columns import create_empty_df
from changeflow.sources import filesystem

BATCH_COLUMN = "batch"

_BATCH_NAME_PATTERN = re.compile(r"[A-Za-z0-9][A-Za-z0-9_.-]*")


def format_batch_file_name(sequence_number: int, batch: str) -> str:
    """Prefix a batch name with a zero-padded sequence number so file names sort in batch order."""
    if not _BATCH_NAME_PATTERN.fullmatch(batch):
        raise ValueError(
            f"a batch name must match {_BATCH_NAME_PATTERN.pattern}: {batch!r}"
        )
    return f"{sequence_number:09d}-{batch}"


def batch_name(location: str) -> str:
    """Extract the batch name from a path that ends in a ``format_batch_file_name`` result."""
    return location.rpartition("/")[2].partition("-")[2]


def new_batch_name() -> str:
    """Generate a unique batch name for a write that is not a retry of an earlier one."""
    return secrets.token_hex(8)


class BatchFolders:
    """Manages the batch partition folders of a single table."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path

    def locations(self) -> dict[str, str]:
        """Map each batch name to its folder, oldest first."""
        batch_paths = filesystem.glob_paths(
            self._spark, f"{self._path}/{BATCH_COLUMN}=*"
        )
        return {batch_name(path): path for path in batch_paths}

    def add(self, df: DataFrame, batch: str, split_by: str | None = None) -> None:
        """Write a batch, optionally partitioned by ``split_by``, unless it already exists."""
        existing_batches = self.locations()
        if batch not in existing_batches:
            target_path = f"{self._path}/{BATCH_COLUMN}={format_batch_file_name(len(existing_batches), batch)}"
            # Spark's file sources skip folders whose names start with a dot.
            staging_path = f"{self._path}/.{new_batch_name()}"
            df.write.parquet(staging_path, partitionBy=split_by)
            filesystem.move(self._spark, staging_path, target_path)

    def scan(self, locations: Sequence[str], schema: StructType) -> DataFrame:
        """Read the given batch folders."""
        if not locations:
            return create_empty_df(self._spark, schema)
        reader = self._spark.read.schema(schema).option("basePath", self._path)
        return reader.parquet(*locations).drop(BATCH_COLUMN)
