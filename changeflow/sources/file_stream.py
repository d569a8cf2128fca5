"""Streaming reads of Parquet files in size-limited micro-batches."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from changeflow.sources import filesystem

# Default limit on the input size of a micro-batch, in bytes of Parquet.
MAX_BATCH_BYTES = 64 * 2**30

# Makes Spark's file source read all new files in a single micro-batch.
UNLIMITED_BATCH_OPTIONS = {"maxFilesPerTrigger": str(2**31 - 1)}


def stream_parquet(
    spark: SparkSession,
    location: str,
    schema: StructType,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stream a Parquet file or folder, oldest file first. ``options`` go to Spark's file source."""
    if filesystem.is_file(spark, location):
        # Spark only streams folders and globs, so wrap the file name in braces to make it a glob.
        parent, separator, file_name = location.rpartition("/")
        location = f"{parent}{separator}{{{file_name}}}"
    return (
        spark.readStream.schema(schema)
        .options(**with_batch_limit(options))
        .parquet(location)
    )


def with_batch_limit(options: Mapping[str, str] | None) -> dict[str, str]:
    """Return file source options with the default batch size limit, unless one is already set."""
    options = dict(options or {})
    if "maxFilesPerTrigger" not in options:
        options.setdefault("maxBytesPerTrigger", str(MAX_BATCH_BYTES))
    return options
