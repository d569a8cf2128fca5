"""Raw feed captures: text files of Server-Sent Events, one file per connection."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.operators.frames import decode_frames, line_block_id
from changeflow.sources.file_stream import with_batch_limit

# The capture id is the number after the word "capture" in the file or folder name.
CAPTURE_ID_PATTERN = r".*capture[^/0-9]*?(?:[=_]|-)(-?[0-9]+)"


def stream_capture_text(
    spark: SparkSession, folder: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Stream LF- or CRLF-terminated lines from all completed capture files under a folder.

    Reading lines instead of whole files lets Spark split a large capture across tasks.
    """
    lines_df = spark.readStream.options(**with_batch_limit(options)).text(
        folder, lineSep="\n", recursiveFileLookup=True
    )
    line = F.col("value")
    line_text = F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(
        line
    )
    return lines_df.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("_metadata.file_modification_time").alias("received_at"),
        line_text.alias("line_text"),
    )


def capture_frames(
    text_df: DataFrame, capture_id_pattern: str = CAPTURE_ID_PATTERN
) -> DataFrame:
    """Decode a micro-batch of capture text into frames, extracting capture ids from file paths."""
    # A task reads its split sequentially, so the generated row ids are stable on recomputation.
    lines_df = text_df.withColumn("line_no", F.monotonically_increasing_id())
    block_id = F.struct("split_start", line_block_id().alias("lines"))
    frames_df = decode_frames(
        lines_df.withColumnRenamed("file", "capture_id"), block_id
    )
    capture_id = F.regexp_extract("capture_id", capture_id_pattern, 1).try_cast("long")
    return frames_df.withColumn("capture_id", capture_id)
