"""Decode captured Server-Sent Events lines into frames, and convert frames to keyed messages.

Payloads are shuffled once. A short capture is processed by a single task. A long one is split
into blocks of lines, and a frame that spans blocks is assigned to the block that closes it.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changeflow.functions.clock import MICROS_PER_SECOND, MINUTE, iso_text
from changeflow.functions.text import has_text, scrub_newlines, strip_white_space
from changeflow.operators.joins import join_on_keys
from changeflow.sources.scratch import materialize

CAPTURE_SECONDS = 10 * MINUTE

# The default event type of a frame, per the Server-Sent Events standard.
MESSAGE_EVENT = "message"

_LINE_BLOCK_BITS = 14


def line_block_id() -> Column:
    """Return a line's block id. A block is a range of a capture's lines that fits in one task."""
    return F.shiftright("line_no", _LINE_BLOCK_BITS)


def summarize_blocks(lines: DataFrame, block_id: Column | None = None) -> DataFrame:
    """Return the ``first``, ``latest`` and ``last_empty`` line for each capture and block."""
    own_block = line_block_id() if block_id is None else block_id
    return lines.groupBy("capture_id", own_block.alias("own_block")).agg(
        F.min("line_no").alias("first"),
        F.min_by("received_at", "line_no").alias("first_at"),
        F.max_by("line_no", "received_at").alias("latest"),
        F.max("received_at").alias("last_at"),
        F.max(F.when(F.col("line_text") == "", F.col("line_no"))).alias("last_empty"),
    )


def merge_block_summaries(summaries: DataFrame, *keys: str) -> DataFrame:
    """Merge partial ``summarize_blocks`` results into one summary per group of ``keys``."""
    return summaries.groupBy(*keys).agg(
        F.min("first").alias("first"),
        F.min_by("first_at", "first").alias("first_at"),
        F.max_by("latest", "last_at").alias("latest"),
        F.max("last_at").alias("last_at"),
        F.max("last_empty").alias("last_empty"),
    )


def decode_frames(
    lines: DataFrame, block_id: Column | None = None, summaries: DataFrame | None = None
) -> DataFrame:
    """Decode lines into one row per frame, with its event type, id and data.

    A frame is a sequence of lines closed by an empty line; unterminated frames are dropped.
    ``line_no`` and ``received_at`` come from the closing line. ``started_at`` is the arrival time
    of the capture's first line, and ``latest_at`` is the running maximum arrival time. ``data`` is
    null unless ``has_data`` is true.

    If ``block_id`` is given, lines are ordered by it first, so ``line_no`` only has to increase
    within each block. Pass ``summaries`` from ``summarize_blocks`` to scan the lines once instead
    of twice.
    """
    block_id = line_block_id() if block_id is None else block_id
    summaries = summarize_blocks(lines, block_id) if summaries is None else summaries
    fields = _with_closing_block(
        lines.withColumn("own_block", block_id), summaries
    ).withColumns(
        {
            "is_empty": F.col("line_text") == "",
            "is_data": F.col("line_text").startswith("data:"),
            **{name: _field_value(name) for name in ("event", "id", "data")},
        }
    )
    line_order = Window.orderBy("own_block", "line_no")
    window = line_order.partitionBy("capture_id", "block").rowsBetween(
        Window.unboundedPreceding, 0
    )
    frame_lines = fields.withColumns(
        {
            "run": F.count_if("is_empty").over(window) - F.col("is_empty").cast("long"),
            "started_at": F.coalesce("started_at", F.first("received_at").over(window)),
            "latest_at": F.greatest("latest_at", F.max("received_at").over(window)),
        }
    )

    def with_sort_key(name: str) -> Column:
        return F.when(F.col(name).isNotNull(), F.struct("own_block", "line_no", name))

    closing_line = F.struct("line_no", "received_at", "started_at", "latest_at")
    frames = frame_lines.groupBy("capture_id", "block", "run").agg(
        F.count("*").alias("line_count"),
        F.max(F.when(F.col("is_empty"), closing_line)).alias("closing"),
        F.max(with_sort_key("event"))["event"].alias("event"),
        F.max(with_sort_key("id"))["id"].alias("frame_id"),
        F.bool_or("is_data").alias("has_data"),
        F.sort_array(F.collect_list(with_sort_key("data")))["data"].alias("data_lines"),
    )
    return frames.where(
        F.col("closing").isNotNull() & (F.col("line_count") > 1)
    ).select(
        *("capture_id", "block", "closing.*"),
        F.when(has_text(F.col("event")), F.col("event"))
        .otherwise(MESSAGE_EVENT)
        .alias("event"),
        "frame_id",
        "has_data",
        F.when(F.col("has_data"), F.array_join("data_lines", "\n")).alias("data"),
    )


def number_frames(frames: DataFrame) -> DataFrame:
    """Add ``frame_no``, a 1-based index within each capture, without reshuffling the frames."""
    block_keys = ["capture_id", "block"]
    capture_window = Window.partitionBy("capture_id").orderBy("block")
    block_offset = F.sum("count").over(capture_window) - F.col("count")
    counts = frames.where(F.col("block").isNotNull()).groupBy(*block_keys).count()
    index_in_block = F.row_number().over(
        Window.partitionBy(*block_keys).orderBy("line_no")
    )
    return (
        frames.join(
            counts.select(*block_keys, block_offset.alias("before")), block_keys, "left"
        )
        .withColumn("frame_no", index_in_block + F.zeroifnull("before"))
        .drop("before")
    )


def filter_message_frames(frames: DataFrame) -> DataFrame:
    """Return the frames of type ``message`` that have non-empty data."""
    return frames.where((F.col("event") == MESSAGE_EVENT) & (F.col("data") != ""))


def is_within_time_limit(arrival_col: str, seconds: int = CAPTURE_SECONDS) -> Column:
    """Check whether ``arrival_col`` is at most ``seconds`` after ``started_at``."""
    return (
        F.unix_micros(arrival_col) - F.unix_micros("started_at")
        <= seconds * MICROS_PER_SECOND
    )


def truncate_at_time_limit(
    lines: DataFrame, seconds: int = CAPTURE_SECONDS
) -> DataFrame:
    """Truncate each capture before its first late line, where a client would disconnect."""
    starts = lines.groupBy("capture_id").agg(
        F.min_by("received_at", "line_no").alias("started_at")
    )
    cutoffs = (
        join_on_keys(lines, starts, ["capture_id"], "inner")
        .where(~is_within_time_limit("received_at", seconds))
        .groupBy("capture_id")
        .agg(F.min("line_no").alias("stop"))
    )
    return (
        lines.join(materialize(cutoffs), "capture_id", "left")
        .where(F.col("stop").isNull() | (F.col("line_no") < F.col("stop")))
        .drop("stop")
    )


def frames_to_messages(frames: DataFrame, scrub: bool) -> DataFrame:
    """Convert frames to messages keyed by arrival time, optionally removing newline escapes."""
    payload = scrub_newlines(F.col("data")) if scrub else F.col("data")
    return frames.select(
        "capture_id",
        "line_no",
        "received_at",
        iso_text(F.col("received_at")).alias("message_key"),
        payload.alias("json_payload"),
    )


def event_messages(
    lines: DataFrame, seconds: int = CAPTURE_SECONDS, summaries: DataFrame | None = None
) -> DataFrame:
    """Return the filtering relay's output: message frames closed within the time limit."""
    frames = filter_message_frames(decode_frames(lines, summaries=summaries))
    return frames_to_messages(
        frames.where(is_within_time_limit("received_at", seconds)), scrub=True
    )


def verbatim_messages(
    lines: DataFrame, seconds: int = CAPTURE_SECONDS, summaries: DataFrame | None = None
) -> DataFrame:
    """Return the verbatim relay's output: every frame with a data line, up to the time limit."""
    frames = decode_frames(lines, summaries=summaries).where("has_data")
    return frames_to_messages(
        frames.where(is_within_time_limit("latest_at", seconds)), scrub=False
    )


def _with_closing_block(lines: DataFrame, summaries: DataFrame) -> DataFrame:
    """Add ``block``, the block that closes the line's frame; null for single-block captures."""
    block_context = materialize(_get_cross_block_context(summaries))
    is_single_block = F.col("started_at").isNull()
    is_closed_in_block = F.col("line_no") <= F.col("last_empty")
    closing_block = F.when(is_closed_in_block, F.col("own_block")).otherwise(
        F.col("next_closing")
    )
    return (
        lines.join(block_context, ["capture_id", "own_block"], "left")
        .withColumn("block", closing_block)
        .where(is_single_block | F.col("block").isNotNull())
    )


def _get_cross_block_context(summaries: DataFrame) -> DataFrame:
    """Return the context that each block needs from the other blocks of its capture.

    The result is small, since most captures have a single block and are omitted.
    """
    capture_window = Window.partitionBy("capture_id")
    ascending = capture_window.orderBy("own_block")
    earlier = ascending.rowsBetween(Window.unboundedPreceding, -1)
    later = capture_window.orderBy(F.desc("own_block")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    closing_block = F.when(F.col("last_empty").isNotNull(), F.col("own_block"))
    return (
        summaries.withColumn("blocks", F.count("*").over(capture_window))
        .where(F.col("blocks") > 1)
        .select(
            "capture_id",
            "own_block",
            "last_empty",
            F.min(closing_block).over(later).alias("next_closing"),
            F.first("first_at").over(ascending).alias("started_at"),
            F.max("last_at").over(earlier).alias("latest_at"),
        )
    )


def _field_value(field: str) -> Column:
    """Extract the trimmed value from a line that sets ``field``; null for any other line."""
    line, prefix = F.col("line_text"), f"{field}:"
    raw_value = F.substr(line, F.lit(len(prefix) + 1))
    return F.when(line.startswith(prefix), strip_white_space(raw_value))
