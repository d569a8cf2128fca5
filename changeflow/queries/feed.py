"""Queries that decode the captured event feed into SSE frames and relay them to the message log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.analytics import quality
from changeflow.functions.clock import iso_text
from changeflow.functions.text import scrub_newlines
from changeflow.operators import frames
from changeflow.operators.parse import decode_messages
from changeflow.sources.datasets import Dataset
from changeflow.sources.messages import FileLog
from changeflow.sources.scratch import create_scratch_folder
from changeflow.streaming.relay import FeedRelay
from changeflow.streaming.replay import OrderedReplay

TOPIC = "wiki_changes"


def sse_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode all frames in every capture, returning each frame's number, type, id and data."""
    decoded = frames.number_frames(
        frames.decode_frames(Dataset(spark, data_dir).feed_lines())
    )
    return decoded.select(
        "capture_id", "frame_no", "received_at", "event", "frame_id", "data"
    )


def sse_message_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frames that contain an event, excluding heartbeats, errors and empty frames."""
    message_frames = frames.filter_message_frames(
        frames.decode_frames(Dataset(spark, data_dir).feed_lines())
    )
    return message_frames.select("capture_id", "line_no", "data")


def bounded_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines that a relay reads before it disconnects, ten minutes into each capture."""
    return frames.truncate_at_time_limit(Dataset(spark, data_dir).feed_lines())


def payload_newline_scrub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scrub newline escapes from each event's JSON and flag the payloads that changed."""
    scrubbed = scrub_newlines(F.col("data"))
    return sse_message_filter(spark, data_dir).select(
        "capture_id",
        "line_no",
        scrubbed.alias("json_payload"),
        (scrubbed != F.col("data")).alias("was_scrubbed"),
    )


def message_key_iso(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each line's arrival time as the ISO string that the relay uses as a message key."""
    key = iso_text(F.col("received_at")).alias("message_key")
    return Dataset(spark, data_dir).feed_lines().select("capture_id", "line_no", key)


def capture_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each capture before and after the time limit, and flag interrupted captures."""
    return quality.capture_summary(Dataset(spark, data_dir).feed_lines())


def feed_relay_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed through the filtering relay, and return the messages in the log."""
    folder = create_scratch_folder(spark)
    log = FileLog(spark, f"{folder}/log", TOPIC)
    relay = FeedRelay(spark, f"{folder}/relay", log)
    OrderedReplay(spark, relay).drain(Dataset(spark, data_dir).feed_backlog())
    return _read_published_messages(log)


def feed_relay_verbatim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every frame with a data line, unchanged, and return the messages in the log."""
    log = FileLog(spark, create_scratch_folder(spark), TOPIC)
    log.publish(
        frames.verbatim_messages(Dataset(spark, data_dir).feed_lines()), "captures"
    )
    return _read_published_messages(log)


def message_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the feed's events in one batch, and return the raw envelopes that ingest consumes."""
    log = FileLog(spark, create_scratch_folder(spark), TOPIC)
    log.publish(
        frames.event_messages(Dataset(spark, data_dir).feed_lines()), "captures"
    )
    return log.read()


def _read_published_messages(log: FileLog) -> DataFrame:
    position_columns = F.col("partition_no").alias("capture_id"), F.col(
        "offset_no"
    ).alias("line_no")
    return decode_messages(log.read(), keep=position_columns)
