"""Jobs that relay the captured event feed to the message log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.operators.frames import (
    CAPTURE_SECONDS,
    frames_to_messages,
    summarize_blocks,
    event_messages,
    merge_block_summaries,
    filter_message_frames,
    verbatim_messages,
)
from changeflow.schemas import FEED_LINE_SCHEMA
from changeflow.sources.captures import capture_frames
from changeflow.sources.keyed import KeyedTable
from changeflow.sources.messages import MessageLog
from changeflow.sources.partitioned import Partitioning
from changeflow.sources.scratch import materialize, materialize_with_metric
from changeflow.streaming.job import MicroBatchJob, OutOfOrderError


class FeedRelay(MicroBatchJob):
    """Publishes each frame from a stream of feed lines exactly once.

    By default, only message frames are published, with newline escapes removed. With ``verbatim``,
    all frames with data are published unchanged. If a frame spans a batch boundary, its lines are
    carried over until it is complete. Lines may be unordered within a batch, but a batch is
    rejected if it has lines that precede those already processed for the same capture.
    """

    order = ("capture_id", "line_no")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        log: MessageLog,
        capture_seconds: int = CAPTURE_SECONDS,
        verbatim: bool = False,
    ):
        super().__init__(folder)
        self._log = log
        self._capture_seconds = capture_seconds
        self._messages_in = verbatim_messages if verbatim else event_messages
        by_capture = Partitioning.by_hash(["capture_id"])
        self._carried = KeyedTable(
            spark, f"{folder}/carried", FEED_LINE_SCHEMA, self.order, by_capture
        )

    def process(self, batch_df: DataFrame, batch_id: str) -> None:
        if batch_id in self._carried.applied():
            return
        lines_df = batch_df.withColumn("was_carried", F.lit(False))
        blocks_df = materialize(summarize_blocks(batch_df))
        if self._carried.partitions():
            carryover_df = self._carried_into(
                merge_block_summaries(blocks_df, "capture_id")
            )
            lines_df = lines_df.unionByName(carryover_df)
            blocks_df = blocks_df.unionByName(summarize_blocks(carryover_df))
            blocks_df = merge_block_summaries(blocks_df, "capture_id", "own_block")
        self._log.publish(
            self._messages_in(lines_df, self._capture_seconds, blocks_df), batch_id
        )
        self._carried.upsert(
            _get_carryover_lines(lines_df, blocks_df), batch_id, delete_where="is_spent"
        )

    def _carried_into(self, captures_df: DataFrame) -> DataFrame:
        """Return these captures' carryover lines, raising unless they all precede the new lines."""
        carryover_df, out_of_order_id = materialize_with_metric(
            self._carried.read().join(
                captures_df.select("capture_id", "first"), "capture_id"
            ),
            F.min(F.when(F.col("line_no") >= F.col("first"), F.col("capture_id"))),
        )
        if out_of_order_id is not None:
            raise OutOfOrderError(
                f"later lines of capture {out_of_order_id} have been relayed already"
            )
        return carryover_df.drop("first").withColumn("was_carried", F.lit(True))


class CaptureRelay(MicroBatchJob):
    """Like ``FeedRelay``, but for capture files read by ``stream_capture_text``.

    Files have no per-line arrival times, so no time limit applies and messages are keyed by
    their file's completion time.
    """

    def __init__(self, folder: str, log: MessageLog, verbatim: bool = False):
        super().__init__(folder)
        self._log = log
        self._verbatim = verbatim

    def process(self, batch_df: DataFrame, batch_id: str) -> None:
        frames_df = capture_frames(batch_df)
        filtered_df = (
            frames_df.where("has_data")
            if self._verbatim
            else filter_message_frames(frames_df)
        )
        self._log.publish(
            frames_to_messages(filtered_df, scrub=not self._verbatim), batch_id
        )


def _get_carryover_lines(lines_df: DataFrame, blocks_df: DataFrame) -> DataFrame:
    """Return the lines of incomplete frames, plus obsolete carryover lines flagged ``is_spent``.

    Three more lines per capture are retained with their text cleared: the first line (start
    time), the last to arrive (time limit check) and the last empty line (read position).
    """
    line_no = F.col("line_no")
    in_open_frame = F.col("last_empty").isNull() | (line_no > F.col("last_empty"))
    should_retain = in_open_frame | line_no.isin(
        F.col("first"), F.col("latest"), F.col("last_empty")
    )
    line_text = F.when(in_open_frame, F.col("line_text")).otherwise("")
    return (
        lines_df.join(
            materialize(merge_block_summaries(blocks_df, "capture_id")), "capture_id"
        )
        .where(should_retain | F.col("was_carried"))
        .withColumns({"line_text": line_text, "is_spent": ~should_retain})
    )
