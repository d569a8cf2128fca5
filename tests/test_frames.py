"""Tests for Server-Sent Events frame decoding and the filtered and verbatim relays."""

import time

from changeflow.operators import frames
from changeflow.schemas import FEED_LINE_SCHEMA
from tests.builders import make_feed_line, table
from tests.comparison import to_tuples


def create_feed_lines_df(spark, *lines, seconds=None):
    seconds = seconds or [0] * len(lines)
    rows = [
        make_feed_line(text, line_no, second)
        for line_no, (text, second) in enumerate(zip(lines, seconds))
    ]
    return table(spark, reversed(rows), FEED_LINE_SCHEMA)


def test_decodes_frame_fields(spark):
    lines_df = create_feed_lines_df(
        spark,
        *[
            "",
            "event: error",
            "id: 1",
            "id: 2",
            "data: a",
            " ",
            "DATA: no",
            "data:\tb ",
            "",
            "",
        ],
        *["event: error", "event:", "data:", ""],
        *[":beat", ""],
        *["data: never closed"],
    )
    decoded_df = frames.number_frames(frames.decode_frames(lines_df)).orderBy(
        "frame_no"
    )
    assert to_tuples(
        decoded_df.select("frame_no", "line_no", "event", "frame_id", "data")
    ) == [
        (1, 8, "error", "2", "a\nb"),
        (2, 13, "message", None, ""),
        (3, 15, "message", None, None),
    ]


def test_frame_can_span_line_blocks_but_not_captures(spark):
    rows = [
        make_feed_line("data: a", -(2**40)),
        make_feed_line("data: b", 5),
        make_feed_line("", 2**40),
        make_feed_line("data: of another capture", 6, capture_id=2),
    ]
    decoded_df = frames.decode_frames(table(spark, rows, FEED_LINE_SCHEMA))
    assert to_tuples(decoded_df.select("capture_id", "data")) == [(1, "a\nb")]


def test_decodes_large_frame_in_linear_time(spark):
    lines_df = spark.range(100_001).selectExpr(
        "id * 0 AS capture_id",
        "id AS line_no",
        "timestamp_seconds(0) AS received_at",
        "if(id < 100000, concat('data: ', id), '') AS line_text",
    )
    start_time = time.monotonic()
    ((data,),) = to_tuples(frames.decode_frames(lines_df).select("data"))
    assert data == "\n".join(map(str, range(100_000)))
    assert time.monotonic() - start_time < 30


def test_filtered_and_verbatim_relays_publish_different_messages(spark):
    lines_df = create_feed_lines_df(
        spark,
        *[
            "data: a\\nb",
            "",
            "event: error",
            "data: c",
            "",
            "data: late",
            "",
            "data: d",
            "",
        ],
        seconds=[0, 1, 2, 2, 600, 601, 601, 599, 599],
    )
    filtered_df = frames.event_messages(lines_df).orderBy("line_no")
    verbatim_df = frames.verbatim_messages(lines_df).orderBy("line_no")
    assert to_tuples(filtered_df.select("json_payload")) == [("ab",), ("d",)]
    assert to_tuples(verbatim_df.select("message_key", "json_payload")) == [
        ("2024-01-01T12:00:01.000000", "a\\nb"),
        ("2024-01-01T12:10:00.000000", "c"),
    ]


def test_capture_duration_is_configurable(spark):
    lines_df = create_feed_lines_df(
        spark, "data: a", "", "data: b", "", seconds=[0, 5, 5, 6]
    )
    assert to_tuples(
        frames.event_messages(lines_df, seconds=5).select("json_payload")
    ) == [("a",)]
    assert to_tuples(
        frames.verbatim_messages(lines_df, seconds=5).select("json_payload")
    ) == [("a",)]
