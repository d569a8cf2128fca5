"""Builders for small test tables. Unspecified fields default to null."""

import json
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from changeflow import schemas

# 2024-01-01 12:00:00 UTC, which is the start of a window.
NOON = 1_704_110_400


def epoch_to_datetime(seconds: float) -> datetime:
    """Convert epoch seconds to a UTC datetime."""
    return datetime(1970, 1, 1, tzinfo=UTC) + timedelta(seconds=seconds)


def make_arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def table(
    spark: SparkSession, rows: Iterable[dict | tuple], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from dicts or tuples without starting a Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = (
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    )
    return spark.createDataFrame(make_arrow_table(records, schema), schema)


def history(spark: SparkSession, *events: dict) -> DataFrame:
    return table(spark, events, schemas.HISTORY_SCHEMA)


def make_message(
    payload: Any, offset: int, arrival_time: float = NOON, partition: int = 0
) -> dict:
    """Build a message row. Payloads other than str, bytes or None are serialized as JSON."""
    if not isinstance(payload, str | bytes | None):
        payload = json.dumps(payload)
    return {
        "offset_no": offset,
        "partition_no": partition,
        "topic": "changes",
        "value": payload.encode() if isinstance(payload, str) else payload,
        "broker_time": epoch_to_datetime(arrival_time),
        "broker_time_type": 0,
    }


def messages(spark: SparkSession, *payloads: Any) -> DataFrame:
    rows = (make_message(payload, offset) for offset, payload in enumerate(payloads))
    return table(spark, rows, schemas.MESSAGE_SCHEMA)


def make_feed_line(
    text: str, line_no: int, elapsed_seconds: float = 0, capture_id: int = 1
) -> dict:
    return {
        "capture_id": capture_id,
        "line_no": line_no,
        "received_at": epoch_to_datetime(NOON + elapsed_seconds),
        "line_text": text,
    }


def make_entity_record(
    label: str | None = None, description: str | None = None, language: str = "en"
) -> dict:
    """Build an entity record in the entity service's response format."""
    terms = {"labels": label, "descriptions": description}
    return {
        term_type: (
            {} if text is None else {language: {"language": language, "value": text}}
        )
        for term_type, text in terms.items()
    }
