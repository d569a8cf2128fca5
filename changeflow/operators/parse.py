"""Parse message envelopes into typed events. Malformed messages are kept, with null fields."""

import json
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from changeflow.functions.documents import (
    parse_json_object,
    parse_json_by_example,
    may_contain_letter,
)
from changeflow.functions.entities import ENTITY_ID_LETTER
from changeflow.functions.events import has_event_time, is_future_event
from changeflow.functions.text import has_text
from changeflow.operators.columns import flatten, with_column_evaluated_once
from changeflow.operators.entities import filter_valid_ids, with_entity_id
from changeflow.schemas import PAYLOAD_SCHEMA, prune_schema

# The two columns that identify a message within its topic.
POSITION_COLUMNS = ("partition_no", "offset_no")


def message_key() -> Column:
    """Return the envelope's key as a string. It is the relay's timestamp, not an identifier."""
    return F.col("key").cast("string").alias("message_key")


def payload_text() -> Column:
    """Return the envelope's value as a string."""
    return F.col("value").cast("string")


def decode_messages(
    messages: DataFrame, keep: Sequence[Column | str] = ()
) -> DataFrame:
    """Select the ``keep`` columns, plus key and value as ``message_key`` and ``json_payload``."""
    return messages.select(*keep, message_key(), payload_text().alias("json_payload"))


def parse_events(
    messages: DataFrame,
    keep: Sequence[Column | str] = (),
    schema: StructType = PAYLOAD_SCHEMA,
) -> DataFrame:
    """Return the ``keep`` columns, ``message_key`` and one column per top-level payload field."""
    return flatten(
        messages, parse_json_object(payload_text(), schema), *keep, message_key()
    )


def parse_fields(
    messages: DataFrame, fields: Sequence[str], keep: Sequence[Column | str] = ()
) -> DataFrame:
    """Parse only the given payload fields, e.g. ``meta.id``, retaining the ``keep`` columns."""
    return flatten(
        messages,
        parse_json_object(payload_text(), prune_schema(PAYLOAD_SCHEMA, fields)),
        *keep,
    )


def parse_entity_ids(
    messages: DataFrame, keep: Sequence[Column | str] = ()
) -> DataFrame:
    """Return the ``keep`` columns and each message's ``qid``, parsing only ``title_url``."""
    return with_entity_id(parse_fields(messages, ["title_url"], keep)).drop("title_url")


def parse_valid_ids(
    messages: DataFrame, keep: Sequence[Column | str] = ()
) -> DataFrame:
    """Return ``parse_entity_ids`` rows with a valid id; a prefilter avoids parsing most others."""
    candidates = messages.where(may_contain_letter(payload_text(), ENTITY_ID_LETTER))
    return filter_valid_ids(parse_entity_ids(candidates, keep))


def parse_by_example(
    messages: DataFrame, example: str, keep: Sequence[Column | str] = ()
) -> DataFrame:
    """Parse payloads using the schema of an example document, retaining the ``keep`` columns."""
    return flatten(messages, parse_json_by_example(payload_text(), example), *keep)


def infer_schema_from_example(spark: SparkSession, example: str) -> StructType:
    """Infer the schema of an example document, which must be a JSON object."""
    if not isinstance(json.loads(example), dict):
        raise ValueError("the example is not a JSON object")
    return (
        spark.range(1)
        .select(parse_json_by_example(F.lit(example), example))
        .schema[0]
        .dataType
    )


def leaf_fields(example: str) -> list[Column]:
    """Return a column for each leaf field of an example document, in document order."""

    def iter_leaves(document: dict, parent: Column | None) -> Iterator[Column]:
        for name, value in document.items():
            field = F.col(f"`{name}`") if parent is None else parent[name]
            yield from (
                iter_leaves(value, field)
                if isinstance(value, dict)
                else [field.alias(name)]
            )

    return list(iter_leaves(json.loads(example), None))


def flatten_structs(events: DataFrame) -> DataFrame:
    """Replace each struct column with one column per field, named like ``meta_id``."""
    columns = []
    for field in events.schema:
        column = F.col(field.name)
        if isinstance(field.dataType, StructType):
            columns += [
                column[name].alias(f"{field.name}_{name}")
                for name in field.dataType.names
            ]
        else:
            columns.append(column)
    return events.select(columns)


def validate(messages: DataFrame, schema: StructType = PAYLOAD_SCHEMA) -> DataFrame:
    """Add the payload fields and a rejection ``reason``, which is null if valid for reporting."""
    parsed = with_column_evaluated_once(
        messages, "payload", parse_json_object(payload_text(), schema)
    )
    reason = (
        F.when(~has_text(payload_text()), "empty")
        .when(F.col("payload").isNull(), "unreadable")
        .when(F.col("timestamp").isNull(), "no_time")
        .when(~has_event_time(), "time_out_of_range")
        .when(is_future_event(), "future")
        .when(~has_text(F.col("wiki")), "no_wiki")
        .when(~has_text(F.col("type")), "no_type")
    )
    return parsed.select("*", "payload.*").withColumn("reason", reason).drop("payload")


def with_rejection_reason(messages: DataFrame) -> DataFrame:
    """Add only the ``reason`` column from ``validate``, parsing just the fields that it checks."""
    validated = validate(
        messages, prune_schema(PAYLOAD_SCHEMA, ["timestamp", "wiki", "type"])
    )
    return validated.select(*messages.columns, "reason")
