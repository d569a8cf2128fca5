"""Schema definitions for the event payload and all input and output tables."""

from collections.abc import Iterable, Mapping

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
BOOLEAN = BooleanType()
BINARY = BinaryType()
DATE = DateType()
TIMESTAMP = TimestampType()
STRING_ARRAY = ArrayType(STRING)


def struct_of(fields: Mapping[str, DataType]) -> StructType:
    """Build a struct of nullable fields, preserving the mapping's order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def fields_of(schema: StructType) -> dict[str, DataType]:
    """Map each field name to its data type; the inverse of ``struct_of``."""
    return {field.name: field.dataType for field in schema}


def prune_schema(schema: StructType, paths: Iterable[str]) -> StructType:
    """Prune a schema to the given field paths; ``"meta.id"`` keeps only ``id`` within ``meta``."""
    subpaths_by_field: dict[str, list[str]] = {}
    for path in paths:
        name, _, subpath = path.partition(".")
        subpaths_by_field.setdefault(name, []).append(subpath)
    field_types = fields_of(schema)
    return struct_of(
        {
            name: (
                prune_schema(field_types[name], subpaths)
                if all(subpaths)
                else field_types[name]
            )
            for name, subpaths in subpaths_by_field.items()
        }
    )


# Fields of a change event as published by the feed, sorted by name.
PAYLOAD_SCHEMA = struct_of(
    {
        "$schema": STRING,
        "bot": BOOLEAN,
        "comment": STRING,
        "id": LONG,
        "length": struct_of({"new": LONG, "old": LONG}),
        "log_action": STRING,
        "log_action_comment": STRING,
        "log_id": LONG,
        "log_params": struct_of(
            {"action": STRING, "actions": STRING, "filter": STRING, "log": LONG}
        ),
        "log_type": STRING,
        "meta": struct_of(
            {
                "domain": STRING,
                "dt": STRING,
                "id": STRING,
                "offset": LONG,
                "partition": LONG,
                "request_id": STRING,
                "stream": STRING,
                "topic": STRING,
                "uri": STRING,
            }
        ),
        "minor": BOOLEAN,
        "namespace": LONG,
        "notify_url": STRING,
        "parsedcomment": STRING,
        "patrolled": BOOLEAN,
        "revision": struct_of({"new": LONG, "old": LONG}),
        "server_name": STRING,
        "server_script_path": STRING,
        "server_url": STRING,
        "timestamp": LONG,
        "title": STRING,
        "title_url": STRING,
        "type": STRING,
        "user": STRING,
        "wiki": STRING,
    }
)

FEED_LINE_SCHEMA = struct_of(
    {"capture_id": LONG, "line_no": LONG, "received_at": TIMESTAMP, "line_text": STRING}
)

MESSAGE_SCHEMA = struct_of(
    {
        "offset_no": LONG,
        "partition_no": LONG,
        "topic": STRING,
        "key": BINARY,
        "value": BINARY,
        "broker_time": TIMESTAMP,
        "broker_time_type": INT,
    }
)

ENTITY_SCHEMA = struct_of({"qid": STRING, "label": STRING, "desc": STRING})

ENTITY_RECORD_SCHEMA = struct_of({"qid": STRING, "record_json": STRING})

ENTITY_CACHE_SCHEMA = struct_of(
    {"qid": STRING, "label": STRING, "description": STRING, "fetched_at": TIMESTAMP}
)

LOOKUP_RESPONSE_SCHEMA = struct_of(
    {
        "request_id": LONG,
        "requested_at": TIMESTAMP,
        "ids": STRING,
        "status_code": INT,
        "elapsed_ms": INT,
        "body": STRING,
    }
)

SILVER_SCHEMA = struct_of(
    {"message_key": STRING, **fields_of(PAYLOAD_SCHEMA), **fields_of(ENTITY_SCHEMA)}
)

# Exported silver schema, with the payload's "$schema" renamed to "schema_uri".
STORED_SILVER_SCHEMA = struct_of(
    {
        name.replace("$schema", "schema_uri"): data_type
        for name, data_type in fields_of(SILVER_SCHEMA).items()
    }
)

# Legacy silver schema, which predates the enrichment columns and two of the payload fields.
_SILVER_ONLY_COLUMNS = {"$schema", "notify_url", *ENTITY_SCHEMA.names}
HISTORY_SCHEMA = prune_schema(
    SILVER_SCHEMA,
    [name for name in SILVER_SCHEMA.names if name not in _SILVER_ONLY_COLUMNS],
)

GOLD_SCHEMA = struct_of(
    {
        "window_start_timestamp": TIMESTAMP,
        "window_end_timestamp": TIMESTAMP,
        "wiki": STRING,
        "is_bot": BOOLEAN,
        "type": STRING,
        "event_count": LONG,
    }
)
