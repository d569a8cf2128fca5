"""Schema evolution for stored tables: columns can be added, but their types cannot change."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from changeflow.operators.columns import add_missing_columns
from changeflow.schemas import fields_of, struct_of


class SchemaConflictError(ValueError):
    """Raised when an incoming schema is incompatible with the stored schema."""


def merge_schemas(
    stored_schema: StructType, incoming_schema: StructType, prefix: str = ""
) -> StructType:
    """Recursively merge new incoming fields into the stored schema, rejecting type changes."""
    fields = fields_of(stored_schema)
    for name, incoming_type in fields_of(incoming_schema).items():
        stored_type = fields.setdefault(name, incoming_type)
        if isinstance(stored_type, StructType) and isinstance(
            incoming_type, StructType
        ):
            fields[name] = merge_schemas(stored_type, incoming_type, f"{prefix}{name}.")
        elif stored_type.simpleString() != incoming_type.simpleString():
            raise SchemaConflictError(
                f"{prefix}{name} is stored as {stored_type.simpleString()}, not {incoming_type.simpleString()}"
            )
    if len({name.lower() for name in fields}) < len(fields):
        raise SchemaConflictError(f"column names differ only in case: {sorted(fields)}")
    return struct_of(fields)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Conform a DataFrame to a superset of its schema, filling missing fields with nulls."""
    if df.schema.simpleString() == schema.simpleString():
        return df
    return add_missing_columns(df, schema).to(schema)
