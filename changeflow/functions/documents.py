"""JSON parsing that rejects malformed syntax but tolerates missing or mistyped fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

from changeflow.schemas import BOOLEAN, STRING, struct_of

# Keep field values as JSON text so that one unexpected value cannot affect the other fields.
RAW_FIELDS_SCHEMA = MapType(STRING, STRING)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Spark stops parsing after the first value and ignores trailing content. Wrapping the text in
# this prefix and suffix lets us check that it is exactly one complete value.
_BEFORE = '{"documents":['
_AFTER = '],"complete":true}'


def parse_json_object(text: Column, schema: StructType | MapType) -> Column:
    """Parse exactly one complete JSON object, returning null for any other input.

    A missing or mistyped field becomes null without affecting the other fields. Field names are
    case-sensitive, unknown fields are dropped, and a non-string value in a string field is
    returned as its JSON text.
    """
    return _parse_wrapped_json(
        text, struct_of({"documents": ArrayType(schema), "complete": BOOLEAN})
    )


def parse_json_by_example(text: Column, example: str) -> Column:
    """Parse like ``parse_json_object``, inferring the schema from an example, never the data."""
    return _parse_wrapped_json(text, F.schema_of_json(_BEFORE + example + _AFTER))


def may_contain_letter(text: Column, letter: str) -> Column:
    """Return false only if no string in the JSON contains the ASCII letter, literal or escaped.

    A substring search is much cheaper than parsing, which makes this a useful prefilter.
    """
    # Omit the last hex digit of the Unicode escape, since it can be uppercase or lowercase.
    return text.contains(letter) | text.contains(rf"\u{ord(letter) // 16:03x}")


def json_field_types(text: Column) -> Column:
    """Return the distinct ``(field, json_type)`` pairs at the top level of a JSON object."""
    # Values are parsed as strings, making "7" and 7 indistinguishable. Add a space after every
    # quote: it is harmless outside strings and marks each string with a leading space.
    marked_fields = parse_json_object(
        F.replace(text, F.lit('"'), F.lit('" ')), RAW_FIELDS_SCHEMA
    )

    def describe_field(entry: Column, index: Column) -> Column:
        name = F.substr(entry["key"], F.lit(2))
        # Marking also alters quotes inside field names, so read those names from the original.
        original_name = F.map_keys(parse_json_object(text, RAW_FIELDS_SCHEMA))[index]
        return F.struct(
            F.when(name.contains('"'), original_name).otherwise(name).alias("field"),
            _infer_value_type(entry["value"]).alias("json_type"),
        )

    return F.array_distinct(F.transform(F.map_entries(marked_fields), describe_field))


def _parse_wrapped_json(text: Column, schema: StructType | Column) -> Column:
    parsed = F.from_json(
        F.concat(F.lit(_BEFORE), text, F.lit(_AFTER)), schema, _STRICT_JSON_OPTIONS
    )
    # from_json treats some syntax errors as a single invalid field, and the input could close
    # the wrapper itself. The array length check catches both cases.
    is_single_value = F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))) == 2
    # Bind the result to a lambda argument so it is parsed once, however often it is referenced.
    return F.when(
        is_single_value, F.transform(F.array(parsed), _extract_single_document)[0]
    )


def _extract_single_document(parsed: Column) -> Column:
    documents = parsed["documents"]
    return F.when(
        parsed["complete"] & (F.array_size(documents) == 1), F.get(documents, 0)
    )


def _infer_value_type(value: Column) -> Column:
    return (
        F.when(value.isNull(), "null")
        .when(value.startswith(" "), "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .when(value.rlike(r"^-?[0-9]+$"), "integer")
        .otherwise("float")
    )
