"""Extract entity ids from events, and labels and descriptions from entity service records."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from changeflow.functions.documents import RAW_FIELDS_SCHEMA, parse_json_object
from changeflow.functions.text import has_text, split_non_empty
from changeflow.schemas import STRING, struct_of

# Entity service conventions: the id format and the separator for multi-id requests.
ENTITY_ID_LETTER = "Q"
ENTITY_ID_PATTERN = "Q[0-9]+"
ID_SEPARATOR = "|"

DEFAULT_LANGUAGE = "en"
HTTP_OK = 200

_TERM_SCHEMA = struct_of({"value": STRING})


def entity_id(url: Column, pattern: str = ENTITY_ID_PATTERN) -> Column:
    """Extract the first entity id in a URL: ``''`` if there is none, null if the URL is null."""
    extracted_id = F.regexp_extract(url, pattern, 0)
    if pattern != ENTITY_ID_PATTERN:
        return extracted_id
    # Most URLs lack the id prefix, and a substring search is much cheaper than the regex.
    return F.when(~url.contains(ENTITY_ID_LETTER), "").otherwise(extracted_id)


def is_entity_page(url: Column) -> Column:
    """Check whether the URL's first id is the full page name, as in ``/Q7`` but not ``/Car_Q7``."""
    url_parts = F.split(url, ENTITY_ID_PATTERN, 2)
    return F.right(F.get(url_parts, 0), F.lit(1)).isin("/", ":") & F.get(
        url_parts, 1
    ).eqNullSafe("")


def extract_mentioned_ids(comment: Column) -> Column:
    """Extract the ids linked in an edit summary in the form ``[[Q7]]``."""
    return F.regexp_extract_all(comment, F.lit(rf"\[\[({ENTITY_ID_PATTERN})\]\]"), 1)


def parse_requested_ids(ids: Column) -> Column:
    """Parse a request's id list into an array of distinct ids."""
    return F.array_distinct(split_non_empty(ids, ID_SEPARATOR))


def parse_response_records(status_code: Column, body: Column) -> Column:
    """Parse a response into a map of id to raw record; null if malformed or not HTTP 200."""
    parsed = parse_json_object(body, struct_of({"entities": RAW_FIELDS_SCHEMA}))
    return F.when(status_code == HTTP_OK, parsed["entities"])


def parse_record(record_json: Column, language: str) -> Column:
    """Parse an entity record for a single language; null if the record is malformed."""
    terms_schema = struct_of({language: _TERM_SCHEMA})
    return parse_json_object(
        record_json, struct_of({"labels": terms_schema, "descriptions": terms_schema})
    )


def record_text(record: Column, language: str) -> dict[str, Column]:
    """Return a parsed record's ``label`` and ``desc`` in a language, each defaulting to ``''``."""
    return {
        "label": F.coalesce(record["labels"][language]["value"], F.lit("")),
        "desc": F.coalesce(record["descriptions"][language]["value"], F.lit("")),
    }


def label_languages(record_json: Column) -> Column:
    """Return the languages in which a record has a non-empty label."""
    labels = parse_json_object(record_json, struct_of({"labels": RAW_FIELDS_SCHEMA}))[
        "labels"
    ]
    non_empty_labels = F.map_filter(
        labels, lambda _, term: has_text(parse_json_object(term, _TERM_SCHEMA)["value"])
    )
    return F.array_distinct(F.map_keys(non_empty_labels))
