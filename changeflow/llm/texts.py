"""Spark expression helpers for document text."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def whole_text(text: Column | str = "text") -> Column:
    """Return the text, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit("")).alias("text")


def bind_once(value: Column, expression: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``expression``; inside a lambda, Spark would recompute it per use."""
    return F.transform(F.array(value), expression)[0]


def total_text_bytes(docs: DataFrame) -> int:
    """Return the total text size in bytes, which jobs use to decide how to partition their work."""
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
