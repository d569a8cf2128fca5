"""Column expressions for cleaning and splitting text."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character with the Unicode White_Space property.
_WHITE_SPACE_CODES = [
    *range(0x09, 0x0E),
    *(0x20, 0x85, 0xA0, 0x1680),
    *range(0x2000, 0x200B),
    *(0x2028, 0x2029, 0x202F, 0x205F, 0x3000),
]
WHITE_SPACE = "".join(map(chr, _WHITE_SPACE_CODES))


def strip_white_space(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; ``trim`` alone removes only spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def scrub_newlines(json_text: Column) -> Column:
    r"""Remove ``\n`` escapes from raw JSON, preserving an escaped backslash followed by ``n``."""
    scrubbed = F.regexp_replace(json_text, r"(\\\\)|\\n", "$1")
    # Few payloads contain this escape, and a substring search is much cheaper than the regex.
    return F.when(json_text.contains(r"\n"), scrubbed).otherwise(json_text)


def split_non_empty(text: Column, separator: str) -> Column:
    """Split on a literal separator and return the non-empty elements, untrimmed and in order."""
    return F.array_remove(F.split(text, re.escape(separator)), "")


def has_text(text: Column) -> Column:
    """Check that the text is neither null nor empty. Never returns null."""
    return text.isNotNull() & (text != "")
