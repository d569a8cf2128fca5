"""Builders for small synthetic test corpora of nonsense words."""

import random
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from changeflow.llm.tokenizing import Vocabulary
from tests.builders import table

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

_SYLLABLES = [consonant + vowel for consonant in "bdklmnrst" for vowel in "aeiou"]


def random_words(num_words: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    ]


def random_text(num_words: int, seed: int) -> str:
    return " ".join(random_words(num_words, seed))


# Synthetic placeholders for insults.
TOXIC_WORDS = ["zorkwit", "zorkface", "quagloon", "fwipper"]


def insulting(seed: int) -> str:
    return f"{random_text(40, seed)} {TOXIC_WORDS[seed % 4]}, {random_text(40, -seed)} {TOXIC_WORDS[seed % 3].upper()}!"


LONG_TEXT = random_text(60_000, seed=-1)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    " Two\tWORDS ",
    "42 -- 7!",
    "no\N{NO-BREAK SPACE}break\x1cand\x00null\x85next",
    "\N{GRINNING FACE} \xc9t\xc9 \u0130 \u039f\u03a3 e\u0301 \u0301x \u6f22\u5b57 \N{KELVIN SIGN}",
    "it's <|endoftext|> <|ENDOFTEXT|> x<|startoftext|>y",
    "x" * 5000,
    LONG_TEXT,
]


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create documents with sequential IDs from 0, spread across three partitions."""
    return table(spark, enumerate(texts), DOCUMENT_SCHEMA).repartition(3)


def labels(spark: SparkSession, labels_by_id: Mapping[int, int | None]) -> DataFrame:
    return table(spark, labels_by_id.items(), "doc_id long, label int")


def encode_texts(
    texts: Iterable[str | None], vocabulary: Vocabulary
) -> list[list[int]]:
    """Tokenize each full text and append the end token ID."""
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    encodings = (
        tokenizer.encode(text or "", add_special_tokens=False) for text in texts
    )
    return [[*encoding.ids, vocabulary.end_id] for encoding in encodings]


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns that collide with an operator's internal names, plus one that needs quoting."""
    return df.select("*", *(F.lit("extra").alias(name) for name in (*names, "a.b c")))
