"""Benchmark contamination detection using an Aho-Corasick automaton.

Texts are normalised into words: runs of ASCII letters, digits and non-ASCII characters, with A to Z
lower-cased. One automaton indexes all items, so each document is scanned once without a shuffle,
and each match is mapped back to its offsets in the original text.

Two techniques keep the automaton small. Each word is encoded as a single symbol, and each item is
indexed as consecutive half-window chunks, so that every window contains a complete chunk. The
candidate windows around each matched chunk are then verified word for word.
"""

import re
import uuid
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import repeat

import ahocorasick
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeflow.llm.batches import map_texts
from changeflow.llm.texts import total_text_bytes, whole_text
from changeflow.sources.scratch import materialize

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_NORMALIZATION_TABLE = bytes(
    code if _WORD.match(chr(code)) else 32 for code in range(256)
).lower()
_CONTAMINATION_SCHEMA = """
    n_words long, n_hit long, item_ids array<string>,
    spans array<struct<first_word: long, end_word: long, start: long, end: long>>
"""

# State transitions are searched linearly, so the alphabet is small and many words share a symbol.
_ALPHABET_SIZE = 127
_OOV_SYMBOL = "\0"


@dataclass(frozen=True)
class Benchmark:
    """Test items with an ``item_id`` and ``text_columns``, such as a question and an answer.

    A window is ``window_words`` consecutive words of one text, or the whole text if it is shorter.
    Texts without words have no windows, items are deduplicated, and null ids become empty strings.

    Each task needs about 30 bytes of memory per byte of item text. A benchmark larger than
    ``automaton_text_bytes`` is split into parts of about that size, with one scan per part.
    """

    items: DataFrame
    text_columns: Sequence[str] = ("text",)
    window_words: int = 10
    automaton_text_bytes: int = 8 << 20

    def parts(self) -> Iterator[list[tuple[str, str]]]:
        """Yield the ``(item_id, text)`` pairs for each automaton, always in at least one part."""
        item_id = F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias(
            "item_id"
        )
        text = F.explode(F.array(*map(whole_text, self.text_columns))).alias("text")
        texts = self.items.select(item_id, text).distinct()
        n_parts = 1 + total_text_bytes(texts) // self.automaton_text_bytes
        for part in range(n_parts):
            part_texts = texts.where(
                F.pmod(F.xxhash64("item_id", "text"), n_parts) == part
            )
            yield list(map(tuple, part_texts.collect()))


def find_contamination(docs: DataFrame, benchmark: Benchmark) -> DataFrame:
    """Find benchmark matches in the full ``text`` of each row.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words inside any matched window), the sorted
    ``item_ids`` of the matched items, and ``spans``. A span is a maximal run of matched words,
    given as half-open ranges of word indices and of code point offsets in the original text.

    A null or empty text has no words, and an empty benchmark matches nothing. A window shared by
    several items reports all of them. Duplicate rows are preserved, empty input gives empty output,
    and other columns are ignored.
    """
    scanned, result_col = _with_contamination(docs.select("doc_id", "text"), benchmark)
    return scanned.select("doc_id", f"{result_col}.*")


def remove_contaminated(docs: DataFrame, benchmark: Benchmark) -> DataFrame:
    """Drop rows that contain a benchmark match, preserving all columns."""
    scanned, result_col = _with_contamination(docs, benchmark)
    return scanned.where(F.col(result_col)["n_hit"] == 0).drop(result_col)


def _with_contamination(docs: DataFrame, benchmark: Benchmark) -> tuple[DataFrame, str]:
    """Add a uniquely named column of scan results and return the DataFrame and column name."""
    result_col, key_col = (f"{name}_{uuid.uuid4().hex}" for name in ("findings", "key"))
    digest = F.sha2(whole_text(), 256)
    parts = benchmark.parts()
    null_result = F.lit(None).cast("boolean")
    scanned = docs.withColumn(
        result_col,
        _contamination_column(next(parts), benchmark.window_words, null_result),
    )
    for items in parts:
        hits = scanned.where(F.col(result_col)["n_hit"] > 0).select(
            digest.alias(key_col), result_col
        )
        joined = docs.join(
            materialize(hits.distinct()), digest == F.col(key_col), "left"
        ).drop(key_col)
        merged = _contamination_column(items, benchmark.window_words, F.col(result_col))
        scanned = joined.withColumn(result_col, merged)
    return scanned, result_col


def _contamination_column(
    items: list[tuple[str, str]], window_words: int, previous: Column
) -> Column:
    return map_texts(
        lambda: _ContaminationScanner(items, window_words).scan,
        _CONTAMINATION_SCHEMA,
        whole_text(),
        previous,
    )


class _ContaminationScanner:
    def __init__(self, items: Sequence[tuple[str, str]], window_words: int):
        self._window_words = window_words
        self._piece_words = (window_words + 1) // 2
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        self._letters: dict[bytes, str] = {}
        # Most windows belong to a single item, so a set per window would double memory usage.
        self._first_item: dict[bytes, str] = {}
        self._other_items: dict[bytes, set[str]] = defaultdict(set)
        for item_id, text in items:
            if words := _normalize_words(text):
                self._add(item_id, words)
        self._automaton.make_automaton()

    def scan(self, text: str, previous: dict | None) -> tuple:
        """Scan a text and merge its matches with the results from previous benchmark parts."""
        words = _normalize_words(text)
        item_ids = set(previous["item_ids"] if previous else ())
        word_spans = [
            (span["first_word"], span["end_word"])
            for span in (previous or {}).get("spans", ())
        ]
        matched_windows = set()
        for start, end in self._candidates(words):
            if (window := b" ".join(words[start:end])) in self._first_item:
                word_spans.append((start, end))
                matched_windows.add(window)
        if not word_spans:
            return len(words), 0, [], []

        for window in matched_windows:
            item_ids.update(
                [self._first_item[window]], self._other_items.get(window, ())
            )
        offsets = [word.span() for word in _WORD.finditer(text)]
        spans = [
            (start, end, offsets[start][0], offsets[end - 1][1])
            for start, end in _merge_spans(word_spans)
        ]
        return (
            len(words),
            sum(end - start for start, end, *_ in spans),
            sorted(item_ids),
            spans,
        )

    def _add(self, item_id: str, words: list[bytes]) -> None:
        width = min(self._window_words, len(words))
        for start in range(len(words) - width + 1):
            window = b" ".join(words[start : start + width])
            if self._first_item.setdefault(window, item_id) != item_id:
                self._other_items[window].add(item_id)

        for word in words:
            if word not in self._letters:
                self._letters[word] = chr(1 + len(self._letters) % _ALPHABET_SIZE)
        encoded = self._spelling(words)
        chunk_size = self._piece_words if len(words) > width else width
        for start in range(0, len(words) - chunk_size + 1, chunk_size):
            self._automaton.add_word(encoded[start : start + chunk_size])

    def _candidates(self, words: list[bytes]) -> Iterator[tuple[int, int]]:
        """Yield candidate word ranges: each match and every window containing a matched chunk."""
        matches = self._automaton.iter(self._spelling(words)) if self._letters else ()
        for last, length in matches:
            first, end = last + 1 - length, last + 1
            yield first, end
            if length == self._piece_words:
                width = self._window_words
                for start in range(
                    max(0, end - width), min(first, len(words) - width) + 1
                ):
                    yield start, start + width

    def _spelling(self, words: list[bytes]) -> str:
        return "".join(map(self._letters.get, words, repeat(_OOV_SYMBOL)))


def _normalize_words(text: str) -> list[bytes]:
    return text.encode().translate(_NORMALIZATION_TABLE).split()


def _merge_spans(spans: Sequence[tuple[int, int]]) -> list[list[int]]:
    merged: list[list[int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged
