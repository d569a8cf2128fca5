"""Compute text statistics in a single Spark expression, without a shuffle or Python UDF."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from changeflow.llm.texts import WORD_PATTERN, bind_once

REPEAT_WINDOW = 8

_SYMBOL = r"[#*$%&|<>]"
_WHITESPACE = " \t\n\x0b\x0c\r"


def text_statistics(text: Column) -> Column:
    """Return a struct of counts for a non-null text, splitting words on ASCII whitespace.

    - ``n_words`` and ``word_chars``: words and the code points they contain.
    - ``n_symbols``: characters in ``#*$%&|<>``.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words covered by any 8-gram that occurs more than once.
    - ``n_stutters``: words identical to the preceding word.
    """

    def build_counts(text: Column, words: Column) -> Column:
        lines = F.filter(
            F.split(text, "\n"), lambda line: F.btrim(line, F.lit(_WHITESPACE)) != ""
        )
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOL)),
            "n_dup_lines": bind_once(lines, _count_duplicates),
            "n_repeat_words": bind_once(_windows(words), _count_words_in_repeats),
            "n_stutters": F.size(
                F.filter(words, lambda word, i: word == F.get(words, i - 1))
            ),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    def tokenize_and_count(text: Column) -> Column:
        return bind_once(
            F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0),
            lambda words: build_counts(text, words),
        )

    return bind_once(text, tokenize_and_count)


def _count_duplicates(values: Column) -> Column:
    return F.size(values) - F.size(F.array_distinct(values))


def _windows(words: Column) -> Column:
    """Return the sliding window at each word. Trailing windows are shorter, so always unique."""

    def build_window(word: Column, i: Column) -> Column:
        return F.concat_ws(
            " ", word, *(F.get(words, i + n) for n in range(1, REPEAT_WINDOW))
        )

    return F.transform(words, build_window)


def _count_words_in_repeats(windows: Column) -> Column:
    def add_position(window: Column, i: Column) -> Column:
        return F.struct(window.alias("words"), i.alias("start"))

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def has_duplicate(window: Column, i: Column) -> Column:
            before, after = (
                F.get(sorted_windows, i + offset)["words"] for offset in (-1, 1)
            )
            return (window["words"] == before) | (window["words"] == after)

        return F.sort_array(F.filter(sorted_windows, has_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        span_lengths = F.transform(
            starts,
            lambda start, i: F.least(
                F.lit(REPEAT_WINDOW), F.get(starts, i + 1) - start
            ),
        )
        return F.aggregate(span_lengths, F.lit(0), lambda total, count: total + count)

    starts = bind_once(
        F.sort_array(F.transform(windows, add_position)), find_duplicate_starts
    )
    # Skip the sort in the common case where no window is duplicated.
    return F.when(
        _count_duplicates(windows) > 0, bind_once(starts, count_covered_words)
    ).otherwise(0)
