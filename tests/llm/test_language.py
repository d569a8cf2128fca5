"""Tests for rank-order n-gram language identification against a pure-Python reference."""

import random
from collections import Counter
from itertools import groupby

import pytest

from changeflow.llm.language import fit_language_profiles, identify_languages
from tests.builders import table
from tests.comparison import to_tuples
from tests.llm.builders import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    with_conflicting_columns,
)

# Alphabets for three synthetic languages.
ALPHABETS = {"xa": "aaeebdklmn", "xb": "oouuerstn\xe9", "xc": "\u6f22\u5b57\u03c3a"}
SIZE, DOCUMENT_GRAMS = 120, 40


def random_sentence(language, length, seed):
    return "".join(random.Random(seed).choices(ALPHABETS[language] + " ,", k=length))


def top_ngrams(text, size):
    padded_words = [
        f" {''.join(chars)} "
        for is_word, chars in groupby(text.lower(), str.isalpha)
        if is_word
    ]
    counts = Counter(
        word[i : i + n]
        for word in padded_words
        for n in (1, 2, 3)
        for i in range(len(word) - n + 1)
    )
    del counts[" "]
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[:size]


def reference_nearest_language(text, profiles):
    ngrams = top_ngrams(text or "", DOCUMENT_GRAMS)
    if not ngrams:
        return "und", 0

    def rank_distance(profile):
        return sum(
            abs(profile.index(ngram) - rank) if ngram in profile else SIZE
            for rank, ngram in enumerate(ngrams)
        )

    min_distance, language = min(
        (rank_distance(profile), language) for language, profile in profiles.items()
    )
    return language, round(1 - min_distance / (SIZE * len(ngrams)), 10)


def test_predictions_match_reference(spark):
    valid_rows = [
        (i, random_sentence(lang, 300, i), lang)
        for i, lang in enumerate([*ALPHABETS] * 5)
    ]
    invalid_rows = [(20, "zzz qqq", None), (21, None, "xa"), (22, "123", "xd")]
    train_df = with_conflicting_columns(
        table(spark, valid_rows + valid_rows[:2] + invalid_rows, DOCUMENT_SCHEMA),
        "gram",
        "count",
    )
    profiles = fit_language_profiles(train_df, SIZE)
    reference_profiles = {
        lang: top_ngrams(
            " ".join(row[1] for row in valid_rows + valid_rows[:2] if row[2] == lang),
            SIZE,
        )
        for lang in ALPHABETS
    }

    texts = [
        random_sentence(lang, 60, 100 + i).upper()
        for i, lang in enumerate([*ALPHABETS] * 4)
    ]
    docs = with_conflicting_columns(
        documents(spark, texts + EDGE_CASE_TEXTS), "found", "score"
    )
    actual = sorted(
        to_tuples(identify_languages(docs.union(docs), profiles, DOCUMENT_GRAMS))
    )
    assert actual[::2] == actual[1::2]
    expected = [
        reference_nearest_language(text, reference_profiles)
        for text in texts + EDGE_CASE_TEXTS
    ]
    assert [row[1:] for row in actual[::2]] == expected
    assert [row[1] for row in actual[:24:2]] == [*ALPHABETS] * 4


def test_breaks_ties_alphabetically_and_enforces_max_languages(spark):
    docs = table(spark, [(1, "same", "zz"), (2, "same", "aa")], DOCUMENT_SCHEMA)
    predictions = identify_languages(docs, fit_language_profiles(docs))
    assert sorted(to_tuples(predictions)) == [(1, "aa", 1), (2, "aa", 1)]
    with pytest.raises(ValueError, match="languages"):
        fit_language_profiles(docs, max_languages=1)


def test_language_is_undetermined_without_training_data(spark):
    profiles = fit_language_profiles(documents(spark, []))
    assert to_tuples(identify_languages(documents(spark, ["text"]), profiles)) == [
        (0, "und", 0)
    ]
    assert identify_languages(documents(spark, []), profiles).isEmpty()
