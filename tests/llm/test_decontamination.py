"""Tests for benchmark decontamination against a brute-force n-gram matching reference."""

import random
import re
from itertools import combinations

import pytest

from changeflow.llm.decontamination import (
    Benchmark,
    find_contamination,
    remove_contaminated,
)
from tests.builders import table
from tests.comparison import to_multiset, to_tuples
from tests.llm.builders import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
)

ITEM_SCHEMA = "item_id long, text string"


def split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_contamination(text, items, width=10):
    words = split_words(text)
    matched_positions = set()
    item_ids = set()
    for item_id, item_text in items:
        item_words = split_words(item_text)
        starts = range(max(1, len(item_words) - width + 1)) if item_words else ()
        for window in (item_words[i : i + width] for i in starts):
            for i in (i for i, word in enumerate(words) if word == window[0]):
                if words[i : i + len(window)] == window:
                    matched_positions.update(range(i, i + len(window)))
                    item_ids.add("" if item_id is None else str(item_id))
    return (
        len(words),
        len(matched_positions),
        tuple(sorted(item_ids)),
        matched_positions,
    )


@pytest.mark.parametrize("automaton_text_bytes", [10**6, 200])
def test_contamination_matches_reference(spark, automaton_text_bytes):
    rng = random.Random(1)

    def make_repetitive_text(n_words):
        words = rng.choices(["a", "A", "a", "a\xe9"], k=n_words)
        return "".join(word + rng.choice(" _\n-") for word in words)

    items = [
        (item_id, make_repetitive_text(rng.randint(7, 14))) for item_id in range(5, 15)
    ]
    items += [items[0], (100, items[0][1]), (None, "ONE"), (1, None), (2, "?!")]
    items += [(3, LONG_TEXT[-99:])]
    texts = [
        *(make_repetitive_text(rng.randint(0, 60)) for _ in range(100)),
        *EDGE_CASE_TEXTS,
    ]
    docs = with_conflicting_columns(documents(spark, texts), "findings", "key", "n_hit")
    benchmark = Benchmark(
        table(spark, items, ITEM_SCHEMA), automaton_text_bytes=automaton_text_bytes
    )

    actual = sorted(to_tuples(find_contamination(docs.union(docs), benchmark)))
    assert actual[::2] == actual[1::2]
    for text, (_, *summary, spans) in zip(texts, actual[::2], strict=True):
        matched_positions = {i for start, end, *_ in spans for i in range(start, end)}
        assert (*summary, matched_positions) == reference_contamination(text, items)


@pytest.mark.parametrize("width", [1, 2, 7, 10])
def test_contamination_matches_reference_for_every_item_span(spark, width):
    rng = random.Random(1)
    vocabulary = [f"w{i}" for i in range(1000)]
    tokenized_items = [
        rng.sample(vocabulary, n_words) for n_words in (1, 2, 4, 5, 9, 10, 11, 14, 23)
    ]
    items = list(enumerate(map(" ".join, [*tokenized_items, vocabulary[:400]])))
    texts = [
        " ".join(
            [*rng.sample(vocabulary, padding), *item[start:end], *vocabulary[:padding]]
        )
        for item in tokenized_items
        for start, end in combinations(range(len(item) + 1), 2)
        for padding in (0, 3)
    ]
    benchmark = Benchmark(table(spark, items, ITEM_SCHEMA), window_words=width)
    actual = sorted(to_tuples(find_contamination(documents(spark, texts), benchmark)))
    assert [row[1:4] for row in actual] == [
        reference_contamination(text, items, width)[:3] for text in texts
    ]


def test_question_and_answer_span_offsets_index_original_text(spark):
    rows = [("q1", "What is the caf\xe9's name?", "Blue Moon")]
    items = table(spark, rows, "item_id string, question string, answer string")
    text = "\N{GRINNING FACE}\xc9 -- WHAT  is\nthe caf\xe9 s, name?! Not blue moons: *blue...MOON*"
    benchmark = Benchmark(items, ["question", "answer"])
    ((*_, spans),) = to_tuples(find_contamination(documents(spark, [text]), benchmark))
    matched_texts = [text[start:end] for *_, start, end in spans]
    assert matched_texts == ["WHAT  is\nthe caf\xe9 s, name", "blue...MOON"]


def test_removal_requires_full_window_match_and_preserves_columns(spark):
    benchmark = Benchmark(table(spark, [(1, random_text(30, 1))], ITEM_SCHEMA))
    docs = with_conflicting_columns(
        documents(spark, [random_text(10, 1), random_text(9, 1), None]),
        "findings",
        "n_hit",
    )
    assert to_multiset(remove_contaminated(docs, benchmark)) == to_multiset(
        docs.where("doc_id > 0")
    )


def test_handles_empty_benchmark_and_empty_corpus(spark):
    empty_benchmark = Benchmark(table(spark, [], ITEM_SCHEMA))
    assert to_tuples(
        find_contamination(documents(spark, ["a b"]), empty_benchmark)
    ) == [(0, 2, 0, (), ())]
    assert find_contamination(documents(spark, []), empty_benchmark).isEmpty()
