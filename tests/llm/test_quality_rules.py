"""Tests for text statistics, the base quality rules and the learned decision list."""

import random
import re
from collections import Counter
from itertools import pairwise

import numpy as np

from changeflow.llm.decision_list import Condition, Rule, learn_rules
from changeflow.llm.quality_rules import apply_quality_rules, fit_quality_rules
from tests.comparison import to_tuples
from tests.llm.builders import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    labels,
    random_text,
    with_conflicting_columns,
    random_words,
)


def reference_statistics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\r\x0b\x0c")]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        sum(first == second for first, second in pairwise(words)),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def test_statistics_match_reference(spark):
    rng = random.Random(1)
    fragments = ["a ", "a ", "a ", "b#\n", "b#\r\n", " \n", "A\t"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 90))) for _ in range(200)]
    texts += [*EDGE_CASE_TEXTS, f"{LONG_TEXT} {LONG_TEXT[:999]}", "echo " * 50_000]
    docs = with_conflicting_columns(documents(spark, texts), "n_words", "kept", "rule")
    actual = sorted(to_tuples(apply_quality_rules(docs.union(docs), [])))
    assert actual[::2] == actual[1::2]
    assert [row[1:8] for row in actual[::2]] == [
        reference_statistics(text or "") for text in texts
    ]
    assert all(
        kept != base_failed and rule is None for *_, base_failed, kept, rule in actual
    )


def test_texts_at_base_thresholds_pass_and_first_matching_rule_is_reported(spark):
    def make_text_with_repeat(n_filler_words):
        return (
            f"{random_text(9, 1)} {random_text(n_filler_words, 2)} {random_text(9, 1)}"
        )

    rules = [
        Rule((Condition("symbols_per_word", True, threshold),))
        for threshold in (1.5, 0.5)
    ]
    symbol_texts = [f"{symbols} ".join(random_words(30, 3)) for symbols in ("#", "##")]
    texts = [
        random_text(19, 1),
        random_text(20, 1),
        make_text_with_repeat(41),
        make_text_with_repeat(42),
        *symbol_texts,
    ]
    result_df = apply_quality_rules(documents(spark, texts), rules)
    assert [row[-3:] for row in sorted(to_tuples(result_df))] == [
        (True, False, None),
        (False, True, None),
        (True, False, None),
        (False, True, None),
        (False, False, "symbols_per_word > 0.5"),
        (False, False, "symbols_per_word > 1.5"),
    ]


def test_sequential_covering_recovers_true_rules_despite_label_noise():
    rng = np.random.default_rng(1)
    train_features, test_features = (
        {name: rng.random(3000) for name in "abcd"} for _ in range(2)
    )

    def apply_true_rules(features):
        return (features["a"] > 0.7) & (features["b"] <= 0.4) | (features["c"] > 0.9)

    rules = learn_rules(
        train_features,
        apply_true_rules(train_features) ^ (rng.random(3000) < 0.03),
        np.ones(3000),
    )
    rejected = np.any([rule.holds(test_features) for rule in rules], axis=0)
    assert np.mean(rejected == apply_true_rules(test_features)) > 0.99
    rule_features = {
        frozenset(condition.statistic for condition in rule.conditions)
        for rule in rules[:2]
    }
    assert rule_features == {frozenset("ab"), frozenset("c")}


def test_learned_rules_reject_unseen_junk_without_python_udfs(spark, capsys):
    def make_text(seed):
        return (" " if seed % 4 else " | ").join(random_words(20 + seed, seed))

    docs = with_conflicting_columns(
        documents(spark, [*map(make_text, range(80)), None]), "label", "n_words"
    )
    rules = fit_quality_rules(
        docs, labels(spark, {doc_id: int(doc_id % 4 > 0) for doc_id in range(40, 81)})
    )
    result_df = apply_quality_rules(docs, rules)
    assert {row[0] for row in to_tuples(result_df.where("NOT kept"))} == set(
        range(0, 81, 4)
    )
    result_df.explain()
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)


def test_learns_no_rules_without_both_classes(spark):
    docs = documents(spark, [random_text(30, 1), random_text(40, 2)])
    empty_docs = documents(spark, [])
    assert fit_quality_rules(docs, labels(spark, {0: 0, 1: 0})) == []
    assert fit_quality_rules(empty_docs, labels(spark, {})) == []
    assert apply_quality_rules(empty_docs, []).isEmpty()
