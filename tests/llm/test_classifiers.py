"""Tests for the compression-based quality and toxicity classifiers and their training samples."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from changeflow.llm.labelled import collect_texts
from changeflow.llm.quality_classifier import fit_quality
from changeflow.llm.sampling import labelled_sample
from changeflow.llm.toxicity import fit_toxicity, remove_toxic
from tests.builders import table
from tests.comparison import to_multiset, to_tuples
from tests.llm.builders import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    insulting,
    labels,
    random_text,
    with_conflicting_columns,
    random_words,
)


def junk(seed):
    return "### | $$$ ".join(random_words(60, seed))


def train_classifier(spark, fit, make_positive, make_negative):
    texts = [
        (make_negative if seed % 3 else make_positive)(seed) for seed in range(1, 181)
    ]
    labels_by_id = {
        doc_id: int(doc_id % 3 == 2) for doc_id in range(180 + len(EDGE_CASE_TEXTS) - 1)
    }
    docs = with_conflicting_columns(
        documents(spark, texts + EDGE_CASE_TEXTS), "label", "weight", "draw"
    )
    return fit(docs, labels(spark, labels_by_id))


@pytest.fixture(scope="module")
def toxicity(spark):
    return train_classifier(
        spark, fit_toxicity, insulting, lambda seed: random_text(80, seed)
    )


@pytest.fixture(scope="module")
def quality(spark):
    return train_classifier(
        spark, fit_quality, lambda seed: random_text(80, seed), junk
    )


def get_predictions(spark, classifier, texts, threshold):
    return [
        row[2]
        for row in sorted(
            to_tuples(classifier.score(documents(spark, texts), threshold))
        )
    ]


def test_toxicity_classifier_generalizes_to_unseen_texts(spark, toxicity):
    texts = [
        *map(insulting, range(500, 520)),
        *(random_text(80, seed) for seed in range(520, 540)),
    ]
    assert get_predictions(spark, toxicity, texts, 0.3) == [1] * 20 + [0] * 20


def test_detects_toxicity_at_end_of_long_text(spark, toxicity):
    toxic_suffix = " ".join(map(insulting, (600, 601)))
    assert get_predictions(
        spark, toxicity, [LONG_TEXT, f"{LONG_TEXT} {toxic_suffix}"], 0.3
    ) == [0, 1]


def test_remove_toxic_leaves_other_rows_unchanged(spark, toxicity):
    docs = with_conflicting_columns(
        documents(spark, [insulting(700), random_text(80, 701), None]), "score"
    )
    assert to_multiset(remove_toxic(docs, toxicity)) == to_multiset(
        docs.where("doc_id > 0")
    )


def test_quality_classifier_detects_junk_anywhere_in_unseen_texts(spark, quality):
    junk_with_clean_prefix = " ".join(
        [random_text(800, 9), *map(junk, range(600, 700))]
    )
    texts = [
        *(random_text(80, seed) for seed in range(500, 520)),
        *map(junk, range(20)),
        junk_with_clean_prefix,
    ]
    assert get_predictions(spark, quality, texts, 0.7) == [1] * 20 + [0] * 21


@pytest.mark.parametrize("name", ["quality", "toxicity"])
def test_scores_every_edge_case_row(request, spark, name):
    docs = with_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS), "score", "predicted"
    )
    # The text is deliberately invalid UTF-8.
    corrupted = docs.limit(1).withColumns(
        {"doc_id": F.lit(99), "text": F.expr("string(x'ff41')")}
    )
    classifier = request.getfixturevalue(name)
    scored = sorted(to_tuples(classifier.score(docs.union(docs).union(corrupted), 0.5)))
    assert len(scored) == 2 * len(EDGE_CASE_TEXTS) + 1 and scored[:-1:2] == scored[1::2]
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for _, score, predicted in scored
    )
    assert [score for _, score, _ in scored[:6]] == [0] * 6


@pytest.mark.parametrize("fit", [fit_quality, fit_toxicity])
@pytest.mark.parametrize(
    ("marks", "scores"), [({}, {0}), ({0: 1, 1: None}, {1}), ({0: 0}, {0})]
)
def test_single_class_or_empty_labels_give_constant_scores(spark, fit, marks, scores):
    docs = documents(spark, ["one", "two"])
    classifier = fit(docs, labels(spark, marks))
    assert {score for _, score, _ in to_tuples(classifier.score(docs, 0.5))} == scores
    assert classifier.score(documents(spark, []), 0.5).isEmpty()


def test_sample_drops_invalid_labels_and_duplicates(spark):
    label_rows = [
        (0, 1),
        (0, 1),
        (1, 0),
        (1, 1),
        (2, None),
        (3, 7),
        (4, 0),
        (9, 1),
        (None, 1),
    ]
    docs = documents(spark, "abcde")
    sample = labelled_sample(
        docs.union(docs), table(spark, label_rows, "doc_id long, label int"), 10
    )
    assert sorted(to_tuples(sample.select("text", "label", "weight"))) == [
        ("a", 1, 1),
        ("e", 0, 1),
    ]


def test_sample_respects_size_limits_and_weights_restore_class_distribution(spark):
    docs = documents(spark, [random_text(20, seed) for seed in range(1000)])
    labels_df = labels(spark, {doc_id: int(doc_id < 50) for doc_id in range(1000)})
    sample = collect_texts(docs, labels_df, max_rows=200, max_bytes=10**6)
    assert len(sample.texts) <= 200 and sample.labels.sum() == 50
    assert np.average(sample.labels, weights=sample.weights) == pytest.approx(
        0.05, abs=0.015
    )

    truncated = collect_texts(
        docs.repartition(5), labels_df, max_rows=200, max_bytes=5000
    )
    assert 4800 < sum(map(len, truncated.texts)) <= 5000
    assert truncated.texts == sample.texts[: len(truncated.texts)]


def test_sample_removes_near_duplicates(spark):
    docs = documents(
        spark,
        [f"{random_text(300, 1)} {suffix}" for suffix in "abcdef"]
        + [random_text(300, 2)],
    )
    sample = collect_texts(docs, labels(spark, dict.fromkeys(range(7), 1)), 100, 10**6)
    assert len(sample.texts) == 2
