"""Tests that raking matches the target marginals and sampling follows the resulting weights."""

import re

import numpy as np
import pytest

from changeflow.llm import side_tables
from changeflow.llm.mixing import (
    Mixture,
    Tempered,
    describe_documents,
    mix,
    rake,
    sample_documents,
)
from tests.builders import table
from tests.comparison import to_multiset, to_tuples
from tests.llm.builders import (
    DOCUMENT_SCHEMA,
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
)

DOCUMENT_METADATA_SCHEMA = "doc_id long, source string, n_tokens long"


@pytest.fixture
def skewed(spark):
    """Build metadata with half the rows in one source and correlated source, language and topic."""
    return spark.range(0, 60_000, 1, 4).selectExpr(
        "id AS doc_id",
        "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 6 = 1 THEN NULL ELSE 'cold' END AS source",
        "if(id % 4 = 0 OR id % 5 = 0, 'xa', 'xb') AS lang",
        "if(id % 10 = 0 OR id % 7 < 2, 'news', 'other') AS topic",
        "1 + id % 11 AS n_tokens",
    )


def compute_token_shares(pdf, dimension, token_counts):
    totals = token_counts.groupby(pdf[dimension].fillna("null")).sum()
    return dict(totals / totals.sum())


def test_sample_matches_all_target_marginals(skewed, capsys):
    targets = {
        "source": {"hot": 2, "cold": 2, None: 1, "absent": 5},
        "lang": Tempered(0),
        "topic": Tempered(0.5),
    }
    mixed_df = mix(
        with_conflicting_columns(skewed, "weight", "tokens", "probability"),
        Mixture(targets, 0.4),
    )
    pdf = mixed_df.toArrow().to_pandas()
    topic_weights = np.sqrt(pdf.groupby("topic").n_tokens.sum())
    expected_shares = {
        "source": {"hot": 0.4, "cold": 0.4, "null": 0.2},
        "lang": {"xa": 0.5, "xb": 0.5},
        "topic": dict(topic_weights / topic_weights.sum()),
    }
    assert len(pdf) == 60_000 and pdf.probability.between(0, 1).all()
    for weights, tolerance in [(pdf.probability, 0.002), (pdf.selected, 0.015)]:
        assert (pdf.n_tokens * weights).sum() / pdf.n_tokens.sum() == pytest.approx(
            0.4, abs=tolerance
        )
        for dimension, target in expected_shares.items():
            assert compute_token_shares(
                pdf, dimension, pdf.n_tokens * weights
            ) == pytest.approx(target, abs=tolerance)
    mixed_df.explain()
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)


def test_sample_depends_on_seed_but_not_partitioning_or_join_strategy(
    skewed, monkeypatch
):
    def get_selected_rows(docs, seed):
        return to_multiset(
            mix(docs, Mixture({"source": Tempered(0)}, 0.01, seed)).where("selected")
        )

    baseline = get_selected_rows(skewed, 0)
    monkeypatch.setattr(side_tables, "MOST_BROADCAST_BYTES", 0)
    assert (
        baseline
        == get_selected_rows(skewed.repartition(7), 0)
        != get_selected_rows(skewed, 1)
    )


def test_raking_handles_high_cardinality_sources(skewed, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    docs = skewed.withColumn("source", (skewed.doc_id / 4).cast("long"))
    mixture = Mixture({"lang": Tempered(0), "source": Tempered(1)}, 0.1)
    cells = rake(docs, mixture).toArrow().to_pandas()
    lang_shares = compute_token_shares(
        cells, "lang", cells.n_tokens * cells.probability
    )
    assert len(cells) == 30_000 and lang_shares == pytest.approx(
        {"xa": 0.5, "xb": 0.5}, abs=0.002
    )


def test_raking_handles_rare_unlisted_and_zero_token_sources(spark):
    rows = [(1, "scarce", 10), *[(2, "ample", 445)] * 2, (3, "unlisted", 100)]
    rows += [(4, "ample", None), (None, "ample", -7), (5, "blank", 0)]
    balanced_mixture = Mixture({"source": {"scarce": 1, "ample": 1}}, 0.89)
    cells = rake(table(spark, rows, DOCUMENT_METADATA_SCHEMA), balanced_mixture)
    expected = [
        ("ample", 890, 0.5),
        ("blank", 0, 0),
        ("scarce", 10, 1),
        ("unlisted", 100, 0),
    ]
    assert sorted(to_tuples(cells)) == expected


@pytest.mark.parametrize("rows", [[], [(1, None, 0), (1, None, 0)]])
def test_falls_back_to_uniform_sampling_without_tokens(spark, rows):
    mixed_df = mix(
        table(spark, rows, DOCUMENT_METADATA_SCHEMA),
        Mixture({"source": Tempered(0.5)}, 1.0),
    )
    assert to_tuples(mixed_df) == [(*row, 1, True) for row in rows]


def test_describe_documents_adds_topics_and_token_counts(spark):
    topics = {"pets": ["Cat", "dog"], "law": ["court", "judge"]}
    texts = [None, "", "DOG in\ncourt", "cat, court, judge", f"{LONG_TEXT} a CAT"]
    docs = with_conflicting_columns(documents(spark, texts), "topic", "n_tokens")
    metadata_df = describe_documents(docs, topics)
    expected = [
        ("general", 0),
        ("general", 0),
        ("pets", 3),
        ("law", 3),
        ("pets", 60_002),
    ]
    assert [row[-2:] for row in sorted(to_tuples(metadata_df))] == expected


@pytest.mark.parametrize("most_broadcast_bytes", [1 << 20, 0])
def test_sample_documents_returns_rows_selected_by_mix(
    spark, monkeypatch, most_broadcast_bytes
):
    monkeypatch.setattr(side_tables, "MOST_BROADCAST_BYTES", most_broadcast_bytes)
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_text(40, i) + " cat" * (i % 3) for i in range(200)),
    ]
    rows = [
        (i % 150 or None, text, ["xa", None][i % 2], ["a", "a", "b", None, "a"][i % 5])
        for i, text in enumerate(texts)
    ]
    docs = with_conflicting_columns(
        table(spark, rows + rows[:9], DOCUMENT_SCHEMA), "topic", "probability"
    )
    topics = {"pets": ["cat"]}
    mixture = Mixture(dict.fromkeys(["topic", "lang", "source"], Tempered(0.9)), 0.4)

    sampled_df = sample_documents(docs, topics, mixture)
    selected_df = mix(describe_documents(docs, topics), mixture).where("selected")
    metadata_df = describe_documents(sampled_df, topics)
    assert sampled_df.schema == docs.schema and 0 < sampled_df.count() < len(rows)
    assert to_multiset(metadata_df) == to_multiset(
        selected_df.select(metadata_df.columns)
    )


def test_sampling_avoids_shuffles_and_python_udfs(spark, capsys):
    docs = table(spark, [(1, "a cat", "xa", "a")], DOCUMENT_SCHEMA)
    sample_documents(
        docs, {"pets": ["cat"]}, Mixture({"topic": Tempered(1)}, 0.5)
    ).explain()
    assert not re.search(
        "hashpartitioning|Python|Pandas|ArrowEval", capsys.readouterr().out
    )


@pytest.mark.parametrize(
    ("targets", "fraction"), [({}, 0.5), ({"lang": Tempered(1)}, 1.5)]
)
def test_rejects_invalid_mixture(targets, fraction):
    with pytest.raises(ValueError):
        Mixture(targets, fraction)
