"""Tests that the Jaccard similarity join exactly matches a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from changeflow.llm import jaccard
from changeflow.llm.jaccard import JaccardSettings
from changeflow.llm.tiles import build_bitmaps
from tests.builders import table
from tests.comparison import to_multiset, to_tuples
from tests.llm.builders import (
    DOCUMENT_SCHEMA,
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
    random_words,
)


def get_shingles(text, width):
    words = (text or "").encode().lower().split()
    starts = range(max(1, len(words) - width + 1) if words else 0)
    return frozenset(tuple(words[i : i + width]) for i in starts)


def all_links(shingle_sets, threshold_percent):
    for left, right in combinations(range(len(shingle_sets)), 2):
        intersection_size = len(shingle_sets[left] & shingle_sets[right])
        union_size = (
            len(shingle_sets[left]) + len(shingle_sets[right]) - intersection_size
        )
        if (
            intersection_size
            and 100 * intersection_size >= threshold_percent * union_size
        ):
            yield left, right, intersection_size, union_size


def reference_components(shingle_sets, threshold_percent):
    component_ids = list(range(len(shingle_sets)))
    for left, right, *_ in all_links(shingle_sets, threshold_percent):
        min_id, max_id = sorted([component_ids[left], component_ids[right]])
        component_ids = [
            min_id if component_id == max_id else component_id
            for component_id in component_ids
        ]
    return [
        (doc_id, len(shingle_sets[doc_id]), component_ids[doc_id])
        for doc_id in range(len(shingle_sets))
    ]


def make_near_duplicate_texts():
    """Generate variants near the similarity threshold, shared passages, repetitive texts and edge cases."""
    rng = random.Random(1)
    texts = []
    for seed, length in enumerate([12, 20, 36, 68, 130]):
        variants = [random_words(length, seed)]
        for _ in range(30):
            variant = list(rng.choice(variants))
            for _ in range(rng.randint(0, 1 + length // 25)):
                pos = rng.randrange(len(variant))
                variant[pos : pos + rng.randint(0, 2)] = random_words(
                    rng.randint(1, 2), rng.random()
                )
            variants.append(variant)
        texts += map(" ".join, variants)
    texts += [
        f"{random_text(60, 99)} {random_text(rng.randint(1, 25), 100 + i)}"
        for i in range(40)
    ]
    texts += [" ".join(rng.choices("aAb", k=rng.randint(1, 40))) for _ in range(60)]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "two words",
        LONG_TEXT[50_000:],
        LONG_TEXT[:200_000],
    ]
    return rng.sample(texts, len(texts))


TEXTS = make_near_duplicate_texts()
MULTI_TILE_SETTINGS = JaccardSettings(block_shingles=4000)


@pytest.mark.parametrize(
    "settings", [JaccardSettings(), MULTI_TILE_SETTINGS, JaccardSettings(90, 2, 9000)]
)
def test_connected_components_match_reference(spark, settings):
    docs = with_conflicting_columns(
        documents(spark, TEXTS), "n_shared", "digest", "shingles", "component_id"
    )
    shingle_sets = [get_shingles(text, settings.width) for text in TEXTS]
    components = jaccard.find_similarity_components(docs, settings)
    assert sorted(to_tuples(components)) == reference_components(
        shingle_sets, settings.percent
    )


@pytest.mark.parametrize("settings", [MULTI_TILE_SETTINGS, JaccardSettings(40, 3)])
def test_returns_each_similar_pair_of_distinct_sets_once(spark, settings):
    shingle_sets = [get_shingles(text, settings.width) for text in TEXTS]
    class_ids = [
        shingle_sets.index(shingles) if shingles else doc_id
        for doc_id, shingles in enumerate(shingle_sets)
    ]
    expected = [
        edge
        for edge in all_links(shingle_sets, settings.percent)
        if {*edge[:2]} <= {*class_ids}
    ]
    membership, edges = jaccard.find_similar_pairs(documents(spark, TEXTS), settings)
    assert [class_id for *_, class_id in sorted(to_tuples(membership))] == class_ids
    assert to_multiset(edges) == to_multiset(expected)


def test_edge_count_is_linear_for_large_near_duplicate_cluster(spark, monkeypatch):
    edge_counts = []
    compare_cells = jaccard.compare_cells

    def compare_cells_spy(*args):
        edges = compare_cells(*args)
        edge_counts.append(edges.count())
        return edges

    monkeypatch.setattr(jaccard, "compare_cells", compare_cells_spy)
    docs = documents(spark, [f"{random_text(60, 1)} ending{i}" for i in range(2000)])
    components = jaccard.find_similarity_components(
        docs, JaccardSettings(block_shingles=100_000)
    )
    assert to_multiset(components.select("component_id")) == {(0,): 2000}
    assert edge_counts == [1999]


def test_deduplication_handles_ties_duplicate_rows_and_null_ids(spark):
    words = random_words(8, 1)
    rows = [(1, " ".join(words)), (2, " ".join(words[:7])), (3, " ".join(words[:6]))]
    rows += [
        rows[1],
        (None, rows[0][1]),
        (5, random_text(30, 2)),
        (5, random_text(30, 3)),
        (4, random_text(30, 3)),
    ]
    docs = with_conflicting_columns(table(spark, rows, DOCUMENT_SCHEMA), "component_id")
    deduplicated_df = jaccard.remove_near_duplicates(docs)
    assert to_multiset(deduplicated_df) == to_multiset(
        docs.where("doc_id IS NULL OR doc_id IN (1, 3, 4)")
    )


def test_deduplicates_identical_rows_with_non_null_ids(spark):
    rows = [(1, random_text(30, 1)), (2, None), (3, random_text(30, 1))] * 50 + [
        (None, "a")
    ] * 2
    docs = with_conflicting_columns(table(spark, rows, DOCUMENT_SCHEMA), "leads", "n")
    deduplicated_df = jaccard.remove_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert to_multiset(deduplicated_df.select("doc_id")) == {
        (1,): 1,
        (2,): 1,
        (None,): 2,
    }


@pytest.mark.parametrize("texts", [[], [None, "", random_text(9, 1)]])
def test_handles_corpus_without_similar_pairs(spark, texts):
    components = jaccard.find_similarity_components(documents(spark, texts))
    assert (
        sorted(to_tuples(components)) == [(0, 0, 0), (1, 0, 1), (2, 5, 2)][: len(texts)]
    )


def test_bitmap_distance_is_tight_lower_bound_on_symmetric_difference():
    hashes = np.random.default_rng(1).integers(-(2**63), 2**63, 1400)
    bitmaps = build_bitmaps(
        [hashes[start : start + 1000] for start in range(0, 400, 40)]
    )
    estimated = np.bitwise_count(bitmaps ^ bitmaps[0]).sum(axis=1)
    exact = np.arange(0, 800, 80)
    assert np.all((0.85 * exact <= estimated) & (estimated <= exact))


def test_rejects_zero_similarity_threshold():
    with pytest.raises(ValueError):
        JaccardSettings(percent=0)
