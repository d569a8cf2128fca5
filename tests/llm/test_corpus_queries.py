"""Tests for the built-in corpus queries and pipeline, using the sample corpus and synthetic cases."""

import zlib

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from changeflow.llm import queries, sql
from changeflow.llm.corpus import Corpus, load_vocabulary
from changeflow.llm.token_files import read_documents
from changeflow.sources.scratch import materialize
from tests.builders import table
from tests.comparison import assert_same_table, to_multiset, to_tuples
from tests.llm.builders import (
    DOCUMENT_SCHEMA,
    LONG_TEXT,
    encode_texts,
    insulting,
    random_text,
    with_conflicting_columns,
)


def read_stored_table(dataset, name):
    return pq.read_table(f"{dataset.folder}/{name}.parquet")


def join_ground_truth(df, dataset, name):
    return (
        df.toArrow()
        .to_pandas()
        .merge(read_stored_table(dataset, name).to_pandas(), on="doc_id")
    )


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.url_verdicts, sql.URL_VERDICTS),
        (queries.near_duplicate_groups, sql.NEAR_DUPLICATE_GROUPS),
        (queries.benchmark_overlap, sql.BENCHMARK_OVERLAP),
    ],
    ids=["urls", "near_duplicates", "benchmark"],
)
def test_query_matches_reference_sql(spark, sample, query, statement):
    with duckdb.connect() as conn:
        for name in ("documents", "pages", "benchmark"):
            conn.read_parquet(f"{sample.folder}/{name}.parquet").create_view(name)
        assert_same_table(
            query(spark, sample.folder), conn.sql(statement).to_arrow_table()
        )


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")],
)
def test_classifier_overall_and_per_class_accuracy_on_held_out_documents(
    spark, sample, query, label
):
    rows = join_ground_truth(query(spark, sample.folder), sample, "labels")
    assert rows.held_out.equals(rows.doc_id.map(is_held_out))
    held_out = rows[rows.held_out]
    is_correct = held_out.predicted == held_out[label]
    assert (
        is_correct.mean() > 0.9
        and is_correct.groupby(held_out[label]).mean().min() > 0.75
    )


def test_quality_rule_accuracy_on_held_out_documents(spark, sample):
    rows = join_ground_truth(
        queries.quality_verdicts(spark, sample.folder), sample, "labels"
    )
    eval_rows = rows[rows.doc_id.map(is_held_out) & ~rows.base_failed]
    assert (eval_rows.kept == eval_rows.quality).groupby(
        eval_rows.quality
    ).mean().min() > 0.9


def test_language_identification_accuracy_on_held_out_documents(spark, sample):
    rows = join_ground_truth(
        queries.document_languages(spark, sample.folder), sample, "documents"
    )
    assert (rows.lang_pred == rows.lang)[rows.held_out].mean() > 0.97


def test_training_labels_exclude_held_out_documents(spark, sample):
    training_labels = to_tuples(Corpus(spark, sample.folder).training_labels("toxic"))
    assert training_labels and not any(
        is_held_out(doc_id) for doc_id, _ in training_labels
    )


@pytest.fixture
def planted(spark, tmp_path):
    """Write a synthetic corpus with ID 4 duplicated and cases to drop or retain at IDs 200 and up."""
    texts = {
        doc_id: random_text(80, doc_id) if doc_id % 3 else insulting(doc_id)
        for doc_id in range(1, 150)
    }
    label_rows = [(doc_id, 1, int(doc_id % 3 == 0)) for doc_id in texts]
    texts |= {
        200: insulting(200),
        201: texts[1],
        202: f"{texts[2]} more",
        203: random_text(40, 900),
    }
    texts |= {204: None, 205: "", 206: LONG_TEXT}
    rows = [
        (doc_id, texts[doc_id], ["xa", None][doc_id % 2], ["a", "a", None][doc_id % 3])
        for doc_id in texts
    ]
    tables = {
        "documents": with_conflicting_columns(
            table(spark, rows + rows[3:4], DOCUMENT_SCHEMA), "score", "topic"
        ),
        "labels": table(spark, label_rows, "doc_id long, quality int, toxic int"),
        "benchmark": table(
            spark, [(1, random_text(15, 900))], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    return Corpus(spark, str(tmp_path))


def test_pipeline_drops_expected_documents_per_stage_and_exports_the_rest(
    spark, planted, configure
):
    docs, removed_ids = planted.documents(), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = materialize(stage(spark, docs, planted.folder))
        assert filtered_df.schema == docs.schema and not to_multiset(
            filtered_df
        ) - to_multiset(docs)
        removed_ids.append(
            {doc_id for doc_id, *_ in to_multiset(docs) - to_multiset(filtered_df)}
        )
        docs = filtered_df
    assert removed_ids[:3] == [{*range(3, 150, 3), 200}, {4, 201, 202}, {203}]
    assert 0 < len(removed_ids[3]) < 90

    configure({"spark.changeflow.tokenFolder": f"{planted.folder}/tokens"})
    doc_ids, texts = zip(*sorted(to_tuples(docs.select("doc_id", "text"))))
    expected, start = [], 0
    for doc_id, token_ids in zip(doc_ids, encode_texts(texts, load_vocabulary())):
        expected.append(
            (doc_id, start, len(token_ids), zlib.crc32(np.array(token_ids, "<u4")))
        )
        start += len(token_ids)
    assert sorted(to_tuples(corpus_pipeline.run(spark, planted.folder))) == expected
    assert read_documents(spark, f"{planted.folder}/tokens").count() == len(expected)


def test_every_stage_handles_empty_corpus(spark, planted):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(
            spark, planted.documents().where("doc_id < 0"), planted.folder
        ).isEmpty()
