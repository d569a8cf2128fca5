"""Tests that token files round-trip the exact token IDs produced by tokenizing each full text."""

import shutil

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from changeflow.llm.corpus import load_vocabulary
from changeflow.llm.token_files import (
    Layout,
    TokenFile,
    read_documents,
    read_manifest,
    write_token_files,
)
from changeflow.llm.tokenizing import Encoder, Vocabulary
from tests.builders import table
from tests.comparison import to_multiset, to_tuples
from tests.llm.builders import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    encode_texts,
    random_text,
    with_conflicting_columns,
)

TINY_LAYOUT = Layout(sequence_length=16, batch_sequences=40)


@pytest.mark.parametrize("is_wide", [False, True])
def test_round_trip_is_lossless_and_ordered_by_doc_id(spark, tmp_path, is_wide):
    vocabulary = (
        Vocabulary.from_file("byte_bpe_50k.json", 70_000)
        if is_wide
        else load_vocabulary()
    )
    texts = [
        *EDGE_CASE_TEXTS,
        '"quoted" ""',
        *(random_text(length, length) for length in range(40)),
    ]
    # For the same doc_id, "a" sorts before "b" because its Spark hash is smaller.
    rows = [
        (None, "no id"),
        (-5, "a"),
        (-5, "b"),
        (-5, "b"),
        *zip(range(0, 9000, 7), texts),
    ]
    docs = with_conflicting_columns(
        table(spark, reversed(rows), DOCUMENT_SCHEMA), "start", "ids"
    )
    write_token_files(docs, f"{tmp_path}/my tokens", vocabulary, TINY_LAYOUT)

    expected, start = [], 0
    for (doc_id, _), token_ids in zip(
        rows, encode_texts([text for _, text in rows], vocabulary)
    ):
        expected.append(
            (doc_id, start, len(token_ids), np.array(token_ids, "<u4").tobytes())
        )
        start += len(token_ids)
    assert (
        to_tuples(read_documents(spark, f"{tmp_path}/my tokens").orderBy("start"))
        == expected
    )


@pytest.mark.parametrize("text", ["'the same'", "concat('text ', id)"])
def test_skewed_doc_id_is_split_across_files(spark, tmp_path, text):
    docs = spark.range(0, 600, 1, 6).selectExpr("7 AS doc_id", f"{text} AS text")
    write_token_files(
        docs, str(tmp_path), load_vocabulary(), Layout(file_text_bytes=800)
    )

    tokens_per_file = [
        entry.n_tokens for entry in read_manifest(spark, str(tmp_path)).collect()
    ]
    assert max(tokens_per_file) < sum(tokens_per_file) / 3
    encoded = encode_texts([text for _, text in to_tuples(docs)], load_vocabulary())
    expected = [(np.array(token_ids, "<u4").tobytes(),) for token_ids in encoded]
    assert to_multiset(
        read_documents(spark, str(tmp_path)).select("ids")
    ) == to_multiset(expected)


def test_sequences_support_zero_copy_random_access(spark, tmp_path):
    texts = [random_text(90, seed) for seed in range(60)]
    write_token_files(
        documents(spark, texts), str(tmp_path), load_vocabulary(), TINY_LAYOUT
    )
    all_tokens = sum(encode_texts(texts, load_vocabulary()), [])

    entry = read_manifest(spark, str(tmp_path)).orderBy("shard").collect()[1]
    assert entry.n_sequences > TINY_LAYOUT.batch_sequences and entry.first_sequence > 0
    shard_tokens = all_tokens[entry.first_token : entry.first_token + entry.n_tokens]
    with TokenFile(f"{tmp_path}/{entry.file}") as token_file:
        for sequence_index in reversed(range(entry.n_sequences)):
            allocated_before = pa.total_allocated_bytes()
            token_ids, mask = token_file.sequence(sequence_index)
            assert pa.total_allocated_bytes() <= allocated_before
            expected = shard_tokens[16 * sequence_index : 16 * sequence_index + 16]
            assert token_ids.to_numpy().tolist() == expected + [0] * (
                16 - len(expected)
            )
            assert mask.to_pylist() == [i < len(expected) for i in range(16)]


def test_ignores_orphaned_files_and_rejects_overwrite(spark, tmp_path):
    docs = documents(spark, ["one", "two"])
    write_token_files(docs, str(tmp_path), load_vocabulary())
    shutil.copy(next(tmp_path.glob("*.arrow")), tmp_path / "tokens-000000-lost.arrow")
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        write_token_files(docs, str(tmp_path), load_vocabulary())
    assert read_documents(spark, str(tmp_path)).count() == 2


def test_handles_empty_corpus(spark, tmp_path):
    write_token_files(documents(spark, []), str(tmp_path), load_vocabulary())
    assert read_documents(spark, str(tmp_path)).isEmpty()


def test_per_word_encoding_matches_full_text_tokenization():
    vocabulary = load_vocabulary()
    encoder = Encoder(vocabulary)
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    edge_cases = st.sampled_from(
        [*" \t\n'.s1A\xa0\u0301\u03a3\u1100\u1161", "'ll", "<|endoftext|>"]
    )

    @settings(deadline=None, database=None, max_examples=300)
    @given(
        st.lists(
            st.lists(edge_cases | st.characters(codec="utf-8")).map("".join), min_size=1
        )
    )
    def assert_encodings_match(texts):
        token_ids, end_offsets = encoder.encode(pa.array(texts))
        expected = [
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1] for text in texts
        ]
        assert [
            part.tolist() for part in np.split(token_ids, end_offsets[:-1])
        ] == expected

    assert_encodings_match()
