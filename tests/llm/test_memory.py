"""What a task holds outside the executor's heap stays small, and is given back when it ends."""

import string
from itertools import product
from unittest import mock

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from changeflow.llm import jaccard, shingles, token_files
from changeflow.llm.batches import (
    BATCH_BYTES_SETTING,
    in_slices,
    map_batches,
    map_texts,
)
from changeflow.llm.corpus import export_tokens, load_vocabulary
from changeflow.llm.tokenizing import Encoder
from tests.comparison import to_tuples
from tests.llm.builders import encode_texts


@pytest.fixture
def no_limit_yet(spark):
    spark.conf.unset(BATCH_BYTES_SETTING)


@pytest.fixture
def large_batches_fail(monkeypatch, no_limit_yet):
    def checked(batches):
        for batch in batches:
            if batch.nbytes > 4 << 20:
                raise MemoryError(f"a batch of {batch.nbytes} bytes reached Python")
            yield from in_slices([batch])

    for module in (jaccard, shingles, token_files):
        monkeypatch.setattr(module, "in_slices", checked)


def make_padded_documents(spark, count):
    """One partition of 100 kB texts, made up for the tests: the id's last digit and blanks."""
    text = "rpad(string(id % 10), 100000) AS text"
    return spark.range(0, count, 1, 1).selectExpr("id AS doc_id", text)


def test_token_files_are_written_from_small_batches(
    spark, tmp_path, large_batches_fail
):
    count = 80 * spark.sparkContext.defaultParallelism
    index = export_tokens(make_padded_documents(spark, count), str(tmp_path))
    encoded = encode_texts(
        [str(doc_id % 10) for doc_id in range(count)], load_vocabulary()
    )
    expected = list(enumerate(map(len, encoded)))
    assert to_tuples(index.orderBy("start").select("doc_id", "n_tokens")) == expected


def test_near_duplicates_are_found_from_small_batches(spark, large_batches_fail):
    components = jaccard.find_similarity_components(make_padded_documents(spark, 100))
    assert sorted(to_tuples(components)) == [
        (doc_id, 1, doc_id % 10) for doc_id in range(100)
    ]


def test_texts_are_mapped_in_small_batches(spark, no_limit_yet):
    batch_bytes = F.arrow_udf(lambda texts: pa.repeat(texts.nbytes, len(texts)), "long")
    columns = map_texts(lambda: len, "long", F.col("text")), batch_bytes("text")
    lengths, sizes = zip(*to_tuples(make_padded_documents(spark, 100).select(*columns)))
    assert lengths == (100_000,) * 100 and max(sizes) <= 4 << 20


def test_a_session_keeps_its_own_batch_limit(spark, configure):
    configure({BATCH_BYTES_SETTING: "1m"})
    map_batches(spark.range(1), iter, "id long")
    assert spark.conf.get(BATCH_BYTES_SETTING) == "1m"


def test_a_task_gives_its_arrow_memory_back_after_its_last_batch():
    rows = mock.Mock()
    batch = pa.record_batch({"id": [1]})
    map_batches(rows, iter, "id long")
    task, _ = rows.mapInArrow.call_args.args
    with mock.patch.object(pa, "default_memory_pool") as pool:
        results = task([batch])
        assert next(results) == batch and not pool().release_unused.called
        assert list(results) == [] and pool().release_unused.called


def test_a_short_text_takes_less_memory_to_encode_than_the_remembered_words():
    words = [
        "the" + "".join(letters)
        for letters in product(string.ascii_lowercase, repeat=3)
    ]
    encoder = Encoder(load_vocabulary())
    pool = pa.default_memory_pool()
    encoder.encode(pa.array([" ".join(words)]))

    text = "unseen thezzz, theaaa again"
    before = pool.total_bytes_allocated()
    ids, _ = encoder.encode(pa.array([text]))
    assert pool.total_bytes_allocated() - before < pa.array(words).nbytes
    assert [ids.tolist()] == encode_texts([text], load_vocabulary())
