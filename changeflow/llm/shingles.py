"""Build word shingle sets and count the shingles each document shares with other documents."""

from collections.abc import Iterable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.llm.batches import in_slices, map_batches, split_words
from changeflow.llm.texts import total_text_bytes

SHINGLE_WORDS = 5

_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_TEXT_BYTES_PER_BUCKET = 8 << 20
_BUCKETS_PER_GROUP = 8
_PAYLOAD_COLUMNS = ("lone", "owners", "repeated", "tallies")
_PAYLOAD_SCHEMA = ", ".join(
    ["bucket long", *(f"{name} binary" for name in _PAYLOAD_COLUMNS)]
)


def shingle_sets(texts: pa.Array, width: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's ``width``-word shingles.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    ``width`` words yields one shingle, and a text with no words yields none.
    """
    vocabulary, indices, counts = split_words(pc.ascii_lower(texts))
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary.cast(pa.binary()).to_pylist()),
        np.uint64,
    )
    # Zero-pad each text to complete short shingles and keep shingles from spanning two texts.
    words = np.insert(hashes[indices], np.repeat(np.cumsum(counts), width), 0)
    shingles = np.zeros(len(words) - width + 1, np.uint64)
    for offset in range(width):
        shingles += words[offset : offset + len(shingles)]
        shingles *= _GOLDEN_RATIO_64
        shingles ^= shingles >> np.uint64(32)

    starts = np.cumsum(counts + width) - (counts + width)
    ends = starts + np.maximum(counts - width + 1, counts > 0)
    signed = shingles.view(np.int64)
    return [_sorted_distinct(signed[start:end]) for start, end in zip(starts, ends)]


def shared_shingle_counts(docs: DataFrame, width: int = SHINGLE_WORDS) -> DataFrame:
    """Return ``doc_id`` and ``n_shared``, an upper bound on the shingles shared with other rows.

    Documents that share none are omitted. This is the only step that shuffles every shingle in the
    corpus, so shingles are packed as 32-bit values per hash bucket. Hash collisions can only
    increase a count. Shingles duplicated within a batch are pre-aggregated per document and emitted
    once, so frequent shingles do not skew their buckets. The partial counts are also packed for
    the second shuffle, then summed for one group of documents at a time.
    """
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = max(
        4 * num_partitions, total_text_bytes(docs) // _TEXT_BYTES_PER_BUCKET
    )

    def emit_payloads(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            sets = shingle_sets(batch["text"], width)
            yield from _build_bucket_payloads(
                batch["doc_id"].to_numpy(), sets, num_buckets
            )

    def emit_partial_counts(parcels: pa.Table) -> pa.Table:
        counts = _count_shared_in_bucket(parcels)
        group_ids = _assign_buckets(
            counts[:, 0], ceil(num_buckets / _BUCKETS_PER_GROUP)
        )
        return pa.table(_pack_payloads(group_ids, tallies=counts))

    payloads = map_batches(
        docs.where(F.col("doc_id").isNotNull()), emit_payloads, _PAYLOAD_SCHEMA
    )
    partial_counts = payloads.groupBy("bucket").applyInArrow(
        emit_partial_counts, _PAYLOAD_SCHEMA
    )
    return partial_counts.groupBy("bucket").applyInArrow(
        _sum_shared_counts, "doc_id long, n_shared long"
    )


def _build_bucket_payloads(
    doc_ids: np.ndarray, sets: list[np.ndarray], num_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Yield the per-bucket shuffle payloads for one batch of documents."""
    shingles = np.concatenate(sets)
    shingle_doc_ids = np.repeat(doc_ids, [len(shingle_set) for shingle_set in sets])
    duplicates = _find_duplicates(shingles)
    is_unique = ~_is_in(shingles, duplicates)
    unique = shingles[is_unique]
    counts = _count_by_document(shingle_doc_ids[~is_unique])
    yield _pack_payloads(
        _assign_buckets(unique, num_buckets),
        lone=unique.astype(np.uint32),
        owners=shingle_doc_ids[is_unique],
    )
    yield _pack_payloads(
        _assign_buckets(duplicates, num_buckets), repeated=duplicates.astype(np.uint32)
    )
    yield _pack_payloads(_assign_buckets(counts[:, 0], num_buckets), tallies=counts)


def _count_shared_in_bucket(parcels: pa.Table) -> np.ndarray:
    candidates = _unpack_payloads(parcels["lone"], np.uint32)
    shared = np.concatenate(
        [_find_duplicates(candidates), _unpack_payloads(parcels["repeated"], np.uint32)]
    )
    counts = _count_by_document(
        _unpack_payloads(parcels["owners"], np.int64)[_is_in(candidates, shared)]
    )
    return np.concatenate(
        [counts, _unpack_payloads(parcels["tallies"], np.int64).reshape(-1, 2)]
    )


def _sum_shared_counts(parcels: pa.Table) -> pa.Table:
    doc_ids, counts = _unpack_payloads(parcels["tallies"], np.int64).reshape(-1, 2).T
    grouped = pa.table({"doc_id": doc_ids, "count": counts}).group_by(
        "doc_id", use_threads=False
    )
    return grouped.aggregate([("count", "sum")]).rename_columns(
        {"count_sum": "n_shared"}
    )


def _count_by_document(doc_ids: np.ndarray) -> np.ndarray:
    """Return one row per document with its id and shared shingle count."""
    return np.column_stack(np.unique(doc_ids, return_counts=True))


def _assign_buckets(values: np.ndarray, num_buckets: int) -> np.ndarray:
    high_bits = (values.astype(np.uint64) * _GOLDEN_RATIO_64 >> np.uint64(32)).astype(
        np.uint32
    )
    return (high_bits % num_buckets).astype(np.min_scalar_type(num_buckets))


def _pack_payloads(bucket_ids: np.ndarray, **arrays: np.ndarray) -> pa.RecordBatch:
    """Serialize the arrays into binary columns, with one payload row per bucket."""
    order = np.argsort(bucket_ids, kind="stable")
    sorted_ids = bucket_ids[order].astype(np.int64)
    starts = np.flatnonzero(np.diff(sorted_ids, prepend=-1))
    columns = dict.fromkeys(_PAYLOAD_COLUMNS, pa.nulls(len(starts), pa.binary()))
    for name, values in arrays.items():
        offsets = (np.append(starts, len(order)) * values[:1].nbytes).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values[order].ravel())]
        columns[name] = pa.Array.from_buffers(pa.binary(), len(starts), buffers)
    return pa.record_batch({"bucket": sorted_ids[starts], **columns})


def _unpack_payloads(packed: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(packed.drop_null().to_numpy()), kind)


def _sorted_distinct(values: np.ndarray) -> np.ndarray:
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def _find_duplicates(values: np.ndarray) -> np.ndarray:
    ordered = np.sort(values)
    return _sorted_distinct(ordered[1:][ordered[1:] == ordered[:-1]])


def _is_in(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return pc.is_in(pa.array(values), pa.array(value_set)).to_numpy(
        zero_copy_only=False
    )
