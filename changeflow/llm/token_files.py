"""Store training token ids as fixed-length sequences in Arrow IPC files.

A folder holds one file per range of document ids, plus a Parquet ``manifest`` listing the files.
Within a file, documents are packed contiguously and split into rows with these columns:

- ``input_ids``: a fixed-size list of unsigned ids. A file's last row is padded with zeros.
- ``attention_mask``: a fixed-size list of Booleans, false for the padding.
- ``doc_ids`` and ``doc_ends``: the documents that end in the row, and their exclusive end offsets.

Every record batch except a file's last has the same number of rows, so a trainer can compute the
position of any sequence and read it zero-copy from a memory map.

Each task attempt writes to a unique file name, and Spark commits the manifest row of only one
attempt. A lost executor can therefore leave an orphan file, but never corrupt a committed one.
"""

import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeflow.llm.batches import in_slices, map_batches
from changeflow.llm.texts import total_text_bytes, whole_text
from changeflow.llm.tokenizing import Encoder, Vocabulary
from changeflow.sources import filesystem

_MANIFEST_SCHEMA = "shard long, file string, n_sequences long, n_tokens long"
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"


@dataclass(frozen=True)
class Layout:
    """Tokens per sequence, sequences per record batch, and approximate text bytes per file."""

    sequence_length: int = 2048
    batch_sequences: int = 256
    file_text_bytes: int = 64 << 20


def write_token_files(
    docs: DataFrame, folder: str, vocabulary: Vocabulary, layout: Layout = Layout()
) -> None:
    """Tokenize each row's full ``text`` and write the token ids in ascending ``doc_id`` order.

    Null or empty text encodes to just the end id, and long text spans multiple sequences. Null
    document ids sort first. Rows with duplicate ids are all written, ordered by text hash, and may
    span files. Empty input produces an empty manifest, and other columns are ignored. The folder
    must not already contain a manifest, and executors must be able to access it through Arrow.
    """
    spark = docs.sparkSession
    filesystem.make_folder(spark, folder)
    uri = filesystem.qualify_path(spark, folder)

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = in_slices(batches)
        if (first_slice := next(slices, None)) is not None:
            packed = _pack_sequences(
                chain([first_slice], slices), Encoder(vocabulary), layout
            )
            yield pa.RecordBatch.from_pylist([_write_file(uri, packed)])

    num_files = max(
        spark.sparkContext.defaultParallelism,
        total_text_bytes(docs) // layout.file_text_bytes,
    )
    texts = docs.select(F.col("doc_id").cast("long"), whole_text())
    # The extra keys let range partitioning split rows that share an id, even exact duplicates.
    keyed = texts.withColumns(
        {"text_hash": F.xxhash64("text"), "origin": F.spark_partition_id()}
    )
    sort_keys = ["doc_id", "text_hash", "origin"]
    sorted_docs = keyed.repartitionByRange(num_files, *sort_keys).sortWithinPartitions(
        *sort_keys
    )
    map_batches(sorted_docs, write_partition, _MANIFEST_SCHEMA).write.parquet(
        f"{folder}/manifest"
    )


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per file, with its global ``first_sequence`` and ``first_token`` offsets."""
    preceding_shards = Window.orderBy("shard").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offset_columns = {
        "first_sequence": F.zeroifnull(F.sum("n_sequences").over(preceding_shards)),
        "first_token": F.zeroifnull(F.sum("n_tokens").over(preceding_shards)),
    }
    return (
        spark.read.schema(_MANIFEST_SCHEMA)
        .parquet(f"{folder}/manifest")
        .withColumns(offset_columns)
    )


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``doc_id``, ``start``, ``n_tokens`` and ``ids`` for each document in the token files.

    ``start`` is the document's global token offset, excluding padding. ``ids`` holds its token
    ids, including the end id, as little-endian unsigned 32-bit integers.
    """
    uri = filesystem.qualify_path(spark, folder)

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with TokenFile(f"{uri}/{entry['file']}") as file:
                yield from _unpack_documents(file.batches(), entry["first_token"])

    manifest = read_manifest(spark, folder)
    return manifest.repartition(max(1, manifest.count())).mapInArrow(
        read_partition, _DOCUMENT_SCHEMA
    )


class TokenFile:
    """Random-access reader for one file's sequences. Local files are memory-mapped."""

    def __init__(self, location: str):
        arrow_fs, path = fs.FileSystem.from_uri(location)
        is_local = isinstance(arrow_fs, fs.LocalFileSystem)
        self._source = (
            pa.memory_map(path) if is_local else arrow_fs.open_input_file(path)
        )
        self._reader = pa.ipc.open_file(self._source)
        self._batch_sequences = self._reader.get_batch(0).num_rows

    def __enter__(self) -> "TokenFile":
        return self

    def __exit__(self, *_: object) -> None:
        self._source.close()

    def sequence(self, index: int) -> tuple[pa.Array, pa.Array]:
        """Return a sequence's token ids and attention mask as views of the file."""
        batch_index, row_index = divmod(index, self._batch_sequences)
        batch = self._reader.get_batch(batch_index)
        return (
            batch["input_ids"][row_index].values,
            batch["attention_mask"][row_index].values,
        )

    def batches(self) -> Iterator[pa.RecordBatch]:
        """Iterate over all record batches in order."""
        return map(self._reader.get_batch, range(self._reader.num_record_batches))


def _pack_sequences(
    slices: Iterable[pa.RecordBatch], encoder: Encoder, layout: Layout
) -> Iterator[pa.RecordBatch]:
    batch_tokens = layout.sequence_length * layout.batch_sequences
    ids = np.empty(0, encoder.id_type)
    ends = np.empty(0, np.int64)
    doc_ids = pa.array([], pa.int64())
    for batch in slices:
        new_ids, new_ends = encoder.encode(batch["text"])
        ids, ends = np.concatenate([ids, new_ids]), np.concatenate(
            [ends, new_ends + len(ids)]
        )
        doc_ids = pa.concat_arrays([doc_ids, batch["doc_id"]])
        while len(ids) >= batch_tokens:
            num_docs = np.searchsorted(ends, batch_tokens, side="right")
            yield _build_sequence_batch(
                ids[:batch_tokens],
                doc_ids[:num_docs],
                ends[:num_docs],
                layout.sequence_length,
            )
            ids = ids[batch_tokens:]
            doc_ids = doc_ids[num_docs:]
            ends = ends[num_docs:] - batch_tokens
    if len(ids):
        yield _build_sequence_batch(ids, doc_ids, ends, layout.sequence_length)


def _build_sequence_batch(
    ids: np.ndarray, doc_ids: pa.Array, ends: np.ndarray, length: int
) -> pa.RecordBatch:
    padding = (0, -len(ids) % length)
    padded = np.pad(ids, padding)
    mask = np.pad(np.ones(len(ids), bool), padding)
    offsets = np.searchsorted(ends, np.arange(0, len(padded) + 1, length), side="right")
    return pa.record_batch(
        {
            "input_ids": pa.FixedSizeListArray.from_arrays(padded, length),
            "attention_mask": pa.FixedSizeListArray.from_arrays(mask, length),
            "doc_ids": pa.ListArray.from_arrays(offsets, doc_ids),
            "doc_ends": pa.ListArray.from_arrays(offsets, (ends - 1) % length + 1),
        }
    )


def _write_file(folder: str, batches: Iterator[pa.RecordBatch]) -> dict:
    """Write one token file and return its manifest entry."""
    shard = TaskContext.get().partitionId()
    first_batch = next(batches)
    file_name = f"tokens-{shard:06d}-{uuid.uuid4().hex}.arrow"
    entry = {"shard": shard, "file": file_name, "n_sequences": 0, "n_tokens": 0}
    arrow_fs, path = fs.FileSystem.from_uri(f"{folder}/{file_name}")
    with arrow_fs.open_output_stream(path) as sink, pa.ipc.new_file(
        sink, first_batch.schema
    ) as writer:
        for batch in chain([first_batch], batches):
            writer.write_batch(batch)
            entry["n_sequences"] += batch.num_rows
            entry["n_tokens"] += batch["attention_mask"].values.true_count
    return entry


def _unpack_documents(
    batches: Iterable[pa.RecordBatch], start: int
) -> Iterator[pa.RecordBatch]:
    pending_ids = np.empty(0, "<u4")
    for batch in batches:
        doc_ends = batch["doc_ends"]
        length = batch["input_ids"].type.list_size
        row_indices = doc_ends.value_parent_indices().to_numpy().astype(np.int64)
        offsets = np.concatenate(
            [
                [0],
                len(pending_ids) + row_indices * length + doc_ends.flatten().to_numpy(),
            ]
        )
        pending_ids = np.concatenate(
            [pending_ids, batch["input_ids"].flatten().to_numpy()]
        )
        buffers = [None, pa.py_buffer(4 * offsets), pa.py_buffer(pending_ids)]
        ids = pa.Array.from_buffers(pa.large_binary(), len(row_indices), buffers).cast(
            pa.binary()
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_ids"].flatten(),
                "start": start + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": ids,
            }
        )
        start = start + offsets[-1]
        pending_ids = pending_ids[offsets[-1] :]
