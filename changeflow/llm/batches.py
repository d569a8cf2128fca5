"""Process text in Python using size-limited Arrow batches."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

_SLICE_BYTES = 4 << 20

# Spark includes the row that exceeds the limit in the batch, so leave headroom for it in the slice.
_BATCH_BYTES = _SLICE_BYTES - (256 << 10)
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the session's Arrow batches to a few megabytes, unless a limit is already set.

    Spark's default batches hold up to 64 MB. A task keeps several off-heap copies of a batch, and
    the process retains much of that memory afterwards. The limit stays set because Spark reads it
    only at execution time. It does not affect results.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, _BATCH_BYTES)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` over small batches, releasing unused Arrow memory after each task.

    Python workers are reused across tasks and would otherwise retain that memory in later jobs.
    """
    limit_arrow_batch_size(df.sparkSession)

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(apply, schema)


def map_texts(
    func_factory: Callable[[], Callable[..., Any]], result_ddl: str, *columns: Column
) -> Column:
    """Apply a Python function row by row to the given columns using an Arrow UDF.

    ``func_factory`` runs once per task and returns the function, so it can initialize state such as
    a compressor or an automaton. ``result_ddl`` is the function's SQL return type.
    """
    limit_arrow_batch_size(SparkSession.active())
    result_type = DataType.fromDDL(result_ddl)
    arrow_type = to_arrow_type(result_type)

    @F.arrow_udf(result_type)
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = func_factory()
        for batch in batches:
            results = (
                func(*(value.as_py() for value in row)) for row in zip(*batch.flatten())
            )
            yield pa.array(results, arrow_type)

    return apply(F.struct(*columns))


def in_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slice batches at row boundaries into a few megabytes of ``text`` each, to bound memory."""
    for batch in batches:
        slice_ids = (
            np.cumsum(pc.binary_length(batch["text"]), dtype=np.int64) // _SLICE_BYTES
        )
        starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
        for start, end in pairwise([*starts, batch.num_rows]):
            yield batch.slice(start, end - start)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Tokenize non-null texts on ASCII whitespace.

    Returns the vocabulary, the vocabulary index of every word across all texts in order, and the
    word count of each text.
    """
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    indices = encoded.indices.to_numpy()
    # Leading or trailing whitespace produces an empty token.
    is_word = indices != pc.index(encoded.dictionary, "").as_py()
    word_counts = np.add.reduceat(
        is_word, tokens.offsets.to_numpy()[:-1], dtype=np.int64
    )
    return encoded.dictionary, indices[is_word], word_counts
