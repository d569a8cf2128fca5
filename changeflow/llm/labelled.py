"""Size-bounded samples of labelled texts for training compression classifiers."""

from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.llm.batches import in_slices
from changeflow.llm.sampling import labelled_sample
from changeflow.llm.shingles import shingle_sets
from changeflow.sources.scratch import materialize_with_metric, scratch_scope

_SKETCH_SIZE = 8


@dataclass(frozen=True)
class LabelledTexts:
    """Texts with binary labels and sample weights that restore the original class proportions."""

    texts: list[str]
    labels: np.ndarray
    weights: np.ndarray


def collect_texts(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> LabelledTexts:
    """Collect a ``labelled_sample`` to the driver, randomly downsampled to fit ``max_bytes``.

    Texts larger than 1/16 of ``max_bytes`` are excluded. Near-duplicates are deduplicated so that
    their repeated content is not mistaken for a feature of their class.
    """
    text_bytes = F.octet_length("text")
    with scratch_scope(docs.sparkSession):
        sample, sizes = materialize_with_metric(
            labelled_sample(docs, labels, max_rows).where(
                text_bytes <= max_bytes // 16
            ),
            F.sort_array(F.collect_list(F.struct("draw", text_bytes))),
        )
        totals = accumulate(length for _, length in sizes)
        cutoff = next(
            (draw for (draw, _), total in zip(sizes, totals) if total > max_bytes), 1.0
        )
        table = sample.where(F.col("draw") < cutoff).toArrow().sort_by("draw")
    table = table.filter(_is_novel_text(table))
    return LabelledTexts(
        table["text"].to_pylist(), table["label"].to_numpy(), table["weight"].to_numpy()
    )


def _is_novel_text(table: pa.Table) -> pa.Array:
    """Flag texts with at most half of their bottom-k shingle hashes in earlier texts' sketches."""
    seen: set[int] = set()
    flags = []
    for batch in in_slices(table.to_batches()):
        for shingles in shingle_sets(batch["text"]):
            sketch = set(shingles[:_SKETCH_SIZE].tolist())
            flags.append(2 * len(sketch & seen) <= len(sketch))
            seen |= sketch
    return pa.array(flags, pa.bool_())
