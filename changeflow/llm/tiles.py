"""Compare shingle sets within each cell, which is a tile or a partition of an oversized tile.

Each set is hashed into a bitmap in which every shingle flips one bit. If two bitmaps differ in h
bits, their sets differ in at least h shingles, so the Hamming distance gives an upper bound on the
overlap (Sandes, Teodoro and Melo, 2020). Only pairs that pass this bitmap filter are intersected.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, islice
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.llm.batches import map_batches

CELL_KEYS = ["anchor", "band", "row", "column"]

_LINK_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("src", "dst", "n_common", "n_union")]
)
_LINKS_PER_BATCH = 10_000
_BITS_PER_SHINGLE = 8


class _CellMember(NamedTuple):
    """A shingle set in a cell. Members flagged ``probes`` are compared with later ``probed`` ones.

    ``reach`` is an upper bound on its overlap in any candidate pair assigned to this tile.
    """

    cell: dict
    doc_id: int
    component: int
    reach: int
    is_host: bool
    probes: bool
    probed: bool
    shingles: np.ndarray


def compare_cells(members: DataFrame, percent: int, every_link: bool) -> DataFrame:
    """Return each cell's similarity links (``src`` < ``dst``) with ``n_common`` and ``n_union``.

    Sets in the same ``component`` are never compared. Unless ``every_link`` is set, each link also
    merges its two components within the cell, so n near duplicates need about n intersections.
    """

    def compare_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        cells = groupby(_read_members(batches), attrgetter("cell"))
        links = (
            link
            for _, cell in cells
            for link in _find_links(list(cell), percent, every_link)
        )
        while link_batch := list(islice(links, _LINKS_PER_BATCH)):
            yield pa.record_batch(
                list(map(list, zip(*link_batch))), schema=_LINK_SCHEMA
            )

    # Sort the most representative set first, since it links to most of the others.
    sort_keys = ["is_settled", F.desc(F.col("reach") / F.col("n_shingles")), "doc_id"]
    sorted_members = members.repartition(*CELL_KEYS).sortWithinPartitions(
        *CELL_KEYS, *sort_keys
    )
    projected = sorted_members.select(
        F.struct(*CELL_KEYS).alias("cell"), *_CellMember._fields[1:]
    )
    return map_batches(
        projected,
        compare_partition,
        ", ".join(f"{name} long" for name in _LINK_SCHEMA.names),
    )


def build_bitmaps(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return one bitmap per set as a row of 64-bit words, sized for the largest set."""
    num_bits = 64 * (1 + _BITS_PER_SHINGLE * max(map(len, sets)) // 64)
    parity_bits = (
        np.bincount(shingles % num_bits, minlength=num_bits) & 1 for shingles in sets
    )
    return np.array([np.packbits(row.astype(bool)) for row in parity_bits]).view(
        np.uint64
    )


def _read_members(batches: Iterable[pa.RecordBatch]) -> Iterator[_CellMember]:
    for batch in batches:
        metadata = [column.to_pylist() for column in batch.columns[:-1]]
        sets = (shingles.values.to_numpy() for shingles in batch["shingles"])
        yield from map(_CellMember, *metadata, sets)


def _find_links(
    members: list[_CellMember], percent: int, every_link: bool
) -> Iterator[tuple[int, ...]]:
    _, *metadata, sets = zip(*members)
    doc_ids, components, overlap_bounds, is_host, probes, probed = map(
        np.array, metadata
    )
    sizes = np.array([len(shingles) for shingles in sets])
    bitmaps = build_bitmaps(sets)

    def meets_threshold(
        overlap: np.ndarray | int, size_sum: np.ndarray | int
    ) -> np.ndarray | bool:
        return 100 * overlap >= percent * (size_sum - overlap)

    for i in np.flatnonzero(probes[:-1]):
        size_sums = sizes + sizes[i]
        is_candidate = probed & (is_host | is_host[i]) & (components != components[i])
        is_candidate &= meets_threshold(
            np.minimum(overlap_bounds, overlap_bounds[i]), size_sums
        )
        candidates = i + 1 + np.flatnonzero(is_candidate[i + 1 :])
        hamming = np.bitwise_count(bitmaps[candidates] ^ bitmaps[i]).sum(
            axis=1, dtype=np.int64
        )
        for j in candidates[
            meets_threshold(
                (size_sums[candidates] - hamming) // 2, size_sums[candidates]
            )
        ]:
            if components[j] == components[i]:
                continue
            n_common = _intersection_size(sets[i], sets[j])
            if meets_threshold(n_common, size_sums[j]):
                yield *sorted([doc_ids[i], doc_ids[j]]), n_common, size_sums[
                    j
                ] - n_common
                if not every_link:
                    components[components == components[j]] = components[i]


def _intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    """Count values common to two sorted, deduplicated arrays; the stable sort is a single merge."""
    merged = np.sort(np.concatenate([left, right]), kind="stable")
    return int(np.count_nonzero(merged[1:] == merged[:-1]))
