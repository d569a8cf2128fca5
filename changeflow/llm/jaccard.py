"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Prune documents with too few shared shingles to reach the threshold. This eliminates most.
2. Deduplicate identical shingle sets, keeping the smallest id as the representative.
3. Assign each set to a few tiles (prefix filtering). A tile is keyed by a size band and an anchor:
   the smallest id of any document containing one of the set's rarest shingles. Two similar sets
   share one of their rarest shingles and therefore a tile, while a widely quoted passage generates
   no candidate pairs.
4. Within a tile, filter out most pairs with bitmaps and intersect the rest (see ``tiles``).
5. Split large tiles into blocks and link sets within each block first. Only the sets left outside
   the tile's largest component are then compared across blocks.

Nothing is sampled or capped. Shingles are 64-bit hashes, so results are exact barring collisions.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changeflow.llm.batches import in_slices, map_batches
from changeflow.llm.shingles import SHINGLE_WORDS, shared_shingle_counts, shingle_sets
from changeflow.llm.side_tables import materialize_for_join, exclude_ids
from changeflow.llm.texts import whole_text
from changeflow.llm.tiles import compare_cells
from changeflow.operators.graph import connected_components
from changeflow.operators.joins import join_on_keys
from changeflow.sources.scratch import materialize

_SET_KEYS = ["doc_id", "n_shingles"]
_TILE_KEYS = ["anchor", "band"]

# Fixed cost in shingles added to each set's size, which bounds the number of sets per block.
_SET_OVERHEAD = 500


@dataclass(frozen=True)
class JaccardSettings:
    """Settings for linking documents by the Jaccard similarity of their shingles.

    ``percent`` is the minimum similarity and ``width`` is the number of words per shingle.
    ``block_shingles`` is roughly how many of a tile's shingles a task holds in memory at once; it
    never affects the result.
    """

    percent: int = 75
    width: int = SHINGLE_WORDS
    block_shingles: int = 2_000_000

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100 or self.width < 1:
            raise ValueError("percent must be from 1 to 100, and width at least 1")


def find_similarity_components(
    docs: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """Assign each row to a connected component of the similarity graph.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in the component.

    A text shorter than the shingle width forms one shingle. Null texts and texts without words have
    no shingles and are never linked, nor are rows with a null id. The threshold is inclusive.
    Duplicate rows are preserved, and rows sharing an id form one node even if their texts differ.
    Texts are never truncated. Empty input gives empty output, and other columns are ignored.
    """
    sets = _build_shingle_sets(docs, settings)
    membership, distinct_sets = _deduplicate_sets(sets)
    tiles = _assign_tiles(distinct_sets, settings)
    components = _find_components(
        _compare_candidates(
            _build_block_cells(tiles), distinct_sets, settings, every_link=False
        )
    )

    cross_cells = _build_cross_block_cells(tiles, components, settings)
    if not cross_cells.isEmpty():
        cross_links = _compare_candidates(
            cross_cells, distinct_sets, settings, every_link=False
        ).select("src", "dst")
        components = _find_components(cross_links.union(components))
    class_components = components.withColumnRenamed("doc_id", "class_id")
    joined = join_on_keys(membership, class_components, ["class_id"], "left")
    return joined.select(
        *_SET_KEYS, F.coalesce("component", "class_id").alias("component_id")
    )


def find_similar_pairs(
    docs: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> tuple[DataFrame, DataFrame]:
    """Group documents into classes of identical shingle sets and find all similar class pairs.

    The first result has each row's ``doc_id``, ``n_shingles`` and ``class_id``, the smallest id
    with the same set. The second has ``src`` < ``dst``, ``n_common`` and ``n_union`` for each pair
    of similar classes. It grows quadratically with the size of a near-duplicate cluster, so use
    ``find_similarity_components`` to find the clusters. See that function for edge cases.
    """
    membership, distinct_sets = _deduplicate_sets(_build_shingle_sets(docs, settings))
    tiles = _assign_tiles(distinct_sets, settings)
    empty_components = tiles.select("doc_id", F.col("doc_id").alias("component")).limit(
        0
    )
    cells = _build_block_cells(tiles.where(F.col("blocks") == 1))
    cells = cells.unionByName(
        _build_cross_block_cells(tiles, empty_components, settings)
    )
    return (
        membership,
        _compare_candidates(cells, distinct_sets, settings, every_link=True).distinct(),
    )


def remove_near_duplicates(
    docs: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """Keep the rows with the smallest id in each component, preserving all columns.

    Rows with the same id and text are deduplicated. Rows with a null id are all kept.
    """
    is_leader = F.bool_and(F.col("doc_id") == F.col("component_id")).alias("leads")
    by_id = (
        find_similarity_components(docs, settings)
        .where(F.isnotnull("doc_id"))
        .groupBy("doc_id")
    )
    affected = materialize(
        by_id.agg(is_leader, F.count("*").alias("n")).where("NOT leads OR n > 1")
    )
    leaders = materialize_for_join(affected.where("leads").select("doc_id"))
    repeated_leaders = docs.join(
        leaders, docs["doc_id"] == leaders["doc_id"], "left_semi"
    )
    return exclude_ids(docs, affected).union(
        repeated_leaders.dropDuplicates(["doc_id", "text"])
    )


def _build_shingle_sets(docs: DataFrame, settings: JaccardSettings) -> DataFrame:
    """Compute each row's shingle count, plus ``shingles`` and ``digest`` if enough are shared."""
    texts = docs.select(F.col("doc_id").cast("long"), whole_text())
    shared_counts = materialize_for_join(shared_shingle_counts(texts, settings.width))

    def compute_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            sets = shingle_sets(batch["text"], settings.width)
            sizes = np.array([len(shingles) for shingles in sets])
            n_shared = batch["n_shared"].fill_null(0).to_numpy()
            is_candidate = (sizes > 0) & (100 * n_shared >= settings.percent * sizes)
            candidates = [
                shingles if keep else None for shingles, keep in zip(sets, is_candidate)
            ]
            digests = [
                None if s is None else xxhash.xxh3_128_digest(s) for s in candidates
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": sizes,
                    "digest": pa.array(digests, pa.binary()),
                    "shingles": pa.array(candidates, pa.list_(pa.int64())),
                }
            )

    schema = "doc_id long, n_shingles long, digest binary, shingles array<long>"
    return materialize(
        map_batches(
            texts.join(shared_counts, "doc_id", "left"), compute_shingles, schema
        )
    )


def _deduplicate_sets(sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``class_id`` and the representative shingle sets of the classes."""
    singletons = sets.where(F.isnull("digest")).select(
        *_SET_KEYS, F.col("doc_id").alias("class_id")
    )
    sets = sets.where(F.isnotnull("digest"))
    classes = materialize_for_join(
        sets.groupBy("digest").agg(F.min("doc_id").alias("class_id"))
    )
    members = sets.join(classes, "digest")
    leaders = classes.withColumnRenamed("class_id", "doc_id")
    distinct_sets = sets.join(leaders, ["doc_id", "digest"], "left_semi").select(
        *_SET_KEYS, "shingles"
    )
    return members.select(*_SET_KEYS, "class_id").unionByName(singletons), distinct_sets


def _assign_tiles(distinct_sets: DataFrame, settings: JaccardSettings) -> DataFrame:
    """Return a row per set in each tile that may contain a link, with the tile's ``blocks`` count.

    A pair is assigned to the size band of its smaller set, which is flagged ``is_host`` there.
    """
    size = F.col("n_shingles")
    percent = settings.percent
    bands = F.sequence(_size_band(F.ceil(size * percent / 100)), _size_band(size))
    can_be_smaller = (100 + percent) * F.col("reach") >= 2 * percent * size
    members = materialize(
        _select_anchors(distinct_sets, percent)
        .withColumn("band", F.explode(bands))
        .withColumn("is_host", (F.col("band") == _size_band(size)) & can_be_smaller)
    )
    pivot_id = F.max(F.struct(F.col("reach") / size, "doc_id"))["doc_id"]
    tile_stats = members.groupBy(*_TILE_KEYS).agg(
        (F.bool_or("is_host") & (F.count("*") > 1)).alias("may_link"),
        _blocks_needed(settings).alias("blocks"),
        pivot_id.alias("pivot"),
    )
    candidate_tiles = tile_stats.where("may_link").drop("may_link")
    return materialize(join_on_keys(members, candidate_tiles, _TILE_KEYS, "inner"))


def _select_anchors(distinct_sets: DataFrame, percent: int) -> DataFrame:
    """Select the anchors of each set's rarest shingles by prefix filtering.

    Shingles are ordered globally by frequency, then by anchor. ``reach`` is the number of shingles
    in the set from that anchor onwards. A pair's overlap starts at its first common shingle, so at
    least ``percent`` percent of each set must remain at that position.
    """
    postings = distinct_sets.select(*_SET_KEYS, F.explode("shingles").alias("shingle"))
    counts = postings.groupBy("shingle").agg(
        F.count("*").alias("frequency"), F.min("doc_id").alias("anchor")
    )
    shared = join_on_keys(
        postings, counts.where(F.col("frequency") > 1), ["shingle"], "inner"
    )
    suffix_window = Window.partitionBy(*_SET_KEYS).orderBy(
        F.desc("frequency"), F.desc("anchor")
    )
    return (
        shared.groupBy(*_SET_KEYS, "frequency", "anchor")
        .count()
        .withColumn("reach", F.sum("count").over(suffix_window))
        .where(100 * F.col("reach") >= percent * F.col("n_shingles"))
        .groupBy(*_SET_KEYS, "anchor")
        .agg(F.max("reach").alias("reach"))
    )


def _build_block_cells(tiles: DataFrame) -> DataFrame:
    """Build one cell per block, replicating the tile's pivot to all blocks to connect them."""
    is_pivot = F.col("doc_id") == F.col("pivot")
    blocks = F.when(is_pivot, _all_block_indices("blocks")).otherwise(
        F.array(_hash_block_index("blocks"))
    )
    members = tiles.withColumns(
        {"component": F.col("doc_id"), "is_settled": F.lit(False)}
    )
    return _assign_cells(
        members, F.lit(-1), F.explode(blocks), probes=True, probed=True
    )


def _build_cross_block_cells(
    tiles: DataFrame, components: DataFrame, settings: JaccardSettings
) -> DataFrame:
    """Build cells comparing sets outside a split tile's largest component with all its blocks."""
    split_tiles = tiles.where(F.col("blocks") > 1).join(components, "doc_id", "left")
    split_tiles = materialize(
        split_tiles.withColumn("component", F.coalesce("component", "doc_id"))
    )
    largest = F.max(F.struct("count", "component"))["component"].alias("main")
    main_components = (
        split_tiles.groupBy(*_TILE_KEYS, "component")
        .count()
        .groupBy(*_TILE_KEYS)
        .agg(largest)
    )
    members = join_on_keys(split_tiles, main_components, _TILE_KEYS, "inner")
    members = members.withColumn("is_settled", F.col("component") == F.col("main"))

    outside_main = ~F.col("is_settled")
    grid_sizes = (
        members.where(outside_main)
        .groupBy(*_TILE_KEYS)
        .agg(_blocks_needed(settings).alias("rows"))
    )
    grid = materialize(join_on_keys(members, grid_sizes, _TILE_KEYS, "inner"))
    all_rows = F.explode(_all_block_indices("rows"))
    all_blocks = F.explode(_all_block_indices("blocks"))
    probe_side = _assign_cells(
        grid.where(outside_main),
        _hash_block_index("rows"),
        all_blocks,
        probes=True,
        probed=False,
    )
    build_side = _assign_cells(
        grid, all_rows, _hash_block_index("blocks"), probes=False, probed=True
    )
    return probe_side.unionByName(build_side)


def _assign_cells(
    members: DataFrame, row: Column, column: Column, probes: bool, probed: bool
) -> DataFrame:
    cell_keys = [*_TILE_KEYS, row.alias("row"), column.alias("column")]
    probe_flags = [F.lit(probes).alias("probes"), F.lit(probed).alias("probed")]
    return members.select(
        *cell_keys,
        *_SET_KEYS,
        "component",
        "is_settled",
        "reach",
        "is_host",
        *probe_flags,
    )


def _compare_candidates(
    cells: DataFrame,
    distinct_sets: DataFrame,
    settings: JaccardSettings,
    every_link: bool,
) -> DataFrame:
    return compare_cells(
        distinct_sets.join(materialize_for_join(cells), _SET_KEYS),
        settings.percent,
        every_link,
    )


def _find_components(links: DataFrame) -> DataFrame:
    """Return each linked set's ``doc_id`` and ``component``, the smallest id in its component."""
    nodes = materialize(connected_components(links.select("src", "dst")))
    min_ids = nodes.groupBy("leader").agg(F.min("node").alias("component"))
    labelled = join_on_keys(nodes, min_ids, ["leader"], "inner")
    return labelled.select(F.col("node").alias("doc_id"), "component")


def _size_band(size: Column) -> Column:
    """Bucket sizes by bit length, so that sizes in a band are within a factor of two."""
    return F.length(F.bin(size))


def _blocks_needed(settings: JaccardSettings) -> Column:
    total_cost = F.sum(F.col("n_shingles") + _SET_OVERHEAD)
    return F.least(F.ceil(total_cost / settings.block_shingles), F.count("*"))


def _hash_block_index(count: str) -> Column:
    return F.pmod(F.xxhash64("doc_id"), count)


def _all_block_indices(count: str) -> Column:
    return F.sequence(F.lit(0), F.col(count) - 1)
