"""Order-dependent computations that handle skewed keys.

A window partitioned by key alone sorts all rows of the key in a single task, which fails when
one capture, account or page holds a large share of the data. These operators split each key's
ordered rows into blocks, process the blocks in parallel and exchange only boundary state.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changeflow.functions.clock import period_index
from changeflow.operators.joins import join_on_keys
from changeflow.sources.scratch import materialize

# Keys with at most this many rows are sorted without being split into blocks.
MAX_UNBLOCKED_ROWS = 10_000

# Gap search levels: blocks of 2**16 positions, groups of 2**24 blocks, then the full BIGINT range.
_GAP_LEVEL_SHIFTS = (16, 40)

# Each BIGINT word is a bitmap of 2**6 consecutive positions.
_WORD_SHIFT = 6
_WORD_BITS = 2**_WORD_SHIFT


@dataclass(frozen=True)
class BlockedOrder:
    """A per-key row ordering for computing running aggregates in blocks.

    ``block`` must be non-decreasing along ``order``, e.g. a timestamp's hourly bucket. A task sorts
    one block, or one summary row per block of a key. If ``block`` is None, it sorts an entire key.
    """

    keys: Sequence[str]
    block: Column | None
    order: Sequence[Column | str]

    def where_needed(
        self,
        df: DataFrame,
        transform: Callable[[DataFrame, "BlockedOrder"], DataFrame],
        max_unblocked_rows: int = MAX_UNBLOCKED_ROWS,
    ) -> DataFrame:
        """Apply ``transform(df, order)``, using blocks and their extra shuffles only for hot keys.

        ``df`` is scanned several times, so it should be materialized.
        """
        key_counts = df.groupBy(*self.keys).count()
        hot_keys = materialize(key_counts.where(F.col("count") > max_unblocked_rows))
        regular_df = join_on_keys(df, hot_keys, self.keys, "left_anti")
        skewed_df = join_on_keys(df, hot_keys, self.keys, "left_semi")
        return transform(regular_df, replace(self, block=None)).unionByName(
            transform(skewed_df, self)
        )

    def running_sum(self, df: DataFrame, value: Column, output_col: str) -> DataFrame:
        """Add the running sum of a non-null ``value``, including the current row."""
        return self._running(
            df, value, output_col, F.sum, lambda a, b: a + F.zeroifnull(b)
        )

    def running_min(self, df: DataFrame, value: Column, output_col: str) -> DataFrame:
        """Add the running minimum of ``value``, including the current row and ignoring nulls."""
        return self._running(df, value, output_col, F.min, F.least)

    def running_max(self, df: DataFrame, value: Column, output_col: str) -> DataFrame:
        """Add the running maximum of ``value``, including the current row and ignoring nulls."""
        return self._running(df, value, output_col, F.max, F.greatest)

    def preceding_max(self, df: DataFrame, value: Column, output_col: str) -> DataFrame:
        """Add the running maximum of ``value``, excluding the current row and ignoring nulls."""
        return self._running(df, value, output_col, F.max, F.greatest, last_row=-1)

    def _running(
        self,
        df: DataFrame,
        value: Column,
        output_col: str,
        aggregate: Callable[[Column], Column],
        combine: Callable[[Column, Column], Column],
        last_row: int = Window.currentRow,
    ) -> DataFrame:
        window = Window.orderBy(*self.order).rowsBetween(
            Window.unboundedPreceding, last_row
        )
        if self.block is None:
            return df.withColumn(
                output_col, aggregate(value).over(window.partitionBy(*self.keys))
            )

        block_order = Window.partitionBy(*self.keys).orderBy("_block")
        earlier_blocks = block_order.rowsBetween(Window.unboundedPreceding, -1)
        blocked_df = df.withColumn("_block", self.block)
        prefix_aggregates = (
            blocked_df.groupBy(*self.keys, "_block")
            .agg(aggregate(value).alias("_carried"))
            .withColumn("_carried", aggregate(F.col("_carried")).over(earlier_blocks))
        )

        # A struct join key is null-safe and lets the join and the window share one shuffle.
        block_key = F.struct(*self.keys, "_block").alias("_place")
        block_aggregate = aggregate(value).over(window.partitionBy("_place"))
        return (
            blocked_df.select("*", block_key)
            .join(prefix_aggregates.select(block_key, "_carried"), "_place", "left")
            .withColumn(output_col, combine(block_aggregate, F.col("_carried")))
            .drop("_place", "_block", "_carried")
        )


def with_rolling_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    window_size: int,
    aggregates: Mapping[str, Column],
    windows_per_block: int = 32,
) -> DataFrame:
    """Add rolling aggregates over the ``window_size`` integer positions ending at each row.

    Rows near the end of a block are replicated into the next one, so a single shuffle is enough.
    Aggregate the input to one row per key and position first, to bound the block size.
    """
    block_size = window_size * windows_per_block
    own_block = period_index(F.col(position_col), block_size)
    last_block = period_index(F.col(position_col) + (window_size - 1), block_size)
    window = (
        Window.partitionBy(*keys, "_block")
        .orderBy(position_col)
        .rangeBetween(1 - window_size, 0)
    )
    return (
        df.withColumn("_block", F.explode(F.sequence(own_block, last_block)))
        .withColumns(
            {name: aggregate.over(window) for name, aggregate in aggregates.items()}
        )
        .where(F.col("_block") == own_block)
        .drop("_block")
    )


def find_gaps(
    df: DataFrame, keys: Sequence[str], position_col: str, threshold: int
) -> DataFrame:
    """Find each key's adjacent positions, ``before`` and ``after``, more than ``threshold`` apart.

    The integer positions are compared within blocks, then block boundaries within larger blocks,
    and so on. This bounds the rows a task sorts regardless of how the positions are distributed.
    """
    if threshold < 1:
        raise ValueError("consecutive positions have no gap between them")
    spans = _find_contiguous_spans(df, keys, position_col)
    adjacent_pairs = []
    for shift in _GAP_LEVEL_SHIFTS:
        blocked_spans = spans.withColumn("_block", F.shiftright("first", shift))
        adjacent_pairs.append(
            _pair_adjacent_spans(blocked_spans, keys, [*keys, "_block"])
        )
        spans = blocked_spans.groupBy(*keys, "_block").agg(
            F.min("first").alias("first"), F.max("last").alias("last")
        )
    adjacent_pairs.append(_pair_adjacent_spans(spans, keys, keys))

    distance = F.col("after").cast("decimal(20)") - F.col("before")
    return reduce(DataFrame.unionByName, adjacent_pairs).where(distance > threshold)


def _find_contiguous_spans(
    df: DataFrame, keys: Sequence[str], position_col: str
) -> DataFrame:
    """Find spans of consecutive positions, ``first`` to ``last``, shuffling only bitmaps."""
    bit = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod(position_col, _WORD_BITS)
    )
    word_index = F.shiftright(position_col, _WORD_SHIFT).alias("_word")
    bitmaps = df.groupBy(*keys, word_index).agg(F.bit_or(bit).alias("_bits"))

    def find_boundaries(neighbour_bits: Column) -> Column:
        boundary_bits = F.col("_bits").bitwiseAND(F.bitwise_not(neighbour_bits))
        offsets = F.sequence(F.lit(0), F.lit(_WORD_BITS - 1))
        boundary_offsets = F.filter(
            offsets, lambda offset: F.getbit(boundary_bits, offset) == 1
        )
        return F.transform(
            boundary_offsets, lambda offset: F.col("_word") * _WORD_BITS + offset
        )

    span_starts = find_boundaries(F.shiftleft("_bits", 1)).alias("first")
    span_ends = find_boundaries(F.shiftrightunsigned("_bits", 1)).alias("last")
    return bitmaps.select(*keys, F.inline(F.arrays_zip(span_starts, span_ends)))


def _pair_adjacent_spans(
    spans: DataFrame, keys: Sequence[str], partition_cols: Sequence[str]
) -> DataFrame:
    previous_end = F.lag("last").over(
        Window.partitionBy(*partition_cols).orderBy("first")
    )
    return spans.select(
        *keys, previous_end.alias("before"), F.col("first").alias("after")
    )


def as_of_join(
    df: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    time_col: str,
    valid_from_col: str,
    block_seconds: int,
) -> DataFrame:
    """Join each row to its key's latest version with ``valid_from_col`` at or before ``time_col``.

    Ties between versions are broken by the greatest values of their other columns. Rows with no
    version yet get nulls. Only distinct keys and timestamps are sorted, and each row matches at
    most one version.
    """
    value_cols = [
        name for name in versions.columns if name not in (*keys, valid_from_col)
    ]
    changes = versions.select(
        *keys,
        F.col(valid_from_col).alias(time_col),
        F.struct(valid_from_col, *value_cols).alias("_version"),
    )
    timeline = (
        changes.unionByName(df.select(*keys, time_col), allowMissingColumns=True)
        .groupBy(*keys, time_col)
        .agg(F.max("_version").alias("_version"))
    )
    order = BlockedOrder(
        keys, period_index(F.unix_seconds(time_col), block_seconds), [time_col]
    )
    active_versions = order.running_max(timeline, F.col("_version"), "_version")
    return join_on_keys(df, active_versions, [*keys, time_col], "left").select(
        *df.columns, "_version.*"
    )
