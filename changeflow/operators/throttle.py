"""Throttle alerts by enforcing a cooldown after each emitted alert."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.functions.clock import period_index
from changeflow.operators.joins import join_on_keys
from changeflow.operators.ordered import BlockedOrder
from changeflow.sources.scratch import materialize_with_count

_BLOCKS_PER_COOLDOWN = 16


def throttle(
    df: DataFrame, keys: Sequence[str], time_col: str, cooldown: int
) -> DataFrame:
    """Keep each key's first row, then each next row at least ``cooldown`` after the last one kept.

    Rows must be unique by ``keys`` and the integer column ``time_col``. The rule is sequential, so
    pointer jumping is used to avoid scanning a whole key in one task: each row links to its
    successor, and the links double in length until none remain. Keeping n rows of a key takes
    log2(n) iterations.
    """
    join_keys = [*keys, time_col]
    df, row_count = materialize_with_count(df)
    if row_count == 0:
        return df

    emit_times = df.groupBy(*keys).agg(F.min(time_col).alias(time_col))
    links, link_count = materialize_with_count(
        _find_successors(df, keys, time_col, cooldown)
    )
    while link_count:
        reachable = F.explode(F.array_compact(F.array(time_col, "_next"))).alias(
            time_col
        )
        emit_times = join_on_keys(emit_times, links, join_keys, "left").select(
            *keys, reachable
        )

        next_links = links.select(
            *keys, F.col(time_col).alias("_next"), F.col("_next").alias("_beyond")
        )
        doubled = join_on_keys(links, next_links, [*keys, "_next"], "inner").drop(
            "_next"
        )
        links, link_count = materialize_with_count(
            doubled.withColumnRenamed("_beyond", "_next")
        )
    return join_on_keys(df, emit_times, join_keys, "left_semi")


def _find_successors(
    df: DataFrame, keys: Sequence[str], time_col: str, cooldown: int
) -> DataFrame:
    """Find ``_next``, the earliest time at least ``cooldown`` later, for each row that has one."""
    is_original = F.col("_wait") == 0
    probe_time = F.col(time_col) + F.col("_wait")
    timeline = df.select(
        *keys, time_col, F.explode(F.lit([0, cooldown])).alias("_wait")
    )
    block_id = -period_index(probe_time, max(1, cooldown // _BLOCKS_PER_COOLDOWN))
    descending_order = BlockedOrder(keys, block_id, [probe_time.desc(), "_wait"])
    return (
        descending_order.running_min(
            timeline, F.when(is_original, F.col(time_col)), "_next"
        )
        .where(~is_original & F.col("_next").isNotNull())
        .drop("_wait")
    )
