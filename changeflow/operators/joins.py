"""Many-to-one joins that handle skewed join keys."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_on_keys(
    many: DataFrame, one: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, keeping the key columns from ``many``.

    Adaptive query execution splits a skewed partition only if both sides are shuffled for the
    join itself. Plain equality would reuse the partitioning of an aggregated ``one`` side and
    prevent the split; null-safe keys never do. No broadcast hint is applied to either side.
    """
    key_aliases = {key: f"_matched_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    joined = many.join(
        one.withColumnsRenamed(key_aliases), reduce(operator.and_, conditions), how
    )
    return joined.drop(*key_aliases.values())


def with_group_size(df: DataFrame, keys: Sequence[str], output_col: str) -> DataFrame:
    """Add each row's group size using a join, since a window would put each group in one task."""
    sizes = df.groupBy(*keys).agg(F.count("*").alias(output_col))
    return join_on_keys(df, sizes, keys, "inner")
