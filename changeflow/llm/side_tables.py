"""Join narrow tables to documents, broadcasting small ones to avoid shuffling the texts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.sources.scratch import materialize_with_metric

MOST_BROADCAST_BYTES = 32 << 20

_ROW_OVERHEAD_BYTES = 32


def materialize_for_join(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame of primitive columns for use as the build side of a join.

    Adds a broadcast hint if the estimated size is at most ``MOST_BROADCAST_BYTES``; otherwise the
    join shuffles both sides.
    """
    column_sizes = [
        (
            F.zeroifnull(F.octet_length(name))
            if dtype in ("string", "binary")
            else F.lit(8)
        )
        for name, dtype in rows.dtypes
    ]
    materialized, size_bytes = materialize_with_metric(
        rows, F.sum(sum(column_sizes, F.lit(_ROW_OVERHEAD_BYTES)))
    )
    return (
        F.broadcast(materialized)
        if (size_bytes or 0) <= MOST_BROADCAST_BYTES
        else materialized
    )


def exclude_ids(
    rows: DataFrame, rejected: DataFrame, id_column: str = "doc_id"
) -> DataFrame:
    """Drop rows whose id is in ``rejected`` using a null-safe anti join, keeping all columns."""
    ids = materialize_for_join(rejected.select(id_column))
    return rows.join(ids, rows[id_column].eqNullSafe(ids[id_column]), "left_anti")
