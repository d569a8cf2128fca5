"""Top-k selection. Each task emits only its local top rows, which avoids a full sort."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based rank in ``position``."""
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    top_rows = rows.withColumn("position", position).where(F.col("position") <= k)
    return top_rows.withColumn("position", F.col("position").cast("long"))


def top_k(rows: DataFrame, order: Sequence[Column | str], k: int) -> DataFrame:
    """Return the top ``k`` rows overall, sorted and with a 1-based rank in ``position``."""
    return top_per_group(rows.orderBy(*order).limit(k), [], order, k).orderBy(
        "position"
    )
