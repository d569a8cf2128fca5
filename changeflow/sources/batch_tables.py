"""Append-only, fixed-schema tables for streaming output and previously seen records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from changeflow.sources.batch_folders import BatchFolders


class BatchTable:
    """An append-only table whose writes are idempotent by batch name."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        date_column: str | None = None,
    ):
        self._schema = schema
        self._date_column = date_column
        self._folders = BatchFolders(spark, path)

    def append(self, df: DataFrame, batch: str) -> None:
        """Append rows to the table as a named batch."""
        df = df.select(*self._schema.names)
        if self._date_column is not None:
            # Rebalance to write well-sized files per date and split skewed dates across tasks.
            df = df.hint("rebalance", self._date_column)
        self._folders.add(df, batch, self._date_column)

    def read(self) -> DataFrame:
        """Read all rows."""
        return self._read(list(self._folders.locations().values()))

    def read_others(self, batch: str, dates_df: DataFrame) -> DataFrame:
        """Read all batches except ``batch``, filtered to the dates in ``dates_df``.

        Dates have low cardinality, so the distinct values are safe to collect to the driver.
        """
        other_paths = [
            path for name, path in self._folders.locations().items() if name != batch
        ]
        dates = (
            dates_df.select(self._date_column).distinct().collect()
            if other_paths
            else []
        )
        return self._read(other_paths).where(
            F.col(self._date_column).isin([day for (day,) in dates])
        )

    def _read(self, locations: list[str]) -> DataFrame:
        return self._folders.scan(locations, self._schema).select(*self._schema.names)
