"""Plain partitioned Parquet tables, written with dynamic partition overwrite.

Any Parquet reader sees the current rows. The table's root folder is never overwritten, so other
files in it are preserved. As with any plain Parquet table, a read during a write may fail.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from changeflow.operators.columns import create_empty_df
from changeflow.schemas import DATE, INT, fields_of, struct_of
from changeflow.sources import filesystem
from changeflow.sources.evolution import conform_to_schema, merge_schemas

WriteMode = Literal["overwrite", "append"]

# Spark's partition name for null values.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_TASK_SIZE_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


@dataclass(frozen=True)
class Partitioning:
    """A derived partition column with bounded cardinality."""

    column: str
    value: Column
    kind: DataType = DATE

    @classmethod
    def by_hash(cls, keys: Sequence[str], buckets: int = 8) -> "Partitioning":
        """Partition by key hash, for tables without a date. Large buckets span multiple files."""
        return cls("bucket", F.pmod(F.hash(*keys), buckets), INT)

    @classmethod
    def whole(cls) -> "Partitioning":
        """Use a single bucket, for tables that are always fully overwritten."""
        return cls("bucket", F.lit(0), INT)

    def names(self) -> Column:
        """Return an aggregate of the distinct partition values, formatted as in folder names."""
        return F.collect_set(_format_partition_value(self.value))


@dataclass(frozen=True)
class PartitionedTable:
    """A partitioned Parquet table. If ``schema`` is None, it is merged from the stored files.

    If ``arranged`` is true, the caller adds the partition column and distributes rows across tasks.
    """

    spark: SparkSession
    path: str
    schema: StructType | None
    partitioning: Partitioning
    arranged: bool = False

    def partitions(self) -> list[str]:
        """List the partition names, including those of empty partitions."""
        folders = filesystem.glob_paths(self.spark, self.location("*"))
        return [folder.rpartition("=")[2] for folder in folders]

    def location(self, partition: str) -> str:
        """Return the path of a partition."""
        return f"{self.path}/{self.partitioning.column}={partition}"

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the given partitions (all by default) without listing files in the others."""
        selected = [
            name
            for name in self.partitions()
            if partitions is None or name in partitions
        ]
        if not selected:
            return create_empty_df(self.spark, self.schema or StructType())
        column = self.partitioning.column
        reader = self.spark.read.option("basePath", self.path)
        if self.schema is not None:
            reader.schema(
                struct_of({**fields_of(self.schema), column: self.partitioning.kind})
            )
        folders = [self.path] if partitions is None else map(self.location, selected)
        return reader.parquet(*folders, mergeSchema=True).drop(column)

    def write(self, rows: DataFrame, mode: WriteMode = "overwrite") -> None:
        """Overwrite or append to the table. Old rows remain until all new rows are computed."""
        if mode == "append":
            schema = merge_schemas(self.schema or self.read().schema, rows.schema)
            self._save(conform_to_schema(rows, schema), mode)
        else:
            self.replace(self.partitions(), rows)

    def replace(self, partitions: Collection[str], rows: DataFrame) -> None:
        """Overwrite the partitions present in ``rows`` and truncate the rest of ``partitions``."""
        unwritten = set(partitions) & set(self.partitions())
        if not unwritten:
            self._save(rows, "overwrite")
            return
        observation = Observation()
        self._save(rows, "overwrite", observation)
        unwritten -= set(observation.get["names"])
        # Dynamic partition overwrite skips partitions that receive no rows.
        stale = (
            self.read(unwritten).agg(self.partitioning.names()).first()[0]
            if unwritten
            else []
        )
        for name in stale:
            create_empty_df(self.spark, rows.schema).write.parquet(
                self.location(name), mode="overwrite"
            )

    def _save(
        self, rows: DataFrame, mode: WriteMode, observation: Observation | None = None
    ) -> None:
        column, output_df = self.partitioning.column, rows
        if not self.arranged:
            # Rebalance to produce well-sized files and split large partitions across tasks.
            output_df = rows.withColumn(column, self.partitioning.value).hint(
                "rebalance", column
            )
        if observation is not None:
            output_df = output_df.observe(
                observation, self.partitioning.names().alias("names")
            )
        output_df.write.option("partitionOverwriteMode", "dynamic").parquet(
            self.path, mode, column
        )


def overwrite_table(
    rows: DataFrame, path: str, partitioning: Partitioning, arranged: bool = False
) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows`` and read it back."""
    table = PartitionedTable(
        rows.sparkSession, path, rows.schema, partitioning, arranged
    )
    table.write(rows)
    return table.read()


def estimate_rows_per_task(rows: DataFrame) -> int:
    """Estimate from the schema how many rows fit in AQE's advisory partition size."""
    spark = rows.sparkSession
    java_utils = getattr(spark._jvm, "org.apache.spark.network.util.JavaUtils")
    task_bytes = java_utils.byteStringAsBytes(spark.conf.get(_TASK_SIZE_SETTING))
    return max(1, task_bytes // rows._jdf.schema().defaultSize())


def _format_partition_value(value: Column) -> Column:
    return F.coalesce(value.cast("string"), F.lit(_NULL_PARTITION))
