"""Folder-backed and catalog tables with additive schema evolution, such as the silver table."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from changeflow.operators.columns import create_empty_df
from changeflow.sources import filesystem
from changeflow.sources.batch_folders import (
    BATCH_COLUMN,
    BatchFolders,
    batch_name,
    format_batch_file_name,
)
from changeflow.sources.evolution import (
    SchemaConflictError,
    conform_to_schema,
    merge_schemas,
)
from changeflow.sources.partitioned import WriteMode


class FolderTable:
    """A table backed by ``BatchFolders``. Reads as empty, with the given schema, until written.

    Each batch is written with all columns seen so far, so the table schema can be read from the
    latest batch without opening any other files.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | None = None
    ):
        self._spark = spark
        self._path = path
        self._schema_when_empty = schema or StructType()
        self._folders = BatchFolders(spark, path)
        self._schema_by_batch: dict[str, StructType] = {}

    def create(self, schema: StructType) -> None:
        """Create the table folder if missing, and set the schema to use while it is empty."""
        self._schema_when_empty = schema
        filesystem.make_folder(self._spark, self._path)

    def batches(self) -> list[str]:
        """List the table's batch names, oldest first."""
        return list(self._folders.locations())

    def read(self, batches: Sequence[str] | None = None) -> DataFrame:
        """Read the given batches (all by default). Columns added later are null in older ones."""
        locations = self._folders.locations()
        schema = (
            self._newest_schema(locations) if locations else self._schema_when_empty
        )
        selected = locations if batches is None else batches
        return self._folders.scan([locations[batch] for batch in selected], schema)

    def append(self, rows: DataFrame, batch: str) -> None:
        """Append ``rows`` as a named batch, unless that batch already exists."""
        locations = self._folders.locations()
        if batch not in locations:
            schema = merge_schemas(
                self._newest_schema(locations) if locations else StructType(),
                rows.schema,
            )
            self._folders.add(conform_to_schema(rows, schema), batch)
            self._schema_by_batch = {batch: schema}

    def _newest_schema(self, locations: dict[str, str]) -> StructType:
        latest_batch = next(reversed(locations))
        cached_schema = self._schema_by_batch.get(latest_batch)
        return cached_schema or self._spark.read.parquet(locations[latest_batch]).schema


@dataclass(frozen=True)
class CatalogTable:
    """A named table that SQL tools can query, in any format the session catalog supports."""

    spark: SparkSession
    name: str
    schema: StructType
    format: str = "parquet"

    def create(self, schema: StructType) -> None:
        """Create the namespace and the batch-partitioned table if they do not exist."""
        if not self._exists():
            _create_parent_namespace(self.spark, self.name)
            empty_df = create_empty_df(self.spark, schema).withColumn(
                BATCH_COLUMN, F.lit("")
            )
            empty_df.write.saveAsTable(self.name, self.format, partitionBy=BATCH_COLUMN)

    def batches(self) -> list[str]:
        """List the names of the appended batches, oldest first."""
        return list(self._partitions())

    def read(self, batches: Sequence[str] | None = None) -> DataFrame:
        """Read some or all batches. A missing table reads as empty, with the declared schema."""
        if not self._exists():
            return create_empty_df(self.spark, self.schema)
        self.spark.catalog.refreshTable(self.name)
        rows = self.spark.table(self.name)
        if batches is not None:
            partitions = self._partitions()
            rows = rows.where(
                F.col(BATCH_COLUMN).isin([partitions[batch] for batch in batches])
            )
        return rows.drop(BATCH_COLUMN)

    def write(self, rows: DataFrame, mode: WriteMode = "overwrite") -> None:
        """Overwrite or append to the table, creating it if missing. An append may add columns."""
        if mode == "append" and self._exists():
            self._make_room_for(rows).write.insertInto(self.name)
        else:
            _create_parent_namespace(self.spark, self.name)
            rows.write.saveAsTable(self.name, self.format, "overwrite")

    def append(self, rows: DataFrame, batch: str) -> None:
        """Write ``rows`` to the batch's partition. A rerun overwrites only that partition."""
        self.create(rows.schema)
        partitions = self._partitions()
        rows.sparkSession.sql(
            f"INSERT OVERWRITE {self.name} PARTITION ({BATCH_COLUMN} = {{batch}}) TABLE {{rows}}",
            batch=partitions.get(batch)
            or format_batch_file_name(len(partitions), batch),
            rows=self._make_room_for(rows).drop(BATCH_COLUMN),
        )

    def _partitions(self) -> dict[str, str]:
        """Map each batch name to its partition value, oldest first."""
        if not self._exists():
            return {}
        if self.format == "parquet":
            partitions_df = self.spark.sql("SHOW PARTITIONS IDENTIFIER(?)", [self.name])
        else:
            partitions_df = self.spark.table(self.name).select(BATCH_COLUMN).distinct()
        values = sorted(
            value.removeprefix(f"{BATCH_COLUMN}=")
            for (value,) in partitions_df.collect()
        )
        return {batch_name(value): value for value in values}

    def _exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def _make_room_for(self, rows: DataFrame) -> DataFrame:
        """Add any new columns to the table and return ``rows`` conformed to its schema."""
        spark = rows.sparkSession
        table_schema = spark.table(self.name).schema
        merged_schema = merge_schemas(table_schema, rows.schema)
        if (
            merged_schema[: len(table_schema)].simpleString()
            != table_schema.simpleString()
        ):
            raise SchemaConflictError(
                f"nested fields cannot be added to the table {self.name}"
            )
        if new_fields := merged_schema[len(table_schema) :]:
            spark.sql(f"ALTER TABLE {self.name} ADD COLUMNS ({new_fields.toDDL()})")
        return conform_to_schema(rows, spark.table(self.name).schema)


def create_namespace(
    spark: SparkSession, namespace: str, location: str | None = None
) -> None:
    """Create a namespace if missing, at ``location`` or by default in the Spark warehouse."""
    statement = "CREATE SCHEMA IF NOT EXISTS IDENTIFIER(?)"
    if location is None:
        spark.sql(statement, [namespace])
    else:
        spark.sql(f"{statement} LOCATION ?", [namespace, location])


def register_external_table(
    spark: SparkSession, name: str, path: str, schema: StructType
) -> None:
    """Register a Parquet folder as an external table, partitioned by the schema's last column."""
    if (
        spark.catalog.tableExists(name)
        and spark.catalog.getTable(name).tableType != "EXTERNAL"
    ):
        raise ValueError(f"{name} is a table with files of its own")
    _create_parent_namespace(spark, name)
    filesystem.make_folder(spark, path)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS IDENTIFIER(?) ({schema.toDDL()}) USING parquet "
        f"PARTITIONED BY ({schema.names[-1]}) LOCATION ?",
        [name, path],
    )
    spark.catalog.recoverPartitions(name)


def _create_parent_namespace(spark: SparkSession, table: str) -> None:
    if namespace := table.rpartition(".")[0]:
        create_namespace(spark, namespace)


Table = FolderTable | CatalogTable
