"""Exactly-once batch upserts into a plain partitioned table.

The merged contents of the affected partitions are first staged under the batch's name. Publishing
then moves new partitions into place and overwrites existing ones, which is idempotent, and writes
a commit marker for the batch. A run that finds a staged batch without a commit marker finishes
publishing it before continuing.
"""

import secrets
from collections.abc import Collection, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from changeflow.operators.joins import join_on_keys
from changeflow.sources import filesystem
from changeflow.sources.batch_folders import batch_name, format_batch_file_name
from changeflow.sources.partitioned import PartitionedTable, Partitioning
from changeflow.sources.scratch import materialize_with_metric, scratch_scope


class KeyedTable:
    """A table with one row per key. The key must determine the partition. Reads are plain scans."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        partitioning: Partitioning | None = None,
    ):
        self._spark = spark
        self._path = path
        self._columns = schema.names
        self._keys = list(keys)
        partitioning = partitioning or Partitioning.by_hash(keys)
        self._table = PartitionedTable(spark, path, schema, partitioning)

    @classmethod
    def for_state(
        cls, spark: SparkSession, path: str, schema: StructType
    ) -> "KeyedTable":
        """Create a job state table, which each batch should fully overwrite with ``replace``."""
        return cls(spark, path, schema, schema.names, Partitioning.whole())

    def partitions(self) -> list[str]:
        """Return the partition names."""
        return self._table.partitions()

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current rows, optionally limited to the given partitions."""
        return self._table.read(partitions)

    def applied(self) -> list[str]:
        """Return the applied batch names, after recovering any publish interrupted by a crash.

        Writers must call this before reading the table to compute a batch's changes.
        """
        applied_batches = list(
            map(
                batch_name,
                filesystem.glob_paths(self._spark, f"{self._path}/_applied/*"),
            )
        )
        for ready_marker in filesystem.glob_paths(
            self._spark, f"{self._path}/_staged/*/_ready/*"
        ):
            if batch_name(ready_marker) not in applied_batches:
                self._publish(*ready_marker.rsplit("/_ready/", 1))
                applied_batches.append(batch_name(ready_marker))
        return applied_batches

    def find(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows whose keys appear in ``keys_df``."""
        return join_on_keys(
            self.read(), keys_df.select(*self._keys), self._keys, "left_semi"
        )

    def with_stored(self, df: DataFrame) -> DataFrame:
        """Add a ``stored`` struct of the matching row's non-key columns, or null if unmatched."""
        affected_partitions = []
        if self.partitions():
            df, affected_partitions = materialize_with_metric(
                df, self._table.partitioning.names()
            )
        value_columns = [name for name in self._columns if name not in self._keys]
        stored_df = self.read(affected_partitions).select(
            *self._keys, F.struct(*value_columns).alias("stored")
        )
        return join_on_keys(df, stored_df, self._keys, "left")

    def upsert(
        self, df: DataFrame, batch: str, delete_where: str | None = None
    ) -> None:
        """Upsert ``df``, which must have one row per key, unless ``batch`` was already applied.

        ``delete_where`` names a Boolean column that flags the keys to delete.
        """
        if batch in self.applied():
            return
        with scratch_scope(self._spark):
            affected_partitions = []
            if self.partitions():
                df, affected_partitions = materialize_with_metric(
                    df, self._table.partitioning.names()
                )
            changed_keys_df = df.select(*self._keys)
            unchanged_df = join_on_keys(
                self.read(affected_partitions), changed_keys_df, self._keys, "left_anti"
            )
            upserts_df = df.where(~F.col(delete_where)) if delete_where else df
            self._apply(
                unchanged_df.unionByName(upserts_df.select(*self._columns)),
                affected_partitions,
                batch,
            )

    def replace(self, df: DataFrame, batch: str) -> None:
        """Overwrite the entire table with ``df``, unless ``batch`` was already applied."""
        if batch not in self.applied():
            self._apply(df.select(*self._columns), self.partitions(), batch)

    def _apply(
        self, df: DataFrame, affected_partitions: Collection[str], batch: str
    ) -> None:
        marker_name = format_batch_file_name(len(self.applied()), batch)
        staging_dir = filesystem.OwnedFolder(
            self._spark, f"{self._path}/_staged/{secrets.token_hex(8)}"
        )
        staging_table = replace(self._table, path=staging_dir.location)
        staging_table.write(df, "append")
        # A partition whose rows were all deleted is staged as an empty folder.
        for partition in affected_partitions:
            filesystem.make_folder(self._spark, staging_table.location(partition))
        filesystem.make_folder(
            self._spark, f"{staging_dir.location}/_ready/{marker_name}"
        )
        self._publish(staging_dir.location, marker_name)
        staging_dir.remove()

    def _publish(self, staging_path: str, marker_name: str) -> None:
        staging_table = replace(self._table, path=staging_path)
        for new_partition in set(staging_table.partitions()) - set(self.partitions()):
            filesystem.move(
                self._spark,
                staging_table.location(new_partition),
                self._table.location(new_partition),
            )
        if partitions_to_overwrite := staging_table.partitions():
            self._table.replace(partitions_to_overwrite, staging_table.read())
        filesystem.make_folder(self._spark, f"{self._path}/_applied/{marker_name}")
