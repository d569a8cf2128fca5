"""Readers for the input tables in a data folder, each stored as ``<name>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from changeflow import schemas
from changeflow.sources.entity_service import SnapshotService
from changeflow.sources.file_stream import UNLIMITED_BATCH_OPTIONS, stream_parquet


@dataclass(frozen=True)
class Dataset:
    """Reads each table with its declared schema. A table may be one file or a folder of files."""

    spark: SparkSession
    folder: str

    def history(self) -> DataFrame:
        """Read the parsed events from an earlier ingest, which have no entity enrichment."""
        return self._read("change_history", schemas.HISTORY_SCHEMA)

    def messages(self) -> DataFrame:
        """Read the archived message log."""
        return self._read("change_messages", schemas.MESSAGE_SCHEMA)

    def message_stream(self) -> DataFrame:
        """Stream the archived message log, with no guarantee of message order."""
        return stream_parquet(
            self.spark, self._location("change_messages"), schemas.MESSAGE_SCHEMA
        )

    def message_backlog(self) -> DataFrame:
        """Stream the message log as a single micro-batch, to be sorted by ``OrderedReplay``."""
        return self._backlog("change_messages", schemas.MESSAGE_SCHEMA)

    def feed_lines(self) -> DataFrame:
        """Read the captured event feed, one row per line."""
        return self._read("feed_lines", schemas.FEED_LINE_SCHEMA)

    def feed_backlog(self) -> DataFrame:
        """Stream the captured feed as a single micro-batch, to be sorted by ``OrderedReplay``."""
        return self._backlog("feed_lines", schemas.FEED_LINE_SCHEMA)

    def stored_silver(self) -> DataFrame:
        """Read the enriched events written by earlier runs."""
        silver_df = self._read("stored_silver", schemas.STORED_SILVER_SCHEMA)
        return silver_df.withColumnRenamed("schema_uri", "$schema")

    def stored_gold(self) -> DataFrame:
        """Read the window counts written by earlier runs; sum a group's rows to get its total."""
        return self._read("stored_gold", schemas.GOLD_SCHEMA)

    def entity_records(self) -> DataFrame:
        """Read the entity service snapshot, which has one raw record per id."""
        return self._read("entity_records", schemas.ENTITY_RECORD_SCHEMA)

    def entity_service(self) -> SnapshotService:
        """Return an entity service backed by the ``entity_records`` snapshot."""
        return SnapshotService(self.entity_records())

    def entity_cache(self) -> DataFrame:
        """Read the entity text cached by earlier lookups; an id may have multiple rows."""
        return self._read("entity_cache", schemas.ENTITY_CACHE_SCHEMA)

    def lookup_responses(self) -> DataFrame:
        """Read the logged entity service requests and their raw responses."""
        return self._read("lookup_responses", schemas.LOOKUP_RESPONSE_SCHEMA)

    def _location(self, table_name: str) -> str:
        return f"{self.folder}/{table_name}.parquet"

    def _backlog(self, table_name: str, schema: StructType) -> DataFrame:
        return stream_parquet(
            self.spark, self._location(table_name), schema, UNLIMITED_BATCH_OPTIONS
        )

    def _read(self, table_name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self._location(table_name))
