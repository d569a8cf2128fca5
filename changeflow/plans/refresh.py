"""The scheduled refresh pipeline. Each stage starts only after the previous one has succeeded."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from changeflow.analytics.dashboard import all_reports
from changeflow.operators.windows import TimeWindowSpec
from changeflow.plans.dimension import EntityDimension
from changeflow.plans.gold import GoldTable, IncrementalGold, build_gold, get_gold_table
from changeflow.schemas import GOLD_SCHEMA, PAYLOAD_SCHEMA, SILVER_SCHEMA
from changeflow.sources.entity_service import EntityService
from changeflow.sources.messages import MessageLog
from changeflow.sources.partitioned import WriteMode
from changeflow.sources.tables import CatalogTable, FolderTable, Table, create_namespace
from changeflow.streaming.ingest import SilverIngest
from changeflow.streaming.relay import FeedRelay
from changeflow.streaming.replay import OrderedReplay

GoldMode = Literal[WriteMode, "incremental"]


@dataclass(frozen=True)
class Warehouse:
    """The silver and gold tables, with their streaming checkpoints and build configuration.

    When ``gold_mode`` is ``overwrite`` or ``append``, every run aggregates all of silver. With
    ``incremental``, a run reads only new batches, so its cost does not grow with the history; set
    ``incremental_gold_name`` to register the result as an external SQL table. ``keep``,
    ``payload``, ``rejected`` and ``fetch_once`` are passed to ``SilverIngest``.
    """

    spark: SparkSession
    silver: Table
    gold: GoldTable | IncrementalGold
    progress_folder: str
    entities: EntityService | EntityDimension
    windows: TimeWindowSpec = TimeWindowSpec()
    gold_mode: GoldMode = "overwrite"
    keep: Sequence[str] = ()
    payload: StructType = PAYLOAD_SCHEMA
    rejected: Table | None = None
    incremental_gold_name: str | None = None
    fetch_once: bool = False

    @classmethod
    def in_folder(
        cls,
        spark: SparkSession,
        folder: str,
        entities: EntityService | EntityDimension,
        windows: TimeWindowSpec = TimeWindowSpec(),
        gold_mode: GoldMode = "overwrite",
    ) -> Self:
        """Create a warehouse of Parquet tables under a single folder."""
        silver = FolderTable(spark, f"{folder}/silver", SILVER_SCHEMA)
        if gold_mode == "incremental":
            # Counts for different window specs cannot be merged, so each spec has its own table.
            table_name = f"gold_{windows.size_seconds}s_every_{windows.slide_seconds}s"
            gold = IncrementalGold(spark, f"{folder}/{table_name}")
        else:
            gold = get_gold_table(spark, f"{folder}/gold")
        return cls(
            spark, silver, gold, f"{folder}/progress", entities, windows, gold_mode
        )

    @classmethod
    def in_catalog(
        cls,
        spark: SparkSession,
        namespace: str,
        progress_folder: str,
        entities: EntityService | EntityDimension,
        silver_name: str = "silver",
        gold_name: str = "gold",
        location: str | None = None,
    ) -> Self:
        """Create a warehouse of catalog tables at ``location``, or at Spark's default location."""
        create_namespace(spark, namespace, location)
        silver = CatalogTable(spark, f"{namespace}.{silver_name}", SILVER_SCHEMA)
        gold = CatalogTable(spark, f"{namespace}.{gold_name}", GOLD_SCHEMA)
        return cls(spark, silver, gold, progress_folder, entities)

    def ingest_job(self) -> SilverIngest:
        """Create the job that appends unprocessed messages to silver."""
        return SilverIngest(
            f"{self.progress_folder}/ingest",
            self.silver,
            self.entities,
            self.keep,
            self.payload,
            self.rejected,
            self.fetch_once,
        )

    def update_gold(self) -> DataFrame:
        """Update gold from the silver table and return it."""
        if isinstance(self.gold, IncrementalGold):
            self.gold.catch_up(self.silver, self.windows)
            if self.incremental_gold_name is not None:
                self.gold.publish_as(self.incremental_gold_name)
            return self.gold.read()
        return build_gold(self.silver.read(), self.gold, self.windows, self.gold_mode)

    def refresh(self, messages: DataFrame) -> DataFrame:
        """Ingest, then update and return gold. A failed ingest raises and leaves gold unchanged."""
        self.ingest_job().drain(messages)
        return self.update_gold()

    def refresh_from_feed(self, feed: DataFrame, log: MessageLog) -> DataFrame:
        """Relay a backlog of feed lines to the log, refresh from it and return the reports."""
        relay = FeedRelay(self.spark, f"{self.progress_folder}/relay", log)
        OrderedReplay(self.spark, relay).drain(feed)
        return all_reports(self.refresh(log.stream()))
