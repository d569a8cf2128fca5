"""Load a deployment's settings file and build the sources, tables and jobs it configures."""

import inspect
import os
import tomllib
from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from pathlib import Path
from typing import Protocol, Self, get_args

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from changeflow.operators.frames import CAPTURE_SECONDS
from changeflow.operators.parse import infer_schema_from_example
from changeflow.operators.windows import TimeWindowSpec
from changeflow.plans.dimension import MAX_AGE_SECONDS, EntityDimension
from changeflow.plans.refresh import GoldMode, Warehouse
from changeflow.schemas import (
    ENTITY_RECORD_SCHEMA,
    FEED_LINE_SCHEMA,
    GOLD_SCHEMA,
    MESSAGE_SCHEMA,
    PAYLOAD_SCHEMA,
    SILVER_SCHEMA,
)
from changeflow.sources.captures import stream_capture_text
from changeflow.sources.entity_service import (
    EntityService,
    RemoteService,
    SnapshotService,
)
from changeflow.sources.evolution import merge_schemas
from changeflow.sources.file_stream import UNLIMITED_BATCH_OPTIONS, stream_parquet
from changeflow.sources.messages import FileLog, KafkaLog, MessageLog
from changeflow.sources.service_client import LookupSettings
from changeflow.sources.tables import CatalogTable, FolderTable
from changeflow.streaming.bot_floods import BotFloodAlerts
from changeflow.streaming.bursts import PageBurstAlerts
from changeflow.streaming.dedup import RedeliveryFilter
from changeflow.streaming.deletions import ShortLivedPages
from changeflow.streaming.gold import FinalWindowCounts, GoldUpsert
from changeflow.streaming.ingest import CAPTURED_EVENT_SCHEMA, CaptureIngest
from changeflow.streaming.log_scan import LogScan
from changeflow.streaming.relay import CaptureRelay, FeedRelay
from changeflow.streaming.replay import BATCH_ROWS, OrderedReplay
from changeflow.streaming.sessions import EditorSessions

# Jobs that consume the message log alongside ingestion, keyed by their name in the settings file.
MONITORS = {
    "offsets": LogScan,
    "first_deliveries": RedeliveryFilter,
    "final_counts": FinalWindowCounts,
    "live_counts": GoldUpsert,
    "sessions": EditorSessions,
    "short_lived_pages": ShortLivedPages,
    "bot_floods": BotFloodAlerts,
    "page_bursts": PageBurstAlerts,
}


class Monitor(Protocol):
    """A streaming job that stores its own results."""

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start consuming a message stream."""

    def read(self) -> DataFrame:
        """Return the current results."""


class SettingsError(ValueError):
    """Raised when the settings file is incomplete or has an invalid key or value."""


@dataclass(frozen=True)
class FeedSection:
    """Feed capture settings: a table of lines under ``path``, or raw text files."""

    path: str | None = None
    capture_seconds: int = CAPTURE_SECONDS
    verbatim: bool = False
    raw_captures: str | None = None


@dataclass(frozen=True)
class LogSection:
    """Message log settings: file-based if ``path`` is set, otherwise Kafka."""

    topic: str
    path: str | None = None
    options: dict[str, str] = field(default_factory=dict, repr=False)


@dataclass(frozen=True)
class IngestSection:
    """Ingestion settings: extra silver columns and whether to quarantine invalid messages."""

    example: str | None = None
    keep: Sequence[str] = ()
    quarantine: bool = False

    def __post_init__(self) -> None:
        if unknown_columns := sorted(set(self.keep) - set(MESSAGE_SCHEMA.names)):
            raise ValueError(f"the envelope has no columns {unknown_columns}")


@dataclass(frozen=True)
class EntitiesSection:
    """Entity text settings: the source, whether to cache resolved ids, and the cache TTL."""

    endpoint: str | None = None
    snapshot: str | None = None
    remember: bool = False
    max_age_seconds: int = MAX_AGE_SECONDS

    def __post_init__(self) -> None:
        if (self.endpoint is None) == (self.snapshot is None):
            raise ValueError("give either endpoint or snapshot")


@dataclass(frozen=True)
class TablesSection:
    """Storage settings: ``folder`` holds checkpoints, plus silver and gold if not in a catalog."""

    folder: str
    silver: str | None = None
    gold: str | None = None
    format: str = "parquet"
    gold_mode: GoldMode = "overwrite"

    def __post_init__(self) -> None:
        if self.gold_mode not in get_args(GoldMode):
            raise ValueError(f"gold_mode must be one of {get_args(GoldMode)}")
        if self.gold_mode == "incremental" and self.format != "parquet":
            raise ValueError("incremental gold needs the format to be parquet")


@dataclass(frozen=True)
class ReplaySection:
    """Replay settings: rows per batch for jobs that sort their backlog before processing it."""

    batch_rows: int = BATCH_ROWS

    def __post_init__(self) -> None:
        if self.batch_rows < 1:
            raise ValueError("batch_rows must be positive")


def _parse_monitors_section(**monitors: dict) -> dict[str, dict]:
    """Validate and return monitor settings; each must be a job parameter with a numeric default."""
    for name, settings in monitors.items():
        if name not in MONITORS:
            raise ValueError(f"unknown monitor {name}")
        parameters = inspect.signature(MONITORS[name]).parameters.values()
        allowed_keys = {
            param.name for param in parameters if isinstance(param.default, int | float)
        }
        if unknown_keys := sorted(set(settings) - allowed_keys):
            raise ValueError(f"{name} has no settings {unknown_keys}")
    return monitors


_SECTIONS = {
    "spark": dict,
    "feed": FeedSection,
    "log": LogSection,
    "ingest": IngestSection,
    "entities": EntitiesSection,
    "lookup": LookupSettings,
    "tables": TablesSection,
    "windows": TimeWindowSpec,
    "replay": ReplaySection,
    "monitors": _parse_monitors_section,
}


@dataclass(frozen=True)
class Deployment:
    """Configuration for a scheduled run, with one attribute per section of the settings file."""

    spark: dict[str, str]
    feed: FeedSection
    log: LogSection
    ingest: IngestSection
    entities: EntitiesSection
    lookup: LookupSettings
    tables: TablesSection
    windows: TimeWindowSpec
    replay: ReplaySection
    monitors: dict[str, dict]

    @classmethod
    def from_file(cls, path: str | Path) -> Self:
        """Load and validate a TOML file, failing fast before any cluster time is spent."""
        try:
            config = tomllib.loads(Path(path).read_text(encoding="utf-8"))
        except (OSError, tomllib.TOMLDecodeError) as error:
            raise SettingsError(f"{path}: {error}") from error
        if unknown_sections := sorted(config.keys() - _SECTIONS.keys()):
            raise SettingsError(f"{path}: unknown sections {unknown_sections}")
        sections = {}
        for name, section_type in _SECTIONS.items():
            try:
                sections[name] = section_type(**config.get(name, {}))
            except (TypeError, ValueError) as error:
                raise SettingsError(f"{path}, section [{name}]: {error}") from error
        return cls(**sections)

    def relay_input(self, spark: SparkSession) -> DataFrame:
        """Return the relay's input stream: feed lines if configured, otherwise raw captures."""
        if self.feed.path is not None:
            return stream_parquet(
                spark, self.feed.path, FEED_LINE_SCHEMA, UNLIMITED_BATCH_OPTIONS
            )
        if self.feed.raw_captures is None:
            raise SettingsError("section [feed] has no path and no raw_captures")
        return self.capture_text(spark)

    def capture_text(self, spark: SparkSession) -> DataFrame:
        """Read the raw capture files as a stream."""
        if self.feed.raw_captures is None:
            raise SettingsError("section [feed] has no raw_captures")
        return stream_capture_text(spark, self.feed.raw_captures)

    def message_log(self, spark: SparkSession) -> MessageLog:
        """Build the log. Options expand environment variables to keep secrets out of the file."""
        options = {
            key: os.path.expandvars(str(value))
            for key, value in self.log.options.items()
        }
        if self.log.path is None:
            return KafkaLog(spark, self.log.topic, options)
        return FileLog(spark, self.log.path, self.log.topic, options)

    def entity_service(self, spark: SparkSession) -> EntityService:
        """Build the entity service from the configured HTTP endpoint or snapshot."""
        if self.entities.endpoint is not None:
            return RemoteService.over_http(self.entities.endpoint, self.lookup)
        snapshot_df = spark.read.schema(ENTITY_RECORD_SCHEMA).parquet(
            self.entities.snapshot
        )
        return SnapshotService(snapshot_df, self.lookup)

    def dimension(self, spark: SparkSession) -> EntityDimension:
        """Return the dimension table that caches entity text."""
        if not self.entities.remember:
            raise SettingsError("section [entities] does not have remember = true")
        return EntityDimension(
            spark, f"{self.tables.folder}/entities", self.entity_service(spark)
        )

    def payload(self, spark: SparkSession) -> StructType:
        """Return the declared payload schema, merged with any fields inferred from the example."""
        if self.ingest.example is None:
            return PAYLOAD_SCHEMA
        try:
            return merge_schemas(
                PAYLOAD_SCHEMA, infer_schema_from_example(spark, self.ingest.example)
            )
        except ValueError as error:
            raise SettingsError(f"the example in section [ingest]: {error}") from error

    def warehouse(self, spark: SparkSession) -> Warehouse:
        """Build the warehouse: its tables and the jobs that populate them."""
        tables = self.tables
        entities = (
            self.dimension(spark)
            if self.entities.remember
            else self.entity_service(spark)
        )
        warehouse = Warehouse.in_folder(
            spark, tables.folder, entities, self.windows, tables.gold_mode
        )
        if tables.silver is not None:
            warehouse = replace(
                warehouse,
                silver=CatalogTable(spark, tables.silver, SILVER_SCHEMA, tables.format),
            )
        if tables.gold_mode == "incremental":
            warehouse = replace(warehouse, incremental_gold_name=tables.gold)
        elif tables.gold is not None:
            warehouse = replace(
                warehouse,
                gold=CatalogTable(spark, tables.gold, GOLD_SCHEMA, tables.format),
            )
        if self.ingest.quarantine:
            warehouse = replace(
                warehouse, rejected=FolderTable(spark, f"{tables.folder}/rejected")
            )
        if self.log.path is None:
            warehouse = replace(warehouse, fetch_once=True)
        return replace(warehouse, keep=self.ingest.keep, payload=self.payload(spark))

    def relay_job(self, spark: SparkSession) -> OrderedReplay | CaptureRelay:
        """Build the job that publishes ``relay_input`` to the message log."""
        feed = self.feed
        log = self.message_log(spark)
        progress_dir = f"{self.tables.folder}/progress"
        if feed.path is None:
            return CaptureRelay(f"{progress_dir}/capture_relay", log, feed.verbatim)
        relay = FeedRelay(
            spark, f"{progress_dir}/relay", log, feed.capture_seconds, feed.verbatim
        )
        return OrderedReplay(spark, relay, self.replay.batch_rows)

    def capture_job(self, spark: SparkSession) -> CaptureIngest:
        """Build the job that parses ``capture_text`` into the ``captured_events`` table."""
        events_table = FolderTable(
            spark, f"{self.tables.folder}/captured_events", CAPTURED_EVENT_SCHEMA
        )
        return CaptureIngest(f"{self.tables.folder}/progress/captures", events_table)

    def monitor(self, spark: SparkSession, name: str) -> Monitor:
        """Build one of the ``MONITORS`` with its settings, plus the window spec if it takes one."""
        job_type = MONITORS[name]
        settings = dict(self.monitors.get(name, {}))
        if "windows" in inspect.signature(job_type).parameters:
            settings["windows"] = self.windows
        job = job_type(spark, f"{self.tables.folder}/monitors/{name}", **settings)
        return OrderedReplay(spark, job, self.replay.batch_rows) if job.order else job

    def monitor_input(self, spark: SparkSession, name: str) -> DataFrame:
        """Return a monitor's input stream, with no batch size limit if it needs ordered replay."""
        log = self.message_log(spark)
        return log.backlog() if MONITORS[name].order else log.stream()
