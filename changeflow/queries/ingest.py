"""Silver ingestion and maintenance jobs, plus end-to-end refreshes of gold and the reports."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.analytics import quality
from changeflow.operators.parse import POSITION_COLUMNS, parse_events, parse_fields
from changeflow.plans import silver as silver_jobs
from changeflow.plans.dimension import EntityDimension
from changeflow.plans.pages import PAGE_FIELDS, PageState
from changeflow.plans.refresh import Warehouse
from changeflow.queries.feed import TOPIC
from changeflow.schemas import HISTORY_SCHEMA, SILVER_SCHEMA
from changeflow.sources.datasets import Dataset
from changeflow.sources.messages import FileLog
from changeflow.sources.scratch import cached, create_scratch_folder
from changeflow.sources.tables import FolderTable
from changeflow.streaming.ingest import SilverIngest


def silver_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the message stream into a new silver table and return its main columns."""
    dataset = Dataset(spark, data_dir)
    scratch_dir = create_scratch_folder(spark)
    silver = FolderTable(spark, f"{scratch_dir}/silver", SILVER_SCHEMA)
    SilverIngest(f"{scratch_dir}/ingest", silver, dataset.entity_service()).drain(
        dataset.message_stream()
    )
    payload_columns = [
        "id",
        "wiki",
        "type",
        "bot",
        "timestamp",
        "user",
        "title",
        "title_url",
    ]
    return silver.read().select(
        "message_key", _meta_id(), *payload_columns, "qid", "label", "desc"
    )


def stream_enrich_cached(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich messages from a persistent dimension and return their entity text and its origin."""
    dataset = Dataset(spark, data_dir)
    scratch_dir = create_scratch_folder(spark)
    dimension = EntityDimension(
        spark, f"{scratch_dir}/entities", dataset.entity_service()
    )
    dimension.import_cache(dataset.entity_cache())
    silver = FolderTable(spark, f"{scratch_dir}/silver", SILVER_SCHEMA)
    ingest = SilverIngest(
        f"{scratch_dir}/ingest", silver, dimension, keep=POSITION_COLUMNS
    )
    ingest.drain(dataset.message_stream())
    return ingest.read().select(*POSITION_COLUMNS, "qid", "label", "desc", "origin")


def refresh_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scheduled refresh twice, with no new messages between runs, and return gold."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.in_folder(
        spark, create_scratch_folder(spark), dataset.entity_service()
    )
    warehouse.refresh(dataset.message_stream())
    return warehouse.refresh(dataset.message_stream())


def refresh_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh gold from the archived log, then from the feed, and return it."""
    dataset = Dataset(spark, data_dir)
    scratch_dir = create_scratch_folder(spark)
    warehouse = Warehouse.in_folder(
        spark, scratch_dir, dataset.entity_service(), gold_mode="incremental"
    )
    warehouse.refresh(dataset.message_stream())
    # Each source needs its own checkpoint, while silver and gold are shared.
    feed_warehouse = replace(warehouse, progress_folder=f"{scratch_dir}/feed_progress")
    feed_warehouse.refresh_from_feed(
        dataset.feed_backlog(), FileLog(spark, f"{scratch_dir}/log", TOPIC)
    )
    return warehouse.gold.read()


def feed_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the captured feed through the log, silver and gold, and return the three reports."""
    dataset = Dataset(spark, data_dir)
    scratch_dir = create_scratch_folder(spark)
    warehouse = Warehouse.in_folder(spark, scratch_dir, dataset.entity_service())
    message_log = FileLog(spark, f"{scratch_dir}/log", TOPIC)
    return warehouse.refresh_from_feed(dataset.feed_backlog(), message_log)


def silver_append_evolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append enriched messages to a legacy silver table with schema evolution, and return it."""
    dataset = Dataset(spark, data_dir)
    silver = FolderTable(spark, create_scratch_folder(spark), HISTORY_SCHEMA)
    silver.append(dataset.history(), "history")
    silver_jobs.append_messages(
        dataset.messages(), dataset.entity_service(), silver, "messages"
    )
    added_columns = [
        F.col("$schema").alias("schema_uri"),
        "notify_url",
        "qid",
        "label",
        "desc",
    ]
    return silver.read().select(
        "message_key", _meta_id(), "wiki", "timestamp", *added_columns
    )


def silver_dedup_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the history, merge in new events from the messages, and return the table."""
    dataset = Dataset(spark, data_dir)
    scratch_dir = create_scratch_folder(spark)
    events_table = FolderTable(spark, f"{scratch_dir}/events", HISTORY_SCHEMA)
    unidentified_table = FolderTable(
        spark, f"{scratch_dir}/unidentified", HISTORY_SCHEMA
    )
    silver_jobs.insert_new_events(
        dataset.history(), events_table, unidentified_table, "history"
    )
    with cached(parse_events(dataset.messages())) as parsed_df:
        silver_jobs.insert_new_events(
            parsed_df, events_table, unidentified_table, "messages"
        )
    output_columns = ["origin", "message_key", "timestamp", "wiki", "type", "user"]
    return events_table.read().select(_meta_id(), *output_columns)


def silver_enrich_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the history with entity ids, labels and descriptions, and store the result."""
    dataset = Dataset(spark, data_dir)
    scratch_dir = create_scratch_folder(spark)
    backfilled_df = silver_jobs.backfill_entities(
        dataset.history(), dataset.entity_service(), scratch_dir
    )
    return backfilled_df.select(
        "message_key", _meta_id(), "wiki", "title_url", "qid", "label", "desc"
    )


def silver_compact_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the history by day, dropping exact duplicates; return daily input/output counts."""
    return silver_jobs.compact_by_day(
        Dataset(spark, data_dir).history(), create_scratch_folder(spark)
    )


def page_state_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the history and then the messages, and return each page's latest revision."""
    dataset = Dataset(spark, data_dir)
    page_state = PageState(spark, create_scratch_folder(spark))
    page_state.apply(dataset.history(), "history")
    page_state.apply(parse_fields(dataset.messages(), PAGE_FIELDS), "messages")
    return page_state.read()


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rows and columns of the history table."""
    return Dataset(spark, data_dir).history()


def silver_field_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often the fields used by reports are null or empty, per event type."""
    return quality.field_completeness(Dataset(spark, data_dir).history())


def upstream_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the upstream offset ranges missing from silver."""
    return quality.upstream_offset_gaps(Dataset(spark, data_dir).history())


def feed_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of over five minutes between events, to distinguish outages from low traffic."""
    return quality.feed_silences(Dataset(spark, data_dir).history())


def _meta_id() -> Column:
    return F.col("meta.id").alias("meta_id")
