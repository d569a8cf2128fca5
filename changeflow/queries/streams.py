"""Stateful streaming jobs, each run to completion over the full message log."""

from pyspark.sql import DataFrame, SparkSession

from changeflow.operators.parse import POSITION_COLUMNS
from changeflow.sources.datasets import Dataset
from changeflow.sources.scratch import create_scratch_folder
from changeflow.streaming.bot_floods import BotFloodAlerts
from changeflow.streaming.bursts import PageBurstAlerts
from changeflow.streaming.dedup import RedeliveryFilter
from changeflow.streaming.deletions import ShortLivedPages
from changeflow.streaming.gold import FinalWindowCounts, GoldUpsert
from changeflow.streaming.log_scan import LogScan
from changeflow.streaming.replay import OrderedReplay
from changeflow.streaming.sessions import EditorSessions


def message_stream_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offsets and volume read from each partition."""
    job = LogScan(spark, create_scratch_folder(spark))
    job.drain(Dataset(spark, data_dir).message_stream())
    return job.read()


def stream_watermark_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the finalized window counts, using a ten-minute watermark."""
    job = FinalWindowCounts(spark, create_scratch_folder(spark))
    OrderedReplay(spark, job).drain(Dataset(spark, data_dir).message_backlog())
    return job.read()


def stream_gold_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current window counts, including late events and deduplicating redeliveries."""
    job = GoldUpsert(spark, create_scratch_folder(spark))
    job.drain(Dataset(spark, data_dir).message_stream())
    return job.read()


def stream_dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate messages by dropping events already seen within the last hour."""
    job = RedeliveryFilter(
        spark, create_scratch_folder(spark), fields=["wiki", "timestamp"]
    )
    OrderedReplay(spark, job).drain(Dataset(spark, data_dir).message_backlog())
    return job.read().select(*POSITION_COLUMNS, "meta_id", "wiki", "timestamp")


def stream_editor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each account's events with a 30-minute inactivity gap."""
    job = EditorSessions(spark, create_scratch_folder(spark))
    job.drain(Dataset(spark, data_dir).message_stream())
    return job.read()


def stream_new_page_deletions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pages deleted within an hour of their creation."""
    job = ShortLivedPages(spark, create_scratch_folder(spark))
    job.drain(Dataset(spark, data_dir).message_stream())
    return job.read()


def stream_bot_share_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the windows in which a wiki had ten or more events, at least 80% of them by bots."""
    job = BotFloodAlerts(spark, create_scratch_folder(spark))
    job.drain(Dataset(spark, data_dir).message_stream())
    return job.read()


def stream_page_burst_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert when three people edit a page within five minutes, at most once per hour per page."""
    job = PageBurstAlerts(spark, create_scratch_folder(spark))
    OrderedReplay(spark, job).drain(Dataset(spark, data_dir).message_backlog())
    return job.read()
