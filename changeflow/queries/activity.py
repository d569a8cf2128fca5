"""Reports on historical event activity by time, wiki, domain and page."""

from pyspark.sql import DataFrame, SparkSession

from changeflow.analytics import activity, sketches
from changeflow.sources.datasets import Dataset


def activity_by_wiki(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each wiki's dashboard total, inflated by window overlap, with its actual count."""
    return activity.activity_by_wiki(Dataset(spark, data_dir).history())


def events_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual event counts per minute, with trailing-hour and running totals."""
    return activity.events_per_minute(Dataset(spark, data_dir).history())


def activity_by_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per hostname, broken down by type."""
    return activity.activity_by_domain(Dataset(spark, data_dir).history())


def bot_share_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each wiki's bot and human events by hour of the day."""
    return activity.bot_share_by_hour(Dataset(spark, data_dir).history())


def activity_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events and editors for every combination of dashboard filters."""
    return activity.activity_cube(Dataset(spark, data_dir).history())


def top_wikis_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most active wikis in each sliding window."""
    return activity.top_wikis_per_window(Dataset(spark, data_dir).history())


def wiki_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each wiki's day-over-day growth and rank."""
    return activity.wiki_daily_trend(Dataset(spark, data_dir).history())


def activity_spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hours in which a wiki's event rate exceeded four times that of the preceding day."""
    return activity.activity_spikes(Dataset(spark, data_dir).history())


def approx_heavy_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pages with a large share of all events (heavy hitters) without counting every page."""
    return sketches.heavy_hitter_pages(Dataset(spark, data_dir).history())
