"""SparkSession factory with the recommended settings for this library's jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# These settings do not affect results, apart from the time zone used to display timestamps.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even when an aggregation on the same key follows.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the legacy default, this encoding has statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Micro-batches reuse the same generated classes, which exceed the default cache size.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Row counts of materialized results arrive as listener events, which a full queue would drop.
    "spark.scheduler.listenerbus.eventqueue.capacity": "100000",
    # Recording the call site of every column expression slows down each micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession; ``settings`` override the recommended defaults."""
    conf = {"spark.app.name": "changeflow", **RECOMMENDED_SETTINGS, **(settings or {})}
    return SparkSession.builder.config(map=conf).getOrCreate()
