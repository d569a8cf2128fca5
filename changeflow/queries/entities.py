"""Reports on the entities referenced by historical events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.analytics import entities, networks, sketches
from changeflow.operators.entities import (
    get_latest_cache_entries,
    extract_entity_text,
    join_entities,
    with_entity_id,
)
from changeflow.sources.datasets import Dataset


def entity_left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join events to cached entity text without calling the entity service."""
    dataset = Dataset(spark, data_dir)
    meta_id = F.col("meta.id").alias("meta_id")
    events = with_entity_id(dataset.history()).select(
        "message_key", meta_id, "wiki", "qid"
    )
    return join_entities(
        events, get_latest_cache_entries(dataset.entity_cache()).drop("fetched_at")
    )


def label_as_of_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each entity event to the label known as of its event time (point-in-time join)."""
    dataset = Dataset(spark, data_dir)
    return entities.labels_as_of_events(dataset.history(), dataset.entity_cache())


def top_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 entities by event count, with their labels."""
    dataset = Dataset(spark, data_dir)
    return entities.top_entities(dataset.history(), dataset.entity_records())


def trending_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five entities with the largest increase in activity for each hour."""
    dataset = Dataset(spark, data_dir)
    return entities.trending_entities(
        dataset.history(), extract_entity_text(dataset.entity_records())
    )


def enrichment_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per wiki how many events can be enriched with a label, and why the others cannot."""
    dataset = Dataset(spark, data_dir)
    return entities.enrichment_coverage(
        dataset.history(), extract_entity_text(dataset.entity_records())
    )


def entity_id_false_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pages whose URL is a false-positive entity match, with the incorrect label assigned."""
    dataset = Dataset(spark, data_dir)
    return entities.false_id_matches(dataset.history(), dataset.entity_records())


def entity_label_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each language's label coverage, and the coverage it adds as a fallback for English."""
    dataset = Dataset(spark, data_dir)
    return entities.label_language_reach(dataset.history(), dataset.entity_records())


def entity_mention_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each entity's PageRank from the mentions in edit summaries."""
    dataset = Dataset(spark, data_dir)
    return networks.entity_mention_rank(
        dataset.history(), extract_entity_text(dataset.entity_records())
    )


def approx_rolling_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct entities over the trailing day for each hour, for cache sizing."""
    return sketches.rolling_entities(Dataset(spark, data_dir).history())
