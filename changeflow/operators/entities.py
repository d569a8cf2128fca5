"""Extract entity ids from events and enrich the events with entity labels and descriptions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.functions.entities import (
    DEFAULT_LANGUAGE,
    ENTITY_ID_PATTERN,
    entity_id,
    parse_record,
    record_text,
)
from changeflow.functions.events import sum_where
from changeflow.functions.text import has_text
from changeflow.operators.columns import with_column_evaluated_once


def with_entity_id(events: DataFrame, pattern: str = ENTITY_ID_PATTERN) -> DataFrame:
    """Add ``qid``, the first entity id in ``title_url``: ``''`` if absent, null for a null URL."""
    return events.withColumn("qid", entity_id(F.col("title_url"), pattern))


def filter_valid_ids(df: DataFrame) -> DataFrame:
    """Return the rows whose ``qid`` is valid for lookup: neither null nor empty."""
    return df.where(has_text(F.col("qid")))


def filter_entity_events(events: DataFrame) -> DataFrame:
    """Return the events that reference an entity, with its ``qid`` added."""
    return filter_valid_ids(with_entity_id(events))


def get_distinct_ids(df: DataFrame) -> DataFrame:
    """Return the distinct valid ``qid`` values."""
    return filter_valid_ids(df).select("qid").distinct()


def count_ids(df: DataFrame) -> DataFrame:
    """Return one row of counts: all rows, rows with null, empty and valid ids, and distinct ids."""
    qid = F.col("qid")
    conditions = {
        "messages": F.lit(True),
        "null_ids": qid.isNull(),
        "empty_ids": qid == "",
        "usable_ids": qid != "",
    }
    totals = [
        sum_where("count", condition).alias(name)
        for name, condition in conditions.items()
    ]
    return (
        df.groupBy("qid").count().agg(*totals, F.count_if(qid != "").alias("id_count"))
    )


def extract_entity_text(
    records: DataFrame, language: str = DEFAULT_LANGUAGE
) -> DataFrame:
    """Extract ``qid``, ``label`` and ``desc`` from each parseable record of a service snapshot."""
    return (
        with_column_evaluated_once(
            records, "record", parse_record(F.col("record_json"), language)
        )
        .where(F.col("record").isNotNull())
        .withColumns(record_text(F.col("record"), language))
        .select("qid", "label", "desc")
    )


def get_latest_cache_entries(cache: DataFrame) -> DataFrame:
    """Return the latest successful lookup for each id in an append-only cache.

    Ties are broken by the greatest label, then the greatest description.
    """
    entry = F.struct("fetched_at", "label", F.col("description").alias("desc"))
    return (
        cache.where(F.col("label").isNotNull())
        .groupBy("qid")
        .agg(F.max(entry).alias("entry"))
        .select("qid", "entry.label", "entry.desc", "entry.fetched_at")
    )


def join_entities(events: DataFrame, entities: DataFrame) -> DataFrame:
    """Left join events to ``entities``, which must be unique by ``qid`` to avoid duplicates.

    Spark broadcasts the entities only while they are small. In a shuffle join, events without an
    id (the majority) are salted by input partition, and adaptive query execution splits the
    skewed partitions of hot ids.
    """
    salt_key = F.concat(F.lit("none "), F.spark_partition_id().cast("string"))
    # A derived join key forces both sides to shuffle for the join, which skew splitting requires.
    id_key = F.concat(F.lit("id "), "qid")
    left_df = events.withColumn(
        "_key", F.when(has_text(F.col("qid")), id_key).otherwise(salt_key)
    )
    right_df = entities.withColumn("_key", id_key).drop("qid")
    return left_df.join(right_df, "_key", "left").drop("_key")
