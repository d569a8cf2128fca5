"""Queries for entity id extraction, entity lookups and lookup caching."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.analytics import lookups
from changeflow.functions.entities import parse_requested_ids
from changeflow.operators import entities, lookup, responses
from changeflow.operators.columns import add_missing_columns
from changeflow.operators.parse import (
    POSITION_COLUMNS,
    parse_entity_ids,
    parse_fields,
    parse_valid_ids,
)
from changeflow.plans.dimension import EntityDimension
from changeflow.schemas import ENTITY_SCHEMA
from changeflow.sources.datasets import Dataset
from changeflow.sources.entity_service import SnapshotService
from changeflow.sources.partitioned import Partitioning, overwrite_table
from changeflow.sources.scratch import (
    materialize,
    materialize_with_count,
    create_scratch_folder,
)
from changeflow.sources.service_client import LookupSettings

# A snapshot supports a much higher request rate than the live service allows.
SNAPSHOT_SETTINGS = LookupSettings(requests_per_second=1000, connections=2)


def entity_id_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's page URL and the entity id extracted from it."""
    urls_df = parse_fields(
        Dataset(spark, data_dir).messages(), ["title_url"], keep=POSITION_COLUMNS
    )
    return entities.with_entity_id(urls_df)


def usable_entity_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages that have a valid entity id."""
    return parse_valid_ids(Dataset(spark, data_dir).messages(), POSITION_COLUMNS)


def distinct_entity_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct entity ids in the messages."""
    return parse_valid_ids(Dataset(spark, data_dir).messages()).distinct()


def entity_id_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages with an entity id and distinct ids, to estimate lookup volume."""
    return entities.count_ids(parse_entity_ids(Dataset(spark, data_dir).messages()))


def null_padding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages without an entity id, padded with nulls to match the enriched schema."""
    ids_df = parse_entity_ids(Dataset(spark, data_dir).messages(), POSITION_COLUMNS)
    return add_missing_columns(
        ids_df.where(F.col("qid").isNull() | (F.col("qid") == "")), ENTITY_SCHEMA
    )


def enrich_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each message with a label and description from the entity service."""
    dataset = Dataset(spark, data_dir)
    return lookup.enrich(
        parse_entity_ids(dataset.messages(), POSITION_COLUMNS), dataset.entity_service()
    )


def lookup_request_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store batched lookup requests for the history's ids and return each id with its request."""
    ids_df = entities.get_distinct_ids(
        entities.with_entity_id(Dataset(spark, data_dir).history())
    )
    batches_df = lookup.build_request_batches(*materialize_with_count(ids_df))
    requests_df = overwrite_table(
        batches_df, create_scratch_folder(spark), Partitioning.whole()
    )
    parsed_df = requests_df.withColumn("ids", parse_requested_ids(F.col("ids")))
    request_size = F.array_size("ids").cast("long").alias("request_size")
    return parsed_df.select(F.explode("ids").alias("qid"), "request_no", request_size)


def lookup_batched_fetch(
    spark: SparkSession, data_dir: str, settings: LookupSettings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Fetch entity text for every id in the history or messages, using rate-limited requests."""
    dataset = Dataset(spark, data_dir)
    history_ids_df = entities.with_entity_id(dataset.history()).select("qid")
    ids_df = entities.get_distinct_ids(
        history_ids_df.unionByName(parse_valid_ids(dataset.messages()))
    )
    service = SnapshotService(dataset.entity_records(), settings, rate_limited=True)
    return lookup.lookup(ids_df, service)


def entity_response_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each entity's English label and description from the successful logged responses."""
    entities_df = responses.extract_response_entities(
        Dataset(spark, data_dir).lookup_responses()
    )
    return entities_df.select("request_id", "qid", "label", "desc")


def lookup_failure_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome for each id in each logged request, with null entity text on failure."""
    outcomes_df = responses.get_request_outcomes(
        Dataset(spark, data_dir).lookup_responses()
    )
    return outcomes_df.select("request_id", "qid", "outcome", "label", "desc")


def lookup_cache_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch the messages' uncached entity ids and return the updated entity dimension."""
    dataset = Dataset(spark, data_dir)
    dimension = _dimension_from_cache(dataset)
    dimension.fetch_unknown(parse_valid_ids(dataset.messages()).distinct(), "messages")
    return dimension.read().select("qid", "label", "desc", "origin")


def entity_cache_revalidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refetch entries that had expired as of the last cache write, and report the changes."""
    dataset = Dataset(spark, data_dir)
    (last_fetched_micros,) = (
        dataset.entity_cache().agg(F.unix_micros(F.max("fetched_at"))).first()
    )
    as_of = F.timestamp_micros(F.lit(last_fetched_micros).cast("long"))
    return _dimension_from_cache(dataset).revalidate(as_of, "revalidation")


def entity_label_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return a versioned dimension that tracks each entity's text over time."""
    versions_df = lookups.label_history(Dataset(spark, data_dir).lookup_responses())
    return overwrite_table(
        versions_df, create_scratch_folder(spark), Partitioning.whole()
    )


def lookup_service_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entity service's hourly load, failures and response times."""
    return lookups.service_health(Dataset(spark, data_dir).lookup_responses())


def lookup_retry_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids that need a retry because their latest lookup failed."""
    return lookups.retry_queue(Dataset(spark, data_dir).lookup_responses())


def lookup_retry_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retry ids whose latest lookup failed and return them joined to the updated dimension."""
    dataset = Dataset(spark, data_dir)
    retry_df = materialize(
        lookups.retry_queue(dataset.lookup_responses()).select("qid", "failures")
    )
    dimension = _dimension_from_cache(dataset)
    dimension.fetch(retry_df, "repair")
    return retry_df.join(dimension.read().drop("fetched_at"), "qid", "left")


def lookup_cache_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many requests a persistent cache would save for an hourly ingest."""
    return lookups.cache_savings(Dataset(spark, data_dir).messages())


def _dimension_from_cache(dataset: Dataset) -> EntityDimension:
    dimension = EntityDimension(
        dataset.spark, create_scratch_folder(dataset.spark), dataset.entity_service()
    )
    dimension.import_cache(dataset.entity_cache())
    return dimension
