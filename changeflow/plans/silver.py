"""Batch jobs that load, backfill, deduplicate and compact the silver table of parsed events."""

from collections.abc import Mapping, Sequence
from math import ceil, sqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from changeflow.functions.clock import period_index
from changeflow.functions.events import event_date
from changeflow.operators.entities import join_entities, with_entity_id
from changeflow.operators.joins import join_on_keys
from changeflow.operators.lookup import enrich, lookup_with_count
from changeflow.operators.parse import (
    POSITION_COLUMNS,
    message_key,
    parse_events,
    parse_valid_ids,
    validate,
)
from changeflow.operators.ranking import top_per_group
from changeflow.plans.dimension import EntityDimension, join_dimension_entries
from changeflow.schemas import PAYLOAD_SCHEMA
from changeflow.sources.entity_service import EntityService
from changeflow.sources.partitioned import (
    Partitioning,
    estimate_rows_per_task,
    overwrite_table,
)
from changeflow.sources.scratch import materialize, scratch_scope
from changeflow.sources.tables import Table

# Sort order for deduplication: the first row per event, its earliest delivery, is kept.
_DEDUP_ORDER = ("message_key", "timestamp", "wiki", "type", "user")

# Number of hash buckets used to detect skew caused by heavily duplicated rows.
_COUNT_BUCKETS = 64


def append_messages(
    messages: DataFrame,
    entities: EntityService | EntityDimension,
    silver: Table,
    batch: str,
    keep: Sequence[str] = (),
    payload: StructType = PAYLOAD_SCHEMA,
) -> int:
    """Parse, enrich and append a batch of messages, adding any new columns to the silver schema.

    The messages are scanned twice, once for their ids and once in full. The first pass skips most
    of the parsing, so this is faster than caching parsed events and needs no executor storage.
    Returns the number of ids requested from the entity service.
    """
    ids = parse_valid_ids(messages).distinct()
    events = with_entity_id(parse_events(messages, keep, payload))
    if isinstance(entities, EntityDimension):
        ids = materialize(ids)
        id_count = entities.fetch_unknown(ids, batch)
        # Materialize so the join is planned on the size of these entries, not the whole dimension.
        silver.append(
            join_dimension_entries(events, materialize(entities.find(ids))), batch
        )
    else:
        lookup_results, id_count = lookup_with_count(ids, entities)
        silver.append(join_entities(events, lookup_results), batch)
    return id_count


def backfill_entities(
    events: DataFrame, service: EntityService, path: str
) -> DataFrame:
    """Write and return a copy of the events enriched with ``qid``, ``label`` and ``desc``."""
    return overwrite_table(
        enrich(with_entity_id(events), service), path, _event_date_partitioning()
    )


def quarantine(
    messages: DataFrame, accepted: Table, rejected: Table, batch: str
) -> None:
    """Append parsed valid messages to ``accepted`` and raw invalid ones to ``rejected``.

    Rejected rows include a ``reason``. Each message is parsed and validated once, and both tables
    are written from that result.
    """
    is_rejected = F.col("reason").isNotNull()
    validated = validate(messages).withColumn(
        "value", F.when(is_rejected, F.col("value"))
    )
    with scratch_scope(messages.sparkSession):
        validated = materialize(validated)
        valid_events = validated.where(~is_rejected).select(
            *POSITION_COLUMNS, message_key(), *PAYLOAD_SCHEMA.names
        )
        accepted.append(valid_events, batch)
        rejected.append(
            validated.where(is_rejected).select(*messages.columns, "reason"), batch
        )


def insert_new_events(
    events: DataFrame, target_table: Table, missing_id_table: Table, batch: str
) -> None:
    """Deduplicate events and insert new ones into ``target_table``, with ``batch`` as ``origin``.

    Existing events are never updated. Rows without ``meta.id`` cannot be deduplicated, so they are
    all appended to ``missing_id_table``.
    """
    event_id = F.col("meta.id")
    missing_id_table.append(events.where(event_id.isNull()), batch)

    # The hash is a deterministic tiebreaker for duplicates that differ only in other columns.
    sort_order = [*map(F.asc_nulls_last, _DEDUP_ORDER), F.xxhash64(*events.columns)]
    events_with_id = events.where(event_id.isNotNull()).withColumn(
        "_event_id", event_id
    )
    existing_ids = target_table.read().select(event_id.alias("_event_id"))
    deduplicated = top_per_group(events_with_id, ["_event_id"], sort_order, 1)
    new_events = deduplicated.join(existing_ids, "_event_id", "left_anti")
    target_table.append(
        new_events.select(*events.columns, F.lit(batch).alias("origin")), batch
    )


def compact_by_day(events: DataFrame, path: str) -> DataFrame:
    """Drop exact duplicates, write the events partitioned by date and return daily counts.

    Events without a valid event time go to the null date partition. ``rows_out`` is counted from
    the output files, so the counts also verify the write.
    """
    day = event_date().alias("event_date")
    counts = materialize(events.groupBy(day, _hash_bucket().alias("bucket")).count())
    input_counts = counts.groupBy("event_date").agg(F.sum("count").alias("rows_in"))
    bucket_counts = dict(counts.groupBy("bucket").sum("count").collect())

    partially_deduplicated = _deduplicate_skewed_rows(events, bucket_counts)
    deduplicated = _distinct_by_day(
        partially_deduplicated, input_counts, sum(bucket_counts.values())
    )
    written = overwrite_table(
        deduplicated, path, _event_date_partitioning(), arranged=True
    )

    output_counts = written.groupBy(day).agg(
        F.count("*").alias("rows_out"), F.count_distinct("wiki").alias("wikis")
    )
    return join_on_keys(input_counts, output_counts, ["event_date"], "left")


def _deduplicate_skewed_rows(
    events: DataFrame, bucket_counts: Mapping[int, int]
) -> DataFrame:
    """Deduplicate skewed hash buckets, where one row's duplicates alone could overload a task.

    Such a row pushes its bucket's count beyond the five standard deviations allowed for random
    variation. Usually no bucket is skewed, and the optimizer prunes the second scan.
    """
    mean = sum(bucket_counts.values()) / _COUNT_BUCKETS
    threshold = mean + 5 * sqrt(mean) + estimate_rows_per_task(events)
    is_skewed = _hash_bucket().isin(
        [bucket for bucket, count in bucket_counts.items() if count > threshold]
    )
    return events.where(~is_skewed).unionByName(events.where(is_skewed).distinct())


def _distinct_by_day(events: DataFrame, days: DataFrame, total: int) -> DataFrame:
    """Deduplicate events, add ``event_date`` and repartition for writing in a single shuffle.

    Each date gets a contiguous range of row positions, and the positions are divided evenly among
    tasks, so large dates are split and small ones share a task. A row's position within its date
    is a hash of its content, so duplicates land in the same partition.
    """
    parallelism = events.sparkSession.sparkContext.defaultParallelism
    num_tasks = max(parallelism, ceil(total / estimate_rows_per_task(events)))
    event_columns = [F.col(f"`{name}`") for name in events.columns]

    # One row per date, so this stays small regardless of the number of events.
    day_ranges = days.select(
        F.col("event_date").alias("_day"),
        F.col("rows_in").alias("_length"),
        (F.sum("rows_in").over(Window.orderBy("event_date")) - F.col("rows_in")).alias(
            "_start"
        ),
    )
    dated_events = events.withColumn("_day", event_date())
    position = F.col("_start") + F.pmod(F.xxhash64(*event_columns), "_length")
    # Unlike ``distinct``, a window uses no memory beyond the sort that the write already requires.
    row_number = F.row_number().over(
        Window.partitionBy("_day", "_task", *event_columns).orderBy("_day")
    )
    return (
        join_on_keys(dated_events, F.broadcast(day_ranges), ["_day"], "left")
        .withColumn("_task", period_index(position, total // num_tasks + 1).cast("int"))
        .repartitionById(num_tasks, "_task")
        .withColumn("_copy", row_number)
        .where(F.col("_copy") == 1)
        .withColumn("event_date", F.col("_day"))
        .drop(*day_ranges.columns, "_task", "_copy")
    )


def _hash_bucket() -> Column:
    """Return a hash bucket shared by duplicate rows, using two columns that are cheap to read."""
    return F.pmod(F.hash("timestamp", "message_key"), _COUNT_BUCKETS)


def _event_date_partitioning() -> Partitioning:
    return Partitioning("event_date", event_date())
