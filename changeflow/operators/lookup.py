"""Resolve entity ids through batched requests to the entity service.

Entity text has three states: a value, ``''`` if the entity was returned without text in the
requested language, and null if it was not returned. Error messages are never stored as text.
"""

import logging
from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changeflow.functions.clock import period_index
from changeflow.functions.entities import ID_SEPARATOR
from changeflow.operators.columns import add_missing_columns
from changeflow.operators.entities import (
    get_distinct_ids,
    join_entities,
    filter_valid_ids,
)
from changeflow.schemas import ENTITY_SCHEMA
from changeflow.sources.entity_service import EntityService
from changeflow.sources.scratch import materialize_with_count, materialize_with_metric
from changeflow.sources.service_client import MAX_IDS_PER_REQUEST

# Only a shard's last batch can be partial, so at most one request in 200 is wasted.
_REQUESTS_PER_SHARD = 200


def build_request_batches(
    ids: DataFrame, id_count: int, batch_size: int = MAX_IDS_PER_REQUEST
) -> DataFrame:
    """Batch ``id_count`` distinct ids into ``(request_no, ids)`` rows of up to ``batch_size`` ids.

    Ids are numbered within hash shards. The shard count scales with ``id_count``, so a task sorts
    only a few thousand ids at a time. The same ids always produce the same requests.
    """
    shard_count = max(1, ceil(id_count / (batch_size * _REQUESTS_PER_SHARD)))
    index_in_shard = F.row_number().over(Window.partitionBy("shard").orderBy("qid")) - 1
    return (
        ids.withColumn("shard", F.pmod(F.xxhash64("qid"), shard_count))
        .withColumn("turn", period_index(index_in_shard, batch_size))
        .groupBy("shard", "turn")
        .agg(
            F.array_join(F.sort_array(F.collect_list("qid")), ID_SEPARATOR).alias("ids")
        )
        .select(
            (F.col("turn") * shard_count + F.col("shard")).alias("request_no"), "ids"
        )
    )


def lookup(ids: DataFrame, service: EntityService) -> DataFrame:
    """Eagerly look up distinct ids and return one ``(qid, label, desc)`` row each, found or not.

    The result is materialized, so reusing it or losing an executor does not repeat the requests.
    The service is not called if there are no ids. Ids that are null, empty or contain the id
    separator are dropped, since a request would not read them as exactly one id.
    """
    return lookup_with_count(ids, service)[0]


def lookup_with_count(ids: DataFrame, service: EntityService) -> tuple[DataFrame, int]:
    """Return the ``lookup`` result and the number of ids requested from the service."""
    valid_ids = filter_valid_ids(ids).where(~F.col("qid").contains(ID_SEPARATOR))
    ids, id_count = materialize_with_count(valid_ids.select("qid"))
    if id_count == 0:
        return add_missing_columns(ids, ENTITY_SCHEMA).limit(0), 0
    requests = build_request_batches(ids, id_count, service.settings.ids_per_request)
    has_failed = ~F.col("outcome").isin("ok", "not_returned")
    results, failed_count = materialize_with_metric(
        ids.join(service.answer(requests), "qid", "left"), F.count_if(has_failed)
    )
    if failed_count:
        logging.getLogger(__name__).warning(
            "Requests failed for %d of %d ids", failed_count, id_count
        )
    return results.drop("outcome"), id_count


def enrich(events: DataFrame, service: EntityService) -> DataFrame:
    """Add ``label`` and ``desc`` to events with a ``qid`` column, looking up each id once."""
    return join_entities(events, lookup(get_distinct_ids(events), service))
