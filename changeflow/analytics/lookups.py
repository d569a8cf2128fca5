"""Reports on entity lookups: label history, service health, retries and cache savings."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changeflow.functions.clock import HOUR, floor_time, period_index
from changeflow.functions.entities import HTTP_OK, ID_SEPARATOR, parse_requested_ids
from changeflow.functions.events import sum_columns
from changeflow.functions.text import split_non_empty
from changeflow.operators.joins import join_on_keys
from changeflow.operators.ordered import MAX_UNBLOCKED_ROWS, BlockedOrder
from changeflow.operators.parse import parse_valid_ids
from changeflow.operators.responses import (
    extract_response_entities,
    parse_response_bodies,
)
from changeflow.sources.scratch import materialize
from changeflow.sources.service_client import MAX_IDS_PER_REQUEST

HTTP_TOO_MANY_REQUESTS = 429


def label_history(
    responses: DataFrame, max_unblocked_rows: int = MAX_UNBLOCKED_ROWS
) -> DataFrame:
    """Build an SCD Type 2 dimension with one row per version of an entity's text."""
    text = F.struct("label", "desc").alias("text")
    observations = materialize(
        extract_response_entities(responses).select("qid", _request_sort_key(), text)
    )
    order = BlockedOrder(
        ["qid"], period_index(F.unix_seconds("request.at"), HOUR), ["request"]
    )
    return order.where_needed(observations, _build_versions, max_unblocked_rows)


def _build_versions(observations: DataFrame, order: BlockedOrder) -> DataFrame:
    with_previous = order.preceding_max(
        observations, F.struct("request", "text"), "previous"
    )
    is_change = ~F.col("text").eqNullSafe(F.col("previous.text"))
    with_change_flag = with_previous.withColumn("is_change", is_change).drop("previous")
    versioned = order.running_sum(
        with_change_flag, F.col("is_change").cast("int"), "version"
    )

    # Copy each version's first observation to the previous version to set its valid_to.
    max_version_offset = F.when(
        F.col("is_change") & (F.col("version") > 1), 1
    ).otherwise(0)
    is_original_row = F.col("step") == 0
    return (
        versioned.withColumn(
            "step", F.explode(F.sequence(F.lit(0), max_version_offset))
        )
        .groupBy("qid", (F.col("version") - F.col("step")).alias("version"))
        .agg(
            F.max(F.when(is_original_row, F.col("text.label"))).alias("label"),
            F.max(F.when(is_original_row, F.col("text.desc"))).alias("desc"),
            F.min("request.at").alias("valid_from"),
            F.max(F.when(~is_original_row, F.col("request.at"))).alias("valid_to"),
            F.count_if(is_original_row).alias("observations"),
        )
    )


def service_health(responses: DataFrame) -> DataFrame:
    """Count hourly requests by outcome and compute their exact p95 latency."""
    status = F.col("status_code")
    has_answers = F.col("answers").isNotNull()
    metrics = {
        "requests": F.count("*"),
        "ids_asked": F.sum(F.array_size(split_non_empty(F.col("ids"), ID_SEPARATOR))),
        "timeouts": F.count_if(status.isNull()),
        "throttled": F.count_if(status == HTTP_TOO_MANY_REQUESTS),
        "other_errors": F.count_if(~status.isin(HTTP_OK, HTTP_TOO_MANY_REQUESTS)),
        "bad_bodies": F.count_if((status == HTTP_OK) & ~has_answers),
        "succeeded": F.count_if(has_answers),
    }
    # Only the histogram is sorted, so sort cost scales with distinct latencies, not request count.
    histogram = (
        parse_response_bodies(responses)
        .groupBy(
            floor_time(F.col("requested_at"), HOUR).alias("hour_start"), "elapsed_ms"
        )
        .agg(
            F.count("elapsed_ms").alias("timed"),
            *[expr.alias(name) for name, expr in metrics.items()]
        )
    )
    hour_window = Window.partitionBy("hour_start")
    cumulative_count = F.sum("timed").over(hour_window.orderBy("elapsed_ms"))
    is_in_tail = 100 * cumulative_count >= 95 * F.sum("timed").over(hour_window)
    return (
        histogram.withColumn(
            "tail_ms", F.when(is_in_tail, F.col("elapsed_ms").cast("long"))
        )
        .groupBy("hour_start")
        .agg(*sum_columns(*metrics), F.min("tail_ms").alias("p95_ms"))
    )


def retry_queue(responses: DataFrame) -> DataFrame:
    """Return IDs whose latest lookup failed, with the failure count since their last success."""
    attempts = materialize(
        parse_response_bodies(responses)
        .withColumn("answered", F.map_keys("answers"))
        .select(
            _request_sort_key(),
            "answered",
            F.explode(parse_requested_ids(F.col("ids"))).alias("qid"),
        )
        .select(
            "qid",
            "request",
            F.array_contains("answered", F.col("qid")).alias("is_success"),
        )
    )
    latest_successes = (
        attempts.where("is_success")
        .groupBy("qid")
        .agg(F.max("request").alias("success"))
    )
    failures = attempts.where(~F.col("is_success").eqNullSafe(True))
    return (
        join_on_keys(failures, latest_successes, ["qid"], "left")
        .where(F.col("success").isNull() | (F.col("request") > F.col("success")))
        .groupBy("qid")
        .agg(
            F.count("*").alias("failures"),
            F.max("request.at").alias("last_attempt_at"),
            F.max("success.at").alias("last_success_at"),
        )
    )


def cache_savings(
    messages: DataFrame, ids_per_request: int = MAX_IDS_PER_REQUEST
) -> DataFrame:
    """Count the requests each hourly ingest batch needs with and without a persistent lookup cache.

    Each ID's distinct hours are collected into one array, bounded by the log's time range.
    """
    hour = floor_time(F.col("broker_time"), HOUR).alias("hour_start")
    return (
        parse_valid_ids(messages, keep=[hour])
        .groupBy("qid")
        .agg(F.sort_array(F.collect_set("hour_start")).alias("hours"))
        .select(F.posexplode("hours").alias("earlier_hours", "hour_start"))
        .groupBy("hour_start")
        .agg(
            F.count("*").alias("id_count"),
            F.count_if(F.col("earlier_hours") == 0).alias("new_ids"),
        )
        .withColumns(
            {
                "requests_uncached": F.ceil(F.col("id_count") / ids_per_request),
                "requests_cached": F.ceil(F.col("new_ids") / ids_per_request),
            }
        )
    )


def _request_sort_key() -> Column:
    """Return a struct that sorts requests by timestamp, then by request ID."""
    return F.struct(F.col("requested_at").alias("at"), "request_id").alias("request")
