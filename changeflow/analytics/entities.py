"""Reports on entity activity and label coverage from the entity service.

Events are aggregated by ID before joining entity text, so a hot key cannot skew the join.
``entities`` has one ``(qid, label, desc)`` row per resolved ID; ``records`` is a raw snapshot of
the service.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changeflow.functions.clock import DAY, HOUR, period_start
from changeflow.functions.entities import (
    DEFAULT_LANGUAGE,
    is_entity_page,
    label_languages,
)
from changeflow.functions.events import (
    event_counts,
    event_period,
    sum_where,
    sum_columns,
)
from changeflow.functions.text import has_text
from changeflow.operators.entities import (
    filter_entity_events,
    extract_entity_text,
    join_entities,
    with_entity_id,
)
from changeflow.operators.ordered import as_of_join
from changeflow.operators.ranking import top_k, top_per_group
from changeflow.operators.windows import filter_timestamped_events
from changeflow.sources.scratch import materialize


def top_entities(events: DataFrame, records: DataFrame, k: int = 100) -> DataFrame:
    """Return the top ``k`` entities by event count, with their text, bot events and editor count."""
    counts = (
        filter_entity_events(events)
        .groupBy("qid")
        .agg(*event_counts(), F.count_distinct("user").alias("editors"))
    )
    ranked_entities = _join_entity_text(
        top_k(counts, [F.desc("event_count"), "qid"], k), records
    )
    metric_cols = ["event_count", "bot_events", "editors"]
    return ranked_entities.select("qid", "position", "label", "desc", *metric_cols)


def trending_entities(events: DataFrame, entities: DataFrame, k: int = 5) -> DataFrame:
    """Return each hour's top ``k`` entities by hour-over-hour increase in event count."""
    previous_hour_window = (
        Window.partitionBy("qid").orderBy("hour").rangeBetween(-1, -1)
    )
    increase = F.col("event_count") - F.col("previous_count")
    trending = (
        filter_entity_events(filter_timestamped_events(events))
        .groupBy("qid", event_period(HOUR).alias("hour"))
        .agg(F.count("*").alias("event_count"))
        .withColumn(
            "previous_count",
            F.coalesce(F.max("event_count").over(previous_hour_window), F.lit(0)),
        )
        .where(increase > 0)
    )
    return join_entities(
        top_per_group(trending, ["hour"], [increase.desc(), "qid"], k), entities
    ).select(
        period_start(F.col("hour"), HOUR).alias("hour_start"),
        "qid",
        "position",
        "label",
        "event_count",
        "previous_count",
    )


def enrichment_coverage(events: DataFrame, entities: DataFrame) -> DataFrame:
    """Compute label coverage per wiki, with unlabelled events broken down by reason."""
    label = F.col("label")
    has_id = has_text(F.col("qid"))
    outcomes = {
        "no_id": ~has_id,
        "unresolved": has_id & label.isNull(),
        "no_english": label == "",
        "labelled": label != "",
    }
    return (
        join_entities(with_entity_id(events).groupBy("wiki", "qid").count(), entities)
        .groupBy("wiki")
        .agg(
            F.sum("count").alias("event_count"),
            *[
                sum_where("count", condition).alias(name)
                for name, condition in outcomes.items()
            ],
        )
        .withColumn(
            "coverage", F.try_divide("labelled", F.col("event_count") - F.col("no_id"))
        )
    )


def false_id_matches(events: DataFrame, records: DataFrame) -> DataFrame:
    """Find false-positive ID matches in URLs like ``/FAQ2024``, with the wrongly assigned label."""
    pages = (
        filter_entity_events(events)
        .where(~is_entity_page(F.col("title_url")))
        .groupBy("wiki", "title_url", "qid")
        .agg(F.count("*").alias("event_count"))
    )
    return _join_entity_text(pages, records).select(
        "wiki", "title_url", "qid", "label", "event_count"
    )


def label_language_reach(
    events: DataFrame, records: DataFrame, main_language: str = DEFAULT_LANGUAGE
) -> DataFrame:
    """For each label language, count entities, events and events lacking a main-language label."""
    counts = (
        filter_entity_events(events)
        .groupBy("qid")
        .agg(F.count("*").alias("event_count"))
    )
    has_main_label = F.array_contains("languages", main_language)
    return (
        counts.join(records, "qid")
        .select("event_count", label_languages(F.col("record_json")).alias("languages"))
        .withColumn(
            "fallback_events", F.when(has_main_label, 0).otherwise(F.col("event_count"))
        )
        .withColumn("lang", F.explode_outer("languages"))
        .where(F.col("lang").isNotNull())
        .groupBy("lang")
        .agg(
            F.count("*").alias("entities"),
            *sum_columns("event_count", "fallback_events"),
        )
    )


def labels_as_of_events(events: DataFrame, cache: DataFrame) -> DataFrame:
    """Join each entity event to the latest label fetched as of its event time."""
    entity_events = filter_entity_events(filter_timestamped_events(events)).select(
        F.col("meta.id").alias("meta_id"), "qid", "event_timestamp"
    )
    labels = cache.where(F.col("label").isNotNull()).select(
        "qid", "fetched_at", "label"
    )
    labelled = as_of_join(
        entity_events, labels, ["qid"], "event_timestamp", "fetched_at", DAY
    )
    return labelled.select(*entity_events.columns, "label", "fetched_at")


def _join_entity_text(report: DataFrame, records: DataFrame) -> DataFrame:
    """Join entity text to a report with few entities, parsing only the matching records."""
    report = materialize(report)
    matched_records = records.join(report.select("qid").distinct(), "qid", "left_semi")
    return join_entities(report, extract_entity_text(matched_records))
