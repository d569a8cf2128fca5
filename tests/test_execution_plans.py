"""Tests for physical plan properties that matter at scale but do not show in small results."""

import re
from unittest.mock import Mock

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from changeflow.analytics import moderation
from changeflow.operators.entities import join_entities
from changeflow.operators.frames import decode_frames
from changeflow.operators.joins import with_group_size
from changeflow.queries.catalog import all_queries

QUERIES = all_queries()

# Simulate a large input with a few thousand rows: disable broadcasts and use tiny partitions.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 1000,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 1000,
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
}


@pytest.fixture
def plan_of(spark, sample, capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": 10_000})
    configure({"spark.sql.debug.maxToStringFields": 99})

    def explain(query_name):
        QUERIES[query_name](spark, sample.folder).explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def shuffles_of(spark, sample, capsys, configure, monkeypatch):
    """Return a function listing the columns of each shuffle in a query, including its writes."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.debug.maxToStringFields": 99,
        }
    )
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, *args, **options):
        writer._df.explain("formatted")
        original_write(writer, *args, **options)

    def get_shuffle_columns(query_name):
        QUERIES[query_name](spark, sample.folder).explain("formatted")
        return re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    return get_shuffle_columns


@pytest.fixture
def hot_events(spark):
    """Return skewed events: a third share one entity ID and another third have an empty ID."""
    row_id = F.col("id")
    unique_qid = F.concat(F.lit("Q"), row_id)
    qid = F.when(row_id % 3 == 0, "Q0").when(row_id % 3 == 1, "").otherwise(unique_qid)
    text = F.sha2(row_id.cast("string"), 256)
    return spark.range(0, 30_000, 1, 16).select(qid.alias("qid"), text.alias("text"))


def largest_task_share(df):
    """Return the fraction of rows in the largest partition of the final stage."""
    partition_ids = (
        df.withColumn("task", F.spark_partition_id()).toArrow()["task"].to_pandas()
    )
    return partition_ids.value_counts(normalize=True).max()


def test_gold_scan_uses_column_pruning_and_predicate_pushdown(plan_of):
    plan = plan_of("top_wikis")
    assert (
        "ReadSchema: struct<bot:boolean,timestamp:bigint,type:string,wiki:string>"
        in plan
    )
    assert "GreaterThanOrEqual(timestamp,0)" in plan
    assert "TakeOrderedAndProject" in plan


def test_nested_fields_are_pruned(plan_of):
    assert "meta:struct<id:string>" in plan_of("entity_left_join")


@pytest.mark.parametrize("name", ["lookup_cache_savings"])
def test_payload_is_parsed_only_once(plan_of, name):
    assert plan_of(name).count("from_json") == 1


@pytest.mark.parametrize("name", ["top_entities", "entity_id_false_matches"])
def test_small_reports_semi_join_entity_records_before_parsing(plan_of, name):
    plan = plan_of(name)
    assert plan.index("from_json") < plan.index("LeftSemi")


@pytest.mark.parametrize(
    "name", ["top_editors_per_wiki", "hot_pages_daily", "trending_entities"]
)
def test_rankings_apply_window_group_limit_before_shuffle(plan_of, name):
    assert re.search(r"WindowGroupLimit .*Partial", plan_of(name))


@pytest.mark.parametrize(
    "name",
    ["sse_decode", "label_as_of_event", "wiki_editor_overlap", "lookup_failure_nulls"],
)
def test_plan_has_no_python_udfs_or_cross_joins(plan_of, name):
    assert not re.search("Python|Pandas|Cartesian|NestedLoop", plan_of(name))


@pytest.mark.parametrize(
    "name",
    ["activity_by_wiki", "events_per_minute", "feed_silences", "upstream_offset_gaps"],
)
def test_shared_aggregate_reuses_exchange(spark, sample, capsys, name):
    df = QUERIES[name](spark, sample.folder)
    df.collect()
    df.explain()
    assert "ReusedExchange" in capsys.readouterr().out


def test_entity_join_spreads_skewed_key_across_tasks(hot_events, configure):
    configure(LARGE_DATA_CONF)
    entities_df = hot_events.groupBy("qid").agg(F.max("text").alias("label"))
    assert largest_task_share(join_entities(hot_events, entities_df)) < 0.2


def test_with_group_size_spreads_skewed_key_across_tasks(hot_events, configure):
    configure(LARGE_DATA_CONF)
    assert largest_task_share(with_group_size(hot_events, ["qid"], "size")) < 0.2


def test_compaction_shuffles_full_rows_once(shuffles_of):
    assert (
        sum("comment" in columns for columns in shuffles_of("silver_compact_by_day"))
        == 1
    )


def test_reverts_rank_only_linked_edits(spark, monkeypatch):
    edits_df = spark.range(100).selectExpr(
        *(
            "'a' AS wiki",
            "'P' AS title",
            "'edit' AS type",
            "id AS timestamp",
            "false AS bot",
        ),
        "string(id) AS user",
        "named_struct('old', id, 'new', id + 1) AS revision",
        "named_struct('old', id, 'new', if(id = 99, 98, id + 1)) AS length",
    )
    rank_spy = Mock(wraps=moderation.top_per_group)
    monkeypatch.setattr(moderation, "top_per_group", rank_spy)
    assert moderation.reverts(edits_df).collect() == [
        ("a", "P", 99, 100, "98", "99", 1, False)
    ]
    assert [call.args[0].count() for call in rank_spy.call_args_list] == [1, 1]


def test_skewed_revisions_are_deduplicated_before_joins(spark, configure, monkeypatch):
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k"})
    edits_df = spark.range(2000).selectExpr(
        *(
            "'a' AS wiki",
            "'P' AS title",
            "'edit' AS type",
            "id % 2 AS timestamp",
            "false AS bot",
        ),
        "string(id % 2) AS user",
        "if(id < 1000, named_struct('old', id % 2, 'new', id % 2 + 1), NULL) AS revision",
        "named_struct('old', id % 2, 'new', 1 - id % 2) AS length",
    )
    join_spy = Mock(wraps=moderation.join_on_keys)
    monkeypatch.setattr(moderation, "join_on_keys", join_spy)
    assert moderation.reverts(edits_df).collect() == [
        ("a", "P", 1, 2, "0", "1", 1, False)
    ]
    assert (
        max(
            input_df.count()
            for call in join_spy.call_args_list
            for input_df in call.args[:2]
        )
        <= 4
    )


def test_revert_with_many_authors_avoids_join_explosion(spark):
    edits_df = spark.range(2000).selectExpr(
        *(
            "'a' AS wiki",
            "'P' AS title",
            "'edit' AS type",
            "id AS timestamp",
            "false AS bot",
        ),
        "format_string('user%04d', id DIV 2) AS user",
        "named_struct('old', id % 2, 'new', id % 2 + 1) AS revision",
        "named_struct('old', id % 2, 'new', 1 - id % 2) AS length",
    )
    assert moderation.get_revert_candidates(edits_df).count() <= 4000
    assert moderation.reverts(edits_df).collect() == [
        ("a", "P", 1, 2, "user0000", "user0000", -1997, False)
    ]


def test_top_k_page_sketches_are_merged_in_two_stages(plan_of):
    plan = plan_of("approx_heavy_pages")
    assert "partial_approx_top_k_combine" in plan and plan.count("Exchange") == 2


def test_frame_decoding_spreads_large_capture_across_tasks(spark, configure):
    configure(LARGE_DATA_CONF)
    lines_df = spark.range(30_000).selectExpr(
        "id * 0 AS capture_id",
        "id * 100 AS line_no",
        "timestamp_seconds(id) AS received_at",
        "if(id % 3 = 0, '', 'data') AS line_text",
    )
    assert largest_task_share(decode_frames(lines_df)) < 0.25
