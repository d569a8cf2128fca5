"""Test the output and idempotency of silver-layer batch jobs."""

from unittest.mock import Mock

from changeflow.operators.parse import parse_events
from changeflow.plans import silver
from changeflow.plans.pages import PageState
from changeflow.schemas import HISTORY_SCHEMA
from changeflow.sources.tables import FolderTable
from tests.builders import NOON, history, messages
from tests.comparison import to_multiset, to_tuples
from tests.services import RecordingService


def test_messages_are_accepted_or_quarantined_with_raw_payload(spark, tmp_path):
    valid_payload = {
        "timestamp": NOON + 600,
        "wiki": " ",
        "type": "edit",
        "id": "mistyped",
    }
    # Synthetic invalid payloads, mapped to their expected rejection reasons.
    invalid_payloads = {
        b"": "empty",
        b"\xff\xfe{": "unreadable",
        b'{"timestamp":1,"wiki":"a","type":"b","comment":"cut\n}': "unreadable",
        b'{"timestamp":"1"}': "no_time",
        b'{"timestamp":-1}': "time_out_of_range",
        b'{"timestamp":%d}' % (NOON + 601): "future",
        b'{"timestamp":1,"wiki":""}': "no_wiki",
        b'{"timestamp":1,"wiki":"a"}': "no_type",
    }
    accepted_table, rejected_table = (
        FolderTable(spark, f"{tmp_path}/{name}") for name in ("good", "bad")
    )
    silver.quarantine(
        messages(spark, valid_payload, *invalid_payloads),
        accepted_table,
        rejected_table,
        "only",
    )
    assert to_tuples(accepted_table.read().select("offset_no", "type", "id")) == [
        (0, "edit", None)
    ]
    assert to_multiset(rejected_table.read().select("value", "reason")) == to_multiset(
        list(invalid_payloads.items())
    )


def test_insert_preserves_existing_events_and_quarantines_null_ids(spark, tmp_path):
    events_table, null_id_table = (
        FolderTable(spark, f"{tmp_path}/{name}", HISTORY_SCHEMA) for name in ("a", "b")
    )
    initial_df = history(
        spark,
        {"meta": {"id": "1"}, "message_key": "later", "comment": "copy"},
        {"meta": {"id": "1"}, "message_key": "early", "comment": "kept"},
        {"comment": "no id"},
    )
    payloads = [{"meta": {"id": "1"}, "comment": "again"}, {"meta": {"id": "2"}}, None]
    incoming_df = parse_events(messages(spark, *payloads))
    for events_df, batch_id in [
        (initial_df, "old"),
        (incoming_df, "new"),
        (incoming_df, "new"),
    ]:
        silver.insert_new_events(events_df, events_table, null_id_table, batch_id)

    stored_df = events_table.read().select("meta.id", "comment", "origin")
    assert to_multiset(stored_df) == to_multiset(
        [("1", "kept", "old"), ("2", None, "new")]
    )
    assert to_multiset(null_id_table.read().select("comment")) == to_multiset(
        [("no id",), (None,)]
    )


def test_backfill_preserves_columns_and_fetches_each_id_once(spark, tmp_path):
    events_df = history(spark, {"title_url": "/Q1"}, {"title_url": "/Q1"}, {})
    service = RecordingService(spark, Q1="One")
    first_result = to_multiset(
        silver.backfill_entities(events_df, service, str(tmp_path))
    )
    assert service.requests == [["Q1"]]

    rerun_df = silver.backfill_entities(events_df, service, str(tmp_path))
    assert to_multiset(rerun_df) == first_result
    assert to_multiset(rerun_df.drop("qid", "label", "desc")) == to_multiset(events_df)


def test_compaction_partitions_by_day_and_is_idempotent(spark, tmp_path):
    event = {"timestamp": NOON, "wiki": "a", "length": {"new": 1}}
    events_df = history(
        spark, event, event, {**event, "message_key": "k"}, {}, {}, {"length": {}}
    )
    silver.compact_by_day(history(spark, {"timestamp": 0}), f"{tmp_path}/once")
    stats_df = silver.compact_by_day(events_df, f"{tmp_path}/once").drop("event_date")
    assert to_multiset(stats_df) == to_multiset([(3, 2, 1), (3, 2, 0)])
    stored_df = spark.read.parquet(f"{tmp_path}/once")
    files = [file for (file,) in to_tuples(stored_df.select("_metadata.file_path"))]
    assert sorted({file.split("/")[-2] for file in files}) == [
        "event_date=2024-01-01",
        "event_date=__HIVE_DEFAULT_PARTITION__",
    ]

    rerun_stats_df = silver.compact_by_day(stored_df, f"{tmp_path}/twice")
    assert to_multiset(rerun_stats_df.drop("event_date")) == to_multiset(
        [(2, 2, 1), (2, 2, 0)]
    )


def test_compaction_preserves_rows_differing_only_in_nulls(spark, tmp_path):
    near_duplicates = [
        {},
        {"user": "a"},
        {"title": "a"},
        {"title": "A"},
        {"title": ""},
        {"length": {}},
    ]
    near_duplicates += [{"length": {"old": 1}}, {"length": {"new": 1}}]
    rows = [
        {**row, "timestamp": ts}
        for row in near_duplicates
        for ts in (NOON, None, -1, 2**63 - 1)
    ]
    stats_df = silver.compact_by_day(history(spark, *rows, *rows), str(tmp_path))
    assert to_multiset(stats_df.drop("event_date")) == to_multiset(
        [(16, 8, 0), (48, 24, 0)]
    )
    assert to_multiset(
        spark.read.parquet(str(tmp_path)).drop("event_date")
    ) == to_multiset(history(spark, *rows))


def test_compaction_splits_skewed_partition_and_deduplicates_skewed_rows_early(
    spark, tmp_path, configure, monkeypatch
):
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "128k"})
    rows = [{"timestamp": NOON, "message_key": str(i)} for i in range(3000)]
    rows += [{"timestamp": day * 86_400} for day in range(20)]
    distinct_spy = Mock(wraps=silver._distinct_by_day)
    monkeypatch.setattr(silver, "_distinct_by_day", distinct_spy)

    stats_df = silver.compact_by_day(
        history(spark, *rows, *rows[:1] * 1000), str(tmp_path)
    )
    assert to_multiset(stats_df.drop("event_date")) == to_multiset(
        [(4000, 3000, 0), *[(1, 1, 0)] * 20]
    )
    assert distinct_spy.call_args.args[0].count() == len(rows)
    stored_df = spark.read.parquet(str(tmp_path))
    assert to_multiset(stored_df.drop("event_date")) == to_multiset(
        history(spark, *rows)
    )
    assert max(to_multiset(stored_df.select("_metadata.file_path")).values()) < 300


def test_random_variation_in_large_buckets_is_not_treated_as_skew(spark):
    bucket_counts = {bucket: 10**12 + bucket * 50_000 for bucket in range(64)}
    events_df = history(spark, *[{"timestamp": ts} for ts in range(200)] * 2)
    assert silver._deduplicate_skewed_rows(events_df, bucket_counts).count() == 400


def test_older_revision_does_not_overwrite_newer_revision(spark, tmp_path):
    def make_edit(title, revision):
        return {
            "type": "edit",
            "wiki": "a",
            "title": title,
            "revision": {"new": revision},
        }

    page_state = PageState(spark, str(tmp_path))
    late_events_df = history(
        spark, make_edit("P", 4), make_edit("Q", 6), make_edit("R", 1)
    )
    page_state.apply(history(spark, make_edit("P", 5), make_edit("Q", 5)), "first")
    page_state.apply(late_events_df, "second")
    page_state.apply(late_events_df, "second-under-another-name")
    assert to_multiset(page_state.read().select("title", "revision_id")) == to_multiset(
        [("P", 5), ("Q", 6), ("R", 1)]
    )
