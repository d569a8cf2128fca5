"""Tests for the CLI and the deployment settings file."""

import json
from pathlib import Path
from unittest.mock import MagicMock

import pyarrow.parquet as pq
import pytest

from changeflow.cli import main
from changeflow.deployment import MONITORS, Deployment, SettingsError
from changeflow.schemas import ENTITY_RECORD_SCHEMA, MESSAGE_SCHEMA
from changeflow.sources.entity_service import RemoteService
from changeflow.sources.messages import KafkaLog
from tests.builders import NOON, make_arrow_table, make_entity_record, table
from tests.comparison import to_multiset, to_tuples

EXAMPLE = Path(__file__).parents[1] / "examples" / "deployment.toml"

KAFKA_COLUMNS = (
    "key binary, value binary, topic string, partition int, offset bigint, "
    "timestamp timestamp, timestampType int"
)


def write_snapshot(output_dir, label):
    rows = [{"qid": "Q1", "record_json": json.dumps(make_entity_record(label))}]
    pq.write_table(make_arrow_table(rows, ENTITY_RECORD_SCHEMA), output_dir / "records")


@pytest.fixture
def settings(tmp_path):
    """Write settings that read from the ``topic`` fixture and set all optional monitor limits."""
    write_snapshot(tmp_path, "Old")
    monitor_limits = EXAMPLE.read_text().partition("[monitors]")[2].replace("# ", "")
    path = tmp_path / "deployment.toml"
    path.write_text(f"""
        feed.raw_captures = "{tmp_path}/captures"
        log = {{ topic = "topic", path = "{tmp_path}" }}
        entities = {{ snapshot = "{tmp_path}/records", remember = true, max_age_seconds = 0 }}
        tables = {{ folder = "{tmp_path}/tables", gold_mode = "incremental" }}
        windows = {{ size_seconds = 60, slide_seconds = 60 }}
        [monitors]
        {monitor_limits.replace("min_events = 10", "min_events = 2")}
    """)
    return str(path)


def test_monitors_and_incremental_gold_respect_settings(
    spark, tmp_path, topic, settings
):
    for _ in range(2):
        topic.send({"timestamp": NOON, "wiki": "a", "bot": True})
        main(["refresh", settings])
        main(["monitor", settings, "bot_floods"])

    for report, expected in {
        "bot_floods": [(NOON, "a", 2, 2, 1)],
        "top_wikis": [("a", 2, 1)],
    }.items():
        main(["report", settings, report, "--output", f"{tmp_path}/{report}"])
        assert to_tuples(spark.read.parquet(f"{tmp_path}/{report}")) == expected

    main(["audit", settings, "--output", f"{tmp_path}/audit"])
    audit_df = spark.read.parquet(f"{tmp_path}/audit").select(
        "sound", "stored_total", "true_total"
    )
    assert to_tuples(audit_df) == [(1, 2, 2)]


def test_incremental_gold_supports_catalog_tables(spark, topic, settings):
    table_settings = 'silver = "following.silver", gold = "following.gold", gold_mode'
    Path(settings).write_text(
        Path(settings).read_text().replace("gold_mode", table_settings)
    )
    for seconds, expected_counts in [([0], [1]), ([0, 86_400], [1, 2]), ([], [1, 2])]:
        topic.send(*[{"timestamp": NOON + second} for second in seconds])
        main(["refresh", settings])
        assert (
            sorted(row.event_count for row in spark.table("following.gold").collect())
            == expected_counts
        )


def test_ordered_monitor_replays_backlog_in_order_regardless_of_batch_limits(
    spark, topic, settings
):
    path = Path(settings)
    rate_limited_settings = path.read_text().replace(
        "log = {", "log = { options.maxFilesPerTrigger = 1,"
    )
    path.write_text(f"replay.batch_rows = 1\n{rate_limited_settings}")
    for arrival in (NOON + 60, NOON):
        topic.send({"meta": {"id": "twice"}}, arrival=arrival)
    main(["monitor", settings, "first_deliveries"])
    deduplicated_df = (
        Deployment.from_file(settings).monitor(spark, "first_deliveries").read()
    )
    assert to_tuples(deduplicated_df.select("broker_time")) == [(NOON,)]


def test_repair_removes_gold_duplicates_from_append_mode(
    spark, tmp_path, topic, settings, capsys
):
    Path(settings).write_text(
        Path(settings).read_text().replace("incremental", "append")
    )
    topic.send({"timestamp": NOON})
    for command in ("refresh", "gold", "repair"):
        main([command, settings])
    assert capsys.readouterr().out.split() == ["2024-01-01"]
    assert to_tuples(
        spark.read.parquet(f"{tmp_path}/tables/gold").select("event_count")
    ) == [(1,)]


@pytest.mark.parametrize("name", MONITORS)
def test_monitor_result_is_empty_before_first_run(spark, settings, name):
    assert Deployment.from_file(settings).monitor(spark, name).read().isEmpty()


def test_raw_captures_are_ingested_and_relayed_once(spark, tmp_path, settings):
    (tmp_path / "captures").mkdir()
    (tmp_path / "captures/capture-7.txt").write_text(
        ':beat\n\ndata: {"wiki":"a\\n"}\n\n'
    )
    for command in ["captures", "relay"] * 2:
        main([command, settings])

    deployment = Deployment.from_file(settings)
    assert to_tuples(
        deployment.capture_job(spark).read().select("capture_id", "wiki")
    ) == [(7, "a\n")]
    published_df = deployment.message_log(spark).read().select("partition_no", "value")
    assert to_tuples(published_df) == [(7, b'{"wiki":"a"}')]


def test_ingest_evolves_schema_and_quarantines_bad_messages_when_configured(
    spark, topic, settings
):
    event = {"timestamp": NOON, "wiki": "a", "type": "log", "tags": ["x"]}
    event["log_params"] = {"filter": "7", "target": "Elsewhere"}
    topic.send(event)
    main(["ingest", settings])

    with open(settings, "a") as file:
        file.write("""
            [ingest]
            example = '{"tags": [""], "log_params": {"target": ""}}'
            keep = ["offset_no"]
            quarantine = true
        """)
    topic.send(event, "not JSON")
    main(["ingest", settings])

    warehouse = Deployment.from_file(settings).warehouse(spark)
    silver_df = warehouse.silver.read().select(
        "log_params.filter", "log_params.target", "tags"
    )
    assert to_multiset(silver_df) == to_multiset(
        [("7", None, None), ("7", "Elsewhere", ("x",))]
    )
    assert to_multiset(warehouse.silver.read().select("offset_no")) == to_multiset(
        [(None,), (2,)]
    )
    rejected_df = warehouse.rejected.read().select("value", "reason")
    assert to_tuples(rejected_df) == [(b"not JSON", "unreadable")]


@pytest.mark.parametrize("example", ['{"timestamp": "now"}', "[]", '{"cut":'])
def test_rejects_non_object_or_type_changing_example(spark, settings, example):
    with open(settings, "a") as file:
        file.write(f"[ingest]\nexample = '{example}'")
    with pytest.raises(SettingsError, match="example"):
        Deployment.from_file(settings).payload(spark)


def test_cached_labels_update_only_after_revalidation(spark, tmp_path, topic, settings):
    for label, commands in [("Old", []), ("New", []), ("New", ["revalidate"])]:
        write_snapshot(tmp_path, label)
        topic.send({"title_url": "/Q1"})
        for command in [*commands, "ingest"]:
            main([command, settings])
    silver_df = Deployment.from_file(settings).warehouse(spark).silver.read()
    assert sorted(to_tuples(silver_df.select("label"))) == [
        ("New",),
        ("Old",),
        ("Old",),
    ]


@pytest.mark.parametrize(
    ("command", "left_out", "complaint"),
    [
        ("relay", "feed.raw_captures", "has no path"),
        ("captures", "feed.raw_captures", "has no raw_captures"),
        ("ingest", "[monitors]", "unknown sections"),
    ],
)
def test_command_reports_missing_settings(
    spark, settings, capsys, command, left_out, complaint
):
    path = Path(settings)
    path.write_text(path.read_text().replace(left_out, "#"))
    with pytest.raises(SystemExit):
        main([command, settings])
    assert complaint in capsys.readouterr().err


def test_missing_settings_file_raises_error(tmp_path):
    with pytest.raises(SettingsError, match="absent.toml"):
        Deployment.from_file(tmp_path / "absent.toml")


def test_queries_can_be_listed_and_shown(sample, capsys):
    main(["list"])
    main(["query", "bot_vs_human", sample.folder])
    output = capsys.readouterr().out
    assert "pie chart" in output and "|is_bot|total|" in output


def test_example_settings_configure_kafka_and_remote_service(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setenv("BROKER", "other.example")
    settings = tmp_path / "deployment.toml"
    settings.write_text(EXAMPLE.read_text().replace("broker.example", "${BROKER}"))
    deployment = Deployment.from_file(settings)

    log = deployment.message_log(spark)
    assert isinstance(log, KafkaLog) and isinstance(
        deployment.entity_service(spark), RemoteService
    )
    assert log.options["kafka.bootstrap.servers"] == "other.example:9092"
    assert "other.example" not in repr(log)


@pytest.mark.parametrize(
    ("old", "new", "complaint"),
    [
        ("[windows]", "[window]", "unknown sections"),
        ("# language", "langauge", "langauge"),
        ("# snapshot", "snapshot", "either endpoint or snapshot"),
        ("topic =", "# topic =", "topic"),
        ("# sessions", "session", "unknown monitor"),
        ("# sessions = { gap_seconds", "sessions = { gap", "no settings"),
        (
            '# format = "parquet"',
            'gold_mode = "incremental"\nformat = "orc"',
            "to be parquet",
        ),
    ],
)
def test_invalid_settings_raise_error(tmp_path, old, new, complaint):
    settings = tmp_path / "deployment.toml"
    settings.write_text(EXAMPLE.read_text().replace(old, new))
    with pytest.raises(SettingsError, match=complaint):
        Deployment.from_file(settings)


def test_kafka_stream_uses_earliest_offsets_and_message_schema(spark):
    mock_spark = MagicMock()
    mock_reader = mock_spark.readStream.format.return_value
    mock_reader.options.return_value.load.return_value = table(spark, [], KAFKA_COLUMNS)

    assert KafkaLog(mock_spark, "changes", {}).stream().schema == MESSAGE_SCHEMA
    mock_reader.options.assert_called_once_with(
        startingOffsets="earliest", subscribe="changes"
    )
