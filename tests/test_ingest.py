"""Test checkpointing, empty batches and failure handling in ingestion and the scheduled refresh."""

import json
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from changeflow.plans.dimension import EntityDimension
from changeflow.plans.refresh import Warehouse
from changeflow.schemas import SILVER_SCHEMA
from changeflow.sources.captures import stream_capture_text
from changeflow.sources.entity_service import RemoteService
from changeflow.sources.service_client import LookupSettings
from changeflow.sources.tables import CatalogTable, FolderTable
from changeflow.streaming.ingest import (
    CAPTURED_EVENT_SCHEMA,
    CaptureIngest,
    SilverIngest,
)
from tests.builders import NOON, make_entity_record
from tests.comparison import to_multiset, to_tuples
from tests.services import RecordingService
from tests.streams import crash_after_writing


def about(qid):
    return {"title_url": f"/{qid}", "timestamp": NOON}


@pytest.fixture
def service(spark):
    return RecordingService(spark, Q1="One", Q2="Two")


@pytest.fixture
def warehouse(spark, tmp_path, service):
    return Warehouse.in_folder(spark, f"{tmp_path}/warehouse", service)


@pytest.mark.parametrize("in_catalog", [False, True])
def test_messages_are_written_exactly_once_after_crash(
    spark, tmp_path, topic, service, in_catalog
):
    def create_job():
        if in_catalog:
            silver_table = CatalogTable(spark, "resumed.silver", SILVER_SCHEMA)
        else:
            silver_table = FolderTable(spark, f"{tmp_path}/silver", SILVER_SCHEMA)
        return SilverIngest(f"{tmp_path}/ingest", silver_table, service)

    create_job().drain(topic.send(about("Q1"), about("Q1"), "not JSON"))
    crash_after_writing(create_job(), topic.send(about("Q2")))
    create_job().drain(topic.send(about("Q3")))

    silver_df = create_job().read()
    assert silver_df.schema == SILVER_SCHEMA and len(silver_df.columns) == 30
    assert to_multiset(silver_df.select("qid", "label")) == to_multiset(
        [("Q1", "One"), ("Q1", "One"), (None, None), ("Q2", "Two"), ("Q3", None)]
    )


def test_failed_remote_request_does_not_fail_batch(spark, tmp_path, topic):
    body = json.dumps({"entities": {"Q1": make_entity_record("One")}})

    def transport(request, _):
        if request.ids != "Q1":
            raise TimeoutError
        return 200, body

    remote_service = RemoteService(
        transport, LookupSettings(ids_per_request=1, connections=1)
    )
    job = Warehouse.in_folder(
        spark, f"{tmp_path}/warehouse", remote_service
    ).ingest_job()
    job.drain(topic.send(about("Q1"), about("Q2")))
    assert to_multiset(job.read().select("qid", "label")) == to_multiset(
        [("Q1", "One"), ("Q2", None)]
    )


def test_fetch_once_avoids_rereading_source_messages(topic, warehouse):
    job = replace(warehouse, fetch_once=True).ingest_job()
    query = job.drain(topic.send(about("Q1"), about("Q2"), "not JSON"))
    assert [progress.numInputRows for progress in query.recentProgress] == [3]
    assert to_multiset(job.read().select("label")) == to_multiset(
        [("One",), ("Two",), (None,)]
    )


def test_empty_batch_skips_lookup_and_write(tmp_path, topic, service, warehouse):
    assert len(warehouse.ingest_job().drain(topic.send()).recentProgress) == 1
    warehouse.ingest_job().drain(topic.stream())
    assert service.requests == []
    assert list((tmp_path / "warehouse/silver").iterdir()) == []


def test_each_batch_is_reported(topic, warehouse):
    job = warehouse.ingest_job()
    for payloads in ([about("Q1"), about("Q1"), about("Q9")], [], [{"wiki": "a"}]):
        job.drain(topic.send(*payloads))
    reports = [
        to_tuples(report.with_stored_rows(warehouse.silver)) for report in job.reports
    ]
    assert reports == [[(2, 3, 2, True)], [(0, 0, 0, False)], [(0, 1, 0, True)]]


def test_refresh_creates_catalog_tables_on_first_run_and_avoids_duplicates(
    spark, tmp_path, topic, service
):
    folder = str(tmp_path)
    for payloads, expected_counts in [
        ([], (0, 0)),
        ([about("Q1")], (1, 3)),
        ([], (1, 3)),
    ]:
        catalog_warehouse = Warehouse.in_catalog(
            spark, "named", folder, service, location=f"{folder}/tables"
        )
        catalog_warehouse.refresh(topic.send(*payloads))
        assert (
            spark.table("named.silver").count(),
            spark.table("named.gold").count(),
        ) == expected_counts


def test_new_checkpoint_does_not_collide_with_existing_batch_ids(
    tmp_path, topic, service, warehouse
):
    stream = topic.send({"wiki": "a"})
    for checkpoint_name in ("first", "second"):
        SilverIngest(f"{tmp_path}/{checkpoint_name}", warehouse.silver, service).drain(
            stream
        )
    assert warehouse.silver.read().count() == 2


def test_running_job_processes_new_messages(topic, warehouse):
    query = warehouse.ingest_job().start(
        topic.send({"wiki": "a"}), every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        topic.send({"wiki": "b"})
        query.processAllAvailable()
    finally:
        query.stop()
    assert to_multiset(warehouse.silver.read().select("wiki")) == to_multiset(
        [("a",), ("b",)]
    )


def test_dimension_caches_lookups_across_runs(spark, tmp_path, topic, service):
    for ids in [("Q1", "Q9"), ("Q1", "Q2", "Q9"), ("Q1", "Q2")]:
        dimension = EntityDimension(spark, f"{tmp_path}/entities", service)
        job = Warehouse.in_folder(spark, str(tmp_path), dimension).ingest_job()
        job.drain(topic.send(*map(about, ids)))

    assert service.requests == [["Q1", "Q9"], ["Q2", "Q9"]]
    assert to_multiset(job.read().select("label", "origin")) == {
        ("One", "service"): 3,
        ("Two", "service"): 2,
        (None, "unresolved"): 2,
    }


def test_refresh_is_idempotent(topic, warehouse):
    first_result = to_multiset(warehouse.refresh(topic.send(about("Q1"))))
    assert to_multiset(warehouse.refresh(topic.stream())) == first_result
    assert warehouse.silver.read().count() == 1


def test_failed_ingest_raises_and_leaves_gold_unchanged(
    tmp_path, topic, service, warehouse
):
    warehouse.refresh(topic.send(about("Q1")))
    gold_files = sorted((tmp_path / "warehouse/gold").rglob("*"))

    def raise_service_error(_):
        raise RuntimeError("made to fail")

    service.answer = raise_service_error
    with pytest.raises(StreamingQueryException, match="made to fail"):
        warehouse.refresh(topic.send(about("Q2")))
    assert sorted((tmp_path / "warehouse/gold").rglob("*")) == gold_files


def test_capture_files_are_ingested_once_across_input_splits(
    spark, tmp_path, configure
):
    configure(
        {"spark.sql.files.maxPartitionBytes": 37, "spark.sql.files.openCostInBytes": 0}
    )
    capture_dir = tmp_path / "files"
    capture_dir.mkdir()
    events_table = FolderTable(spark, f"{tmp_path}/events", CAPTURED_EVENT_SCHEMA)
    frames = "".join(
        f'event: message\ndata: {{"id":\ndata: {event_id}}}\n\n\n'
        for event_id in range(12)
    )

    for filename, line_ending in [("capture-1.sse", "\n"), ("capture_22.txt", "\r\n")]:
        (capture_dir / filename).write_text(
            frames + 'data: {"id": 99}\n', newline=line_ending
        )
        CaptureIngest(f"{tmp_path}/job", events_table).drain(
            stream_capture_text(spark, str(capture_dir))
        )

    stored_rows = to_tuples(events_table.read().select("capture_id", "id"))
    assert sorted(stored_rows) == [
        (capture_id, event_id) for capture_id in (1, 22) for event_id in range(12)
    ]
