"""Test batched lookups, failure handling and the persisted entity dimension."""

import json
import time
import uuid
from itertools import pairwise
from types import SimpleNamespace

import pytest
import requests
from pyspark.sql import functions as F

from changeflow.analytics.lookups import label_history
from changeflow.operators.lookup import enrich, lookup, build_request_batches
from changeflow.operators.parse import parse_valid_ids
from changeflow.plans.dimension import EntityDimension
from changeflow.queries.lookups import lookup_request_batches
from changeflow.schemas import ENTITY_CACHE_SCHEMA, ENTITY_RECORD_SCHEMA
from changeflow.sources.entity_service import RemoteService, SnapshotService
from changeflow.sources.service_client import LookupSettings, http_get
from tests.builders import NOON, epoch_to_datetime, messages, make_entity_record, table
from tests.comparison import to_multiset, run_sql, to_tuples
from tests.services import RecordingService


def create_ids_df(spark, *ids):
    return table(spark, [(qid,) for qid in ids], "qid string")


@pytest.mark.parametrize(
    ("ids", "most_requests"), [(0, 0), (50, 1), (51, 2), (25_000, 503)]
)
def test_request_batches_include_each_id_once_and_respect_size_limit(
    spark, ids, most_requests
):
    ids_df = spark.range(ids).select(F.concat(F.lit("Q"), "id").alias("qid"))
    batches = {
        batch_id: id_string.split("|")
        for batch_id, id_string in to_tuples(build_request_batches(ids_df, ids))
    }
    assert len(batches) <= most_requests
    assert all(len(batch) <= 50 for batch in batches.values())
    assert sorted(sum(batches.values(), [])) == sorted(f"Q{i}" for i in range(ids))


def test_request_batches_cover_all_history_ids(spark, data):
    rows = to_tuples(lookup_request_batches(spark, data.folder))
    expected_ids = run_sql(
        "SELECT DISTINCT qid FROM {{ history_entities }}", data.folder
    )
    batch_sizes = to_multiset([batch_id for _, batch_id, _ in rows])
    assert to_multiset([(qid,) for qid, _, _ in rows]) == to_multiset(expected_ids)
    assert all(size == batch_sizes[batch_id] <= 50 for _, batch_id, size in rows)


def test_parse_valid_ids_handles_unicode_escapes(spark):
    payloads = [
        r'{"title_url":"/\u00517"}',
        r'{"title\u005Furl":"/Q\u0038"}',
        {"title_url": "/Plain", "comment": "Q9"},
        {"title_url": "/Plain"},
        None,
    ]
    assert sorted(to_tuples(parse_valid_ids(messages(spark, *payloads)))) == [
        ("Q7",),
        ("Q8",),
    ]


def test_lookup_returns_nulls_only_for_failed_requests(spark, caplog):
    valid_bodies = {
        qid: json.dumps({"entities": {qid: make_entity_record("One", "thing")}})
        for qid in ("Q1", "Q3")
    }
    responses = {
        "Q1": (200, valid_bodies["Q1"]),
        "Q2": (200, '{"entities":{"Q2":{"missing":""},"Q99":{}}}'),
        "Q3": (203, valid_bodies["Q3"]),
        "Q4": (200, '{"error":{"code":"made-up"}}'),
        "Q5": (429, "slow down"),
    }

    def transport(request, _):
        if request.ids not in responses:
            raise TimeoutError
        return responses[request.ids]

    service = RemoteService(
        transport, LookupSettings(ids_per_request=1, requests_per_second=1000)
    )
    failed_rows = [(qid, None, None) for qid in ("Q3", "Q4", "Q5", "Q6")]
    result_df = lookup(create_ids_df(spark, *responses, "Q6"), service)
    assert to_multiset(result_df) == to_multiset(
        [("Q1", "One", "thing"), ("Q2", "", ""), *failed_rows]
    )
    assert "failed for 4 of 6 ids" in caplog.text


def test_requests_are_rate_limited_and_sent_once(spark, tmp_path):
    def transport(request, _):
        (tmp_path / uuid.uuid4().hex).write_text(
            json.dumps([time.monotonic(), request.ids])
        )
        return 200, '{"entities":{}}'

    ids = [f"Q{i}" for i in range(6)]
    settings = LookupSettings(ids_per_request=1, requests_per_second=10, connections=1)
    result_df = lookup(create_ids_df(spark, *ids), RemoteService(transport, settings))
    assert result_df.count() == len(result_df.collect()) == 6

    request_times, requested_ids = zip(
        *sorted(json.loads(file.read_text()) for file in tmp_path.iterdir())
    )
    assert sorted(requested_ids) == ids
    assert min(later - earlier for earlier, later in pairwise(request_times)) > 0.08


def test_rate_limit_is_shared_across_connections(spark, tmp_path):
    def transport(request, _):
        (tmp_path / request.ids).write_text(str(time.monotonic()))
        return 200, '{"entities":{}}'

    ids_df = create_ids_df(spark, *(f"Q{i}" for i in range(45)))
    settings = LookupSettings(ids_per_request=1, requests_per_second=15, connections=3)
    lookup(ids_df, RemoteService(transport, settings))
    request_times = [float(file.read_text()) for file in tmp_path.iterdir()]
    assert len(request_times) == 45
    assert (
        max(
            sum(start <= sent_at < start + 0.95 for sent_at in request_times)
            for start in request_times
        )
        <= 15
    )

    snapshot_service = SnapshotService(
        table(spark, [("Q1", "{}")], ENTITY_RECORD_SCHEMA), settings, True
    )
    start_time = time.monotonic()
    assert to_tuples(snapshot_service.answer(build_request_batches(ids_df, 45, 1))) == [
        ("Q1", "", "", "ok")
    ]
    assert time.monotonic() - start_time >= 3


def test_retries_only_transient_failures_up_to_retry_limit(spark):
    statuses = {"Q1": [429, 503, 200], "Q2": [404, 200], "Q3": [500, 500, 500, 200]}

    def transport(request, _):
        return statuses[request.ids].pop(0), '{"entities":{"%s":{}}}' % request.ids

    settings = LookupSettings(
        ids_per_request=1, connections=1, retries=2, retry_pause_seconds=0.01
    )
    result_df = lookup(
        create_ids_df(spark, *statuses), RemoteService(transport, settings)
    )
    assert to_multiset(result_df) == to_multiset(
        [("Q1", "", ""), ("Q2", None, None), ("Q3", None, None)]
    )


def test_http_get_applies_lookup_settings(monkeypatch):
    calls = []

    def fake_get(url, **kwargs):
        calls.append((url, kwargs))
        return SimpleNamespace(status_code=200, content="\xe9".encode())

    monkeypatch.setattr(requests, "get", fake_get)
    settings = LookupSettings(language="de", user_agent="tester")
    response = http_get(
        "https://entities.example", SimpleNamespace(ids="Q1|Q2"), settings
    )
    expected_kwargs = {
        "params": {"ids": "Q1|Q2", "languages": "de", "format": "json"},
        "headers": {"User-Agent": "tester"},
        "timeout": 10,
    }
    assert response == (200, "\xe9")
    assert calls == [("https://entities.example", expected_kwargs)]


@pytest.mark.parametrize(
    "bad", [{"ids_per_request": 51}, {"requests_per_second": 0}, {"retries": -1}]
)
def test_invalid_settings_raise_value_error(bad):
    with pytest.raises(ValueError):
        LookupSettings(**bad)


def test_lookup_uses_configured_language(spark):
    rows = [
        ("Q1", json.dumps(make_entity_record("Colour", language="en-gb"))),
        ("Q2", json.dumps(make_entity_record("A"))),
    ]
    service = SnapshotService(
        table(spark, rows, ENTITY_RECORD_SCHEMA), LookupSettings(language="en-gb")
    )
    result_df = lookup(create_ids_df(spark, "Q1", "Q2"), service)
    assert to_multiset(result_df) == to_multiset([("Q1", "Colour", ""), ("Q2", "", "")])


def test_id_containing_delimiter_does_not_duplicate_rows(spark):
    enriched_df = enrich(
        create_ids_df(spark, "Q1", "Q1|Q2"), RecordingService(spark, Q1="One")
    )
    assert to_multiset(enriched_df) == to_multiset(
        [("Q1", "One", ""), ("Q1|Q2", None, None)]
    )


def test_null_and_empty_ids_skip_lookup(spark):
    service = RecordingService(spark, Q1="One")
    enriched_df = enrich(create_ids_df(spark, "", None, ""), service)
    assert to_multiset(enriched_df) == to_multiset(
        [("", None, None), ("", None, None), (None, None, None)]
    )
    assert service.requests == []


def test_dimension_fetches_only_unresolved_ids(spark, tmp_path):
    service = RecordingService(spark, Q1="Fresh", Q2="Two")
    dimension = EntityDimension(spark, str(tmp_path), service)
    cache_rows = [
        ("Q1", "", None, epoch_to_datetime(0)),
        ("Q2", None, None, epoch_to_datetime(0)),
    ]
    dimension.import_cache(table(spark, cache_rows, ENTITY_CACHE_SCHEMA))

    ids_df = create_ids_df(spark, "Q1", "Q2", "Q3")
    counts = [
        dimension.fetch_unknown(ids_df, batch_id)
        for batch_id in ("first", "second", "second")
    ]
    entries_df = dimension.find(ids_df)
    assert counts == [2, 1, 0] and spark.read.parquet(str(tmp_path)).count() == 2
    assert service.requests == [["Q2", "Q3"], ["Q3"]]
    assert to_multiset(entries_df.select("qid", "label")) == to_multiset(
        [("Q1", ""), ("Q2", "Two")]
    )


def test_revalidation_updates_stale_labels_and_preserves_them_on_miss(spark, tmp_path):
    service = RecordingService(spark, Q1="New", Q2="New")
    dimension = EntityDimension(spark, str(tmp_path), service)
    ages = {"Q1": 60, "Q2": 61, "Q3": 61}
    cache_rows = [
        (qid, "Old", "", epoch_to_datetime(NOON - age)) for qid, age in ages.items()
    ]
    dimension.import_cache(table(spark, cache_rows, ENTITY_CACHE_SCHEMA))

    for batch_id in ("first", "second"):
        dimension.revalidate(
            F.timestamp_seconds(F.lit(NOON)), batch_id, max_age_seconds=60
        )
    assert service.requests == [["Q2", "Q3"], ["Q3"]]
    stored_df = dimension.read().select("qid", "label")
    assert dict(to_tuples(stored_df)) == {"Q1": "Old", "Q2": "New", "Q3": "Old"}
