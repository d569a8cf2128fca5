"""Tests for table storage: idempotent appends, failed writes, schema evolution and upserts."""

from datetime import date
from unittest.mock import Mock

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from changeflow.schemas import DATE, LONG, STRING, struct_of
from changeflow.sources import filesystem
from changeflow.sources.batch_tables import BatchTable
from changeflow.sources.evolution import SchemaConflictError
from changeflow.sources.keyed import KeyedTable
from changeflow.sources.partitioned import PartitionedTable, Partitioning
from changeflow.sources.tables import CatalogTable, FolderTable
from tests.builders import table
from tests.comparison import to_multiset, to_tuples

PAIR_SCHEMA = struct_of({"key": STRING, "value": LONG})
DATED_SCHEMA = struct_of({"key": STRING, "day": DATE})


def read_with_plain_spark(spark, path):
    """Return the multiset of key-value pairs read directly with Spark's Parquet reader."""
    return to_multiset(spark.read.parquet(str(path)).select(*PAIR_SCHEMA.names))


@pytest.fixture(params=["folder", "catalog"])
def open_silver(request, spark, tmp_path):
    """Return a factory that reopens the same table on each call, simulating a job restart."""
    if request.param == "folder":
        return lambda: FolderTable(spark, str(tmp_path), PAIR_SCHEMA)
    return lambda: CatalogTable(spark, f"{tmp_path.name}.silver", PAIR_SCHEMA)


@pytest.fixture(params=["folder", "catalog"])
def gold(request, spark, tmp_path):
    if request.param == "folder":
        return PartitionedTable(
            spark, f"{tmp_path}/gold", None, Partitioning.by_hash(["key"])
        )
    return CatalogTable(spark, f"{tmp_path.name}.gold", PAIR_SCHEMA)


def test_read_returns_empty_dataframe_before_first_write(open_silver):
    df = open_silver().read()
    assert df.columns == ["key", "value"] and df.isEmpty()


def test_append_is_idempotent_per_batch_id(spark, open_silver):
    for key, batch_id in [("a", "first"), ("b", "second"), ("a", "first")]:
        open_silver().append(table(spark, [(key, 1)], PAIR_SCHEMA), batch_id)
    assert to_multiset(open_silver().read()) == to_multiset([("a", 1), ("b", 1)])


def test_append_allows_new_and_missing_columns(spark, open_silver):
    open_silver().append(table(spark, [("a", 1)], PAIR_SCHEMA), "1")
    open_silver().append(table(spark, [("x", "b")], "`$extra` string, key string"), "2")
    open_silver().append(table(spark, [("c", 3)], PAIR_SCHEMA), "3")
    assert to_multiset(open_silver().read()) == to_multiset(
        [("a", 1, None), ("b", None, "x"), ("c", 3, None)]
    )


@pytest.mark.parametrize(
    "schema", ["key string, value string", "key string, Value string"]
)
def test_append_rejects_conflicting_schema(spark, open_silver, schema):
    open_silver().append(table(spark, [("a", 1)], PAIR_SCHEMA), "1")
    with pytest.raises(SchemaConflictError):
        open_silver().append(table(spark, [("b", "2")], schema), "2")
    assert to_tuples(open_silver().read()) == [("a", 1)]


def test_append_adds_nested_fields_without_rewriting_existing_files(spark, tmp_path):
    silver = FolderTable(spark, str(tmp_path), PAIR_SCHEMA)
    silver.append(table(spark, [({"a": 1},)], "meta struct<a: bigint>"), "1")
    original_mtimes = {
        file: file.stat().st_mtime_ns for file in tmp_path.rglob("*.parquet")
    }

    silver.append(table(spark, [({"b": "x"},), (None,)], "meta struct<b: string>"), "2")
    assert to_multiset(silver.read()) == to_multiset(
        [((1, None),), ((None, "x"),), (None,)]
    )
    assert {
        file: file.stat().st_mtime_ns for file in original_mtimes
    } == original_mtimes
    with pytest.raises(SchemaConflictError, match="meta.a"):
        silver.append(table(spark, [({"a": "1"},)], "meta struct<a: string>"), "3")


def test_write_supports_schema_evolution_and_overwrite(spark, gold):
    gold.write(table(spark, [("a", 1)], PAIR_SCHEMA), "append")
    gold.write(table(spark, [("b", True)], "key string, extra boolean"), "append")
    assert to_multiset(gold.read()) == to_multiset([("a", 1, None), ("b", None, True)])
    with pytest.raises(SchemaConflictError):
        gold.write(table(spark, [(1,)], "key bigint"), "append")

    gold.write(table(spark, [("c", 3)], PAIR_SCHEMA))
    assert to_tuples(gold.read()) == [("c", 3)]


def test_uncommitted_batch_is_not_visible_and_can_be_retried(
    spark, tmp_path, monkeypatch
):
    batch_table = BatchTable(spark, str(tmp_path), PAIR_SCHEMA)
    batch_table.append(table(spark, [("a", 1)], PAIR_SCHEMA), "1")
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made to fail"):
        patch.setattr(filesystem, "move", Mock(side_effect=OSError("made to fail")))
        batch_table.append(table(spark, [("lost", 2)], PAIR_SCHEMA), "2")
    assert to_tuples(batch_table.read()) == [("a", 1)]

    files_before = set(tmp_path.rglob("*.parquet"))
    batch_table.append(table(spark, [("b", 2)], PAIR_SCHEMA), "2")
    parquet_df = spark.read.parquet(str(tmp_path), recursiveFileLookup=True)
    assert (
        to_multiset(batch_table.read())
        == to_multiset(parquet_df)
        == to_multiset([("a", 1), ("b", 2)])
    )
    assert files_before < set(tmp_path.rglob("*.parquet"))


def test_read_includes_batches_appended_by_another_instance(spark, tmp_path):
    reader, writer = (BatchTable(spark, str(tmp_path), PAIR_SCHEMA) for _ in range(2))
    writer.append(table(spark, [("a", 1)], PAIR_SCHEMA), "z")
    assert to_tuples(reader.read()) == [("a", 1)]

    for key, batch_id in [("b", "y"), ("c", "x")]:
        writer.append(table(spark, [(key, 1)], PAIR_SCHEMA), batch_id)
    assert reader.read().count() == 3


def test_overwrite_preserves_unrelated_files_and_keeps_rows_on_failure(spark, tmp_path):
    (tmp_path / "_precious").write_text("someone else's file")
    gold = PartitionedTable(
        spark, str(tmp_path), PAIR_SCHEMA, Partitioning.by_hash(["value"])
    )
    gold.write(table(spark, [("a", 1)], PAIR_SCHEMA))

    with pytest.raises(SparkRuntimeException):
        gold.write(
            gold.read().withColumn("value", F.raise_error("made to fail").cast("long"))
        )
    gold.write(gold.read().withColumn("value", F.col("value") + 1))
    assert read_with_plain_spark(spark, tmp_path) == to_multiset([("a", 2)])
    gold.write(gold.read().where("value > 2"))
    assert (
        not read_with_plain_spark(spark, tmp_path) and (tmp_path / "_precious").exists()
    )


@pytest.mark.parametrize("published", [False, True])
def test_upsert_is_applied_exactly_once_after_crash_during_publish(
    spark, tmp_path, monkeypatch, published
):
    def increment_values():
        keyed_table = KeyedTable(spark, str(tmp_path), PAIR_SCHEMA, ["key"])
        if "more" not in keyed_table.applied():
            keyed_table.upsert(
                keyed_table.read().withColumn("value", F.col("value") + 1), "more"
            )

    def replace_then_fail(
        self, partitions, df, original_replace=PartitionedTable.replace
    ):
        original_replace(self, partitions, df if published else df.where("key = 'a'"))
        raise OSError("made to fail")

    initial_df = table(spark, [("a", 1), ("b", 5)], PAIR_SCHEMA)
    KeyedTable(spark, str(tmp_path), PAIR_SCHEMA, ["key"]).upsert(initial_df, "first")
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made to fail"):
        patch.setattr(PartitionedTable, "replace", replace_then_fail)
        increment_values()
    increment_values()
    increment_values()
    assert read_with_plain_spark(spark, tmp_path) == to_multiset([("a", 2), ("b", 6)])


def test_upsert_rewrites_only_affected_date_partitions(spark, tmp_path):
    keyed_table = KeyedTable(
        spark,
        str(tmp_path),
        DATED_SCHEMA,
        DATED_SCHEMA.names,
        Partitioning("on", F.col("day")),
    )
    keyed_table.upsert(
        table(spark, [("a", date(2024, 1, 1)), ("b", None)], DATED_SCHEMA), "1"
    )
    files_before = set(tmp_path.rglob("*.parquet"))
    keyed_table.upsert(table(spark, [("c", None)], DATED_SCHEMA), "2")
    files_after = set(tmp_path.rglob("*.parquet"))
    assert [file.parent.name for file in files_after & files_before] == [
        "on=2024-01-01"
    ]
    assert len(files_after) == 2 and keyed_table.read().count() == 3


def test_failed_upsert_leaves_table_unchanged(spark, tmp_path):
    keyed_table = KeyedTable(spark, str(tmp_path), PAIR_SCHEMA, ["key"])
    keyed_table.upsert(table(spark, [("a", 1)], PAIR_SCHEMA), "1")
    failing_df = keyed_table.read().withColumn(
        "value", F.raise_error("made to fail").cast("long")
    )
    with pytest.raises(SparkRuntimeException):
        keyed_table.upsert(failing_df, "2")
    assert to_tuples(keyed_table.read()) == [("a", 1)]


def test_append_rejects_path_traversal_in_batch_id(spark, tmp_path):
    with pytest.raises(ValueError):
        BatchTable(spark, str(tmp_path), PAIR_SCHEMA).append(
            table(spark, [], PAIR_SCHEMA), "../elsewhere"
        )


def test_lookup_prunes_date_partitions(spark, tmp_path):
    first_date = date(2024, 1, 1)
    second_date = date(2024, 1, 2)
    batch_table = BatchTable(spark, str(tmp_path), DATED_SCHEMA, date_column="day")
    batch_table.append(
        table(spark, [("a", first_date), ("b", second_date)], DATED_SCHEMA), "1"
    )
    for file in tmp_path.glob(f"*/day={second_date}/*.parquet"):
        # Corrupt the file so the lookup fails unless this partition is pruned.
        file.write_bytes(b"not Parquet")
    assert to_tuples(
        batch_table.read_others("2", table(spark, [("c", first_date)], DATED_SCHEMA))
    ) == [("a", first_date)]


def test_upserts_and_deletes_keep_table_readable_as_plain_parquet(spark, tmp_path):
    keyed_table = KeyedTable(spark, str(tmp_path), PAIR_SCHEMA, ["key"])
    batches = {
        "1": [("a", 1, False), ("b", 1, False), (None, 1, False)],
        "2": [("a", 2, False), ("b", None, True)],
        "3": [(None, 3, False), ("c", 3, False)],
        "4": [("b", 4, False), ("c", None, True)],
    }
    for batch_id in [*batches, "2"]:
        changes_df = table(
            spark, batches[batch_id], "key string, value bigint, gone boolean"
        )
        keyed_table.upsert(changes_df, batch_id, delete_where="gone")

    assert to_multiset(keyed_table.read()) == to_multiset(
        [("a", 2), ("b", 4), (None, 3)]
    )
    assert read_with_plain_spark(spark, tmp_path) == to_multiset(keyed_table.read())
    assert keyed_table.applied() == list(batches)
    lookup_keys_df = table(spark, [("a",), ("c",), (None,), (None,)], "key string")
    assert to_multiset(keyed_table.find(lookup_keys_df)) == to_multiset(
        [("a", 2), (None, 3)]
    )
