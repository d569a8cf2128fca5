"""Helpers for comparing results with each other and with reference SQL, ignoring row order."""

from collections import Counter
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from changeflow.queries.catalog import equivalent_sql, expand_sql

TABLES = (
    "change_history",
    "change_messages",
    "feed_lines",
    "entity_records",
    "entity_cache",
    "lookup_responses",
    "stored_silver",
    "stored_gold",
)


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run a SQL statement in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table_name in TABLES:
            connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        return connection.sql(expand_sql(sql)).to_arrow_table()


def expected_rows(query_name: str, data_dir: str | Path) -> pa.Table:
    """Return the result of a catalog query's reference SQL."""
    return run_sql(equivalent_sql()[query_name], data_dir)


def to_tuples(rows: DataFrame | pa.Table) -> list[tuple]:
    """Convert rows to hashable tuples, preserving order, with timestamps as epoch seconds."""
    return list(zip(*map(_to_python_values, _as_arrow(rows).columns)))


def to_multiset(rows: DataFrame | pa.Table | list[tuple]) -> Counter:
    """Convert rows to a multiset."""
    return Counter(rows if isinstance(rows, list) else to_tuples(rows))


def assert_same_table(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, reporting a sample of mismatched rows."""
    actual_table = _as_arrow(actual)
    assert _schema_signature(actual_table) == _schema_signature(expected)
    actual_counts = to_multiset(actual_table)
    expected_counts = to_multiset(expected)
    unexpected = list(actual_counts - expected_counts)[:3]
    missing = list(expected_counts - actual_counts)[:3]
    assert (
        not unexpected and not missing
    ), f"unexpected: {unexpected}\nmissing: {missing}"


def _as_arrow(rows: DataFrame | pa.Table) -> pa.Table:
    return rows.toArrow() if isinstance(rows, DataFrame) else rows


def _schema_signature(table: pa.Table) -> list[tuple[str, int]]:
    return [(field.name, field.type.id) for field in table.schema]


def _to_python_values(column: pa.ChunkedArray) -> list:
    if pa.types.is_timestamp(column.type):
        micros = column.cast(pa.int64()).to_pylist()
        return [None if value is None else value / 1e6 for value in micros]
    return [_to_hashable(value) for value in column.to_pylist()]


def _to_hashable(value: Any) -> Any:
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, list):
        return tuple(map(_to_hashable, value))
    return round(value, 10) if isinstance(value, float) else value
