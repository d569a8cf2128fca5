"""Registry of the predefined queries and their SQL equivalents."""

import inspect
import re
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from changeflow.queries import (
    activity,
    editors,
    entities,
    feed,
    gold,
    ingest,
    lookups,
    messages,
    models,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    feed,
    messages,
    ingest,
    lookups,
    gold,
    streams,
    activity,
    editors,
    entities,
    models,
)
_SQL_FOLDER = files(__package__) / "sql"
_INCLUDE_PATTERN = re.compile(r"\{\{ (\w+) \}\}")


def all_queries() -> dict[str, Query]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in inspect.getmembers(module, inspect.isfunction)
        if member.__module__ == module.__name__ and not name.startswith("_")
    }


def equivalent_sql() -> dict[str, str]:
    """Return the equivalent DuckDB statement over the input tables for each query that has one."""
    return {
        file.name.removesuffix(".sql"): expand_sql(file.read_text(encoding="utf-8"))
        for file in _SQL_FOLDER.iterdir()
        if file.name.endswith(".sql")
    }


def expand_sql(sql: str) -> str:
    """Recursively replace each ``{{ name }}`` with the subquery in ``sql/shared/name.sql``."""

    def load_subquery(match: re.Match) -> str:
        sql_file = _SQL_FOLDER / "shared" / f"{match[1]}.sql"
        return f"(\n{expand_sql(sql_file.read_text(encoding='utf-8'))})"

    return _INCLUDE_PATTERN.sub(load_subquery, sql)
