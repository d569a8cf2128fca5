"""Helpers for reshaping DataFrames to match a schema."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins with it are eliminated."""
    return (
        spark.range(0)
        .select(F.lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


def add_missing_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Add each column of ``schema`` that is missing from ``df`` as a typed null."""
    existing = set(df.columns)
    missing = [field for field in schema if field.name not in existing]
    return df.withColumns(
        {field.name: F.lit(None).cast(field.dataType) for field in missing}
    )


def flatten(df: DataFrame, struct: Column, *keep: Column | str) -> DataFrame:
    """Select the ``keep`` columns and one column per struct field. A null struct yields nulls.

    Spark inlines a regular projection into each downstream filter on it. Expanding the struct with
    a generator prevents that, so an expensive one, such as parsed JSON, is evaluated once per row.
    """
    return df.select(*keep, F.inline(F.array(struct)))


def with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column, using a generator to evaluate it once per row (see ``flatten``)."""
    return df.withColumn(name, F.explode(F.array(value)))


def enable_exchange_reuse(aggregated: DataFrame) -> DataFrame:
    """Allow a query plan to use an aggregated DataFrame several times with a single scan.

    Spark reuses a shuffle exchange only between identical branches, and column pruning can make
    them differ. Passing all columns through a generator prevents them from being pruned.
    """
    return flatten(aggregated, F.struct(*aggregated.columns))
