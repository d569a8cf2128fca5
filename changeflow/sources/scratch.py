"""Materialize intermediate results on shared storage so they survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from changeflow.sources.filesystem import OwnedFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def create_scratch_folder(spark: SparkSession) -> str:
    """Return a new, empty folder on shared storage that is deleted when the application exits."""
    folder = _create_owned_folder(spark)
    folder.remove_at_exit()
    return folder.location


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete all data materialized inside the block on exit, e.g. at the end of a micro-batch."""
    folder = _create_owned_folder(spark)
    token = _scope.set(folder.location)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once, write the result to shared storage and read it back.

    This truncates the lineage, prevents side effects from being repeated after executor loss,
    and gives Spark accurate size statistics for choosing between broadcast and shuffle joins. An
    empty result is marked as such so the optimizer can eliminate joins against it.
    """
    return materialize_with_count(rows)[0]


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Like ``materialize``, but also return the row count."""
    return materialize_with_metric(rows, F.count("*"))


def materialize_with_metric(
    rows: DataFrame, aggregate: Column
) -> tuple[DataFrame, Any]:
    """Like ``materialize``, but also return an aggregate computed in the same pass."""
    return _materialize_to_folder(
        _scope.get() or create_scratch_folder(rows.sparkSession), rows, aggregate
    )


class IterationCheckpointer:
    """Checkpoints the state of each loop iteration, then deletes the previous checkpoint.

    Checkpoints belong to the scope in which the loop started, so each iteration can open its own.
    """

    def __init__(self) -> None:
        self._scope = _scope.get()
        self._folder: OwnedFolder | None = None

    def advance(
        self, rows: DataFrame, aggregate: Column | None = None
    ) -> tuple[DataFrame, Any]:
        """Checkpoint the next state and return it with an aggregate (the row count by default)."""
        spark, previous = rows.sparkSession, self._folder
        parent = self._scope or create_scratch_folder(spark)
        self._folder = OwnedFolder(spark, f"{parent}/{uuid.uuid4().hex}")
        aggregate = F.count("*") if aggregate is None else aggregate
        state = _materialize_to_folder(self._folder.location, rows, aggregate)
        if previous is not None:
            previous.remove()
        return state


def _materialize_to_folder(
    folder: str, rows: DataFrame, aggregate: Column
) -> tuple[DataFrame, Any]:
    spark = rows.sparkSession
    observation = Observation()
    location = f"{folder}/{uuid.uuid4().hex}"
    observed_df = rows.observe(
        observation, F.count("*").alias("rows"), aggregate.alias("value")
    )
    observed_df.write.parquet(location)
    stored_df = spark.read.schema(rows.schema).parquet(location)
    metrics = observation.get
    return stored_df if metrics["rows"] else stored_df.limit(0), metrics["value"]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the block; lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def _create_owned_folder(spark: SparkSession) -> OwnedFolder:
    return OwnedFolder(
        spark, f"{_get_shared_root(spark).rstrip('/')}/changeflow-{uuid.uuid4().hex}"
    )


def _get_shared_root(spark: SparkSession) -> str:
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
        )
    return _get_local_root()


@cache
def _get_local_root() -> str:
    root = tempfile.mkdtemp(prefix="changeflow-")
    atexit.register(shutil.rmtree, root, ignore_errors=True)
    return root
