"""Full rebuilds, partition repairs and incremental updates of the gold window counts table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.analytics.quality import compare_gold
from changeflow.operators.windows import (
    GOLD_GROUP_KEYS,
    WINDOW_START,
    TimeWindowSpec,
    compute_gold_counts,
    window_date,
)
from changeflow.schemas import DATE, GOLD_SCHEMA, STRING, fields_of, struct_of
from changeflow.sources.keyed import KeyedTable
from changeflow.sources.partitioned import PartitionedTable, Partitioning, WriteMode
from changeflow.sources.scratch import materialize, scratch_scope
from changeflow.sources.tables import CatalogTable, Table, register_external_table

_INCREMENTAL_GOLD_SCHEMA = struct_of(
    {**fields_of(GOLD_SCHEMA), "created_in": STRING, "changed_in": STRING}
)

GoldTable = PartitionedTable | CatalogTable


def window_date_partitioning() -> Partitioning:
    """Return the partitioning of window counts by the UTC date of the window start."""
    return Partitioning("window_date", window_date())


def get_gold_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return gold as a plain Parquet table partitioned by date."""
    return PartitionedTable(spark, path, GOLD_SCHEMA, window_date_partitioning())


def build_gold(
    silver: DataFrame,
    gold: GoldTable,
    windows: TimeWindowSpec = TimeWindowSpec(),
    mode: WriteMode = "overwrite",
) -> DataFrame:
    """Aggregate all of silver, write the counts to gold and return the stored table.

    The default mode is idempotent. With ``mode="append"`` each run appends a full set of counts,
    so reports count previously processed events once per run.
    """
    gold.write(compute_gold_counts(silver, windows), mode)
    return gold.read()


def repair_gold(
    gold: PartitionedTable,
    silver: DataFrame,
    windows: TimeWindowSpec = TimeWindowSpec(),
) -> list[str]:
    """Overwrite the gold partitions that differ from a recount of silver and return their dates.

    Matching partitions are not rewritten. No state is kept between runs: a partition left
    partially replaced by a failure is detected as a mismatch on the next run.
    """
    with scratch_scope(gold.spark):
        expected_counts = materialize(compute_gold_counts(silver, windows))
        error_count = F.col("missing") + F.col("repeated") + F.col("miscounted")
        mismatches = (
            compare_gold(gold.read(), expected_counts)
            .where(error_count > 0)
            .select("window_date")
        )
        dates = sorted(day.isoformat() for (day,) in mismatches.collect())
        if dates:
            gold.replace(
                dates, expected_counts.where(window_date().cast("string").isin(dates))
            )
    return dates


def add_stored_counts(
    table: KeyedTable, counts: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Sum new and existing window counts, keeping the existing values in the ``stored`` column."""
    totals = {
        name: F.col(name) + F.zeroifnull(F.col("stored")[name]) for name in measures
    }
    return table.with_stored(counts).withColumns(totals)


class IncrementalGold:
    """A gold table that merges in counts of new events, rewriting only the affected partitions."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        keys = [WINDOW_START, *GOLD_GROUP_KEYS]
        self._table = KeyedTable(
            spark, path, _INCREMENTAL_GOLD_SCHEMA, keys, window_date_partitioning()
        )

    def add(self, counts: DataFrame, batch: str) -> None:
        """Add counts to the stored totals, unless the batch has already been applied."""
        if batch in self._table.applied():
            return
        batch_name = F.lit(batch)
        audit_columns = {
            "created_in": F.coalesce("stored.created_in", batch_name),
            "changed_in": batch_name,
        }
        merged = add_stored_counts(self._table, counts, ["event_count"])
        self._table.upsert(merged.withColumns(audit_columns), batch)

    def catch_up(
        self, silver: Table, windows: TimeWindowSpec = TimeWindowSpec()
    ) -> None:
        """Merge in the counts of the batches appended to silver since the last call.

        They are committed under the latest batch's name, so a single write records both the counts
        and the progress. A gold table updated this way must not receive any other batches.
        """
        silver_batches = silver.batches()
        applied_batches = self._table.applied()
        if applied_batches and applied_batches[-1] not in silver_batches:
            raise ValueError(
                f"gold has counted a batch that silver does not have: {applied_batches[-1]}"
            )
        new_batches = (
            silver_batches[silver_batches.index(applied_batches[-1]) + 1 :]
            if applied_batches
            else silver_batches
        )
        if new_batches:
            self.add(
                compute_gold_counts(silver.read(new_batches), windows), new_batches[-1]
            )

    def publish_as(self, table_name: str) -> None:
        """Register the current counts, including new partitions, as an external SQL table."""
        schema = struct_of(
            {**fields_of(GOLD_SCHEMA), window_date_partitioning().column: DATE}
        )
        register_external_table(self._spark, table_name, self._path, schema)

    def read(self) -> DataFrame:
        """Return the current counts, equivalent to the result of a full rebuild."""
        return self._table.read().select(*GOLD_SCHEMA.names)

    def read_with_actions(self, latest_batch: str) -> DataFrame:
        """Return the current counts with each row's ``merge_action`` for the latest batch."""
        action = (
            F.when(F.col("created_in") == latest_batch, "inserted")
            .when(F.col("changed_in") == latest_batch, "updated")
            .otherwise("kept")
        )
        return self._table.read().select(
            *GOLD_SCHEMA.names, action.alias("merge_action")
        )
