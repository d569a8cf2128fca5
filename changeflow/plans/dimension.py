"""The entity dimension table, which persists lookups to avoid repeated entity service requests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.functions.clock import HOUR, MICROS_PER_SECOND
from changeflow.functions.text import has_text
from changeflow.operators.entities import get_latest_cache_entries, join_entities
from changeflow.operators.lookup import lookup, lookup_with_count
from changeflow.schemas import ENTITY_SCHEMA, STRING, TIMESTAMP, fields_of, struct_of
from changeflow.sources.entity_service import EntityService
from changeflow.sources.keyed import KeyedTable
from changeflow.sources.scratch import materialize

MAX_AGE_SECONDS = 72 * HOUR

# The source of an entry: imported from a cache, or fetched from the service by this dimension.
ORIGIN_CACHE = "cache"
ORIGIN_FETCHED = "fetched"

_DIMENSION_SCHEMA = struct_of(
    {**fields_of(ENTITY_SCHEMA), "origin": STRING, "fetched_at": TIMESTAMP}
)


def join_dimension_entries(events: DataFrame, entries: DataFrame) -> DataFrame:
    """Enrich events with entity text from the dimension, recording its source in ``origin``."""
    origin = (
        F.when(~has_text(F.col("qid")), "no_id")
        .when(F.col("origin").isNull(), "unresolved")
        .when(F.col("origin") == ORIGIN_CACHE, "cache")
        .otherwise("service")
    )
    return join_entities(events, entries.drop("fetched_at")).withColumn(
        "origin", origin
    )


class EntityDimension:
    """Entity text, one row per resolved id. Failed lookups are not stored, so they are retried."""

    def __init__(self, spark: SparkSession, path: str, service: EntityService):
        self._table = KeyedTable(spark, path, _DIMENSION_SCHEMA, ["qid"])
        self._service = service

    def read(self) -> DataFrame:
        """Return ``qid``, ``label``, ``desc``, ``origin`` and ``fetched_at`` for all entries."""
        return self._table.read()

    def import_cache(self, cache: DataFrame, batch: str = "imported-cache") -> None:
        """Upsert the latest entry for each id from an append-only lookup cache."""
        self._table.upsert(
            get_latest_cache_entries(cache).withColumn("origin", F.lit(ORIGIN_CACHE)),
            batch,
        )

    def find(self, ids: DataFrame) -> DataFrame:
        """Return the stored entries that match the given ids."""
        return self._table.find(ids)

    def fetch(self, ids: DataFrame, batch: str) -> int:
        """Look up distinct ids, upsert the resolved ones and return the number of ids requested.

        No requests are made if the batch has already been applied.
        """
        if batch in self._table.applied():
            return 0
        lookup_results, id_count = lookup_with_count(ids, self._service)
        self._store_successes(lookup_results, F.current_timestamp(), batch)
        return id_count

    def fetch_unknown(self, ids: DataFrame, batch: str) -> int:
        """Call ``fetch`` for only the ids that are missing from the dimension."""
        if batch in self._table.applied():
            return 0
        return self.fetch(ids.join(self.read(), "qid", "left_anti"), batch)

    def revalidate(
        self, now: Column, batch: str, max_age_seconds: int = MAX_AGE_SECONDS
    ) -> DataFrame:
        """Refresh expired entries and return all entries with ``old_label`` and ``outcome``.

        The outcome is ``fresh`` for unexpired entries, otherwise ``confirmed``, ``changed`` or
        ``unavailable``. Unavailable entries keep their text and stay expired, so the next
        revalidation retries them. Each revalidation requires a unique batch name.
        """
        if batch in self._table.applied():
            raise ValueError(f"the dimension already has a batch named {batch}")
        age_micros = F.unix_micros(now) - F.unix_micros("fetched_at")
        is_expired = age_micros > max_age_seconds * MICROS_PER_SECOND
        entries = materialize(self.read().withColumn("expired", is_expired))
        lookup_results = lookup(entries.where("expired"), self._service)
        self._store_successes(lookup_results, now, batch)

        entity_text = F.struct("label", "desc")
        resolved = lookup_results.where(F.col("label").isNotNull()).select(
            "qid", entity_text.alias("new")
        )
        outcome = (
            F.when(~F.col("expired"), "fresh")
            .when(F.col("new").isNull(), "unavailable")
            .when(F.col("new") == entity_text, "confirmed")
            .otherwise("changed")
        )
        return entries.join(resolved, "qid", "left").select(
            "qid",
            F.col("label").alias("old_label"),
            F.coalesce("new.label", "label").alias("label"),
            F.coalesce("new.desc", "desc").alias("desc"),
            outcome.alias("outcome"),
        )

    def _store_successes(
        self, lookup_results: DataFrame, fetched_at: Column, batch: str
    ) -> None:
        resolved = lookup_results.where(F.col("label").isNotNull())
        audit_columns = {"origin": F.lit(ORIGIN_FETCHED), "fetched_at": fetched_at}
        self._table.upsert(resolved.withColumns(audit_columns), batch)
