"""A state table that tracks the latest known revision of every page."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.functions.events import all_not_null, is_content_change
from changeflow.schemas import LONG, STRING, struct_of
from changeflow.sources.keyed import KeyedTable

# The payload fields required by ``PageState.apply``.
PAGE_FIELDS = (
    "type",
    "wiki",
    "title",
    "revision.new",
    "timestamp",
    "length.new",
    "user",
)

_PAGE_STATE_SCHEMA = struct_of(
    {
        "wiki": STRING,
        "title": STRING,
        "revision_id": LONG,
        "timestamp": LONG,
        "page_length": LONG,
        "last_user": STRING,
    }
)


class PageState:
    """One row per page. The highest revision id is kept, so late and duplicate events are safe."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(spark, path, _PAGE_STATE_SCHEMA, ["wiki", "title"])

    def apply(self, events: DataFrame, batch: str) -> None:
        """Insert new pages, and update existing pages that have a newer change in the events."""
        if batch in self._table.applied():
            return
        change = F.struct(
            F.col("revision.new").alias("revision_id"),
            "timestamp",
            F.col("length.new").alias("page_length"),
            F.col("user").alias("last_user"),
        )
        latest_changes = (
            events.where(
                is_content_change() & all_not_null("wiki", "title", "revision.new")
            )
            .groupBy("wiki", "title")
            .agg(F.max(change).alias("change"))
        )
        needs_upsert = F.col("stored").isNull() | (F.col("change") > F.col("stored"))
        updates = self._table.with_stored(latest_changes).where(needs_upsert)
        self._table.upsert(updates.select("wiki", "title", "change.*"), batch)

    def read(self) -> DataFrame:
        """Return every page with the id, timestamp, length and author of its latest revision."""
        return self._table.read()
