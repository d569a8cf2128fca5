"""Reports on reverts, edit wars, and moderator and edit filter actions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeflow.functions.events import all_not_null, event_date, has_event_time, is_bot
from changeflow.operators.joins import join_on_keys
from changeflow.operators.ranking import top_per_group
from changeflow.sources.partitioned import estimate_rows_per_task
from changeflow.sources.scratch import materialize, materialize_with_metric

# A revert is matched to its target edit on the target's revision ID and pre-edit page length.
_REVERT_LINK_COLUMNS = ["reverted_revision", "restored_length"]
_REVERT_JOIN_KEYS = ["wiki", "title", *_REVERT_LINK_COLUMNS]

_EDIT_FIELDS = [
    "type",
    "timestamp",
    "wiki",
    "title",
    "user",
    "bot",
    "revision",
    "length",
]


def get_revert_candidates(events: DataFrame) -> DataFrame:
    """Pair each revert with up to four candidate authors of the reverted edit.

    Excluding self-reverts removes at most one author. Keeping the first two usernames and the two
    latest edits therefore preserves the minimum username and latest timestamp among the rest.
    """
    edits, hot_revisions = _materialize_edits(events)
    # Few edits are involved in a revert, so filter out the rest before deduplicating and ranking.
    targets = materialize(
        _deduplicate_revert_targets(
            _filter_linked_edits(
                _key_as_revert_targets(edits),
                _key_as_reverting_edits(edits),
                hot_revisions,
            )
        )
    )
    reverting_edits = _deduplicate_reverting_edits(
        _filter_linked_edits(_key_as_reverting_edits(edits), targets, hot_revisions)
    )
    first_by_user = top_per_group(targets, _REVERT_JOIN_KEYS, ["reverted_user"], 2)
    latest_targets = top_per_group(targets, _REVERT_JOIN_KEYS, [F.desc("edited_at")], 2)
    return _pairs(reverting_edits, first_by_user.unionByName(latest_targets))


def flag_reverted_edits(events: DataFrame) -> DataFrame:
    """Return edits with a valid timestamp, flagged ``reverted`` if an input event reverts them."""
    # Another user reverted an edit if and only if the min or max reverter differs from its author.
    reverters = (
        _key_as_reverting_edits(events)
        .groupBy(*_REVERT_JOIN_KEYS)
        .agg(F.array(F.min("user"), F.max("user")).alias("undoers"))
    )
    has_other_reverter = F.exists("undoers", lambda reverter: reverter != F.col("user"))
    is_reverted = F.coalesce(_is_revertible() & has_other_reverter, F.lit(False))
    edits = join_on_keys(
        _key_as_revert_targets(events), reverters, _REVERT_JOIN_KEYS, "left"
    )
    return edits.select(*events.columns, is_reverted.alias("reverted"))


def reverts(events: DataFrame) -> DataFrame:
    """Return one row per revert with both users, the time to revert and a bot flag."""
    return (
        get_revert_candidates(events)
        .groupBy("wiki", "title", "reverted_revision", "reverting_revision")
        .agg(
            F.min("reverted_user").alias("reverted_user"),
            F.min("reverting_user").alias("reverting_user"),
            F.min(F.col("reverted_at") - F.col("edited_at")).alias("seconds_between"),
            F.bool_or("by_bot").alias("by_bot"),
        )
    )


def edit_wars(events: DataFrame, min_reverts: int = 3) -> DataFrame:
    """Find pairs of editors who reverted each other on the same page on the same day."""
    is_by_user_a = F.col("reverting_user") < F.col("reverted_user")
    revision = F.col("reverting_revision")
    count_a = F.col("reverts_by_a")
    count_b = F.col("reverts_by_b")
    return (
        _get_mutual_revert_pairs(events)
        .select(
            "wiki",
            "title",
            "event_date",
            F.least("reverting_user", "reverted_user").alias("user_a"),
            F.greatest("reverting_user", "reverted_user").alias("user_b"),
            is_by_user_a.alias("by_a"),
            revision,
        )
        .where(revision.isNotNull())
        .distinct()
        .groupBy("wiki", "title", "event_date", "user_a", "user_b")
        .agg(
            F.count_if("by_a").alias("reverts_by_a"),
            F.count_if(~F.col("by_a")).alias("reverts_by_b"),
        )
        .where((count_a > 0) & (count_b > 0) & (count_a + count_b >= min_reverts))
    )


def log_action_summary(events: DataFrame) -> DataFrame:
    """Count log events by type, action and edit filter ``measure`` (null if none was taken)."""
    filter_actions = F.transform(
        F.split("log_params.actions", ","), lambda action: F.trim(action)
    )
    return (
        events.where(F.col("type") == "log")
        .select(
            "wiki",
            "log_type",
            "log_action",
            F.col("log_params.filter").alias("filter_id"),
            F.explode_outer(F.array_distinct(F.array_remove(filter_actions, ""))).alias(
                "measure"
            ),
            "user",
            "title",
        )
        .groupBy("wiki", "log_type", "log_action", "filter_id", "measure")
        .agg(
            F.count("*").alias("event_count"),
            F.count_distinct("user").alias("users"),
            F.count_distinct("title").alias("pages"),
        )
    )


def _get_mutual_revert_pairs(events: DataFrame) -> DataFrame:
    """Join reverts to their targets for users who both reverted and were reverted on the page."""
    targets = _deduplicate_revert_targets(_key_as_revert_targets(events))
    reverting_edits = _deduplicate_reverting_edits(_key_as_reverting_edits(events))
    targets = materialize(
        join_on_keys(targets, reverting_edits, _REVERT_JOIN_KEYS, "left_semi")
    )
    reverting_edits = join_on_keys(
        reverting_edits, targets, _REVERT_JOIN_KEYS, "left_semi"
    )

    def filter_matching_users(
        df: DataFrame, user_col: str, other_df: DataFrame, other_user_col: str
    ) -> DataFrame:
        page_users = other_df.select(
            "wiki", "title", F.col(other_user_col).alias(user_col)
        ).distinct()
        return join_on_keys(df, page_users, page_users.columns, "left_semi")

    reverting_edits = materialize(
        filter_matching_users(
            reverting_edits, "reverting_user", targets, "reverted_user"
        )
    )
    return _pairs(
        reverting_edits,
        filter_matching_users(
            targets, "reverted_user", reverting_edits, "reverting_user"
        ),
    )


def _pairs(reverting_edits: DataFrame, targets: DataFrame) -> DataFrame:
    pairs = join_on_keys(reverting_edits, targets, _REVERT_JOIN_KEYS, "inner")
    return pairs.where(F.col("reverted_user") != F.col("reverting_user"))


def _materialize_edits(events: DataFrame) -> tuple[DataFrame, list[int]]:
    """Materialize the edits and, in the same scan, find revisions with too many rows for one task."""
    top_revisions = [
        F.expr(f"approx_top_k(revision.{field}, 100, 1000)") for field in ("old", "new")
    ]
    edits = _filter_timestamped_edits(events).select(*_EDIT_FIELDS)
    edits, counts = materialize_with_metric(edits, F.concat(*top_revisions))
    max_rows = estimate_rows_per_task(events)
    return edits, [
        revision
        for revision, row_count in counts
        if revision is not None and row_count > max_rows
    ]


def _filter_linked_edits(
    edits: DataFrame, other_edits: DataFrame, hot_revisions: list[int]
) -> DataFrame:
    """Semi-join edits to ``other_edits`` on the link columns, without shuffling that side's text.

    Edits of hot revisions bypass the join and are all kept, since they would skew a single task.
    """
    is_hot = F.col("reverted_revision").isin(hot_revisions)
    link_keys = other_edits.where(~is_hot).select(*_REVERT_LINK_COLUMNS)
    matched_edits = join_on_keys(
        edits.where(~is_hot), link_keys, _REVERT_LINK_COLUMNS, "left_semi"
    )
    return matched_edits.unionByName(edits.where(is_hot))


def _deduplicate_revert_targets(edits: DataFrame) -> DataFrame:
    """Deduplicate the revertible rows from ``_key_as_revert_targets`` by join key and author."""
    return (
        edits.where(_is_revertible())
        .groupBy(*_REVERT_JOIN_KEYS, F.col("user").alias("reverted_user"))
        .agg(F.max("timestamp").alias("edited_at"))
    )


def _deduplicate_reverting_edits(edits: DataFrame) -> DataFrame:
    """Deduplicate rows from ``_key_as_reverting_edits`` by join key, revision, author and date."""
    return edits.groupBy(
        *_REVERT_JOIN_KEYS,
        F.col("revision.new").alias("reverting_revision"),
        F.col("user").alias("reverting_user"),
        event_date().alias("event_date"),
    ).agg(F.min("timestamp").alias("reverted_at"), F.bool_or(is_bot()).alias("by_bot"))


def _filter_timestamped_edits(events: DataFrame) -> DataFrame:
    return events.where((F.col("type") == "edit") & has_event_time())


def _key_as_revert_targets(events: DataFrame) -> DataFrame:
    """Return edits with the join keys that identify them as potential revert targets."""
    keys = {
        "reverted_revision": F.col("revision.new"),
        "restored_length": F.col("length.old"),
    }
    return _filter_timestamped_edits(events).withColumns(keys)


def _key_as_reverting_edits(events: DataFrame) -> DataFrame:
    """Return edits with the join keys of the edit that each one would revert."""
    keys = {
        "reverted_revision": F.col("revision.old"),
        "restored_length": F.col("length.new"),
    }
    return (
        _filter_timestamped_edits(events)
        .withColumns(keys)
        .where(all_not_null(*_REVERT_JOIN_KEYS, "user"))
    )


def _is_revertible() -> Column:
    return all_not_null(*_REVERT_JOIN_KEYS, "user") & (
        F.col("length.old") != F.col("length.new")
    )
