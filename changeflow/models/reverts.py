"""Predict the risk that an edit is reverted, so patrollers can review the riskiest edits first."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.analytics.moderation import flag_reverted_edits
from changeflow.functions.events import all_not_null
from changeflow.models.classifier import EventClassifier, event_features

# Every account is reverted occasionally, so estimating its own revert rate takes many edits.
_PRIOR_EVENTS = 20.0


def train_revert_model(events: DataFrame, path: str) -> None:
    """Train a model on the edits and reverts in ``events`` and save it to a new directory."""
    _build_classifier(path).train(flag_reverted_edits(events), F.col("reverted"))


def score_edits(edits: DataFrame, path: str) -> DataFrame:
    """Add ``risk`` using a saved model. Features come only from the edit, to avoid data leakage."""
    return _build_classifier(path).score(edits, "risk")


def score_revisions(edits: DataFrame, path: str) -> DataFrame:
    """Score labelled edits and return each revision's outcome and the risk of its first event."""
    return (
        score_edits(edits.where(all_not_null("wiki", "revision.new")), path)
        .groupBy("wiki", F.col("revision.new").alias("revision_id"))
        .agg(
            F.bool_or("reverted").alias("reverted"),
            F.min(F.struct("timestamp", "risk"))["risk"].alias("risk"),
        )
    )


def _build_classifier(path: str) -> EventClassifier:
    return EventClassifier(
        path, {**event_features(), "bot": F.col("bot")}, _PRIOR_EVENTS
    )
