"""Classify events as bot or human when the bot flag is missing or unreliable."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.models.classifier import EventClassifier, event_features

# Accounts rarely switch between bot and human, so even one past event is a strong signal.
_PRIOR_EVENTS = 1.0


def train_bot_classifier(events: DataFrame, path: str) -> None:
    """Train on events with a non-null bot flag and save the model to a new folder."""
    _build_classifier(path).train(events, F.col("bot"))


def score_bots(events: DataFrame, path: str) -> DataFrame:
    """Add ``bot_score`` from a saved model, scoring events independently without their bot flag."""
    return _build_classifier(path).score(events, "bot_score")


def _build_classifier(path: str) -> EventClassifier:
    features = {
        **event_features(),
        "named_like_a_bot": F.lower("user").contains("bot"),
        "comment_has_tag": F.col("comment").contains("#"),
    }
    return EventClassifier(path, features, _PRIOR_EVENTS)
