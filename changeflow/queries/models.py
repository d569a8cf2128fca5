"""Models trained on the event history. Predictive models are evaluated on held-out days."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.analytics.moderation import flag_reverted_edits
from changeflow.functions.clock import midnight_epoch_seconds
from changeflow.functions.events import has_event_time
from changeflow.models import bots, clusters, forecast, reverts
from changeflow.sources.datasets import Dataset
from changeflow.sources.scratch import create_scratch_folder

FIRST_SCORED_DAY = date(2024, 11, 2)
FORECAST_DAY = date(2024, 11, 3)


def bot_classifier(
    spark: SparkSession, data_dir: str, scored_from: date = FIRST_SCORED_DAY
) -> DataFrame:
    """Train and save a bot classifier on events before ``scored_from``, then score the rest."""
    events_df = Dataset(spark, data_dir).history().where(has_event_time())
    is_holdout = F.col("timestamp") >= midnight_epoch_seconds(scored_from)
    model_path = create_scratch_folder(spark)
    bots.train_bot_classifier(events_df.where(~is_holdout), model_path)
    scored_df = bots.score_bots(events_df.where(is_holdout), model_path)
    return scored_df.select(
        F.col("meta.id").alias("meta_id"), "user", "bot", "bot_score"
    )


def revert_risk_model(
    spark: SparkSession, data_dir: str, scored_from: date = FIRST_SCORED_DAY
) -> DataFrame:
    """Train and save a revert model; return held-out revisions with their risk and outcome."""
    events_df = Dataset(spark, data_dir).history()
    is_holdout = F.col("timestamp") >= midnight_epoch_seconds(scored_from)
    model_path = create_scratch_folder(spark)
    reverts.train_revert_model(events_df.where(~is_holdout), model_path)
    return reverts.score_revisions(
        flag_reverted_edits(events_df).where(is_holdout), model_path
    )


def activity_forecast(
    spark: SparkSession, data_dir: str, day: date = FORECAST_DAY
) -> DataFrame:
    """Return each wiki's hourly forecast for ``day``, with same-day and previous-day actuals."""
    return forecast.backtest(Dataset(spark, data_dir).history(), day)


def editor_behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each account to one of five clusters based on edit volume and behaviour."""
    return clusters.behaviour_clusters(Dataset(spark, data_dir).history())
