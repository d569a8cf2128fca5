"""Test model performance on holdout data and check for data leakage."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from changeflow.analytics.moderation import flag_reverted_edits
from changeflow.functions.clock import DAY, HOUR, midnight_epoch_seconds
from changeflow.models import anomalies, bots, clusters, forecast, reverts
from changeflow.operators.windows import TimeWindowSpec, compute_gold_counts
from changeflow.queries import models
from changeflow.queries.gold import window_anomaly_scores
from tests.builders import NOON, history
from tests.comparison import to_multiset, run_sql, to_tuples

HOLDOUT_FILTER = f'"timestamp" >= {midnight_epoch_seconds(models.FIRST_SCORED_DAY)}'


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    is_positive = labels.astype(bool)
    ranks = scores.rank()
    u_statistic = (
        ranks[is_positive].sum() - is_positive.sum() * (is_positive.sum() + 1) / 2
    )
    return u_statistic / (is_positive.sum() * (~is_positive).sum())


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def test_bot_classifier_holdout_auc(spark, sample):
    scored_df = models.bot_classifier(spark, sample.folder)
    holdout_sql = (
        'SELECT meta.id, "user", bot FROM {{ timed_history }} WHERE ' + HOLDOUT_FILTER
    )
    assert to_multiset(scored_df.drop("bot_score")) == to_multiset(
        run_sql(holdout_sql, sample.folder)
    )

    scored_pdf = to_pandas(scored_df)
    labelled_pdf = scored_pdf.dropna(subset="bot")
    assert scored_pdf.bot_score.between(0, 1).all()
    assert area_under_curve(labelled_pdf.bot, labelled_pdf.bot_score) > 0.9


def test_bot_classifier_generalizes_to_unseen_usernames(spark, tmp_path):
    def make_events(names):
        bot_fields = {"bot": True, "minor": True, "comment": "#batch"}
        human_fields = {"bot": False, "minor": False, "comment": "/* Life */ wording"}
        fields_by_suffix = {"1": bot_fields, "2": human_fields}
        return [
            {"user": name + suffix, **fields}
            for name in names
            for suffix, fields in fields_by_suffix.items()
        ]

    edge_cases = [{}, {"user": ""}, {"length": {"old": -(2**63), "new": 2**63 - 1}}]
    bots.train_bot_classifier(
        history(spark, *make_events("abc"), *edge_cases), str(tmp_path)
    )
    scored_pdf = to_pandas(
        bots.score_bots(history(spark, *make_events("xyz"), *edge_cases), str(tmp_path))
    )
    labelled_pdf = scored_pdf.dropna(subset="bot")
    assert len(scored_pdf) == 9 and scored_pdf.bot_score.between(0, 1).all()
    assert ((labelled_pdf.bot_score > 0.5) == labelled_pdf.bot).all()


def test_bot_score_has_no_label_leakage(messy, tmp_path):
    events_df = messy.history()
    model_path = str(tmp_path)
    bots.train_bot_classifier(events_df, model_path)
    flipped_df = events_df.withColumn("bot", ~F.col("bot"))
    scores_df, flipped_scores_df = (
        bots.score_bots(df, model_path).drop("bot") for df in (events_df, flipped_df)
    )
    assert to_multiset(scores_df) == to_multiset(flipped_scores_df)


def test_single_class_training_data_yields_constant_scores(spark, tmp_path):
    events_df = history(spark, {"user": "Robot", "bot": True}, {"user": "Ann"}, {})
    bots.train_bot_classifier(events_df, str(tmp_path))
    scored_df = bots.score_bots(events_df, str(tmp_path))
    assert to_tuples(scored_df.select("bot_score")) == [(0.5,)] * 3


def test_revert_model_holdout_auc(spark, sample):
    risks_pdf = to_pandas(models.revert_risk_model(spark, sample.folder))
    assert risks_pdf.risk.between(0, 1).all()
    assert area_under_curve(risks_pdf.reverted, risks_pdf.risk) > 0.8


def test_edits_similar_to_reverted_edits_have_higher_risk(spark, tmp_path):
    def make_edit(user, revision, old_length, new_length):
        return {
            **{
                "type": "edit",
                "wiki": "a",
                "title": "P",
                "timestamp": NOON,
                "user": user,
            },
            "revision": {"old": revision - 1, "new": revision},
            "length": {"old": old_length, "new": new_length},
        }

    def make_revert_history(indices):
        blanking_edits = [make_edit(f"192.0.2.{i}", 10 * i, 900, 0) for i in indices]
        reverting_edits = [
            make_edit(f"Editor {i}", 10 * i + 1, 0, 900) for i in indices
        ]
        return history(
            spark,
            *blanking_edits,
            *blanking_edits,
            *reverting_edits,
            {},
            {"type": "edit", "timestamp": 0},
        )

    reverts.train_revert_model(make_revert_history(range(5)), str(tmp_path))
    holdout_df = flag_reverted_edits(make_revert_history(range(5, 8)))
    risks_pdf = to_pandas(reverts.score_revisions(holdout_df, str(tmp_path)))
    assert len(risks_pdf) == 6 and risks_pdf.reverted.sum() == 3
    assert area_under_curve(risks_pdf.reverted, risks_pdf.risk) == 1


def test_each_holdout_revision_is_scored_and_labelled(spark, messy):
    labels_sql = """
        WITH edits AS (SELECT * FROM {{ timed_history }} WHERE type = 'edit')
        SELECT wiki, revision.new, bool_or(EXISTS (
            SELECT 1 FROM edits b
            WHERE a.wiki = b.wiki AND a.title = b.title AND a."user" <> b."user"
                AND b.revision.old = a.revision.new
                AND b.length.new = a.length.old AND b.length.new <> a.length.new))
        FROM edits a WHERE wiki IS NOT NULL AND revision.new IS NOT NULL AND
    """
    expected = run_sql(f"{labels_sql} {HOLDOUT_FILTER} GROUP BY 1, 2", messy.folder)
    assert to_multiset(
        models.revert_risk_model(spark, messy.folder).drop("risk")
    ) == to_multiset(expected)


def test_revert_risk_has_no_leakage_from_future_events(messy, tmp_path):
    events_df = messy.history()
    model_path = str(tmp_path)
    reverts.train_revert_model(events_df, model_path)
    pre_cutoff_df = events_df.where(
        F.col("timestamp") < midnight_epoch_seconds(models.FIRST_SCORED_DAY)
    )
    pre_cutoff_scores, all_scores = (
        to_multiset(
            reverts.score_revisions(flag_reverted_edits(df), model_path).drop(
                "reverted"
            )
        )
        for df in (pre_cutoff_df, events_df)
    )
    assert pre_cutoff_scores and pre_cutoff_scores <= all_scores


def test_forecast_outperforms_previous_day_baseline(spark, sample):
    hourly_pdf = to_pandas(models.activity_forecast(spark, sample.folder))
    forecast_error = ((hourly_pdf.forecast - hourly_pdf.actual) ** 2).sum()
    baseline_error = ((hourly_pdf.previous_day - hourly_pdf.actual) ** 2).sum()
    assert (hourly_pdf.groupby("wiki").size() == 24).all()
    assert forecast_error < 0.8 * baseline_error


def test_backtest_actuals_match_hourly_event_counts(spark, messy):
    start = midnight_epoch_seconds(models.FORECAST_DAY)
    events_sql = (
        'SELECT wiki, "timestamp" FROM {{ timed_history }} WHERE wiki IS NOT NULL'
    )
    counts = to_multiset(
        [
            (wiki, ts - ts % HOUR)
            for wiki, ts in to_tuples(run_sql(events_sql, messy.folder))
        ]
    )
    expected = [
        (wiki, hour, counts[wiki, hour], counts[wiki, hour - DAY])
        for wiki in {wiki for wiki, hour in counts if hour < start}
        for hour in range(start, start + DAY, HOUR)
    ]
    rows = to_tuples(models.activity_forecast(spark, messy.folder))
    assert to_multiset([row[:-1] for row in rows]) == to_multiset(expected)
    assert all(0 <= row[-1] < 1e9 for row in rows)


def test_forecast_has_no_leakage_from_target_day(spark):
    day = date(2024, 3, 10)
    start = midnight_epoch_seconds(day)
    past_events = [
        {"wiki": "daily", "timestamp": start - days_ago * DAY + 9 * HOUR}
        for days_ago in (1, 2, 3)
    ]
    past_events += [
        {"wiki": "long gone", "timestamp": 0},
        {"timestamp": start - 1},
        {"wiki": "undated"},
    ]
    holdout_events = [
        {"wiki": wiki, "timestamp": start + 9 * HOUR}
        for wiki in ("daily", "daily", "new")
    ]

    past_only_df, with_holdout_df = (
        forecast.backtest(history(spark, *rows), day)
        for rows in (past_events, past_events + holdout_events)
    )
    assert to_multiset(past_only_df.drop("actual")) == to_multiset(
        with_holdout_df.drop("actual")
    )
    totals_df = with_holdout_df.groupBy("wiki").sum(
        "actual", "previous_day", "forecast"
    )
    active_totals, inactive_totals = sorted(to_tuples(totals_df))
    assert active_totals == ("daily", 2, 1, pytest.approx(1, abs=1e-5))
    assert inactive_totals[:3] == ("long gone", 0, 0) and 0 < inactive_totals[3] < 1e-5
    assert max(to_tuples(with_holdout_df), key=lambda row: row[-1])[:4] == (
        "daily",
        start + 9 * HOUR,
        2,
        1,
    )


def test_forecast_gives_old_events_lower_nonzero_weight(spark):
    day = date(2024, 3, 10)
    ages = {"old": 40, "recent": 1}
    events = [
        {"wiki": wiki, "timestamp": midnight_epoch_seconds(day) - days_ago * DAY}
        for wiki, days_ago in ages.items()
    ]
    old_only_pdf = to_pandas(forecast.backtest(history(spark, events[0]), day))
    forecast_by_wiki = (
        to_pandas(forecast.backtest(history(spark, *events), day))
        .groupby("wiki")
        .forecast.sum()
    )
    assert old_only_pdf.forecast.sum() == pytest.approx(1)
    assert 0.05 < forecast_by_wiki["old"] < forecast_by_wiki["recent"]


def test_forecast_is_robust_to_timestamp_outliers(spark):
    day = date(2024, 3, 10)
    ages = [1, 2] * 200 + [10, 15, 20]
    events = [
        {"wiki": "a", "timestamp": midnight_epoch_seconds(day) - days_ago * DAY}
        for days_ago in ages
    ]
    assert (
        195
        < to_pandas(forecast.backtest(history(spark, *events), day)).forecast.sum()
        < 205
    )


def test_clusters_explain_most_of_the_variance(spark, data):
    clustered_df = models.editor_behaviour_clusters(spark, data.folder)
    profiles_sql = """
        SELECT "user", count(*), avg((bot IS TRUE)::INT), avg((minor IS TRUE)::INT),
               avg((type IS NOT DISTINCT FROM 'edit')::INT)
        FROM change_history WHERE "user" IS NOT NULL GROUP BY "user"
    """
    assert to_multiset(clustered_df.drop("cluster")) == to_multiset(
        run_sql(profiles_sql, data.folder)
    )

    users_pdf = to_pandas(clustered_df)
    features = users_pdf.filter(like="_share").assign(
        size=np.log(users_pdf.event_count)
    )
    features = (features - features.mean()) / features.std(ddof=0)
    residuals = features - features.groupby(users_pdf.cluster).transform("mean")
    assert users_pdf.cluster.between(0, 4).all()
    assert (residuals**2).to_numpy().sum() < 0.3 * (features**2).to_numpy().sum()


def test_users_with_identical_features_share_one_cluster(spark):
    events_df = history(spark, *[{"user": user} for user in "ABCDEFG" * 3], {})
    assert (
        to_tuples(clusters.behaviour_clusters(events_df).select("cluster"))
        == [(0,)] * 7
    )


def test_injected_anomalies_score_highest_and_report_main_cause(spark):
    def make_window_events(window_index, event_count=20, bot_count=4, log_count=2):
        start = NOON + 300 * window_index
        return [
            {
                "timestamp": start,
                "bot": i < bot_count,
                "type": "log" if i < log_count else "edit",
            }
            for i in range(event_count)
        ]

    normal_events = [
        event
        for i in range(60)
        for event in make_window_events(i, 18 + i % 5, 3 + i % 3)
    ]
    anomalous_events = (
        make_window_events(60, event_count=90, bot_count=18, log_count=9)
        + make_window_events(61, bot_count=20)
        + make_window_events(62, log_count=18)
    )
    gold_df = compute_gold_counts(
        history(spark, *normal_events, *anomalous_events), TimeWindowSpec(300, 300)
    )
    top_anomalies_df = (
        anomalies.window_anomalies(gold_df).orderBy(F.desc("anomaly_score")).limit(3)
    )
    assert dict(
        to_tuples(top_anomalies_df.select("main_cause", "window_start_timestamp"))
    ) == {
        "volume": NOON + 300 * 60,
        "bots": NOON + 300 * 61,
        "types": NOON + 300 * 62,
    }
