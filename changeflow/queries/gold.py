"""Jobs that build the gold table of window counts, and the dashboard reports based on it."""

from pyspark.sql import DataFrame, SparkSession

from changeflow.analytics import dashboard, quality
from changeflow.models.anomalies import window_anomalies
from changeflow.operators.parse import parse_fields
from changeflow.operators.windows import (
    GOLD_FIELDS,
    compute_gold_counts,
    filter_timestamped_events,
    count_by_window,
)
from changeflow.plans.gold import (
    IncrementalGold,
    build_gold,
    get_gold_table,
    repair_gold,
)
from changeflow.sources.datasets import Dataset
from changeflow.sources.scratch import create_scratch_folder


def sliding_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by wiki, bot flag and type in five-minute windows with a two-minute slide."""
    return count_by_window(
        filter_timestamped_events(Dataset(spark, data_dir).history())
    )


def gold_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute historical window counts in the flat six-column gold schema without writing them."""
    return compute_gold_counts(Dataset(spark, data_dir).history())


def gold_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the event history, write it to a gold table and return the table."""
    return build_gold(
        Dataset(spark, data_dir).history(),
        get_gold_table(spark, create_scratch_folder(spark)),
    )


def gold_append_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gold after two append runs: over the history, then over the history plus messages."""
    dataset = Dataset(spark, data_dir)
    gold = get_gold_table(spark, create_scratch_folder(spark))
    silver = dataset.history().select(*GOLD_FIELDS)
    build_gold(silver, gold, mode="append")
    updated_silver = silver.unionByName(parse_fields(dataset.messages(), GOLD_FIELDS))
    return build_gold(updated_silver, gold, mode="append")


def gold_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge message counts into historical gold and return each row with its merge action."""
    dataset = Dataset(spark, data_dir)
    gold = IncrementalGold(spark, create_scratch_folder(spark))
    gold.add(compute_gold_counts(dataset.history()), "history")
    gold.add(
        compute_gold_counts(parse_fields(dataset.messages(), GOLD_FIELDS)), "messages"
    )
    return gold.read_with_actions("messages")


def gold_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily discrepancies between stored gold and counts recomputed from stored silver."""
    dataset = Dataset(spark, data_dir)
    return quality.gold_audit(dataset.stored_gold(), dataset.stored_silver())


def gold_repair_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy stored gold, repair the date partitions that do not match silver and return the copy."""
    dataset = Dataset(spark, data_dir)
    gold = get_gold_table(spark, create_scratch_folder(spark))
    gold.write(dataset.stored_gold())
    repair_gold(gold, dataset.stored_silver())
    return gold.read()


def dashboard_stored_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all three dashboard reports directly from stored gold, without reading any events."""
    return dashboard.build_ranked_reports(Dataset(spark, data_dir).stored_gold())


def activity_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line chart data: events per window, newest first, with row numbers."""
    return dashboard.activity_over_time(gold_projection(spark, data_dir))


def timeline_newest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line chart data without row numbers, which is cheaper to compute."""
    return dashboard.sort_by_window_desc(
        dashboard.totals_by_window(gold_projection(spark, data_dir))
    )


def top_wikis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bar chart data: the top ten wikis by summed window counts."""
    return dashboard.top_wikis(gold_projection(spark, data_dir))


def bot_vs_human(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pie chart data: summed window counts for bots and for humans."""
    return dashboard.bot_vs_human(gold_projection(spark, data_dir))


def window_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score windows by deviation from the wiki's baseline volume, bot share and event type mix."""
    return window_anomalies(gold_projection(spark, data_dir))
