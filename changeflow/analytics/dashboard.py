"""The three dashboard reports, computed from the gold table.

The reports sum window counts. Because the windows overlap, ``total_edits`` and ``total`` count each
event two or three times. Despite its name, ``total_edits`` covers every event type.
See ``activity.activity_by_wiki`` for a comparison with the actual event counts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeflow.functions.clock import DAY, period_index
from changeflow.operators.ordered import BlockedOrder
from changeflow.operators.ranking import top_k
from changeflow.operators.windows import WINDOW_START
from changeflow.sources.scratch import materialize


def totals_by_window(gold: DataFrame) -> DataFrame:
    """Return the total event count for each window."""
    return gold.groupBy(WINDOW_START).agg(F.sum("event_count").alias("total_edits"))


def totals_by_wiki(gold: DataFrame) -> DataFrame:
    """Sum each wiki's event counts over all windows."""
    return gold.groupBy("wiki").agg(F.sum("event_count").alias("total_edits"))


def sort_by_window_desc(df: DataFrame) -> DataFrame:
    """Sort rows by window start, latest first."""
    return df.orderBy(F.desc(WINDOW_START))


def activity_over_time(gold: DataFrame) -> DataFrame:
    """Return line chart data: events per window, latest first and numbered in ``position``."""
    day = period_index(F.unix_seconds(WINDOW_START), DAY)
    descending_order = BlockedOrder([], -day, [F.desc(WINDOW_START)])
    totals = materialize(totals_by_window(gold))
    return sort_by_window_desc(
        descending_order.running_sum(totals, F.lit(1), "position")
    )


def top_wikis(gold: DataFrame, k: int = 10) -> DataFrame:
    """Return bar chart data: the top ``k`` wikis by total count, with ties broken by name."""
    return top_k(
        totals_by_wiki(gold), [F.desc("total_edits"), F.asc_nulls_last("wiki")], k
    )


def bot_vs_human(gold: DataFrame) -> DataFrame:
    """Return pie chart data: event counts summed by bot flag."""
    return gold.groupBy("is_bot").agg(F.sum("event_count").alias("total"))


def all_reports(gold: DataFrame) -> DataFrame:
    """Union the three reports into one table with ``report``, ``item`` and ``total`` columns."""
    return _union_reports(totals_by_window(gold), top_wikis(gold), bot_vs_human(gold))


def build_ranked_reports(gold: DataFrame) -> DataFrame:
    """Build ``all_reports`` with each row's chart ``position``, using a single scan of gold."""
    keys = [WINDOW_START, "wiki", "is_bot"]
    totals = materialize(
        gold.groupingSets([[key] for key in keys], *keys).agg(
            F.sum("event_count").alias("event_count"),
            *((F.grouping(key) == 0).alias(f"by_{key}") for key in keys),
        )
    )
    window_totals, wiki_totals, bot_totals = (totals.where(f"by_{key}") for key in keys)
    ranked_bot_totals = top_k(bot_vs_human(bot_totals), [F.desc("is_bot")], 2)
    return _union_reports(
        activity_over_time(window_totals),
        top_wikis(wiki_totals),
        ranked_bot_totals,
        "position",
    )


def _union_reports(
    window_totals: DataFrame,
    wiki_totals: DataFrame,
    bot_totals: DataFrame,
    *extra_cols: str,
) -> DataFrame:
    def format_report(
        name: str, df: DataFrame, item: Column, total_col: str
    ) -> DataFrame:
        projected = df.select(F.lit(name), item.cast("string"), total_col, *extra_cols)
        return projected.toDF("report", "item", "total", *extra_cols)

    user_type = F.when(F.col("is_bot"), "bot").otherwise("human")
    return (
        format_report(
            "over_time", window_totals, F.unix_seconds(WINDOW_START), "total_edits"
        )
        .unionByName(
            format_report("top_wikis", wiki_totals, F.col("wiki"), "total_edits")
        )
        .unionByName(format_report("bot_vs_human", bot_totals, user_type, "total"))
    )
