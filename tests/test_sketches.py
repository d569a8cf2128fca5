"""Test that sketch estimates match exact results within their stated error bounds."""

from pyspark.sql import functions as F

from changeflow.analytics import sketches
from changeflow.queries.activity import approx_heavy_pages
from changeflow.queries.editors import approx_distinct_editors
from changeflow.queries.entities import approx_rolling_entities
from tests.builders import NOON
from tests.comparison import run_sql, to_tuples


def assert_close_counts(estimated, exact):
    """Assert that rows match, with a last-column tolerance of 5% or 2, whichever is larger."""
    estimates, exact_counts = (
        {row[:-1]: row[-1] for row in to_tuples(rows)} for rows in (estimated, exact)
    )
    assert estimates.keys() == exact_counts.keys()
    assert all(
        abs(estimates[key] - count) <= max(2, 0.05 * count)
        for key, count in exact_counts.items()
    )


def assert_heavy_hitters(estimated, exact):
    estimates, exact_counts = (
        {row[:2]: row[2] for row in to_tuples(rows)} for rows in (estimated, exact)
    )
    error_bound = 0.001 * sum(exact_counts.values())
    assert estimates.keys() >= {
        page for page, count in exact_counts.items() if count >= 2 * error_bound
    }
    assert all(exact_counts[page] >= error_bound for page in estimates)
    assert all(
        abs(estimate - exact_counts[page]) <= error_bound
        for page, estimate in estimates.items()
    )


def test_approx_distinct_editors(spark, data):
    exact_sql = """
        SELECT event_date, wiki, count(DISTINCT "user") FROM {{ timed_history }}
        WHERE wiki IS NOT NULL AND "user" IS NOT NULL GROUP BY CUBE (event_date, wiki)
    """
    assert_close_counts(
        approx_distinct_editors(spark, data.folder), run_sql(exact_sql, data.folder)
    )


def test_editor_sketch_size_is_bounded_at_high_cardinality(spark):
    events_df = spark.range(300_000).selectExpr(
        f"{NOON} AS timestamp", "'a' AS wiki", "id AS user"
    )
    sketches_df = sketches.editor_sketches(events_df)
    assert len(sketches_df.first().sketch) < 17_000
    assert (
        abs(sketches.distinct_editors(sketches_df).first().editors - 300_000) < 10_000
    )


def test_approx_rolling_entities(spark, data):
    exact_sql = """
        WITH touched AS (
            SELECT qid, "timestamp" // 3600 AS hour FROM {{ history_entities }}
            WHERE "timestamp" BETWEEN 0 AND 4102444799
        )
        SELECT last * 3600, count(*), count(DISTINCT qid)
        FROM (SELECT DISTINCT hour AS last FROM touched)
        JOIN touched ON hour BETWEEN last - 23 AND last
        GROUP BY last
    """
    assert_close_counts(
        approx_rolling_entities(spark, data.folder), run_sql(exact_sql, data.folder)
    )


def test_approx_heavy_pages(spark, data):
    exact_sql = "SELECT wiki, title, count(*) FROM change_history WHERE wiki || title IS NOT NULL"
    exact_counts = run_sql(f"{exact_sql} GROUP BY ALL", data.folder)
    assert_heavy_hitters(approx_heavy_pages(spark, data.folder), exact_counts)


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = F.col("id")
    title = (
        F.when(row_id % 500 == 0, "just heavy")
        .when(row_id % 1002 == 1, "just light")
        .when(row_id % 3 == 2, "hot")
        .otherwise(row_id.cast("string"))
    )
    events_df = spark.range(400_000).select(
        F.lit("a 1").alias("wiki"), title.alias("title")
    )
    assert_heavy_hitters(
        sketches.heavy_hitter_pages(events_df),
        events_df.groupBy("wiki", "title").count(),
    )
