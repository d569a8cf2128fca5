"""Tests for windowed counts, gold table write modes and dashboard reports."""

from collections import Counter
from functools import reduce

import pytest
from pyspark.sql import DataFrame

from changeflow.analytics import dashboard
from changeflow.analytics.activity import activity_by_wiki
from changeflow.operators.windows import TimeWindowSpec, compute_gold_counts
from changeflow.plans.gold import (
    IncrementalGold,
    build_gold,
    get_gold_table,
    repair_gold,
)
from changeflow.schemas import HISTORY_SCHEMA
from changeflow.sources.tables import FolderTable
from tests.builders import NOON, history
from tests.comparison import to_multiset, to_tuples


def test_windows_are_start_inclusive_and_end_exclusive(spark):
    seconds = [0, 59, 60, 119, 120, 300]
    events_df = history(
        spark, *[{"timestamp": NOON + s, "wiki": str(s)} for s in seconds], {}
    )
    window_starts = {second: [] for second in seconds}
    for start, _, wiki, *_ in sorted(to_tuples(compute_gold_counts(events_df))):
        window_starts[int(wiki)].append(start - NOON)
    assert window_starts == {
        0: [-240, -120, 0],
        59: [-240, -120, 0],
        60: [-120, 0],
        119: [-120, 0],
        120: [-120, 0, 120],
        300: [120, 240],
    }


def test_tumbling_windows_count_each_event_once(spark):
    events_df = history(
        spark, *[{"timestamp": NOON + second} for second in (0, 1, 600)]
    )
    assert sorted(
        to_tuples(compute_gold_counts(events_df, TimeWindowSpec(600, 600)))
    ) == [
        (NOON, NOON + 600, None, False, None, 2),
        (NOON + 600, NOON + 1200, None, False, None, 1),
    ]


@pytest.mark.parametrize(("size", "slide"), [(300, 120), (7, 3), (90, 30)])
def test_pane_aggregation_matches_naive_window_counts(spark, size, slide):
    seconds = [*range(0, 700, 11), 0, 1, 299, 300]
    expected_counts = Counter(
        start
        for second in seconds
        for start in range(second - size + 1, second + 1)
        if start % slide == 0
    )
    events_df = history(spark, *[{"timestamp": second} for second in seconds])
    window_spec = TimeWindowSpec(size, slide)
    assert {
        row[0]: row[-1]
        for row in to_tuples(compute_gold_counts(events_df, window_spec))
    } == expected_counts
    assert to_tuples(activity_by_wiki(events_df, window_spec)) == [
        (None, expected_counts.total(), len(seconds), 1)
    ]


def test_rejects_slide_longer_than_window():
    with pytest.raises(ValueError):
        TimeWindowSpec(60, 120)


@pytest.mark.parametrize(("mode", "rows"), [("overwrite", 3), ("append", 6)])
def test_rebuilding_gold_respects_write_mode(spark, tmp_path, mode, rows):
    gold = get_gold_table(spark, str(tmp_path))
    silver_df = history(spark, {"timestamp": NOON})
    build_gold(silver_df, gold, mode=mode)
    assert build_gold(silver_df, gold, mode=mode).count() == rows
    assert spark.read.parquet(str(tmp_path)).count() == rows


def test_repair_overwrites_only_mismatched_partitions_and_is_idempotent(
    spark, tmp_path
):
    def make_events(*days):
        return history(
            spark, *[{"timestamp": NOON + 86_400 * (day - 1)} for day in days]
        )

    def list_files():
        return set(tmp_path.rglob("*.parquet"))

    gold = get_gold_table(spark, str(tmp_path))
    silver_df = make_events(1, 1, 2, 2, 3)
    gold.write(
        compute_gold_counts(make_events(1, 2, 4)).union(
            compute_gold_counts(make_events(1))
        )
    )
    files_before = list_files()
    assert repair_gold(gold, silver_df) == ["2024-01-02", "2024-01-03", "2024-01-04"]
    assert {file.parent.name for file in files_before & list_files()} == {
        "window_date=2024-01-01"
    }
    expected_df = compute_gold_counts(make_events(1, 2, 2, 3)).union(
        compute_gold_counts(make_events(1))
    )
    assert to_multiset(
        spark.read.parquet(str(tmp_path)).drop("window_date")
    ) == to_multiset(expected_df)

    files_after = list_files()
    assert repair_gold(gold, silver_df) == [] and list_files() == files_after


def test_merging_batch_twice_matches_full_rebuild(spark, tmp_path):
    old_df = history(spark, {"timestamp": NOON}, {"timestamp": 0, "wiki": "a"})
    new_df = history(spark, {"timestamp": NOON + 120})
    gold = IncrementalGold(spark, str(tmp_path))
    for events_df, batch_id in [(old_df, "old"), (new_df, "new"), (new_df, "new")]:
        gold.add(compute_gold_counts(events_df), batch_id)
    assert to_multiset(gold.read()) == to_multiset(
        compute_gold_counts(old_df.union(new_df))
    )
    assert to_multiset(
        spark.read.parquet(str(tmp_path)).select(gold.read().columns)
    ) == to_multiset(gold.read())


def test_incremental_gold_skips_processed_silver_batches(spark, tmp_path):
    batches = {
        batch_id: history(spark, {"timestamp": NOON + ord(batch_id)}, {})
        for batch_id in "abz"
    }
    silver = FolderTable(spark, f"{tmp_path}/silver", HISTORY_SCHEMA)
    gold = IncrementalGold(spark, f"{tmp_path}/gold")
    gold.catch_up(silver)
    silver.append(batches["a"], "a")
    gold.catch_up(silver)
    for file in tmp_path.glob("silver/*/*.parquet"):
        # Corrupt the processed file so that any attempt to reread it fails.
        file.write_bytes(b"not Parquet")

    for batch_id in "zb":
        silver.append(batches[batch_id], batch_id)
    gold.catch_up(silver)
    gold.catch_up(silver)
    assert to_multiset(gold.read()) == to_multiset(
        compute_gold_counts(reduce(DataFrame.union, batches.values()))
    )
    with pytest.raises(ValueError, match="silver does not have"):
        gold.catch_up(FolderTable(spark, f"{tmp_path}/other", HISTORY_SCHEMA))


def test_activity_over_time_sorts_newest_first(sample):
    window_starts, _, positions = zip(
        *to_tuples(dashboard.activity_over_time(compute_gold_counts(sample.history())))
    )
    assert list(window_starts) == sorted(window_starts, reverse=True)
    assert list(positions) == list(range(1, len(window_starts) + 1))


def test_top_wikis_sorts_by_count_descending_with_nulls_last_on_ties(spark):
    wikis = ["z", "z", None, "b", "B"]
    gold_df = compute_gold_counts(
        history(spark, *[{"timestamp": NOON, "wiki": wiki} for wiki in wikis])
    )
    ranked_wikis = to_tuples(dashboard.top_wikis(gold_df))
    assert ranked_wikis == [("z", 6, 1), ("B", 3, 2), ("b", 3, 3), (None, 3, 4)]
    assert dashboard.top_wikis(gold_df, k=2).count() == 2
