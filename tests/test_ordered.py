"""Test block-partitioned operators against pure Python references with varying block boundaries."""

from itertools import pairwise

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from changeflow.functions.clock import period_index
from changeflow.operators.ordered import (
    BlockedOrder,
    as_of_join,
    find_gaps,
    with_rolling_aggregates,
)
from changeflow.operators.throttle import throttle
from tests.builders import epoch_to_datetime, table
from tests.comparison import to_multiset, to_tuples

few_examples = settings(max_examples=6, deadline=None, derandomize=True, database=None)

keys = st.sampled_from(["a", "b", None])
positions = st.integers(-40, 40)
series = st.dictionaries(st.tuples(keys, positions), st.integers(-9, 9), min_size=30)


def create_series_df(spark, values):
    rows = [(key, position, value) for (key, position), value in values.items()]
    return table(spark, rows, "key string, at bigint, value bigint")


def get_values_between(values, key, start, end):
    return [
        value
        for (row_key, position), value in values.items()
        if row_key == key and start <= position <= end
    ]


@few_examples
@given(values=series, block_length=st.integers(1, 30))
def test_running_aggregates(spark, values, block_length):
    order = BlockedOrder(["key"], period_index(F.col("at"), block_length), ["at"])
    result_df = order.running_sum(
        create_series_df(spark, values), F.col("value"), "sum"
    )
    result_df = order.preceding_max(result_df, F.col("value"), "max")
    expected = [
        (
            key,
            position,
            value,
            sum(get_values_between(values, key, -99, position)),
            max(get_values_between(values, key, -99, position - 1), default=None),
        )
        for (key, position), value in values.items()
    ]
    assert to_multiset(result_df) == to_multiset(expected)


@few_examples
@given(values=series, length=st.integers(1, 12))
def test_rolling_aggregates(spark, values, length):
    aggregates = {"sum": F.sum("value")}
    result_df = with_rolling_aggregates(
        create_series_df(spark, values),
        ["key"],
        "at",
        length,
        aggregates,
        windows_per_block=2,
    )
    expected = [
        (
            key,
            position,
            value,
            sum(get_values_between(values, key, position - length + 1, position)),
        )
        for (key, position), value in values.items()
    ]
    assert to_multiset(result_df) == to_multiset(expected)


@few_examples
@given(
    points=st.lists(
        st.tuples(
            keys,
            st.sampled_from([0, 2**22, -(2**44), 2**63 - 41, 40 - 2**63]),
            positions,
        ),
        min_size=40,
    ),
    longer_than=st.integers(1, 9),
)
def test_find_gaps_across_full_bigint_range(spark, points, longer_than):
    rows = [(key, base + offset) for key, base, offset in points]
    expected = [
        (key, gap_start, gap_end)
        for key in ("a", "b", None)
        for gap_start, gap_end in pairwise(
            sorted(position for row_key, position in rows if row_key == key)
        )
        if gap_end - gap_start > longer_than
    ]
    gaps_df = find_gaps(
        table(spark, rows, "key string, at bigint"), ["key"], "at", longer_than
    )
    assert to_multiset(gaps_df) == to_multiset(expected)


@few_examples
@given(holes=st.sets(st.integers(-200, 200)), centre=st.sampled_from([0, 2**16, 2**40]))
def test_find_gaps_in_dense_positions_near_block_boundaries(spark, holes, centre):
    dense_positions = [
        centre + offset for offset in range(-200, 201) if offset not in holes
    ]
    gaps_df = find_gaps(
        table(
            spark, [(position,) for position in [*dense_positions, None]], "at bigint"
        ),
        [],
        "at",
        1,
    )
    assert sorted(to_tuples(gaps_df)) == [
        pair for pair in pairwise(dense_positions) if pair[1] - pair[0] > 1
    ]


@few_examples
@given(
    events=st.lists(st.tuples(keys, positions), min_size=20),
    versions=st.lists(st.tuples(keys, positions, st.sampled_from("xyz")), min_size=10),
)
def test_as_of_join(spark, events, versions):
    def get_version_as_of(key, ts):
        candidates = [
            (valid_from, text)
            for row_key, valid_from, text in versions
            if row_key == key and valid_from <= ts
        ]
        return max(candidates, default=(None, None))

    events_df = table(
        spark,
        [(key, epoch_to_datetime(ts)) for key, ts in events],
        "key string, at timestamp",
    )
    version_rows = [
        (key, epoch_to_datetime(valid_from), text) for key, valid_from, text in versions
    ]
    versions_df = table(spark, version_rows, "key string, since timestamp, text string")
    joined_df = as_of_join(
        events_df, versions_df, ["key"], "at", "since", block_seconds=7
    )
    assert to_multiset(joined_df) == to_multiset(
        [(key, ts, *get_version_as_of(key, ts)) for key, ts in events]
    )


@settings(few_examples, max_examples=4)
@given(values=series, pause=st.integers(1, 40))
def test_throttle(spark, values, pause):
    expected, next_allowed = [], {}
    for (key, position), value in sorted(values.items(), key=lambda item: item[0][1]):
        if position >= next_allowed.get(key, position):
            expected.append((key, position, value))
            next_allowed[key] = position + pause
    assert to_multiset(
        throttle(create_series_df(spark, values), ["key"], "at", pause)
    ) == to_multiset(expected)
