"""Compare running aggregates, row indexes and history features against brute-force results."""

import statistics
from fractions import Fraction

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import desc, spark_partition_id

from tests.support import configured, tuples
from tillwatch.operators.history import (
    TrailingStatistic,
    compute_prior_statistics,
    compute_trailing_statistics,
)
from tillwatch.operators.ordering import (
    get_first_rows,
    with_row_index,
    slice_rows,
    split_head,
)
from tillwatch.operators.running import Max, Sum, with_running_aggregates
from tillwatch.sources.workspace import create_small_dataframe

EVENT_DDL = "id int, k string, t bigint, x double, c string"
events = st.lists(
    st.tuples(
        st.sampled_from(["hot", "hot", "hot", "cold", None]),
        st.integers(-12, 12),
        st.sampled_from([0.1, 0.1, -3.0, 7.5, 1e12]),
        st.sampled_from(["a", "b", "", None]),
    ),
    min_size=25,
    max_size=60,
).map(lambda samples: [(row_id, *event) for row_id, event in enumerate(samples)])


def approx_tuple(values):
    return tuple(
        value if value is None else pytest.approx(value, rel=1e-9) for value in values
    )


@given(records=events)
def test_running_aggregates_span_range_partitions(spark, as_if_large, records):
    result_df = with_running_aggregates(
        create_small_dataframe(spark, records, EVENT_DDL),
        [desc("id")],
        by=["k"],
        before={"sum": Sum("t"), "max": Max("t")},
        overall={"all": Sum("t")},
    )
    for row in result_df.collect():
        group = [(row_id, t) for row_id, key, t, _, _ in records if key == row.k]
        preceding = [t for row_id, t in group if row_id > row.id]
        assert row[-3:] == (
            sum(preceding),
            max(preceding, default=None),
            sum(t for _, t in group),
        )


def test_row_index_distributes_large_group_across_partitions(spark, as_if_large):
    with configured(spark, {"spark.sql.shuffle.partitions": "32"}):
        indexed_df = with_row_index(spark.range(50_000), [desc("id")], "n")
        partition_counts = (
            indexed_df.filter("id + n = 49999")
            .groupBy(spark_partition_id())
            .count()
            .collect()
        )
    assert sum(row[1] for row in partition_counts) == 50_000
    assert max(row[1] for row in partition_counts) < 50_000 / 20


def test_slice_rows_deduplicates_positions(spark, either_size):
    sliced_df = slice_rows(
        spark.range(20), [desc("id")], [0, 3, 99, range(3, 10, 3), range(5, 5)]
    )
    assert tuples(sliced_df) == [(0, 19), (3, 16), (6, 13), (9, 10)]
    assert tuples(get_first_rows(spark.range(20), [desc("id")], 2)) == [(18,), (19,)]


@pytest.mark.parametrize("head", [3, Fraction(2, 3)])
def test_split_head_divides_duplicates_at_boundary(spark, either_size, head):
    df = create_small_dataframe(spark, [(2,), (1,), (2,), (3,), (2,)], "t int")
    actual = tuples(split_head(df, ["t"], head))
    assert actual == [("head", 1), ("head", 2), ("head", 2), ("rest", 2), ("rest", 3)]


@given(records=events)
def test_prior_statistics_use_only_earlier_events(spark, as_if_large, records):
    df = create_small_dataframe(spark, records, EVENT_DDL)
    actual = tuples(compute_prior_statistics(df, ["id"], ["k"], "t", "x", "c"))
    for row, (row_id, key, event_time, _, _) in zip(actual, records, strict=True):
        history = [
            (t, x, c) for _, k, t, x, c in records if k == key and t < event_time
        ]
        values = [x for _, x, _ in history]
        expected = (
            row_id,
            len(history),
            statistics.mean(values) if history else None,
            statistics.stdev(values) if len(history) > 1 else None,
            len({c for _, _, c in history} - {None}),
            event_time - max(t for t, _, _ in history) if history else None,
        )
        assert row == approx_tuple(expected)


@given(records=events)
def test_trailing_statistics_exclude_events_outside_window(spark, as_if_large, records):
    features = {
        "rows": TrailingStatistic("count", 1),
        "mean": TrailingStatistic("mean", 5, "x"),
        "kinds": TrailingStatistic("distinct", 3, "c"),
    }
    df = create_small_dataframe(spark, records, EVENT_DDL)
    actual = tuples(compute_trailing_statistics(df, ["id"], ["k"], "t", features))
    for row, (row_id, key, event_time, _, _) in zip(actual, records, strict=True):
        history = [
            (event_time - t, x, c)
            for _, k, t, x, c in records
            if k == key and t < event_time
        ]
        values = [x for age, x, _ in history if age <= 5]
        expected = (
            row_id,
            sum(age <= 1 for age, _, _ in history),
            statistics.mean(values) if values else None,
            len({c for age, _, c in history if age <= 3} - {None}),
        )
        assert row == approx_tuple(expected)


def test_trailing_window_length_must_be_positive():
    with pytest.raises(ValueError, match="trailing"):
        TrailingStatistic("count", 0)
