"""Tests for row-wise expressions and mergeable moments."""

import statistics
from datetime import datetime

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import col

from tillwatch.functions import moments, timeline
from tillwatch.functions.amounts import amount_total, cents
from tillwatch.functions.keys import composite_key
from tillwatch.functions.missing import fill_missing, mask_sentinel
from tillwatch.functions.sql_text import number, with_expressions
from tillwatch.sources.workspace import create_small_dataframe


def evaluate(spark, expression, ddl, records):
    rows = [record if isinstance(record, tuple) else (record,) for record in records]
    return [
        row[0]
        for row in create_small_dataframe(spark, rows, ddl).select(expression).collect()
    ]


def test_cents_are_equal_for_equal_fractions(spark):
    amounts = [59.95, 9.95, -1.25, -1.0, 1e300, None]
    assert evaluate(spark, cents("x"), "x double", amounts) == [
        0.95,
        0.95,
        0.75,
        0.0,
        0.0,
        None,
    ]


def test_amount_total_preserves_precision_across_magnitudes(spark):
    assert evaluate(spark, amount_total("x"), "x double", [1e18, 0.125, -1e18]) == [
        0.125
    ]


def test_amount_total_handles_values_outside_decimal_range(spark):
    assert evaluate(spark, amount_total("x"), "x double", [None, 1e25]) == [1e25]
    assert evaluate(
        spark, amount_total("x"), "x double", [1e308, 1e308, -1e308, 2.0]
    ) == [1e308]


def test_month_index_rolls_over_at_midnight(spark):
    seconds = [-2_592_000, 0, 86_399, 86_400, 2_764_799, 2_764_800, None]
    months = evaluate(spark, timeline.month_index("s"), "s bigint", seconds)
    assert months == [10, 11, 11, 12, 12, 13, None]


def test_timestamps_ignore_daylight_saving(spark):
    new_york_dst_gap = datetime(2018, 3, 11, 2, 30)
    seconds = int((new_york_dst_gap - timeline.ORIGIN).total_seconds())
    actual = evaluate(spark, timeline.offset_timestamp("s"), "s bigint", [seconds])
    assert actual == [new_york_dst_gap]


def test_first_use_day_is_stable_over_time(spark):
    records = [(907_200, 3.0), (1_745_280, 13.0), (43_200, 2.0), (43_200, None)]
    days = evaluate(
        spark, timeline.first_use_day("s", "d"), "s bigint, d double", records
    )
    assert days == [7, 7, -2, 1]


def test_anchor_delta_subtracts_fractional_days(spark):
    delta = timeline.anchor_delta("d", "s")
    assert evaluate(spark, delta, "s bigint, d double", [(129_600, 10.0)]) == [8.5]


@pytest.mark.parametrize("missing_flag", [0, 1])
def test_gap_flag(spark, missing_flag):
    flag = timeline.gap_flag("a", "b", missing_flag=missing_flag)
    actual = evaluate(
        spark, flag, "a double, b double", [(1.0, 4.0), (1.0, 5.0), (1.0, None)]
    )
    assert actual == [0, 1, missing_flag]


def test_composite_keys_do_not_collide(spark):
    pairs = [
        ("a_b", "c"),
        ("a", "b_c"),
        ("a\\", "_c"),
        ("a", None),
        ("a", "\\N"),
        (None, "a"),
    ]
    keys = evaluate(spark, composite_key("a", "b"), "a string, b string", pairs)
    assert len(set(keys)) == len(pairs)


def test_composite_key_normalizes_negative_zero_in_doubles_but_not_strings(spark):
    assert len(set(evaluate(spark, composite_key("x"), "x double", [0.0, -0.0]))) == 1
    assert (
        len(set(evaluate(spark, composite_key("x"), "x string", ["0.0", "-0.0"]))) == 2
    )


def test_null_nan_and_sentinel_are_treated_as_missing(spark):
    values = [None, float("nan"), -1.0, -2.0]
    assert evaluate(spark, mask_sentinel("x"), "x double", values) == [
        None,
        None,
        None,
        -2.0,
    ]
    assert evaluate(spark, fill_missing("x", 0), "x double", values) == [
        0.0,
        0.0,
        0.0,
        -2.0,
    ]


@pytest.mark.parametrize("value", [-(2**63), 0.1 + 0.2, -1e-300, float("inf"), None])
def test_number_literals_are_exact(spark, value):
    assert spark.sql(f"SELECT {number(value)}").first()[0] == value


def test_with_expressions_handles_special_characters_in_column_names(spark):
    df = spark.range(1).selectExpr("1 AS `a.b`", "2 AS `c``d`")
    assert with_expressions(df, {"a.b": "5", "e f": "6"}).first() == (5, 2, 6)


@pytest.mark.parametrize("values", [[1e9 + n / 8 for n in range(30)], [0.1] * 30])
def test_merged_moments_match_direct_computation(spark, values):
    df = create_small_dataframe(
        spark, [(n % 7, x) for n, x in enumerate(values)], "part int, x double"
    )
    partials_df = df.groupBy("part").agg(moments.compute_moments("x").alias("m"))
    window = Window.orderBy("part").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    for merged in (
        moments.merge_moments("m"),
        moments.merge_moments_over_window(col("m"), window),
    ):
        result_df = partials_df.select(merged.alias("m")).select(
            "m.mean", moments.sample_stddev(col("m"))
        )
        mean, stddev = result_df.first()
        assert mean == pytest.approx(statistics.mean(values), rel=1e-14)
        assert stddev == pytest.approx(statistics.stdev(values), rel=1e-7, abs=0)
