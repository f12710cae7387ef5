"""Tests for fitting, applying, saving and loading encoders."""

import math

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.support import assert_same_table
from tillwatch.operators.columns import SchemaError
from tillwatch.operators.encoders import (
    DistinctCount,
    Encoder,
    Frequency,
    Key,
    Statistic,
    count_categories,
    fit_cross_codes,
    fit_group_features,
    fit_label_codes,
    fit_min_shift,
    statistics,
)
from tillwatch.sources.workspace import create_small_dataframe

BY_K = Key.of("k")


def column(spark, dtype, values):
    return create_small_dataframe(
        spark, enumerate(values), f"id int, x {dtype}"
    ).withColumn("k", lit(1))


def outputs(encoder, df):
    encoded_rows = (
        encoder.transform(df).orderBy("id").select(*encoder.outputs).collect()
    )
    return [row[0] if len(row) == 1 else tuple(row) for row in encoded_rows]


def test_label_codes_are_ordered_by_frequency_then_value(spark, either_size):
    encoder = fit_label_codes(column(spark, "string", [*"zzzbbaa", *[None] * 5]), ["x"])
    test_df = column(spark, "string", ["z", "a", "b", None, "new"])
    assert outputs(encoder, test_df) == [0, 1, 2, 3, 3]


def test_large_vocabulary_uses_lookup_table(spark, either_size):
    words = [f"w{n:04}" for n in range(500)]
    encoder = fit_label_codes(column(spark, "string", words), ["x"])
    assert [lookup.row_count for lookup in encoder.lookups] == [500]
    assert outputs(encoder, column(spark, "string", [*words, None, "?"])) == [
        *range(501),
        500,
    ]


def test_label_encoding_rejects_non_string_columns(spark):
    with pytest.raises(SchemaError, match="not text columns: x"):
        fit_label_codes(column(spark, "int", [1]), ["x"])


@given(values=st.lists(st.none() | st.text(max_size=2), min_size=20, max_size=60))
def test_vocabulary_codes_are_contiguous_and_shares_sum_to_one(
    spark, as_if_large, values
):
    vocabulary = count_categories(
        column(spark, "string", values).repartition(3), ["x"]
    ).collect()
    ranked = sorted(
        set(values) - {None}, key=lambda text: (-values.count(text), text.encode())
    )
    expected = ranked + [None] * (None in values)
    assert {row.code: row.category for row in vocabulary} == dict(enumerate(expected))
    assert sum(row.share for row in vocabulary) == pytest.approx(1)


def test_min_shift_reserves_sentinel_for_missing_values(spark):
    df = column(spark, "double", [-2.0, 0.0, 5.0, None, math.nan])
    assert outputs(fit_min_shift(df, ["x"]), df) == [0, 2, 7, -1, -1]
    assert outputs(fit_min_shift(df, ["x"], fill=None), df) == [0, 2, 7, None, None]


def test_frequency_encoding_can_preserve_sentinel(spark):
    df = column(spark, "double", [7.0, 7.0, None, -1.0])
    for sentinel, expected_last in [(None, 0.25), (-1.0, -1.0)]:
        encoder = fit_group_features(df, [Frequency(Key.of("x"), sentinel)])
        assert outputs(encoder, df) == [0.5, 0.5, 0.25, expected_last]


def test_feature_cross_codes_do_not_collide(spark, either_size):
    pairs = [("a_b", "c"), ("a", "b_c"), (None, "x"), ("null", "x"), ("null", "x")]
    records = [(n, *pair) for n, pair in enumerate(pairs)]
    df = create_small_dataframe(spark, records, "id int, a string, b string")
    encoder = fit_cross_codes(df, ["a", "b"])
    assert outputs(encoder, df) == [3, 2, 1, 0, 0]
    assert outputs(encoder, df.withColumn("b", lit("new"))) == [4] * 5


@pytest.mark.parametrize(
    ("values", "options", "expected"),
    [
        ([1.0, 3.0, -1.0], {}, (2.0, math.sqrt(2))),
        ([1.0, 3.0, math.nan], {}, (2.0, math.sqrt(2))),
        ([1.0, 3.0, -1.0], {"missing": "propagate"}, (-1.0, -1.0)),
        ([1.0, 3.0, -1.0], {"sentinel": None}, (1.0, 2.0)),
        ([5.0], {}, (5.0, -1.0)),
        ([5.0], {"fill": None}, (5.0, None)),
    ],
)
def test_missing_values_in_group_statistics(spark, values, options, expected):
    df = column(spark, "double", values)
    encoder = fit_group_features(
        df, statistics(["x"], [BY_K], ["mean", "std"], **options)
    )
    assert outputs(encoder, df)[0] == pytest.approx(expected)


def test_stddev_of_constant_values_is_exactly_zero(spark):
    df = column(spark, "double", [0.1] * 21).repartition(7)
    assert (
        outputs(fit_group_features(df, [Statistic("x", BY_K, "std")]), df) == [0.0] * 21
    )


def test_rejects_unknown_options(spark):
    with pytest.raises(ValueError, match="unknown statistics: mode"):
        fit_group_features(column(spark, "int", [1]), [Statistic("x", BY_K, "mode")])
    with pytest.raises(ValueError, match="missing must be"):
        Statistic("x", BY_K, missing="drop")


@pytest.mark.parametrize(("count_missing", "expected"), [(False, 2), (True, 3)])
def test_distinct_counts(spark, count_missing, expected):
    df = column(spark, "int", [1, 1, 3, None])
    encoder = fit_group_features(df, [DistinctCount("x", BY_K, count_missing)])
    assert outputs(encoder, df) == [expected] * 4
    assert outputs(encoder, df.withColumn("k", lit(2))) == [None] * 4


def test_spark_job_count_is_independent_of_value_column_count(spark):
    df = spark.range(50).selectExpr(
        "id % 3 AS k", *(f"id / {n} AS x{n}" for n in range(1, 21))
    )
    sc, job_counts = spark.sparkContext, []
    for value_cols in (["x1"], df.columns[1:]):
        job_group = f"fit of {len(value_cols)}"
        sc.setJobGroup(job_group, job_group)
        fit_group_features(df, statistics(value_cols, [BY_K], ["mean", "std"]))
        job_counts.append(len(sc.statusTracker().getJobIdsForGroup(job_group)))
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert job_counts[0] == job_counts[1] > 0


def test_encoder_save_load_round_trip(spark, tmp_path, either_size):
    df = spark.range(300).selectExpr(
        "id", "id % 4 AS k", "string(id) AS t", "id / 3 AS x"
    )
    encoder = (
        fit_label_codes(df, ["t"])
        + fit_min_shift(df, ["x"], suffix="_shifted")
        + fit_cross_codes(df, ["k", "t"])
        + fit_group_features(df, [Frequency(BY_K), Statistic("x", BY_K)])
    )
    encoder.save(spark, str(tmp_path))
    loaded = Encoder.load(spark, str(tmp_path))
    assert_same_table(loaded.transform(df), encoder.transform(df))
    assert loaded.output_schema(df).names == encoder.transform(df).columns
    assert [lookup.keys for lookup in loaded.only(["k_fe", "x_shifted"]).lookups] == [
        ("k",)
    ]


def test_combining_encoders_rejects_duplicate_output_columns():
    with pytest.raises(ValueError, match="same columns: x"):
        Encoder({"x": "1"}) + Encoder({"x": "2"})


@pytest.mark.parametrize(("missing", "median"), [("skip", 2.5), ("propagate", -1)])
def test_median_is_supported_as_named_statistic(spark, missing, median):
    records = [
        *((1, x) for x in (1.0, 1.0, 4.0, 900.0, -1.0, None)),
        (2, None),
        (None, 7.0),
    ]
    df = create_small_dataframe(spark, records, "k int, x double")
    features = [
        Statistic("x", Key.of("k"), "median", missing=missing),
        Frequency(Key.of("k")),
    ]
    encoded_df = fit_group_features(df, features).transform(df)
    assert dict(encoded_df.select("k", "x_k_median").collect()) == {
        1: median,
        2: -1,
        None: 7,
    }
    with pytest.raises(ValueError, match="unknown statistics: middle"):
        Statistic("x", Key.of("k"), "middle")
