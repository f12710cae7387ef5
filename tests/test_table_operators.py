"""Test column selection and casting, unions, unpivoting, sampling and aggregation."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, spark_partition_id

from tests.support import physical_plan, sample_dir, tuples
from tillwatch.operators import columns, reshaping, sampling
from tillwatch.operators.aggregates import (
    compute_column_minimums,
    group_distinct,
    group_statistics,
)
from tillwatch.operators.columns import SchemaError
from tillwatch.operators.profiling import group_by_null_pattern
from tillwatch.operators.versions import newest_per_key, deduplicate_within_batches
from tillwatch.schema import IDENTITY_FIELDS, KEPT_COLUMNS, SPLIT_TAG, TEST
from tillwatch.sources.tables import read_splits
from tillwatch.sources.workspace import create_small_dataframe

DECLARED_TYPES = {"id_01": "double", "key": "bigint", "note": "string"}


def test_conform_renames_and_casts(spark):
    raw_df = create_small_dataframe(
        spark, [("7", "n/a", "x")], "KEY string, `id-01` string, note string"
    )
    conformed_df = columns.conform_to_schema(raw_df, DECLARED_TYPES, ["id_01", "key"])
    assert conformed_df.dtypes == [("id_01", "double"), ("key", "bigint")]
    assert tuples(conformed_df) == [(None, 7)]


def test_conform_reports_all_schema_errors(spark):
    raw_df = spark.range(1).selectExpr("1 AS key", "2 AS KEY", "3 AS extra")
    with pytest.raises(
        SchemaError, match="lacks.*id_01, note.*undeclared.*extra.*repeats.*key"
    ):
        columns.conform_to_schema(raw_df, DECLARED_TYPES)


@pytest.mark.parametrize(
    "operation",
    [
        lambda df: columns.drop_columns(df, ["typo"]),
        lambda df: columns.rename_columns(df, {"typo": "x"}),
        lambda df: columns.cast_columns(df, {"typo": "int"}),
        lambda df: columns.columns_except(df.columns, ["typo"]),
        lambda df: columns.replace_values(df, {("typo",): {1: 2}}),
        lambda df: columns.split_target(df, "id", "typo"),
    ],
)
def test_unknown_columns_raise_schema_error(spark, operation):
    with pytest.raises(SchemaError, match="typo"):
        operation(spark.range(1))


def test_renames_and_replacements_do_not_cascade(spark):
    df = create_small_dataframe(spark, [("x", "y")], "a string, b string")
    assert columns.rename_columns(df, {"a": "b", "b": "a"}).columns == ["b", "a"]
    assert tuples(columns.replace_values(df, {("a", "b"): {"x": "y", "y": "z"}})) == [
        ("y", "z")
    ]


def test_split_filter_and_projection_prune_scans_and_columns(spark):
    df = read_splits(spark, sample_dir("sf0.001"), KEPT_COLUMNS, IDENTITY_FIELDS)
    plan = physical_plan(reshaping.filter_by_tag(df, SPLIT_TAG, TEST).select("card1"))
    assert plan.count("FileScan") == 1
    assert "ReadSchema: struct<card1:bigint>" in plan


@pytest.mark.parametrize("one_scan", [False, True])
def test_melt_preserves_types_and_precision(spark, one_scan):
    df = create_small_dataframe(
        spark, [(1, 0.5, "x", 2**60 + 1)], "k int, a double, b string, c bigint"
    )
    assert tuples(reshaping.melt(df, ["a", "b", "c"], ["k"], one_scan=one_scan)) == [
        (1, 0, 0.5, None, None),
        (1, 1, None, "x", None),
        (1, 2, None, None, 2**60 + 1),
    ]


def test_repeat_rows_distributes_large_counts_across_partitions(spark):
    df = create_small_dataframe(
        spark, [("none", 0), ("few", 3), ("many", 95_001)], "name string, n bigint"
    )
    repeated_df = reshaping.repeat_rows(df, "n").withColumn(
        "task", spark_partition_id()
    )
    assert tuples(repeated_df.groupBy("name").count()) == [("few", 3), ("many", 95_001)]
    assert repeated_df.filter("name = 'many'").select("task").distinct().count() > 1


def test_samples_are_nested_and_independent_of_partitioning(spark):
    df = spark.range(5_000)
    sample = set(tuples(sampling.sample_by_key(df, "id")))
    assert 400 < len(sample) < 600
    assert sample == set(tuples(sampling.sample_by_key(df.repartition(5), "id")))
    assert sample < set(tuples(sampling.sample_by_key(df, "id", 0.3)))
    with pytest.raises(ValueError, match="shares"):
        sampling.sample_by_key(df, "id", 1.5)


def test_holdout_is_disjoint_and_complete(spark):
    train_rows, holdout_rows = map(
        tuples, sampling.split_holdout(spark.range(1_000), "id")
    )
    assert sorted(train_rows + holdout_rows) == [(n,) for n in range(1_000)]


def test_folds_are_stratified_by_label(spark, either_size):
    df = spark.range(503).withColumn("label", expr("int(id % 9 = 0)"))
    folds_df = sampling.assign_folds(df, "id", "label", 5)
    sizes_df = folds_df.join(df, "id").groupBy("label", "fold").count()
    size_ranges_df = sizes_df.groupBy("label").agg(
        count("*"), F.max("count") - F.min("count")
    )
    assert tuples(size_ranges_df) == [(0, 5, 1), (1, 5, 1)]
    assert tuples(folds_df) == tuples(
        sampling.assign_folds(df.repartition(3), "id", "label", 5)
    )


def test_single_class_has_unit_weight(spark):
    df = spark.range(3).withColumn("label", lit(1))
    assert {
        row.weight for row in sampling.with_class_weights(df, "label").collect()
    } == {1.0}


def test_group_statistics_resolves_aggregates_by_name(spark, either_size):
    values = {
        "odd": [1, 1, 9],
        "even": [1, 2, 4, 9],
        "tied": [3, 3, 3, 8],
        "none": [None],
    }
    records = [(key, x) for key, xs in values.items() for x in xs]
    df = create_small_dataframe(spark, records, "k string, x int")
    result_df = group_statistics(df, ["k"], ["x"], ["median", "distinct", "sum"]).drop(
        "column_name"
    )
    assert tuples(result_df) == [
        ("even", 3.0, 4, 16),
        ("none", None, 0, None),
        ("odd", 1.0, 2, 11),
        ("tied", 3.0, 2, 17),
    ]
    with pytest.raises(ValueError, match="unknown statistics: middle"):
        group_statistics(df, ["k"], ["x"], ["mean", "middle"])


def test_distinct_counts_normalize_nan_and_signed_zero(spark):
    values = [float("nan"), float("nan"), 0.0, -0.0, None]
    df = create_small_dataframe(
        spark, [(None, x, "same") for x in values], "k int, x double, t string"
    )
    assert tuples(group_distinct(df, ["k"], ["x", "t"])) == [(None, 2, 1)]


def test_column_minimums_ignore_nulls(spark):
    df = create_small_dataframe(
        spark, [(3, None), (None, None), (-2, None)], "a int, b double"
    )
    assert compute_column_minimums(df, ["a", "b"]) == {"a": -2, "b": None}


def test_columns_are_grouped_by_null_pattern_not_null_count(spark):
    records = [(None, 1, None, 1), (1, None, 1, 1)]
    df = create_small_dataframe(spark, records, "a int, b int, c int, d int")
    groups = tuples(group_by_null_pattern(df, df.columns))
    assert groups == [(0, 1, 0, 2), (1, 1, 1, 1), (2, 1, 0, 2), (3, 0, 3, 1)]


def test_newest_per_key_preserves_nulls_in_latest_record(spark):
    records = [(1, None, "first"), (1, 2, None), (1, 1, "old"), (2, None, "only")]
    df = create_small_dataframe(spark, records, "k int, at int, v string")
    assert tuples(newest_per_key(df, ["k"], ["at"])) == [
        (1, 2, None),
        (2, None, "only"),
    ]


def test_deduplicate_within_batches_is_partition_local(spark):
    skewed_key_expr = "if(id % 1000 = 0, id + 9007199254740993, NULL) AS k"
    df = spark.range(0, 30_000, 1, 3).selectExpr(
        skewed_key_expr, "if(id % 2 = 0, '', NULL) AS t"
    )
    deduplicated = tuples(deduplicate_within_batches(df))
    assert set(deduplicated) == set(tuples(df.distinct()))
    assert len(deduplicated) == 30 + 3 * 2
