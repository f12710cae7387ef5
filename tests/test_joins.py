"""Test lookup joins and enrichment, including handling of skewed join keys."""

import pytest
from pyspark.sql.functions import col, count_if, expr, lit, repeat, spark_partition_id

from tests.support import assert_same_table, configured, physical_plan, tuples
from tillwatch.operators.enrichment import enrich, enrich_keeping_repeats
from tillwatch.operators.lookups import (
    Lookup,
    join_lookups,
    map_values,
    inner_join_lookup,
    anti_join_lookup,
)
from tillwatch.sources.workspace import create_small_dataframe, store


def largest_task_share(df, predicate="true"):
    partition_counts = df.groupBy(spark_partition_id()).agg(count_if(expr(predicate)))
    sizes = [size for _, size in partition_counts.collect()]
    return max(sizes) / sum(sizes)


def test_lookup_join_is_null_safe_and_keeps_unmatched_rows(spark, either_size):
    df = create_small_dataframe(
        spark, [(1, "a"), (None, "a"), (1, None), (2, "a")], "x int, y string"
    )
    lookup_df = create_small_dataframe(
        spark, [(1, "a", 10), (None, "a", 20)], "x int, y string, v int"
    )
    lookup = Lookup.of(lookup_df, ["x", "y"])
    assert tuples(join_lookups(df, lookup)) == [
        (None, "a", 20),
        (1, None, None),
        (1, "a", 10),
        (2, "a", None),
    ]
    assert tuples(inner_join_lookup(df, lookup)) == tuples(lookup_df)
    assert tuples(anti_join_lookup(df, lookup)) == [(1, None), (2, "a")]


def test_lookup_is_broadcast_only_within_threshold(spark):
    small_lookup, large_lookup = (
        Lookup.of(spark.range(100).withColumn("text", repeat(lit("x"), length)), ["id"])
        for length in (1, 1_000)
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "50k"}):
        assert "hashpartitioning" not in physical_plan(
            join_lookups(spark.range(10), small_lookup)
        )
        assert "ShuffledHashJoin" in physical_plan(
            join_lookups(spark.range(10), large_lookup)
        )


@pytest.mark.parametrize(
    "hot_key", ["0L", "NULL", "-1L"], ids=["known", "null", "unknown"]
)
def test_hot_key_is_distributed_across_partitions(spark, as_if_large, hot_key):
    df = spark.range(90_000).withColumn("k", expr(f"if(id % 3 = 0, {hot_key}, id)"))
    lookup = Lookup.of(spark.range(90_000).selectExpr("id AS k", "id + 1 AS v"), ["k"])
    with configured(spark, {"spark.sql.shuffle.partitions": "32"}):
        joined = join_lookups(df, lookup)
        assert largest_task_share(joined) < 0.08
        assert (
            joined.filter("v <=> if(k >= 0, k + 1, NULL)").count()
            == joined.count()
            == 90_000
        )


def test_hot_key_hash_collision_does_not_duplicate_rows(spark, as_if_large):
    # Spark's hash functions skip nulls, so (1, null) and (null, 1) collide.
    df = spark.range(9_000).selectExpr(
        "nullif(id % 2, 0) AS a", "nullif(1 - id % 2, 0) AS b"
    )
    joined = join_lookups(
        df, Lookup.of(df.distinct().selectExpr("*", "a AS v"), ["a", "b"])
    )
    assert tuples(joined.groupBy("a", "v").count()) == [
        (None, None, 4_500),
        (1, 1, 4_500),
    ]


def test_hot_key_matches_across_integer_types(spark, as_if_large):
    df = spark.range(9_000).selectExpr("id", "int(1) AS k")
    joined = join_lookups(
        df, Lookup.of(spark.range(3).selectExpr("id AS k", "id AS v"), ["k"])
    )
    assert tuples(joined.groupBy("v").count()) == [(1, 9_000)]


def test_payload_is_shuffled_once_for_multiple_large_lookups(spark, as_if_large):
    df = spark.range(200).selectExpr(
        "id", "id % 7 AS a", "id % 5 AS b", "id / 2 AS payload"
    )
    lookup_a = Lookup.of(spark.range(6).selectExpr("id AS a", "id * 10 AS x"), ["a"])
    lookup_b = Lookup.of(spark.range(5).selectExpr("id AS b", "id * 100 AS y"), ["b"])
    joined = join_lookups(df, lookup_a, lookup_b)
    plan = physical_plan(joined).splitlines()
    assert (
        sum(
            "Exchange hash" in parent and "payload" in child
            for parent, child in zip(plan, plan[1:])
        )
        == 1
    )
    assert_same_table(
        joined, df.selectExpr("*", "if(a < 6, a * 10, NULL) AS x", "b * 100 AS y")
    )


def test_wide_join_preserves_columns_and_nested_types(spark, either_size):
    column_exprs = [f"id + {n} AS c{n}" for n in range(40)]
    df = spark.range(4).selectExpr(
        "map('m', id) AS m", *column_exprs, "id AS k", "array(id) AS a"
    )
    joined = join_lookups(
        df, Lookup.of(spark.range(2).selectExpr("id AS k", "'hit' AS v"), ["k"])
    )
    assert joined.columns == [*df.columns, "v"]
    assert joined.drop("v").orderBy("k").collect() == df.collect()
    assert tuples(joined.select("k", "v")) == [
        (0, "hit"),
        (1, "hit"),
        (2, None),
        (3, None),
    ]


@pytest.mark.parametrize("keep_misses", [True, False])
def test_map_values_distinguishes_null_value_from_missing_key(spark, keep_misses):
    lookup_df = create_small_dataframe(
        spark, [("a", "b"), ("b", "c"), ("n", None)], "old string, new string"
    )
    df = create_small_dataframe(spark, [(None,), ("a",), ("n",), ("z",)], "x string")
    mapped = map_values(
        df, Lookup.of(lookup_df, ["old"]), {"x": "y"}, keep_misses=keep_misses
    )
    unmatched_value = "z" if keep_misses else None
    assert tuples(mapped) == [
        (None, None),
        ("a", "b"),
        ("n", None),
        ("z", unmatched_value),
    ]


def test_enrich_flags_record_with_null_fields_as_matched(spark):
    records = create_small_dataframe(
        spark, [(0, None), (0, None), (9, "x")], "id bigint, v string"
    )
    joined = enrich(spark.range(2), records, "id", flag="has")
    assert tuples(joined) == [(0, True, None), (1, False, None)]


def test_enrich_with_many_duplicate_keys_avoids_partition_skew(spark, either_size):
    df = spark.range(5_000).withColumn("x", col("id") * 2)
    records = spark.range(0, 24_000, 1, 16).selectExpr(
        "if(id % 8 = 0, id, 7) AS id", "'r' AS v"
    )
    joined = enrich_keeping_repeats(df, records, "id")
    assert_same_table(joined, df.join(records, "id", "left"))
    assert largest_task_share(joined, "id = 7") < 0.1


@pytest.mark.parametrize("kept", ["true", "device IS NOT NULL"], ids=["all", "matched"])
def test_highly_compressed_large_tables_are_not_broadcast(spark, tmp_path, kept):
    def store_wide_table_and_project(name, column):
        null_columns = (f"double(NULL) AS unused_{i}" for i in range(60))
        wide_df = spark.range(0, 20_000, 1, 1).selectExpr(
            "id", f"id % 7 AS {column}", *null_columns
        )
        return store(wide_df, f"{tmp_path}/{name}").select("id", column)

    df = store_wide_table_and_project("rows", "card")
    records = store_wide_table_and_project("records", "device")
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "50k"}):
        joined = enrich(df, records, "id").filter(kept)
        assert len(joined.collect()) == 20_000
        assert "Broadcast" not in physical_plan(joined)
        filtered_plan = physical_plan(
            enrich(df, records.filter("id < 100"), "id").filter(kept)
        )
        assert "BroadcastHashJoin" in filtered_plan and "BuildLeft" not in filtered_plan
