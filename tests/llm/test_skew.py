"""Tests for per-group window aggregates, with and without hot keys."""

from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from tests.support import assert_same_table, configured
from tillwatch.llm.skew import with_group_aggregates, split_hot_keys


def test_hot_key_aggregates_match_window_without_partition_skew(spark, as_if_large):
    df = spark.range(0, 60_000, 1, 8).selectExpr(
        "id", "if(id % 3 = 0, NULL, id div 4) AS k"
    )
    with configured(spark, {"spark.sql.shuffle.partitions": "32"}):
        result_df = with_group_aggregates(df, ["k"], least=F.min("id"))
        partition_counts = (
            result_df.groupBy(spark_partition_id()).agg(F.count("least")).collect()
        )
    assert max(count for _, count in partition_counts) < 60_000 * 0.08
    assert_same_table(
        result_df, df.withColumn("least", F.min("id").over(Window.partitionBy("k")))
    )


def test_uniformly_distributed_keys_are_not_split(spark):
    assert (
        split_hot_keys(spark.range(60_000).selectExpr("id % 500 AS k"), ["k"])[1]
        is None
    )
