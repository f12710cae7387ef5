"""Cheaper, approximate versions of the exact jobs, for tables too large to process exactly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from tillwatch import schema
from tillwatch.jobs import job
from tillwatch.operators.metrics import compute_binned_auc
from tillwatch.operators.sketches import (
    CountMinSketch,
    approx_distinct,
    approx_quantiles,
)
from tillwatch.plans.entities import read_entity_rows
from tillwatch.plans.evaluation import CLASS_COUNTS
from tillwatch.schema import (
    AMOUNT,
    CARD,
    DEVICE,
    DOMAIN,
    ENTITY_KEY,
    ID,
    LABEL,
    SPLIT_TAG,
    TIME,
    TRAIN,
)
from tillwatch.sources.tables import read_side, read_splits
from tillwatch.sources.workspace import resolve_output_folder


@job
def approx_group_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-card distinct counts of amounts, email domains and devices in bounded memory."""
    df = read_splits(spark, data_dir, [CARD, AMOUNT, DOMAIN], [DEVICE])
    return df.groupBy(CARD).agg(
        count("*").alias("row_count"),
        approx_distinct(AMOUNT).alias("amount_count"),
        approx_distinct(DOMAIN).alias("domain_count"),
        approx_distinct(DEVICE).alias("device_count"),
    )


@job
def approx_frequency_encode(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Frequency-encode the entity key from a saved fixed-size sketch, without a shuffle join."""
    df = read_entity_rows(spark, data_dir)
    output_path = resolve_output_folder(spark, "entity-sketch", out_dir)
    CountMinSketch.fit(df, ENTITY_KEY).save(output_path)
    return (
        CountMinSketch.load(spark, output_path)
        .with_share(df, "uid_fe")
        .select(SPLIT_TAG, ID, "uid_fe")
    )


@job
def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and the 1st and 99th percentiles of every numeric model input."""
    columns = schema.numeric_columns(schema.KEPT_TYPES, without=(ID, TIME))
    return approx_quantiles(
        read_splits(spark, data_dir, columns), columns, [1, 25, 50, 75, 99]
    )


@job
def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the ROC AUC of several columns as fraud scores, without ranking the rows."""
    score_cols = [AMOUNT, "dist1", "c1", "c13", "d1", "d15"]
    df = read_side(spark, data_dir, TRAIN, [*score_cols, LABEL])
    auc_df = compute_binned_auc(df, score_cols, LABEL)
    return auc_df.selectExpr("column_name", *CLASS_COUNTS, "auc")
