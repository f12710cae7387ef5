"""Model training and evaluation support: data splits, class weights, metrics and baselines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, expr, lit, when

from tillwatch import schema
from tillwatch.functions.keys import hash_bucket
from tillwatch.functions.timeline import month_index, month_label
from tillwatch.jobs import job
from tillwatch.models.boosting import feature_array
from tillwatch.operators.columns import columns_except
from tillwatch.operators.encoders import Statistic, fit_group_features
from tillwatch.operators.metrics import (
    NEGATIVES,
    POSITIVES,
    compute_auc,
    count_labels,
    compute_roc_curve,
    with_auc,
)
from tillwatch.operators.reshaping import tagged_union
from tillwatch.operators.sampling import (
    SPLIT_SEED,
    is_held_out,
    split_holdout,
    with_class_weights,
)
from tillwatch.plans.entities import ENTITY_INPUTS, with_entity_key
from tillwatch.plans.recipe import (
    BY_CARD,
    BY_CARD_ADDRESS,
    BY_ENTITY,
    NON_FEATURE_COLUMNS,
    feature_columns,
)
from tillwatch.schema import AMOUNT, ENTITY_KEY, ID, LABEL, TIME, TRAIN
from tillwatch.session import run_concurrently
from tillwatch.sources.tables import read_side

CLASS_COUNTS = (f"{POSITIVES} AS fraud_count", f"{NEGATIVES} AS clean_count")


@job
def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically split the labelled transactions 80/20 into training and holdout sets."""
    return read_side(spark, data_dir, TRAIN, [LABEL]).withColumns(
        {
            "split_bucket": hash_bucket(ID, SPLIT_SEED),
            "piece": when(is_held_out(ID), "holdout").otherwise("train"),
        }
    )


@job
def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble each labelled transaction's raw numeric inputs into an ordered feature array."""
    numeric_cols = schema.numeric_columns(schema.KEPT_TYPES)
    df = read_side(spark, data_dir, TRAIN, [*numeric_cols, LABEL])
    input_cols = columns_except([*feature_columns(), LABEL], NON_FEATURE_COLUMNS)
    features = feature_array([name for name in input_cols if name in numeric_cols])
    return df.select(ID, LABEL, features.alias("features"))


@job
def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight the training rows to balance the minority fraud class against the majority class."""
    train_df, _ = split_holdout(read_side(spark, data_dir, TRAIN, [LABEL]), ID)
    return with_class_weights(train_df, LABEL)


@job
def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC of the amount as a fraud score, per month and overall."""
    df = read_side(spark, data_dir, TRAIN, [TIME, AMOUNT, LABEL])
    segmented_df = df.withColumn("segment", month_label(TIME))
    monthly_df, overall_df = run_concurrently(
        spark,
        lambda: compute_auc(segmented_df, AMOUNT, LABEL, ["segment"]),
        lambda: compute_auc(df, AMOUNT, LABEL).withColumn("segment", lit("all")),
    )
    return monthly_df.unionByName(overall_df).selectExpr(
        "segment", *CLASS_COUNTS, "auc"
    )


@job
def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute true and false positives at each amount threshold, to choose an operating point."""
    return compute_roc_curve(
        read_side(spark, data_dir, TRAIN, [AMOUNT, LABEL]), AMOUNT, LABEL
    )


@job
def entity_rate_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score holdout rows by entity fraud rate, falling back to the card rate, then the global rate."""
    train_df, holdout_df = split_holdout(
        _read_labelled_entity_rows(spark, data_dir), ID
    )
    entity_rate, card_rate = (
        Statistic(LABEL, key, fill=None) for key in (BY_ENTITY, BY_CARD)
    )
    rate_encoder, global_rate = run_concurrently(
        spark,
        lambda: fit_group_features(train_df, [entity_rate, card_rate]),
        lambda: train_df.agg(avg(LABEL)).first()[0] or 0.0,
    )
    basis = (
        when(col(entity_rate.name).isNotNull(), "entity")
        .when(col(card_rate.name).isNotNull(), "card")
        .otherwise("all")
    )
    score = coalesce(entity_rate.name, card_rate.name, lit(global_rate))
    scored_df = rate_encoder.transform(holdout_df).select(
        ID, LABEL, score.alias("score"), basis.alias("basis")
    )
    return with_auc(scored_df, {"auc": "score"}, LABEL)


@job
def holdout_entity_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count holdout rows whose entity also appears in training, for random and time-based splits."""
    df = _read_labelled_entity_rows(spark, data_dir)
    last_month = df.agg(month_index(F.max(TIME))).first()[0]
    holdout_conditions = {
        "random": is_held_out(ID),
        "time": month_index(TIME) == last_month,
    }

    def compute_leakage(split_kind: str) -> DataFrame:
        entity_groups = df.withColumn("held", holdout_conditions[split_kind]).groupBy(
            *ENTITY_KEY
        )
        counts_df = entity_groups.agg(
            expr("count_if(held) AS held_rows"),
            expr(f"count_if(held AND {LABEL} = 1) AS held_frauds"),
            expr("any(NOT held) AS seen"),
            expr(f"any(NOT held AND {LABEL} = 1) AS known"),
        )
        return counts_df.selectExpr(
            "sum(held_rows) AS holdout_rows",
            "sum(held_frauds) AS holdout_frauds",
            "sum(held_rows) FILTER (WHERE seen) AS seen_rows",
            "sum(held_frauds) FILTER (WHERE known) AS known_frauds",
        )

    return tagged_union(
        {kind: compute_leakage(kind) for kind in holdout_conditions}, "split_kind"
    ).fillna(0)


@job
def entity_label_purity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare label purity (all fraud or all non-fraud) between entities and coarser groupings."""
    df = _read_labelled_entity_rows(spark, data_dir)
    group_keys = {key.name: key.columns for key in (BY_CARD, BY_CARD_ADDRESS)} | {
        "entity": ENTITY_KEY
    }
    label_counts_df = tagged_union(
        {
            name: count_labels(df, key, LABEL).drop(*key)
            for name, key in group_keys.items()
        },
        "key_name",
    )
    group_size = col(POSITIVES) + col(NEGATIVES)
    purity_category = (
        when(group_size == 1, "single")
        .when(col(POSITIVES) == 0, "clean")
        .when(col(NEGATIVES) == 0, "fraud")
        .otherwise("mixed")
    )
    return label_counts_df.groupBy("key_name", purity_category.alias("kind")).agg(
        count("*").alias("group_count"),
        F.sum(group_size).alias("row_count"),
        F.sum(POSITIVES).alias("fraud_count"),
    )


def _read_labelled_entity_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_entity_key(read_side(spark, data_dir, TRAIN, [*ENTITY_INPUTS, LABEL]))
