"""Jobs that identify entities (inferred customers) and compute entity-level features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, when

from tillwatch.functions.amounts import split_amount, combine_amount_parts
from tillwatch.functions.keys import composite_key
from tillwatch.functions.timeline import SECONDS_PER_DAY, first_use_day, month_index
from tillwatch.jobs import job
from tillwatch.operators.aggregates import ROW_COUNT, value_counts
from tillwatch.operators.columns import rename_columns
from tillwatch.operators.encoders import (
    DistinctCount,
    Frequency,
    Statistic,
    fit_group_features,
)
from tillwatch.operators.history import (
    TrailingStatistic,
    compute_prior_statistics,
    compute_trailing_statistics,
)
from tillwatch.operators.lookups import Lookup, join_lookups
from tillwatch.operators.reshaping import union_all
from tillwatch.plans.recipe import BY_ENTITY
from tillwatch.schema import (
    ADDRESS,
    AMOUNT,
    ANCHOR_DAY,
    CARD,
    DEVICE,
    DOMAIN,
    ENTITY_KEY,
    ID,
    LABEL,
    SPLIT_TAG,
    TEST,
    TIME,
    TRAIN,
)
from tillwatch.sources.tables import read_splits

ENTITY_INPUTS = (CARD, ADDRESS, TIME, "d1")

_MIN_MEAN = 0.001


def with_entity_key(df: DataFrame) -> DataFrame:
    """Add the anchor day column to raw transactions to complete the entity key."""
    return df.withColumn(ANCHOR_DAY, first_use_day(TIME, "d1"))


def read_entity_rows(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = (),
    identity: Sequence[str] = (),
) -> DataFrame:
    """Read the train and test transactions with their entity key and the requested columns."""
    return with_entity_key(
        read_splits(spark, data_dir, [*ENTITY_INPUTS, *columns], identity)
    )


@job
def entity_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add each transaction's entity string key (independent of other rows) and entity row count."""
    df = read_entity_rows(spark, data_dir)
    enriched_df = join_lookups(df, Lookup.of(value_counts(df, ENTITY_KEY), ENTITY_KEY))
    uid = composite_key(*ENTITY_KEY).alias("uid")
    return enriched_df.select(
        SPLIT_TAG, ID, *ENTITY_KEY, uid, col(ROW_COUNT).alias("entity_rows")
    )


@job
def entity_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each transaction with aggregates over all transactions of the same entity."""
    df = read_entity_rows(spark, data_dir, [AMOUNT, DOMAIN], [DEVICE])
    features = {
        "entity_share": Frequency(BY_ENTITY),
        "amount_mean": Statistic(AMOUNT, BY_ENTITY, "mean", sentinel=None, fill=None),
        "amount_std": Statistic(AMOUNT, BY_ENTITY, "std", sentinel=None, fill=None),
        "domain_count": DistinctCount(DOMAIN, BY_ENTITY),
        "device_count": DistinctCount(DEVICE, BY_ENTITY),
    }
    encoded_df = fit_group_features(df, list(features.values())).transform(df)
    renamed_df = rename_columns(
        encoded_df, {feature.name: name for name, feature in features.items()}
    )
    ratio = when(F.abs("amount_mean") >= _MIN_MEAN, col(AMOUNT) / col("amount_mean"))
    amount_cols = ["amount_mean", "amount_std", ratio.alias("amount_ratio")]
    return renamed_df.select(
        SPLIT_TAG,
        ID,
        *ENTITY_KEY,
        "entity_share",
        *amount_cols,
        "domain_count",
        "device_count",
    )


@job
def entity_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each entity's activity, total spend, fraud count and most frequent email domain."""
    df = read_entity_rows(spark, data_dir, [AMOUNT, DOMAIN, LABEL])
    monthly_df = df.groupBy(*ENTITY_KEY, month_index(TIME).alias("month")).agg(
        count_if(col(SPLIT_TAG) == TRAIN).alias("train_rows"),
        count_if(col(SPLIT_TAG) == TEST).alias("test_rows"),
        count_if(col(LABEL) == 1).alias("fraud_count"),
        F.min(TIME).alias("first_dt"),
        F.max(TIME).alias("last_dt"),
        *(F.sum(part).alias(name) for name, part in split_amount(AMOUNT).items()),
    )
    domain_counts_df = value_counts(df.dropna(subset=[DOMAIN]), [*ENTITY_KEY, DOMAIN])
    domain_sort_key = when(col(DOMAIN).isNotNull(), struct(-col(ROW_COUNT), DOMAIN))
    return (
        union_all([monthly_df, domain_counts_df])
        .groupBy(*ENTITY_KEY)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("train_rows", "test_rows", "fraud_count")
            ),
            F.min("first_dt").alias("first_dt"),
            F.max("last_dt").alias("last_dt"),
            count("month").alias("month_count"),
            combine_amount_parts(F.sum).alias("amount_total"),
            F.min(domain_sort_key)[DOMAIN].alias("top_domain"),
        )
    )


@job
def point_in_time_entity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute entity statistics from prior transactions only, to avoid look-ahead leakage."""
    df = read_entity_rows(spark, data_dir, [AMOUNT, DOMAIN])
    column_mapping = {
        "prior_mean": "prior_amount_mean",
        "prior_std": "prior_amount_std",
        "prior_distinct": "prior_domains",
        "time_since_last": "seconds_since_last",
    }
    return rename_columns(
        compute_prior_statistics(df, [SPLIT_TAG, ID], ENTITY_KEY, TIME, AMOUNT, DOMAIN),
        column_mapping,
    )


@job
def trailing_card_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute card activity over the 1 and 30 days before each transaction to detect bursts."""
    window_1d = SECONDS_PER_DAY
    window_30d = 30 * SECONDS_PER_DAY
    features = {
        "rows_1d": TrailingStatistic("count", window_1d),
        "rows_30d": TrailingStatistic("count", window_30d),
        "amount_mean_30d": TrailingStatistic("mean", window_30d, AMOUNT),
        "addr_count_1d": TrailingStatistic("distinct", window_1d, ADDRESS),
    }
    df = read_splits(spark, data_dir, [CARD, TIME, AMOUNT, ADDRESS])
    return compute_trailing_statistics(df, [SPLIT_TAG, ID], [CARD], TIME, features)
