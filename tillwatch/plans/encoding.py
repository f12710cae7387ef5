"""Jobs that apply each encoder individually to the train and test transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwatch import schema
from tillwatch.functions.missing import SENTINEL
from tillwatch.jobs import job
from tillwatch.operators.aggregates import group_statistics, rank_by_frequency
from tillwatch.operators.columns import rename_columns
from tillwatch.operators.encoders import (
    DistinctCount,
    Encoder,
    Frequency,
    Key,
    count_categories,
    fit_cross_codes,
    fit_group_features,
    fit_label_codes,
    fit_min_shift,
    fit_together,
    statistics,
)
from tillwatch.operators.lookups import Lookup, map_values
from tillwatch.operators.reshaping import union_all
from tillwatch.plans.entities import read_entity_rows
from tillwatch.plans.recipe import BY_CARD, BY_ENTITY, CARD_KEYS
from tillwatch.schema import ADDRESS, AMOUNT, CARD, DOMAIN, ID, SPLIT_TAG, TEST, TRAIN
from tillwatch.session import map_concurrently
from tillwatch.sources.storage import join_path
from tillwatch.sources.tables import read_side, read_splits, read_table
from tillwatch.sources.workspace import resolve_output_folder, store


@job
def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode every string column of the transactions by frequency rank."""
    columns = schema.text_columns(schema.BASE_TYPES)
    df = read_splits(spark, data_dir, columns)
    return _apply_encoder(df, fit_label_codes(df, columns))


@job
def category_vocabularies(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the vocabularies of all string columns so their codes can be audited and reused."""
    transaction_cols = schema.text_columns(schema.BASE_TYPES)
    identity_cols = schema.text_columns(schema.IDENTITY_FIELD_TYPES)
    df = read_splits(spark, data_dir, transaction_cols, identity_cols)
    vocab_dfs = map_concurrently(
        spark,
        lambda cols: count_categories(df, cols),
        [transaction_cols, identity_cols],
    )
    output_path = resolve_output_folder(spark, "categories", out_dir)
    return store(union_all(vocab_dfs), join_path(output_path, "vocabularies"))


@job
def frequency_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency-encode the card, region, email domain and distance columns."""
    columns = [ADDRESS, CARD, "card2", "card3", DOMAIN]
    features = [Frequency(Key.of(name)) for name in columns]
    features.append(Frequency(Key.of("dist1"), sentinel=SENTINEL))
    df = read_splits(spark, data_dir, [*columns, "dist1"])
    return _apply_encoder(df, fit_group_features(df, features))


@job
def cross_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode feature crosses of the card, region and email domain columns.

    The crosses are card x region, card x region x purchaser domain, and the two email domains.
    """
    df = read_splits(spark, data_dir, [CARD, ADDRESS, DOMAIN, "r_emaildomain"])
    encoder = fit_together(
        spark,
        lambda: fit_cross_codes(df, [CARD, ADDRESS, DOMAIN]),
        lambda: fit_cross_codes(df, [DOMAIN, "r_emaildomain"]),
    )
    return _apply_encoder(df, encoder)


@job
def group_mean_std_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the mean and stddev of three columns over three increasingly granular card keys."""
    value_cols = [AMOUNT, "d9", "d11"]
    df = read_splits(spark, data_dir, [CARD, ADDRESS, DOMAIN, *value_cols])
    return _apply_encoder(
        df, fit_group_features(df, statistics(value_cols, CARD_KEYS, ["mean", "std"]))
    )


@job
def group_median_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the exact median of three columns per card and per entity."""
    value_cols = [AMOUNT, "d9", "d11"]
    df = read_entity_rows(spark, data_dir, value_cols)
    medians = statistics(value_cols, [BY_CARD, BY_ENTITY], ["median"])
    return _apply_encoder(df, fit_group_features(df, medians))


@job
def group_distinct_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add per-entity distinct counts of email domains, distances and amounts."""
    value_cols = [
        DOMAIN,
        "dist1",
        "c13",
        "v127",
        "v136",
        "v307",
        "v309",
        "v314",
        "v320",
    ]
    df = read_entity_rows(spark, data_dir, value_cols)
    return _apply_encoder(
        df, fit_group_features(df, [DistinctCount(c, BY_ENTITY) for c in value_cols])
    )


@job
def min_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shift the base numeric columns to a minimum of zero and fill missing values with -1."""
    columns = schema.numeric_columns(
        schema.BASE_TYPES, without=(ID, schema.TIME, AMOUNT, CARD)
    )
    df = read_splits(spark, data_dir, columns)
    return _apply_encoder(df, fit_min_shift(df, columns))


@job
def group_stats_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-card statistics, selected by name, for several value columns."""
    value_cols = [AMOUNT, "dist1", "c13", "d15"]
    column_mapping = {
        "count": "value_count",
        "distinct": "distinct_count",
        **{name: f"{name}_value" for name in ("min", "max", "mean", "median", "std")},
    }
    df = read_splits(spark, data_dir, [CARD, *value_cols])
    return rename_columns(
        group_statistics(df, [CARD], value_cols, list(column_mapping)), column_mapping
    )


@job
def value_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all cards by transaction count to show key skew."""
    return rank_by_frequency(read_splits(spark, data_dir, [CARD]), [CARD])


@job
def lookup_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map both email domains to their provider, leaving unmatched domains unchanged."""
    column_mapping = {DOMAIN: "p_provider", "r_emaildomain": "r_provider"}
    provider_lookup = Lookup.of(
        read_table(spark, data_dir, "domain_groups"), ["emaildomain"]
    )
    mapped_df = map_values(
        read_splits(spark, data_dir, list(column_mapping)),
        provider_lookup,
        column_mapping,
    )
    return mapped_df.select(SPLIT_TAG, ID, *column_mapping.values())


@job
def fit_train_apply_test(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit encoders on the train split only, save and reload them, then encode the test split."""
    columns = [CARD, ADDRESS, DOMAIN, AMOUNT, "d15"]
    train_df = read_side(spark, data_dir, TRAIN, columns)
    card_features = [
        Frequency(BY_CARD),
        DistinctCount(ADDRESS, BY_CARD),
        *statistics([AMOUNT], [BY_CARD], ["mean", "std"]),
    ]
    output_path = resolve_output_folder(spark, "encoders", out_dir)
    fit_together(
        spark,
        lambda: fit_label_codes(train_df, [DOMAIN], suffix="_code"),
        lambda: fit_cross_codes(train_df, [CARD, ADDRESS], suffix="_code"),
        lambda: fit_min_shift(train_df, ["d15"], suffix="_shifted"),
        lambda: fit_group_features(train_df, card_features),
    ).save(spark, output_path)

    encoder = Encoder.load(spark, output_path)
    return encoder.transform(read_side(spark, data_dir, TEST, columns)).select(
        ID, *encoder.outputs
    )


def _apply_encoder(df: DataFrame, encoder: Encoder) -> DataFrame:
    return encoder.transform(df, ID).select(SPLIT_TAG, ID, *encoder.outputs)
