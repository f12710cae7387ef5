"""Feature engineering jobs that build feature tables from raw transactions and identity records."""

from __future__ import annotations

import logging
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillwatch.jobs import job
from tillwatch.operators.aggregates import value_counts
from tillwatch.operators.reshaping import filter_by_tag, union_all
from tillwatch.operators.sampling import sample_by_key
from tillwatch.plans.recipe import INPUT_TYPES, FeatureRecipe, clean, fit_cleaning
from tillwatch.schema import (
    D_COLUMNS,
    ID,
    IDENTITY_FIELDS,
    KEPT_COLUMNS,
    LABEL,
    SPLIT_TAG,
    SPLIT_NAMES,
    TRAIN,
    WIDE_INPUTS,
)
from tillwatch.session import map_concurrently, run_concurrently
from tillwatch.sources.csv_lines import extract_file_headers
from tillwatch.sources.feature_store import X_TEST, XY_TRAIN, FeatureStore
from tillwatch.sources.storage import join_path
from tillwatch.sources.tables import read_side, read_splits, read_table
from tillwatch.sources.wide_csv import convert_lines_to_parquet
from tillwatch.sources.workspace import resolve_output_folder, store

# Jobs write every column but return only these previews, which cover each encoding type once.
_CLEANED_PREVIEW_COLUMNS = (
    ID,
    "transactiondt",
    "transactionamt",
    "productcd",
    "card1",
    "card2",
    "card3",
    "card4",
    "card5",
    "card6",
    "addr1",
    "addr2",
    "dist1",
    "dist2",
    "p_emaildomain",
    "r_emaildomain",
    "c1",
    "c13",
    *D_COLUMNS,
    "m1",
    "m4",
    "v1",
    "v127",
    "v305",
    "v320",
    "id_01",
    "id_02",
    "id_12",
    "id_14",
    "id_24",
    "id_30",
    "id_31",
    "id_33",
    "devicetype",
    "deviceinfo",
    SPLIT_TAG,
)
_FEATURE_PREVIEW_COLUMNS = (
    ID,
    "transactiondt",
    "transactionamt",
    "card1",
    "p_emaildomain",
    "d1",
    "d15",
    "v307",
    "id_01",
    "deviceinfo",
    SPLIT_TAG,
    "cents",
    "addr1_fe",
    "card1_fe",
    "card2_fe",
    "card3_fe",
    "p_emaildomain_fe",
    "card1_addr1",
    "card1_addr1_p_emaildomain",
    "card1_addr1_fe",
    "card1_addr1_p_emaildomain_fe",
    "transactionamt_card1_mean",
    "transactionamt_card1_std",
    "d9_card1_addr1_mean",
    "d9_card1_addr1_std",
    "d11_card1_addr1_p_emaildomain_mean",
    "d11_card1_addr1_p_emaildomain_std",
    "dt_m",
    "day",
    "uid",
    "uid_fe",
    "transactionamt_uid_mean",
    "transactionamt_uid_std",
    "d4_uid_std",
    "d9_uid_std",
    "d10_uid_std",
    "d15_uid_mean",
    "d15_uid_std",
    "c1_uid_mean",
    "m4_uid_mean",
    "uid_p_emaildomain_ct",
    "uid_dist1_ct",
    "uid_dt_m_ct",
    "uid_id_02_ct",
    "uid_cents_ct",
    "c14_uid_std",
    "uid_c13_ct",
    "uid_v314_ct",
    "uid_v127_ct",
    "uid_v136_ct",
    "uid_v309_ct",
    "uid_v307_ct",
    "uid_v320_ct",
    "outsider15",
    LABEL,
)
_DEBUG_PREVIEW_COLUMNS = (
    SPLIT_TAG,
    ID,
    LABEL,
    "deviceinfo",
    "id_01",
    "card1_fe",
    "card1_addr1_fe",
    "transactionamt_card1_mean",
)
_LEGACY_PREVIEW_COLUMNS = (
    SPLIT_TAG,
    ID,
    "day",
    "cents",
    "d1",
    "d15",
    "d15_uid_mean",
    "d15_uid_std",
    "uid_cents_ct",
    "outsider15",
)

log = logging.getLogger(__name__)


def compute_features(
    spark: SparkSession, data_dir: str, *, debug: bool = False, legacy: bool = False
) -> DataFrame:
    """Compute train and test features, with the label, using statistics fitted on both splits.

    With ``debug``, use a deterministic 10% sample of the transactions.
    """
    return fit_features(spark, data_dir, debug=debug, legacy=legacy)[1]


def compute_labelled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the train rows of ``compute_features``. The test split is read only for statistics."""
    return fit_features(spark, data_dir, side=TRAIN)[1]


def fit_features(
    spark: SparkSession,
    data_dir: str,
    *,
    debug: bool = False,
    legacy: bool = False,
    side: int | None = None,
    without: Collection[str] = (),
) -> tuple[FeatureRecipe, DataFrame]:
    """Fit the recipe on both splits and return it with features for ``side`` (default: both)."""
    recipe, df = fit_recipe(spark, data_dir, debug=debug, legacy=legacy)
    selected_df = df if side is None else filter_by_tag(df, SPLIT_TAG, side)
    return recipe, recipe.transform(selected_df, without)


def fit_recipe(
    spark: SparkSession, data_dir: str, *, debug: bool = False, legacy: bool = False
) -> tuple[FeatureRecipe, DataFrame]:
    """Fit the recipe on both splits and return it with the joined, untransformed input rows."""
    df = read_splits(
        spark, data_dir, [LABEL, *KEPT_COLUMNS], IDENTITY_FIELDS, spread=True
    )
    if debug:
        df = sample_by_key(df, ID)
    return FeatureRecipe.fit(df.drop(LABEL), legacy=legacy), df


@job
def build_feature_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the train, test and labelled train feature tables, then read back a preview."""
    return _write_and_read_back(
        compute_features(spark, data_dir), out_dir, _FEATURE_PREVIEW_COLUMNS
    )


@job
def csv_feature_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the feature tables from the raw CSV lines of the four inputs.

    The typed inputs and rejected-data reports are written to ``inputs``, next to the tables.
    """
    output_path = resolve_output_folder(spark, "features", out_dir)
    inputs_path = join_path(output_path, "inputs")

    def convert_table(table_name: str) -> None:
        lines_df = read_table(spark, data_dir, f"{table_name}_csv", spread_by="line_id")
        convert_lines_to_parquet(
            lines_df, extract_file_headers(lines_df), table_name, inputs_path
        )

    map_concurrently(spark, convert_table, WIDE_INPUTS)
    return build_feature_tables(spark, inputs_path, output_path)


@job
def debug_feature_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the feature tables from a deterministic 10% sample of transactions, as a smoke test."""
    features_df = compute_features(spark, data_dir, debug=True)
    return _write_and_read_back(features_df, out_dir, _DEBUG_PREVIEW_COLUMNS)


@job
def features_as_written(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the feature tables in legacy mode; return a preview zero-filled like model input."""
    features_df = compute_features(spark, data_dir, legacy=True)
    return _write_and_read_back(features_df, out_dir, _LEGACY_PREVIEW_COLUMNS).fillna(0)


@job
def preprocess_transactions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write both splits as one all-numeric table without nulls, plus a separate labels table."""
    output_path = resolve_output_folder(spark, "cleaned", out_dir)
    df = read_splits(spark, data_dir, KEPT_COLUMNS, IDENTITY_FIELDS)
    cleaning_encoder, repartitioned_df, split_counts, _ = run_concurrently(
        spark,
        lambda: fit_cleaning(df),
        lambda: read_splits(
            spark, data_dir, KEPT_COLUMNS, IDENTITY_FIELDS, spread=True
        ),
        lambda: dict(value_counts(df, [SPLIT_TAG]).collect()),
        lambda: store(
            read_side(spark, data_dir, TRAIN, [LABEL]), join_path(output_path, "labels")
        ),
    )
    numeric_df = clean(repartitioned_df, cleaning_encoder).selectExpr(
        *INPUT_TYPES, SPLIT_TAG
    )
    cleaned_df = store(numeric_df, join_path(output_path, "cleaned"))
    for split, name in SPLIT_NAMES.items():
        log.info(
            "cleaned %s: %d rows, %d columns",
            name,
            split_counts.get(split, 0),
            len(cleaned_df.columns),
        )
    return cleaned_df.select(*_CLEANED_PREVIEW_COLUMNS)


def _write_and_read_back(
    features_df: DataFrame, out_dir: str | None, preview_cols: Sequence[str]
) -> DataFrame:
    spark = features_df.sparkSession
    feature_store = FeatureStore(
        spark, resolve_output_folder(spark, "features", out_dir)
    )
    feature_store.write(features_df)
    return union_all([feature_store.read(XY_TRAIN), feature_store.read(X_TEST)]).select(
        *preview_cols
    )
