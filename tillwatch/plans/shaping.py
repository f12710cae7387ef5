"""Data preparation before feature encoding: conforming, joining, recoding, sampling and slicing."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from tillwatch import schema
from tillwatch.functions.amounts import cents
from tillwatch.functions.missing import SENTINEL, fill_missing, mask_sentinel
from tillwatch.functions.timeline import (
    anchor_delta,
    elapsed_days,
    gap_flag,
    month_index,
    offset_timestamp,
)
from tillwatch.jobs import job
from tillwatch.operators import columns
from tillwatch.operators.enrichment import enrich_keeping_repeats
from tillwatch.operators.ordering import slice_rows, split_head
from tillwatch.operators.reshaping import subtract_distinct, tagged_union
from tillwatch.operators.sampling import sample_by_key
from tillwatch.schema import (
    ADDRESS,
    AMOUNT,
    CARD,
    DOMAIN,
    ID,
    LABEL,
    SPLIT_TAG,
    TEST,
    TIME,
    TRAIN,
)
from tillwatch.session import map_concurrently, run_concurrently
from tillwatch.sources.storage import join_path
from tillwatch.sources.tables import read_side, read_splits, read_table
from tillwatch.sources.workspace import resolve_output_folder, store

_COLUMN_ALIASES = {ID: "txn_id", TIME: "dt", AMOUNT: "amt"}
_UNION_PREVIEW_COLUMNS = (
    SPLIT_TAG,
    *_COLUMN_ALIASES.values(),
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
    *schema.D_COLUMNS,
    *schema.M_COLUMNS,
    "v1",
    "v127",
    "v305",
    "v307",
    "v320",
)


@job
def conform_and_stack(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Union the selected train and test columns, downcast doubles to float32 and write the result.

    The table is partitioned by split, so each can be read on its own. Labels are written separately.
    """
    labelled_df, test_df = map_concurrently(
        spark,
        lambda split: read_side(
            spark, data_dir, split, [LABEL, *schema.KEPT_COLUMNS], spread=True
        ),
        [TRAIN, TEST],
    )
    train_df, labels_df = columns.split_target(labelled_df, ID, LABEL)
    float_casts = {
        name: "float" for name, dtype in schema.KEPT_TYPES.items() if dtype == "double"
    }
    union_df = tagged_union({TRAIN: train_df, TEST: test_df}, SPLIT_TAG)
    conformed_df = columns.rename_columns(
        columns.cast_columns(union_df, float_casts), _COLUMN_ALIASES
    )
    folder = resolve_output_folder(spark, "stacked", out_dir)
    stored_df, _ = run_concurrently(
        spark,
        lambda: store(
            conformed_df, join_path(folder, "transactions"), partition_by=[SPLIT_TAG]
        ),
        lambda: store(
            labels_df.toDF(_COLUMN_ALIASES[ID], LABEL), join_path(folder, "labels")
        ),
    )
    return stored_df.select(*_UNION_PREVIEW_COLUMNS)


@job
def enrich_left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join transactions to identity records within each split, keeping duplicate matches."""

    def join_identity(split: int) -> DataFrame:
        identity_table = f"{schema.SPLIT_NAMES[split]}_identity"
        identity_df = read_table(
            spark, data_dir, identity_table, list(schema.IDENTITY_TYPES)
        )
        transactions_df = read_side(spark, data_dir, split, [TIME, AMOUNT, CARD])
        return enrich_keeping_repeats(
            transactions_df, identity_df, ID, flag="has_identity"
        )

    train_df, test_df = map_concurrently(spark, join_identity, [TRAIN, TEST])
    return tagged_union({TRAIN: train_df, TEST: test_df}, SPLIT_TAG)


@job
def mask_and_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Represent missing values as null for statistics, -1 for storage and 0 for model input."""
    value_cols = ["dist1", "dist2", "d4", "d10", "d15"]
    exprs = [
        expr
        for name in value_cols
        for expr in (
            mask_sentinel(name).alias(f"{name}_masked"),
            fill_missing(name, SENTINEL).alias(f"{name}_filled"),
            fill_missing(name, 0).alias(f"{name}_zeroed"),
        )
    ]
    return read_splits(spark, data_dir, [*value_cols, DOMAIN]).select(
        SPLIT_TAG, ID, *exprs, DOMAIN
    )


@job
def replace_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand T/F match flags, map rare card types to common ones and set unknown distances to 0."""
    replacements = {
        ("card6",): {"deferred": "credit", "prepaid": "debit"},
        ("dist1",): {SENTINEL: 0.0},
        schema.M_COLUMNS: {"T": "match", "F": "mismatch"},
    }
    df = read_splits(
        spark, data_dir, [name for names in replacements for name in names]
    )
    return columns.replace_values(df, replacements)


@job
def time_amount_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row-wise features: calendar time, detrended day deltas, cents and the gap flag."""
    df = read_splits(spark, data_dir, [TIME, AMOUNT, "d1", *schema.DRIFTING_DELTAS])
    return df.select(
        SPLIT_TAG,
        ID,
        offset_timestamp(TIME).alias("paid_at"),
        month_index(TIME).alias("dt_m"),
        elapsed_days(TIME).alias("day"),
        *(
            anchor_delta(name, TIME).alias(f"{name}_anchored")
            for name in schema.DRIFTING_DELTAS
        ),
        cents(AMOUNT).alias("cents"),
        gap_flag("d1", "d15").alias("gap_flag"),
    )


@job
def sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 10% sample of transactions for debug runs."""
    return sample_by_key(read_splits(spark, data_dir, [TIME, AMOUNT, CARD, LABEL]), ID)


@job
def row_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number all transactions in time order; return positions 1 to 3 and the middle 50%."""
    df = read_splits(spark, data_dir, [TIME, AMOUNT])
    row_count = df.count()
    return slice_rows(
        df, [TIME, ID, SPLIT_TAG], [1, 2, 3, range(row_count // 4, 3 * row_count // 4)]
    )


@job
def head_rest_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the joined train table 80/20 in time order, keeping duplicates."""
    transactions_df = read_side(spark, data_dir, TRAIN, [TIME, LABEL])
    identity_df = read_table(spark, data_dir, "train_identity", [ID, "deviceinfo"])
    return split_head(
        enrich_keeping_repeats(transactions_df, identity_df, ID),
        [TIME, ID],
        Fraction(4, 5),
    )


@job
def subtract_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct card, region and email domain combinations in test but not in train."""
    test_df, train_df = map_concurrently(
        spark,
        lambda split: read_side(spark, data_dir, split, [CARD, ADDRESS, DOMAIN]).drop(
            ID
        ),
        [TEST, TRAIN],
    )
    return subtract_distinct(test_df, train_df)
