"""Feature selection analyses that determine which columns to load, anchor or exclude from the model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillwatch import schema
from tillwatch.functions.timeline import elapsed_days, month_index
from tillwatch.jobs import job
from tillwatch.operators import screening
from tillwatch.operators.columns import rename_columns
from tillwatch.operators.correlation import (
    compute_block_correlations,
    group_correlated_columns,
)
from tillwatch.operators.profiling import group_by_null_pattern
from tillwatch.operators.reshaping import COLUMN_NO, union_all
from tillwatch.plans.entities import read_entity_rows
from tillwatch.schema import (
    ID,
    LABEL,
    SPLIT_TAG,
    TEST,
    TIME,
    TRAIN,
    V_BLOCKS,
    V_COLUMNS,
)
from tillwatch.session import map_concurrently, run_concurrently
from tillwatch.sources.tables import read_side, read_splits
from tillwatch.sources.workspace import create_small_dataframe

STRONG_CORRELATION_THRESHOLD = 0.75

# Analyzed separately, because only the identity fields require the join.
_INPUT_GROUPS = (
    [name for name in schema.KEPT_COLUMNS if name not in (ID, TIME)],
    list(schema.IDENTITY_FIELDS),
)


@job
def feature_auc_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the univariate AUC of every numeric column against the fraud label."""
    columns = schema.numeric_columns(schema.TRANSACTION_TYPES, without=[ID])
    train_df = read_side(spark, data_dir, TRAIN, [*columns, LABEL])
    return screening.compute_univariate_auc(train_df, columns, LABEL)


@job
def v_missing_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the v columns that are null in exactly the same rows."""
    return group_by_null_pattern(
        read_side(spark, data_dir, TRAIN, V_COLUMNS), V_COLUMNS
    ).selectExpr(
        f"{COLUMN_NO} + 1 AS v_number",
        "null_count",
        "leader + 1 AS group_id",
        "group_size",
    )


@job
def v_column_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations within each block of v columns."""
    correlations_df = compute_block_correlations(
        read_side(spark, data_dir, TRAIN, V_COLUMNS), V_BLOCKS
    )
    return correlations_df.selectExpr(
        "int(substr(a, 2)) AS v_a",
        "int(substr(b, 2)) AS v_b",
        "pair_rows",
        "correlation",
    )


@job
def v_column_reduction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the highest-cardinality column from each group of strongly correlated v columns."""
    train_df = read_side(spark, data_dir, TRAIN, V_COLUMNS)
    group_by_column, count_rows = run_concurrently(
        spark,
        lambda: group_correlated_columns(
            train_df, V_BLOCKS, STRONG_CORRELATION_THRESHOLD
        ),
        lambda: screening.count_distinct_values(train_df, V_COLUMNS).collect(),
    )
    distinct_counts = {V_COLUMNS[index]: count for index, count in count_rows}
    selected_by_group: dict[str, str] = {}
    for name in sorted(V_COLUMNS, key=lambda name: -distinct_counts[name]):
        selected_by_group.setdefault(group_by_column[name], name)
    v_numbers = {name: index for index, name in enumerate(V_COLUMNS, start=1)}
    records = [
        (
            v_numbers[name],
            v_numbers[group],
            distinct_counts[name],
            selected_by_group[group] == name,
        )
        for name, group in group_by_column.items()
    ]
    ddl = "v_number int, family_id int, distinct_count bigint, chosen boolean"
    return create_small_dataframe(spark, records, ddl)


@job
def time_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag columns whose relationship with fraud in the first month does not hold in the last."""
    train_df = read_side(
        spark, data_dir, TRAIN, [*schema.KEPT_COLUMNS, LABEL], schema.IDENTITY_FIELDS
    )
    auc_dfs = map_concurrently(
        spark,
        lambda columns: screening.compute_time_consistency(
            train_df, columns, LABEL, TIME, month_index(TIME)
        ),
        _INPUT_GROUPS,
    )
    return union_all(auc_dfs).selectExpr("*", "(last_auc < 0.5) IS TRUE AS failed")


@job
def train_test_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each input column's distribution drift between train and test."""
    df = read_splits(spark, data_dir, schema.KEPT_COLUMNS, schema.IDENTITY_FIELDS)
    drift_dfs = map_concurrently(
        spark,
        lambda columns: screening.compute_distribution_shift(
            df, columns, col(SPLIT_TAG) == TEST
        ),
        _INPUT_GROUPS,
    )
    renames = {
        "old_null_share": "train_null_share",
        "new_null_share": "test_null_share",
    }
    return rename_columns(union_all(drift_dfs), renames)


@job
def anchor_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag day deltas whose within-entity spread is more than halved by subtracting elapsed days."""
    entity_df = read_entity_rows(spark, data_dir, schema.D_COLUMNS)
    spreads_df = screening.compute_within_group_spread(
        entity_df, schema.ENTITY_KEY, schema.D_COLUMNS, elapsed_days(TIME)
    )
    return spreads_df.selectExpr(
        "column_name",
        "group_count AS entity_count",
        "raw_spread",
        "offset_spread AS anchored_spread",
        "(offset_spread < raw_spread / 2) IS TRUE AS steadier",
    )
