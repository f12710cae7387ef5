"""Multi-column feature screening: association with the label and drift over time.

Each analysis melts the table and aggregates it to counts per column and value before computing
its metrics. The number of shuffles does not depend on the number of columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, expr, greatest, lit

from tillwatch.functions.sql_text import number, quote
from tillwatch.operators.aggregates import statistic_sql
from tillwatch.operators.metrics import (
    NEGATIVES,
    POSITIVES,
    compute_auc_from_counts,
    compute_auc,
)
from tillwatch.operators.reshaping import (
    COLUMN_NO,
    column_name,
    melt_distinct,
    pad_column_results,
    melt,
    get_value_columns,
)
from tillwatch.operators.running import Sum, with_running_aggregates


def compute_univariate_auc(
    df: DataFrame, columns: Sequence[str], label_col: str
) -> DataFrame:
    """Compute ``null_count``, exact ``auc`` and ``strength`` using each column as the score.

    Nulls rank below every number. ``strength`` is ``max(auc, 1 - auc)``.
    """
    score_cols = get_value_columns(df, columns)
    auc_df = compute_auc(
        melt(df, columns, [label_col]), score_cols, label_col, [COLUMN_NO]
    )
    return pad_column_results(auc_df, columns).select(
        column_name(columns),
        coalesce("unscored", lit(0)).alias("null_count"),
        "auc",
        greatest("auc", 1 - col("auc")).alias("strength"),
    )


def count_distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the exact ``distinct_count`` of non-null values for each ``column_no``."""
    melted_df = melt_distinct(df, columns)
    counts_df = melted_df.groupBy(COLUMN_NO).agg(count("*").alias("distinct_count"))
    return pad_column_results(counts_df, columns).fillna(0)


def compute_time_consistency(
    df: DataFrame, columns: Sequence[str], label_col: str, time_col: str, period: Column
) -> DataFrame:
    """Target-encode each column on the first period and compute its first and last period AUC.

    Each row is scored with the first period's label rate for its value; unseen values fall back to
    that period's overall rate. Returns ``first_auc`` and ``last_auc``; an AUC below 0.5 means the
    association has reversed. ``period`` must be non-decreasing in ``time_col``.
    """
    periods_df = df.groupBy(period).agg(
        F.min(time_col).alias("starts"),
        F.max(time_col).alias("ends"),
        avg(label_col).alias("rate"),
    )
    first_period_end, last_period_start, base_rate = periods_df.selectExpr(
        "min(ends)", "max(starts)", "min_by(rate, starts)"
    ).first()
    # Filter on the raw time column so predicate pushdown can skip the intermediate periods.
    flagged_df = df.withColumns(
        {
            "_first": col(time_col) <= first_period_end,
            "_last": col(time_col) >= last_period_start,
        }
    )
    melted_df = melt(
        flagged_df.filter("_first OR _last"), columns, [label_col, "_first", "_last"]
    )
    value_counts_df = melted_df.groupBy(COLUMN_NO, *get_value_columns(df, columns)).agg(
        *(
            expr(
                f"count_if(_{period_name} AND {quote(label_col)} = {label}) AS {period_name}_{label}"
            )
            for period_name in ("first", "last")
            for label in (0, 1)
        )
    )
    scored_df = value_counts_df.selectExpr(
        COLUMN_NO,
        f"coalesce(try_divide(first_1, first_0 + first_1), {number(base_rate)}) AS score",
        "stack(2, true, first_1, first_0, false, last_1, last_0) AS (in_first, hits, others)",
    )
    score_counts_df = scored_df.groupBy(COLUMN_NO, "in_first", "score").agg(
        F.sum("hits").alias(POSITIVES), F.sum("others").alias(NEGATIVES)
    )
    auc_df = compute_auc_from_counts(score_counts_df, "score", [COLUMN_NO, "in_first"])
    pivoted_df = auc_df.groupBy(COLUMN_NO).agg(
        expr("max(auc) FILTER (WHERE in_first) AS first_auc"),
        expr("max(auc) FILTER (WHERE NOT in_first) AS last_auc"),
    )
    return pad_column_results(pivoted_df, columns).select(
        column_name(columns), "first_auc", "last_auc"
    )


def compute_distribution_shift(
    df: DataFrame, columns: Sequence[str], is_new: Column
) -> DataFrame:
    """Measure each column's drift between the old rows and the rows where ``is_new`` is true.

    Returns ``old_null_share`` and ``new_null_share``, plus two metrics over non-null values:
    ``distance`` (Kolmogorov-Smirnov for numeric columns, total variation for strings) and
    ``unseen_share``, the fraction of new rows whose value does not occur in the old rows.
    """
    value_cols = get_value_columns(df, columns)
    melted_df = melt(df.withColumn("_new", is_new), columns, ["_new"])
    has_value = " OR ".join(f"{name} IS NOT NULL" for name in value_cols)
    counts_df = (
        melted_df.groupBy(COLUMN_NO, *value_cols)
        .agg(expr("count_if(NOT _new) AS old_rows"), expr("count_if(_new) AS new_rows"))
        .selectExpr(
            "*",
            f"if({has_value}, old_rows, 0) AS old",
            f"if({has_value}, new_rows, 0) AS new",
        )
    )
    cumulative_df = with_running_aggregates(
        counts_df,
        value_cols,
        by=[COLUMN_NO],
        before={"old_below": Sum("old"), "new_below": Sum("new")},
        overall={"old_total": Sum("old"), "new_total": Sum("new")},
    )

    def share_diff_sql(old_count: str, new_count: str) -> str:
        return f"abs(try_divide({old_count}, old_total) - try_divide({new_count}, new_total))"

    string_cols = [
        name
        for name, dtype in counts_df.dtypes
        if name in value_cols and dtype == "string"
    ]
    is_string = f"count({string_cols[0]}) > 0" if string_cols else "false"
    total_variation = f"sum({share_diff_sql('old', 'new')}) / 2"
    ks_statistic = f"max({share_diff_sql('old_below + old', 'new_below + new')})"
    metric_exprs = {
        "old_null_share": "try_divide(sum(old_rows - old), sum(old_rows))",
        "new_null_share": "try_divide(sum(new_rows - new), sum(new_rows))",
        "distance": f"if({is_string}, {total_variation}, {ks_statistic})",
        "unseen_share": "if(sum(old) > 0, try_divide(sum(if(old = 0, new, 0)), sum(new)), NULL)",
    }
    metrics_df = cumulative_df.groupBy(COLUMN_NO).agg(
        *(expr(sql).alias(name) for name, sql in metric_exprs.items())
    )
    return pad_column_results(metrics_df, columns).select(
        column_name(columns), *metric_exprs
    )


def compute_within_group_spread(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], offset: Column
) -> DataFrame:
    """Average each column's within-group stddev, before and after subtracting ``offset``.

    Returns ``group_count``, ``raw_spread`` and ``offset_spread`` over the groups with at least two
    non-null values in the column.
    """
    melted_df = melt(df.withColumn("_offset", offset), columns, [*keys, "_offset"])
    group_std_df = (
        melted_df.filter("value IS NOT NULL")
        .groupBy(*keys, COLUMN_NO)
        .agg(
            expr(statistic_sql("std", "value")).alias("raw"),
            expr(statistic_sql("std", "value - _offset")).alias("offset"),
        )
    )
    mean_std_df = group_std_df.groupBy(COLUMN_NO).agg(
        count("raw").alias("group_count"),
        avg("raw").alias("raw_spread"),
        avg("offset").alias("offset_spread"),
    )
    padded_df = pad_column_results(mean_std_df, columns).fillna(0, ["group_count"])
    return padded_df.select(
        column_name(columns), "group_count", "raw_spread", "offset_spread"
    )
