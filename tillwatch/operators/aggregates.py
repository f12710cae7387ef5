"""Table-level and grouped statistics.

Every aggregate uses fixed-size state per group and is partially aggregated before the shuffle.
Distinct counts, medians and modes first group by key and value to spread hot keys over partitions.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, lit

from tillwatch.functions.sql_text import quote
from tillwatch.operators.lookups import null_safe_join
from tillwatch.operators.reshaping import (
    COLUMN_NO,
    column_name,
    melt_distinct,
    melt,
    get_value_columns,
)
from tillwatch.operators.running import Sum, with_running_aggregates

ROW_COUNT = "row_count"

# Handle constant groups explicitly: rounding while merging partial aggregates can give them a
# dispersion of 1e-15 instead of 0.
_DISPERSION_SQL_TEMPLATE = (
    "CASE WHEN count({0}) > 1 AND min({0}) = max({0}) THEN 0D ELSE {1}({0}) END"
)
_ONE_PASS_STATISTICS = {
    "count": "count({0})",
    "sum": "sum({0})",
    "min": "min({0})",
    "max": "max({0})",
    "mean": "avg({0})",
    "std": _DISPERSION_SQL_TEMPLATE.format("{0}", "stddev_samp"),
    "variance": _DISPERSION_SQL_TEMPLATE.format("{0}", "var_samp"),
    "std_pop": _DISPERSION_SQL_TEMPLATE.format("{0}", "stddev_pop"),
    "variance_pop": _DISPERSION_SQL_TEMPLATE.format("{0}", "var_pop"),
    "skewness": "skewness({0})",
    "kurtosis": "kurtosis({0})",
}
_SORT_BASED_STATISTICS = ("distinct", "median")


def validate_group_statistic(name: str) -> None:
    """Raise an error listing the valid names unless ``name`` is a one-pass statistic or median."""
    _validate_statistic_names([name], [*_ONE_PASS_STATISTICS, "median"])


def statistic_sql(name: str, expr: str) -> str:
    """Return the SQL aggregate that computes the named statistic of the SQL expression ``expr``."""
    _validate_statistic_names([name], list(_ONE_PASS_STATISTICS))
    return _ONE_PASS_STATISTICS[name].format(expr)


def compute_column_minimums(rows: DataFrame, columns: Sequence[str]) -> dict[str, Any]:
    """Compute each column's minimum in one pass, or ``None`` if it has no non-null values."""
    if not columns:
        return {}
    (minima,) = rows.selectExpr(*(f"min({quote(name)})" for name in columns)).collect()
    return dict(zip(columns, minima))


def value_counts(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the ``row_count`` of each value or combination of values, including nulls."""
    return rows.groupBy(*columns).agg(count("*").alias(ROW_COUNT))


def rank_by_frequency(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each value's count, share, 1-based frequency rank and cumulative share."""
    ranked = with_running_aggregates(
        value_counts(rows, columns),
        [desc(ROW_COUNT), *columns],
        before={"values_before": Sum(lit(1)), "rows_before": Sum(ROW_COUNT)},
        overall={"total": Sum(ROW_COUNT)},
    )
    return ranked.selectExpr(
        *map(quote, columns),
        ROW_COUNT,
        f"{ROW_COUNT} / total AS share",
        "values_before + 1 AS frequency_rank",
        f"(rows_before + {ROW_COUNT}) / total AS cumulative_share",
    )


def group_distinct(
    rows: DataFrame, keys: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """Compute each column's exact non-null distinct count per key, keeping the column names.

    Multiple ``count(DISTINCT ...)`` calls in one aggregate copy the whole row once per count.
    Melting shuffles one narrow row per cell instead. Keys with only null values are omitted.
    """
    melted = melt_distinct(rows, values, keys, one_scan=True)
    count_exprs = (
        f"count_if({COLUMN_NO} = {i}) AS {quote(name)}" for i, name in enumerate(values)
    )
    return melted.groupBy(*keys).agg(*map(F.expr, count_exprs))


def group_medians(
    rows: DataFrame, keys: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """Compute each column's exact median per key, ignoring nulls and keeping the column names.

    The columns must have the same type. Keys with only null values are omitted.
    """
    group_cols = [*keys, COLUMN_NO]
    melted = melt(rows, values, keys, one_scan=True).filter("value IS NOT NULL")
    stats_df = _compute_sort_based_statistics(
        value_counts(melted, [*group_cols, "value"]), group_cols, median=True
    )
    median_exprs = (
        f"max(median) FILTER (WHERE {COLUMN_NO} = {i}) AS {quote(name)}"
        for i, name in enumerate(values)
    )
    return stats_df.groupBy(*keys).agg(*map(F.expr, median_exprs))


def group_statistics(
    rows: DataFrame,
    keys: Sequence[str],
    values: Sequence[str],
    statistics: Sequence[str],
) -> DataFrame:
    """Return one row per key and ``column_name``, with a column for each requested statistic.

    Supports the one-pass statistics plus exact 'distinct' and 'median'. Nulls are ignored.
    The value columns must have the same type.
    """
    _validate_statistic_names(
        statistics, [*_ONE_PASS_STATISTICS, *_SORT_BASED_STATISTICS]
    )
    if len(get_value_columns(rows, values)) > 1:
        raise ValueError(f"value columns differ in type: {', '.join(values)}")
    group_cols = [*keys, COLUMN_NO]
    melted = melt(rows, values, keys)
    one_pass = dict.fromkeys(
        ["count", *(s for s in statistics if s in _ONE_PASS_STATISTICS)]
    )
    result = melted.groupBy(*group_cols).agg(
        *(F.expr(statistic_sql(name, "value")).alias(name) for name in one_pass)
    )
    if any(name in _SORT_BASED_STATISTICS for name in statistics):
        counts_df = value_counts(
            melted.filter("value IS NOT NULL"), [*group_cols, "value"]
        )
        stats_df = _compute_sort_based_statistics(
            counts_df, group_cols, "median" in statistics
        )
        result = null_safe_join(result, stats_df, group_cols).fillna(0, ["distinct"])
    return result.select(*keys, column_name(values), *statistics)


def _compute_sort_based_statistics(
    counts_df: DataFrame, group_cols: Sequence[str], median: bool
) -> DataFrame:
    distinct_count = count("*").alias("distinct")
    if not median:
        return counts_df.groupBy(*group_cols).agg(distinct_count)
    count_sum = Sum(ROW_COUNT)
    cumulative_df = with_running_aggregates(
        counts_df,
        ["value"],
        by=group_cols,
        before={"below": count_sum},
        overall={"total": count_sum},
    )
    # One distinct value covers the midpoint if the total is odd, and one or two if it is even.
    covers_midpoint = f"2 * below <= total AND 2 * (below + {ROW_COUNT}) >= total"
    median_expr = F.expr(f"avg(value) FILTER (WHERE {covers_midpoint})")
    return cumulative_df.groupBy(*group_cols).agg(
        distinct_count, median_expr.alias("median")
    )


def _validate_statistic_names(names: Sequence[str], supported: Sequence[str]) -> None:
    unknown = [name for name in names if name not in supported]
    if unknown:
        raise ValueError(
            f"unknown statistics: {', '.join(unknown)}; known: {', '.join(supported)}"
        )
