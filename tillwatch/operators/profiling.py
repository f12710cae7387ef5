"""Data profiling: column statistics, null patterns, and duplicate or unmatched keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import batched, chain

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, expr
from pyspark.sql.types import NumericType, StructField

from tillwatch.functions.sql_text import quote
from tillwatch.operators.reshaping import (
    COLUMN_NO,
    COLUMNS_PER_SCAN,
    pad_column_results,
    tagged_union,
)
from tillwatch.session import map_concurrently
from tillwatch.sources.workspace import create_small_dataframe

# Null flags are packed into bigints, excluding the sign bit.
_FLAGS_PER_WORD = 63


def profile_columns(rows: DataFrame) -> DataFrame:
    """Return each column's name, one-based position, type, row and null counts, and numeric range.

    Each column is read once, in small column batches that are scanned concurrently.
    """

    def build_stats_sql(field: StructField) -> str:
        column = quote(field.name)
        numeric_sql = column if isinstance(field.dataType, NumericType) else "NULL"
        return f"struct(count({column}), double(min({numeric_sql})), double(max({numeric_sql})))"

    def profile_batch(batch: Sequence[tuple[int, StructField]]) -> list[tuple]:
        row_count, *stats = rows.selectExpr(
            "count(*)", *(build_stats_sql(f) for _, f in batch)
        ).first()
        return [
            (
                field.name,
                position,
                field.dataType.simpleString(),
                row_count,
                row_count - non_null_count,
                min_value,
                max_value,
            )
            for (position, field), (non_null_count, min_value, max_value) in zip(
                batch, stats
            )
        ]

    batches = batched(enumerate(rows.schema, start=1), COLUMNS_PER_SCAN)
    return create_small_dataframe(
        rows.sparkSession,
        chain.from_iterable(
            map_concurrently(rows.sparkSession, profile_batch, batches)
        ),
        "column_name string, column_no int, data_type string, row_count bigint,"
        " null_count bigint, min_value double, max_value double",
    )


def count_key_occurrences(tables: Mapping[str, DataFrame], key: str) -> DataFrame:
    """Count the rows for each key, with one count column per table.

    A single aggregation identifies both duplicate and unmatched keys without a join.
    """
    union_df = tagged_union(
        {name: rows.select(key) for name, rows in tables.items()}, "_table"
    )
    counts = (count_if(col("_table") == name).alias(name) for name in tables)
    return union_df.groupBy(key).agg(*counts)


def group_by_null_pattern(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Group the columns that are null in exactly the same rows.

    For each ``column_no``, return its ``null_count``, its group's lowest ``column_no`` as
    ``leader``, and the ``group_size``. Rows are reduced to distinct null bitmasks. Each mask gives
    the columns with the same null status as a given column; the group is their intersection.
    """
    bitmask_exprs = (
        " + ".join(
            f"if({quote(name)} IS NULL, {1 << bit}L, 0L)"
            for bit, name in enumerate(batch)
        )
        for batch in batched(columns, _FLAGS_PER_WORD)
    )
    patterns_df = rows.selectExpr(
        *(f"{sql} AS word_{index}" for index, sql in enumerate(bitmask_exprs))
    )

    def build_bit_test_sql(index_sql: str) -> str:
        word = f"array({', '.join(patterns_df.columns)})[int({index_sql} div {_FLAGS_PER_WORD})]"
        return f"getbit({word}, {index_sql} % {_FLAGS_PER_WORD}) = 1"

    indices_sql = f"sequence(0, {len(columns) - 1})"
    null_flags_df = (
        patterns_df.groupBy(*patterns_df.columns)
        .count()
        .selectExpr("*", f"explode({indices_sql}) AS {COLUMN_NO}")
        .selectExpr("*", f"{build_bit_test_sql(COLUMN_NO)} AS is_null")
    )
    group_masks_df = null_flags_df.groupBy(COLUMN_NO).agg(
        expr("sum(count) FILTER (WHERE is_null) AS null_count"),
        *(
            expr(f"bit_and(if(is_null, {word}, ~{word})) AS {word}")
            for word in patterns_df.columns
        ),
    )
    group_sql = (
        f"filter({indices_sql}, other -> coalesce({build_bit_test_sql('other')}, true))"
    )
    return pad_column_results(group_masks_df, columns).selectExpr(
        COLUMN_NO,
        "coalesce(null_count, 0) AS null_count",
        f"array_min({group_sql}) AS leader",
        f"size({group_sql}) AS group_size",
    )
