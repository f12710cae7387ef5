"""Frequency-ordered label encoding for categorical columns and feature crosses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    isnull,
    lit,
    octet_length,
    sort_array,
)

from tillwatch.functions.sql_text import number, quote
from tillwatch.operators.aggregates import ROW_COUNT, value_counts
from tillwatch.operators.columns import SchemaError
from tillwatch.operators.encoders.encoder import Encoder
from tillwatch.operators.lookups import FIELD_BYTES, ROW_OVERHEAD_BYTES, Lookup
from tillwatch.operators.ordering import with_row_index
from tillwatch.operators.reshaping import COLUMN_NO, column_name, melt
from tillwatch.operators.running import Sum, with_running_aggregates
from tillwatch.sources.workspace import checkpoint

# Vocabularies within both limits are inlined as map literals to avoid a join.
_MAX_INLINE_CATEGORIES = 128
_MAX_INLINE_CATEGORY_BYTES = 512


def count_categories(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Build the vocabularies of the given string columns in a single pass.

    Returns column_name, category, row_count, share and code. A column's k categories are assigned
    codes 0 to k-1, ordered by descending count and then by UTF-8 bytes. Null is assigned k.
    """
    dtypes = dict(rows.dtypes)
    non_string_columns = [name for name in columns if dtypes.get(name) != "string"]
    if non_string_columns:
        raise SchemaError(f"not text columns: {', '.join(non_string_columns)}")
    ranked_df = with_running_aggregates(
        value_counts(melt(rows, columns), [COLUMN_NO, "value"]),
        [isnull("value"), desc(ROW_COUNT), "value"],
        by=[COLUMN_NO],
        before={"code": Sum(lit(1))},
        overall={"total": Sum(ROW_COUNT)},
    )
    share = (col(ROW_COUNT) / col("total")).alias("share")
    category = col("value").alias("category")
    return ranked_df.select(column_name(columns), category, ROW_COUNT, share, "code")


def fit_label_codes(
    rows: DataFrame, columns: Sequence[str], *, suffix: str = ""
) -> Encoder:
    """Fit a label encoder using ``count_categories``. Unseen values get the same code as null."""
    return label_encoder(
        checkpoint(count_categories(rows, columns)), columns, suffix=suffix
    )


def label_encoder(
    vocabularies: DataFrame, columns: Sequence[str], *, suffix: str = ""
) -> Encoder:
    """Build a label encoder from the materialized output of ``count_categories``."""
    categories_df = vocabularies.filter("category IS NOT NULL")
    summaries = {row.column_name: row for row in _summarize_vocabularies(categories_df)}
    outputs, lookups = {}, []
    for name in columns:
        summary, output_col = summaries.get(name), name + suffix
        if summary is None:
            outputs[output_col] = number(0)
        elif len(summary.leading) == summary.size:
            outputs[output_col] = _inline_encoding_sql(
                name, [entry.utf8 for entry in summary.leading]
            )
        else:
            code_col = f"_code_{output_col}"
            codes_df = categories_df.filter(col("column_name") == name).select(
                "category", "code"
            )
            lookups.append(
                Lookup(
                    codes_df.toDF(name, code_col),
                    (name,),
                    summary.size,
                    summary.size_bytes,
                )
            )
            outputs[output_col] = f"coalesce({quote(code_col)}, {number(summary.size)})"
    return Encoder(outputs, tuple(lookups))


def _summarize_vocabularies(categories_df: DataFrame) -> list[Row]:
    """Collect each column's vocabulary size and the entries that fit the inline limits."""
    inline_filter = f"code < {_MAX_INLINE_CATEGORIES} AND octet_length(category) <= {_MAX_INLINE_CATEGORY_BYTES}"
    entries_sql = f"collect_list(struct(code, hex(category) AS utf8)) FILTER (WHERE {inline_filter})"
    entry_bytes = octet_length("category") + (ROW_OVERHEAD_BYTES + 2 * FIELD_BYTES)
    summary_df = categories_df.groupBy("column_name").agg(
        count("*").alias("size"),
        F.sum(entry_bytes).alias("size_bytes"),
        sort_array(expr(entries_sql)).alias("leading"),
    )
    return summary_df.collect()


def _inline_encoding_sql(column: str, hex_categories: Sequence[str]) -> str:
    """Build a map lookup in SQL. Frequent categories come first, so most searches end early."""
    entries = (
        f"string(X'{utf8}'), {code}L" for code, utf8 in enumerate(hex_categories)
    )
    lookup_sql = f"try_element_at(map({', '.join(entries)}), {quote(column)})"
    return f"coalesce({lookup_sql}, {number(len(hex_categories))})"


def fit_cross_codes(
    rows: DataFrame, columns: Sequence[str], *, suffix: str = ""
) -> Encoder:
    """Fit an encoder that crosses the first two columns, then that code with the third, and so on.

    Columns a, b and c produce ``a_b`` and ``a_b_c``. A pair's code is its zero-based rank by
    descending count, then by its values, nulls first. With m fitted pairs, unseen pairs get code m.
    Pairs are grouped by typed values rather than concatenated strings to prevent collisions.
    """
    if len(columns) < 2:
        raise ValueError("a cross needs at least two columns")
    base_counts_df = value_counts(rows, columns)
    if len(columns) > 2:
        base_counts_df = checkpoint(base_counts_df)

    encoder = previous_encoder = Encoder({})
    left_col = columns[0]
    for num_keys in range(2, len(columns) + 1):
        keys = columns[:num_keys]
        output_col = "_".join(keys) + suffix
        code_col = f"_code_{output_col}"
        counts_df = base_counts_df
        if num_keys < len(columns):
            counts_df = base_counts_df.groupBy(*keys).agg(
                F.sum(ROW_COUNT).alias(ROW_COUNT)
            )
        order_by = [desc(ROW_COUNT), left_col, keys[-1]]
        ranked_df = with_row_index(
            previous_encoder.transform(counts_df), order_by, code_col
        )
        lookup = Lookup.of(ranked_df.select(*keys, code_col), keys)
        previous_encoder = Encoder(
            {output_col: f"coalesce({quote(code_col)}, {number(lookup.row_count)})"},
            (lookup,),
        )
        encoder = encoder + previous_encoder
        left_col = output_col
    return encoder
