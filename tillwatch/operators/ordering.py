"""Global row indexing and slicing without a single-partition sort."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillwatch.functions.sql_text import quote
from tillwatch.operators.reshaping import repeat_rows
from tillwatch.operators.running import Sum, with_running_aggregates

Order = Sequence[Column | str]


def with_row_index(
    df: DataFrame, order: Order, name: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add a consecutive, zero-based row index within each group."""
    return with_running_aggregates(df, order, by=by, before={name: Sum(lit(1))})


def slice_rows(
    df: DataFrame, order: Order, indices: Sequence[int | range], name: str = "row_no"
) -> DataFrame:
    """Select rows by index or index range, returning each row once with its index."""
    row_index = col(name)
    is_selected = row_index.isin([index for index in indices if isinstance(index, int)])
    for index_range in (
        index for index in indices if isinstance(index, range) and index
    ):
        lower, upper = sorted((index_range[0], index_range[-1]))
        is_selected |= row_index.between(lower, upper) & (
            (row_index - lower) % index_range.step == 0
        )
    return with_row_index(df, order, name).filter(is_selected).select(name, *df.columns)


def split_head(df: DataFrame, order: Order, head: int | Fraction) -> DataFrame:
    """Add a ``piece`` column that labels the first rows 'head' and all others 'rest'.

    ``head`` is a row count or a fraction of the total, rounded down. Duplicates count separately
    and may fall on both sides of the split, but are shuffled as a single row with a count.
    """
    counts_df = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    row_count = Sum("_copies")
    cumulative_df = with_running_aggregates(
        counts_df, order, before={"_earlier": row_count}, overall={"_total": row_count}
    )
    head_size = (
        head
        if isinstance(head, int)
        else f"_total * {head.numerator} div {head.denominator}"
    )
    head_copies = f"least(greatest({head_size} - _earlier, 0), _copies)"
    split_sql = f"stack(2, 'head', {head_copies}, 'rest', _copies - {head_copies}) AS (piece, _copies)"
    return repeat_rows(
        cumulative_df.selectExpr(split_sql, *map(quote, df.columns)), "_copies"
    )


def get_first_rows(df: DataFrame, order: Order, count: int) -> DataFrame:
    """Return the first ``count`` rows as a repeatable preview. Per-task top-N avoids a full sort."""
    return df.orderBy(*order).limit(count)
