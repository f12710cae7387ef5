"""Row deduplication and latest-version selection."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillwatch.functions.sql_text import quote, quote_all, with_expressions


def newest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order``, with nulls sorting as oldest.

    The whole row is kept, including its null fields. Partial aggregation keeps one row per key in
    each task, so keys with many versions do not cause skew.
    """
    value_cols = [name for name in rows.columns if name not in keys]
    latest_row = expr(
        f"max_by(struct({quote_all(value_cols)}), struct({quote_all(order)})) AS _newest"
    )
    select_exprs = (
        quote(name) if name in keys else f"_newest.{quote(name)}"
        for name in rows.columns
    )
    return rows.groupBy(*keys).agg(latest_row).selectExpr(*select_exprs)


def deduplicate_rows(rows: DataFrame) -> DataFrame:
    """Drop duplicate rows; for a stream, emit the first occurrence of each row.

    The streaming state store compares bytes and would treat -0.0 and 0.0 as distinct, so negative
    zeros are normalized first.
    """
    float_dtypes = {
        name: dtype for name, dtype in rows.dtypes if dtype in ("float", "double")
    }
    normalize_exprs = {
        name: f"{quote(name)} + {dtype}(0)" for name, dtype in float_dtypes.items()
    }
    return deduplicate_within_batches(
        with_expressions(rows, normalize_exprs)
    ).dropDuplicates()


def deduplicate_within_batches(rows: DataFrame) -> DataFrame:
    """Drop duplicate rows within each Arrow batch, without a shuffle.

    Streaming deduplication has no map-side combine, so it would otherwise shuffle every duplicate
    of a hot row to the single task that holds that row's state.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(batch.column_names).aggregate(
                []
            ).to_batches()

    return rows.mapInArrow(deduplicate_batches, rows.schema)
