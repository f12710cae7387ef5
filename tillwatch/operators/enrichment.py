"""Left joins that enrich a keyed table with optional records."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count, desc

from tillwatch.functions.sql_text import quote
from tillwatch.operators.lookups import Lookup, with_join_hint, estimate_size_bytes
from tillwatch.sources.workspace import checkpoint

_Join = Callable[[DataFrame, DataFrame, str], DataFrame]

# Only the hottest keys get skew handling, which bounds the broadcast size. Any key beyond the
# cap holds less than 1/10,000 of the records and goes through the regular join.
_HOT_KEY_THRESHOLD = 1_000
_MAX_HOT_KEYS = 10_000


def enrich(
    rows: DataFrame, records: DataFrame, key: str, *, flag: str | None = None
) -> DataFrame:
    """Deduplicate ``records`` on ``key`` and left-join them to ``rows``.

    Records with the same key must be exact duplicates, and are deduplicated before the shuffle.
    Because the join cannot fan out, Spark eliminates it when no record columns are used downstream.
    ``flag`` names an optional column that distinguishes an all-null record from no match.

    The join strategy is chosen by measuring ``records``. Spark underestimates the size of a few
    columns read from a wide, compressed file and would broadcast either side, even with millions
    of rows.
    """
    if flag is not None:
        return _join_with_match_flag(enrich, rows, records, key, flag)
    deduplicated_df = with_join_hint(
        records.dropDuplicates([key]), estimate_size_bytes(records)
    )
    return rows.join(deduplicated_df, key, "left")


def enrich_keeping_repeats(
    rows: DataFrame, records: DataFrame, key: str, *, flag: str | None = None
) -> DataFrame:
    """Left-join ``records`` without deduplicating them. ``key`` must be unique in ``rows``.

    Spark cannot split skewed partitions on the right side of a left join, so all records for a hot
    key would go to one task. To avoid shuffling those records, their matching rows are broadcast.
    """
    if flag is not None:
        return _join_with_match_flag(enrich_keeping_repeats, rows, records, key, flag)
    hot_counts_df = (
        records.groupBy(key)
        .agg(count("*").alias("_copies"))
        .filter(f"_copies > {_HOT_KEY_THRESHOLD}")
    )
    hot_keys = Lookup.of(
        hot_counts_df.orderBy(desc("_copies")).limit(_MAX_HOT_KEYS).select(key), [key]
    )
    if not hot_keys.row_count:
        return rows.join(records, key, "left")

    hot_keys_df = broadcast(hot_keys.table)
    non_skewed_df = rows.join(hot_keys_df, key, "anti").join(
        records.join(hot_keys_df, key, "anti"), key, "left"
    )
    hot_rows_df = broadcast(checkpoint(rows.join(hot_keys_df, key, "semi")))
    return non_skewed_df.unionByName(records.join(hot_rows_df, key))


def _join_with_match_flag(
    join_func: _Join, rows: DataFrame, records: DataFrame, key: str, flag: str
) -> DataFrame:
    flagged_df = records.selectExpr(f"true AS {quote(flag)}", "*")
    return join_func(rows, flagged_df, key).withColumn(flag, col(flag).isNotNull())
