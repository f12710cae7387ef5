"""Window aggregates for skewed data, where one key may account for a third of all rows.

A window shuffles once but sorts each group in a single task. Aggregating and joining back handles
any group size but shuffles everything twice. Regular keys therefore use a window, while the few
hot keys are aggregated before the shuffle and joined back as a lookup. The results are identical.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, xxhash64

from tillwatch.operators.lookups import Lookup, join_lookups, get_shuffle_partitions

# Hot keys are detected on a sample; counts below the minimum may be sampling noise.
_SAMPLE_FRACTION = 0.02
_MIN_SAMPLE_COUNT = 10


def split_hot_keys(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into regular-key rows and hot-key rows (``None`` if there are no hot keys).

    A key is hot if it would fill half an average shuffle partition, so there are at most two hot
    keys per partition.
    """
    max_hot_keys = 2 * get_shuffle_partitions(df.sparkSession)
    key_hash = xxhash64(*keys)
    counts_df = (
        df.select(key_hash.alias("group"))
        .sample(_SAMPLE_FRACTION, seed=0)
        .rollup("group")
        .count()
    )
    top_counts_df = (
        counts_df.filter(col("count") >= _MIN_SAMPLE_COUNT)
        .orderBy(desc("count"))
        .limit(max_hot_keys + 1)
    )
    counts = dict(top_counts_df.collect())
    sample_size = counts.pop(None, 0)
    hot_hashes = [
        value for value, count in counts.items() if count * max_hot_keys >= sample_size
    ]
    if not hot_hashes:
        return df, None
    return df.filter(~key_hash.isin(hot_hashes)), df.filter(key_hash.isin(hot_hashes))


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add the named group aggregates to each row. ``df`` is scanned more than once."""
    regular_df, hot_df = split_hot_keys(df, keys)
    window = Window.partitionBy(*keys)
    windowed_df = regular_df.withColumns(
        {name: agg.over(window) for name, agg in aggregates.items()}
    )
    if hot_df is None:
        return windowed_df
    hot_agg_df = hot_df.groupBy(*keys).agg(
        *(agg.alias(name) for name, agg in aggregates.items())
    )
    return windowed_df.unionByName(join_lookups(hot_df, Lookup.of(hot_agg_df, keys)))
