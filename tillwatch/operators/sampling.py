"""Samples, splits and class weights that do not depend on row order or file layout.

Spark's ``sample`` and ``randomSplit`` sample per partition, so their results change with the file
layout. This module assigns each row deterministically from a seeded hash of its key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count_if,
    lit,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
)

from tillwatch.functions.keys import HASH_BUCKETS, hash_bucket, seeded_digest
from tillwatch.operators.ordering import with_row_index

SAMPLE_SEED = 2020
SAMPLE_FRACTION = 0.1
SPLIT_SEED = 2019
HOLDOUT_FRACTION = 0.2


def in_sample_range(key: str, start: float, end: float, seed: int) -> Column:
    """Check whether a key hashes into a fractional bucket range; (0, 0.1) is the first 10%."""
    if not 0 <= start <= end <= 1:
        raise ValueError(f"shares must rise from 0 to 1, not from {start} to {end}")
    lower, upper = (round(fraction * HASH_BUCKETS) for fraction in (start, end))
    bucket = hash_bucket(key, seed)
    # A filter recomputes the digest for each bound, so omit a bound that is always true.
    if lower == 0:
        return bucket < upper
    return (
        bucket >= lower if upper == HASH_BUCKETS else bucket.between(lower, upper - 1)
    )


def sample_by_key(
    df: DataFrame, key: str, fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Sample by key without replacement. For a given seed, larger samples contain smaller ones."""
    return df.filter(in_sample_range(key, 0, fraction, seed))


def is_held_out(
    key: str, fraction: float = HOLDOUT_FRACTION, seed: int = SPLIT_SEED
) -> Column:
    """Check whether a row belongs to the holdout set."""
    return in_sample_range(key, 1 - fraction, 1, seed)


def split_holdout(
    df: DataFrame, key: str, fraction: float = HOLDOUT_FRACTION, seed: int = SPLIT_SEED
) -> tuple[DataFrame, DataFrame]:
    """Split into disjoint training and holdout sets that together cover all rows."""
    in_holdout = is_held_out(key, fraction, seed)
    return df.filter(~in_holdout), df.filter(in_holdout)


def assign_folds(
    df: DataFrame, key: str, label: str, num_folds: int, seed: int = SPLIT_SEED
) -> DataFrame:
    """Assign each key a stratified ``fold``. Within a class, fold sizes differ by at most one."""
    hash_order = [seeded_digest(key, seed), key]
    indexed_df = with_row_index(df.select(key, label), hash_order, "place", by=[label])
    return indexed_df.select(key, (col("place") % num_folds).cast("int").alias("fold"))


def count_class_sizes(df: DataFrame, label: str) -> tuple[int, int]:
    """Return the row counts for labels 0 and 1."""
    return tuple(df.agg(*(count_if(col(label) == value) for value in (0, 1))).first())


def sample_balanced_classes(
    df: DataFrame,
    key: str,
    label: str,
    class_sizes: tuple[int, int],
    sample_size: int,
    seed: int,
) -> DataFrame:
    """Sample about ``sample_size`` rows, balancing the two classes as far as their sizes allow."""
    is_sampled = lit(False)
    normalized_hash = shiftrightunsigned(xxhash64(lit(seed), key), 1) / 2.0**63
    for value, (class_size, other_size) in enumerate([class_sizes, class_sizes[::-1]]):
        target_size = max(sample_size / 2, sample_size - other_size)
        is_sampled |= (col(label) == value) & (
            normalized_hash < target_size / max(class_size, 1)
        )
    return df.filter(is_sampled)


def with_class_weights(
    df: DataFrame, label: str, class_sizes: tuple[int, int] | None = None
) -> DataFrame:
    """Add ``class_rows`` and a ``weight`` that scales each class to the majority class size."""
    negatives, positives = class_sizes or count_class_sizes(df, label)
    class_rows = when(col(label) == 1, positives).otherwise(negatives).cast("bigint")
    weight = try_divide(lit(max(negatives, positives)), class_rows)
    return df.withColumns({"class_rows": class_rows, "weight": weight})
