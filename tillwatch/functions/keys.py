"""Composite keys and deterministic, seeded key hashing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    conv,
    lit,
    md5,
    replace,
    substring,
    typeof,
    when,
)

from tillwatch.functions.sql_text import as_column

HASH_BUCKETS = 10_000


def composite_key(*parts: Column | str) -> Column:
    r"""Concatenate values with ``_`` into a key; two keys are equal only if all their values are.

    Separators and backslashes inside a value are escaped and null is encoded as ``\N``, so
    ('a_b', 'c') differs from ('a', 'b_c'), and null never collides with a string.
    """
    return concat_ws("_", *(_escape_key_part(as_column(part)) for part in parts))


def _escape_key_part(value: Column) -> Column:
    text = value.cast("string")
    is_negative_zero = typeof(value).isin("float", "double") & (text == "-0.0")
    escaped = replace(replace(text, lit("\\"), lit("\\\\")), lit("_"), lit("\\_"))
    return when(value.isNull(), "\\N").when(is_negative_zero, "0.0").otherwise(escaped)


def seeded_digest(key: Column | str, seed: int) -> Column:
    """Return the hex MD5 of ``<seed>:<key>``, a pseudo-random sort key any engine can reproduce."""
    return md5(concat(lit(f"{seed}:"), as_column(key).cast("string")))


def hash_bucket(key: Column | str, seed: int) -> Column:
    """Hash the key and seed to a uniformly distributed bucket in ``[0, HASH_BUCKETS)``."""
    leading_bits = conv(substring(seeded_digest(key, seed), 1, 8), 16, 10).cast(
        "bigint"
    )
    return (leading_bits % HASH_BUCKETS).cast("int")
