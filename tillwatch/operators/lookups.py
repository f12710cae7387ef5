"""Lookup joins that handle large lookup tables and skewed join keys.

A lookup table's size is estimated on creation. Tables within the session's broadcast threshold
are broadcast. Larger tables use a shuffle join with salted hot keys, so that rows are distributed
roughly evenly across tasks.
"""

from __future__ import annotations

import math
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    expr,
    from_json,
    inline,
    lit,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    IntegralType,
    StringType,
)

from tillwatch.functions.sql_text import quote
from tillwatch.operators.columns import pack_columns, unpack_columns
from tillwatch.session import run_concurrently
from tillwatch.sources.workspace import (
    checkpoint,
    checkpoint_with_metrics,
    release_unused_storage,
)

# Estimated hash table memory per field and per row, excluding variable-length data.
FIELD_BYTES = 8
ROW_OVERHEAD_BYTES = 32

# For wider results, non-key columns are packed into structs before the join.
_MAX_UNPACKED_COLUMNS = 32

# Sampling settings for hot key detection. Counts below the minimum may be sampling noise.
_HOT_KEY_SAMPLE_FRACTION = 0.01
_MIN_HOT_KEY_HITS = 10
# Minimum sample size when the table's row count is known.
_MIN_SAMPLED_ROWS = 10_000

_MAX_SALT_COLUMNS = 4
_MAX_HASH_TABLE_BYTES = 64 * 1024**2


@dataclass(frozen=True)
class Lookup:
    """A lookup table with at most one row per key, and its estimated in-memory size."""

    table: DataFrame
    keys: tuple[str, ...]
    row_count: int
    size_bytes: int

    @classmethod
    def of(cls, table: DataFrame, keys: Sequence[str]) -> Lookup:
        """Checkpoint ``table`` and record its size. It must be unique on ``keys``."""
        checkpointed_df, metrics = checkpoint_with_metrics(
            table,
            row_count="count(*)",
            size_bytes=f"coalesce(sum({_row_size_sql(table)}), 0)",
        )
        return cls(checkpointed_df, tuple(keys), **metrics)

    @property
    def values(self) -> list[str]:
        """The names of the non-key columns."""
        return [name for name in self.table.columns if name not in self.keys]

    @property
    def bytes_per_row(self) -> int:
        """The average row size in bytes."""
        return self.size_bytes // max(self.row_count, 1)

    def only(self, values: Sequence[str]) -> Lookup:
        """Select the keys and ``values``. The size still includes dropped variable-length data."""
        dropped = [name for name in self.values if name not in values]
        size_bytes = self.size_bytes - FIELD_BYTES * len(dropped) * self.row_count
        return replace(self, table=self.table.drop(*dropped), size_bytes=size_bytes)

    def renamed(self, renames: Mapping[str, str]) -> Lookup:
        """Return a copy with key or value columns renamed."""
        keys = tuple(renames.get(key, key) for key in self.keys)
        table = self.table.toDF(
            *(renames.get(name, name) for name in self.table.columns)
        )
        return replace(self, table=table, keys=keys)


def join_lookups(
    rows: DataFrame, *lookups: Lookup, row_id: str | None = None
) -> DataFrame:
    """Left join each lookup's value columns to ``rows``; unmatched keys get nulls.

    Joins are null-safe and match key columns by name. Every row is kept exactly once, and ``rows``
    is shuffled at most once regardless of the number of lookups. If ``row_id`` names a unique
    column, the salt is derived from it alone, so later filters can be pushed down to the scan.
    """
    keys = _get_join_keys(lookups)
    salt_columns = [row_id] if row_id else _choose_salt_columns(rows, keys)
    row_hash = _row_hash(salt_columns, unique=row_id is not None)
    columns = [*rows.columns, *(name for lookup in lookups for name in lookup.values)]
    if not lookups or len(columns) <= _MAX_UNPACKED_COLUMNS:
        return _join_all(rows, lookups, row_hash)

    packed_df = pack_columns(rows, list(dict.fromkeys([*keys, *salt_columns])), "_row")
    struct_names = [f"_values_{index}" for index in range(len(lookups))]
    packed_lookups = [
        replace(lookup, table=pack_columns(lookup.table, lookup.keys, struct_name))
        for lookup, struct_name in zip(lookups, struct_names)
    ]
    joined_df = unpack_columns(
        _join_all(packed_df, packed_lookups, row_hash), "_row", *struct_names
    )
    return joined_df.selectExpr(*map(quote, columns))


def inner_join_lookup(rows: DataFrame, lookup: Lookup) -> DataFrame:
    """Return the rows with a matching key in the lookup, adding its value columns."""
    return join_lookups(rows, _with_match_flag(lookup)).filter("_found").drop("_found")


def anti_join_lookup(rows: DataFrame, lookup: Lookup) -> DataFrame:
    """Return the rows with no matching key in the lookup."""
    return (
        join_lookups(rows, _with_match_flag(lookup))
        .filter("_found IS NULL")
        .drop("_found", *lookup.values)
    )


def map_values(
    rows: DataFrame,
    lookup: Lookup,
    outputs: Mapping[str, str],
    *,
    keep_misses: bool = True,
) -> DataFrame:
    """Map column values through a key-value lookup; ``outputs`` maps input to output columns.

    Matched inputs get the lookup value, even if it is null. Unmatched inputs are kept as they
    are, or become null if ``keep_misses`` is false.
    """
    (key,), (value,) = lookup.keys, lookup.values
    wrapped = replace(
        lookup, table=lookup.table.select(key, struct(value).alias(value))
    )
    match_columns = {source: f"_hit_{target}" for source, target in outputs.items()}
    joined_df = join_lookups(
        rows,
        *(
            wrapped.renamed({key: name, value: alias})
            for name, alias in match_columns.items()
        ),
    )
    mapped_columns = {
        outputs[name]: when(col(alias).isNotNull(), col(alias)[value]).otherwise(
            col(name) if keep_misses else None
        )
        for name, alias in match_columns.items()
    }
    return joined_df.withColumns(mapped_columns).drop(*match_columns.values())


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join on identically named keys using null-safe equality.

    Keys that are non-nullable on the right use ``=``. This lets Spark broadcast a table with a
    single integer key compactly, instead of using a page of up to 64 MB even for a few rows.
    """
    aliases = {key: f"_right_key_{index}" for index, key in enumerate(keys)}
    non_nullable = {field.name for field in right.schema if not field.nullable}
    condition = " AND ".join(
        f"{quote(key)} {'=' if key in non_nullable else '<=>'} {aliases[key]}"
        for key in keys
    )
    joined_df = left.join(right.withColumnsRenamed(aliases), expr(condition), "left")
    return joined_df.drop(*aliases.values())


def with_join_hint(table: DataFrame, size_bytes: int) -> DataFrame:
    """Add a join strategy hint to the right side of a join, based on its size."""
    if size_bytes <= _get_broadcast_threshold(table.sparkSession):
        return broadcast(table)
    return table.hint(_choose_shuffle_strategy(table.sparkSession, size_bytes))


def estimate_size_bytes(table: DataFrame) -> int:
    """Estimate the size of ``table`` as a hash table, without reading fixed-width columns."""
    return table.selectExpr(f"coalesce(sum({_row_size_sql(table)}), 0)").first()[0]


def _choose_shuffle_strategy(spark: SparkSession, size_bytes: int) -> str:
    """Prefer a hash join, which avoids sorting wide rows, if a lookup partition fits in memory."""
    partition_bytes = size_bytes / get_shuffle_partitions(spark)
    return "shuffle_hash" if partition_bytes <= _MAX_HASH_TABLE_BYTES else "merge"


def _with_match_flag(lookup: Lookup) -> Lookup:
    return replace(lookup, table=lookup.table.selectExpr("*", "true AS _found"))


def _join_all(rows: DataFrame, lookups: Sequence[Lookup], row_hash: str) -> DataFrame:
    threshold = _get_broadcast_threshold(rows.sparkSession)
    large_lookups = [lookup for lookup in lookups if lookup.size_bytes > threshold]
    if len(large_lookups) == 1:
        rows = _salted_join(
            rows,
            large_lookups[0],
            _sample_hot_keys(rows, large_lookups[0].keys),
            row_hash,
        )
    elif large_lookups:
        rows = _join_through_key_combinations(rows, large_lookups, row_hash)
    for lookup in lookups:
        if lookup.size_bytes <= threshold:
            rows = null_safe_join(rows, broadcast(lookup.table), lookup.keys)
    return rows


def _get_join_keys(lookups: Sequence[Lookup]) -> list[str]:
    return list(dict.fromkeys(key for lookup in lookups for key in lookup.keys))


def _join_through_key_combinations(
    rows: DataFrame, lookups: Sequence[Lookup], row_hash: str
) -> DataFrame:
    """Join the lookups to the distinct key combinations, then join the result back to ``rows``."""
    keys = _get_join_keys(lookups)
    combinations = Lookup.of(rows.groupBy(*keys).agg(F.count("*").alias("_hits")), keys)
    lookups_by_width = sorted(lookups, key=lambda lookup: lookup.bytes_per_row)
    share = min(
        max(
            _HOT_KEY_SAMPLE_FRACTION, _MIN_SAMPLED_ROWS / max(combinations.row_count, 1)
        ),
        1.0,
    )
    sample_hot_keys = partial(_sample_hot_keys, combinations.table, share=share)
    hot_combinations, *hot_keys_per_lookup = run_concurrently(
        rows.sparkSession,
        partial(_find_hot_keys, combinations.table),
        *(partial(sample_hot_keys, lookup.keys) for lookup in lookups_by_width),
    )
    table = combinations.table.drop("_hits")
    for lookup, hot_keys in zip(lookups_by_width, hot_keys_per_lookup):
        table = _salted_join(table, lookup, hot_keys, _row_hash(keys, unique=True))
    size_bytes = combinations.row_count * sum(
        lookup.bytes_per_row for lookup in lookups
    )
    # Checkpointing truncates the lineage, so upstream checkpoint and shuffle files can be released.
    combined_lookup = replace(
        combinations, table=checkpoint(table), size_bytes=size_bytes
    )
    release_unused_storage(rows.sparkSession, size_bytes // FIELD_BYTES)
    return _salted_join(rows, combined_lookup, hot_combinations, row_hash)


def _sample_hot_keys(
    rows: DataFrame, keys: Sequence[str], share: float = _HOT_KEY_SAMPLE_FRACTION
) -> DataFrame | None:
    """Detect hot keys from a sample. Sampling affects partition balance, never the join result."""
    sample_df = rows.select(*keys).sample(share, seed=0)
    return _find_hot_keys(sample_df.withColumn("_hits", lit(1)))


def _find_hot_keys(counts: DataFrame) -> DataFrame | None:
    """Return each hot key with the number of salt buckets it needs, or None if there are none.

    A hot key exceeds a quarter of an average shuffle partition, so the number of hot keys is
    less than four times the partition count.
    """
    spark = counts.sparkSession
    key = struct(*counts.drop("_hits").columns).alias("key")
    max_hot_keys = 4 * get_shuffle_partitions(spark)
    rollup_df = (
        counts.select(key, "_hits").rollup("key").agg(F.sum("_hits").alias("hits"))
    )
    top_keys_df = (
        rollup_df.filter(f"hits >= {_MIN_HOT_KEY_HITS}")
        .orderBy(desc("hits"))
        .limit(max_hot_keys + 1)
    )
    key_counts = dict(top_keys_df.select(to_json("key"), "hits").collect())
    # The rollup's null key holds the grand total.
    total = key_counts.pop(None, 0)
    salt_buckets = {
        key_json: math.ceil(count * max_hot_keys / total)
        for key_json, count in key_counts.items()
    }
    hot_keys_json = [
        f'{{"key": {key_json}, "_pieces": {count}}}'
        for key_json, count in salt_buckets.items()
        if count > 1
    ]
    if not hot_keys_json:
        return None
    schema = ArrayType(rollup_df.withColumnRenamed("hits", "_pieces").schema)
    hot_keys_expr = inline(from_json(lit(f"[{', '.join(hot_keys_json)}]"), schema))
    return spark.range(0, 1, 1, 1).select(hot_keys_expr).select("key.*", "_pieces")


def _salted_join(
    rows: DataFrame, lookup: Lookup, hot_keys: DataFrame | None, row_hash: str
) -> DataFrame:
    """Left join with salted hot keys, replicating their lookup rows to every salt bucket."""
    strategy = _choose_shuffle_strategy(rows.sparkSession, lookup.size_bytes)
    if hot_keys is None:
        return null_safe_join(rows, lookup.table.hint(strategy), lookup.keys)

    def with_salt(df: DataFrame, salt_sql: str) -> DataFrame:
        joined_df = null_safe_join(df, broadcast(hot_keys), lookup.keys)
        return joined_df.selectExpr("* EXCEPT (_pieces)", f"{salt_sql} AS _salt")

    salted_df = with_salt(rows, f"if(_pieces IS NULL, 0, pmod({row_hash}, _pieces))")
    replicated_df = with_salt(
        lookup.table, "explode(sequence(0L, coalesce(_pieces, 1) - 1))"
    )
    return null_safe_join(
        salted_df, replicated_df.hint(strategy), [*lookup.keys, "_salt"]
    ).drop("_salt")


def _row_hash(columns: Sequence[str], *, unique: bool) -> str:
    """Build the SQL hash used for salting. Unlike a random salt, it is stable across task retries.

    Unless the columns are ``unique``, the hash includes the input partition ID to spread out
    duplicate rows. This blocks predicate pushdown.
    """
    hash_inputs = [*map(quote, columns), *([] if unique else ["spark_partition_id()"])]
    return f"xxhash64({', '.join(hash_inputs)})"


def _choose_salt_columns(rows: DataFrame, keys: Sequence[str]) -> list[str]:
    """Return the first few non-key integer or string columns, which are likely identifiers."""
    candidates = (
        f.name
        for f in rows.schema
        if isinstance(f.dataType, (IntegralType, StringType))
    )
    return [name for name in candidates if name not in keys][:_MAX_SALT_COLUMNS]


def _row_size_sql(table: DataFrame) -> str:
    terms = [f"{ROW_OVERHEAD_BYTES + FIELD_BYTES * len(table.schema)}L"]
    for field in table.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            terms.append(f"coalesce(octet_length({quote(field.name)}), 0)")
        elif not isinstance(field.dataType, AtomicType):
            terms.append(
                f"coalesce({FIELD_BYTES} * length(string({quote(field.name)})), 0)"
            )
    return " + ".join(terms)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial or spark.conf.get("spark.sql.shuffle.partitions"))


def _get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's broadcast threshold in bytes; negative if broadcasting is disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    amount, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(amount) * 1024 ** ("bkmgtp".index(unit or "b"))
