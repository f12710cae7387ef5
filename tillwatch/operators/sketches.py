"""Bounded-memory sketches for keys and columns where the exact operators are too expensive."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched, chain, zip_longest

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_min,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    try_divide,
    when,
    xxhash64,
)

from tillwatch.functions.keys import composite_key
from tillwatch.functions.sql_text import quote
from tillwatch.operators.reshaping import COLUMNS_PER_SCAN
from tillwatch.session import map_concurrently
from tillwatch.sources import storage
from tillwatch.sources.workspace import checkpoint_with_metrics, create_small_dataframe


def approx_distinct(column: str, lg_config_k: int = 14) -> Column:
    """Return a HyperLogLog aggregate that estimates the number of distinct non-null values.

    The estimate is 0 only if there are none, and the default precision has a standard error below
    1%. The sketch starts as a short exact list, so small groups stay cheap. Values are hashed
    first to support any data type, as well as empty strings.
    """
    hashed = when(col(column).isNotNull(), xxhash64(column))
    return hll_sketch_estimate(hll_sketch_agg(hashed, lg_config_k))


def approx_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    percentiles: Sequence[int],
    accuracy: int = 4_000,
) -> DataFrame:
    """Return the exact ``value_count`` and a quantile ``estimate`` per ``column_name`` and ``pct``.

    The estimate is a value from the column with a relative rank error of at most ``1 / accuracy``.
    ``approxQuantile`` merges the per-task sketches with a tree aggregation, whereas the SQL
    aggregate would send them all to a single task.
    """
    probabilities = [percentile / 100 for percentile in percentiles]

    def compute_batch_quantiles(batch_cols: Sequence[str]) -> list[tuple]:
        counts = df.selectExpr(
            *(f"count({quote(name)})" for name in batch_cols)
        ).first()
        quantiles = df.approxQuantile(
            list(map(quote, batch_cols)), probabilities, 1 / accuracy
        )
        return [
            (name, percentile, count, estimate)
            for name, count, estimates in zip(batch_cols, counts, quantiles)
            for percentile, estimate in zip_longest(percentiles, estimates)
        ]

    spark = df.sparkSession
    records = chain.from_iterable(
        map_concurrently(
            spark, compute_batch_quantiles, batched(columns, COLUMNS_PER_SCAN)
        )
    )
    ddl = "column_name string, pct int, value_count bigint, estimate double"
    return create_small_dataframe(spark, records, ddl)


@dataclass(frozen=True)
class CountMinSketch:
    """Count-min sketch with ``depth`` rows of ``width`` counters (Cormode and Muthukrishnan, 2005).

    Each key increments one counter per sketch row. Its estimated frequency is the minimum of those
    counters, so it is never underestimated. The probability of overestimating by more than a
    fraction s of the input rows is at most ``(s * width) ** -depth``. The counter table has at
    most ``depth * width`` rows and is always broadcast.
    """

    counters: DataFrame
    keys: tuple[str, ...]
    total: int
    width: int
    depth: int

    @classmethod
    def fit(
        cls, df: DataFrame, keys: Sequence[str], width: int = 2**17, depth: int = 5
    ) -> CountMinSketch:
        """Build the sketch in one pass over ``df``; each task shuffles at most one sketch."""
        counter_index = explode(array(*_counter_indices(width, depth))).alias("cell")
        counts_df = (
            _with_key_hash(df, keys).select(counter_index).groupBy("cell").count()
        )
        counters_df, metrics = checkpoint_with_metrics(
            counts_df, hits="coalesce(sum(count), 0)"
        )
        return cls(counters_df, tuple(keys), metrics["hits"] // depth, width, depth)

    def with_share(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the estimated relative frequency of each row's key without shuffling ``df``."""
        joined_df = _with_key_hash(df, self.keys)
        count_cols = [f"_count_{row}" for row in range(self.depth)]
        for counter_index, count_col in zip(
            _counter_indices(self.width, self.depth), count_cols
        ):
            counters_df = broadcast(self.counters.toDF("_cell", count_col))
            joined_df = joined_df.join(
                counters_df, counter_index == col("_cell"), "left"
            ).drop("_cell")
        min_count = array_min(
            array(*(coalesce(count_col, lit(0)) for count_col in count_cols))
        )
        return joined_df.select(
            *df.columns, try_divide(min_count, lit(self.total)).alias(output_col)
        )

    def save(self, path: str) -> None:
        """Write the counters and sketch metadata under ``path``."""
        self.counters.write.mode("overwrite").parquet(
            storage.join_path(path, "counters")
        )
        metadata = {
            "keys": self.keys,
            "total": self.total,
            "width": self.width,
            "depth": self.depth,
        }
        storage.write_json(
            self.counters.sparkSession, storage.join_path(path, "sketch.json"), metadata
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> CountMinSketch:
        """Load a saved sketch."""
        metadata = storage.read_json(spark, storage.join_path(path, "sketch.json"))
        reader = spark.read.schema("cell bigint, count bigint")
        counters_df = reader.parquet(storage.join_path(path, "counters"))
        return cls(
            counters_df,
            tuple(metadata["keys"]),
            metadata["total"],
            metadata["width"],
            metadata["depth"],
        )


def _with_key_hash(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a hash of the composite string key.

    ``xxhash64`` skips nulls, so (1, null) and (null, 1) would collide if hashed directly.
    """
    return df.withColumn("_key_hash", xxhash64(composite_key(*keys)))


def _counter_indices(width: int, depth: int) -> list[Column]:
    template = "{start}L + pmod(xxhash64({row}, _key_hash), {width})"
    return [
        expr(template.format(start=row * width, row=row, width=width))
        for row in range(depth)
    ]
