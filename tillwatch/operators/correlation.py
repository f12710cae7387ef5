"""Pearson correlation for many column pairs, using pairwise-complete observations."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tillwatch.functions.sql_text import quote
from tillwatch.operators import pair_moments
from tillwatch.operators.reshaping import union_all
from tillwatch.sources.workspace import create_small_dataframe

cloudpickle.register_pickle_by_value(pair_moments)

_PAIR_MOMENTS_DDL = ", ".join(
    ["a string", "b string", *(f"{f} double" for f in pair_moments.FIELDS)]
)
_ZERO_TOLERANCE = 1e-9


def compute_block_correlations(
    df: DataFrame, blocks: Sequence[Sequence[str]]
) -> DataFrame:
    """Compute ``pair_rows`` and ``correlation`` for each pair in a block, ``a`` before ``b``.

    Undefined correlations are null. One ``corr`` per pair would require thousands of aggregates,
    so each task computes partial moments with matrix products instead, and only one row per task
    and pair is shuffled.
    """
    moments_df = union_all(
        _compute_block_moments(df, block) for block in blocks
    ).filter("n > 0")

    # Shift the per-task means by their minimum, which is exact for a constant column.
    pair_window = Window.partitionBy("a", "b")
    shifted_df = moments_df.withColumns(
        {
            f"mean_{side}": col(f"mean_{side}")
            - F.min(f"mean_{side}").over(pair_window)
            for side in "ab"
        }
    )

    def pool_moments(moment: str, x: str, y: str) -> str:
        return f"(sum({moment} + n * {x} * {y}) - sum(n * {x}) * sum(n * {y}) / sum(n))"

    norms = (
        f"sqrt({pool_moments(f'm2_{side}', f'mean_{side}', f'mean_{side}')})"
        for side in "ab"
    )
    correlations_df = shifted_df.groupBy("a", "b").agg(
        expr("bigint(sum(n)) AS pair_rows"),
        expr(
            f"try_divide({pool_moments('co', 'mean_a', 'mean_b')}, {' * '.join(norms)}) AS r"
        ),
    )
    pairs = [
        (a, b) for block in blocks for i, a in enumerate(block) for b in block[i + 1 :]
    ]
    pairs_df = create_small_dataframe(df.sparkSession, pairs, "a string, b string")
    return pairs_df.join(correlations_df, ["a", "b"], "left").selectExpr(
        "a",
        "b",
        "coalesce(pair_rows, 0) AS pair_rows",
        f"CASE WHEN abs(r) < {_ZERO_TOLERANCE} THEN 0D WHEN abs(r) > 1 THEN sign(r) ELSE r END"
        " AS correlation",
    )


def _compute_block_moments(df: DataFrame, block: Sequence[str]) -> DataFrame:
    # A single array column converts to Arrow several times faster than separate columns.
    values = ", ".join(f"double({quote(name)})" for name in block)
    packed_df = df.selectExpr(f"array({values}) AS block")
    return packed_df.mapInArrow(
        partial(pair_moments.summarize_pairs, list(block)), _PAIR_MOMENTS_DDL
    )


def group_correlated_columns(
    df: DataFrame, blocks: Sequence[Sequence[str]], threshold: float
) -> dict[str, str]:
    """Map each column to the first column in its connected component of strong correlations.

    The collected edges are column pairs, so their number is bounded by the schema, not the data.
    """
    correlated_df = compute_block_correlations(df, blocks).filter(
        F.abs("correlation") > threshold
    )
    columns = [name for block in blocks for name in block]
    return _find_group_representatives(
        columns, correlated_df.select("a", "b").collect()
    )


def _find_group_representatives(
    columns: Sequence[str], edges: Iterable[Sequence[str]]
) -> dict[str, str]:
    components = {name: {name} for name in columns}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {name: min(components[name], key=columns.index) for name in columns}
