"""Shift numeric columns to start at zero so that -1 can be used as a missing-value sentinel."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillwatch.functions.missing import SENTINEL
from tillwatch.functions.sql_text import number, quote
from tillwatch.operators.aggregates import compute_column_minimums
from tillwatch.operators.encoders.encoder import Encoder


def fit_min_shift(
    rows: DataFrame,
    columns: Sequence[str],
    *,
    fill: float | None = SENTINEL,
    suffix: str = "",
) -> Encoder:
    """Fit an encoder that subtracts each column's minimum and replaces null and NaN with ``fill``.

    All minimums are computed in one pass. Outputs are doubles and overwrite the input columns
    unless ``suffix`` is set.
    """
    fill_sql = number(fill)

    def build_shift_sql(name: str, minimum: float | None) -> str:
        return f"coalesce(nanvl(double({quote(name)} - {number(minimum)}), {fill_sql}), {fill_sql})"

    minimums = compute_column_minimums(rows, columns)
    return Encoder(
        {
            name + suffix: build_shift_sql(name, minimum)
            for name, minimum in minimums.items()
        }
    )
