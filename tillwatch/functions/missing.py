"""Helpers for missing numeric values, represented as null, NaN or a sentinel."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, isnan, lit, when

from tillwatch.functions.sql_text import as_column

SENTINEL = -1.0


def mask_sentinel(value: Column | str, sentinel: float = SENTINEL) -> Column:
    """Replace NaN and sentinel values with null so that aggregations ignore them."""
    column = as_column(value)
    return when(~isnan(column) & (column != sentinel), column)


def fill_missing(
    value: Column | str, fill_value: float, sentinel: float = SENTINEL
) -> Column:
    """Replace null, NaN and sentinel values with ``fill_value``."""
    return coalesce(mask_sentinel(value, sentinel), lit(float(fill_value)))
