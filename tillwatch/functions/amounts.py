"""Column expressions for monetary amounts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, floor, lit, when

from tillwatch.functions.sql_text import as_column

AMOUNT_DECIMALS = 3

# Names and types of the components used to sum amounts; see ``split_amount``.
AMOUNT_PARTS = {"exact": "decimal(38,12)", "vast": "double", "vast_count": "bigint"}

# The decimal sum can hold 100 billion amounts below this threshold without overflowing.
_LARGE_AMOUNT_THRESHOLD = 1e15
# Scaling by a power of two is lossless and prevents overflow in partial sums of finite amounts.
_LARGE_AMOUNT_SCALE = 2.0**64

# Doubles of this magnitude or more are always integral and may overflow ``floor``'s bigint result.
_INTEGRAL_DOUBLE_THRESHOLD = 2.0**52


def cents(amount: Column | str, decimals: int | None = AMOUNT_DECIMALS) -> Column:
    """Return the amount minus its floor: 0.95 for 59.95 and 0.75 for -1.25.

    Rounding makes the results for 59.95 and 9.95 compare equal; ``decimals=None`` disables it.
    """
    value = as_column(amount).cast("double")
    fraction = when(F.abs(value) >= _INTEGRAL_DOUBLE_THRESHOLD, 0.0).otherwise(
        value - floor(value)
    )
    return fraction if decimals is None else F.round(fraction, decimals)


def split_amount(amount: Column | str) -> dict[str, Column]:
    """Split an amount into components that can be added to or subtracted from running sums.

    Regular amounts go in the decimal ``exact``, whose sum is order-independent. Amounts with a
    magnitude of 1e15 or more go in the scaled double ``vast`` and are counted in ``vast_count``,
    so that accumulated rounding error can be discarded once all of them have been subtracted.
    """
    value = as_column(amount).cast("double")
    is_large = F.abs(value) >= _LARGE_AMOUNT_THRESHOLD
    return {
        "exact": when(~is_large, value).otherwise(0.0).cast(AMOUNT_PARTS["exact"]),
        "vast": when(is_large, value / _LARGE_AMOUNT_SCALE).otherwise(0.0),
        "vast_count": when(is_large, 1).otherwise(0).cast("bigint"),
    }


def combine_amount_parts(
    get_part_sum: Callable[[str], Column], decimals: int | None = AMOUNT_DECIMALS
) -> Column:
    """Return the total as a double, given the sum of each ``split_amount`` component by name."""
    exact_sum = (
        get_part_sum("exact")
        if decimals is None
        else F.round(get_part_sum("exact"), decimals)
    )
    large_sum = when(
        get_part_sum("vast_count") > 0, get_part_sum("vast") * _LARGE_AMOUNT_SCALE
    ).otherwise(0.0)
    return exact_sum.cast("double") + large_sum


def amount_total(amount: Column | str) -> Column:
    """Return an aggregate expression for the rounded sum of the amounts, or 0 if there are none."""
    parts = split_amount(amount)
    return coalesce(combine_amount_parts(lambda part: F.sum(parts[part])), lit(0.0))
