"""Array expressions whose cost stays near-linear in the array length."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    expr,
    get,
    greatest,
    length,
    lit,
    sequence,
    size,
    transform,
    when,
)

_POWERS_OF_TWO = f"array({', '.join(str(1 << bit) for bit in reversed(range(31)))})"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Inside a higher-order function, Spark re-evaluates every reference to an expression for each
    element. Binding it to a lambda argument is the only way to reuse the result.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def indices(count: Column) -> Column:
    """Return the integers from 0 to ``count - 1``, or ``[0]`` if ``count`` is less than 1."""
    return sequence(lit(0), greatest(count - 1, lit(0)).cast("int"))


def count_below(sorted_values: Column, value: Column) -> Column:
    """Count the elements less than ``value`` in an ascending array using binary search."""

    def advance(count: Column, step: Column) -> Column:
        return when(
            get(sorted_values, count + step - 1) < value, count + step
        ).otherwise(count)

    return aggregate(_binary_search_steps(sorted_values), lit(0), advance)


def scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan. ``combine`` must be associative and commutative."""

    def scan_step(acc: Column, step: Column) -> Column:
        return transform(
            acc,
            lambda x, i: when(i >= step, combine(acc[i - step], x)).otherwise(x),
        )

    return let(
        values, lambda bound: aggregate(_binary_search_steps(bound), bound, scan_step)
    )


def _binary_search_steps(values: Column) -> Column:
    """Return descending powers of two that sum to at least the array length."""
    num_bits = length(F.bin(size(values)))
    return F.slice(expr(_POWERS_OF_TWO), -num_bits, num_bits)
