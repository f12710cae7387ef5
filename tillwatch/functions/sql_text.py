"""Helpers for building identifiers, literals and projections as SQL strings.

Each ``Column`` method is a call from Python into the JVM, which adds up to seconds over hundreds of
columns. Operators on wide tables therefore pass Spark one SQL string per column.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def quote(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def quote_all(names: Iterable[str]) -> str:
    """Quote column names as a comma-separated list of SQL identifiers."""
    return ", ".join(map(quote, names))


def number(value: float | None) -> str:
    """Format a number as a lossless SQL literal: bigint for int, double for float."""
    if value is None:
        return "NULL"
    return f"({value}L)" if isinstance(value, int) else f"double('{float(value)!r}')"


def as_column(column: Column | str) -> Column:
    """Accept a column or its name, as Spark's own functions do."""
    return expr(quote(column)) if isinstance(column, str) else column


def select_expressions(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Select the given SQL expressions, keyed by output column name, from ``df``."""
    return df.selectExpr(
        *(f"{sql} AS {quote(name)}" for name, sql in expressions.items())
    )


def with_expressions(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Replace or append columns like ``withColumns``, but from SQL strings."""
    names = dict.fromkeys([*df.columns, *expressions])
    return df.selectExpr(
        *(
            f"{expressions[n]} AS {quote(n)}" if n in expressions else quote(n)
            for n in names
        )
    )
