"""Helpers for selecting, renaming, casting and recoding columns."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, element_at

from tillwatch.functions.sql_text import quote, quote_all, with_expressions


class SchemaError(ValueError):
    """Raised when a table's columns do not match the expected schema."""


def require_columns(
    available: Iterable[str], required: Iterable[str], table: str = "table"
) -> None:
    """Raise a ``SchemaError`` listing any required columns that are missing."""
    available_names = set(available)
    missing = [name for name in required if name not in available_names]
    if missing:
        raise SchemaError(f"{table} lacks columns: {', '.join(missing)}")


def normalize_column_name(name: str) -> str:
    """Lowercase a header name and replace ``-`` with ``_`` to match the declared schema."""
    return name.lower().replace("-", "_")


def conform_to_schema(
    df: DataFrame,
    schema: Mapping[str, str],
    keep_cols: Sequence[str] | None = None,
    table: str = "table",
    *,
    strict: bool = False,
) -> DataFrame:
    """Select ``keep_cols`` (default: all declared columns), renamed and cast to match ``schema``.

    Missing selected columns and undeclared columns raise ``SchemaError``. Strings such as
    ``4242.0`` are accepted as integers. Other non-empty strings that cannot be cast become null,
    or raise an error naming the column if ``strict`` is set.
    """
    actual = {normalize_column_name(name): (name, dtype) for name, dtype in df.dtypes}
    required = list(schema if keep_cols is None else keep_cols)
    violations = {
        "lacks": [name for name in required if name not in actual],
        "has undeclared": [name for name in actual if name not in schema],
        "repeats": [
            name
            for name in df.columns
            if actual[normalize_column_name(name)][0] != name
        ],
    }
    errors = [
        f"{issue} columns: {', '.join(names)}"
        for issue, names in violations.items()
        if names
    ]
    if errors:
        raise SchemaError(f"{table} {'; '.join(errors)}")

    def build_cast_expr(name: str) -> str:
        if actual[name] == (name, schema[name]):
            return quote(name)
        (source_col, source_type), target_type = actual[name], schema[name]
        expr = quote(source_col)
        if source_type == "string" and target_type in ("int", "bigint"):
            expr = rf"regexp_replace({expr}, r'(?<=[0-9])\.0*\s*$', '')"
        expr = f"try_cast({expr} AS {target_type})"
        if strict and source_type == "string" != target_type:
            message = (
                f"concat('{table}.{name} is no {target_type}: ', {quote(source_col)})"
            )
            expr = f"coalesce({expr}, if({quote(source_col)} <> '', raise_error({message}), NULL))"
        return f"{expr} AS {quote(name)}"

    return df.selectExpr(
        *map(build_cast_expr, actual if keep_cols is None else required)
    )


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast the named columns, keeping their positions. Values that cannot be cast become null."""
    require_columns(df.columns, types)
    return with_expressions(
        df, {n: f"try_cast({quote(n)} AS {t})" for n, t in types.items()}
    )


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns simultaneously, so names can be swapped. Unknown columns raise an error."""
    require_columns(df.columns, mapping)
    return df.toDF(*(mapping.get(name, name) for name in df.columns))


def drop_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop columns. Unlike ``DataFrame.drop``, raise an error for unknown columns."""
    require_columns(df.columns, names)
    return df.drop(*names)


def columns_except(columns: Sequence[str], excluded: Sequence[str]) -> list[str]:
    """Return the columns not in ``excluded``.

    Unknown exclusions raise an error, since a typo would otherwise let a column through.
    """
    require_columns(columns, excluded)
    return [name for name in columns if name not in excluded]


def split_target(df: DataFrame, key: str, label: str) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into a DataFrame without the label and one with only the key and label."""
    return drop_columns(df, [label]), df.select(key, label)


def replace_values(
    df: DataFrame, replacements: Mapping[Sequence[str], dict[Any, Any]]
) -> DataFrame:
    """Replace whole values using small literal mappings, keyed by the columns they apply to.

    Each mapping is embedded in the query plan. For large mappings, use ``lookups.map_values``.
    """
    for columns, mapping in replacements.items():
        require_columns(df.columns, columns)
        df = df.replace(mapping, subset=list(columns))
    return df


def pack_columns(df: DataFrame, excluded: Sequence[str], name: str) -> DataFrame:
    """Pack all columns except ``excluded`` into one struct.

    Joins and projections copy a row field by field, but copy a struct as a single value. Packing
    the pass-through columns makes a chain of such steps as cheap as on a narrow table.
    """
    packed_cols = [column for column in df.columns if column not in excluded]
    return df.selectExpr(
        *map(quote, excluded), f"struct({quote_all(packed_cols)}) AS {quote(name)}"
    )


def unpack_columns(df: DataFrame, *names: str) -> DataFrame:
    """Flatten the named structs into top-level columns."""
    return df.selectExpr(*(quote(c) + (".*" if c in names else "") for c in df.columns))


def unpack_without_pruning(df: DataFrame, name: str) -> DataFrame:
    """Flatten a struct while preventing nested column pruning upstream.

    If any field is unused, Spark would split the struct where it was created and copy the remaining
    fields individually through every join. Wrapping it in an array blocks that optimization.
    """
    return unpack_columns(df.withColumn(name, element_at(array(quote(name)), 1)), name)
