"""DataFrame unions, set differences, row replication and unpivoting."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, split

from tillwatch.functions.sql_text import quote

COLUMN_NO = "column_no"

# For wider scans, Spark's generated code is too large for the JVM to JIT-compile and runs
# about three times slower.
COLUMNS_PER_SCAN = 24

_COPIES_PER_TASK_ROW = 10_000


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables by column name, filling missing columns with nulls."""
    tables = list(tables)
    if len(tables) == 1:
        return tables[0]
    middle = len(tables) // 2
    left = union_all(tables[:middle])
    right = union_all(tables[middle:])
    return left.unionByName(right, allowMissingColumns=True)


def tagged_union(tables: Mapping[int | str, DataFrame], tag: str) -> DataFrame:
    """Union tables, adding a leading ``tag`` column that holds each table's key in ``tables``."""
    return union_all(df.select(lit(key).alias(tag), "*") for key, df in tables.items())


def filter_by_tag(df: DataFrame, tag: str, value: int | str) -> DataFrame:
    """Select one table from a tagged union. The tag is a literal, so Spark prunes the other scans."""
    return df.filter(col(tag) == value)


def subtract_distinct(df: DataFrame, other_df: DataFrame) -> DataFrame:
    """Return the distinct rows of ``df`` that are not in ``other_df``, using null-safe equality.

    ``DataFrame.subtract`` joins the raw rows, sending all duplicates of a row to one task. Grouping
    deduplicates them map-side, before the only shuffle.
    """
    union_df = tagged_union({0: df, 1: other_df.select(*df.columns)}, "_in_others")
    distinct_df = union_df.groupBy(*df.columns).agg(
        F.max("_in_others").alias("_in_others")
    )
    return distinct_df.filter("_in_others = 0").drop("_in_others")


def repeat_rows(df: DataFrame, count_column: str) -> DataFrame:
    """Repeat each row the number of times given in ``count_column``, then drop that column.

    Large repeat counts are first split into batches and repartitioned across the cluster.
    """
    count = quote(count_column)
    batch_size = _COPIES_PER_TASK_ROW
    batches_df = (
        df.filter(f"{count} > {batch_size}")
        .selectExpr(
            "*", f"explode(sequence(0L, {count} - 1, {batch_size})) AS _first_copy"
        )
        .repartition(
            df.sparkSession.sparkContext.defaultParallelism, "_first_copy", count_column
        )
        .withColumn(count_column, expr(f"least({count} - _first_copy, {batch_size})"))
        .drop("_first_copy")
    )
    bounded_df = df.filter(f"{count} BETWEEN 1 AND {batch_size}").unionByName(
        batches_df
    )
    return bounded_df.withColumn(
        count_column, expr(f"explode(sequence(1, {count}))")
    ).drop(count_column)


def melt(
    df: DataFrame,
    columns: Sequence[str],
    id_columns: Sequence[str] = (),
    *,
    one_scan: bool = False,
) -> DataFrame:
    """Unpivot ``columns`` to one row per cell, with ``id_columns``, ``column_no`` and the value.

    ``column_no`` is the zero-based index in ``columns``. To avoid type coercion, each type has its
    own value column (see ``get_value_columns``); only the one for the cell's type can be non-null.

    Unless ``one_scan`` is set, a wide table is scanned in column batches. With a columnar format
    each value is still read only once, and every scan runs as compiled code.
    """
    dtypes = dict(df.dtypes)
    value_columns = dict(
        zip(_distinct_types(df, columns), get_value_columns(df, columns))
    )

    def melt_batch(indices: Sequence[int]) -> DataFrame:
        names = [columns[index] for index in indices]

        def build_array_sql(dtype: str) -> str:
            return f"array({', '.join(quote(n) if dtypes[n] == dtype else 'NULL' for n in names)})"

        first_type, *other_types = dict.fromkeys(dtypes[name] for name in names)
        exploded_df = df.selectExpr(
            *map(quote, id_columns),
            *(
                f"{build_array_sql(dtype)} AS {value_columns[dtype]}"
                for dtype in (first_type, *other_types)
            ),
        ).selectExpr("*", f"posexplode({value_columns[first_type]}) AS (_place, _cell)")
        value_exprs = {
            dtype: f"{value_columns[dtype]}[_place]" for dtype in other_types
        } | {first_type: "_cell"}
        return exploded_df.selectExpr(
            *map(quote, id_columns),
            f"array({', '.join(map(str, indices))})[_place] AS {COLUMN_NO}",
            *(
                f"CAST({value_exprs.get(dtype, 'NULL')} AS {dtype}) AS {value_columns[dtype]}"
                for dtype in value_columns
            ),
        )

    batch_size = len(columns) if one_scan else COLUMNS_PER_SCAN
    sorted_indices = sorted(
        range(len(columns)), key=lambda index: value_columns[dtypes[columns[index]]]
    )
    return union_all(map(melt_batch, batched(sorted_indices, batch_size)))


def melt_distinct(
    df: DataFrame,
    columns: Sequence[str],
    id_columns: Sequence[str] = (),
    *,
    one_scan: bool = False,
) -> DataFrame:
    """Unpivot with ``melt``, then drop null values and deduplicate."""
    has_value = " OR ".join(
        f"{name} IS NOT NULL" for name in get_value_columns(df, columns)
    )
    return melt(df, columns, id_columns, one_scan=one_scan).filter(has_value).distinct()


def get_value_columns(df: DataFrame, columns: Sequence[str]) -> list[str]:
    """Return the value column names of ``melt(df, columns)``: ``value``, ``value_1`` and so on."""
    suffixes = range(1, len(_distinct_types(df, columns)))
    return ["value", *(f"value_{suffix}" for suffix in suffixes)]


def column_name(columns: Sequence[str]) -> Column:
    """Map a melted row's ``column_no`` to its original column name."""
    names = split(lit("\n".join(columns)), "\n")
    return names[col(COLUMN_NO)].alias("column_name")


def pad_column_results(results_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pad per-column results with a row of nulls for each missing ``column_no``."""
    indices_df = results_df.sparkSession.range(0, len(columns), 1, 1).selectExpr(
        f"int(id) AS {COLUMN_NO}"
    )
    return indices_df.join(results_df, COLUMN_NO, "left")


def _distinct_types(df: DataFrame, columns: Sequence[str]) -> list[str]:
    dtypes = dict(df.dtypes)
    return list(dict.fromkeys(dtypes[name] for name in columns))
