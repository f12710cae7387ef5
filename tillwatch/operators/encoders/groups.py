"""Group-level features: frequency encodings, summary statistics and distinct counts.

Features are declared first and fitted together, so those with the same key share one aggregation
and one join. Columns that only need frequency encoding share a single pass. Key comparisons are
null-safe.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any, Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tillwatch.functions.missing import SENTINEL
from tillwatch.functions.sql_text import number, quote
from tillwatch.operators.aggregates import (
    ROW_COUNT,
    group_distinct,
    group_medians,
    validate_group_statistic,
    statistic_sql,
    value_counts,
)
from tillwatch.operators.encoders.encoder import Encoder
from tillwatch.operators.lookups import Lookup, null_safe_join
from tillwatch.operators.reshaping import COLUMN_NO, melt
from tillwatch.session import map_concurrently, run_concurrently, short_methods
from tillwatch.sources.workspace import checkpoint


@dataclass(frozen=True)
class Key:
    """A grouping key: its columns and the name used in feature names."""

    name: str
    columns: tuple[str, ...]

    @classmethod
    def of(cls, *columns: str) -> Key:
        """Create a key named after its columns."""
        return cls("_".join(columns), columns)


@dataclass(frozen=True)
class Frequency:
    """``<key>_fe``: the group's relative frequency in the fitted data; null for an unseen key.

    If ``sentinel`` is set, a single-column key with that value is passed through unencoded.
    """

    key: Key
    sentinel: float | None = None

    @property
    def name(self) -> str:
        return f"{self.key.name}_fe"


@dataclass(frozen=True)
class Statistic:
    """``<value>_<key>_<statistic>``: a group statistic; ``fill`` if undefined or the key is unseen.

    Null, NaN and ``sentinel`` values are treated as missing and skipped by default. With
    ``missing='propagate'``, any missing value makes its group's statistic undefined.
    """

    value: str
    key: Key
    statistic: str = "mean"
    sentinel: float | None = SENTINEL
    missing: Literal["skip", "propagate"] = "skip"
    fill: float | None = SENTINEL

    def __post_init__(self) -> None:
        validate_group_statistic(self.statistic)
        if self.missing not in ("skip", "propagate"):
            raise ValueError(
                f"missing must be 'skip' or 'propagate', not {self.missing!r}"
            )

    @property
    def name(self) -> str:
        return f"{self.value}_{self.key.name}_{self.statistic}"


@dataclass(frozen=True)
class DistinctCount:
    """``<key>_<value>_ct``: the exact number of distinct values; null for an unseen key.

    Null counts as a distinct value only if ``count_missing`` is set.
    """

    value: str
    key: Key
    count_missing: bool = False

    @property
    def name(self) -> str:
        return f"{self.key.name}_{self.value}_ct"


GroupFeature = Frequency | Statistic | DistinctCount


def statistics(
    values: Iterable[str], keys: Sequence[Key], names: Sequence[str], **options: Any
) -> list[Statistic]:
    """Return a ``Statistic`` for each combination of value column, key and statistic name."""
    return [
        Statistic(v, key, name, **options)
        for v in values
        for key in keys
        for name in names
    ]


def fit_group_features(rows: DataFrame, features: Sequence[GroupFeature]) -> Encoder:
    """Fit the features, building one lookup table per key. Keys are fitted concurrently."""
    spark = rows.sparkSession
    features_by_key: dict[tuple[str, ...], list[GroupFeature]] = {}
    for feature in features:
        features_by_key.setdefault(feature.key.columns, []).append(feature)
    frequency_only = [
        key_features[0]
        for keys, key_features in features_by_key.items()
        if len(keys) == len(key_features) == 1
        and isinstance(key_features[0], Frequency)
    ]
    aggregate_keys = [
        keys
        for keys, key_features in features_by_key.items()
        if key_features[0] not in frequency_only
    ]
    with short_methods(spark):
        frequency_lookups, aggregate_lookups = run_concurrently(
            spark,
            lambda: _build_frequency_lookups(rows, frequency_only),
            lambda: map_concurrently(
                spark,
                lambda keys: _fit_key(rows, keys, features_by_key[keys]),
                aggregate_keys,
            ),
        )
    lookups = {lookup.keys: lookup for lookup in frequency_lookups + aggregate_lookups}
    total = _get_fitted_row_count(features, lookups)
    outputs = {feature.name: _output_sql(feature, total) for feature in features}
    return Encoder(outputs, tuple(lookups.values()))


def fit_sparse_distinct(rows: DataFrame, feature: DistinctCount) -> Encoder:
    """Fit the distinct count of a sparse column; ``rows`` may exclude rows where it is null.

    The result must be added to an encoder with a ``Frequency`` for the same key, fitted on all
    rows. A group contains nulls if its row count there exceeds its non-null count here.
    """
    non_null_count = Frequency(Key(f"{feature.name}_holders", feature.key.columns))
    non_null_df = rows.filter(f"{quote(feature.value)} IS NOT NULL")
    lookup = _fit_key(non_null_df, feature.key.columns, [non_null_count, feature])
    has_nulls = f"{_lookup_column(Frequency(feature.key))} > coalesce({_lookup_column(non_null_count)}, 0)"
    null_increment = f"bigint({has_nulls}) * {int(feature.count_missing)}"
    return Encoder(
        {feature.name: f"(coalesce({_lookup_column(feature)}, 0) + {null_increment})"},
        (lookup,),
    )


def _build_frequency_lookups(
    rows: DataFrame, features: Sequence[Frequency]
) -> list[Lookup]:
    """Build the lookups for single-column frequency features with one scan and one shuffle."""
    if not features:
        return []
    columns = [feature.key.columns[0] for feature in features]
    melted_df = melt(rows, columns, one_scan=True)
    counts_df = checkpoint(value_counts(melted_df, melted_df.columns))
    dtypes = dict(rows.dtypes)
    value_col_by_type = {dtype: col for col, dtype in melted_df.drop(COLUMN_NO).dtypes}

    def build_lookup(index: int) -> Lookup:
        name = columns[index]
        lookup_df = counts_df.filter(F.col(COLUMN_NO) == index).selectExpr(
            f"{value_col_by_type[dtypes[name]]} AS {quote(name)}",
            f"{ROW_COUNT} AS {_lookup_column(features[index])}",
        )
        return Lookup.of(lookup_df, [name])

    return map_concurrently(rows.sparkSession, build_lookup, range(len(columns)))


def _get_fitted_row_count(
    features: Sequence[GroupFeature], lookups: Mapping[tuple[str, ...], Lookup]
) -> int | None:
    """Return the fitted row count from the smallest frequency lookup, or ``None`` if none exist."""
    frequencies = [feature for feature in features if isinstance(feature, Frequency)]
    if not frequencies:
        return None
    smallest = min(
        frequencies, key=lambda feature: lookups[feature.key.columns].row_count
    )
    return (
        lookups[smallest.key.columns]
        .table.selectExpr(f"sum({_lookup_column(smallest)})")
        .first()[0]
    )


def _fit_key(
    rows: DataFrame, keys: tuple[str, ...], features: Sequence[GroupFeature]
) -> Lookup:
    # Mask values first, because an aggregate re-evaluates its argument for each buffer field.
    mask_exprs = dict.fromkeys(
        _masked_value_sql(f) for f in features if isinstance(f, Statistic)
    )
    masked_cols = {sql: f"_present_{index}" for index, sql in enumerate(mask_exprs)}
    masked_df = rows.selectExpr(
        "*", *(f"{sql} AS {name}" for sql, name in masked_cols.items())
    )
    lookup_df = masked_df.groupBy(*keys).agg(
        *(
            expr(f"{_aggregate_sql(feature, masked_cols)} AS {_lookup_column(feature)}")
            for feature in features
        )
    )

    def merge_aggregates(
        lookup_df: DataFrame,
        agg_func: Callable[[DataFrame, Sequence[str], Sequence[str]], DataFrame],
        inputs: Mapping[GroupFeature, str],
        default: int | None,
    ) -> DataFrame:
        if not inputs:
            return lookup_df
        aliases = {feature: f"_cell_{index}" for index, feature in enumerate(inputs)}
        values_df = rows.selectExpr(
            *map(quote, keys), *(f"{inputs[f]} AS {aliases[f]}" for f in aliases)
        )
        joined_df = null_safe_join(
            lookup_df, agg_func(values_df, keys, list(aliases.values())), keys
        )
        increments = {
            f: f" + coalesce({alias}, {number(default)})"
            for f, alias in aliases.items()
        }
        merged_exprs = (
            f"{_lookup_column(f)}{increments.get(f, '')} AS {_lookup_column(f)}"
            for f in features
        )
        return joined_df.selectExpr(*map(quote, keys), *merged_exprs)

    distinct_inputs = {
        f: quote(f.value) for f in features if isinstance(f, DistinctCount)
    }
    median_inputs = {f: _masked_value_sql(f) for f in features if _is_median(f)}
    lookup_df = merge_aggregates(lookup_df, group_distinct, distinct_inputs, default=0)
    return Lookup.of(
        merge_aggregates(lookup_df, group_medians, median_inputs, default=None), keys
    )


def _is_median(feature: GroupFeature) -> bool:
    return isinstance(feature, Statistic) and feature.statistic == "median"


def _masked_value_sql(feature: Statistic) -> str:
    """Return SQL for the feature's value column with missing values replaced by null."""
    value_col = quote(feature.value)
    nan_to_null = f"nanvl(double({value_col}), NULL)"
    if feature.sentinel is None:
        return nan_to_null
    return f"if({value_col} = {number(feature.sentinel)}, NULL, {nan_to_null})"


def _lookup_column(feature: GroupFeature) -> str:
    """Return the feature's quoted column name in the lookup table for its key."""
    return quote(f"_fitted_{feature.name}")


def _aggregate_sql(feature: GroupFeature, masked_cols: Mapping[str, str]) -> str:
    """Return the first-pass aggregate SQL. Distinct counts and medians are added to it later."""
    match feature:
        case Frequency():
            return "count(*)"
        case DistinctCount(value=value, count_missing=count_missing):
            return (
                f"bigint(any({quote(value)} IS NULL))" if count_missing else number(0)
            )
        case Statistic(statistic=statistic):
            masked_col = masked_cols[_masked_value_sql(feature)]
            agg_sql = (
                number(0.0)
                if _is_median(feature)
                else statistic_sql(statistic, masked_col)
            )
            if feature.missing == "propagate":
                return f"if(count({masked_col}) = count(*), {agg_sql}, NULL)"
            return agg_sql


def _output_sql(feature: GroupFeature, total: int | None) -> str:
    match feature:
        case Frequency(key=key, sentinel=sentinel):
            frequency_sql = f"try_divide({_lookup_column(feature)}, {number(total)})"
            if sentinel is None:
                return frequency_sql
            (column,) = key.columns
            return f"if({quote(column)} = {number(sentinel)}, {number(sentinel)}, {frequency_sql})"
        case DistinctCount():
            return _lookup_column(feature)
        case Statistic(fill=fill):
            return f"coalesce({_lookup_column(feature)}, {number(fill)})"
