"""Running aggregates over groups of any size.

A window function sorts each group in one task, which fails when a group holds a third of a table,
or all of it. This module range-partitions rows by group and sort order, so a large group spans many
partitions. Each partition computes a local window aggregate, then merges in carry values from the
group's other partitions. Only a partition's first and last groups can cross its boundaries, so
there are at most two carry rows per partition.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, greatest, lit, struct

from tillwatch.functions import moments
from tillwatch.operators.lookups import null_safe_join
from tillwatch.sources.workspace import checkpoint, checkpoint_with_metrics

_RANGE_ID = "_range"
_GLOBAL_GROUP = "_whole_table"


class Accumulator(Protocol):
    """An aggregate that can be computed by merging partial results."""

    def of_rows(self, window: WindowSpec | None = None) -> Column:
        """Compute the partial aggregate for a group of rows or a window frame."""

    def of_parts(self, partial_agg: Column, window: WindowSpec) -> Column:
        """Merge the partial aggregates in a window frame."""

    def of_pair(self, left: Column, right: Column) -> Column:
        """Merge two partial aggregates, treating null as empty."""


@dataclass(frozen=True)
class Sum:
    """The sum of a column; 0 for empty input."""

    value: Column | str

    def of_rows(self, window: WindowSpec | None = None) -> Column:
        return F.sum(self.value).over(window) if window else F.sum(self.value)

    def of_parts(self, partial_agg: Column, window: WindowSpec) -> Column:
        return F.sum(partial_agg).over(window)

    def of_pair(self, left: Column, right: Column) -> Column:
        return coalesce(left + right, left, right, lit(0))


@dataclass(frozen=True)
class Max:
    """The maximum of a column; null for empty input."""

    value: Column | str

    def of_rows(self, window: WindowSpec | None = None) -> Column:
        return F.max(self.value).over(window) if window else F.max(self.value)

    def of_parts(self, partial_agg: Column, window: WindowSpec) -> Column:
        return F.max(partial_agg).over(window)

    def of_pair(self, left: Column, right: Column) -> Column:
        return greatest(left, right)


@dataclass(frozen=True)
class Moments:
    """The count, mean and dispersion of a column, in the ``functions.moments`` summary format."""

    value: Column | str

    def of_rows(self, window: WindowSpec | None = None) -> Column:
        return moments.compute_moments(self.value, window)

    def of_parts(self, partial_agg: Column, window: WindowSpec) -> Column:
        return moments.merge_moments_over_window(partial_agg, window)

    def of_pair(self, left: Column, right: Column) -> Column:
        return moments.merge(left, right)


def with_running_aggregates(
    df: DataFrame,
    order: Sequence[Column | str],
    *,
    by: Sequence[str] = (),
    before: Mapping[str, Accumulator],
    overall: Mapping[str, Accumulator] | None = None,
) -> DataFrame:
    """Add per-group aggregates over the preceding rows (``before``) or all rows (``overall``).

    Rows that tie in ``order`` are ordered arbitrarily and stay in one partition, so the sort order
    should end in a tie-breaker.
    """
    overall = overall or {}
    group_keys = list(by) or [_GLOBAL_GROUP]
    partitioned_df, metrics = checkpoint_with_metrics(
        df.repartitionByRange(*by, *order).selectExpr(
            "*", f"spark_partition_id() AS {_RANGE_ID}", f"true AS {_GLOBAL_GROUP}"
        ),
        ranges=f"coalesce(max({_RANGE_ID}), 0) + 1",
    )
    carry_df = _compute_carry_values(partitioned_df, group_keys, before, overall)
    carry_df = checkpoint(carry_df) if metrics["ranges"] > 1 else carry_df.limit(0)

    local_window = Window.partitionBy(*group_keys, _RANGE_ID).orderBy(*order)
    local_aggs = {
        name: acc.of_rows(_earlier(local_window)) for name, acc in before.items()
    }
    local_aggs |= {
        name: acc.of_rows(_unbounded_window(local_window))
        for name, acc in overall.items()
    }
    merged_aggs = {
        name: acc.of_pair(col(_carry_column_name(name)), col(name))
        for name, acc in before.items()
    }
    merged_aggs |= {name: coalesce(_carry_column_name(name), name) for name in overall}
    # Assign one range per task; hash partitioning would give some tasks several and others none.
    windowed_df = partitioned_df.repartitionById(
        metrics["ranges"], _RANGE_ID
    ).withColumns(local_aggs)
    joined_df = null_safe_join(
        windowed_df, broadcast(carry_df), [*group_keys, _RANGE_ID]
    )
    return joined_df.withColumns(merged_aggs).select(*df.columns, *merged_aggs)


def _compute_carry_values(
    partitioned_df: DataFrame,
    group_keys: Sequence[str],
    before: Mapping[str, Accumulator],
    overall: Mapping[str, Accumulator],
) -> DataFrame:
    """Aggregate the preceding or all partitions for each partition of a multi-partition group."""
    group = struct(*group_keys)
    bounds_df = partitioned_df.groupBy(_RANGE_ID).agg(
        F.min(group).alias("_first"), F.max(group).alias("_last")
    )
    is_boundary_group = (group == col("_first")) | (group == col("_last"))
    boundary_rows_df = partitioned_df.join(broadcast(bounds_df), _RANGE_ID).filter(
        is_boundary_group
    )
    partials_df = boundary_rows_df.groupBy(*group_keys, _RANGE_ID).agg(
        *(acc.of_rows().alias(name) for name, acc in {**before, **overall}.items())
    )
    group_window = Window.partitionBy(*group_keys).orderBy(_RANGE_ID)
    carry_columns = [
        acc.of_parts(col(name), frame).alias(_carry_column_name(name))
        for accumulators, frame in (
            (before, _earlier(group_window)),
            (overall, _unbounded_window(group_window)),
        )
        for name, acc in accumulators.items()
    ]
    partition_count = (
        count(_RANGE_ID).over(_unbounded_window(group_window)).alias("_spans")
    )
    return (
        partials_df.select(*group_keys, _RANGE_ID, *carry_columns, partition_count)
        .filter("_spans > 1")
        .drop("_spans")
    )


def _carry_column_name(name: str) -> str:
    return f"_carried_{name}"


def _earlier(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
