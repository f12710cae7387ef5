"""Mergeable summary statistics that can be combined without rescanning the data.

A summary holds the count, the mean and ``m2``, the sum of squared deviations from the mean (Chan,
Golub and LeVeque, 1983). Unlike a raw sum of squares, it is numerically stable for large values
with low variance. It also holds the min and max, so that the standard deviation of constant input
is exactly 0. The summary of empty input is null.
"""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    coalesce,
    collect_list,
    count,
    first,
    greatest,
    least,
    lit,
    sqrt,
    struct,
    var_pop,
    when,
)

MOMENTS_TYPE = "struct<n:bigint,mean:double,m2:double,low:double,high:double>"


def compute_moments(value: Column | str, window: WindowSpec | None = None) -> Column:
    """Aggregate the non-null values of a group or window frame into a summary."""
    aggs = [agg_func(value) for agg_func in (count, avg, var_pop, F.min, F.max)]
    n, mean, variance, low, high = (agg.over(window) if window else agg for agg in aggs)
    return _summary(n, mean, variance * n, low, high)


def merge(left: Column, right: Column) -> Column:
    """Merge two summaries. If one is null, return the other."""
    n = left["n"] + right["n"]
    delta = right["mean"] - left["mean"]
    mean_shift = delta * (right["n"] / n)
    merged = _summary(
        n,
        left["mean"] + mean_shift,
        left["m2"] + right["m2"] + delta * mean_shift * left["n"],
        least(left["low"], right["low"]),
        greatest(left["high"], right["high"]),
    )
    return coalesce(merged, left, right)


def merge_moments(summary: Column | str) -> Column:
    """Aggregate a group's summaries into one. They are held in memory, so groups must be small."""
    return aggregate(collect_list(summary), lit(None).cast(MOMENTS_TYPE), merge)


def merge_moments_over_window(summary: Column, window: WindowSpec) -> Column:
    """Merge the summaries in a window frame that starts at the first row of its partition."""
    # For numerical stability, centre on the partition's first mean, which is close to the data.
    shift = coalesce(
        first(summary["mean"], ignorenulls=True).over(window), summary["mean"]
    )
    delta = summary["mean"] - shift
    n = F.sum(summary["n"]).over(window)
    shifted_sum = F.sum(summary["n"] * delta).over(window)
    shifted_sum_sq = F.sum(summary["m2"] + summary["n"] * delta * delta).over(window)
    return _summary(
        n,
        shift + shifted_sum / n,
        greatest(shifted_sum_sq - shifted_sum * shifted_sum / n, lit(0.0)),
        F.min(summary["low"]).over(window),
        F.max(summary["high"]).over(window),
    )


def sample_stddev(summary: Column) -> Column:
    """Return the sample standard deviation: null if n < 2, exactly 0 for constant input."""
    stddev = sqrt(summary["m2"] / (summary["n"] - 1))
    is_constant = summary["low"] == summary["high"]
    return when(summary["n"] > 1, when(is_constant, 0.0).otherwise(stddev))


def _summary(n: Column, mean: Column, m2: Column, low: Column, high: Column) -> Column:
    return when(n > 0, struct(n, mean, m2, low, high).cast(MOMENTS_TYPE))
