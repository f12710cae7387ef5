"""Point-in-time group features computed from strictly earlier rows.

Both operators scan each group in time order. Every row produces a *probe* event, which reads the
running state, and one or more *change* events, which update it. Probes sort first on ties, so rows
in the same second never affect each other. The cost is linear in the row count regardless of
window size, and ``with_running_aggregates`` splits skewed groups across as many tasks as needed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    inline,
    isnotnull,
    lit,
    struct,
    try_divide,
    when,
)

from tillwatch.functions import moments
from tillwatch.functions.amounts import split_amount, combine_amount_parts
from tillwatch.operators.reshaping import union_all
from tillwatch.operators.running import (
    Accumulator,
    Max,
    Moments,
    Sum,
    with_running_aggregates,
)

_EVENT_TIME = "_at"
_IS_CHANGE = "_is_change"
_TIE_BREAK = "_tie_break"

# A state update: its event time and its deltas, keyed by column name.
_Change = tuple[Column, Mapping[str, Column]]


def compute_prior_statistics(
    df: DataFrame,
    id_cols: Sequence[str],
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    category_col: str,
) -> DataFrame:
    """Compute statistics for each row over the strictly earlier rows in its group.

    Returns ``id_cols``, prior_rows, the prior_mean and prior_std of ``value_col``, prior_distinct
    for the non-null values of ``category_col``, and time_since_last.
    """
    row_change = col(time_col), {"_time": col(time_col), "_value": col(value_col)}
    by_category = df.filter(isnotnull(category_col)).groupBy(*keys, category_col)
    first_seen_df = by_category.agg(F.min(time_col).alias(_EVENT_TIME))
    category_events_df = _build_change_events(
        first_seen_df, keys, col(_EVENT_TIME), [category_col], {"_novel": lit(1)}
    )
    accumulators = {
        "prior_rows": Sum(col("_time").isNotNull().cast("int")),
        "prior_distinct": Sum("_novel"),
        "_summary": Moments("_value"),
        "_last": Max("_time"),
    }
    summary = col("_summary")
    events_df = union_all(
        [
            _build_row_events(df, id_cols, keys, time_col, [row_change]),
            category_events_df,
        ]
    )
    return _accumulate_state(events_df, keys, accumulators).select(
        *id_cols,
        "prior_rows",
        summary["mean"].alias("prior_mean"),
        moments.sample_stddev(summary).alias("prior_std"),
        "prior_distinct",
        (col(_EVENT_TIME) - col("_last")).alias("time_since_last"),
    )


@dataclass(frozen=True)
class TrailingStatistic:
    """A group statistic over the trailing window ``[t - span, t)``, where ``t`` is the row's time.

    'count' counts rows; 'mean' and 'distinct' aggregate the non-null values of ``column``. Means
    use the same summation as amounts, so a huge value leaves no rounding error after it expires.
    """

    statistic: Literal["count", "mean", "distinct"]
    span: int
    column: str | None = None

    def __post_init__(self) -> None:
        if self.statistic not in ("count", "mean", "distinct") or self.span <= 0:
            raise ValueError(f"not a trailing statistic: {self}")


def compute_trailing_statistics(
    df: DataFrame,
    id_cols: Sequence[str],
    keys: Sequence[str],
    time_col: str,
    features: Mapping[str, TrailingStatistic],
) -> DataFrame:
    """Return ``id_cols`` and the named trailing statistics per row. All windows share one pass."""
    deltas_by_span: dict[int, dict[str, Column]] = {}
    presence_dfs, outputs = [], []
    for name, feature in features.items():
        count_col = _step(name, "count")
        output = col(_level(count_col))
        if feature.statistic == "distinct":
            presence_dfs.append(
                _build_presence_changes(df, keys, time_col, feature, count_col)
            )
        elif feature.statistic == "count":
            deltas_by_span.setdefault(feature.span, {})[count_col] = lit(1)
        else:
            non_null_flag = col(feature.column).isNotNull().cast("int")
            amount_deltas = {
                _step(name, part): delta
                for part, delta in split_amount(feature.column).items()
            }
            deltas_by_span.setdefault(feature.span, {}).update(
                {count_col: non_null_flag, **amount_deltas}
            )
            output = try_divide(_total(name), output)
        outputs.append(output.alias(name))

    entry_deltas = {
        name: delta
        for deltas in deltas_by_span.values()
        for name, delta in deltas.items()
    }
    changes = [(col(time_col), entry_deltas)] if entry_deltas else []
    for span, deltas in deltas_by_span.items():
        changes.append(
            (col(time_col) + span, {name: -delta for name, delta in deltas.items()})
        )
    events_df = union_all(
        [_build_row_events(df, id_cols, keys, time_col, changes), *presence_dfs]
    )
    deltas = events_df.drop(
        *keys, *id_cols, _EVENT_TIME, _IS_CHANGE, _TIE_BREAK
    ).columns
    return _accumulate_state(
        events_df, keys, {_level(name): Sum(name) for name in deltas}
    ).select(*id_cols, *outputs)


def _build_presence_changes(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    feature: TrailingStatistic,
    delta_col: str,
) -> DataFrame:
    """Emit +1 when a value enters its group's trailing window and -1 when it leaves.

    Time is split into buckets of length ``span``. A value cannot expire between occurrences in
    the same bucket, so only the first and last matter. It can only expire after the next bucket
    boundary, and does so unless it recurs within ``span`` of its last occurrence.
    """
    group_cols = [*keys, feature.column]
    span = feature.span
    bucket = expr(f"(_time - pmod(_time, {span})) div {span}")
    occurrences_df = df.filter(isnotnull(feature.column)).select(
        *group_cols, col(time_col).alias("_time")
    )
    exploded_df = occurrences_df.select(
        "*", explode(array(bucket, bucket + 1)).alias("_border")
    )
    boundaries_df = exploded_df.groupBy(*group_cols, "_border").agg(
        F.min(when(col("_border") == bucket, col("_time"))).alias("_enters"),
        F.max(when(col("_border") > bucket, col("_time") + span)).alias("_leaves"),
    )
    gaps_df = boundaries_df.filter("(_enters <= _leaves) IS NOT TRUE")
    deltas_df = gaps_df.select(
        *group_cols,
        expr(f"stack(2, _enters, 1, _leaves, -1) AS ({_EVENT_TIME}, _step)"),
    )
    deltas_df = deltas_df.dropna(subset=[_EVENT_TIME])
    return _build_change_events(
        deltas_df, keys, col(_EVENT_TIME), [feature.column], {delta_col: col("_step")}
    )


def _build_change_events(
    df: DataFrame,
    keys: Sequence[str],
    event_time: Column,
    tie_break_cols: Sequence[str],
    deltas: Mapping[str, Column],
) -> DataFrame:
    return df.select(
        *keys,
        event_time.alias(_EVENT_TIME),
        lit(True).alias(_IS_CHANGE),
        _tie_break(tie_break_cols),
        *(delta.alias(name) for name, delta in deltas.items()),
    )


def _build_row_events(
    df: DataFrame,
    id_cols: Sequence[str],
    keys: Sequence[str],
    time_col: str,
    changes: Sequence[_Change],
) -> DataFrame:
    """Expand each row into its probe and change events in a single scan."""
    field_names = dict.fromkeys(
        [*id_cols, *(name for _, deltas in changes for name in deltas)]
    )

    def build_event(
        event_time: Column, fields: Mapping[str, Column], is_change: bool
    ) -> Column:
        padded_fields = (lit(fields.get(name)).alias(name) for name in field_names)
        return struct(
            event_time.alias(_EVENT_TIME),
            lit(is_change).alias(_IS_CHANGE),
            *padded_fields,
        )

    probe = build_event(
        col(time_col), {name: col(name) for name in id_cols}, is_change=False
    )
    events = array(probe, *(build_event(*change, is_change=True) for change in changes))
    return df.select(*keys, _tie_break(id_cols), events.alias("_events")).select(
        *keys, _TIE_BREAK, inline("_events")
    )


def _tie_break(columns: Sequence[str]) -> Column:
    """Return a hash tie-breaker so events with the same timestamp can be split across tasks."""
    return F.hash(*columns).alias(_TIE_BREAK)


def _accumulate_state(
    events_df: DataFrame, keys: Sequence[str], accumulators: Mapping[str, Accumulator]
) -> DataFrame:
    """Return each probe event with the running aggregates of its group's earlier changes."""
    running_df = with_running_aggregates(
        events_df, [_EVENT_TIME, _IS_CHANGE, _TIE_BREAK], by=keys, before=accumulators
    )
    return running_df.filter(~col(_IS_CHANGE))


def _step(feature_name: str, part: str) -> str:
    return f"_{feature_name}_{part}"


def _level(delta_col: str) -> str:
    return f"_level{delta_col}"


def _total(feature_name: str) -> Column:
    return combine_amount_parts(
        lambda part: col(_level(_step(feature_name, part))), decimals=None
    )
