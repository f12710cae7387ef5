"""ROC curves and AUC for binary classification.

Rows are first aggregated to label counts per distinct score, so ties add no work. The counts are
accumulated by ``with_running_aggregates``, which avoids ranking in a single task.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, desc, expr, lit

from tillwatch.functions.sql_text import quote, select_expressions
from tillwatch.operators.lookups import Lookup, join_lookups
from tillwatch.operators.reshaping import (
    COLUMN_NO,
    column_name,
    pad_column_results,
    melt,
)
from tillwatch.operators.running import Sum, with_running_aggregates
from tillwatch.session import map_concurrently
from tillwatch.sources.workspace import checkpoint

POSITIVES = "positives"
NEGATIVES = "negatives"

# A score column, or several columns compared lexicographically.
Score = str | Sequence[str]

_QUANTILE_ACCURACY = 10_000


def count_labels(df: DataFrame, keys: Sequence[str], label: str) -> DataFrame:
    """Count the ``positives`` and ``negatives`` for each key."""
    return df.groupBy(*keys).agg(
        count_if(col(label) == 1).alias(POSITIVES),
        count_if(col(label) == 0).alias(NEGATIVES),
    )


def compute_auc(
    df: DataFrame, score: Score, label: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute each group's exact ``auc`` and ``positives``, ``negatives`` and ``unscored`` counts.

    AUC is the fraction of (positive, negative) pairs in which the positive scores higher, with ties
    counting as half. Null scores rank lowest. AUC is null if only one class is present.
    """
    return compute_auc_from_counts(
        count_labels(df, [*by, *_get_score_columns(score)], label), score, by
    )


def compute_auc_from_counts(
    counts_df: DataFrame, score: Score, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the ``compute_auc`` result from label counts with one row per group and score."""
    cumulative_df = with_running_aggregates(
        counts_df, _get_score_columns(score), by=by, before={"below": Sum(NEGATIVES)}
    )
    concordant_pairs = f"sum({POSITIVES} * (below + {NEGATIVES} / 2))"
    total_pairs = f"double(sum({POSITIVES})) * sum({NEGATIVES})"
    score_is_null = " AND ".join(
        f"{quote(name)} IS NULL" for name in _get_score_columns(score)
    )
    unscored_count = f"sum({POSITIVES} + {NEGATIVES}) FILTER (WHERE {score_is_null})"
    return cumulative_df.groupBy(*by).agg(
        expr(f"coalesce(sum({POSITIVES}), 0) AS {POSITIVES}"),
        expr(f"coalesce(sum({NEGATIVES}), 0) AS {NEGATIVES}"),
        expr(f"coalesce({unscored_count}, 0) AS unscored"),
        expr(f"try_divide({concordant_pairs}, {total_pairs}) AS auc"),
    )


def _get_score_columns(score: Score) -> list[str]:
    return [score] if isinstance(score, str) else list(score)


def compute_auc_value(df: DataFrame, score: str, label: str) -> float | None:
    """Return the exact AUC of the entire DataFrame as a scalar."""
    return compute_auc(df, score, label).first().auc


def with_auc(
    df: DataFrame, scores: Mapping[str, str], label: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add each group's AUC to its rows; ``scores`` maps output columns to score columns.

    ``df`` is checkpointed so it is computed only once, since scoring is usually the expensive part.
    """
    checkpointed_df = checkpoint(df)
    spark = df.sparkSession
    if not by:
        aucs = map_concurrently(
            spark,
            lambda score: compute_auc_value(checkpointed_df, score, label),
            scores.values(),
        )
        return checkpointed_df.withColumns(
            {name: lit(auc).cast("double") for name, auc in zip(scores, aucs)}
        )

    def build_auc_lookup(name: str) -> Lookup:
        auc_df = compute_auc(checkpointed_df, scores[name], label, by)
        return Lookup.of(auc_df.select(*by, col("auc").alias(name)), by)

    return join_lookups(
        checkpointed_df, *map_concurrently(spark, build_auc_lookup, scores)
    )


def compute_roc_curve(df: DataFrame, score: str, label: str) -> DataFrame:
    """Compute true and false positive counts, rates and precision at each score threshold."""
    cumulative_df = with_running_aggregates(
        count_labels(df, [score], label),
        [desc(score)],
        before={"hits_above": Sum(POSITIVES), "alarms_above": Sum(NEGATIVES)},
        overall={"all_positives": Sum(POSITIVES), "all_negatives": Sum(NEGATIVES)},
    )
    true_positives = f"(hits_above + {POSITIVES})"
    false_positives = f"(alarms_above + {NEGATIVES})"
    return cumulative_df.selectExpr(
        f"{quote(score)} AS threshold",
        f"{true_positives} AS true_positives",
        f"{false_positives} AS false_positives",
        f"try_divide({true_positives}, all_positives) AS tpr",
        f"try_divide({false_positives}, all_negatives) AS fpr",
        f"try_divide({true_positives}, {true_positives} + {false_positives}) AS flag_precision",
    )


def compute_binned_auc(
    df: DataFrame, scores: Sequence[str], label: str, num_quantiles: int = 256
) -> DataFrame:
    """Estimate the AUC of each score column over its non-null rows, using bounded memory.

    Scores are binned at quantiles of the positive class, and each cut point gets its own bin.
    Each bin between cut points then holds at most about ``1 / num_quantiles`` of the positives,
    regardless of outliers and ties. Only pairs within those bins can be miscounted, each by 0.5,
    so the error is at most about ``0.5 / num_quantiles``.
    """
    # Adding zero normalizes -0.0 to 0.0; Bucketizer's binary search treats them as different.
    score_exprs = {name: f"nanvl(double({quote(name)}), NULL) + 0D" for name in scores}
    scores_df = select_expressions(df, {label: quote(label), **score_exprs})
    probabilities = [step / num_quantiles for step in range(num_quantiles + 1)]
    positives_df = scores_df.filter(col(label) == 1)
    cuts = positives_df.approxQuantile(
        list(map(quote, scores)), probabilities, 1 / _QUANTILE_ACCURACY
    )
    bin_columns = [f"_bin_{index}" for index in range(len(scores))]
    binned_df = Bucketizer(
        splitsArray=list(map(_bin_edges, cuts)),
        inputCols=list(scores),
        outputCols=bin_columns,
    ).transform(scores_df)
    melted_df = melt(binned_df, bin_columns, [label]).filter("value IS NOT NULL")
    auc_df = pad_column_results(
        compute_auc(melted_df, "value", label, [COLUMN_NO]), scores
    )
    filled_df = auc_df.fillna(0, [POSITIVES, NEGATIVES])
    return filled_df.select(column_name(scores), POSITIVES, NEGATIVES, "auc")


def _bin_edges(cuts: Sequence[float]) -> list[float]:
    upper_edges = (math.nextafter(cut, math.inf) for cut in cuts)
    return sorted({-math.inf, 0.0, *cuts, *upper_edges, math.inf})
