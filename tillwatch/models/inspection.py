"""Model inspection: feature importance, staged scores and per-row explanations.

Trees are read back from Spark ML's storage format. Their size is bounded by the model settings
rather than the data, and all per-row computation stays on the cluster.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    create_map,
    explode,
    from_json,
    inline,
    lit,
    map_entries,
    map_zip_with,
    posexplode,
    posexplode_outer,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from tillwatch.models.boosting import LOG_ODDS_PER_MARGIN, BoostedModel, feature_array
from tillwatch.sources.storage import join_path
from tillwatch.sources.workspace import resolve_output_folder, create_small_dataframe

# A leaf's log-odds contributions, keyed by feature index.
_CONTRIBUTIONS_TYPE = "map<string, double>"


@dataclass(frozen=True)
class Tree:
    """A tree's nodes keyed by ID, and the scale that converts its predictions to log-odds."""

    nodes: Mapping[int, Row]
    scale: float

    def value(self, node: Row) -> float:
        """Return the tree's mean raw score contribution for training rows that reach ``node``."""
        return self.scale * node.prediction

    def splits(self) -> list[Row]:
        """Return the internal (split) nodes."""
        return [node for node in self.nodes.values() if node.left >= 0]

    def paths(self, node_id: int = 0) -> Iterator[list[Row]]:
        """Yield the path from ``node_id`` to each leaf, from left to right."""
        node = self.nodes[node_id]
        if node.left < 0:
            yield [node]
        else:
            for child_id in (node.left, node.right):
                yield from ([node, *path] for path in self.paths(child_id))

    def expression(self, values: Column, node_id: int = 0) -> Column:
        """Build a SQL expression for the tree's raw score contribution, given a feature array."""
        node = self.nodes[node_id]
        if node.left < 0:
            return lit(self.value(node))
        left, right = (
            self.expression(values, child_id) for child_id in (node.left, node.right)
        )
        return when(values[node.feature] <= node.threshold, left).otherwise(right)


def read_trees(spark: SparkSession, model: BoostedModel) -> list[Tree]:
    """Return the model's trees in training order."""
    if model.ensemble is None:
        return []
    folder = resolve_output_folder(spark, "trees")
    model.ensemble.save(folder)
    nodes_df = spark.read.parquet(join_path(folder, "data")).selectExpr(
        "treeID AS tree",
        "nodeData.id",
        "nodeData.prediction",
        "nodeData.leftChild AS left",
        "nodeData.rightChild AS right",
        "nodeData.split.featureIndex AS feature",
        "get(nodeData.split.leftCategoriesOrThreshold, 0) AS threshold",
        # The stored gain is per unit of weight, and the first statistic is the node's weight.
        "nodeData.gain * nodeData.impurityStats[0] AS gain",
    )
    weights = model.ensemble.treeWeights
    nodes_by_tree: list[dict[int, Row]] = [{} for _ in weights]
    for node in nodes_df.collect():
        nodes_by_tree[node.tree][node.id] = node
    return [
        Tree(nodes, LOG_ODDS_PER_MARGIN * weight)
        for nodes, weight in zip(nodes_by_tree, weights)
    ]


def rank_features(spark: SparkSession, model: BoostedModel) -> DataFrame:
    """Return each feature's split count, importance (share of total gain) and rank."""
    counts, gains = Counter(), Counter()
    for tree in read_trees(spark, model):
        for split in tree.splits():
            counts[model.features[split.feature]] += 1
            gains[model.features[split.feature]] += split.gain
    importances = {
        name: gains[name] / (gains.total() or 1.0) for name in model.features
    }
    ranked = sorted(importances, key=lambda name: (-importances[name], name))
    return create_small_dataframe(
        spark,
        [
            (name, counts[name], importances[name], rank)
            for rank, name in enumerate(ranked, start=1)
        ],
        "feature_name string, split_count bigint, importance double, importance_rank int",
    )


def compute_staged_scores(
    model: BoostedModel, df: DataFrame, stages: Sequence[int], keep_cols: Sequence[str]
) -> DataFrame:
    """Compute each row's ``raw_score`` from the first ``tree_count`` trees, for each of ``stages``.

    Each tree is evaluated once per row, regardless of the number of stages.
    """
    trees = read_trees(df.sparkSession, model)
    leaf_values = json.dumps(
        [[tree.value(path[-1]) for path in tree.paths()] for tree in trees]
    )
    tree_scores = zip_with(
        from_json(lit(leaf_values), "array<array<double>>"),
        "_leaves_hit",
        lambda values, leaf: values[leaf],
    )
    tree_scores_df = model.with_leaves(df, "_leaves_hit").select(
        *keep_cols, tree_scores.alias("_added")
    )
    sorted_stages = sorted(stages)
    increment_exprs = (
        " + ".join(
            ["0D", *(f"_added[{tree}]" for tree in range(start, min(end, len(trees))))]
        )
        for start, end in zip([0, *sorted_stages], sorted_stages)
    )
    increments_df = tree_scores_df.selectExpr(
        *keep_cols, f"array({', '.join(increment_exprs)}) AS _steps"
    )
    stage_exprs = (
        f"{tree_count}, {' + '.join(f'_steps[{step}]' for step in range(stage_index + 1))}"
        for stage_index, tree_count in enumerate(sorted_stages)
    )
    stack_expr = f"stack({len(sorted_stages)}, {', '.join(stage_exprs)}) AS (tree_count, raw_score)"
    return increments_df.selectExpr(*keep_cols, stack_expr)


def compute_feature_contributions(
    model: BoostedModel, df: DataFrame, keep_cols: Sequence[str]
) -> DataFrame:
    """Decompose each raw score into ``base_score`` and a ``contribution`` per ``feature_name``.

    The change in expected score at each split on a decision path is attributed to the split
    feature (Saabas, 2014). The base score and contributions sum to the raw score. Features on none
    of a row's decision paths are omitted. No shuffle is required.
    """
    trees = read_trees(df.sparkSession, model)
    base_score = lit(float(sum(tree.value(tree.nodes[0]) for tree in trees))).alias(
        "base_score"
    )
    return _with_contributions(model, trees, df, keep_cols).select(
        *keep_cols, base_score, inline("_parts")
    )


def get_top_reasons(
    model: BoostedModel,
    df: DataFrame,
    keep_cols: Sequence[str],
    top_n: int,
    *,
    outer: bool = False,
) -> DataFrame:
    """Return each row's ``top_n`` positive feature contributions, with a 1-based ``reason_rank``.

    If ``outer`` is set, a row with no positive contribution appears once, with a null reason.
    """
    contributions_df = _with_contributions(
        model, read_trees(df.sparkSession, model), df, keep_cols
    )
    positive = F.filter("_parts", lambda entry: entry.contribution > 0)
    sortable = transform(
        positive,
        lambda entry: struct(
            -entry.contribution, entry.feature_name, entry.alias("part")
        ),
    )
    top_reasons = F.slice(sort_array(sortable)["part"], 1, top_n)
    exploded = (posexplode_outer if outer else posexplode)(top_reasons).alias(
        "_place", "_part"
    )
    rank = (col("_place") + 1).alias("reason_rank")
    return contributions_df.select(*keep_cols, exploded).select(
        *keep_cols, rank, "_part.*"
    )


def _with_contributions(
    model: BoostedModel, trees: Sequence[Tree], df: DataFrame, keep_cols: Sequence[str]
) -> DataFrame:
    """Select ``keep_cols`` and ``_parts``: each used feature's name, value and contribution."""

    def compute_path_contributions(tree: Tree, path: Sequence[Row]) -> Counter:
        by_feature = Counter()
        for parent, child in pairwise(path):
            by_feature[parent.feature] += tree.value(child) - tree.value(parent)
        return by_feature

    def merge_contributions(acc: Column, contributions: Column) -> Column:
        return map_zip_with(
            acc, contributions, lambda _, old, new: coalesce(old + new, old, new)
        )

    def to_struct(entry: Column) -> Column:
        feature_index = entry.key.cast("int")
        return struct(
            feature_names[feature_index].alias("feature_name"),
            col("_values")[feature_index].alias("feature_value"),
            entry.value.alias("contribution"),
        )

    feature_names = from_json(lit(json.dumps(model.features)), "array<string>")
    by_leaf = json.dumps(
        [
            [compute_path_contributions(tree, path) for path in tree.paths()]
            for tree in trees
        ]
    )
    by_tree = zip_with(
        from_json(lit(by_leaf), f"array<array<{_CONTRIBUTIONS_TYPE}>>"),
        "_leaves_hit",
        lambda leaves, leaf: leaves[leaf],
    )
    totals = aggregate(
        by_tree, create_map().cast(_CONTRIBUTIONS_TYPE), merge_contributions
    )
    # Wrap the feature array in a generator so it is built once per row, not once per feature.
    values = explode(array(feature_array(model.features))).alias("_values")
    leaves_df = model.with_leaves(df, "_leaves_hit").select(
        *keep_cols, "_leaves_hit", values
    )
    return leaves_df.select(
        *keep_cols, transform(map_entries(totals), to_struct).alias("_parts")
    )
