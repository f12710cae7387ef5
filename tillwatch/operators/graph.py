"""Connected components and shortest distances in an undirected graph with bigint node IDs.

Edges are rows of ``src`` and ``dst``. To avoid skew, neighbours are only aggregated with ``min``,
which combines map-side, and are joined through ``join_lookups``. Even a node with a third of all
edges does not overload a task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce
from itertools import count

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit

from tillwatch.operators import component_search
from tillwatch.operators.lookups import (
    Lookup,
    join_lookups,
    inner_join_lookup,
    anti_join_lookup,
)
from tillwatch.operators.reshaping import union_all
from tillwatch.sources.workspace import (
    checkpoint,
    checkpoint_with_metrics,
    resolve_output_folder,
    store,
)

cloudpickle.register_pickle_by_value(component_search)


def connected_components(edges: DataFrame) -> Lookup:
    """Map each non-isolated ``node`` to a ``component`` label, the ID of a node in its component.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each iteration merges every node
    into the node within two hops that ranks first in a new pseudo-random order. This collapses a
    star in one iteration and shrinks a chain to a third of its length, so the number of iterations
    is logarithmic and each runs on a smaller graph than the last.
    """
    merges: list[Lookup] = []
    while True:
        edges = _materialize_simple_graph(edges)
        merge = _choose_representatives(edges, seed=len(merges))
        if not merge.row_count:
            break
        merges.append(merge)
        for endpoint in ("src", "dst"):
            edges = join_lookups(
                edges,
                merge.renamed({"node": endpoint, "component": f"merged_{endpoint}"}),
            )
        edges = edges.selectExpr("merged_src AS src", "merged_dst AS dst")
    labels = reduce(_propagate_labels, reversed(merges), merge)
    return Lookup.of(labels.table, labels.keys)


def _materialize_simple_graph(edges: DataFrame) -> DataFrame:
    """Remove self-loops and duplicate edges, and write the result to storage.

    A checkpoint would retain Spark's size estimate, which every join multiplies. After a dozen
    iterations the estimate has millions of digits, and query planning takes minutes.
    """
    normalized_df = edges.selectExpr(
        "least(src, dst) AS src", "greatest(src, dst) AS dst"
    )
    return store(
        normalized_df.where("src < dst").distinct(),
        resolve_output_folder(edges.sparkSession, "edges"),
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, src, dst, dst, src) AS (node, neighbour)")


def _choose_representatives(edges: DataFrame, seed: int) -> Lookup:
    def select_by_min_hash(candidates_df: DataFrame) -> Lookup:
        representative = expr(
            f"min_by(component, xxhash64(component, 'pass {seed}')) AS component"
        )
        # Nodes are never null. A non-nullable column keeps each iteration's three broadcasts small.
        node = coalesce("node", lit(0)).alias("node")
        return Lookup.of(candidates_df.groupBy(node).agg(representative), ["node"])

    neighbourhood_df = _symmetrize_edges(edges).selectExpr(
        "node", "explode(array(node, neighbour)) AS near"
    )
    one_hop_labels = select_by_min_hash(
        neighbourhood_df.withColumnRenamed("near", "component")
    )
    if not one_hop_labels.row_count:
        return one_hop_labels
    return select_by_min_hash(
        join_lookups(neighbourhood_df, one_hop_labels.renamed({"node": "near"}))
    )


def _propagate_labels(labels: Lookup, merge: Lookup) -> Lookup:
    """Assign each node in one contraction step the label of its representative."""
    joined_df = join_lookups(
        merge.table, labels.renamed({"node": "component", "component": "final"})
    )
    labelled_df = joined_df.selectExpr(
        "node", "coalesce(final, component) AS component"
    )
    return replace(merge, table=labelled_df)


def find_nearest_sources(
    edges: DataFrame,
    sources: DataFrame,
    split_every: int = 32,
    max_edges_per_task: int = 500_000,
) -> DataFrame:
    """Return each reachable node's ``distance`` to its nearest sources and their minimum origin.

    ``sources`` has ``node`` and ``origin`` columns. Runs a multi-source breadth-first search, one
    iteration per level, until the frontier is empty. Outgoing arcs of visited nodes are pruned
    whenever those nodes make up a quarter of the remaining graph, so later iterations are cheaper.
    To avoid one iteration per edge on long chains, the unexplored graph is split into components
    every ``split_every`` levels, and each component within ``max_edges_per_task`` is searched to
    completion in a single task.
    """
    arcs, node_count = _materialize_arcs(_symmetrize_edges(edges.where("src <> dst")))
    frontier = prev_frontier = Lookup.of(
        sources.groupBy("node").agg(_min_origin()), ["node"]
    )
    results, visited_levels = [], []
    for distance in count():
        results.append(
            frontier.table.selectExpr("node", f"{distance} AS distance", "origin")
        )
        if not frontier.row_count:
            break
        if distance and distance % split_every == 0:
            distances_df, edges = _search_small_components(
                arcs, prev_frontier, frontier, max_edges_per_task
            )
            results.append(
                distances_df.selectExpr(
                    "node", f"int({distance} + steps) AS distance", "origin"
                )
            )
            (arcs, node_count), visited_levels = (
                _materialize_arcs(_symmetrize_edges(edges)),
                [],
            )
        elif (
            visited_levels
            and 4 * sum(level.row_count for level in visited_levels) >= node_count
        ):
            (arcs, node_count), visited_levels = (
                _materialize_arcs(
                    anti_join_lookup(arcs, _union_levels(visited_levels))
                ),
                [],
            )
        visited_levels.append(frontier)
        prev_frontier, frontier = frontier, _next_level(arcs, prev_frontier, frontier)
    return union_all(results)


def _materialize_arcs(arcs: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint the arcs and return them with the approximate distinct count of ``node``."""
    checkpointed_df, metrics = checkpoint_with_metrics(
        arcs, nodes="approx_count_distinct(node)"
    )
    return checkpointed_df, metrics["nodes"]


def _union_levels(levels: Sequence[Lookup]) -> Lookup:
    return Lookup(
        union_all(level.table for level in levels),
        ("node",),
        sum(level.row_count for level in levels),
        sum(level.size_bytes for level in levels),
    )


def _min_origin() -> Column:
    return F.min("origin").alias("origin")


def _next_level(arcs: DataFrame, behind: Lookup, front: Lookup) -> Lookup:
    """Return the next BFS frontier, given the previous (``behind``) and current (``front``) ones.

    A neighbour of the frontier is in one of those levels or unvisited, so older ones need no check.
    """
    neighbours_df = inner_join_lookup(arcs, front).selectExpr(
        "neighbour AS node", "origin"
    )
    visited_dfs = [
        level.table.selectExpr("node", "true AS visited") for level in (behind, front)
    ]
    candidates = union_all([neighbours_df, *visited_dfs]).groupBy("node")
    unvisited_df = candidates.agg(
        _min_origin(), F.count("visited").alias("visits")
    ).where("visits = 0")
    return Lookup.of(unvisited_df.drop("visits"), ["node"])


def _search_small_components(
    arcs: DataFrame, behind: Lookup, front: Lookup, max_edges: int
) -> tuple[DataFrame, DataFrame]:
    """Return search results for the small unexplored components and the edges of the large ones."""
    edges = arcs.toDF("src", "dst")
    for endpoint in ("src", "dst"):
        edges = anti_join_lookup(edges, behind.renamed({"node": endpoint}))
    edges = _materialize_simple_graph(edges)
    arcs = checkpoint(
        join_lookups(_symmetrize_edges(edges), connected_components(edges), front)
    )
    component_stats_df = arcs.groupBy("component").agg(
        (F.count("*") <= 2 * max_edges).alias("small"),
        F.count("origin").alias("entries"),
    )
    reachable_df = inner_join_lookup(
        arcs, Lookup.of(component_stats_df.where("entries > 0"), ["component"])
    )
    # Fill nulls, or pandas would convert the bigint column to float64 and round large origins.
    small_components_df = (
        reachable_df.where("small")
        .selectExpr("*", "origin IS NOT NULL AS starts")
        .fillna(0)
    )
    distances_df = small_components_df.groupBy("component").applyInPandas(
        component_search.search_outwards, "node bigint, steps bigint, origin bigint"
    )
    large_components_df = reachable_df.where("NOT small").selectExpr(
        "node AS src", "neighbour AS dst"
    )
    return distances_df, _materialize_simple_graph(large_components_df)
