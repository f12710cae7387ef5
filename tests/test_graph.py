"""Test connected components and distances against a reference breadth-first search."""

import random
from collections import defaultdict

import pytest

from tests.events import recorded
from tests.support import tuples
from tillwatch.operators.graph import connected_components, find_nearest_sources
from tillwatch.sources.workspace import create_small_dataframe


def random_edges(id_bound, num_edges):
    rng = random.Random(3)
    return [
        (rng.randrange(-id_bound, id_bound), rng.randrange(-id_bound, id_bound))
        for _ in range(num_edges)
    ]


def distances_from(start, edges):
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    distances, queue = {start: 0}, [start]
    for node in queue:
        for neighbour in neighbours[node] - distances.keys():
            distances[neighbour] = distances[node] + 1
            queue.append(neighbour)
    return distances


def test_connected_components_match_bfs_on_random_graph(spark, either_size):
    edges = [*random_edges(100, 110), (500, 500)]
    labels = connected_components(
        create_small_dataframe(spark, edges * 2, "src bigint, dst bigint")
    )
    members = defaultdict(set)
    for node, component in labels.table.collect():
        members[component].add(node)
    assert labels.row_count == len(
        {node for a, b in edges if a != b for node in (a, b)}
    )
    for component, nodes in members.items():
        assert nodes == distances_from(component, edges).keys()


def test_connected_components_converge_on_long_chain_and_large_star(spark):
    chain = spark.range(30_000).selectExpr("id AS src", "id + 1 AS dst")
    star = spark.range(-15_000, -1).selectExpr("-1L AS src", "id AS dst")
    sizes = connected_components(chain.union(star)).table.groupBy("component").count()
    assert tuples(sizes.select("count")) == [(15_000,), (30_001,)]


@pytest.mark.parametrize(
    "options",
    [{}, {"split_every": 1}, {"split_every": 4, "max_edges_per_task": 3}],
    ids=["by levels", "by components", "mixed"],
)
def test_nearest_sources_break_ties_by_smallest_origin(spark, options):
    edges = random_edges(60, 150)
    origins = {3: 2**60 + 1, -7: 10, 11: 20, 999: 5}
    candidates_by_node = defaultdict(list)
    for source, origin in origins.items():
        for node, distance in distances_from(source, edges).items():
            candidates_by_node[node].append((distance, origin))
    actual = find_nearest_sources(
        create_small_dataframe(spark, edges, "src bigint, dst bigint"),
        create_small_dataframe(
            spark, [*origins.items(), (11, 99)], "node bigint, origin bigint"
        ),
        **options,
    )
    assert tuples(actual) == sorted(
        (node, *min(candidates)) for node, candidates in candidates_by_node.items()
    )


def test_nearest_source_distances_on_long_chain(spark):
    chain = spark.range(5_000).selectExpr("id AS src", "id + 1 AS dst")
    endpoints = create_small_dataframe(
        spark, [(0, 2), (5_000, 1)], "node bigint, origin bigint"
    )
    expected = [(node, *min((node, 2), (5_000 - node, 1))) for node in range(5_001)]
    assert tuples(find_nearest_sources(chain, endpoints)) == expected


def test_broadcast_size_is_bounded_for_small_graph(spark, tmp_path):
    chain = spark.range(20).selectExpr("id AS src", "id + 1 AS dst")
    with recorded(spark, tmp_path / "log") as activity:
        labels = connected_components(chain)
    assert tuples(labels.table.groupBy("component").count().select("count")) == [(21,)]
    assert max(activity.broadcast_bytes()) < 1.5 * 1024**2
