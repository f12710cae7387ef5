"""Task-local breadth-first search over one connected component whose size has been checked.

This module is shipped to the executors with the task, so it imports nothing from the library.
"""

from __future__ import annotations

from collections import defaultdict

import pandas as pd


def search_outwards(arcs: pd.DataFrame) -> pd.DataFrame:
    """Run a multi-source BFS from the nodes flagged ``starts``.

    Return every other reachable node with its distance (``steps``) and the smallest ``origin``
    among its nearest sources.
    """
    neighbours = defaultdict(list)
    for node, neighbour in zip(arcs.node, arcs.neighbour):
        neighbours[node].append(neighbour)
    sources = arcs[arcs.starts].sort_values("origin")
    visited = {node: (0, origin) for node, origin in zip(sources.node, sources.origin)}
    # Each BFS level stays sorted by origin, so the first visit to a node has the smallest origin.
    queue = list(visited)
    for node in queue:
        distance, origin = visited[node]
        for neighbour in neighbours[node]:
            if neighbour not in visited:
                visited[neighbour] = distance + 1, origin
                queue.append(neighbour)
    records = [
        (node, distance, origin)
        for node, (distance, origin) in visited.items()
        if distance
    ]
    return pd.DataFrame(records, columns=["node", "steps", "origin"], dtype="int64")
