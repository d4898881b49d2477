"""Graph algorithms for subgraphs that fit in a single task."""

from __future__ import annotations

from collections import defaultdict, deque

import numpy as np
import pyarrow as pa


def label_edges(table: pa.Table, starts: np.ndarray) -> dict[str, pa.Array]:
    """Label each edge with the root node of its connected component, using union-find."""
    parents: dict = {}

    def find_root(node):
        while (parent := parents.setdefault(node, node)) != node:
            parents[node] = node = parents[parent]
        return node

    left_nodes = table["left"].to_pylist()
    for left, right in zip(left_nodes, table["right"].to_pylist()):
        parents[find_root(left)] = find_root(right)
    return {"component": pa.array(map(find_root, left_nodes), table["left"].type)}


def search_from_frontier(table: pa.Table, starts: np.ndarray) -> dict[str, pa.Array]:
    """Run a multi-source breadth-first search over the member-link graph.

    The initial frontier is sorted by source, so ties resolve to the smallest source.
    """
    members, links, distances, sources = (
        table[name].to_pylist() for name in ("member", "link", "hops", "source")
    )
    links_by_member = defaultdict(list)
    members_by_link = defaultdict(list)
    for member, link in zip(members, links):
        links_by_member[member].append(link)
        members_by_link[link].append(member)

    hops = dict(zip(members, distances))
    nearest_source = dict(zip(members, sources))
    queue = deque(
        sorted(
            (member for member in hops if hops[member] is not None),
            key=nearest_source.get,
        )
    )
    while queue:
        member = queue.popleft()
        for link in links_by_member[member]:
            for neighbour in members_by_link.pop(link, ()):
                if hops[neighbour] is None:
                    hops[neighbour], nearest_source[neighbour] = (
                        hops[member] + 1,
                        nearest_source[member],
                    )
                    queue.append(neighbour)
    return {
        "found_hops": pa.array(map(hops.get, members), pa.int64()),
        "found_source": pa.array(
            map(nearest_source.get, members), table["source"].type
        ),
    }
