"""Topological ordering and search over many graphs of widely varying size, such as per-schema foreign key graphs.

A graph within the hot-key threshold is solved in a single task after one shuffle, regardless of depth. Larger
graphs use the iterative joins in `graph`, so the small ones are not reshuffled for every level of the
largest. Edges and results have the same schemas as in `graph`, and both strategies give the same result.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from rowtrail.operators import graph
from rowtrail.operators.frames import derive_columns, union_all
from rowtrail.operators.skew import HotKeys, fan_join
from rowtrail.sources.scratch import materialize
from rowtrail.sources.shipping import ship_library

Edges = list[tuple[Hashable, Hashable]]
AdjacencyList = defaultdict[Hashable, list[Hashable]]


def shortest_distances(
    start_nodes: DataFrame, edges: DataFrame, scope: Sequence[str]
) -> DataFrame:
    """Return each ``node`` in ``start_nodes`` and all of their ancestors, with the shortest ``distance``.

    Additional columns in ``start_nodes`` identify independent searches over the same graph. Both inputs should be materialized.
    """
    search_key = [column for column in start_nodes.columns if column != "node"]
    large_graphs = HotKeys.of(
        union_all([edges.select(*scope), start_nodes.select(*scope)]), scope
    )
    (small_starts, large_starts), (small_edges, large_edges) = large_graphs.split(
        start_nodes, scope
    ), large_graphs.split(edges, scope)
    search_edges = fan_join(
        small_edges, small_starts.select(*search_key).distinct(), scope, HotKeys()
    )
    # Encode each start node as an edge with a null child, so that one table holds the whole search input.
    rooted_edges = union_all(
        [search_edges, small_starts.withColumnRenamed("node", "parent")]
    )
    small_distances = _in_tasks(
        rooted_edges,
        search_key,
        _local_distances,
        "parent AS node",
        "int(NULL) AS distance",
    )
    if not large_graphs:
        return small_distances
    large_distances = graph.propagate_min_label(
        derive_columns(large_starts, label="0"),
        materialize(large_edges),
        scope,
        "label + 1",
    )
    return small_distances.unionByName(
        large_distances.withColumnRenamed("label", "distance")
    )


def levels_and_cycles(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    """See `graph.levels_and_cycles`."""
    return _solve_by_graph_size(edges, scope, graph.levels_and_cycles, lambda df: df)


def levels(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    """See `graph.levels`."""
    return _solve_by_graph_size(edges, scope, graph.levels, lambda df: df.drop("cycle"))


def cycle_members(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    """See `graph.cycle_members`."""
    return _solve_by_graph_size(
        edges,
        scope,
        graph.cycle_members,
        lambda df: df.where("cycle IS NOT NULL").drop("level"),
    )


def _solve_by_graph_size(
    edges: DataFrame,
    scope: Sequence[str],
    solve_distributed: Callable[[DataFrame, Sequence[str]], DataFrame],
    project: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Run ``solve_distributed`` on large graphs, and ``project`` the small graphs' levels and cycles to match its output."""
    large_graphs = HotKeys.of(edges, scope)
    small_edges, large_edges = large_graphs.split(edges, scope)
    layout = ("child AS node", "int(NULL) AS level", "nullif(child, child) AS cycle")
    small_results = project(
        _in_tasks(small_edges, scope, _local_levels_and_cycles, *layout)
    )
    return (
        small_results.unionByName(solve_distributed(large_edges, scope))
        if large_graphs
        else small_results
    )


def _in_tasks(
    edges: DataFrame,
    scope: Sequence[str],
    solve: Callable[[Edges], Iterable[tuple]],
    *layout: str,
) -> DataFrame:
    """Run ``solve`` on each graph within a single task. The SQL expressions in ``layout`` define its output schema."""
    ship_library(edges.sparkSession)
    schema = edges.selectExpr(*scope, *layout).schema
    arrow_schema = to_arrow_schema(schema)

    def solve_group(key: tuple, group: pa.Table) -> pa.Table:
        key_values = [scalar.as_py() for scalar in key]
        rows = solve(list(zip(group["child"].to_pylist(), group["parent"].to_pylist())))
        return pa.Table.from_pylist(
            [dict(zip(schema.names, (*key_values, *row))) for row in rows], arrow_schema
        )

    return materialize(
        edges.select(*scope, "child", "parent")
        .groupBy(*scope)
        .applyInArrow(solve_group, schema)
    )


def _local_distances(edges: Edges) -> Iterator[tuple]:
    parents = _build_adjacency_list(edges)
    return _breadth_first_search(parents[None], parents, set())


def _local_levels_and_cycles(edges: Edges) -> Iterator[tuple]:
    """Compute levels and cycles with Kosaraju's algorithm, which finds strongly connected components parents first."""
    parents = _build_adjacency_list(edges)
    visited = set()
    node_levels = {}
    for root in reversed(
        _dfs_postorder(_build_adjacency_list([edge[::-1] for edge in edges]))
    ):
        component = [
            node for node, _ in _breadth_first_search([root], parents, visited)
        ]
        if not component:
            continue
        cycle = min(component) if len(component) > 1 or root in parents[root] else None
        parent_levels = [node_levels.get(parent) for parent in parents[root]]
        node_levels.update(
            dict.fromkeys(
                component,
                None if None in parent_levels else max(parent_levels, default=-1) + 1,
            )
        )
        if parent_levels:
            yield from ((node, node_levels[node], cycle) for node in component)


def _build_adjacency_list(edges: Edges) -> AdjacencyList:
    neighbours = defaultdict(list)
    for source, target in edges:
        neighbours[source].append(target)
    return neighbours


def _breadth_first_search(
    start_nodes: Iterable[Hashable], neighbours: AdjacencyList, visited: set
) -> Iterator[tuple]:
    """Yield each node reachable from ``start_nodes`` through unvisited nodes, with its distance. Updates ``visited`` in place."""
    frontier, distance = set(start_nodes) - visited, 0
    while frontier:
        visited.update(frontier)
        yield from ((node, distance) for node in frontier)
        frontier, distance = {
            neighbour for node in frontier for neighbour in neighbours[node]
        } - visited, distance + 1


def _dfs_postorder(neighbours: AdjacencyList) -> list[Hashable]:
    """Return all nodes in depth-first postorder, using an explicit stack to avoid the recursion limit."""
    postorder = []
    visited = set()
    path = []
    iterator_stack = [iter(list(neighbours))]
    while iterator_stack:
        node = next(
            (neighbour for neighbour in iterator_stack[-1] if neighbour not in visited),
            None,
        )
        if node is not None:
            visited.add(node)
            path.append(node)
            iterator_stack.append(iter(neighbours[node]))
        else:
            iterator_stack.pop()
            if path:
                postorder.append(path.pop())
    return postorder
