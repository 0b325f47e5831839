"""Test the graph algorithms and the similarity join against brute-force reference implementations."""

import random
from itertools import product

import pytest

from rowtrail.operators import graph, graph_sets
from rowtrail.operators.similarity import find_similar_sets
from rowtrail.operators.skew import HOT_KEY_SETTING
from rowtrail.sources import scratch
from rowtrail.sources.scratch import materialize
from tests.support import to_multiset


def path(*nodes):
    return list(zip(nodes, nodes[1:]))


def random_graph(seed, n_nodes, n_edges):
    rng = random.Random(seed)
    return sorted(
        {(rng.randrange(n_nodes), rng.randrange(n_nodes)) for _ in range(n_edges)}
    )


GRAPHS = {
    "diamond with a shortcut": path(0, 1, 3, 4) + path(0, 2, 3) + path(0, 4),
    "loop with a dependent": path(2, 1, 1, 0),
    "bridge between cycles": path(5, 6, 5, 0, 3, 4, 3),
    "cycles in a row": path(1, 2, 1, 3, 4, 3, 5, 6, 5),
    "ring": path(3, 0, 4, 1, 5, 2, 3),
    "hubs": [(leaf, 0) for leaf in range(2, 72)] + [(1, leaf) for leaf in range(2, 72)],
    **{f"random {seed}": random_graph(seed, 10, 8 + 2 * seed) for seed in range(6)},
}


def reference_distances(edges, start):
    """Return the shortest path length (at least one edge) from ``start`` to each reachable node."""
    distances, frontier, depth = {}, {start}, 0
    while frontier:
        depth += 1
        frontier = {
            parent for child, parent in edges if child in frontier
        } - distances.keys()
        distances.update(dict.fromkeys(frontier, depth))
    return distances


def level(edges, node):
    return max(
        (1 + level(edges, parent) for child, parent in edges if child == node),
        default=0,
    )


def make_edges_df(spark, graphs):
    rows = [(name, *edge) for name, edges in graphs.items() for edge in edges]
    return materialize(
        spark.createDataFrame(rows, "name STRING, child INT, parent INT").coalesce(1)
    )


def assert_descendant_counts(spark, graphs):
    node_exprs = (
        f"struct(name, {side} AS id, {side} % 2 AS parity) AS {side}"
        for side in ("child", "parent")
    )
    counts_df = graph.descendant_counts(
        make_edges_df(spark, graphs).selectExpr(*node_exprs), family="parity"
    )
    expected = to_multiset(
        (name, ancestor, node % 2, distance)
        for name, edges in graphs.items()
        for node in {child for child, _ in edges}
        for ancestor, distance in reference_distances(edges, node).items()
        if ancestor != node
    )
    actual_df = counts_df.selectExpr(
        "ancestor.name", "ancestor.id", "family", "distance", "n_nodes"
    )
    assert to_multiset(actual_df) == to_multiset(
        (*group, n_nodes) for group, n_nodes in expected.items()
    )


def assert_levels_and_cycles(spark, solver, graphs):
    expected = []
    for name, edges in graphs.items():
        reachable = {
            node: reference_distances(edges, node) for edge in edges for node in edge
        }
        for node in {child for child, _ in edges}:
            reaches_cycle = any(other in reachable[other] for other in reachable[node])
            cycle_id = min(
                (other for other in reachable[node] if node in reachable[other]),
                default=None,
            )
            expected.append(
                (name, node, None if reaches_cycle else level(edges, node), cycle_id)
            )
    edges = make_edges_df(spark, graphs)
    assert to_multiset(solver.levels_and_cycles(edges, ["name"])) == to_multiset(
        expected
    )
    expected_members = [
        (name, node, cycle_id)
        for name, node, _, cycle_id in expected
        if cycle_id is not None
    ]
    assert to_multiset(solver.cycle_members(edges, ["name"])) == to_multiset(
        expected_members
    )


def assert_searches_are_independent(spark, graphs):
    searches = [
        (name, start, start) for name in (*graphs, "no edges") for start in (1, 2)
    ]
    expected = [
        (name, start, *node_distance)
        for name, start, _ in searches
        for node_distance in {
            **reference_distances(graphs.get(name, []), start),
            start: 0,
        }.items()
    ]
    start_nodes_df = materialize(
        spark.createDataFrame(searches, "name STRING, search INT, node INT")
    )
    assert to_multiset(
        graph_sets.shortest_distances(
            start_nodes_df, make_edges_df(spark, graphs), ["name"]
        )
    ) == to_multiset(expected)


def test_levels_and_cycles(any_spark):
    assert_levels_and_cycles(any_spark, graph, GRAPHS)


def test_small_graphs_are_solved_without_distributed_iteration(spark, monkeypatch):
    monkeypatch.delattr(graph, "Pile")
    graphs = {
        **GRAPHS,
        **{
            f"larger {seed}": random_graph(seed, 14, 6 + seed // 4)
            for seed in range(80)
        },
    }
    assert_levels_and_cycles(spark, graph_sets, graphs)
    assert_searches_are_independent(spark, graphs)
    chain_df = make_edges_df(spark, {"chain": path(*range(5001))})
    assert to_multiset(
        graph_sets.levels(chain_df, ["name"]).drop("name")
    ) == to_multiset((node, 5000 - node) for node in range(5000))


def test_only_small_graphs_are_solved_in_a_single_task(spark, monkeypatch, request):
    single_task_graphs = set()
    original_in_tasks = graph_sets._in_tasks

    def spy_in_tasks(edges_df, *args):
        single_task_graphs.update(row.name for row in edges_df.collect())
        return original_in_tasks(edges_df, *args)

    monkeypatch.setattr(graph_sets, "_in_tasks", spy_in_tasks)
    spark.conf.set(HOT_KEY_SETTING, "30")
    request.addfinalizer(lambda: spark.conf.unset(HOT_KEY_SETTING))
    graphs = {**GRAPHS, "hubs": GRAPHS["hubs"] + path(80, 81, 82, 81)}
    assert_levels_and_cycles(spark, graph_sets, graphs)
    assert_searches_are_independent(spark, graphs)
    assert graphs.keys() - single_task_graphs == {"hubs"}


def test_breadth_first_search(any_spark):
    edges_df = make_edges_df(any_spark, GRAPHS)
    start_nodes_df = edges_df.selectExpr("name", "1 AS node", "0 AS label").distinct()
    expected = [
        (name, *node_distance)
        for name, edges in GRAPHS.items()
        for node_distance in {**reference_distances(edges, 1), 1: 0}.items()
    ]
    assert to_multiset(
        graph.propagate_min_label(start_nodes_df, edges_df, ["name"], "label + 1")
    ) == to_multiset(expected)


def test_traversal_has_no_depth_limit(spark):
    edges_df = make_edges_df(spark, {"chain": path(*range(36))})
    assert to_multiset(graph.levels(edges_df, ["name"]).drop("name")) == to_multiset(
        (node, 35 - node) for node in range(35)
    )
    assert_descendant_counts(spark, {"chain": path(*range(20))})


def test_connected_components(any_spark):
    graphs = {**GRAPHS, "long chain": path(*random.Random(0).sample(range(150), 150))}
    expected = []
    for name, edges in graphs.items():
        undirected_edges = edges + [edge[::-1] for edge in edges]
        component_ids = {
            node: min(reference_distances(undirected_edges, node))
            for node, _ in undirected_edges
        }
        expected += [
            (name, node, component_id)
            for node, component_id in component_ids.items()
            if node != component_id
        ]
    assert to_multiset(
        graph.components(make_edges_df(any_spark, graphs), ["name"])
    ) == to_multiset(expected)


def test_descendant_counts(any_spark):
    assert_descendant_counts(any_spark, GRAPHS)


def test_descendant_counts_batches_ancestors_and_cleans_up_iteration_files(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(graph, "ANCESTORS_AT_ONCE", 3)
    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(tmp_path))
    assert_descendant_counts(spark, {"cycles": GRAPHS["bridge between cycles"]})
    assert len(list(tmp_path.iterdir())) == len(
        ["edges", "first counts", "second counts"]
    )


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_find_similar_sets_matches_brute_force_jaccard(spark, threshold):
    rng = random.Random(threshold)
    base_sets = [rng.sample(range(25), rng.randint(1, 20)) for _ in range(8)]
    sets = {
        (scope, is_left, name): {
            member for member in rng.choice(base_sets) if rng.random() < 0.9
        }
        for scope, is_left, name in product("ab", (True, False), range(30))
    }
    expected = [
        (scope, left, right, len(left_set & right_set) / len(left_set | right_set))
        for ((scope, is_left, left), left_set), (right_key, right_set) in product(
            sets.items(), repeat=2
        )
        for right in right_key[2:]
        if is_left
        and right_key[:2] == (scope, False)
        and left_set
        and len(left_set & right_set) / len(left_set | right_set) >= threshold
    ]
    rows = [(*key, member) for key, members in sets.items() for member in members]
    members_df = spark.createDataFrame(
        rows, "scope STRING, is_left BOOLEAN, name INT, member INT"
    )
    assert expected
    assert to_multiset(
        find_similar_sets(members_df, ["scope"], threshold)
    ) == to_multiset(expected)
