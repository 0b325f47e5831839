"""Graph algorithms implemented as iterative joins over many graphs at once.

An edge has a ``child``, a ``parent`` and the ``scope`` columns that identify its graph.
All graphs are processed together, and none has to fit in a single task. Each iteration materializes only
the rows that are still changing, intermediate files are deleted when the loop ends, and depth is unlimited.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import DataFrame

from rowtrail.operators.frames import aggregate, derive_columns, union_all
from rowtrail.operators.sequence import number_rows_per_key
from rowtrail.operators.skew import HotKeys, fan_join, skew_join
from rowtrail.sources.scratch import Intermediate, Pile, iterate_until_converged

# Number of ancestors per family to search in one batch.
ANCESTORS_AT_ONCE = 4096
_ENDS_PRUNED_PER_PASS = 4
_OPPOSITE_END = {"child": "parent", "parent": "child"}


def propagate_min_label(
    labels: DataFrame, edges: DataFrame, scope: Sequence[str], label_expr: str = "label"
) -> DataFrame:
    """Propagate each ``node``'s ``label`` to its parents until every reached node has its minimum label.

    With ``label_expr="label + 1"`` this is a breadth-first search. Additional columns in ``labels``
    identify independent searches over the same graph. ``edges`` should be materialized.
    """
    node_key = [column for column in labels.columns if column != "label"]
    search_key = [column for column in node_key if column != "node"]
    outgoing_edges = edges.withColumnRenamed("child", "node")
    hot_keys = HotKeys.of(outgoing_edges, [*scope, "node"])

    def find_improved_labels(frontier: DataFrame, visited: DataFrame) -> DataFrame:
        reached = fan_join(outgoing_edges, frontier, [*scope, "node"], hot_keys)
        candidates = reached.selectExpr(
            *search_key, "parent AS node", f"{label_expr} AS offer"
        )
        compared = aggregate(
            union_all([visited, candidates]),
            node_key,
            held="min(label)",
            label="min(offer)",
        )
        return compared.filter("held IS NULL OR label < held").drop("held")

    frontiers = _expand_frontiers(labels, find_improved_labels)
    return frontiers.finish(aggregate(frontiers.rows, node_key, label="min(label)"))


def levels(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Return the topological ``level`` of each ``node`` that has a parent: its maximum parent level plus one.

    Nodes without parents are at level 0 and are omitted. The level is null for a node that reaches a cycle.
    """
    return _levels_and_remaining_edges(edges, scope)[0]


def levels_and_cycles(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Return `levels` with a nullable ``cycle`` as in `cycle_members`. Only nodes without a level are searched."""
    node_levels, remaining = _levels_and_remaining_edges(edges, scope)
    members = _find_cycle_members(remaining.rows, scope, first_ends=["child"])
    remaining.discard()
    return node_levels.join(members, [*scope, "node"], "left")


def cycle_members(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Return each ``node`` on a cycle, with the minimum node of its strongly connected component as ``cycle``.

    Pruning sources and sinks leaves a small core. Within it, two nodes can share a component only if they have
    the same minimum ancestor and minimum descendant. Where those two are the same node, that node identifies
    the component. Edges between nodes with different minima are dropped, and the rest are searched again.
    """
    return _find_cycle_members(edges, scope, first_ends=list(_OPPOSITE_END))


def components(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Label each linked ``node`` with the minimum node of its connected ``component``, omitting that node itself.

    Edges are treated as undirected. This alternates the large-star and small-star steps of Kiveris et al.,
    "Connected Components in MapReduce and Beyond", so long chains converge in few iterations.
    """

    def apply_star_steps(links: DataFrame) -> DataFrame:
        min_neighbours = aggregate(
            links, [*scope, "high"], least="min(low)"
        ).withColumnRenamed("high", "low")
        large_star = skew_join(
            links, min_neighbours, [*scope, "low"], "left"
        ).selectExpr(
            *scope, "high", "nvl(least, low) AS low", "least IS NOT NULL AS moved"
        )
        centres = aggregate(large_star, [*scope, "high"], least="min(low)")
        small_star = skew_join(
            large_star,
            centres,
            [*scope, "high"],
            hot=HotKeys.of(links, [*scope, "high"]),
        ).selectExpr(
            *scope,
            "if(low = least, high, low) AS high",
            "least AS low",
            "moved OR low != least AS moved",
        )
        return aggregate(small_star, [*scope, "high", "low"], moved="bool_or(moved)")

    links = edges.filter("child != parent").selectExpr(
        *scope,
        "greatest(child, parent) AS high",
        "least(child, parent) AS low",
        "true AS moved",
    )
    return iterate_until_converged(
        links.distinct(), apply_star_steps, pending="moved"
    ).selectExpr(*scope, "high AS node", "low AS component")


def descendant_counts(edges: DataFrame, family: str) -> DataFrame:
    """Count each ``ancestor``'s descendants as ``n_nodes``, grouped by ``family`` and shortest ``distance``.

    The input is a single graph whose nodes are structs; ``family`` names the field that groups nodes likely to
    share descendants. The multi-source BFS packs 64 ancestors per row into a bitmask (Then et al., "The More the
    Merrier"). Each batch of `ANCESTORS_AT_ONCE` is counted and its search state discarded before the next,
    so the full transitive closure is never materialized.
    """
    distinct_edges = Intermediate(edges.filter("child != parent").distinct())
    ancestors = derive_columns(
        distinct_edges.rows.selectExpr("parent AS ancestor").distinct(),
        family=f"ancestor.{family}",
    )
    indexed = Intermediate(
        number_rows_per_key(ancestors, ["family"], ["ancestor"], "seat"),
        last="nvl(max(seat), 0)",
    )
    counts = Pile()
    for batch in range(indexed.totals["last"] // ANCESTORS_AT_ONCE + 1):
        counts.add(
            _count_descendants(
                distinct_edges.rows,
                indexed.rows.filter(f"seat DIV {ANCESTORS_AT_ONCE} = {batch}"),
                family,
            )
        )
    distinct_edges.discard()
    indexed.discard()
    return counts.rows


def _count_descendants(
    edges: DataFrame, ancestors: DataFrame, family: str
) -> DataFrame:
    hot_keys = HotKeys.of(edges, ["parent"])
    ancestor_masks = ancestors.selectExpr(
        "ancestor",
        "family",
        "seat DIV 64 AS word",
        "shiftleft(1L, int(seat % 64)) AS mask",
    )

    def advance_frontier(frontier: DataFrame, visited: DataFrame) -> DataFrame:
        reached = fan_join(
            edges, frontier.withColumnRenamed("node", "parent"), ["parent"], hot_keys
        )
        candidates = reached.selectExpr(
            "child AS node",
            "family",
            "word",
            "mask AS offer",
            "distance + 1 AS distance",
        )
        agg_exprs = {
            "mask": "bit_or(offer) & ~nvl(bit_or(mask), 0L)",
            "distance": "max(distance)",
        }
        return aggregate(
            union_all([candidates, visited]), ["node", "family", "word"], **agg_exprs
        ).filter("mask != 0")

    frontiers = _expand_frontiers(
        ancestor_masks.selectExpr(
            "ancestor AS node", "family", "word", "mask", "0 AS distance"
        ),
        advance_frontier,
    )
    descendants = frontiers.rows.filter("distance > 0")
    # Aggregate nodes with identical bitmasks before unpacking the masks.
    group_columns = ["family", "word", "mask", "node_family", "distance"]
    counts = aggregate(
        derive_columns(descendants, node_family=f"node.{family}"),
        group_columns,
        n_nodes="count(*)",
    )
    ancestors_by_word = aggregate(
        ancestor_masks,
        ["family", "word"],
        seated="collect_list(struct(ancestor, mask))",
    )
    unpacked = skew_join(
        counts,
        ancestors_by_word,
        ["family", "word"],
        hot=HotKeys.of(descendants, ["family", "word"]),
    ).selectExpr(
        "explode(filter(seated, seat -> (seat.mask & mask) != 0).ancestor) AS ancestor",
        "node_family AS family",
        "distance",
        "n_nodes",
    )
    return frontiers.finish(
        aggregate(unpacked, ["ancestor", "family", "distance"], n_nodes="sum(n_nodes)")
    )


def _expand_frontiers(
    start: DataFrame, advance: Callable[[DataFrame, DataFrame], DataFrame]
) -> Pile:
    """Accumulate ``start`` and each frontier returned by ``advance(frontier, visited)`` until one is empty."""
    visited, frontier = Pile(), start
    visited.add(start)
    while (
        next_frontier := Intermediate(advance(frontier, visited.rows), n="count(*)")
    ).totals["n"]:
        visited.add(frontier := next_frontier.rows, next_frontier)
    next_frontier.discard()
    return visited


def _levels_and_remaining_edges(
    edges: DataFrame, scope: Sequence[str]
) -> tuple[DataFrame, Intermediate]:
    """Return each node's level (the pruning rounds its edges appear in) and the remaining edges, which lead to cycles."""
    nodes_by_round = Pile()
    for level, (remaining, is_final) in enumerate(
        _prune_edges_iteratively(edges, scope, ["parent"]), start=1
    ):
        nodes = remaining.rows.selectExpr(
            *scope, "child AS node", f"int({'NULL' if is_final else level}) AS level"
        )
        nodes_by_round.add(nodes, *([] if is_final else [remaining]))
    node_levels = aggregate(
        nodes_by_round.rows,
        [*scope, "node"],
        level="if(every(level IS NOT NULL), max(level), NULL)",
    )
    return nodes_by_round.finish(node_levels), remaining


def _find_cycle_members(
    edges: DataFrame, scope: Sequence[str], first_ends: Sequence[str]
) -> DataFrame:
    cycle_nodes, unresolved_edges, ends_to_prune = (
        Pile(),
        edges.filter("child != parent"),
        first_ends,
    )
    cycle_nodes.add(
        edges.filter("child = parent").selectExpr(
            *scope, "child AS node", "child AS cycle"
        )
    )
    while True:
        rounds_per_pass = _ENDS_PRUNED_PER_PASS // len(ends_to_prune)
        *earlier_passes, core = (
            remaining
            for remaining, _ in _prune_edges_iteratively(
                unresolved_edges, scope, ends_to_prune, rounds_per_pass
            )
        )
        for remaining in earlier_passes:
            remaining.discard()
        if not core.totals["n"]:
            core.discard()
            return cycle_nodes.finish(
                aggregate(cycle_nodes.rows, [*scope, "node"], cycle="min(cycle)")
            )
        min_labels = _min_ancestor_and_descendant(core.rows, scope)
        members = min_labels.filter("below = above AND node != above")
        cycle_nodes.add(
            members.selectExpr(
                *scope, "explode(array(node, above)) AS node", "above AS cycle"
            ),
            core,
        )
        labelled_edges = core.rows
        for side in _OPPOSITE_END:
            endpoint_labels = min_labels.selectExpr(
                *scope, f"node AS {side}", f"struct(below, above) AS {side}_ends"
            )
            labelled_edges = skew_join(
                labelled_edges,
                endpoint_labels,
                [*scope, side],
                hot=HotKeys.of(core.rows, [*scope, side]),
            )
        candidate_edges = labelled_edges.filter(
            "child_ends = parent_ends AND child_ends.below != child_ends.above"
        )
        unresolved_edges, ends_to_prune = candidate_edges.select(
            *scope, "child", "parent"
        ), list(_OPPOSITE_END)


def _prune_edges_iteratively(
    edges: DataFrame,
    scope: Sequence[str],
    ends: Sequence[str],
    rounds_per_pass: int = 1,
) -> Iterator[tuple[Intermediate, bool]]:
    """Yield the edges, then those remaining after each pass prunes edges with no continuation at one of their ``ends``.

    Materializes once every ``rounds_per_pass`` rounds. Each result has a flag that is true once nothing more can be pruned.
    """
    remaining = Intermediate(edges, n="count(*)")
    hot_keys = {
        side: HotKeys.of(remaining.rows, [*scope, side]) for side in _OPPOSITE_END
    }
    while remaining.totals["n"]:
        retained = remaining.rows
        for _ in range(rounds_per_pass):
            previous, retained = retained, remaining.rows
            for end in ends:
                endpoints = previous.selectExpr(
                    *scope, f"{_OPPOSITE_END[end]} AS {end}"
                )
                endpoints = (
                    endpoints.distinct() if hot_keys[_OPPOSITE_END[end]] else endpoints
                )
                retained = skew_join(
                    retained, endpoints, [*scope, end], "semi", hot_keys[end]
                )
        next_remaining = Intermediate(retained, n="count(*)")
        if next_remaining.totals == remaining.totals:
            next_remaining.discard()
            break
        yield remaining, False
        remaining = next_remaining
    yield remaining, True


def _min_ancestor_and_descendant(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Return each ``node``'s minimum ancestor (``above``) and descendant (``below``), including the node itself."""
    # Treat the reversed graph as a separate graph so that one loop traverses both directions.
    bidirectional_edges = edges.selectExpr(
        *scope,
        "stack(2, true, child, parent, false, parent, child) AS (upward, child, parent)",
    )
    initial_labels = bidirectional_edges.selectExpr(
        *scope, "upward", "child AS node", "child AS label"
    ).distinct()
    return aggregate(
        propagate_min_label(initial_labels, bidirectional_edges, [*scope, "upward"]),
        [*scope, "node"],
        below="min(label) FILTER (WHERE upward)",
        above="min(label) FILTER (WHERE NOT upward)",
    )
