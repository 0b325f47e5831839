"""Cluster near-duplicate documents without enumerating all pairs in an LSH bucket or capping bucket sizes.

Documents with identical shingle sets collapse into one node. Nodes that share a MinHash bucket are candidates.
They are compared in tiles of bounded size, which emit only edges that connect different groups.

1. Each node is assigned to two tiles, keyed by its smallest and its largest neighbour. This takes
   linear work and connects nearly all nodes of even a very large group of near-duplicates.
2. In each bucket that still spans several groups, nodes outside the largest group are compared with all other
   nodes in the bucket, block against block. Every candidate pair is then either connected or ruled out.

Buckets, candidates and tile assignments all grow with the corpus, so they always use sort-merge joins.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    md5,
    row_number,
    unhex,
    xxhash64,
)

from rowtrail.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    pack_lists,
    unpack_lists,
)
from rowtrail.llm.minhash import MinHash
from rowtrail.llm.tasks import (
    add_computed_columns,
    map_batches,
    rebatch_by_key,
    sanitize_text,
)
from rowtrail.operators.frames import aggregate, derive_columns, temp_column_name
from rowtrail.operators.graph import components
from rowtrail.operators.skew import HotKeys, fan_join, shuffle_partitions, skew_join
from rowtrail.sources.scratch import (
    freeing_shuffle_files,
    materialize,
    materialize_and_count,
)

BLOCK_SHINGLES = 1_000_000
# Fixed overhead per node, in shingles, so that the block size also bounds the number of nodes in a block.
_NODE_WEIGHT = 1000


def near_duplicate_groups(
    docs: DataFrame, method: MinHash = MinHash(), block_shingles: int = BLOCK_SHINGLES
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    A text with no words matches nothing. Rows with duplicate or null ids still count as documents, and
    ``component_id`` is null only if every id in the group is null. Other columns are ignored. Each task compares
    two blocks of about ``block_shingles`` shingles at a time; the block size does not affect the result.
    """
    sketches, shingle_sets = _group_shingle_sets(docs, method, block_shingles)
    component_ids = aggregate(shingle_sets, ["group"], component_id="min(first.doc_id)")
    digest_components = skew_join(
        shingle_sets.select("digest", "group"), component_ids, ["group"]
    )
    doc_components = skew_join(
        sketches.select("doc_id", "n_shingles", "digest"), digest_components, ["digest"]
    )
    return doc_components.select("doc_id", "n_shingles", "component_id")


def drop_near_duplicates(
    docs: DataFrame, method: MinHash = MinHash(), block_shingles: int = BLOCK_SHINGLES
) -> DataFrame:
    """Deduplicate to exactly one row per group of `near_duplicate_groups`, preserving all columns.

    The row with the smallest id is kept, nulls last. Ties, such as duplicate rows, are broken by content, so the
    result is deterministic. Texts with no words are all kept unless both id and text are duplicated.
    """
    _, shingle_sets = _group_shingle_sets(docs, method, block_shingles)
    key_col = temp_column_name()
    rank_col = temp_column_name()
    canonical_keys = aggregate(
        shingle_sets, ["group"], **{key_col: "min(first).row_key"}
    )
    tiebreak_cols = [
        docs[f"`{name}`"].cast("string") for name in docs.columns if name != "text"
    ]
    ranked = docs.withColumn(key_col, _row_key()).withColumn(
        rank_col,
        row_number().over(
            Window.partitionBy(key_col).orderBy(xxhash64(*tiebreak_cols))
        ),
    )
    return (
        ranked.filter(col(rank_col) == 1)
        .join(canonical_keys, key_col, "semi")
        .drop(key_col, rank_col)
    )


def _row_key() -> Column:
    return unhex(
        md5(
            concat(
                coalesce(col("doc_id").cast("string"), lit("")),
                lit(":"),
                sanitize_text(),
            )
        )
    )


def _group_shingle_sets(
    docs: DataFrame, method: MinHash, block_shingles: int
) -> tuple[DataFrame, DataFrame]:
    """Return the per-row sketches, and the ``digest``, ``first`` row and ``group`` of each distinct shingle set."""
    texts = docs.select("doc_id", _row_key().alias("row_key"), "text")
    sketched = add_computed_columns(
        texts,
        "n_shingles long, digest binary, bands array<long>",
        partial(_compute_sketches, method=method),
    )
    sketches = materialize(
        derive_columns(
            sketched.drop("text"),
            digest="nvl(digest, row_key)",
            node="monotonically_increasing_id()",
        )
    )
    with freeing_shuffle_files(docs.sparkSession):
        groups = _find_connected_components(texts, sketches, method, block_shingles)
    first_row_expr = "min(struct(doc_id IS NULL AS has_no_id, doc_id, row_key))"
    shingle_sets = aggregate(
        sketches, ["digest"], node="min(node)", first=first_row_expr
    ).join(groups, "node", "left")
    return sketches, materialize(
        shingle_sets.selectExpr("digest", "first", "nvl(group, node) AS group")
    )


def _find_connected_components(
    texts: DataFrame, sketches: DataFrame, method: MinHash, block_shingles: int
) -> DataFrame:
    """Return the connected component (``group``) of each ``node`` that shares a bucket with another node."""
    members = _find_shared_buckets(sketches)
    nodes = _load_candidate_sets(texts, sketches, members, method)

    def merge_components(groups: DataFrame, assignments: DataFrame) -> DataFrame:
        features = nodes.select("node", "bands", "signature", "shingles").hint("merge")
        tiles = skew_join(assignments, features, ["node"]).drop("node")
        sorted_tiles = tiles.repartition(
            shuffle_partitions(nodes.sparkSession), "tile"
        ).sortWithinPartitions("tile")
        edges = map_batches(
            sorted_tiles, "child long, parent long", partial(_link_tiles, method=method)
        )
        relabelled = skew_join(
            groups,
            components(edges, []).withColumnRenamed("node", "group"),
            ["group"],
            "left",
        )
        return materialize(
            relabelled.selectExpr("node", "nvl(component, group) AS group")
        )

    by_neighbour = nodes.selectExpr(
        "node",
        "weight",
        "explode(array(xxhash64(0, low), xxhash64(1, high))) AS anchor",
    )
    assignments = derive_columns(
        _assign_blocks(by_neighbour, block_shingles),
        tile="block",
        group="node",
        is_stray="true",
    )
    groups = merge_components(nodes.selectExpr("node", "node AS group"), assignments)
    unresolved, n_unresolved = materialize_and_count(
        _get_mixed_bucket_members(members, groups)
    )
    return (
        merge_components(
            groups, _assign_comparison_tiles(unresolved, nodes, block_shingles)
        )
        if n_unresolved
        else groups
    )


def _find_shared_buckets(sketches: DataFrame) -> DataFrame:
    """Return the members of multi-node buckets, with each bucket's min (``low``) and max (``high``) node id."""
    distinct_sets = aggregate(
        sketches, ["digest"], node="min(node)", bands="first(bands)"
    )
    members = distinct_sets.selectExpr("node", "explode(bands) AS bucket")
    bucket_bounds = aggregate(
        members, ["bucket"], low="min(node)", high="max(node)"
    ).filter("low < high")
    hot_keys = HotKeys.of(sketches.selectExpr("explode(bands) AS bucket"), ["bucket"])
    return materialize(
        skew_join(members, bucket_bounds.hint("merge"), ["bucket"], hot=hot_keys)
    )


def _load_candidate_sets(
    texts: DataFrame, sketches: DataFrame, members: DataFrame, method: MinHash
) -> DataFrame:
    """Recompute shingle sets for candidates only, since storing them all would take more space than the corpus."""
    neighbours = aggregate(members, ["node"], low="min(low)", high="max(high)")
    candidate_keys = materialize(
        sketches.select("node", "row_key").join(neighbours, "node", "semi")
    )
    candidate_texts = skew_join(
        texts.drop("doc_id"),
        candidate_keys.hint("merge"),
        ["row_key"],
        hot=HotKeys.of(sketches, ["row_key"]),
    )
    deduplicated = aggregate(candidate_texts, ["node"], text="first(text)").join(
        neighbours, "node"
    )
    schema = "weight long, bands binary, signature binary, shingles binary"
    return materialize(
        add_computed_columns(
            deduplicated, schema, partial(_compute_node_features, method=method)
        ).drop("text")
    )


def _assign_blocks(nodes: DataFrame, block_shingles: int) -> DataFrame:
    """Hash-partition the nodes of each ``anchor`` into as few blocks as their total ``weight`` allows."""
    block_counts = aggregate(
        nodes, ["anchor"], n_blocks=f"ceil(sum(weight) / {block_shingles})"
    )
    block_expr = (
        "xxhash64(anchor, pmod(xxhash64(anchor, node), nvl(n_blocks, 1))) AS block"
    )
    return materialize(
        skew_join(
            nodes, block_counts.filter("n_blocks > 1"), ["anchor"], "left"
        ).selectExpr("node", block_expr)
    )


def _get_mixed_bucket_members(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Return the members of multi-group buckets. ``is_stray`` flags those outside the largest (``main``) group."""
    grouped = members.select("node", "bucket").join(groups, "node")
    group_counts = aggregate(grouped, ["bucket", "group"], n="count(*)")
    buckets = aggregate(
        group_counts,
        ["bucket"],
        main="max_by(group, struct(n, group))",
        size="sum(n)",
        n_groups="count(*)",
    )
    joined = skew_join(
        grouped,
        buckets.filter("n_groups > 1"),
        ["bucket"],
        hot=HotKeys.of(members, ["bucket"]),
    )
    return joined.selectExpr(
        "node", "bucket", "size", "main", "group", "group != main AS is_stray"
    )


def _assign_comparison_tiles(
    members: DataFrame, nodes: DataFrame, block_shingles: int
) -> DataFrame:
    """Assign each node once to every tile that pairs its block with a block it must be compared against."""
    # Co-locate nodes with the same main group and is_stray flag so that each bucket spans few blocks.
    blocking_keys = aggregate(
        members,
        ["node"],
        anchor="max_by(xxhash64(main, is_stray), struct(size, bucket))",
    )
    blocks = _assign_blocks(
        materialize(blocking_keys.join(nodes.select("node", "weight"), "node")),
        block_shingles,
    )
    member_blocks = materialize(members.drop("size", "main").join(blocks, "node"))
    # Compare is_stray nodes with every block in their bucket, and other nodes only with blocks that have such nodes.
    bucket_blocks = aggregate(
        member_blocks, ["bucket", "block"], has_strays="bool_or(is_stray)"
    )
    join_key_expr = (
        "explode(if(has_strays, array(true, false), array(true))) AS is_stray"
    )
    partner_blocks = materialize(
        bucket_blocks.selectExpr("bucket", "block AS partner", join_key_expr)
    )
    comparisons = fan_join(member_blocks, partner_blocks, ["bucket", "is_stray"])
    tiled = derive_columns(
        comparisons, tile="xxhash64(least(block, partner), greatest(block, partner))"
    )
    return materialize(
        aggregate(
            tiled, ["node", "block", "tile", "group"], is_stray="bool_or(is_stray)"
        )
    )


def _compute_sketches(texts: pa.Array, method: MinHash) -> tuple:
    shingles, offsets = method.shingle_sets(texts)
    sizes = np.diff(offsets)
    digests = [
        xxhash.xxh3_128_digest(hashes) if len(hashes) else None
        for hashes in np.split(shingles, offsets[1:-1])
    ]
    return (
        sizes,
        digests,
        to_list_array(
            method.band_keys(shingles, offsets).ravel(),
            sizes_to_offsets((sizes > 0) * method.n_bands),
        ),
    )


def _compute_node_features(texts: pa.Array, method: MinHash) -> tuple:
    shingles, offsets = method.shingle_sets(texts)
    matrices = method.band_keys(shingles, offsets), method.signatures(shingles, offsets)
    packed_cols = (
        pack_lists(matrix.ravel(), np.arange(len(texts) + 1) * matrix.shape[1])
        for matrix in matrices
    )
    return np.diff(offsets) + _NODE_WEIGHT, *packed_cols, pack_lists(shingles, offsets)


def _link_tiles(batches: Iterable[pa.RecordBatch], method: MinHash) -> Iterator[tuple]:
    for batch, tile_offsets in rebatch_by_key(batches, ["tile"]):
        old_groups = batch["group"].to_numpy()
        new_groups = old_groups.copy()
        for start, stop in pairwise(tile_offsets.tolist()):
            if stop - start > 1:
                _merge_groups(batch[start:stop], new_groups[start:stop], method)
        yield old_groups[old_groups != new_groups], new_groups[old_groups != new_groups]


def _merge_groups(tile: pa.RecordBatch, groups: np.ndarray, method: MinHash) -> None:
    """Compare a tile's ``is_stray`` nodes with their candidates and merge the ``groups`` of matches in place."""
    bands = unpack_lists(tile["bands"], np.int64)[0].reshape(len(tile), -1)
    signatures = unpack_lists(tile["signature"], np.uint8)[0].reshape(len(tile), -1)
    shingles, offsets = unpack_lists(tile["shingles"], np.uint64)
    blocks = tile["block"].to_numpy()
    is_single_block = (blocks == blocks[0]).all()
    is_unvisited = np.ones(len(tile), bool)
    for idx in np.flatnonzero(tile["is_stray"].to_numpy(zero_copy_only=False)):
        is_unvisited[idx] = False
        candidates = np.flatnonzero(
            is_unvisited
            & (groups != groups[idx])
            & (is_single_block | (blocks != blocks[idx]))
        )
        candidates = method.survivors(
            signatures, idx, candidates[(bands[candidates] == bands[idx]).any(axis=1)]
        )
        # One match with a group makes further comparisons against it redundant, so start with small batches.
        batch_size = 1
        while len(candidates):
            matched_groups = groups[
                np.append(
                    method.links(shingles, offsets, idx, candidates[:batch_size]), idx
                )
            ]
            if len(matched_groups) > 1:
                groups[np.isin(groups, matched_groups)] = matched_groups.min()
            remaining = candidates[batch_size:]
            candidates = remaining[groups[remaining] != groups[idx]]
            batch_size = 8 * batch_size
