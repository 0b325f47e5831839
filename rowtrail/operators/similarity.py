"""Exact set-similarity join that uses prefix filtering to avoid comparing all pairs."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame

from rowtrail.operators.frames import aggregate
from rowtrail.operators.sequence import number_rows_per_key
from rowtrail.operators.skew import skew_join
from rowtrail.sources.scratch import materialize


def find_similar_sets(
    members: DataFrame, scope: Sequence[str], min_similarity: float
) -> DataFrame:
    """Return the ``left_name``/``right_name`` pairs in each scope with Jaccard ``similarity`` >= ``min_similarity``.

    ``members`` has one row per ``member`` of each set; a set is identified by ``is_left`` and ``name``.
    Identical sets are deduplicated by fingerprint (``shape``) before the search. Two similar sets must
    share one of their rarest members (Xiao et al., "Efficient Similarity Joins for Near Duplicate
    Detection"), so the join uses only that prefix and frequent members generate no candidates.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError("The similarity must be above 0 and at most 1")
    threshold = Fraction(min_similarity).limit_denominator(1_000_000)
    members = materialize(members.distinct())
    set_keys = [*scope, "is_left", "name"]
    digest = "struct(count(*) AS size, bit_xor(xxhash64(0, member)) AS a, bit_xor(xxhash64(1, member)) AS b)"
    fingerprints = materialize(aggregate(members, set_keys, shape=digest))
    tokens = materialize(
        skew_join(members, fingerprints, set_keys).drop("name").distinct()
    )

    candidates = materialize(_candidates(tokens, scope, threshold))
    left = tokens.filter("is_left").selectExpr(*scope, "shape AS left_shape", "member")
    right = tokens.filter("NOT is_left").selectExpr(
        *scope, "shape AS right_shape", "member"
    )
    shared_tokens = skew_join(candidates, left, [*scope, "left_shape"]).join(
        right, [*scope, "right_shape", "member"]
    )
    overlaps = aggregate(
        shared_tokens, [*scope, "left_shape", "right_shape"], n_shared="count(*)"
    )
    union_size = "(left_shape.size + right_shape.size - n_shared)"
    matches = overlaps.filter(
        f"n_shared * {threshold.denominator} >= {union_size} * {threshold.numerator}"
    ).selectExpr(
        *scope, "left_shape", "right_shape", f"n_shared / {union_size} AS similarity"
    )
    for side, side_filter in (("left", "is_left"), ("right", "NOT is_left")):
        names = fingerprints.filter(side_filter).selectExpr(
            *scope, f"shape AS {side}_shape", f"name AS {side}_name"
        )
        matches = skew_join(names, matches, [*scope, f"{side}_shape"])
    return matches.select(*scope, "left_name", "right_name", "similarity")


def _candidates(
    tokens: DataFrame, scope: Sequence[str], threshold: Fraction
) -> DataFrame:
    """Return the pairs of set fingerprints that share a prefix token and pass the size filter."""
    frequencies = aggregate(tokens, [*scope, "member"], frequency="count(*)")
    with_frequency = skew_join(tokens, frequencies, [*scope, "member"])
    ranked = number_rows_per_key(
        with_frequency, [*scope, "is_left", "shape"], ["frequency", "member"], "rank"
    )

    def prefix_filter(min_overlap: Fraction) -> str:
        return f"(shape.size - rank + 1) * {min_overlap.denominator} >= shape.size * {min_overlap.numerator}"

    # For threshold t, the overlap is at least t of the larger set and at least 2t / (1 + t) of the smaller one.
    prefixes = materialize(ranked.filter(prefix_filter(threshold)))
    larger = prefixes.selectExpr(
        *scope, "member", "NOT is_left AS is_left", "shape AS larger"
    )
    smaller = prefixes.filter(prefix_filter(2 * threshold / (1 + threshold))).select(
        *scope, "member", "is_left", "shape"
    )
    pairs = skew_join(larger, smaller, [*scope, "member", "is_left"]).filter(
        f"shape.size <= larger.size AND shape.size * {threshold.denominator} >= larger.size * {threshold.numerator}"
    )
    return pairs.selectExpr(
        *scope,
        "if(is_left, shape, larger) AS left_shape",
        "if(is_left, larger, shape) AS right_shape",
    ).distinct()
