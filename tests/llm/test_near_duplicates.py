from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from rowtrail.llm.expected import NEAR_DUPLICATES_SQL
from rowtrail.llm.minhash import MinHash
from rowtrail.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from rowtrail.llm.queries import near_duplicates
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    generate_text,
    split_into_words,
)
from tests.support import to_multiset, run_sql

BIGRAM_MINHASH = MinHash(shingle_words=2)


def reference_duplicate_groups(rows, shingle_size):
    word_lists = [
        split_into_words((text or "").encode().lower().decode()) for _, text in rows
    ]
    shingle_sets = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(1, len(words) - shingle_size + 1))
            if words
        }
        for words in word_lists
    ]
    groups = [{i} for i in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        n_common = len(shingle_sets[a] & shingle_sets[b])
        if (
            n_common
            and b not in groups[a]
            and 100 * n_common
            >= 80 * (len(shingle_sets[a]) + len(shingle_sets[b]) - n_common)
        ):
            groups[a] |= groups[b]
            for member in groups[b]:
                groups[member] = groups[a]
    for (doc_id, _), doc_shingles, group in zip(rows, shingle_sets, groups):
        yield doc_id, len(doc_shingles), min(
            (rows[n][0] for n in group if rows[n][0] is not None), default=None
        )


def make_word_sequence(start, stop, prefix="w"):
    return " ".join(f"{prefix}{n}" for n in range(start, stop))


def test_job_matches_reference_sql(spark, medium_dir):
    result_df = near_duplicates(spark, medium_dir)
    columns, rows = run_sql(medium_dir, NEAR_DUPLICATES_SQL)
    assert (result_df.columns, to_multiset(result_df)) == (columns, to_multiset(rows))


def test_skewed_buckets_in_small_blocks_match_brute_force(any_spark, tiny_batches):
    variants = [
        replace_random_words(generate_text(120, "cloud"), 0.02 + n % 5 / 100, n)
        for n in range(150)
    ]
    overlap_chain = [make_word_sequence(4 * n, 4 * n + 50) for n in range(30)]
    boilerplate = [
        f"{generate_text(60, 'footer')} {generate_text(4 + n % 12, n)}"
        for n in range(60)
    ]
    edge_cases = [
        make_word_sequence(0, 11, "a"),
        make_word_sequence(0, 9, "A"),
        make_word_sequence(0, 101, "b"),
        make_word_sequence(0, 80, "b"),
    ]
    edge_cases += ["One", "É", "é", "x x x", "x x"]
    texts = variants + overlap_chain + boilerplate + edge_cases + [variants[0]] * 40
    rows = [
        (1000 + n * 37 % len(texts), text) for n, text in enumerate(texts)
    ] + EDGE_CASE_ROWS
    groups_df = near_duplicate_groups(
        documents(any_spark, rows, "node", "digest", "group"),
        BIGRAM_MINHASH,
        block_shingles=12_000,
    )
    assert to_multiset(groups_df) == to_multiset(reference_duplicate_groups(rows, 2))


def test_keeps_exactly_one_row_per_duplicate_group(spark):
    text = generate_text(300, 1)
    other_text = generate_text(300, 2)
    expected = [(3, text + " more"), (None, other_text), (8, None), (9, None), (10, "")]
    rows = [
        *expected,
        (3, text + " more"),
        (5, text),
        (None, text),
        (None, other_text),
        (9, None),
    ]
    deduplicated_df = drop_near_duplicates(documents(spark, rows, "row_key", "a.b"))
    assert deduplicated_df.columns == ["doc_id", "text", "row_key", "a.b"]
    assert to_multiset(deduplicated_df.select("doc_id", "text")) == to_multiset(
        expected
    )


def compared(n_common, n_pairs):
    """Count the pairs that share an LSH band and those that pass pruning, using word sets with a union size of 100."""
    minhash = MinHash(shingle_words=1)
    n_exclusive = (100 - n_common) // 2
    texts = [
        make_word_sequence(start, start + 100 - n_exclusive, f"p{pair}w")
        for pair in range(n_pairs)
        for start in (0, n_exclusive)
    ]
    shingle_sets = minhash.shingle_sets(pa.array(texts))
    bands = minhash.band_keys(*shingle_sets)
    signatures = minhash.signatures(*shingle_sets)
    n_unpruned = sum(
        len(minhash.survivors(signatures, i, np.array([i + 1])))
        for i in range(0, len(texts), 2)
    )
    return (bands[::2] == bands[1::2]).any(axis=1).sum(), n_unpruned


def test_pairs_at_threshold_are_neither_missed_nor_pruned():
    assert compared(n_common=80, n_pairs=3000) == (3000, 3000)


def test_dissimilar_candidates_are_pruned():
    n_candidates, n_unpruned = compared(n_common=50, n_pairs=1000)
    assert n_candidates > 200
    assert n_unpruned == 0


def test_lower_miss_probability_uses_more_bands_and_prunes_less():
    low_recall = MinHash(miss_probability=0.01)
    high_recall = MinHash(miss_probability=1e-8)
    assert low_recall.n_bands < high_recall.n_bands
    assert all(np.greater(low_recall.least_matches, high_recall.least_matches))
    with pytest.raises(ValueError, match="between 0 and 1"):
        MinHash(miss_probability=0)


def test_empty_table(spark, no_documents_dir):
    assert near_duplicates(spark, no_documents_dir).collect() == []
