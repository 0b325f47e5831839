import hashlib
from collections import Counter

import numpy as np
import pytest

from rowtrail.llm.expected import SUBSTRING_DEDUP_SQL
from rowtrail.llm.queries import substring_dedup
from rowtrail.llm.substrings import estimate_repeats, remove_repeated_passages
from tests.llm.corpus import documents, generate_text, split_into_words
from tests.support import to_multiset, run_sql


def reference_substring_dedup(rows, window_size):
    """Yield each row's ID, original word count and the words remaining after deduplication."""
    word_lists = [split_into_words(text) for _, text in rows]
    windows = [
        [
            " ".join(words[start : start + window_size])
            for start in range(len(words) - window_size + 1)
        ]
        for words in word_lists
    ]
    window_counts = Counter(window for doc_windows in windows for window in doc_windows)
    for (doc_id, _), words, doc_windows in zip(rows, word_lists, windows):
        removed_positions = {
            start + offset
            for start, window in enumerate(doc_windows)
            if window_counts[window] > 1
            for offset in range(window_size)
        }
        yield doc_id, len(words), [
            word for i, word in enumerate(words) if i not in removed_positions
        ]


def test_job_matches_reference_sql(spark, sample_dir):
    result_df = substring_dedup(spark, sample_dir)
    columns, rows = run_sql(sample_dir, SUBSTRING_DEDUP_SQL)
    assert (result_df.columns, to_multiset(result_df)) == (columns, to_multiset(rows))


def test_job_matches_brute_force_on_edge_cases(spark, mixed_dir, mixed_rows):
    expected = [
        (
            doc_id,
            n_words,
            n_words - len(remaining_words),
            hashlib.sha256(" ".join(remaining_words).encode()).hexdigest(),
        )
        for doc_id, n_words, remaining_words in reference_substring_dedup(
            mixed_rows, 35
        )
    ]
    assert to_multiset(substring_dedup(spark, mixed_dir)) == to_multiset(expected)


@pytest.mark.parametrize("cells_per_window", [4, 0.001])
def test_saturated_sketch_and_small_blocks_do_not_affect_result(
    spark, cells_per_window
):
    rows = [
        (
            n,
            f"{generate_text(30, n)} {generate_text(12, 'common') if n % 3 else generate_text(9, n // 6)}",
        )
        for n in range(150)
    ]
    deduplicated_df = remove_repeated_passages(
        documents(spark, rows), 8, block_bytes=1000, cells_per_window=cells_per_window
    )
    actual = sorted(
        (row.doc_id, row.n_words, split_into_words(row.text))
        for row in deduplicated_df.collect()
    )
    assert actual == list(reference_substring_dedup(rows, 8))


def test_preserves_whitespace_and_matches_windows_on_original_text(spark):
    rows = [
        (1, " p q\na b c r\n\ns "),
        (2, "a  b\tc"),
        (3, "p q r"),
        (4, "x x x x y"),
        (5, "a b"),
        (6, None),
    ]
    deduplicated_df = remove_repeated_passages(
        documents(spark, rows, "block", "copies", "n_words"), 3
    )
    expected = [
        (1, " p q\nr\n\ns ", 7, 3),
        (2, "", 3, 3),
        (3, "p q r", 3, 0),
        (4, "y", 5, 4),
        (5, "a b", 2, 0),
    ]
    assert to_multiset(deduplicated_df) == to_multiset([*expected, (6, "", 0, 0)])


def test_sketch_has_no_false_negatives_and_few_false_positives():
    keys = (
        np.random.default_rng(0).choice(2**32, 50_000, replace=False).astype(np.uint32)
    )
    keys[:1000] = keys[1000:2000]
    flagged = estimate_repeats(
        keys, twice=np.arange(len(keys)) == 2000, width=4 * len(keys)
    )
    assert flagged[:2001].all()
    assert flagged[2001:].mean() < 0.02


def test_empty_table(spark, no_documents_dir):
    assert substring_dedup(spark, no_documents_dir).collect() == []
