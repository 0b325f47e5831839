import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from rowtrail.llm.decontamination import ItemIndex, LeakRule, drop_leaks, find_leaks
from rowtrail.llm.queries import benchmark_leaks
from rowtrail.llm.simhash import BitCounts, HammingIndex
from rowtrail.llm.words import generate_hash_constants
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    benchmark,
    documents,
    replace_random_words,
    generate_text,
    stored,
    split_into_words,
)
from tests.support import to_multiset


def shingles(text):
    words = re.findall(r"[^\W_]+", text.lower())
    return list(zip(*(words[offset:] for offset in range(5))))


def reference_leaks(rows, items):
    """Yield ``(doc_id, item_id)`` pairs where an item-sized window contains at least 80% of the item's shingles."""
    shingles_by_item = {item_id: shingles(text) for item_id, text in items}
    for doc_id, text in rows:
        doc_shingles = shingles(text)
        for item_id, item_shingles in shingles_by_item.items():
            starts = (
                range(len(doc_shingles))
                if set(item_shingles).intersection(doc_shingles)
                else ()
            )
            if any(
                5
                * len(
                    set(item_shingles)
                    & set(doc_shingles[start : start + len(item_shingles)])
                )
                >= 4 * len(set(item_shingles))
                for start in starts
            ):
                yield doc_id, item_id


@pytest.mark.parametrize("width", [1, 9, 255, 301])
def test_sliding_simhash_matches_bitwise_majority(width):
    features = np.concatenate(
        [generate_hash_constants(400, seed=1), np.full(400, 2**64 - 1, np.uint64)]
    )
    bits = np.unpackbits(features.view(np.uint8)).reshape(-1, 64)
    majority_bits = [
        2 * bits[start : start + width].sum(axis=0) > width
        for start in range(len(features) - width + 1)
    ]
    assert (
        BitCounts(features, width).sliding(width).tolist()
        == np.packbits(majority_bits).view(np.uint64).tolist()
    )


@pytest.mark.parametrize("radius", [0, 3, 4, 11, 13])
def test_hamming_radius_search_matches_brute_force(radius):
    rng = random.Random(radius)
    fingerprints = generate_hash_constants(100, seed=2)
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 16)))
        for _ in range(5000)
    ]
    queries = np.resize(fingerprints, len(flip_masks)) ^ np.array(flip_masks, np.uint64)
    expected = np.nonzero(np.bitwise_count(queries[:, None] ^ fingerprints) <= radius)
    assert set(zip(*HammingIndex(fingerprints, radius).search(queries))) == set(
        zip(*expected)
    )


def test_job_matches_brute_force(spark, medium_dir):
    rows = stored(medium_dir, "documents", "doc_id", "text")
    items = stored(medium_dir, "benchmark", "item_id", "text")
    report = benchmark_leaks(spark, medium_dir).collect()
    actual = {
        (row.doc_id, int(item_id))
        for row in report
        if row.contaminated
        for item_id in row.item_ids.split(",")
    }
    assert len(report) == len(rows)
    assert actual == set(reference_leaks(rows, items)) != set()


def test_reports_offsets_of_verbatim_items_of_any_length():
    items = [
        (n, f"q{n} {generate_text(n - 1, n)}".strip(" ,."))
        for n in [*range(1, 70), 300, 700]
    ]
    texts = [
        f"{generate_text(n * 40, -n)}\n“{text.upper()}” {generate_text(n % 3, 0)}"
        for n, text in items
    ]
    for (n, item), text, leaks in zip(
        items, texts, ItemIndex(items, {}, LeakRule()).search(pa.array(texts))
    ):
        assert [
            (item_id, containment, text[start:end])
            for item_id, containment, start, end in leaks
        ] == [(n, 1, item.upper())]


def test_high_recall_on_edited_and_truncated_copies():
    items = [(n, generate_text(30 + n % 60, f"item {n}")) for n in range(300)]
    edited = [
        f"{generate_text(50, n)} {replace_random_words(text, 0.02, n)} {generate_text(50, -n)}"
        for n, text in items
    ]
    truncated = [" ".join(split_into_words(text)[2:-2]) for _, text in items]
    leaks = ItemIndex(items, {}, LeakRule()).search(pa.array(edited + truncated))
    actual = {
        (doc_id, leak[0])
        for doc_id, doc_leaks in enumerate(leaks)
        for leak in doc_leaks
    }
    expected = set(reference_leaks(enumerate(edited + truncated), items))
    assert actual <= expected
    assert len(actual) >= 0.97 * len(expected) > 400


def make_borderline_copy(text, edit):
    """Return a copy with as many shingles changed as the threshold allows for the given edit type."""
    words = split_into_words(text)
    shingle_budget = (len(words) - 4) // 5
    replaced_positions = {
        "clause": range(10, 10 + shingle_budget - 4),
        "end": range(len(words) - shingle_budget, len(words)),
        "scattered": range(10, 10 + shingle_budget // 5 * 10, 10),
    }[edit]
    return " ".join(
        f"x{i}" if i in replaced_positions else word for i, word in enumerate(words)
    )


@pytest.mark.parametrize("edit", ["clause", "end", "scattered"])
def test_detects_all_embedded_copies_at_threshold(edit):
    items = [(n, generate_text(30 + n % 71, f"item {n}")) for n in range(284)]
    texts = [
        f"{generate_text(50, n)} {make_borderline_copy(text, edit)} {generate_text(50, -n)}"
        for n, text in items
    ]
    leaks = ItemIndex(items, {}, LeakRule()).search(pa.array(texts))
    actual = {
        (doc_id, leak[0])
        for doc_id, doc_leaks in enumerate(leaks)
        for leak in doc_leaks
    }
    assert len(actual) == len(items)
    assert actual == set(reference_leaks(enumerate(texts), items))


@pytest.mark.parametrize("threshold", [0.4, 0.8, 1.0])
def test_best_windows_match_brute_force_with_repeated_and_shared_shingles(
    spark, threshold
):
    def get_ngrams(words, item):
        return set(zip(*(words[offset:] for offset in range(min(3, len(item))))))

    rng = random.Random(0)
    items, texts = (
        [rng.choices("abcd", k=rng.randint(1, max_words)) for _ in range(40)]
        for max_words in (16, 90)
    )
    ngram_counts = Counter(ngram for item in items for ngram in get_ngrams(item, item))
    expected = []
    for item_id, item in enumerate(items):
        item_ngrams = get_ngrams(item, item)
        for doc_id, text in enumerate(texts):
            windows = [
                text[start : start + len(item)]
                for start in range(max(1, len(text) - len(item) + 1))
            ]
            scores = [
                math.fsum(
                    1 / ngram_counts[ngram]
                    for ngram in item_ngrams & get_ngrams(window, item)
                )
                for window in windows
            ]
            containment, start = max(scores) / math.fsum(
                1 / ngram_counts[ngram] for ngram in item_ngrams
            ), scores.index(max(scores))
            if containment > threshold - 1e-12:
                expected.append(
                    (
                        doc_id,
                        item_id,
                        containment,
                        2 * start,
                        2 * (start + len(windows[start])) - 1,
                    )
                )
    rows, item_rows = (
        list(enumerate(map(" ".join, word_lists))) for word_lists in (texts, items)
    )
    leaks_df = find_leaks(
        documents(spark, rows), benchmark(spark, item_rows), LeakRule(3, threshold)
    )
    assert to_multiset(leaks_df.selectExpr("doc_id", "inline(leaks)")) == to_multiset(
        expected
    )


@pytest.mark.parametrize("block_bytes", [10**6, 3000])
def test_shared_template_alone_is_not_flagged(spark, block_bytes):
    template = generate_text(60, "template")
    items_df = benchmark(
        spark, [(n, f"{template} {generate_text(8, n)}") for n in range(10)]
    )
    rows = [(n, f"{template} {generate_text(8, n)}") for n in range(5, 15)]
    leaks_df = find_leaks(documents(spark, rows), items_df, block_bytes=block_bytes)
    assert to_multiset(
        leaks_df.selectExpr("doc_id", "explode(leaks.item_id)")
    ) == to_multiset((n, n) for n in range(5, 10))


def test_handles_edge_case_documents_and_items(spark):
    leaked_text = generate_text(20, "twice")
    items_df = benchmark(
        spark,
        [
            (1, leaked_text),
            (1, leaked_text),
            (None, leaked_text),
            (2, None),
            (3, ""),
            (4, "?!"),
        ],
    )
    docs_df = documents(spark, EDGE_CASE_ROWS, "leaks", "block")
    leaks_df = find_leaks(docs_df, items_df).selectExpr(
        "doc_id", "explode(leaks.item_id)"
    )
    assert to_multiset(leaks_df) == to_multiset([(900, 1), (900, None)] * 2)
    assert to_multiset(drop_leaks(docs_df, items_df)) == to_multiset(
        docs_df.filter("doc_id IS DISTINCT FROM 900")
    )


def test_empty_tables(spark):
    assert (
        find_leaks(documents(spark, []), benchmark(spark, [(1, "a b")])).collect() == []
    )
    assert (
        find_leaks(documents(spark, [(1, "a b")]), benchmark(spark, [])).first().leaks
        == []
    )
