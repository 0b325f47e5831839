"""Tests for toxicity training and scoring. All abusive texts are synthetic."""

import pickle
import random

import numpy as np
import pyarrow as pa
import pytest

from rowtrail.llm.label_model import LabelModel
from rowtrail.llm.queries import IS_HELD_OUT, toxicity_scores
from rowtrail.llm.text_classifier import _curvature
from rowtrail.llm.toxic_language import PATTERNS
from rowtrail.llm.toxicity import _match_patterns, train_toxicity
from rowtrail.llm.words import hash_ranges
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, stored, table
from tests.support import to_multiset

INSULTS = "idiot moron scum vermin worthless pathetic bastard abruti".split()
SLANG = [f"grolk{suffix}" for suffix in "a en is ur ot im".split()]


def generate_text_with_terms(seed, vocabulary):
    return f"{generate_text(60, seed)} {' '.join(random.Random(seed).choices(vocabulary, k=4))} {generate_text(40, -seed)}"


def labels(spark, rows):
    return spark.createDataFrame(table(rows, doc_id="int64", toxic="int32"))


def score_texts(model, spark, texts):
    return [
        row.score
        for row in model.score(documents(spark, list(enumerate(texts))))
        .orderBy("doc_id")
        .collect()
    ]


@pytest.fixture(scope="module")
def slang_model(spark):
    """Train a model on terms missing from the built-in lexicons, plus edge-case rows and labels."""
    rows = [
        (n, generate_text_with_terms(n, SLANG) if n % 5 == 0 else generate_text(100, n))
        for n in range(1, 400)
    ]
    label_rows = [
        *((n, int(n % 5 == 0)) for n in range(1, 120)),
        (None, 1),
        (7, None),
        (5, 0),
        (5, 1),
        (10**9, 1),
    ]
    return train_toxicity(
        documents(spark, rows + EDGE_CASE_ROWS, "known", "key", "terms", "toxic"),
        labels(spark, label_rows),
    )


def test_label_model_recovers_accuracies_and_correlated_voter_without_labels():
    rng = np.random.default_rng(0)
    true_labels = rng.random(20_000) < 0.2
    rates = np.where(
        true_labels[:, None], [0.9, 0.7, 0.6, 0.8, 0.5], [0.01, 0.03, 0.02, 0.05, 0.15]
    )
    votes = rng.random(rates.shape) < rates
    votes = np.column_stack(
        [votes, votes[:, 4] ^ (rng.random(len(true_labels)) < 0.01)]
    )
    unique_votes, counts = np.unique(votes, axis=0, return_counts=True)
    model = LabelModel.fit(unique_votes, counts, np.full(len(counts), np.nan))
    assert model.accuracies == pytest.approx(
        [true_labels[vote_mask].mean() for vote_mask in votes.T], abs=0.03
    )
    assert model.correlations[4, 5] > 0.9 > 0.05 > abs(model.correlations[0, 1])
    assert model.parents.tolist() == [-1, -1, -1, -1, -1, 4]
    assert model.posterior(np.array([[False] * 4 + [True] * 2]))[0] < 0.05


def test_held_out_recall_and_false_positive_rate(spark, medium_dir):
    label_by_id = dict(stored(medium_dir, "labels", "doc_id", "toxic"))
    held_out = [
        row
        for row in toxicity_scores(spark, medium_dir).collect()
        if row.held_out and row.doc_id in label_by_id
    ]
    assert (
        np.mean([row.predicted for row in held_out if label_by_id[row.doc_id]]) >= 0.8
    )
    assert (
        np.mean([row.predicted for row in held_out if not label_by_id[row.doc_id]])
        <= 0.02
    )


def test_held_out_labels_and_extra_columns_do_not_leak_into_scores(
    spark, sample_dir, tmp_path
):
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet")
    flipped_df = labels_df.selectExpr(
        "doc_id", f"if({IS_HELD_OUT}, 1 - toxic, toxic) AS toxic"
    )
    flipped_df.write.parquet(f"{tmp_path}/labels.parquet")
    text_df = spark.read.parquet(f"{sample_dir}/documents.parquet").select(
        "doc_id", "text"
    )
    text_df.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    assert to_multiset(toxicity_scores(spark, str(tmp_path))) == to_multiset(
        toxicity_scores(spark, sample_dir)
    )


def test_mined_terms_generalize_to_unseen_word_forms(slang_model, spark):
    assert slang_model.voters.lexicons["mined_0"] == [b"grolk*"]
    toxic_score, clean_score = score_texts(
        slang_model,
        spark,
        [
            generate_text_with_terms(1000, ["GROLKAZZ!", "grolkovy"]),
            generate_text(100, 1000),
        ],
    )
    assert toxic_score > 0.9 > 0.1 > clean_score


def test_classifier_learns_words_outside_mined_candidates(spark):
    distractor_text = " ".join(f"w{n:04}" for n in range(2100))
    rows = [
        (
            n,
            (
                f"{distractor_text} {generate_text(10, n)}"
                if n < 30
                else generate_text_with_terms(n, SLANG)
            ),
        )
        for n in range(55)
    ]
    rows += [(n, generate_text(100, n)) for n in range(55, 300)]
    model = train_toxicity(
        documents(spark, rows), labels(spark, [(n, int(n < 55)) for n, _ in rows])
    )
    assert not any(term.startswith(b"gro") for term in model.voters.table.terms)
    toxic_score, clean_score = score_texts(
        model, spark, [generate_text_with_terms(1000, SLANG), generate_text(100, 1000)]
    )
    assert toxic_score > 0.7 > 0.1 > clean_score


def test_pattern_features_generalize_to_unseen_phrases(spark):
    rows = [
        (n, f"{generate_text(100, n)} {'they deserve to die' if n % 5 == 0 else ''}")
        for n in range(300)
    ]
    rows += [
        (n, f"{generate_text(100, n)} to die they deserve") for n in range(301, 601, 5)
    ]
    model = train_toxicity(
        documents(spark, rows), labels(spark, [(n, int(n % 5 == 0)) for n, _ in rows])
    )
    toxic_score, clean_score = score_texts(
        model,
        spark,
        [f"{generate_text(100, 1000)} kill yourself", generate_text(100, 1000)],
    )
    assert toxic_score > 0.7 > 0.1 > clean_score


def test_distributed_fit_matches_local_fit(spark, monkeypatch):
    docs_df = documents(
        spark,
        [
            (
                n,
                (
                    generate_text_with_terms(n, INSULTS)
                    if n % 5 == 0
                    else generate_text(100, n)
                ),
            )
            for n in range(1, 40)
        ],
    )
    local_model = train_toxicity(docs_df, labels(spark, []))
    monkeypatch.setattr("rowtrail.llm.text_classifier._LOCAL_BYTES", 0)
    monkeypatch.setattr("rowtrail.llm.text_classifier._BLOCK_BYTES", 5000)
    assert np.array_equal(
        train_toxicity(docs_df, labels(spark, [])).classifier.weights,
        local_model.classifier.weights,
    )


def test_weights_are_independent_of_block_grouping(spark, monkeypatch):
    docs_df = documents(
        spark,
        [
            (
                n,
                (
                    generate_text_with_terms(n, INSULTS)
                    if n % 5 == 0
                    else generate_text(100, n)
                ),
            )
            for n in range(1, 40)
        ]
        + EDGE_CASE_ROWS,
    )
    baseline_model = train_toxicity(docs_df, labels(spark, []))
    monkeypatch.setattr("rowtrail.llm.text_classifier._BLOCK_BYTES", 1000)
    monkeypatch.setattr("rowtrail.llm.text_classifier._GROUP_BYTES", 10_000)
    assert np.array_equal(
        train_toxicity(docs_df, labels(spark, [])).classifier.weights,
        baseline_model.classifier.weights,
    )


def test_training_pass_does_not_scan_every_word_occurrence(spark, monkeypatch):
    serialized_sizes = []

    def curvature_spy(features, targets, weights):
        serialized_sizes.append(len(pickle.dumps(features)))
        return _curvature(features, targets, weights)

    monkeypatch.setattr("rowtrail.llm.text_classifier._curvature", curvature_spy)
    texts = [
        f"{generate_text_with_terms(n, INSULTS) if n % 5 == 0 else generate_text(100, n)} "
        * 50
        for n in range(40)
    ]
    train_toxicity(documents(spark, list(enumerate(texts))), labels(spark, []))
    assert 0 < sum(serialized_sizes) < sum(len(text.split()) for text in texts)


def test_repeated_word_is_stemmed_once(slang_model, monkeypatch):
    stem_counts = []

    def hash_ranges_spy(data, starts, sizes, seed):
        stem_counts.append(len(starts) * seed)
        return hash_ranges(data, starts, sizes, seed)

    monkeypatch.setattr("rowtrail.llm.terms.hash_ranges", hash_ranges_spy)
    slang_model.voters.features(pa.array(["incomprehensible " * 1000] * 10))
    assert 0 < sum(stem_counts) < 1000


def test_patterns_match_expected_texts_with_per_pattern_case_sensitivity():
    expected = {
        "": [],
        "You are such an IDIOT": ["name_calling"],
        "stop that now!!": [],
        "STOP THAT NOW!!": ["shouting"],
        "Shut up, or I will hurt you": ["dismissal", "threat"],
        "oh sh*t": ["masked_profanity"],
    }
    flags = _match_patterns(pa.array(list(expected)))
    assert [
        [name for name, flag in zip(PATTERNS, row) if flag] for row in flags
    ] == list(expected.values())


def test_trains_on_built_in_voters_without_labels(spark):
    rows = [
        (
            n,
            (
                generate_text_with_terms(n, INSULTS)
                if n % 5 == 0
                else generate_text(100, n)
            ),
        )
        for n in range(1, 300)
    ]
    model = train_toxicity(documents(spark, rows), labels(spark, []))
    toxic_score, clean_score = score_texts(
        model,
        spark,
        [generate_text_with_terms(1000, INSULTS), generate_text(100, 1000)],
    )
    assert toxic_score > 0.9 > 0.1 > clean_score


def test_edge_case_rows_score_low_and_keep_their_columns(slang_model, spark):
    docs_df = documents(spark, EDGE_CASE_ROWS, "score")
    assert [0 < row.score < 0.1 for row in slang_model.score(docs_df).collect()] == [
        True
    ] * len(EDGE_CASE_ROWS)
    assert to_multiset(slang_model.drop_toxic(docs_df)) == to_multiset(docs_df)


def test_model_trained_on_empty_input_flags_no_documents(spark):
    model = train_toxicity(documents(spark, []), labels(spark, []))
    assert model.score(documents(spark, [])).collect() == []
    assert max(score_texts(model, spark, ["idiot", None])) < 0.7
