"""Score toxicity with a classifier trained by weak supervision (Ratner et al., 2016).

1. The labeling functions are built-in lexicons and patterns, plus lexicons mined from any available labels.
2. They vote on every document, and a `LabelModel` estimates each one's reliability from the vote counts.
3. Its posteriors label a sample of the corpus, which is used to train a linear classifier on hashed
   words and stems and on pattern matches.

Scoring uses only that classifier, with the text as its only input. Only samples of the corpus are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, xxhash64

from rowtrail.llm.arrays import to_list_array, parent_indices, value_offsets
from rowtrail.llm.label_model import LabelModel
from rowtrail.llm.logistic import SparseRows
from rowtrail.llm.tasks import (
    add_computed_columns,
    bounded_sample,
    map_batches,
    iter_row_slices,
    small_batches,
    sanitize_text,
)
from rowtrail.llm.terms import (
    HashedTerms,
    TermTable,
    Vocabulary,
    term_statistics,
    prune_redundant_stems,
)
from rowtrail.llm.text_classifier import TextClassifier, TextFeatures
from rowtrail.llm.toxic_language import LEXICONS, PATTERNS
from rowtrail.llm.words import Words
from rowtrail.operators.frames import aggregate, temp_column_name
from rowtrail.sources.scratch import Intermediate, materialize

TOXICITY_THRESHOLD = 0.7
N_CANDIDATE_TERMS = 2048
N_MINED_LEXICONS = 4
_L2_PENALTY = 0.1
# Scaled-down features need larger weights, so individual terms are regularized more strongly than their total.
_TERM_SCALE = 0.3
_EVIDENCE_SCHEMA = (
    "n_words int, terms array<int>, counts array<int>, patterns array<boolean>"
)
_ANY_PATTERN = "|".join(f"(?:{pattern})" for pattern in PATTERNS.values())


@dataclass(frozen=True)
class LabelingFunctions:
    """Each lexicon and pattern votes on any match. Two more functions vote on overall lexicon count and density."""

    table: TermTable
    lexicons: Mapping[str, Sequence[bytes]]

    @property
    def names(self) -> list[str]:
        return [*self.lexicons, "several_words", "dense_words", *PATTERNS]

    def vote(self, evidence: pa.RecordBatch | pa.Table) -> np.ndarray:
        counts = _term_counts(evidence, self.table)
        n_matches = counts @ self._is_listed[:, None]
        min_matches = _min_lexicon_matches(evidence["n_words"].to_numpy())[:, None]
        pattern_flags = (
            pc.list_flatten(evidence["patterns"])
            .to_numpy(zero_copy_only=False)
            .reshape(-1, len(PATTERNS))
        )
        return np.hstack(
            [
                counts @ self._members > 0,
                n_matches > 1,
                n_matches >= min_matches,
                pattern_flags,
            ]
        )

    def features(self, texts: pa.Array) -> TextFeatures:
        """Extract word and stem counts, a flag per pattern, and the total number of lexicon and pattern matches.

        The total lets rare words and patterns share a weight with the others. Counts are only partially normalized
        by length, since a pure rate would dilute matches in long texts.
        """
        vocabulary = Vocabulary(Words.folded(texts))
        pattern_flags = _match_patterns(texts)
        n_matches = (self.table.count(vocabulary) @ self._is_listed[:, None])[
            :, 0
        ] + pattern_flags.sum(axis=1)
        length_norm = (1 + vocabulary.words.counts / 100) ** -0.75
        dense_features = np.column_stack([n_matches * length_norm, pattern_flags])
        return TextFeatures(
            HashedTerms(vocabulary), length_norm * _TERM_SCALE, dense_features
        )

    @cached_property
    def _members(self) -> np.ndarray:
        return np.stack(
            [self.table.members(lexicon) for lexicon in self.lexicons.values()], axis=1
        )

    @cached_property
    def _is_listed(self) -> np.ndarray:
        return self._members.any(axis=1)


@dataclass(frozen=True)
class ToxicityModel:
    """A trained classifier, with the labeling functions and label model used to train it."""

    voters: LabelingFunctions
    label_model: LabelModel
    classifier: TextClassifier

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a ``score`` column with the probability that the text as a whole is toxic.

        A null or empty text scores the same as one with no predictive terms. Rows are scored independently.
        """
        return add_computed_columns(docs, "score double", self._score)

    def drop_toxic(
        self, docs: DataFrame, threshold: float = TOXICITY_THRESHOLD
    ) -> DataFrame:
        """Return the rows that score below ``threshold``, preserving the input schema."""
        score_col = temp_column_name()
        return (
            add_computed_columns(docs, f"{score_col} double", self._score)
            .filter(col(score_col) < threshold)
            .drop(score_col)
        )

    def _score(self, texts: pa.Array) -> list[np.ndarray]:
        return [self.classifier.probabilities(texts)]


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled: int = 30_000,
    max_training: int = 100_000,
    max_candidates: int = N_CANDIDATE_TERMS,
) -> ToxicityModel:
    """Train a toxicity model on ``docs``. ``labels`` (``doc_id``, ``toxic``) may be sparse or empty.

    Lexicons are mined from at most ``max_labelled`` labeled documents, and the classifier is trained on those plus at
    most ``max_training`` more, both sampled by hash. Mining considers only the ``max_candidates`` most predictive
    terms; the classifier still uses every word and stem.

    Labels with a null id or value are ignored, and conflicting labels resolve to toxic. Texts are deduplicated
    for mining and training. A model trained on no documents classifies nothing as toxic.
    """
    resolved_labels_df = aggregate(
        labels.dropna(subset=["doc_id", "toxic"]),
        ["doc_id"],
        known="max(boolean(toxic))",
    )
    sampled_labels_df = materialize(
        bounded_sample(resolved_labels_df, "doc_id", max_labelled)
    )
    texts = (
        docs.select("doc_id", sanitize_text().alias("text"))
        .join(broadcast(sampled_labels_df), "doc_id", "left")
        .drop("doc_id")
    )

    seed_lexicons = {name: words.encode().split() for name, words in LEXICONS.items()}
    with small_batches(docs.sparkSession):
        table = TermTable(
            chain(
                _select_predictive_terms(texts, max_candidates), *seed_lexicons.values()
            )
        )
        annotated_df = add_computed_columns(
            texts.withColumn("key", xxhash64("text")),
            _EVIDENCE_SCHEMA,
            partial(_extract_evidence, table=table),
        )
        evidence_df = materialize(annotated_df.drop("text"))

    labeled_df = bounded_sample(
        evidence_df.filter("known IS NOT NULL"), "key", max_labelled
    )
    mined_terms = _mine_lexicon(labeled_df.toArrow(), table)
    labeling_fns = LabelingFunctions(
        table,
        seed_lexicons
        | {
            f"mined_{i}": mined_terms[i::N_MINED_LEXICONS]
            for i in range(N_MINED_LEXICONS)
        },
    )
    label_model = _fit_label_model(evidence_df, labeling_fns)
    training_df = labeled_df.unionByName(
        bounded_sample(evidence_df, "key", max_training)
    )
    return ToxicityModel(
        labeling_fns,
        label_model,
        _fit_classifier(texts, training_df, labeling_fns, label_model),
    )


def _select_predictive_terms(texts: DataFrame, max_terms: int) -> list[bytes]:
    """Return the most statistically significant words and stems that at least double the odds of toxicity."""

    def count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for row_slice in iter_row_slices(value_offsets(batch["text"])):
                yield term_statistics(
                    Words.folded(batch["text"][row_slice]),
                    _extract_labels(batch[row_slice]) == 1,
                )

    deduplicated_df = aggregate(
        texts.filter("known IS NOT NULL"), ["text"], known="max(known)"
    )
    labeled = Intermediate(
        deduplicated_df, rate="(count_if(known) + 0.5D) / (count(*) + 1)"
    )
    base_rate = labeled.totals["rate"]
    partial_counts_df = map_batches(
        labeled.rows, "term binary, n long, n_toxic long, n_uses long", count_terms
    )
    counts_df = aggregate(
        partial_counts_df,
        ["term"],
        n="sum(n)",
        n_toxic="sum(n_toxic)",
        n_uses="sum(n_uses)",
    )
    predictive_df = counts_df.filter(
        f"n_toxic >= greatest(2, n * {2 * base_rate / (1 + base_rate)}D)"
    )
    top_terms = (
        predictive_df.orderBy(expr(f"(n * {base_rate}D - n_toxic) / sqrt(n)"), "term")
        .limit(max_terms)
        .collect()
    )
    labeled.discard()
    return prune_redundant_stems({bytes(row.term): row.n_uses for row in top_terms})


def _extract_evidence(texts: pa.Array, table: TermTable) -> tuple:
    words = Words.folded(texts)
    counts = table.count(Vocabulary(words))
    offsets = np.searchsorted(counts.rows, np.arange(len(texts) + 1))
    pattern_flags = to_list_array(
        _match_patterns(texts).ravel(), np.arange(len(texts) + 1) * len(PATTERNS)
    )
    return (
        words.counts,
        to_list_array(counts.columns, offsets),
        to_list_array(counts.values, offsets),
        pattern_flags,
    )


def _match_patterns(texts: pa.Array) -> np.ndarray:
    """Return a match flag per text and pattern. Most texts match nothing, so prefilter with one combined regex."""
    has_match = pc.match_substring_regex(texts, _ANY_PATTERN).to_numpy(
        zero_copy_only=False
    )
    candidates = texts.filter(has_match)
    flags = np.zeros((len(texts), len(PATTERNS)), bool)
    for i, pattern in enumerate(PATTERNS.values()):
        flags[has_match, i] = pc.match_substring_regex(candidates, pattern).to_numpy(
            zero_copy_only=False
        )
    return flags


def _mine_lexicon(labeled: pa.Table, table: TermTable) -> list[bytes]:
    """Greedily select terms while the marginal gain (toxic texts covered minus clean texts matched) exceeds one.

    A toxic text's uncovered weight halves per `_min_lexicon_matches` matches. Each word counts toward only one term.
    """
    counts, source_indices = table.with_stems(_term_counts(labeled, table))
    is_toxic = _extract_labels(labeled) == 1
    match_ratios = (
        counts.values / _min_lexicon_matches(labeled["n_words"].to_numpy())[counts.rows]
    )
    pair_keys, pair_indices = np.unique(
        counts.rows * len(table.terms) + counts.columns, return_inverse=True
    )
    text_indices, term_indices = np.divmod(pair_keys, len(table.terms))
    uncovered = np.ones(len(labeled))
    selected_terms = []
    while True:
        coverage = uncovered[text_indices] * (
            1 - 0.5 ** np.bincount(pair_indices, match_ratios, len(pair_keys))
        )
        gains = np.bincount(
            term_indices,
            np.where(is_toxic[text_indices], coverage, -coverage),
            len(table.terms),
        )
        best_index = gains.argmax()
        if gains[best_index] <= 1:
            return selected_terms
        selected_terms.append(table.terms[best_index])
        is_toxic_match = (term_indices == best_index) & is_toxic[text_indices]
        uncovered[text_indices[is_toxic_match]] -= coverage[is_toxic_match]
        match_ratios[
            np.isin(source_indices, source_indices[counts.columns == best_index])
        ] = 0


def _fit_label_model(
    evidence_df: DataFrame, labeling_fns: LabelingFunctions
) -> LabelModel:
    """Fit the label model on document counts per vote combination (at most 2**n for n labeling functions)."""
    bit_masks = 1 << np.arange(len(labeling_fns.names))

    def encode_votes(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        return (
            (labeling_fns.vote(batch) @ bit_masks, batch["known"]) for batch in batches
        )

    counts_df = (
        map_batches(evidence_df, "ballot long, known boolean", encode_votes)
        .groupBy("ballot", "known")
        .count()
    )
    counts = counts_df.toArrow().sort_by(
        [("ballot", "ascending"), ("known", "ascending")]
    )
    return LabelModel.fit(
        counts["ballot"].to_numpy()[:, None] & bit_masks > 0,
        counts["count"].to_numpy(),
        _extract_labels(counts),
    )


def _fit_classifier(
    texts: DataFrame,
    training_df: DataFrame,
    labeling_fns: LabelingFunctions,
    label_model: LabelModel,
) -> TextClassifier:
    def compute_posteriors(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        return (
            (
                batch["key"],
                batch["known"],
                label_model.posterior(labeling_fns.vote(batch)),
            )
            for batch in batches
        )

    posteriors_df = map_batches(
        training_df, "key long, known boolean, posterior double", compute_posteriors
    )
    targets_df = materialize(
        aggregate(
            posteriors_df, ["key"], target="nvl(double(max(known)), max(posterior))"
        )
    )
    examples_df = (
        texts.join(broadcast(targets_df), xxhash64("text") == col("key"))
        .select("text", "target")
        .distinct()
    )
    # Halve the penalty: one weight w replaces the per-class weights w/2 and -w/2, whose squares sum to w**2 / 2.
    return TextClassifier.fit(examples_df, labeling_fns.features, _L2_PENALTY / 2)


def _min_lexicon_matches(n_words: np.ndarray) -> np.ndarray:
    """Return the number of lexicon matches considered significant: one per 100 words, and at least two."""
    return np.maximum(2, n_words / 100)


def _term_counts(evidence: pa.RecordBatch | pa.Table, table: TermTable) -> SparseRows:
    terms, counts = (
        pc.list_flatten(evidence[name]).to_numpy() for name in ("terms", "counts")
    )
    rows = parent_indices(pc.list_value_length(evidence["terms"]).to_numpy())
    return SparseRows(rows, terms, counts, (len(evidence), len(table.terms)))


def _extract_labels(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    """Return the ground-truth labels as 0 or 1, with NaN for unlabeled rows."""
    return rows["known"].cast(pa.float64()).fill_null(np.nan).to_numpy()
