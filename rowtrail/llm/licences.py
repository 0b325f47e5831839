"""Detect licence notices by predicting each paragraph's licence family and confirming it with template matching.

The classifier is a logistic regression on binary word n-gram features. It is trained on rephrased and noisy
notices embedded in corpus paragraphs, against an ``unknown`` class of background paragraphs and hard
negatives. Its temperature and the bias of that class are then calibrated on a holdout set.
"""

from __future__ import annotations

import random
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    length,
    pmod,
    sort_array,
    split,
    when,
    xxhash64,
)

from rowtrail.llm.arrays import HashLookup, flag_run_starts
from rowtrail.llm.licence_notices import (
    NAMES,
    OTHER_NAMES,
    PHRASINGS,
    SENTENCES,
    VERSIONS,
)
from rowtrail.llm.logistic import LinearModel, SparseRows, log_softmax, minimize
from rowtrail.llm.tasks import add_computed_columns, bounded_sample, sanitize_text
from rowtrail.llm.words import Words, hash_windows

CLASSES = ("unknown", *sorted(NAMES.keys() | SENTENCES.keys()))
NOTICES_TYPE = "array<struct<family:string,probability:double,similarity:double,confirmed:boolean,start:int,end:int>>"
NGRAM_WORDS = (1, 2, 3)
_UNKNOWN_CLASS = 0
_EXAMPLES_PER_FAMILY = 160
_UNKNOWN_EXAMPLES = 1200
_HOLDOUT_INTERVAL = 4
_MAX_BACKGROUND_LENGTH = 4000
_L2_PENALTY = 0.1


class _Templates:
    """Fixed n-gram vocabulary built from the notices and hard negatives, plus each family's template bigrams."""

    def __init__(self) -> None:
        family_texts = [
            (*NAMES.get(family, ()), *SENTENCES.get(family, ())) for family in CLASSES
        ]
        versioned_names = [
            name + version
            for names in (*NAMES.values(), OTHER_NAMES)
            for name in names
            for version in VERSIONS
        ]
        words = _words(
            [
                *(text for texts in family_texts for text in texts),
                *versioned_names,
                *PHRASINGS,
            ]
        )
        self._lookup = HashLookup(
            np.unique(
                np.concatenate(
                    [hashes for _, hashes in _hash_ngrams(words, NGRAM_WORDS)]
                )
            )
        )
        self._pairs = [
            [self._set(text, [2]) for text in texts] for texts in family_texts
        ]
        self.features_of = [
            set().union(*(self._set(text, NGRAM_WORDS) for text in texts))
            for texts in family_texts
        ]

    def features(self, words: Words, sizes: Sequence[int] = NGRAM_WORDS) -> SparseRows:
        """Return a binary matrix of the in-vocabulary n-grams in each text, with entries sorted by row."""
        flat_indices = []
        for text_ids, hashes in _hash_ngrams(words, sizes):
            positions, columns = self._lookup.find(hashes)
            flat_indices.append(text_ids[positions] * len(self._lookup) + columns)
        sorted_indices = np.sort(np.concatenate(flat_indices))
        rows, columns = np.divmod(
            sorted_indices[flag_run_starts(sorted_indices)], len(self._lookup)
        )
        return SparseRows(
            rows, columns, np.ones(len(rows)), (len(words.counts), len(self._lookup))
        )

    def similarity(self, family: int, feature_ids: set[int]) -> float:
        """Return the fraction of a template's bigrams found in a paragraph, for the family's best-matching template."""
        return max(
            (
                len(bigrams & feature_ids) / len(bigrams)
                for bigrams in self._pairs[family]
            ),
            default=0.0,
        )

    def _set(self, text: str, sizes: Sequence[int]) -> set[int]:
        return set(self.features(_words([text]), sizes).columns.tolist())


@dataclass(frozen=True)
class LicenceScanner:
    """Licence detector. A family needs ``min_probability`` to be a candidate and ``min_similarity`` to be confirmed."""

    classifier: LinearModel
    min_probability: float = 0.3
    min_similarity: float = 0.8

    def scan(self, docs_df: DataFrame) -> DataFrame:
        """Add the columns ``notices`` (candidates from all paragraphs) and ``licences`` (sorted confirmed families).

        A paragraph ends at a blank line or at a line that ends a sentence, so line-wrapped notices are not split.
        Each notice has its paragraph's ``start`` and exclusive ``end`` in code points. A paragraph can yield several
        notices: after each candidate, that family's features are removed and the remainder is classified again.

        A null or empty text has no notices. Each row is scanned independently, regardless of its id.
        """
        scanned_df = add_computed_columns(
            docs_df, f"notices {NOTICES_TYPE}", lambda texts: [self.notices(texts)]
        )
        confirmed_families = F.filter("notices", lambda notice: notice["confirmed"])[
            "family"
        ]
        return scanned_df.withColumn(
            "licences", sort_array(array_distinct(confirmed_families))
        )

    def notices(self, texts: pa.Array) -> list[list[tuple]]:
        words = Words.folded(texts)
        paragraphs = replace(words, first=_paragraph_offsets(words))
        features = self._templates.features(paragraphs)
        offsets = np.searchsorted(features.rows, np.arange(features.shape[0] + 1))
        notices = [[] for _ in range(len(texts))]
        for paragraph in np.flatnonzero(
            self.classifier.logits(features).argmax(axis=1) != _UNKNOWN_CLASS
        ):
            start, stop = paragraphs.first[paragraph : paragraph + 2]
            feature_ids = set(
                features.columns[offsets[paragraph] : offsets[paragraph + 1]].tolist()
            )
            notices[words.text_of[start]] += [
                (*candidate, *words.span(start, stop - 1))
                for candidate in self._proposals(feature_ids)
            ]
        return notices

    def _proposals(self, feature_ids: set[int]) -> Iterator[tuple]:
        remaining_ids = feature_ids
        seen_classes = {_UNKNOWN_CLASS}
        while True:
            logits = (
                self.classifier.weights[sorted(remaining_ids)].sum(axis=0)
                + self.classifier.bias
            )
            family = int(logits.argmax())
            probability = float(np.exp(log_softmax(logits).max()))
            if family in seen_classes or probability < self.min_probability:
                return
            similarity = self._templates.similarity(family, feature_ids)
            yield CLASSES[
                family
            ], probability, similarity, similarity >= self.min_similarity
            remaining_ids = remaining_ids - self._templates.features_of[family]
            seen_classes = seen_classes | {family}

    @cached_property
    def _templates(self) -> _Templates:
        return _Templates()


def train_licence_scanner(
    docs_df: DataFrame, max_background: int = 1000, seed: int = 0
) -> LicenceScanner:
    """Train a scanner using one background paragraph from each of up to ``max_background`` hash-sampled documents.

    Paragraphs that are very long or resemble a template are excluded. ``docs_df`` may be empty.
    """
    lines = split("text", "\n")
    sampled_line = lines[pmod(F.hash("text"), F.size(lines))]
    paragraph_col = (
        when(length(sampled_line) <= _MAX_BACKGROUND_LENGTH, sampled_line)
        .otherwise("")
        .alias("paragraph")
    )
    candidates_df = docs_df.select(sanitize_text().alias("text")).select(
        xxhash64("text").alias("key"), paragraph_col
    )
    templates, background = _Templates(), [""]
    for _, paragraph in bounded_sample(candidates_df, "key", max_background).collect():
        feature_ids = set(templates.features(_words([paragraph])).columns.tolist())
        if all(
            templates.similarity(family, feature_ids) <= 0.5
            for family in range(len(CLASSES))
        ):
            background.append(paragraph)

    def vectorize(examples: list[tuple[str, int]]) -> tuple[SparseRows, np.ndarray]:
        texts, labels = zip(*examples)
        return templates.features(_words(texts)), np.eye(len(CLASSES))[list(labels)]

    train_set = list(_generate_examples(background, random.Random(seed)))
    holdout_set = train_set[::_HOLDOUT_INTERVAL]
    del train_set[::_HOLDOUT_INTERVAL]
    return LicenceScanner(
        _calibrate_model(
            LinearModel.fit(*vectorize(train_set), _L2_PENALTY), *vectorize(holdout_set)
        )
    )


def _generate_examples(
    background: Sequence[str], rng: random.Random
) -> Iterator[tuple[str, int]]:
    def sample_phrase(names: Sequence[str]) -> str:
        return rng.choice(PHRASINGS).format(rng.choice(names) + rng.choice(VERSIONS))

    def drop_random_words(sentence: str) -> str:
        words = sentence.split()
        return " ".join(word for word in words if len(words) < 8 or rng.random() > 0.1)

    def maybe_add_context(text: str) -> str:
        return (
            f"{rng.choice(background)} {text} {rng.choice(background)}"
            if rng.random() < 0.4
            else text
        )

    for _ in range(_UNKNOWN_EXAMPLES):
        yield maybe_add_context(
            sample_phrase(OTHER_NAMES) if rng.random() < 0.4 else rng.choice(background)
        ), _UNKNOWN_CLASS
    for label, family in enumerate(CLASSES[1:], start=1):
        names, sentences = NAMES.get(family), SENTENCES.get(family)
        for _ in range(_EXAMPLES_PER_FAMILY):
            use_name = names and (not sentences or rng.random() < 0.7)
            yield maybe_add_context(
                sample_phrase(names)
                if use_name
                else drop_random_words(rng.choice(sentences))
            ), label


def _calibrate_model(
    model: LinearModel, features: SparseRows, targets: np.ndarray
) -> LinearModel:
    """Calibrate probabilities on holdout examples by scaling all logits and shifting the unknown class logit."""
    logits = model.logits(features)
    unknown_mask = np.eye(len(CLASSES))[_UNKNOWN_CLASS]
    # As in Platt scaling, label smoothing keeps the scale finite when every example is classified correctly.
    smoothed_targets = (len(targets) * targets + 1 / len(CLASSES)) / (len(targets) + 1)

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        log_probs = log_softmax(params[0] * logits + params[1] * unknown_mask)
        errors = np.exp(log_probs) - smoothed_targets
        return -(smoothed_targets * log_probs).sum(), np.array(
            [(errors * logits).sum(), errors[:, _UNKNOWN_CLASS].sum()]
        )

    scale, shift = minimize(loss_and_gradient, np.array([1.0, 0.0]))
    return LinearModel(scale * model.weights, scale * model.bias + shift * unknown_mask)


def _paragraph_offsets(words: Words) -> np.ndarray:
    """Return the index of each paragraph's first word, followed by the total word count."""
    line_ends = np.flatnonzero(words.data == ord("\n"))
    last_byte_indices = line_ends - 1 - (words.data[line_ends - 1] == ord("\r"))
    breaks = line_ends[np.isin(words.data[last_byte_indices], list(b".!?\n"))]
    return np.union1d(words.first, np.searchsorted(words.starts, breaks))


def _hash_ngrams(
    words: Words, sizes: Sequence[int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the text indices and hashes of all n-grams for each size, normalizing "licence" to "license"."""
    british_hash, american_hash = _words(["licence license"]).hashes()
    hashes = words.hashes()
    hashes[hashes == british_hash] = american_hash
    for size in sizes:
        starts = words.window_starts(size)
        yield words.text_of[starts], hash_windows(hashes, size)[starts]


def _words(texts: Sequence[str]) -> Words:
    return Words.folded(pa.array(texts, pa.string()))
