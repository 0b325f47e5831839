"""Logistic regression on hashed word and stem features, with gradients aggregated across Spark tasks."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rowtrail.llm.arrays import value_offsets
from rowtrail.llm.logistic import minimize
from rowtrail.llm.tasks import SLICE_BYTES, map_batches, iter_row_slices, small_batches
from rowtrail.llm.terms import N_BUCKETS, HashedTerms, TermTree

_BLOCK_BYTES = SLICE_BYTES
# Blocks are merged into groups of about this size that share a term tree. The limit bounds worker memory use.
_GROUP_BYTES = 32 << 20
# Train on the driver up to this feature size, where a Spark job's overhead would exceed the cost of each step.
_LOCAL_BYTES = 32 << 20
# Regularize the bias only weakly, enough to keep it finite when a class has no examples.
_BIAS_PENALTY = 5e-4
_QUANTIZATION_STEP = 2.0**-28
_PICKLE_CHUNK_SCHEMA = "piece binary, is_last boolean"


@dataclass(frozen=True)
class TextFeatures:
    """Feature matrix with one row per text: hashed ``terms`` scaled by ``scales``, then ``others``, then a bias term."""

    terms: HashedTerms | TermTree
    scales: np.ndarray
    others: np.ndarray

    def logits(self, weights: np.ndarray) -> np.ndarray:
        dense_logits = (self.others * weights[N_BUCKETS:-1]).sum(axis=1)
        return self.terms.by_text(weights) * self.scales + dense_logits + weights[-1]

    def totals(self, weights: np.ndarray, power: int = 1) -> np.ndarray:
        """Return the weighted sum of rows, with ``scales`` and ``others`` raised to ``power``. Requires a `TermTree`."""
        term_totals = self.terms.by_bucket(_quantize(weights * self.scales**power))
        weighted_dense = _quantize(
            np.column_stack([weights[:, None] * self.others**power, weights])
        )
        return np.append(term_totals, weighted_dense.sum(axis=0))


@dataclass(frozen=True)
class TextClassifier:
    """A linear classifier with one weight per feature extracted by ``describe``."""

    describe: Callable[[pa.Array], TextFeatures]
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        describe: Callable[[pa.Array], TextFeatures],
        penalty: float,
    ) -> TextClassifier:
        """Minimize L2-regularized cross-entropy on ``examples`` (``text`` and a ``target`` probability)."""
        with _feature_aggregator(examples, describe, _coalesce_blocks) as sum_blocks:
            dense_blocks = sum_blocks(
                lambda features, targets: [np.column_stack([features.others, targets])]
            )
            initial_weights = np.append(
                np.zeros(N_BUCKETS),
                _fit_without_terms(np.concatenate(dense_blocks), penalty),
            )
            l2_penalties = np.append(
                np.full(len(initial_weights) - 1, penalty), _BIAS_PENALTY
            )
            # A warm start and preconditioning save passes. Curvature changes during training, so only half-correct it.
            preconditioner = (
                1 + sum_blocks(_curvature, initial_weights) / penalty
            ) ** -0.25

            def loss_and_gradient(
                scaled_weights: np.ndarray,
            ) -> tuple[float, np.ndarray]:
                weights = scaled_weights * preconditioner
                totals = sum_blocks(_loss_and_gradient, weights)
                return (
                    totals[0] + (l2_penalties * weights**2).sum() / 2,
                    (totals[1:] + l2_penalties * weights) * preconditioner,
                )

            return cls(
                describe,
                minimize(loss_and_gradient, initial_weights / preconditioner)
                * preconditioner,
            )

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        return _sigmoid(self.describe(texts).logits(self.weights))


@contextmanager
def _feature_aggregator(
    examples: DataFrame,
    describe: Callable[[pa.Array], TextFeatures],
    regroup: Callable[[Iterable[tuple]], Iterator[tuple]] = iter,
) -> Iterator[Callable[..., np.ndarray]]:
    """Extract and cache features, then yield a function that sums ``func(features, targets, *args)`` over all blocks.

    ``regroup`` transforms each task's blocks of features and targets before caching. They are cached as a DataFrame
    because an RDD would start a second Python worker per core, alongside the one that processes Arrow batches.
    """

    def extract_features(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for row_slice in iter_row_slices(
                value_offsets(batch["text"]), _BLOCK_BYTES
            ):
                # Copy the targets, since a view would keep the batch's texts in memory.
                yield describe(batch["text"][row_slice]), batch["target"][
                    row_slice
                ].to_numpy().copy()

    sc = examples.sparkSession.sparkContext
    coalesced_df = examples.coalesce(sc.defaultParallelism)
    blocks = map_batches(
        coalesced_df,
        _PICKLE_CHUNK_SCHEMA,
        lambda batches: _pickle_to_rows(regroup(extract_features(batches))),
    )

    def sum_on_executors(
        func: Callable[..., np.ndarray], *args: np.ndarray
    ) -> np.ndarray:
        broadcast_args = sc.broadcast(args)

        def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
            block_results = (
                func(*block, *broadcast_args.value)
                for block in _unpickle_from_batches(batches)
            )
            if (first := next(block_results, None)) is not None:
                yield from _pickle_to_rows([reduce(add, block_results, first)])

        try:
            return reduce(
                add,
                _unpickle_from_batches(
                    map_batches(blocks, _PICKLE_CHUNK_SCHEMA, sum_partition)
                    .toArrow()
                    .to_batches()
                ),
            )
        finally:
            broadcast_args.destroy()

    with small_batches(examples.sparkSession, _BLOCK_BYTES):
        blocks.persist()
        try:
            if (
                blocks.selectExpr("nvl(sum(length(piece)), 0)").first()[0]
                > _LOCAL_BYTES
            ):
                yield sum_on_executors
            else:
                local_blocks = list(
                    _unpickle_from_batches(blocks.toArrow().to_batches())
                )
                local_blocks = local_blocks or list(
                    regroup([(describe(pa.array([], pa.string())), np.empty(0))])
                )
                yield lambda func, *args: reduce(
                    add, (func(*block, *args) for block in local_blocks)
                )
        finally:
            blocks.unpersist()


def _coalesce_blocks(blocks: Iterable[tuple]) -> Iterator[tuple]:
    """Merge consecutive blocks, since every training pass recomputes the word and stem weights of each block."""
    group, group_bytes = [], 0
    for features, targets in blocks:
        group.append((features, targets))
        group_bytes += features.terms.nbytes + features.others.nbytes
        if group_bytes >= _GROUP_BYTES:
            yield _merge_blocks(*zip(*group))
            group, group_bytes = [], 0
    if group:
        yield _merge_blocks(*zip(*group))


def _merge_blocks(
    feature_blocks: Sequence[TextFeatures], targets: Sequence[np.ndarray]
) -> tuple[TextFeatures, np.ndarray]:
    terms, scales, dense = zip(
        *((block.terms, block.scales, block.others) for block in feature_blocks)
    )
    return TextFeatures(
        TermTree(terms), np.concatenate(scales), np.concatenate(dense)
    ), np.concatenate(targets)


def _pickle_to_rows(values: Iterable) -> Iterator[tuple]:
    """Pickle each value as one row per out-of-band buffer plus a final payload row, as large rows transfer slowly.

    The rows must stay in the same partition and in order.
    """
    for value in values:
        buffers: list[pickle.PickleBuffer] = []
        payload = pickle.dumps(value, protocol=5, buffer_callback=buffers.append)
        yield from (([bytes(buffer.raw())], [False]) for buffer in buffers)
        yield [payload], [True]


def _unpickle_from_batches(batches: Iterable[pa.RecordBatch]) -> Iterator:
    buffers = []
    for batch in batches:
        for chunk, is_last in zip(batch["piece"], batch["is_last"].to_pylist()):
            if is_last:
                yield pickle.loads(chunk.as_buffer(), buffers=buffers)
                buffers = []
            else:
                buffers.append(chunk.as_buffer())


def _fit_without_terms(rows: np.ndarray, penalty: float) -> np.ndarray:
    """Fit weights and a bias on the dense features alone. The last column of ``rows`` is the target."""
    rows, counts = np.unique(rows, axis=0, return_counts=True)
    columns = np.vstack([rows.T[:-1], np.ones(len(rows))])
    targets = rows[:, -1]
    l2_penalties = np.append(np.full(len(columns) - 1, penalty), _BIAS_PENALTY)

    def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = (columns * weights[:, None]).sum(axis=0)
        loss = (counts * (np.logaddexp(0, logits) - targets * logits)).sum() + (
            l2_penalties * weights**2
        ).sum() / 2
        return (
            loss,
            (columns * (counts * (_sigmoid(logits) - targets))).sum(axis=1)
            + l2_penalties * weights,
        )

    return minimize(loss_and_gradient, np.zeros(len(columns)))


def _curvature(
    features: TextFeatures, targets: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    probabilities = _sigmoid(features.logits(weights))
    return features.totals(probabilities * (1 - probabilities), power=2)


def _loss_and_gradient(
    features: TextFeatures, targets: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    logits = features.logits(weights)
    loss = _quantize(np.logaddexp(0, logits) - targets * logits).sum()
    return np.append(loss, features.totals(_sigmoid(logits) - targets))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _quantize(values: np.ndarray) -> np.ndarray:
    """Round to multiples of a power of two so that sums are exact and the model is independent of partitioning."""
    return np.rint(values / _QUANTIZATION_STEP) * _QUANTIZATION_STEP
