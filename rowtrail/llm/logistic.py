"""Multinomial logistic regression on sparse features, for training sets that fit in memory."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class SparseRows:
    """Sparse matrix in coordinate (COO) format. Duplicate entries are summed."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def __matmul__(self, dense: np.ndarray) -> np.ndarray:
        products = (
            np.bincount(self.rows, column[self.columns] * self.values, self.shape[0])
            for column in dense.T
        )
        return np.stack(list(products), axis=1).astype(float, copy=False)

    @property
    def transposed(self) -> SparseRows:
        return SparseRows(self.columns, self.rows, self.values, self.shape[::-1])


@dataclass(frozen=True)
class LinearModel:
    """Linear classifier with one column of ``weights`` and one ``bias`` per class."""

    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def fit(
        cls, features: SparseRows, targets: np.ndarray, penalty: float
    ) -> LinearModel:
        """Minimize the L2-regularized cross-entropy against ``targets``, which holds a class distribution per row."""
        shape = features.shape[1] + 1, targets.shape[1]
        # Regularize the bias only weakly, enough to keep it finite when a class has no examples.
        l2_penalties = np.append(np.full(features.shape[1], penalty), 1e-3)[:, None]

        def loss_and_gradient(flat_params: np.ndarray) -> tuple[float, np.ndarray]:
            params = flat_params.reshape(shape)
            log_probs = log_softmax(features @ params[:-1] + params[-1])
            errors = np.exp(log_probs) - targets
            gradient = (
                np.vstack([features.transposed @ errors, errors.sum(axis=0)])
                + l2_penalties * params
            )
            return (l2_penalties * params**2).sum() / 2 - (
                targets * log_probs
            ).sum(), gradient.ravel()

        fitted_params = minimize(loss_and_gradient, np.zeros(shape).ravel()).reshape(
            shape
        )
        return cls(fitted_params[:-1], fitted_params[-1])

    def logits(self, features: SparseRows) -> np.ndarray:
        return features @ self.weights + self.bias

    def probabilities(self, features: SparseRows) -> np.ndarray:
        return np.exp(log_softmax(self.logits(features)))


def log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(axis=-1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=-1, keepdims=True))


def minimize(
    loss_and_gradient: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    max_steps: int = 200,
) -> np.ndarray:
    """Minimize a smooth convex function using L-BFGS with backtracking line search."""
    loss, gradient = loss_and_gradient(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=10)
    for _ in range(max_steps):
        step = -_apply_inverse_hessian(gradient, history)
        while (trial := loss_and_gradient(params + step))[0] > loss + 1e-4 * _dot(
            gradient, step
        ):
            step /= 2
        loss_decrease = loss - trial[0]
        grad_delta = trial[1] - gradient
        params, (loss, gradient) = params + step, trial
        if loss_decrease <= 1e-6 * max(1.0, loss):
            break
        if _dot(step, grad_delta) > 0:
            history.append((step, grad_delta))
    return params


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(1.0, _dot(gradient, gradient) ** 0.5)
    direction, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(_dot(step, direction) / _dot(step, grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= _dot(step, grad_delta) / _dot(grad_delta, grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        direction += (
            alpha - _dot(grad_delta, direction) / _dot(step, grad_delta)
        ) * step
    return direction


def _dot(left: np.ndarray, right: np.ndarray) -> float:
    """Compute a deterministic dot product. Unlike multithreaded BLAS, this sums in the same order on every machine."""
    return float((left * right).sum())
