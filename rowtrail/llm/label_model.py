"""Generative label model that combines the votes of noisy, correlated labeling functions into one probability.

Each labeling function fires at its own rate given a latent class. It may also depend on one other function, so
that redundant functions are not double-counted. The rates are estimated by expectation maximization, and
the dependency structure is the Chow-Liu forest of the votes given the class.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from rowtrail.llm.logistic import log_softmax

_MAX_STEPS = 100
# Initial probability of the positive class given zero, one, two, and three or more votes.
_INITIAL_RATES = np.array([0.01, 0.5, 0.9, 0.999])
_MIN_CORRELATION = 0.1
# Prior strength, in rows, for shrinking a dependent function's conditional rates towards its marginal rate.
_PRIOR_PSEUDOCOUNT = 10


@dataclass(frozen=True)
class LabelModel:
    """Label model where ``rates[c, v, p]`` is P(labeling function ``v`` fires | class ``c``, parent vote ``p``).

    ``parents`` is -1 for a function without a parent. ``accuracies`` holds the probability that each function is
    correct when it fires, and ``correlations`` holds the within-class correlations between functions.
    """

    priors: np.ndarray
    parents: np.ndarray
    rates: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    @classmethod
    def fit(
        cls, votes: np.ndarray, counts: np.ndarray, labels: np.ndarray
    ) -> LabelModel:
        """Fit to boolean vote rows with frequencies ``counts`` and ``labels`` of 0, 1 or NaN (unlabeled).

        All rows may be unlabeled. If both classes have labels, the total weight of the unlabeled rows is capped at that
        of the labeled rows, which keeps the latent class from drifting to some other signal the functions share.
        """
        is_labeled = ~np.isnan(labels)
        weights = counts.astype(float)
        if len(np.unique(labels[is_labeled])) == 2 and not is_labeled.all():
            weights[~is_labeled] *= min(
                1.0, weights[is_labeled].sum() / weights[~is_labeled].sum()
            )
        posteriors = np.where(
            is_labeled,
            labels,
            _INITIAL_RATES[votes.sum(axis=1).clip(max=len(_INITIAL_RATES) - 1)],
        )
        for _ in range(_MAX_STEPS):
            model = cls._maximize(
                votes, np.stack([1 - posteriors, posteriors]) * weights
            )
            prev_posteriors = posteriors
            posteriors = np.where(is_labeled, labels, model.posterior(votes))
            if np.allclose(posteriors, prev_posteriors, atol=1e-4):
                break
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the positive class for each row of votes."""
        parent_votes = np.where(self.parents < 0, False, votes[:, self.parents]).astype(
            np.intp
        )
        rates = self.rates[:, np.arange(votes.shape[1]), parent_votes]
        log_likelihoods = np.log(np.where(votes, rates, 1 - rates)).sum(axis=2).T
        return np.exp(log_softmax(log_likelihoods + np.log(self.priors)))[:, 1]

    @classmethod
    def _maximize(cls, votes: np.ndarray, weights: np.ndarray) -> LabelModel:
        """Run the M-step: estimate the model from each row's weight in each class."""
        outcomes = np.stack([~votes, votes], axis=2).astype(float)
        totals = weights.sum(axis=1)
        vote_counts = np.einsum("cn,nva->cva", weights, outcomes)
        marginal = (vote_counts + 0.5) / (totals + 1)[:, None, None]
        independence_prior = np.einsum("cva,cwb->cvwab", marginal, marginal)
        # Smooth with half a pseudocount of independent votes to avoid zero probabilities.
        joint_counts = (
            np.einsum("cn,nva,nwb->cvwab", weights, outcomes, outcomes)
            + independence_prior / 2
        )
        joint_probs = joint_counts / joint_counts.sum(axis=(3, 4), keepdims=True)
        independent_probs = joint_probs.sum(axis=4, keepdims=True) * joint_probs.sum(
            axis=3, keepdims=True
        )
        priors = (totals + [1, 0.01]) / (totals.sum() + 1.01)
        stds = np.sqrt(np.einsum("c,cvv->v", priors, independent_probs[..., 0, 1]))
        correlations = np.einsum(
            "c,cvw->vw", priors, (joint_probs - independent_probs)[..., 1, 1]
        ) / np.outer(stds, stds)
        gains = (joint_counts * np.log(joint_probs / independent_probs)).sum(
            axis=(0, 3, 4)
        ) - np.log(totals.sum() + 2)
        parents = _maximum_spanning_forest(
            np.where(abs(correlations) < _MIN_CORRELATION, 0, gains)
        )

        parent_counts = joint_counts[:, np.arange(len(parents)), parents]
        marginal_rates = marginal[:, :, 1:]
        conditional = (parent_counts[:, :, 1] + _PRIOR_PSEUDOCOUNT * marginal_rates) / (
            parent_counts.sum(axis=2) + _PRIOR_PSEUDOCOUNT
        )
        accuracies = (vote_counts[1, :, 1] + 0.5) / (
            vote_counts[:, :, 1].sum(axis=0) + 1
        )
        return cls(
            priors,
            parents,
            np.where(parents[:, None] < 0, marginal_rates, conditional),
            accuracies,
            correlations,
        )


def _maximum_spanning_forest(gains: np.ndarray) -> np.ndarray:
    """Return each node's parent in the maximum spanning forest over positive ``gains``, using Prim's algorithm."""
    parents = np.full(len(gains), -1)
    best_gains = np.zeros(len(gains))
    visited = np.zeros(len(gains), bool)
    for _ in gains:
        node = np.where(visited, -np.inf, best_gains).argmax()
        visited[node] = True
        improves = ~visited & (gains[node] > best_gains)
        parents[improves], best_gains[improves] = node, gains[node, improves]
    return parents
