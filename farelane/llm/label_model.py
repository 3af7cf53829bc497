"""A generative model of noisy labeling functions (LFs), fitted on mostly unlabeled data.

Each LF either fires on a document or abstains. Given the latent class, the LFs form a forest: an
LF's firing probability depends on the class and on at most one correlated LF (Friedman, Geiger and
Goldszmidt, 1997). This avoids double-counting correlated LFs. Expectation-maximization learns the
dependencies and the probabilities, as in data programming (Ratner et al., 2016). It needs only the
frequency of each vote pattern, which Spark counts over the corpus.
"""

from dataclasses import dataclass

import numpy as np

UNKNOWN = -1

_SMOOTHING = 0.05
# Weaker correlations are not modelled: they could act as a proxy for the latent class.
_MIN_CORRELATION = 0.3
_ITERATIONS = 100
_TOLERANCE = 1e-5


@dataclass(frozen=True)
class LabelModel:
    """The class prior and the dependency forest of the labeling functions.

    Attributes:
        parents: the index of each LF's parent, or -1 for none.
        chances: the firing probability, indexed by class, LF and whether the parent fired.
        accuracies: each LF's precision, the fraction of its firings on positive documents.
        correlations: the pairwise within-class correlations between LFs.
    """

    prior: float
    parents: np.ndarray
    chances: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    @classmethod
    def fit(
        cls,
        votes: np.ndarray,
        weights: np.ndarray,
        labels: np.ndarray,
        guess: np.ndarray,
    ) -> "LabelModel":
        """Fit to rows of votes, each with a weight and a label of 0, 1 or :data:`UNKNOWN`.

        Known labels stay fixed. ``guess`` initializes the rest, which identifies the two classes.
        """
        positive_probs = np.where(labels == UNKNOWN, guess, labels).astype(float)
        for _ in range(_ITERATIONS):
            model = cls._most_likely(
                votes.astype(float), weights * [1 - positive_probs, positive_probs]
            )
            previous_probs = positive_probs
            positive_probs = np.where(labels == UNKNOWN, model.posterior(votes), labels)
            if np.abs(positive_probs - previous_probs).max(initial=0) < _TOLERANCE:
                break
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the positive class for each row of votes."""
        parent_fired = np.where(self.parents < 0, 0, votes[:, self.parents]).astype(int)
        firing_probs = self.chances[:, np.arange(len(self.parents)), parent_fired]
        negative_loglik, positive_loglik = np.log(
            np.where(votes, firing_probs, 1 - firing_probs)
        ).sum(axis=2)
        return sigmoid(
            positive_loglik - negative_loglik + np.log(self.prior / (1 - self.prior))
        )

    @classmethod
    def _most_likely(
        cls, votes: np.ndarray, weights_by_class: np.ndarray
    ) -> "LabelModel":
        """Return the maximum-likelihood model given each row's per-class weights (the M-step)."""
        lf_indices = np.arange(votes.shape[1])
        states = np.stack([1 - votes, votes], axis=2).reshape(
            len(votes), 2 * len(lf_indices)
        )
        class_totals = weights_by_class.sum(axis=1) + _SMOOTHING
        # Scale smoothing by the class prior so that an LF that never fires favours neither class.
        smoothing = _SMOOTHING * class_totals[:, None] / class_totals.sum()
        # Joint counts, indexed by class, first LF and its state, and second LF and its state.
        joint = (
            np.stack([states.T * weights @ states for weights in weights_by_class])
            + smoothing[..., None]
        )
        joint = joint.reshape(2, len(lf_indices), 2, len(lf_indices), 2)
        first_marginal = joint.sum(axis=4, keepdims=True)
        second_marginal = joint.sum(axis=2, keepdims=True)
        expected = (
            first_marginal * second_marginal / first_marginal.sum(axis=2, keepdims=True)
        )

        covariance = (joint - expected)[:, :, 1, :, 1].sum(axis=0)
        stddev = np.sqrt(np.maximum(covariance.diagonal(), 1))
        correlations = covariance / np.outer(stddev, stddev)
        mutual_information = (joint * np.log(joint / expected)).sum(axis=(0, 2, 4))
        parents = _maximum_spanning_forest(
            mutual_information * (abs(correlations) >= _MIN_CORRELATION)
        )

        conditional_counts = joint[:, parents, :, lf_indices]
        conditional_counts[parents < 0] = conditional_counts[parents < 0].sum(
            axis=2, keepdims=True
        )
        firing_probs = (
            conditional_counts[..., 1] / conditional_counts.sum(axis=3)
        ).transpose(1, 0, 2)

        firing_counts = weights_by_class @ votes + smoothing
        accuracies = firing_counts[1] / firing_counts.sum(axis=0)
        return cls(
            class_totals[1] / class_totals.sum(),
            parents,
            firing_probs,
            accuracies,
            correlations,
        )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return (1 + np.tanh(log_odds / 2)) / 2


def _maximum_spanning_forest(edge_weights: np.ndarray) -> np.ndarray:
    """Return each node's parent in the maximum-weight spanning forest, or -1 for a root."""
    parents = np.full(len(edge_weights), -1)
    visited = np.arange(len(edge_weights)) == 0
    while not visited.all():
        candidate_weights = np.where(visited[:, None] & ~visited, edge_weights, -np.inf)
        parent, child = np.unravel_index(
            candidate_weights.argmax(), candidate_weights.shape
        )
        parents[child], visited[child] = (
            parent if candidate_weights[parent, child] > 0 else -1
        ), True
    return parents
