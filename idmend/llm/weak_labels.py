"""Weak supervision: train models from noisy labelers without ground-truth labels.

Both models are fitted on corpus-wide counts of each combination of votes and features. The number
of combinations is independent of the corpus size.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Prior accuracy of each labeler, and the strength of that prior as a pseudo-count of votes.
PRIOR_ACCURACY = 0.8
PRIOR_VOTES = 20.0
# Clip estimates so that no labeler is perfect or worse than chance, and prevalence is never 0 or 1.
ACCURACY_RANGE = (0.55, 0.99)
PREVALENCE_RANGE = (0.1, 0.9)
MAX_STEPS = 200
TOLERANCE = 1e-7


@dataclass(frozen=True)
class LabelModel:
    """Label model with per-labeler accuracies. Assumes independent errors and uninformative abstentions."""

    prevalence: float
    accuracies: np.ndarray

    @property
    def weights(self) -> np.ndarray:
        """The prior log odds, followed by the log-odds weight of each labeler's vote."""
        probabilities = np.append(self.prevalence, self.accuracies)
        return np.log(probabilities / (1 - probabilities))

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        return _sigmoid(self.weights[0] + votes @ self.weights[1:])


def fit_label_model(votes: np.ndarray, counts: np.ndarray) -> LabelModel:
    """Fit by expectation-maximisation (Dawid and Skene, 1979), weighting the rows of `votes` by `counts`."""
    model = LabelModel(0.5, np.full(votes.shape[1], PRIOR_ACCURACY))
    for _ in range(MAX_STEPS):
        expected_positives = counts * model.posterior(votes)
        expected_correct = expected_positives @ (votes > 0) + (
            counts - expected_positives
        ) @ (votes < 0)
        accuracies = (expected_correct + PRIOR_VOTES * PRIOR_ACCURACY) / (
            counts @ (votes != 0) + PRIOR_VOTES
        )
        prevalence = (expected_positives.sum() + PRIOR_VOTES / 2) / (
            counts.sum() + PRIOR_VOTES
        )
        previous = model
        model = LabelModel(
            np.clip(prevalence, *PREVALENCE_RANGE), np.clip(accuracies, *ACCURACY_RANGE)
        )
        if np.abs(model.weights - previous.weights).max() < TOLERANCE:
            break
    return model


def fit_classifier(
    label_model: LabelModel, votes: np.ndarray, features: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression on soft labels and return the intercept, vote weights and feature weights.

    Each span is augmented with copies that mask one vote at a time, so the features learn to compensate
    when a labeler abstains. Spans with no votes get zero sample weight. Weights are regularized towards
    the label model's, so the label model determines predictions for cases absent from the corpus.
    """
    n_labelers = votes.shape[1]
    vote_masks = np.vstack([np.ones(n_labelers), 1 - np.eye(n_labelers)])
    inputs = np.vstack(
        [
            np.column_stack([np.ones(len(votes)), votes * mask, features])
            for mask in vote_masks
        ]
    )
    mask_weights = np.append(0.8, np.full(n_labelers, 0.2 / n_labelers))
    sample_weights = np.outer(mask_weights, counts * votes.any(axis=1)).ravel()
    targets = np.tile(label_model.posterior(votes), len(vote_masks))

    prior_weights = np.append(label_model.weights, np.zeros(features.shape[1]))
    l2_penalty = 1 + 1e-3 * sample_weights.sum()
    # Use an upper bound on the Hessian, which guarantees that every step reduces the loss.
    step_matrix = np.linalg.inv(
        (inputs.T * sample_weights) @ inputs / 4
        + l2_penalty * np.eye(len(prior_weights))
    )
    weights = prior_weights
    for _ in range(MAX_STEPS):
        gradient = inputs.T @ (
            sample_weights * (_sigmoid(inputs @ weights) - targets)
        ) + l2_penalty * (weights - prior_weights)
        weights = weights - step_matrix @ gradient
    return weights


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
