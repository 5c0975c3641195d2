"""A linear classifier trained on positive and unlabelled examples, without any negatives.

Unlabelled data is a mixture with a known fraction of positives, the class prior. The risk on the
negative class is therefore the loss of classifying unlabelled examples as negative, minus the prior
times the loss of classifying positives as negative. Overfitting the positives drives that estimate
below zero, so training takes a gradient ascent step on it whenever it is negative (Kiryo et al.,
"Positive-unlabeled learning with non-negative risk estimator", 2017).
"""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class SparseExamples:
    """A sparse COO matrix of ``size`` examples, with ``values[i]`` at ``rows[i], columns[i]``."""

    size: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def margins(self, weights: np.ndarray) -> np.ndarray:
        """Return each example's log-odds. The last weight is the intercept."""
        return (
            np.bincount(self.rows, self.values * weights[self.columns], self.size)
            + weights[-1]
        )

    def mean_gradient(self, margin_grads: np.ndarray, n_features: int) -> np.ndarray:
        """Return the mean loss gradient, given the loss derivative at each example's margin."""
        feature_grads = np.bincount(
            self.columns, self.values * margin_grads[self.rows], n_features
        )
        return np.append(feature_grads, margin_grads.sum()) / self.size


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(margins / 2)


def negative_risk(positive: np.ndarray, unlabelled: np.ndarray, prior: float) -> float:
    """Estimate the logistic loss on the negative class from the margins of the two samples."""
    return np.logaddexp(0, unlabelled).mean() - prior * np.logaddexp(0, positive).mean()


def fit_weights(
    positive: SparseExamples,
    unlabelled: SparseExamples,
    prior: float,
    penalties: np.ndarray,
    steps: int = 600,
    learning_rate: float = 0.2,
) -> np.ndarray:
    """Minimise the non-negative risk with Adam; return the feature weights, then the intercept.

    Feature weights are constrained to be non-negative, and each has its own L1 penalty.
    """
    n_features = len(penalties)
    weights = np.append(np.zeros(n_features), np.log(prior / (1 - prior)))
    if not (positive.size and unlabelled.size):
        return weights
    first_moment = np.zeros_like(weights)
    second_moment = np.zeros_like(weights)
    for step in range(1, steps + 1):
        positive_margins = positive.margins(weights)
        unlabelled_margins = unlabelled.margins(weights)
        gradient = unlabelled.mean_gradient(sigmoid(unlabelled_margins), n_features)
        gradient -= prior * positive.mean_gradient(
            sigmoid(positive_margins), n_features
        )
        if negative_risk(positive_margins, unlabelled_margins, prior) < 0:
            gradient = -gradient
        else:
            gradient -= prior * positive.mean_gradient(
                sigmoid(-positive_margins), n_features
            )
        gradient[:-1] += penalties
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-9)
        )
        weights -= learning_rate * (1 - step / steps) * direction
        weights[:-1] = np.maximum(weights[:-1], 0)
    return weights
