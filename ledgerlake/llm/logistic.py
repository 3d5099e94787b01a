"""Online and batch logistic regression for the classifiers."""

from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

CALIBRATION_FOLDS = 4


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


@dataclass(frozen=True)
class Ftrl:
    """The FTRL-Proximal optimiser (McMahan et al., "Ad click prediction", 2013).

    The state per feature is ``z``, the adjusted sum of gradients, and ``n``, the sum of squared
    gradients. A feature's learning rate is ``alpha / (beta + sqrt(n))``, and its weight is exactly
    0 while ``|z| <= l1``.
    """

    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 4.0
    l2: float = 0.0

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute the weights from the ``z`` and ``n`` accumulators."""
        return (z.clip(-self.l1, self.l1) - z) / (
            (self.beta + np.sqrt(n)) / self.alpha + self.l2
        )

    def learn(
        self,
        z: np.ndarray,
        n: np.ndarray,
        examples: Iterable[tuple[np.ndarray, float]],
        values: np.ndarray | float = 1.0,
    ) -> None:
        """Update ``z`` and ``n`` in place from (distinct feature indices, label) examples.

        ``values`` is the value each feature takes when it is present in an example.
        """
        values = np.broadcast_to(values, z.shape)
        for features, label in examples:
            old_z = z[features]
            old_n = n[features]
            x = values[features]
            weights = self.weights(old_z, old_n)
            gradient = (sigmoid((weights * x).sum()) - label) * x
            n[features] = new_n = old_n + gradient**2
            sigma = (np.sqrt(new_n) - np.sqrt(old_n)) / self.alpha
            z[features] = old_z + gradient - sigma * weights


class LogisticModel(NamedTuple):
    """A logistic regression model over dense features."""

    weights: np.ndarray
    bias: float

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Return the log odds for each row of features."""
        return features @ self.weights + self.bias


def fit(features: np.ndarray, targets: np.ndarray, ridge: float) -> LogisticModel:
    """Minimise the log loss with an L2 penalty by Newton's method, halving steps that overshoot."""
    design_matrix = np.column_stack([features, np.ones(len(features))])
    penalty = np.append(np.full(features.shape[1], ridge), ridge / 100)

    def loss(weights: np.ndarray) -> float:
        margins = design_matrix @ weights
        return (
            np.logaddexp(0, margins) - targets * margins
        ).sum() + penalty @ weights**2 / 2

    weights, improvement = np.zeros(design_matrix.shape[1]), np.inf
    while improvement > 1e-6:
        probabilities = sigmoid(design_matrix @ weights)
        previous_loss = loss(weights)
        scaled = design_matrix * np.sqrt(probabilities * (1 - probabilities))[:, None]
        gradient = design_matrix.T @ (probabilities - targets) + penalty * weights
        step = np.linalg.solve(scaled.T @ scaled + np.diag(penalty), gradient)
        while (improvement := previous_loss - loss(weights - step)) < 0:
            step /= 2
        weights -= step
    return LogisticModel(weights[:-1], weights[-1])


def fit_calibrated(
    features: np.ndarray, labels: np.ndarray, trusted: int, ridge: float
) -> tuple[LogisticModel, np.ndarray]:
    """Fit a model on all rows and calibrate its probabilities on the first ``trusted`` rows.

    Calibration uses Platt scaling, fitted on the out-of-fold log odds of the trusted rows. Returns
    the calibrated model and the calibrated out-of-fold log odds.
    """
    oof_logits = np.zeros(trusted)
    for fold in range(CALIBRATION_FOLDS):
        holdout = slice(fold, trusted, CALIBRATION_FOLDS)
        train_data = np.delete(features, holdout, axis=0), np.delete(labels, holdout)
        oof_logits[holdout] = fit(*train_data, ridge).log_odds(features[holdout])

    (slope,), bias = fit(oof_logits[:, None], smooth_labels(labels[:trusted]), ridge)
    if slope <= 0:
        slope = 0.0
        bias = prior_log_odds(labels[:trusted])
    model = fit(features, labels, ridge)
    return (
        LogisticModel(slope * model.weights, slope * model.bias + bias),
        slope * oof_logits + bias,
    )


def smooth_labels(labels: np.ndarray) -> np.ndarray:
    """Smooth the labels by class count (Platt's targets) to avoid overconfidence."""
    num_pos = labels.sum()
    return np.where(
        labels == 1, (num_pos + 1) / (num_pos + 2), 1 / (len(labels) - num_pos + 2)
    )


def prior_log_odds(labels: np.ndarray) -> float:
    """Return the Laplace-smoothed prior log odds of the positive class."""
    return float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
