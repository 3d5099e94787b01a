"""Test the logistic regression optimisers against their defining mathematical properties."""

import numpy as np
import pytest

from ledgerlake.llm.logistic import Ftrl, fit, fit_calibrated, sigmoid


@pytest.mark.parametrize("values", [np.ones(8), np.linspace(0, 3, 8)])
def test_unregularised_ftrl_matches_adagrad(values):
    rng = np.random.default_rng(6)
    examples = [(rng.choice(8, 3, replace=False), rng.integers(2)) for _ in range(200)]
    weights, squared_gradient_sums = np.zeros((2, 8))
    for features, label in examples:
        gradient = (sigmoid(weights[features] @ values[features]) - label) * values[
            features
        ]
        squared_gradient_sums[features] += gradient**2
        weights[features] -= (
            0.3 / (1 + np.sqrt(squared_gradient_sums[features])) * gradient
        )

    optimiser = Ftrl(alpha=0.3, beta=1, l1=0, l2=0)
    accumulators = np.zeros((2, 8))
    optimiser.learn(*accumulators, examples, values)
    assert optimiser.weights(*accumulators) == pytest.approx(weights)


def test_l1_penalty_zeroes_uninformative_feature_weights():
    rng = np.random.default_rng(7)
    labels = rng.integers(2, size=300)
    examples = [(np.array([label, rng.integers(2, 100)]), label) for label in labels]
    accumulators = np.zeros((2, 100))
    Ftrl().learn(*accumulators, examples)
    assert np.sign(Ftrl().weights(*accumulators)).tolist() == [-1, 1] + [0] * 98


def test_batch_fit_recovers_coefficients_and_stays_finite_on_separable_data():
    rng = np.random.default_rng(8)
    features = rng.normal(size=(20_000, 2))
    labels = rng.random(20_000) < sigmoid(features @ [2, -1] + 0.5)
    weights, bias = fit(features, labels, ridge=0.01)
    assert [*weights, bias] == pytest.approx([2, -1, 0.5], abs=0.1)
    assert np.isfinite(
        fit(features * 1000, features[:, 0] > 0, ridge=0.01).weights
    ).all()


def test_calibration_reduces_overconfidence_on_random_labels():
    rng = np.random.default_rng(9)
    features = rng.normal(size=(200, 150))
    labels = rng.integers(2, size=200)
    held_out_features = rng.normal(size=(1000, 150))
    assert (
        np.abs(fit(features, labels, ridge=0.01).log_odds(held_out_features)).mean() > 5
    )
    calibrated, _ = fit_calibrated(features, labels, trusted=200, ridge=0.01)
    assert np.abs(calibrated.log_odds(held_out_features)).mean() < 1
