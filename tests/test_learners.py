"""Tests for the classifiers on a small synthetic dataset with a known signal."""

import re
import threading
import time
from dataclasses import replace

import numpy as np
import pytest
from riskloom.learners.network import Network

N_ROWS, N_FEATURES = 1500, 6

BOOSTING_RANGES = {
    "n_trees": (50, 150),
    "learning_rate": (0.01, 0.2),
    "column_share": (0.6, 1),
}


@pytest.fixture(scope="module")
def matrix():
    rng = np.random.default_rng(5)
    features = rng.normal(size=(N_ROWS, N_FEATURES))
    latent_risk = 2 * features[:, 0] - features[:, 1] - 3 + rng.logistic(size=N_ROWS)
    return features, (latent_risk > 0).astype(np.int32)


def test_network_gradient_matches_finite_differences(matrix):
    features, labels = (array[:40] for array in matrix)
    sample_weights = 1.0 + 4 * labels
    dropout_masks = [
        np.random.default_rng(size).choice([0, 1.25], (40, size)) for size in (5, 3)
    ]
    layer_sizes = [N_FEATURES, 5, 3, 1]
    parameters = Network.untrained(layer_sizes, seed=0).parameters.astype(float)

    def compute_loss(params: np.ndarray) -> float:
        logits = Network(layer_sizes, params).activations(features, dropout_masks)[-1][
            :, 0
        ]
        return np.mean(sample_weights * (np.logaddexp(0, logits) - labels * logits))

    steps = 1e-6 * np.eye(len(parameters))
    numerical_gradient = [
        (compute_loss(parameters + step) - compute_loss(parameters - step)) / 2e-6
        for step in steps
    ]
    gradient = Network(layer_sizes, parameters).gradient(
        features, labels, sample_weights, dropout_masks
    )
    np.testing.assert_allclose(gradient, numerical_gradient, atol=1e-7)
