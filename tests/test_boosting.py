"""Tests for boosted trees on a small synthetic dataset, against a naive reference implementation."""

import numpy as np
import pytest

from riskloom.learners.boosting import BoostingConfig
from riskloom.learners.trees import Bins

N_ROWS = 2000
CLASS_WEIGHTS = (1.0, 3.0)
MODELS = {
    "budget": BoostingConfig(CLASS_WEIGHTS, 1, 8, 1.0, 1.0, max_leaves=21),
    "depth": BoostingConfig(CLASS_WEIGHTS, 1, 3, 1.0, 1.0),
    "long": BoostingConfig(
        CLASS_WEIGHTS, 12, 4, 0.2, 0.6, max_leaves=9, trees_per_pass=1
    ),
    "sampled": BoostingConfig(CLASS_WEIGHTS, 3, 3, 0.2, 0.6, row_share=0.6, held_out=2),
}


@pytest.fixture(scope="module")
def matrix():
    rng = np.random.default_rng(3)
    features = rng.normal(size=(N_ROWS, 5)).astype(np.float32).astype(float)
    features[:, 4] = features[:, 4] > -2
    logits = (
        np.sin(3 * features[:, 0]) * 3
        + features[:, 1] * features[:, 2]
        - 2 * features[:, 4]
    )
    return features, (logits + rng.logistic(size=N_ROWS) > 0).astype(np.int32)


def compute_gradients_and_hessians(
    labels: np.ndarray, margins: np.ndarray
) -> np.ndarray:
    scores = 1 / (1 + np.exp(-margins))
    weights = np.take(CLASS_WEIGHTS, labels)
    return np.column_stack(
        [weights * (scores - labels), weights * scores * (1 - scores)]
    )


def reference_leaf_wise_values(
    binned: np.ndarray, grad_hess: np.ndarray, config: BoostingConfig
) -> np.ndarray:
    """Grow a tree by always splitting the highest-gain leaf and return each row's leaf value."""

    def score_node(mask: np.ndarray) -> float:
        gradient, hessian = grad_hess[mask].sum(axis=0)
        return gradient**2 / (hessian + 1) if hessian >= 1 else -np.inf

    def make_leaf(mask: np.ndarray, depth: int) -> tuple:
        left_masks = [
            mask & (column <= threshold)
            for column in binned.T
            for threshold in np.unique(column)
        ]
        gains = [
            score_node(left) + score_node(mask & ~left) - score_node(mask)
            for left in left_masks
        ]
        return (
            max(gains) if depth < config.max_depth else 0,
            depth,
            mask,
            left_masks[np.argmax(gains)],
        )

    leaves = [make_leaf(np.ones(len(binned), bool), 0)]
    while len(leaves) != config.max_leaves and leaves[-1][0] > 0:
        _, depth, mask, left = leaves.pop()
        leaves += [make_leaf(left, depth + 1), make_leaf(mask & ~left, depth + 1)]
        leaves.sort(key=lambda leaf: leaf[0])
    sums = sum(np.outer(mask, grad_hess[mask].sum(axis=0)) for _, _, mask, _ in leaves)
    return -sums[:, 0] / (sums[:, 1] + 1)


def test_rare_values_around_frequent_value_get_separate_bins():
    binned = Bins.of([[1.0] * 31]).assign(np.array([[0.0], [1.0], [2.0]]))
    assert binned.ravel().tolist() == [0, 1, 2]
