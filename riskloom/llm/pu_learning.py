"""Non-negative positive-unlabelled learning of a linear classifier (Kiryo et al., NeurIPS 2017).

Unlabelled rows are a mixture with a known fraction of positives, the class prior. The risk on true
negatives is estimated as the loss of the unlabelled rows treated as negatives, minus the prior
times the same loss on the positives. A model that overfits the positives drives this estimate below
zero, which is impossible for a true loss. When that happens, the optimizer switches to gradient
ascent on that term of the risk.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Compute sparse products in batches of this many entries to keep temporary arrays small.
_ENTRIES_PER_BATCH = 8192


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    n_rows: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def margins(self, parameters: np.ndarray) -> np.ndarray:
        """Return each row's dot product with the weights, plus the bias (the last parameter)."""
        sums = np.zeros(self.n_rows)
        for rows, columns, values in self._in_runs():
            np.add.at(sums, rows, parameters.take(columns) * values)
        return sums + parameters[-1]

    def gradient(self, margin_gradients: np.ndarray, n_columns: int) -> np.ndarray:
        """Backpropagate gradients with respect to the margins to the weights and bias."""
        sums = np.zeros(n_columns)
        for rows, columns, values in self._in_runs():
            np.add.at(sums, columns, margin_gradients.take(rows) * values)
        return np.append(sums, margin_gradients.sum())

    def _in_runs(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        for start in range(0, len(self.values), _ENTRIES_PER_BATCH):
            batch = slice(start, start + _ENTRIES_PER_BATCH)
            yield self.rows[batch], self.columns[batch], self.values[batch]


class Risk(NamedTuple):
    """Positive and negative risk terms under the sigmoid loss, with their per-margin gradients."""

    positive: float
    negative: float
    positive_slopes: np.ndarray
    negative_slopes: np.ndarray

    @classmethod
    def of(cls, margins: np.ndarray, is_positive: np.ndarray, prior: float) -> "Risk":
        positive_weights = is_positive * prior / is_positive.sum()
        negative_weights = ~is_positive / (~is_positive).sum() - positive_weights
        scores = sigmoid(margins)
        score_gradients = scores * (1 - scores)
        positive_risk = (positive_weights * (1 - scores)).sum()
        negative_risk = (negative_weights * scores).sum()
        return cls(
            positive_risk,
            negative_risk,
            -positive_weights * score_gradients,
            negative_weights * score_gradients,
        )

    @property
    def corrected(self) -> float:
        return self.positive + max(self.negative, 0.0)

    @property
    def step_slopes(self) -> np.ndarray:
        if self.negative < 0:
            return self.positive_slopes - self.negative_slopes
        return self.positive_slopes + self.negative_slopes


def fit_positive_unlabelled(
    features: SparseRows,
    is_positive: np.ndarray,
    n_columns: int,
    prior: float,
    l1_penalty: float,
    n_steps: int = 300,
    learning_rate: float = 0.1,
) -> np.ndarray:
    """Fit with Adam and return the non-negative, L1-regularized weights followed by the bias."""
    parameters = np.append(np.zeros(n_columns), np.log(prior / (1 - prior)))
    first_moment, second_moment = np.zeros((2, n_columns + 1))
    for step in range(1, n_steps + 1):
        risk = Risk.of(features.margins(parameters), is_positive, prior)
        gradient = features.gradient(risk.step_slopes, n_columns)
        gradient[:-1] += l1_penalty
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        update = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-12)
        )
        parameters -= learning_rate * (1 - step / n_steps) * update
        parameters[:-1] = np.maximum(parameters[:-1], 0)
    return parameters


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return (1 + np.tanh(margins / 2)) / 2
