"""Histogram-based regression trees over binned features, grown level by level.

Each row's gradient and Hessian are packed into the real and imaginary parts of one complex number,
so a single scatter-add accumulates both into a histogram.
"""

import heapq
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

# L2 penalty on leaf values, and the minimum Hessian sum required in each child of a split.
L2_REGULARIZATION = 1.0
MIN_CHILD_HESSIAN = 1.0

# A tree is an array of nodes. A row goes to ``left``, or to ``left + 1`` if its bin for ``feature``
# is greater than ``cut``. A leaf has zero gain and points to itself.
NODE_DTYPE = np.dtype(
    [(name, "i4") for name in ("feature", "cut", "left", "depth")]
    + [(name, "f4") for name in ("gain", "value")]
)
_NO_SPLIT_BIN = 255


@dataclass(frozen=True)
class Bins:
    """The concatenated bin edges of all features, and each feature's most frequent bin.

    A value's bin index is the number of edges below it. A cell is a global bin index, numbered
    consecutively across all features.
    """

    edges: np.ndarray
    n_edges: np.ndarray
    commonest: np.ndarray

    @classmethod
    def of(cls, quantiles: Sequence[Sequence[float]]) -> "Bins":
        """Build bins from per-feature quantiles. A repeated quantile value gets its own bin."""
        edges, most_frequent_bins = [], []
        for feature_quantiles in quantiles:
            values, counts = np.unique(feature_quantiles or [0.0], return_counts=True)
            edges.append(np.union1d(values, np.nextafter(values[counts > 1], -np.inf)))
            most_frequent_bins.append(
                np.searchsorted(edges[-1], values[counts.argmax()])
            )
        return cls(
            np.concatenate(edges),
            np.array(list(map(len, edges))),
            np.array(most_frequent_bins),
        )

    @property
    def first_cells(self) -> np.ndarray:
        return np.cumsum(self.n_edges + 1) - self.n_edges - 1

    @property
    def n_cells(self) -> int:
        return len(self.edges) + len(self.n_edges)

    def assign(self, inputs: np.ndarray) -> np.ndarray:
        """Map each value in a feature matrix to its bin index."""
        edges_by_feature = np.split(self.edges, np.cumsum(self.n_edges)[:-1])
        return np.column_stack(
            list(map(np.searchsorted, edges_by_feature, inputs.T))
        ).astype(np.uint8)


def create_leaves(start_index: int, depth: int, values: Sequence[float]) -> np.ndarray:
    """Create leaf nodes with consecutive indices from ``start_index``."""
    leaves = [
        (0, _NO_SPLIT_BIN, index, depth, 0, value)
        for index, value in enumerate(values, start_index)
    ]
    return np.array(leaves, NODE_DTYPE)


def predict_leaf_indices(tree: np.ndarray, binned: np.ndarray) -> np.ndarray:
    """Return the index of the leaf that each row reaches."""
    row_indices = np.arange(len(binned))
    nodes = np.zeros(len(binned), np.intp)
    feature, split_bin, left = (
        tree[name].astype(np.intp) for name in ("feature", "cut", "left")
    )
    for _ in range(tree["depth"][-1]):
        nodes = left[nodes] + (binned[row_indices, feature[nodes]] > split_bin[nodes])
    return nodes


def get_frontier_leaves(tree: np.ndarray, depth: int) -> np.ndarray:
    """Return the indices of the reachable nodes at ``depth``, the level being grown."""
    left_children = tree["left"][(tree["gain"] > 0) & (tree["depth"] == depth - 1)]
    return (
        np.concatenate([left_children, left_children + 1])
        if depth
        else np.zeros(1, np.intp)
    )


def propagate_leaf_totals(tree: np.ndarray, totals: np.ndarray) -> None:
    """Set each internal node's total to the sum over its leaves, in case its split is pruned."""
    for depth in reversed(range(tree["depth"][-1])):
        internal_nodes = np.flatnonzero((tree["gain"] > 0) & (tree["depth"] == depth))
        totals[internal_nodes] = (
            totals[tree["left"][internal_nodes]]
            + totals[tree["left"][internal_nodes] + 1]
        )


def compute_leaf_values(grad_hess: np.ndarray) -> np.ndarray:
    """Return the leaf values that minimize the regularized second-order loss approximation."""
    return -grad_hess.real / (grad_hess.imag + L2_REGULARIZATION)


def find_best_splits(
    histograms: np.ndarray, totals: np.ndarray, bins: Bins, features: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each node's best split over ``features`` as (gain, feature, split bin, left sums).

    The histograms omit each feature's most frequent bin, which is filled in by subtracting the
    other bins from the node totals.
    """
    offsets = bins.first_cells
    totals = totals[:, None]
    bin_to_feature = np.repeat(np.arange(len(offsets)), bins.n_edges + 1)
    histograms[:, offsets + bins.commonest] = totals - np.add.reduceat(
        histograms, offsets, axis=1
    )
    candidate_bins = np.flatnonzero(np.isin(bin_to_feature, features))
    left = histograms[:, candidate_bins].cumsum(axis=1) - totals * np.searchsorted(
        features, bin_to_feature[candidate_bins]
    )
    right = totals - left
    is_valid_split = np.minimum(left.imag, right.imag) >= MIN_CHILD_HESSIAN
    gains = (_structure_score(left) + _structure_score(right)) * is_valid_split
    nodes = np.arange(len(gains))
    best = gains.argmax(axis=1)
    feature = bin_to_feature[candidate_bins[best]]
    gain = gains[nodes, best] - _structure_score(totals[:, 0])
    return gain, feature, candidate_bins[best] - offsets[feature], left[nodes, best]


def prune_to_max_leaves(tree: np.ndarray, max_leaves: int) -> None:
    """Prune, in place, the splits that best-first growth to ``max_leaves`` would not have made.

    A split pruned now could never qualify later, as deeper levels only add competing candidates.
    """
    gains = tree["gain"].tolist()
    left_children = tree["left"].tolist()
    is_pruned = np.ones(len(tree), bool)
    heap = [(-gains[0], 0)]
    while len(heap) < max_leaves and heap[0][0] < 0:
        _, node = heapq.heappop(heap)
        is_pruned[node] = False
        for child in (left_children[node], left_children[node] + 1):
            heapq.heappush(heap, (-gains[child], child))
    tree["gain"][is_pruned], tree["cut"][is_pruned] = 0, _NO_SPLIT_BIN
    tree["left"][is_pruned] = np.flatnonzero(is_pruned)


def _structure_score(grad_hess: np.ndarray) -> np.ndarray:
    return grad_hess.real**2 / (np.abs(grad_hess.imag) + L2_REGULARIZATION)
