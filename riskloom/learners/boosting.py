"""Second-order gradient-boosted trees for log loss, training many models in shared data passes.

MLlib makes one pass per level, tree and model, and cannot limit the number of leaves. Here each
partition computes histograms for all tuning trials or cross-validation folds at once, and Spark
merges them and selects the splits. Tree growth is also pipelined: each pass starts new trees and
adds a level to those in progress, so 150 trees of depth 8 take 82 passes instead of 1,200. As a
result, splits use gradients from partially grown earlier trees, which are at least as deep as the
split itself. Final leaf values use the complete earlier trees, except for the last level of any
tree started in the same pass.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from riskloom.learners.training_set import FEATURES, LABEL
from riskloom.learners.trees import (
    NODE_DTYPE,
    Bins,
    find_best_splits,
    prune_to_max_leaves,
    create_leaves,
    compute_leaf_values,
    get_frontier_leaves,
    predict_leaf_indices,
    propagate_leaf_totals,
)
from riskloom.operators import merging
from riskloom.operators.folds import FOLD, SEED
from riskloom.operators.packed import to_matrix
from riskloom.sources.workspace import create_small_df

# Number of passes between updates of the cached row margins with the finished trees' predictions.
CHECKPOINT_INTERVAL = 10

# Gradients and Hessians are rounded to multiples of 1 / scale, so sums are exact in any merge order.
_QUANTIZATION_SCALE = 2**20

_MODEL_SCHEMA = """
    edges array<double>, n_edges array<int>, commonest array<int>, trees array<array<struct<
        feature: int, cut: int, left: int, depth: int, gain: float, value: float>>>
"""


class BoostingConfig(NamedTuple):
    """Hyperparameters, class weights and held-out fold for one model."""

    class_weights: tuple[float, float]
    n_trees: int
    max_depth: int
    learning_rate: float
    column_share: float
    row_share: float = 1.0
    max_leaves: int | None = None
    held_out: int = -1
    trees_per_pass: int = 2

    def depth_of(self, tree: int, pass_index: int) -> int:
        """Return a tree's depth at the start of a pass; negative if the tree has not started."""
        return pass_index - tree // self.trees_per_pass

    @property
    def n_passes(self) -> int:
        return self.max_depth - self.depth_of(self.n_trees - 1, 0)


@dataclass(frozen=True)
class BoostedTrees:
    """A fitted tree ensemble whose leaf values sum to the log odds."""

    bins: Bins
    trees: list[np.ndarray]

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "BoostedTrees":
        *bin_fields, trees = spark.read.parquet(path).first()
        return cls(
            Bins(*map(np.array, bin_fields)),
            [np.array(list(map(tuple, t)), NODE_DTYPE) for t in trees],
        )

    def save(self, spark: SparkSession, path: str) -> None:
        model_row = (*vars(self.bins).values(), [tree.tolist() for tree in self.trees])
        create_small_df(spark, [model_row], _MODEL_SCHEMA).write.parquet(
            path, mode="overwrite"
        )

    def score(self, df: DataFrame) -> DataFrame:
        bins, trees = self.bins, self.trees

        @F.arrow_udf("double")
        def predict_probability(features: pa.Array) -> pa.Array:
            return pa.array(
                _sigmoid(_predict_margins(trees, bins.assign(to_matrix(features))))
            )

        return df.withColumn(
            "score", predict_probability(vector_to_array(FEATURES, "float32"))
        )

    def gain_shares(self) -> np.ndarray:
        """Return normalized gain-based feature importances; all 0 if there are no splits."""
        nodes = np.concatenate(self.trees)
        gains = np.bincount(nodes["feature"], nodes["gain"], len(self.bins.n_edges))
        return gains / (gains.sum() or 1)


class _RowBlock(NamedTuple):
    """A batch of rows. ``cells`` holds each row's global bin indices, omitting most frequent bins."""

    binned: np.ndarray
    labels: np.ndarray
    folds: np.ndarray
    draws: np.ndarray
    cells: np.ndarray
    n_cells: np.ndarray
    margins: np.ndarray


class _PassState(NamedTuple):
    """The pass index and each model's trees not yet added to the margins, keyed by tree index."""

    number: int
    bins: Bins
    models: Sequence[BoostingConfig]
    recent: list[dict[int, np.ndarray]]

    def is_growing(self, model: int, tree: int) -> bool:
        return (
            self.models[model].depth_of(tree, self.number)
            < self.models[model].max_depth
        )


def fit_boosting(
    df: DataFrame, bins: Bins, configs: Sequence[BoostingConfig]
) -> list[BoostedTrees]:
    """Fit one model per config in shared passes, with the same results as fitting each separately."""
    blocks = previous_blocks = _build_row_blocks(df, bins, len(configs)).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    ensembles = [BoostedTrees(bins, []) for _ in configs]
    pending_trees = [{} for _ in configs]
    try:
        for pass_index in range(max(config.n_passes for config in configs)):
            for config, trees in zip(configs, pending_trees):
                new_tree_indices = (
                    k
                    for k in range(config.n_trees)
                    if config.depth_of(k, pass_index) == 0
                )
                trees.update(
                    dict.fromkeys(new_tree_indices, create_leaves(0, 0, [0.0]))
                )
            pass_state = _PassState(pass_index, bins, configs, pending_trees)
            if pass_index and pass_index % CHECKPOINT_INTERVAL == 0:
                finished = _pop_finished_trees(pass_state, ensembles)
                blocks = blocks.map(partial(_update_margins, finished))
                blocks.persist(StorageLevel.MEMORY_AND_DISK)
            for (model_index, tree_index), updated_tree in _run_training_pass(
                blocks, pass_state
            ):
                pending_trees[model_index][tree_index] = updated_tree
            if previous_blocks is not blocks:
                previous_blocks.unpersist()
                previous_blocks = blocks
    finally:
        previous_blocks.unpersist()
        blocks.unpersist()
    return [
        BoostedTrees(bins, [*ensemble.trees, *pending.values()])
        for ensemble, pending in zip(ensembles, pending_trees)
    ]


def _build_row_blocks(df: DataFrame, bins: Bins, n_models: int) -> RDD:
    """Pack rows into NumPy blocks. An RDD avoids planning and conversion in hundreds of short passes."""

    def serialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features, *other_columns = batch.columns
            arrays = [
                bins.assign(to_matrix(features)),
                *(column.to_numpy() for column in other_columns),
            ]
            yield pa.record_batch(
                [[array.tobytes()] for array in arrays], _RowBlock._fields[:4]
            )

    def deserialize_block(row: Row) -> _RowBlock:
        labels = np.frombuffer(row.labels, np.int8)
        folds = np.frombuffer(row.folds, np.int8)
        binned = np.frombuffer(row.binned, np.uint8).reshape(len(labels), -1)
        is_stored = binned != bins.commonest
        global_bins = (binned + bins.first_cells)[is_stored].astype(
            np.min_scalar_type(bins.n_cells)
        )
        row_hashes = np.frombuffer(row.draws, np.uint64)
        margins = np.zeros((n_models, len(labels)))
        return _RowBlock(
            binned,
            labels,
            folds,
            row_hashes,
            global_bins,
            is_stored.sum(axis=1),
            margins,
        )

    input_df = df.select(
        vector_to_array(FEATURES, "float32").alias(FEATURES),
        F.col(LABEL).cast("tinyint"),
        (F.col(FOLD) if FOLD in df.columns else F.lit(0)).cast("tinyint").alias(FOLD),
        F.xxhash64(F.monotonically_increasing_id()).alias("draw"),
    )
    serialized_df = input_df.mapInArrow(
        serialize_batches, "binned binary, labels binary, folds binary, draws binary"
    )
    return serialized_df.rdd.map(deserialize_block)


def _pop_finished_trees(
    work: _PassState, ensembles: list[BoostedTrees]
) -> list[list[np.ndarray]]:
    finished = [
        [
            trees.pop(tree_index)
            for tree_index in list(trees)
            if not work.is_growing(model_index, tree_index)
        ]
        for model_index, trees in enumerate(work.recent)
    ]
    for ensemble, trees in zip(ensembles, finished):
        ensemble.trees.extend(trees)
    return finished


def _update_margins(finished: list[list[np.ndarray]], block: _RowBlock) -> _RowBlock:
    margin_deltas = [_predict_margins(trees, block.binned) for trees in finished]
    return block._replace(margins=block.margins + margin_deltas)


def _run_training_pass(
    blocks: RDD, work: _PassState
) -> list[tuple[tuple[int, int], np.ndarray]]:
    """Add a level to every growing tree. Only trees are collected; histograms stay on executors."""
    fan_in = merging.FAN_IN
    n_partitions = blocks.getNumPartitions()
    n_trees = sum(map(len, work.recent))
    histograms = blocks.mapPartitionsWithIndex(
        partial(_compute_partition_histograms, work)
    )
    for n_groups in merging.compute_level_sizes(n_partitions):
        rekeyed = histograms.map(
            lambda pair: ((pair[0][0], pair[0][1] // fan_in), pair[1])
        )
        histograms = rekeyed.reduceByKey(
            _merge_histograms, min(n_partitions, n_groups * n_trees)
        )
    return histograms.map(
        lambda pair: (pair[0][0], _grow_tree_level(work, *pair[0][0], pair[1]))
    ).collect()


def _compute_partition_histograms(
    work: _PassState, partition: int, blocks: Iterator[_RowBlock]
) -> Iterator[tuple]:
    """Yield each growing tree's gradient and Hessian sums per node, then per frontier leaf and bin."""
    blocks = list(blocks)
    for model_index, trees in enumerate(work.recent) if blocks else ():
        margins = [block.margins[model_index] for block in blocks]
        for tree_index, tree in trees.items():
            leaf_indices = [
                predict_leaf_indices(tree, block.binned) for block in blocks
            ]
            if work.is_growing(model_index, tree_index):
                compute_histograms = partial(
                    _compute_block_histograms,
                    work,
                    work.models[model_index],
                    tree_index,
                    tree,
                )
                yield ((model_index, tree_index), partition), sum(
                    map(compute_histograms, blocks, margins, leaf_indices)
                )
            margins = [
                block_margins + tree["value"][nodes]
                for block_margins, nodes in zip(margins, leaf_indices)
            ]


def _compute_block_histograms(
    work: _PassState,
    model: BoostingConfig,
    number: int,
    tree: np.ndarray,
    block: _RowBlock,
    margins: np.ndarray,
    nodes: np.ndarray,
) -> np.ndarray:
    hash_multiplier = np.random.default_rng([SEED, number]).integers(
        2**64, dtype=np.uint64
    ) | np.uint64(1)
    is_sampled = (block.folds != model.held_out) & (
        block.draws * hash_multiplier / 2**64 <= model.row_share
    )
    scores = _sigmoid(margins)
    grad_hess = (scores - block.labels) + 1j * scores * (1 - scores)
    grad_hess *= is_sampled * np.take(model.class_weights, block.labels)
    grad_hess = (
        np.round(grad_hess * _QUANTIZATION_SCALE) / _QUANTIZATION_SCALE
    ).astype(np.complex64)

    leaves = get_frontier_leaves(tree, model.depth_of(number, work.number))
    histogram_offsets = np.zeros(len(tree), np.intp)
    histogram_offsets[leaves] = len(tree) + work.bins.n_cells * np.arange(len(leaves))
    is_active = is_sampled & (histogram_offsets[nodes] > 0)
    entries_per_row = block.n_cells * is_active
    scatter_indices = (
        histogram_offsets[nodes].repeat(entries_per_row)
        + block.cells[is_active.repeat(block.n_cells)]
    )
    sums = np.zeros(len(tree) + work.bins.n_cells * len(leaves), np.complex64)
    np.add.at(sums, nodes, grad_hess)
    np.add.at(sums, scatter_indices, grad_hess.repeat(entries_per_row))
    return sums


def _grow_tree_level(
    work: _PassState, model: int, number: int, sums: np.ndarray
) -> np.ndarray:
    """Return the tree with updated leaf values, splitting frontier leaves where that reduces loss."""
    config = work.models[model]
    tree = work.recent[model][number].copy()
    depth = config.depth_of(number, work.number)
    totals, histograms = np.split(sums.astype(np.complex128), [len(tree)])
    propagate_leaf_totals(tree, totals)
    tree["value"] = config.learning_rate * compute_leaf_values(totals)

    n_features = len(work.bins.n_edges)
    shuffled_features = np.random.default_rng([SEED, number]).permutation(n_features)
    sampled_features = np.sort(
        shuffled_features[: math.ceil(config.column_share * n_features)]
    )
    leaves = get_frontier_leaves(tree, depth)
    histograms = histograms.reshape(-1, work.bins.n_cells)
    splits = find_best_splits(histograms, totals[leaves], work.bins, sampled_features)
    leaves, gain, feature, split_bin, left_sums = (
        values[splits[0] > 1e-6] for values in (leaves, *splits)
    )

    tree["gain"][leaves], tree["feature"][leaves], tree["cut"][leaves] = (
        gain,
        feature,
        split_bin,
    )
    tree["left"][leaves] = len(tree) + 2 * np.arange(len(leaves))
    child_values = compute_leaf_values(
        np.column_stack([left_sums, totals[leaves] - left_sums]).ravel()
    )
    tree = np.append(
        tree, create_leaves(len(tree), depth + 1, config.learning_rate * child_values)
    )
    if config.max_leaves:
        prune_to_max_leaves(tree, config.max_leaves)
    return tree


def _merge_histograms(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return np.add(first, second, dtype=np.complex128)


def _predict_margins(trees: Sequence[np.ndarray], binned: np.ndarray) -> np.ndarray:
    return sum(
        (tree["value"][predict_leaf_indices(tree, binned)] for tree in trees),
        np.zeros(len(binned)),
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2
