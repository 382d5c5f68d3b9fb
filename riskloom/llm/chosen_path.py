"""Set similarity join using Chosen Path (Christiani, Pagh and Sivertsen, ICDE 2018).

Each set is reduced to a MinHash sketch, and all sets start at the root of a tree. A node samples a
few sketch positions and has one child per MinHash value that its sets have at those positions, so
similar sets are likely to share a path. Small nodes compare their sets pairwise, and larger nodes
are split again. Independent trees increase recall.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.arrays import (
    from_list_array,
    sizes_to_offsets,
    offsets_to_parent_indices,
    offsets_to_positions,
    to_list_array,
    utf8_bytes,
)
from riskloom.llm.components import EDGE_SCHEMA, build_star_edges
from riskloom.llm.groups import add_salt, join_group_totals
from riskloom.llm.words import mix64
from riskloom.operators.columns import union_all
from riskloom.sources.workspace import materialize

SKETCH_SIZE = 128


@dataclass(frozen=True)
class ChosenPathForest:
    """A forest in which sets of Jaccard similarity ``threshold`` collide with probability ``recall``.

    This is the worst case: a pair at the threshold whose nodes stay large down to ``max_depth``.
    Node sizes are checked every ``stride`` levels; a node with up to ``node_limit`` sets is small.
    """

    threshold: float = 0.8
    recall: float = 0.9999
    node_limit: int = 64
    stride: int = 3
    max_depth: int = 9
    seed: int = 0

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "The threshold must be in (0, 1], and the recall in (0, 1)"
            )
        if self.max_depth % self.stride:
            raise ValueError("The depth must be a multiple of the stride")

    @property
    def min_agreement(self) -> int:
        """The minimum number of matching sketch positions, using 1% of the false negative budget."""
        return int(
            np.searchsorted(np.cumsum(self._agreement_odds()), (1 - self.recall) / 100)
        )

    @property
    def n_trees(self) -> int:
        """The fewest trees that reach ``recall``, given a shared path's extinction probability."""
        match_rate = np.arange(SKETCH_SIZE + 1) / SKETCH_SIZE
        min_branches, extra_prob = divmod(1 / self.threshold, 1)
        survival_prob = np.ones(SKETCH_SIZE + 1)
        for _ in range(self.max_depth):
            miss_prob = 1 - match_rate * survival_prob
            survival_prob = 1 - miss_prob**min_branches * (
                1 - extra_prob + extra_prob * miss_prob
            )
        survival_prob[: self.min_agreement] = 0
        match_pmf = self._agreement_odds()
        return next(
            n
            for n in count(1)
            if match_pmf @ (1 - survival_prob) ** n <= 1 - self.recall
        )

    def sketch(self, tokens: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Return each set's MinHash sketch, with 16 bits per permutation; null for empty sets."""
        non_empty = np.diff(offsets) > 0
        rng = np.random.default_rng(self.seed)
        permutations = rng.integers(
            2**32, size=(SKETCH_SIZE, 2), dtype=np.uint32
        ) | np.uint32(1)
        tokens32 = tokens.astype(np.uint32)
        starts = offsets[:-1][non_empty]
        sketches = np.zeros((len(non_empty), SKETCH_SIZE), np.uint16)
        for position, (factor, shift) in enumerate(permutations):
            sketches[non_empty, position] = np.minimum.reduceat(
                tokens32 * factor + shift, starts
            )
        return pa.array(
            [sketch.tobytes() for sketch in sketches], pa.binary(), mask=~non_empty
        )

    def _agreement_odds(self) -> np.ndarray:
        """Return the binomial PMF of the matching position count for a pair at the threshold."""
        n, p = SKETCH_SIZE, self.threshold
        return np.array(
            [math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)], float
        )


def find_candidate_edges(sketches_df: DataFrame, forest: ChosenPathForest) -> DataFrame:
    """Return edges connecting all ``id`` pairs that share a node and have a similar ``sketch``.

    Each task emits a spanning forest of its pairs rather than the pairs themselves. Sets in a node
    that is still large at the maximum depth are nearly all similar, so they are linked without
    being compared.
    """
    roots = np.random.default_rng([forest.seed, 1]).integers(2**63, size=forest.n_trees)
    frontier_df = sketches_df.withColumn(
        "nodes", F.lit(roots.tolist()).cast("array<bigint>")
    )
    small_node_dfs = []
    for _ in range(forest.max_depth // forest.stride):
        members_df = add_salt(_expand_frontier(frontier_df, forest), "id")
        members_df = materialize(
            join_group_totals(
                members_df, ["node"], "size > 1", size="count(*)", root="min(id)"
            )
        )
        small_node_dfs.append(members_df.filter(f"size <= {forest.node_limit}"))
        large_nodes_df = members_df.filter(f"size > {forest.node_limit}")
        if large_nodes_df.count() == 0:
            break
        nodes_df = large_nodes_df.groupBy("id").agg(
            F.collect_list("node").alias("nodes")
        )
        frontier_df = materialize(nodes_df.join(sketches_df, "id"))
    edges_df = _compare(union_all(small_node_dfs), sketches_df, forest.min_agreement)
    return edges_df.unionByName(large_nodes_df.select("id", "root").distinct())


def _expand_frontier(frontier_df: DataFrame, forest: ChosenPathForest) -> DataFrame:
    """Return one row per set and node that it reaches after descending ``stride`` levels."""

    @F.arrow_udf("array<bigint>")
    def descend(sketches: pa.Array, node_lists: pa.Array) -> pa.Array:
        minhashes, (nodes, offsets) = _sketches_to_matrix(sketches), from_list_array(
            node_lists
        )
        nodes = nodes.view(np.uint64)
        for _ in range(forest.stride):
            # With 1 / threshold branches, a pair at the threshold shares one child on average.
            n_branches = (1 / forest.threshold + (nodes >> 40) / 2**24).astype(np.int64)
            branch_offsets = sizes_to_offsets(n_branches)
            branch_hashes = mix64(
                nodes.repeat(n_branches)
                + offsets_to_positions(branch_offsets).view(np.uint64)
            )
            offsets = branch_offsets[offsets]
            nodes = mix64(
                branch_hashes
                ^ minhashes[
                    offsets_to_parent_indices(offsets), branch_hashes % SKETCH_SIZE
                ]
            )
        return to_list_array(nodes.view(np.int64), offsets)

    return frontier_df.select("id", F.explode(descend("sketch", "nodes")).alias("node"))


def _compare(
    members_df: DataFrame, sketches_df: DataFrame, min_agreement: int
) -> DataFrame:
    """Compare sketches pairwise within each small node, deduplicating nodes with the same members."""
    nodes_df = members_df.groupBy("node").agg(
        F.sort_array(F.collect_set("id")).alias("ids")
    )
    distinct_df = nodes_df.select("ids").distinct()
    exploded_df = distinct_df.select(
        F.xxhash64("ids").alias("node"), F.explode("ids").alias("id")
    )
    by_node = exploded_df.join(sketches_df, "id").groupBy("node")

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                yield _link_similar_pairs(
                    batch["members"].slice(start, 512), min_agreement
                )

    member_lists_df = by_node.agg(
        F.collect_list(F.struct("id", "sketch")).alias("members")
    )
    return member_lists_df.select("members").mapInArrow(compare_partition, EDGE_SCHEMA)


def _link_similar_pairs(nodes: pa.ListArray, min_agreement: int) -> pa.RecordBatch:
    members = nodes.flatten()
    offsets = sizes_to_offsets(nodes.value_lengths().to_numpy())
    ids = members.field("id").to_numpy()
    minhashes = _sketches_to_matrix(members.field("sketch"))
    n_following = (
        offsets[1:][offsets_to_parent_indices(offsets)] - np.arange(len(ids)) - 1
    )
    pairs = [np.empty((2, 0), np.int64)]
    for distance in range(1, n_following.max() + 1):
        left = np.flatnonzero(n_following >= distance)
        left = left[
            (minhashes[left] == minhashes[left + distance]).sum(axis=1) >= min_agreement
        ]
        pairs.append(ids[[left, left + distance]])
    return build_star_edges(*np.hstack(pairs))


def _sketches_to_matrix(sketches: pa.Array) -> np.ndarray:
    return utf8_bytes(sketches)[0].view(np.uint16).reshape(-1, SKETCH_SIZE)
