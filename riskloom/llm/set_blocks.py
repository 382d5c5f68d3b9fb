"""Verify Jaccard similarity on full sets, in blocks of bounded size.

A candidate cluster that fits in two blocks is compared in a single pass. In a larger cluster, each
block is first compared with the next, which connects the bulk of a near-duplicate group at linear
cost. Only the residual sets outside that bulk are then compared with the whole cluster, so every
edge that affects connectivity is tested. When there are many residual sets, ``link_bounds`` first
prunes those that cannot have an edge, and a long chain of gradually diverging duplicates is
compared only within overlapping candidate groups.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.arrays import from_list_array, offsets_to_parent_indices
from riskloom.llm.components import EDGE_SCHEMA, connected_components, build_star_edges
from riskloom.llm.groups import add_salt, join_group_totals
from riskloom.llm.link_bounds import find_candidate_endpoints
from riskloom.operators.joins import join_lookup
from riskloom.sources.workspace import materialize, stage_as_parquet

# Target block size in tokens. Each set counts as its token count plus a fixed overhead.
BLOCK_WEIGHT = 400_000
SET_OVERHEAD_WEIGHT = 800

# Up to this many residual blocks, direct comparison shuffles less data than pruning would.
MAX_UNPRUNED_BLOCKS = 8

_WEIGHT_EXPR = f"(size(tokens) + {SET_OVERHEAD_WEIGHT})"
_COLUMNS_PER_BATCH = 4096


def find_verified_edges(
    members: DataFrame, threshold: float, block_weight: int = BLOCK_WEIGHT
) -> DataFrame:
    """Return edges that connect sets with similarity of at least ``threshold`` in each ``cluster``.

    The edges yield the same connected components as an all-pairs comparison within each cluster.
    ``members`` contains an ``id``, its ``cluster`` and its distinct ``tokens``, and is read several
    times.
    """
    n_blocks_expr = f"ceil(sum({_WEIGHT_EXPR}) / {block_weight})"
    with_block_counts = join_group_totals(
        add_salt(members, "id"), ["cluster"], "true", n_blocks=n_blocks_expr
    )
    with_blocks = with_block_counts.withColumn(
        "block", F.expr("pmod(xxhash64(id), n_blocks)")
    )
    adjacent_cells = (
        "sequence(greatest(block - 1, 0), least(block, greatest(n_blocks - 2, 0)))"
    )
    edges = stage_as_parquet(
        _compare(with_blocks, adjacent_cells, threshold), "confirmed"
    )

    large_clusters = (
        members.groupBy("cluster")
        .agg(F.expr(n_blocks_expr).alias("n"))
        .filter("n > 2")
        .drop("n")
    )
    large_clusters = materialize(large_clusters)
    if large_clusters.count() == 0:
        return edges
    edges = connected_components(edges)
    with_roots = join_lookup(members, large_clusters, ["cluster"]).join(
        edges, "id", "left"
    )
    with_roots = materialize(with_roots.withColumn("root", F.coalesce("root", "id")))
    return edges.unionByName(_link_residual_sets(with_roots, threshold, block_weight))


def _link_residual_sets(
    members: DataFrame, threshold: float, block_weight: int
) -> DataFrame:
    """Compare the sets outside each cluster's bulk with every set in that cluster."""
    members = members.selectExpr("*", f"{_WEIGHT_EXPR} AS weight", "true AS is_anchor")
    block_plan = _plan_blocks(members, block_weight)
    if block_plan.filter(f"n_stray > {MAX_UNPRUNED_BLOCKS}").count():
        members = _prune_large_clusters(
            join_lookup(members, block_plan, ["cluster"]), threshold, block_weight
        )
        block_plan = _plan_blocks(members, block_weight)
    members = join_lookup(members, block_plan, ["cluster"])
    members = members.withColumn(
        "in_bulk", F.expr("coalesce(root = bulk, NOT is_anchor)")
    )
    # Residual blocks are numbered first, and each is paired with every later block.
    block_expr = (
        "if(in_bulk, n_stray + pmod(xxhash64(id), n_bulk), pmod(xxhash64(id), n_stray))"
    )
    other_blocks = (
        "array_remove(sequence(0L, n_stray + if(in_bulk, 0, n_bulk) - 1), block)"
    )
    cells = f"transform({other_blocks}, other -> array(least(block, other), greatest(block, other)))"
    return _compare(members.withColumn("block", F.expr(block_expr)), cells, threshold)


def _plan_blocks(members: DataFrame, block_weight: int) -> DataFrame:
    """Count the residual (``n_stray``) and bulk (``n_bulk``) blocks of clusters with residual sets.

    Sets in the bulk need not be compared with each other. The bulk is the largest component, whose
    root is stored in ``bulk``. If the non-anchor sets have a greater total weight, they form the
    bulk instead and ``bulk`` is null. ``cost`` estimates the weight shuffled to compare the cluster.
    """
    component_weights = members.groupBy("cluster", "root").agg(
        F.expr("sum(weight) AS weight"),
        F.expr("sum(if(is_anchor, 0, weight)) AS loose"),
    )
    bulk_weight = "greatest(max(weight), sum(loose))"
    block_plan = component_weights.groupBy("cluster").agg(
        F.expr(
            "if(sum(loose) > max(weight), NULL, max(struct(weight, root)).root) AS bulk"
        ),
        F.expr(f"ceil({bulk_weight} / {block_weight}) AS n_bulk"),
        F.expr(f"ceil((sum(weight) - {bulk_weight}) / {block_weight}) AS n_stray"),
        F.expr("double(sum(weight)) AS total"),
    )
    with_cost = block_plan.withColumn(
        "cost", block_plan.total * block_plan.n_stray
    ).drop("total")
    return materialize(with_cost.filter("n_stray > 0"))


def _prune_large_clusters(
    members: DataFrame, threshold: float, block_weight: int
) -> DataFrame:
    """In clusters with many residual blocks, keep only the sets that may still gain an edge."""
    needs_pruning = members.n_stray > MAX_UNPRUNED_BLOCKS
    members_to_prune = members.filter(needs_pruning)
    weights = members_to_prune.groupBy("id", "root").agg(
        F.sum("weight").alias("weight")
    )
    endpoints = _recluster_candidates(
        find_candidate_endpoints(members_to_prune, threshold).join(weights, "id"),
        block_weight,
    )
    remaining = members_to_prune.select("id", "root", "tokens", "weight").join(
        endpoints, "id"
    )
    return materialize(
        remaining.unionByName(members.filter(~needs_pruning).select(remaining.columns))
    )


def _recluster_candidates(endpoints: DataFrame, block_weight: int) -> DataFrame:
    """Assign one ``cluster`` per ``family``, or one per candidate group (``circle``) if cheaper."""
    family_key = "named_struct('family', family, 'is_split', false, 'name', family)"
    circle_key = "named_struct('family', family, 'is_split', true, 'name', circle)"
    alternatives = endpoints.withColumn(
        "cluster", F.expr(f"explode(array({family_key}, {circle_key}))")
    )
    alternatives = alternatives.groupBy("id", "root", "weight", "cluster")
    alternatives = materialize(
        alternatives.agg(F.bool_or("is_anchor").alias("is_anchor"))
    )
    costs_by_family = _plan_blocks(alternatives, block_weight).groupBy("cluster.family")
    split_savings = F.expr("sum(if(cluster.is_split, -cost, cost))")
    split_decisions = materialize(
        costs_by_family.agg((split_savings > 0).alias("is_split"))
    )
    assignments = join_lookup(
        alternatives.select("id", "is_anchor", "cluster.*"),
        split_decisions,
        split_decisions.columns,
    )
    return assignments.selectExpr("id", "name AS cluster", "is_anchor")


def _compare(members: DataFrame, cells: str, threshold: float) -> DataFrame:
    """Replicate each set to its ``cells`` and compare all pairs within each cell."""
    ratio = Fraction(str(threshold))

    def compare_cell(cell: pa.Table) -> pa.Table:
        ids, (tokens, offsets) = cell["id"].to_numpy(), from_list_array(
            cell["tokens"].combine_chunks()
        )
        intersection = _intersection_sizes(tokens, offsets)
        union = np.add.outer(np.diff(offsets), np.diff(offsets)) - intersection
        left, right = np.nonzero(
            np.triu(ratio.denominator * intersection >= ratio.numerator * union, 1)
        )
        return pa.Table.from_batches([build_star_edges(ids[left], ids[right])])

    replicated = members.selectExpr(
        "cluster", f"explode({cells}) AS cell", "id", "tokens"
    )
    return replicated.groupBy("cluster", "cell").applyInArrow(compare_cell, EDGE_SCHEMA)


def _intersection_sizes(tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the tokens shared by each pair of distinct sets, using an incidence matrix product."""
    order = np.argsort(tokens)
    set_indices = offsets_to_parent_indices(offsets)[order]
    equals_next = np.diff(tokens[order]) == 0
    equals_previous = np.append(False, equals_next)
    is_shared = equals_previous | np.append(equals_next, False)
    set_indices = set_indices[is_shared]
    columns = np.cumsum(~equals_previous[is_shared]) - 1

    n_sets = len(offsets) - 1
    n_columns = columns.max(initial=-1) + 1
    sizes = np.zeros((n_sets, n_sets), np.int64)
    for start in range(0, n_columns, _COLUMNS_PER_BATCH):
        batch = slice(*np.searchsorted(columns, [start, start + _COLUMNS_PER_BATCH]))
        incidence = np.zeros(
            (n_sets, min(_COLUMNS_PER_BATCH, n_columns - start)), np.float32
        )
        incidence[set_indices[batch], columns[batch] - start] = 1
        sizes += (incidence @ incidence.T).astype(np.int64)
    return sizes
