"""Connected components of a graph of integer ids, with a bounded number of edges per task."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators.joins import join_skewed
from riskloom.sources.workspace import stage_as_parquet

EDGE_SCHEMA = "id bigint, root bigint"
EDGES_PER_TASK = 1_000_000


def connected_components(
    edges_df: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Reduce ``(id, root)`` edges to one edge from each id to the smallest id in its component.

    The smallest id has no row of its own. Each task contracts its edges to star graphs, which are
    then merged by pointer jumping. The number of iterations is logarithmic in the longest path.
    """
    edges_df = stage_as_parquet(edges_df.select("id", "root"), "links")
    n_tasks = max(1, math.ceil(edges_df.count() / links_per_task))
    stars_df = _contract_to_stars(edges_df.repartition(n_tasks))
    while not _are_stars_disjoint(stars_df):
        # Each id now has at most one edge per task, regardless of its degree.
        stars_df = _contract_to_stars(
            _compress_paths(stars_df).repartition(n_tasks, "id")
        )
    return stars_df


def build_star_edges(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Return a spanning forest that links each id directly to the smallest id in its component."""
    ids, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(ids))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
    is_leaf = roots != np.arange(len(ids))
    return pa.record_batch({"id": ids[is_leaf], "root": ids[roots[is_leaf]]})


def _contract_to_stars(edges_df: DataFrame) -> DataFrame:
    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if batch_list := list(batches):
            table = pa.Table.from_batches(batch_list)
            yield build_star_edges(table["id"].to_numpy(), table["root"].to_numpy())

    return stage_as_parquet(
        edges_df.mapInArrow(contract_partition, EDGE_SCHEMA), "stars"
    )


def _are_stars_disjoint(stars_df: DataFrame) -> bool:
    """Return True if no id has more than one root and no root is also a leaf."""
    endpoints_df = stars_df.selectExpr(
        "stack(2, id, 1, 0, root, 0, 1) AS (id, as_leaf, as_root)"
    )
    role_counts_df = endpoints_df.groupBy("id").agg(
        (F.sum("as_leaf") + F.max("as_root")).alias("n_roles")
    )
    return role_counts_df.filter("n_roles > 1").count() == 0


def _compress_paths(stars_df: DataFrame) -> DataFrame:
    parents_df = stars_df.groupBy(F.col("id").alias("root")).agg(
        F.min("root").alias("grandparent")
    )
    joined_df = join_skewed(stars_df, parents_df, ["root"], "left")
    return joined_df.selectExpr("id", "coalesce(grandparent, root) AS root")
