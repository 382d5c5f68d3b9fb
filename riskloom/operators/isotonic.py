"""Exact, distributed isotonic regression of labels on scores, fitted per group.

The pool adjacent violators algorithm (PAVA) reaches the same optimum in any merge order, so each
score range is pooled independently and the remaining pools are merged in a tree. Positive rates
strictly increase within a pooled range, so n rows leave at most about n ** (2 / 3) pools.
MLlib's ``IsotonicRegression`` fits only one group and collects the pools from all partitions.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.operators.ranking import count_labels
from riskloom.operators.running_totals import BUCKET, add_range_buckets
from riskloom.session import get_shuffle_partitions

# Number of adjacent bucket groups merged at each level of the tree.
FAN_IN = 64


def fit_isotonic(df: DataFrame, keys: Sequence[str], fan_in: int = FAN_IN) -> DataFrame:
    """Return the label counts and ``calibrated`` positive rate for each distinct score.

    Within each group, ``calibrated`` is the non-decreasing function of the score that minimizes
    the squared error against the labels.
    """
    counts_df = add_range_buckets(count_labels(df, [*keys, "score"]), [*keys, "score"])
    pools_df = counts_df.withColumn("last_bucket", F.col(BUCKET))
    for group_expr in _build_merge_level_exprs(get_shuffle_partitions(df), fan_in):
        level_df = pools_df.withColumn("run", F.expr(group_expr))
        pools_df = level_df.groupBy(*keys, "run").applyInPandas(
            _pool_adjacent_violators, level_df.schema
        )

    # Emit a marker row in every bucket a pool spans, sorted just before the pool's lowest score,
    # so that its rate can be forward-filled.
    markers_df = pools_df.select(
        *keys,
        "score",
        F.explode(F.sequence(BUCKET, "last_bucket")).alias(BUCKET),
        F.expr("positives / (positives + negatives) AS rate"),
    )
    fill_window = (
        Window.partitionBy(*keys, BUCKET)
        .orderBy("score", F.desc("rate"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        counts_df.unionByName(markers_df, allowMissingColumns=True)
        .withColumn("calibrated", F.last("rate", ignorenulls=True).over(fill_window))
        .where("rate IS NULL")
        .drop("rate", BUCKET)
    )


def _build_merge_level_exprs(n_buckets: int, fan_in: int) -> list[str]:
    """Return the SQL grouping expression for each merge level, from single buckets to one group."""
    widths = [1]
    while widths[-1] * fan_in < n_buckets:
        widths.append(widths[-1] * fan_in)
    return [*(f"{BUCKET} DIV {width}" for width in widths), "0"]


def _pool_adjacent_violators(pools: pd.DataFrame) -> pd.DataFrame:
    """Merge adjacent pools until their positive rates are strictly increasing.

    Rates are compared exactly, by integer cross-multiplication.
    """
    pools = pools.sort_values("score")
    stack: list[tuple[int, int, int]] = []
    runs = _pool_decreasing_runs(pools[["positives", "negatives"]].to_numpy())
    for start, (positives, negatives) in runs:
        while stack and stack[-1][1] * negatives >= positives * stack[-1][2]:
            start, prev_positives, prev_negatives = stack.pop()
            positives += prev_positives
            negatives += prev_negatives
        stack.append((start, positives, negatives))
    starts, positives, negatives = map(list, zip(*stack))
    ends = [start - 1 for start in [*starts[1:], len(pools)]]
    return pools.iloc[starts].assign(
        positives=positives,
        negatives=negatives,
        last_bucket=pools["last_bucket"].to_numpy()[ends],
    )


def _pool_decreasing_runs(counts: np.ndarray) -> zip:
    """Pool clearly non-increasing runs in vectorized passes, until a pass removes 10% or less."""
    starts, prev_size = np.arange(len(counts)), np.inf
    while len(starts) < 0.9 * prev_size:
        prev_size = len(starts)
        rates = counts[:, 0] / counts.sum(axis=1)
        is_violator = (
            (rates[1:] < rates[:-1]) | (counts[1:, 0] == 0) | (counts[:-1, 1] == 0)
        )
        run_starts = np.flatnonzero(np.append(True, ~is_violator))
        starts = starts[run_starts]
        counts = np.add.reduceat(counts, run_starts)
    return zip(starts.tolist(), counts.tolist())
