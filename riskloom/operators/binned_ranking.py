"""Approximate ranking metrics in a single pass, with guaranteed error bounds."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.names import quote
from riskloom.operators.joins import join_lookup
from riskloom.operators.ranking import (
    count_labels,
    evaluate,
    metric_columns,
    add_precision_recall_f1,
)
from riskloom.sources.workspace import materialize

N_BINS = 2**16

# Maximum absolute error of each estimate.
TOLERANCES = {"auc_roc": 0.001, "pr_auc": 0.005, "f1_score": 0.005}

# Upper bounds on how much the order within bins could change each metric. At best a bin's positives
# all rank above its negatives, and at worst all below. A bin with one distinct score adds no error.
_MIXED_BIN_NEGATIVES = "if(mixed, negatives, 0)"
_BEST_PRECISION = "tp / (tp + fp - negatives)"
_WORST_PRECISION = "(tp - positives + 1) / (tp - positives + 1 + fp)"
_ERROR_BOUNDS = {
    "auc_roc": f"try_divide(sum(positives / 2 * {_MIXED_BIN_NEGATIVES}), 1D * max(tp) * max(fp))",
    "pr_auc": f"""try_divide(
        sum(if(mixed AND positives > 0, positives * ({_BEST_PRECISION} - {_WORST_PRECISION}), 0)),
        max(tp))""",
    "f1_score": f"""
        max(try_divide(2 * tp, tp + fp - {_MIXED_BIN_NEGATIVES} + total_positives)) - max(f1)""",
}


def estimate_ranking_metrics(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute exact counts and estimate the ``TOLERANCES`` metrics, by one or more non-null keys.

    Scores must lie in [0, 1]. They are counted in ``N_BINS`` equal-width bins and treated as tied
    within a bin, so only the bins are sorted. A group falls back to exact evaluation if its scores
    are concentrated in so few bins that the error could exceed a tolerance.
    """
    metric_names = ("n_rows", "positives", *TOLERANCES)
    score_bin = F.expr(f"floor(score * {N_BINS}) AS bin")
    bin_counts = count_labels(
        df, [*keys, score_bin], F.expr("min(score) < max(score) AS mixed")
    )
    partition_by = f"PARTITION BY {', '.join(map(quote, keys))}"
    curve_df = bin_counts.selectExpr(
        "*",
        f"sum(positives) OVER ({partition_by} ORDER BY bin DESC) AS tp",
        f"sum(negatives) OVER ({partition_by} ORDER BY bin DESC) AS fp",
        f"sum(positives) OVER ({partition_by}) AS total_positives",
    )
    exceeds_tolerance = " OR ".join(
        f"{_ERROR_BOUNDS[name]} >= {limit}" for name, limit in TOLERANCES.items()
    )
    too_coarse = F.expr(f"({exceeds_tolerance}) IS TRUE AS too_coarse")
    estimates = materialize(
        add_precision_recall_f1(curve_df)
        .groupBy(*keys)
        .agg(*metric_columns(*metric_names), too_coarse)
    )

    fallback_keys = estimates.filter("too_coarse").select(*keys)
    valid_estimates = estimates.filter("NOT too_coarse").drop("too_coarse")
    if fallback_keys.isEmpty():
        return valid_estimates
    return valid_estimates.unionByName(
        evaluate(join_lookup(df, fallback_keys, keys), keys, metric_names)
    )
