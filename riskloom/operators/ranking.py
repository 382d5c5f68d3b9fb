"""Exact ranking metrics for scored rows, computed per group.

Input rows have a ``label`` (1 for positive, 0 for negative) and a ``score``. Labels are first
counted per distinct score, which collapses ties. Running totals are then computed over range
buckets of the score, so a model's rows are never shuffled to a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.operators.running_totals import add_running_totals

# Avoids division by zero in the F1 score when precision and recall are both zero.
F1_SMOOTHING = 1e-10

# Probabilities are clipped to this lower bound to keep the log loss finite.
MIN_PROBABILITY = 1e-15

# SQL expression for the per-row log loss.
LOG_LOSS = f"-ln(greatest(if(label = 1, score, 1 - score), {MIN_PROBABILITY}D))"

# SQL aggregates over a group's score curve. Metrics left undefined by a missing class are null.
# pr_auc is average precision, so it differs from MLlib's evaluator, which interpolates.
METRICS = {
    "n_rows": "sum(positives + negatives)",
    "positives": "sum(positives)",
    "mean_score": "sum((positives + negatives) * score) / sum(positives + negatives)",
    "auc_roc": "try_divide(sum(negatives * (tp - positives / 2)), 1D * max(tp) * max(fp))",
    "pr_auc": "try_divide(sum(positives * precision), sum(positives))",
    "f1_score": "max(f1)",
    "optimal_threshold": "max_by(score, struct(f1, -score)) FILTER (WHERE f1 IS NOT NULL)",
    "brier_score": (
        "sum(positives * (1 - score) * (1 - score) + negatives * score * score)"
        " / sum(positives + negatives)"
    ),
}

QUALITY_METRICS = ("auc_roc", "pr_auc", "f1_score", "optimal_threshold", "brier_score")


def count_labels(
    df: DataFrame, keys: Sequence[Column | str], *extra_aggs: Column
) -> DataFrame:
    """Count ``positives`` and ``negatives`` per group, along with any ``extra_aggs``."""
    positives = F.expr("count_if(label = 1) AS positives")
    return df.groupBy(*keys).agg(
        positives, F.expr("count_if(label = 0) AS negatives"), *extra_aggs
    )


def build_score_curve(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return one curve point per group and distinct score; see ``build_curve_from_counts``."""
    return build_curve_from_counts(count_labels(df, [*keys, "score"]), keys)


def build_curve_from_counts(
    counts_df: DataFrame,
    keys: Sequence[str],
    bucket_expr: Column | None = None,
    also_total: Sequence[str] = (),
) -> DataFrame:
    """Compute classification metrics from label counts, using each score as a threshold.

    Rows scoring at or above the threshold are predicted positive. Adds ``tp`` and ``fp`` (true
    and false positives), ``total_positives``, ``total_negatives``, ``precision``, ``recall`` and
    ``f1``. See ``add_running_totals`` for ``bucket_expr`` and the totals added for ``also_total``.
    """
    count_cols = ["positives", "negatives", *also_total]
    totals_df = add_running_totals(
        counts_df, keys, [F.desc("score")], count_cols, bucket_expr
    )
    curve_df = totals_df.withColumnsRenamed(
        {"running_positives": "tp", "running_negatives": "fp"}
    )
    return add_precision_recall_f1(curve_df)


def add_precision_recall_f1(curve_df: DataFrame) -> DataFrame:
    """Add ``precision``, ``recall`` and ``f1`` from ``tp``, ``fp`` and ``total_positives``."""
    rates_df = curve_df.selectExpr(
        "*",
        "try_divide(tp, tp + fp) AS precision",
        "try_divide(tp, total_positives) AS recall",
    )
    return rates_df.selectExpr(
        "*", f"2 * (precision * recall) / (precision + recall + {F1_SMOOTHING}D) AS f1"
    )


def metric_columns(*metric_names: str) -> list[Column]:
    """Return the named ``METRICS`` as aggregate expressions over a score curve."""
    return [F.expr(f"{METRICS[name]} AS {name}") for name in metric_names]


def evaluate(
    df: DataFrame,
    keys: Sequence[str] = (),
    metric_names: Sequence[str] = ("n_rows", "positives", *QUALITY_METRICS),
) -> DataFrame:
    """Compute the requested metrics from scored rows, returning one row per group."""
    return (
        build_score_curve(df, keys).groupBy(*keys).agg(*metric_columns(*metric_names))
    )
