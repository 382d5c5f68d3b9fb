"""Compute the exact ROC AUC of many columns, treating each column as a score."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators.packed import VALUES, Packed
from riskloom.operators.ranking import count_labels

# Order-preserving log-scale bucket id, with four buckets per power of two. Regardless of the data,
# a bucket holds at most about 2.5 million distinct single-precision values.
_SCORE_BUCKET_EXPR = (
    "CAST(sign(score) * (floor(4 * coalesce(log2(abs(score)), 0)) + 5000) AS int)"
)


def compute_column_aucs(packed: Packed, label: str) -> DataFrame:
    """Return ``n_values``, ``positives`` and ``auc_roc`` by ``column_id``, ignoring missing values.

    The AUC counts concordant positive-negative pairs. Pairs within a score bucket are counted
    locally, and pairs across buckets are derived from the bucket totals. The table is therefore
    scanned once, and no column is ever sorted in a single task.
    """
    explode_expr = f"posexplode_outer({VALUES}) AS (column_id, score)"
    scores_df = packed.rows.selectExpr(f"{label} AS label", explode_expr).dropna(
        subset="score"
    )
    counts = count_labels(scores_df, ["column_id", "score"])
    score_stats = counts.selectExpr(
        "*", f"{_SCORE_BUCKET_EXPR} AS range", "positives / 2 * negatives AS pairs"
    )
    bucket_stats = _merge_partial_aucs(score_stats, ["column_id", "range"], "score")

    # Add zero counts so that columns with no values still appear in the output.
    column_ids = packed.rows.sparkSession.range(len(packed.columns), numPartitions=1)
    zero_counts = column_ids.selectExpr("CAST(id AS int)", "0", "0L", "0L", "0D")
    return _merge_partial_aucs(
        bucket_stats.union(zero_counts), ["column_id"], "range"
    ).selectExpr(
        "column_id",
        "positives + negatives AS n_values",
        "positives",
        "try_divide(pairs, 1D * positives * negatives) AS auc_roc",
    )


def _merge_partial_aucs(
    partials_df: DataFrame, keys: list[str], order_by: str
) -> DataFrame:
    """Merge ordered partial counts, also pairing each row's positives with all lower negatives."""
    window = (
        f"PARTITION BY {', '.join(keys)} ORDER BY {order_by} ROWS UNBOUNDED PRECEDING"
    )
    cumulative_df = partials_df.selectExpr(
        "*", f"sum(negatives) OVER ({window}) - negatives AS below"
    )
    return cumulative_df.groupBy(*keys).agg(
        F.expr("sum(positives) AS positives"),
        F.expr("sum(negatives) AS negatives"),
        F.expr("sum(pairs + 1D * positives * below) AS pairs"),
    )
