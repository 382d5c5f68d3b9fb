"""Ranking metrics for each model: overall, by threshold, by fold and by segment."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.learners.selection import Timing
from riskloom.operators.binned_ranking import estimate_ranking_metrics
from riskloom.operators.columns import ColumnStack, text_columns
from riskloom.operators.encoding import to_level
from riskloom.operators.joins import join_skewed
from riskloom.operators.ranking import (
    count_labels,
    build_curve_from_counts,
    evaluate,
    build_score_curve,
)
from riskloom.plans.evaluation.report import with_timings
from riskloom.plans.evaluation.score_log import (
    HAS_LABEL,
    read_labelled_calls,
    read_scored_calls,
)
from riskloom.sources.schemas import APPLICANT_KEY
from riskloom.sources.tables import read_table


def evaluate_models(
    scores_df: DataFrame, timings: Mapping[str, Timing] | None = None
) -> DataFrame:
    """Evaluate rows of ``model``, ``label`` and ``score``, adding timings in seconds (default 0)."""
    return with_timings(evaluate(scores_df, ["model"]), timings or {})


def evaluate_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each model's ROC AUC, average precision, best F1 and its threshold, and Brier score.

    The score log does not record timings, so those columns are dropped.
    """
    return evaluate_models(read_labelled_calls(spark, folder)).drop(*Timing._fields)


def approx_ranking_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each model's ROC AUC within 0.001, and average precision and best F1 within 0.005."""
    return estimate_ranking_metrics(read_labelled_calls(spark, folder), ["model"])


def precision_recall_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Return each model's precision-recall and ROC curves, with one point per distinct score."""
    return build_score_curve(read_labelled_calls(spark, folder), ["model"]).selectExpr(
        "model",
        "score AS threshold",
        "tp",
        "fp",
        "precision",
        "recall",
        "try_divide(fp, total_negatives) AS false_positive_rate",
    )


def best_f1_decisions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each model's confusion matrix and unlabelled decision counts at its best-F1 threshold.

    The threshold is chosen on labelled rows only. Unlabelled rows are accumulated along the same
    curve, so the score log is read only once.
    """
    unlabelled_count = F.expr(f"count_if(({HAS_LABEL}) IS NOT TRUE) AS unlabelled")
    counts_df = count_labels(
        read_scored_calls(spark, folder), ["model", "score"], unlabelled_count
    )
    candidates_df = build_curve_from_counts(
        counts_df, ["model"], also_total=["unlabelled"]
    ).filter("total_positives > 0 AND positives + negatives > 0")
    decisions_expr = """
        struct(score AS threshold, tp, fp, total_positives - tp AS fn, total_negatives - fp AS tn,
               running_unlabelled AS unlabelled_flagged,
               total_unlabelled - running_unlabelled AS unlabelled_passed)
    """
    best_decisions = F.expr(f"max_by({decisions_expr}, struct(f1, -score)) AS best")
    return candidates_df.groupBy("model").agg(best_decisions).select("model", "best.*")


def score_deciles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each model's cumulative default capture rate and lift by decile, riskiest first.

    Tied scores share a decile, so some deciles may be empty if a model has few distinct scores.
    """
    curve_df = build_score_curve(read_labelled_calls(spark, folder), ["model"])
    total_rows = "(total_positives + total_negatives)"
    rows_above = "(tp + fp - positives - negatives)"
    decile = F.expr(f"CAST(1 + 10 * {rows_above} DIV {total_rows} AS int) AS decile")
    default_rate = "sum(positives) / sum(positives + negatives)"
    return curve_df.groupBy("model", decile).agg(
        F.expr("sum(positives + negatives) AS n_rows"),
        F.expr("sum(positives) AS positives"),
        F.expr("min(score) AS min_score"),
        F.expr("max(score) AS max_score"),
        F.expr("max(recall) AS captured"),
        F.expr(
            f"try_divide({default_rate}, max(total_positives / {total_rows})) AS lift"
        ),
    )


def fold_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each model's per-fold metrics, along with its ROC AUC pooled across folds."""
    # Emit each row twice: once for its own fold, and once with a null fold for the pooled metrics.
    exploded_df = read_labelled_calls(spark, folder).withColumn(
        "fold", F.expr("explode(array(fold, NULL))")
    )
    metric_names = ["n_rows", "positives", "auc_roc", "pr_auc", "brier_score"]
    pooled_auc_expr = "max(if(fold IS NULL, auc_roc, NULL)) OVER (PARTITION BY model) AS pooled_auc_roc"
    metrics_df = evaluate(exploded_df, ["model", "fold"], metric_names)
    return metrics_df.selectExpr("*", pooled_auc_expr).filter("fold IS NOT NULL")


def segment_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate each model on every level of every string column of the labelled applications."""
    applications_df = read_table(spark, folder, "application_train")
    segment_cols = text_columns(applications_df)
    scores_df = read_labelled_calls(spark, folder).select(
        APPLICANT_KEY, "model", "label", "score"
    )
    joined_df = join_skewed(
        scores_df, applications_df.select(APPLICANT_KEY, *segment_cols), [APPLICANT_KEY]
    )
    stack = ColumnStack({"calls": joined_df}, lambda _: segment_cols, "string")
    segments_df = stack.rows(keep=["model", "label", "score"]).withColumn(
        "level", to_level("value")
    )
    metric_names = ["n_rows", "positives", "mean_score", "auc_roc", "brier_score"]
    metrics_df = stack.named(
        evaluate(segments_df, ["model", "column_id", "level"], metric_names)
    )
    return metrics_df.select("model", "column_name", "level", *metric_names)
