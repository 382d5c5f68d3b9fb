"""Confidence intervals and significance tests for ROC AUC."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators.folds import SEED
from riskloom.operators.uncertainty import bootstrap_auc, compare_paired_scores
from riskloom.plans.evaluation.score_log import (
    read_labelled_calls,
    read_outcomes,
    read_scored_calls,
)
from riskloom.sources.schemas import APPLICANT_KEY


def bootstrap_auc_interval(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for the ROC AUC of each model with both classes."""
    return bootstrap_auc(read_labelled_calls(spark, folder), ["model"], SEED)


def paired_auc_difference(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the ROC AUC of each pair of models on the labelled applicants scored by both.

    Calls are first aggregated to the maximum score per applicant and model, so an applicant
    contributes at most one row per model pair, regardless of how often they were scored.
    """
    max_scores = (
        read_scored_calls(spark, folder)
        .groupBy(APPLICANT_KEY, "model")
        .agg(F.max("score"))
    )
    labelled_scores = max_scores.toDF(APPLICANT_KEY, "model_a", "score_a").join(
        read_outcomes(spark, folder), APPLICANT_KEY
    )
    paired_scores = labelled_scores.join(
        max_scores.toDF(APPLICANT_KEY, "model_b", "score_b"), APPLICANT_KEY
    )
    return compare_paired_scores(
        paired_scores.filter("model_a < model_b"), ["model_a", "model_b"]
    )
