"""Assess and calibrate model scores as probabilities of default."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.scalars import EPSILON
from riskloom.operators.isotonic import fit_isotonic
from riskloom.operators.ranking import LOG_LOSS, count_labels
from riskloom.plans.evaluation.score_log import read_labelled_calls

N_BANDS = 10


def calibration_table(spark: SparkSession, folder: str) -> DataFrame:
    """Compare predicted and observed default rates in ten score bands.

    ``brier_part`` is each band's contribution to the model's Brier score; the bands sum to it.
    """
    band = F.expr(
        f"least(CAST(floor({N_BANDS} * score) AS int), {N_BANDS - 1}) AS band"
    )
    scores_df = read_labelled_calls(spark, folder)
    bands_df = scores_df.groupBy("model", band).agg(
        F.expr("count(1) AS n_rows"),
        F.expr("avg(score) AS mean_score"),
        F.expr("avg(label) AS default_rate"),
        F.expr("sum((score - label) * (score - label)) AS squares"),
    )
    brier_part_expr = "squares / sum(n_rows) OVER (PARTITION BY model) AS brier_part"
    return bands_df.selectExpr("* EXCEPT (squares)", brier_part_expr)


def isotonic_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Calibrate each model's scores to observed default rates with isotonic regression."""
    return fit_isotonic(read_labelled_calls(spark, folder), ["model"]).selectExpr(
        "model", "score", "positives + negatives AS n_rows", "positives", "calibrated"
    )


def weighted_log_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the class-weighted log loss per model and fold, averaged over rows.

    The positive class weight is derived from the model's other folds, as it would be in training.
    """
    folds_df = count_labels(
        read_labelled_calls(spark, folder),
        ["model", "fold"],
        F.expr(f"sum(label * {LOG_LOSS}) AS positive_loss"),
        F.expr(f"sum((1 - label) * {LOG_LOSS}) AS negative_loss"),
    )
    sum_other_folds = "(sum({0}) OVER (PARTITION BY model) - {0})".format
    weight_expr = f"{sum_other_folds('negatives')} / ({sum_other_folds('positives')} + {EPSILON}D) AS pos_weight"
    return folds_df.selectExpr(
        "*", "positives + negatives AS n_rows", weight_expr
    ).selectExpr(
        "model",
        "fold",
        "n_rows",
        "pos_weight",
        "(pos_weight * positive_loss + negative_loss) / n_rows AS loss",
    )
