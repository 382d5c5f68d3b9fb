"""Folds, class weights, preprocessing and a scorecard that use only the application tables."""

from collections.abc import Sequence

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.scalars import string_array_literal
from riskloom.learners.classifiers import fit_logistic
from riskloom.learners.training_set import FEATURES, LABEL, Split
from riskloom.operators.folds import FOLD, N_FOLDS, SEED, assign_folds
from riskloom.operators.packed import VALUES, pack
from riskloom.operators.scaling import (
    SCALING_SCHEMA,
    filled,
    fit_scaling,
    fit_scaling_per_fold,
    standardized,
)
from riskloom.operators.weights import ClassCounts
from riskloom.plans.features.applications import (
    get_application_numeric_columns,
    clean_applications,
    read_applications,
)
from riskloom.session import run_concurrently
from riskloom.sources.schemas import APPLICANT_KEY, IS_TRAIN, TARGET
from riskloom.sources.tables import read_table
from riskloom.sources.workspace import materialize, create_small_df

# Values of C (inverse regularization strength) for the scorecard, strongest penalty first.
REGULARIZATION_PATH = (0.0001, 0.01, 1.0)

# Coefficients are inspected and compared, so they need a tighter tolerance than scoring does.
COEFFICIENT_TOLERANCE = 1e-12


def stratified_folds(spark: SparkSession, folder: str, seed: int = SEED) -> DataFrame:
    """Assign the labelled applicants to five shuffled folds, stratified by target."""
    applications_df = read_table(spark, folder, "application_train")
    return assign_folds(applications_df, APPLICANT_KEY, TARGET, seed=seed)


def class_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the three class-imbalance weights for each labelled applicant."""
    labels_df = read_table(spark, folder, "application_train").select(
        APPLICANT_KEY, TARGET
    )
    class_counts = ClassCounts.of(labels_df, TARGET)
    return labels_df.withColumns(
        {
            "balanced_weight": class_counts.balanced_weight(TARGET),
            "positive_weight": class_counts.positive_weight(TARGET),
            "loss_weight": class_counts.loss_weight(TARGET),
        }
    )


def impute_and_scale_applications(spark: SparkSession, folder: str) -> DataFrame:
    """Impute the numeric application columns with training medians, then standardize them."""
    applications_df = clean_applications(read_applications(spark, folder))
    packed = pack(
        applications_df,
        get_application_numeric_columns(applications_df),
        keep=[IS_TRAIN, APPLICANT_KEY],
    )
    scalings = fit_scaling(packed.filter(IS_TRAIN))
    zipped_values = F.arrays_zip(
        VALUES, filled(scalings).alias("filled"), standardized(scalings).alias("scaled")
    )
    exploded_df = packed.rows.select(
        IS_TRAIN, APPLICANT_KEY, F.posexplode(zipped_values).alias("position", "cell")
    )
    return exploded_df.select(
        IS_TRAIN,
        APPLICANT_KEY,
        F.get(string_array_literal(packed.columns), "position").alias("feature"),
        F.isnull(f"cell.{VALUES}").alias("was_missing"),
        "cell.filled",
        "cell.scaled",
    )


def fit_preprocessing_per_fold(
    applications_df: DataFrame, n_folds: int = N_FOLDS
) -> DataFrame:
    """Fit imputation and scaling for each fold, using only the rows outside that fold.

    The input needs a zero-based ``fold`` column. Fitting per fold avoids the leakage from held-out
    rows that occurs when all folds share a single fit on the full dataset.
    """
    columns = [
        column
        for column in get_application_numeric_columns(applications_df)
        if column != FOLD
    ]
    packed = pack(clean_applications(applications_df), columns, keep=[FOLD])
    rows = [
        (fold, column, *scaling)
        for fold, scalings in enumerate(fit_scaling_per_fold(packed, FOLD, n_folds))
        for column, scaling in zip(columns, scalings)
    ]
    schema = f"{FOLD} int, feature string, {SCALING_SCHEMA}"
    return create_small_df(applications_df.sparkSession, rows, schema).drop(
        "is_constant"
    )


def logistic_coefficients(
    spark: SparkSession, folder: str, penalties: Sequence[float] = REGULARIZATION_PATH
) -> DataFrame:
    """Fit a logistic scorecard on the standardized numeric application columns for each ``c``.

    The coefficients are null unless both classes are present.
    """
    applications_df = clean_applications(read_table(spark, folder, "application_train"))
    packed = pack(
        applications_df, get_application_numeric_columns(applications_df), keep=[TARGET]
    )
    scalings = fit_scaling(packed)
    feature_vector = array_to_vector(standardized(scalings))
    train_df = materialize(
        packed.rows.select(F.col(TARGET).alias(LABEL), feature_vector.alias(FEATURES))
    )
    class_counts = ClassCounts.of(train_df, LABEL)
    split = Split(train_df, train_df, len(packed.columns), class_counts, class_counts)
    terms = [*packed.columns, "intercept"]

    def fit_coefficients(c: float) -> list[tuple]:
        if not class_counts.has_both:
            return [(c, term, None) for term in terms]
        model = fit_logistic(split, c, COEFFICIENT_TOLERANCE).model
        coefficients = model.coefficients.toArray()
        slopes = np.where(
            [scaling.is_constant for scaling in scalings], 0, coefficients
        )
        return [(c, *pair) for pair in zip(terms, [*slopes, model.intercept])]

    rows = [
        row
        for model_rows in run_concurrently(spark, fit_coefficients, penalties)
        for row in model_rows
    ]
    return create_small_df(spark, rows, "c double, term string, coefficient double")
