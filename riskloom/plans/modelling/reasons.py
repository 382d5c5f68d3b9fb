"""Generate reason codes that explain each applicant's score."""

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.feature import ElementwiseProduct
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.scalars import string_array_literal
from riskloom.learners.training_set import FEATURES
from riskloom.operators.packed import largest_values
from riskloom.plans.modelling.scoring import saved_or_new_model
from riskloom.sources.schemas import APPLICANT_KEY
from riskloom.sources.tables import read_table
from riskloom.sources.workspace import resolve_output_folder

N_REASONS = 4


def score_reasons(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    n_reasons: int = N_REASONS,
) -> DataFrame:
    """Return each test applicant's top risk-increasing features, as adverse action notices require.

    ``contribution`` is the amount a feature adds to the log odds of default, relative to its mean
    value. Uses the logistic model saved in ``output``, training one first if none exists.
    """
    output = resolve_output_folder(spark, output, "scoring")
    model = saved_or_new_model(spark, folder, output)
    spark_model = getattr(model.classifier, "model", None)
    if not isinstance(spark_model, LogisticRegressionModel):
        raise ValueError("Reasons need a logistic model, fitted on both outcomes")

    applications_df = read_table(spark, folder, "application_test")
    features_df = model.prepare(applications_df, model.stored_history(spark, output))
    coefficient_scaler = ElementwiseProduct(
        scalingVec=spark_model.coefficients, inputCol=FEATURES, outputCol="terms"
    )
    # Rank within each row's array to avoid a shuffle.
    top_terms = F.posexplode(largest_values(vector_to_array("terms"), n_reasons))
    terms_df = coefficient_scaler.transform(features_df).select(
        APPLICANT_KEY, top_terms.alias("place", "term")
    )
    return terms_df.filter("term.value > 0").select(
        APPLICANT_KEY,
        F.expr("place + 1 AS ordinal"),
        F.get(
            string_array_literal(model.preprocessing.raw_names), "term.position"
        ).alias("feature"),
        F.expr("term.value AS contribution"),
    )
