"""Read the scorecard call log and filter it to the rows that are valid for evaluation."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.sources.schemas import APPLICANT_KEY, TARGET
from riskloom.sources.tables import read_table

SCORE_LOG = "scorecard_log"

# A failed call logs null, NaN or a value outside [0, 1].
HAS_SCORE = "score >= 0 AND score <= 1"
HAS_LABEL = "label IN (0, 1)"


def read_scored_calls(spark: SparkSession, folder: str) -> DataFrame:
    """Read the calls with a valid score, without deduplicating rows or applicants."""
    return read_table(spark, folder, SCORE_LOG).filter(HAS_SCORE)


def read_labelled_calls(spark: SparkSession, folder: str) -> DataFrame:
    """Read the calls with both a valid score and a valid label."""
    return read_scored_calls(spark, folder).filter(HAS_LABEL)


def read_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Read each training applicant's ground-truth outcome as ``label``."""
    applications = read_table(spark, folder, "application_train")
    return applications.selectExpr(APPLICANT_KEY, f"{TARGET} AS label")
