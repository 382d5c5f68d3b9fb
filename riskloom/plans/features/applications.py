"""Features derived from the current application."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.names import quote
from riskloom.functions.scalars import safe_ratio, sentinel_to_null
from riskloom.operators.columns import (
    numeric_columns,
    sanitize_column_names,
    union_all,
    nan_to_null,
)
from riskloom.operators.encoding import Vocabulary, fit_vocabulary, one_hot_encode
from riskloom.plans.features.blocks import Block
from riskloom.sources.schemas import (
    APPLICANT_KEY,
    APPLICATION_SOURCES,
    IS_TRAIN,
    NO_DATE_SENTINEL,
    TARGET,
)
from riskloom.sources.tables import read_tables
from riskloom.sources.workspace import resolve_output_folder

# Name of the unioned train and test application table, and of its feature block.
APPLICATION = "application"

NON_FEATURE_COLUMNS = (IS_TRAIN, APPLICANT_KEY, TARGET)

# Affordability ratios: feature name -> (numerator, denominator).
RATIOS = {
    "income_credit_perc": ("amt_income_total", "amt_credit"),
    "income_per_person": ("amt_income_total", "cnt_fam_members"),
    "annuity_income_perc": ("amt_annuity", "amt_income_total"),
    "payment_rate": ("amt_annuity", "amt_credit"),
}


def union_applications(sources: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Return the sources with train and test unioned as ``application``, flagged by ``is_train``."""
    train, test = (sources[name] for name in APPLICATION_SOURCES)
    flagged_splits = [
        train.withColumn(IS_TRAIN, F.lit(True)),
        test.withColumn(IS_TRAIN, F.lit(False)),
    ]
    history_tables = {
        name: table
        for name, table in sources.items()
        if name not in APPLICATION_SOURCES
    }
    return {APPLICATION: union_all(flagged_splits), **history_tables}


def read_applications(spark: SparkSession, folder: str) -> DataFrame:
    """Read and union the train and test applications. Both tables must exist."""
    return union_applications(read_tables(spark, folder, APPLICATION_SOURCES))[
        APPLICATION
    ]


def clean_applications(applications: DataFrame) -> DataFrame:
    """Replace NaN values and the missing-date sentinel in ``days_employed`` with null."""
    days_employed = sentinel_to_null("days_employed", NO_DATE_SENTINEL)
    return nan_to_null(applications).withColumn("days_employed", days_employed)


def get_application_numeric_columns(applications: DataFrame) -> list[str]:
    """Return the names of the numeric feature columns."""
    return numeric_columns(applications, exclude=NON_FEATURE_COLUMNS)


def build_application_block(applications: DataFrame, vocabulary: Vocabulary) -> Block:
    """Build the application block: numeric columns, affordability ratios, then one-hot indicators."""
    ratios = {name: safe_ratio(*operands) for name, operands in RATIOS.items()}
    enriched = clean_applications(applications).withColumns(ratios)
    key_columns = [
        column for column in NON_FEATURE_COLUMNS if column in enriched.columns
    ]
    numeric_features = [
        column
        for column in get_application_numeric_columns(enriched)
        if column not in vocabulary.levels
    ]
    reordered = enriched.selectExpr(
        *map(quote, [*key_columns, *numeric_features, *vocabulary.levels])
    )
    return Block(
        sanitize_column_names(one_hot_encode(reordered, vocabulary)),
        numeric_features,
        vocabulary.indicators,
    )


def application_features(
    spark: SparkSession, folder: str, output: str | None = None, null_level: bool = True
) -> DataFrame:
    """Union all applications, null out the missing-date sentinel and add four affordability ratios.

    Writes the block with its one-hot indicators and returns it without them. If ``null_level`` is
    False, nulls get no indicator column.
    """
    applications = read_applications(spark, folder)
    block = build_application_block(
        applications, fit_vocabulary(applications, null_level)
    )
    stored_block = block.store(
        resolve_output_folder(spark, output, "blocks"), APPLICATION
    )
    return stored_block.rows.selectExpr(
        IS_TRAIN, APPLICANT_KEY, *map(quote, block.fixed), TARGET
    )
