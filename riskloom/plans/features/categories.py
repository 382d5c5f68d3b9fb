"""Fit, save and apply vocabularies for categorical string columns."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.encoding import (
    VOCABULARY_TABLE,
    Vocabulary,
    sparse_one_hot_encode,
    count_levels,
    load_vocabularies,
    one_hot_encode,
)
from riskloom.plans.features.applications import (
    APPLICATION,
    read_applications,
    union_applications,
)
from riskloom.sources.schemas import (
    APPLICANT_KEY,
    APPLICATION_SOURCES,
    IS_TRAIN,
    STRING_COLUMN_SOURCES,
)
from riskloom.sources.tables import read_tables, write_table
from riskloom.sources.workspace import resolve_output_folder


def category_vocabulary(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Fit and save the ordered levels of every string column, so later runs encode consistently."""
    levels = count_levels(
        union_applications(read_tables(spark, folder, STRING_COLUMN_SOURCES))
    )
    stored_levels = write_table(
        levels, resolve_output_folder(spark, output, "vocabulary"), VOCABULARY_TABLE
    )
    indicator_expr = "concat(column_name, '_', level) AS indicator"
    return stored_levels.selectExpr(
        "table_name", "column_name", "level", "ordinal", indicator_expr, "n_rows"
    )


def one_hot_applications(
    spark: SparkSession, folder: str, output: str | None = None, wide: bool = True
) -> DataFrame:
    """One-hot encode the applications' string columns with a vocabulary shared by train and test.

    Returns the sparse encoding (only the indicators equal to 1). If ``wide`` is True, also writes
    ``encoded_applications`` with one column per indicator. Query planning for that table becomes
    slow beyond a few thousand levels.
    """
    applications = read_applications(spark, folder)
    output = resolve_output_folder(spark, output, "encoded")
    levels = write_table(
        count_levels({APPLICATION: applications}), output, VOCABULARY_TABLE
    )
    if wide:
        vocabulary = load_vocabularies(spark, output).get(APPLICATION, Vocabulary({}))
        write_table(
            one_hot_encode(applications, vocabulary), output, "encoded_applications"
        )
    return sparse_one_hot_encode(applications, levels, [IS_TRAIN, APPLICANT_KEY]).drop(
        "unseen"
    )


def encode_with_saved_vocabulary(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Fit and save a vocabulary on the training set, then encode the test set with the saved copy.

    Nulls get no indicator, and levels absent from the training set are flagged as ``unseen``.
    """
    train, test = read_tables(spark, folder, APPLICATION_SOURCES).values()
    output = resolve_output_folder(spark, output, "vocabulary")
    levels = count_levels({APPLICATION: train}, null_level=False)
    return sparse_one_hot_encode(
        test, write_table(levels, output, VOCABULARY_TABLE), [APPLICANT_KEY]
    )
