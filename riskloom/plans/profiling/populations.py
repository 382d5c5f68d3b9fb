"""Compare applicant populations: default rates by category, and drift between train and test."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.scalars import string_array_literal
from riskloom.operators.binning import (
    compare_bin_distributions,
    count_bins,
    count_group_sizes,
)
from riskloom.operators.columns import union_all
from riskloom.operators.encoding import to_level, stack_string_columns
from riskloom.operators.packed import pack
from riskloom.operators.quantiles import quantile_edges
from riskloom.operators.weights import ClassCounts
from riskloom.plans.features.applications import (
    APPLICATION,
    get_application_numeric_columns,
    clean_applications,
    read_applications,
)
from riskloom.sources.schemas import (
    APPLICANT_KEY,
    CATEGORICAL_SOURCES,
    IS_TRAIN,
    TARGET,
)
from riskloom.sources.tables import read_tables

N_BINS = 10

TRAIN_TEST_FILTERS = (IS_TRAIN, f"NOT {IS_TRAIN}")


def category_default_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the default rate for each category level in the application and history tables.

    Each applicant is counted once per level. ``lift`` is the level's default rate divided by the
    overall default rate.
    """
    tables = read_tables(spark, folder, ["application_train", *CATEGORICAL_SOURCES])
    labels_df = tables["application_train"].select(APPLICANT_KEY, TARGET)
    class_counts = ClassCounts.of(labels_df, TARGET)
    overall_rate = class_counts.positives / max(class_counts.n_rows, 1)

    stack = stack_string_columns(tables)
    levels_df = (
        stack.rows(keep=[APPLICANT_KEY])
        .withColumn("level", to_level("value"))
        .drop("value")
    )
    rates_df = (
        levels_df.distinct()
        .join(labels_df, APPLICANT_KEY)
        .groupBy("column_id", "level")
        .agg(
            F.expr("count(1) AS applicants"),
            F.expr(f"sum({TARGET}) AS defaults"),
            F.expr(f"avg({TARGET}) AS default_rate"),
            F.expr(f"try_divide(avg({TARGET}), {overall_rate!r}D) AS lift"),
        )
    )
    return stack.named(rates_df)


def train_test_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each application column's population stability index (PSI) between train and test.

    Numeric columns are binned at the exact training deciles, and string columns by value. Missing
    values get their own bin.
    """
    applications_df = clean_applications(read_applications(spark, folder))
    group_sizes = count_group_sizes(applications_df, TRAIN_TEST_FILTERS)
    packed = pack(
        applications_df,
        get_application_numeric_columns(applications_df),
        keep=[IS_TRAIN],
    )
    bin_edges = quantile_edges(packed.filter(IS_TRAIN), N_BINS)
    numeric_drift_df = compare_bin_distributions(
        count_bins(packed, bin_edges, TRAIN_TEST_FILTERS), group_sizes
    )

    string_stack = stack_string_columns({APPLICATION: applications_df})
    count_exprs = dict(
        zip(("first", "second"), map("CAST({} AS int)".format, TRAIN_TEST_FILTERS))
    )
    string_counts_df = string_stack.value_counts(
        [IS_TRAIN], count_exprs
    ).withColumnRenamed("value", "bin")
    drift_df = union_all(
        [
            numeric_drift_df.withColumn(
                "column_name", F.get(string_array_literal(packed.columns), "column_id")
            ),
            string_stack.named(
                compare_bin_distributions(string_counts_df, group_sizes)
            ),
        ]
    )
    return drift_df.selectExpr(
        "column_name",
        "n_bins",
        "first_missing AS train_missing",
        "second_missing AS test_missing",
        "divergence AS psi",
    )
