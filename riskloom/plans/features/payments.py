"""Instalment payment features per payment, per applicant, per loan and over time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.scalars import safe_ratio
from riskloom.operators.aggregation import (
    Measure,
    to_agg_columns,
    aggregate_by_key,
    build_measures,
)
from riskloom.operators.columns import nan_to_null
from riskloom.operators.joins import join_skewed
from riskloom.plans.features.applications import read_applications
from riskloom.plans.features.history import INSTALLMENT_AGG_SPEC, add_payment_metrics
from riskloom.sources.schemas import APPLICANT_KEY, IS_TRAIN, LOAN_KEY, TARGET
from riskloom.sources.tables import read_table, get_table_path
from riskloom.sources.workspace import resolve_output_folder

PAYMENT_METRICS = ("dpd", "dbd", "payment_difference", "payment_ratio")

# Lookback windows: one quarter, one year and three years.
RECENT_WINDOW_DAYS = (90, 365, 1095)

# Snapshot cutoffs in days relative to the application date: every six months, going back two years.
CUTOFF_DAYS = (0, -180, -360, -540, -720)


def read_payments(
    spark: SparkSession, folder: str, condition: str = "true"
) -> DataFrame:
    """Read the instalment payments and add the ``PAYMENT_METRICS`` columns.

    The SQL ``condition`` is applied before NaN is replaced with null, to allow predicate pushdown.
    Within the condition, NaN therefore compares greater than any number.
    """
    payments = read_table(spark, folder, "installments_payments")
    return add_payment_metrics(payments.filter(condition))


def payment_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Return days past due, days before due, shortfall and payment ratio for each payment."""
    payments = read_payments(spark, folder)
    return payments.select(
        LOAN_KEY, APPLICANT_KEY, "num_instalment_number", *PAYMENT_METRICS
    )


def applicant_payment_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate payment metrics for every current applicant, including those with no payments."""
    spec = {metric: INSTALLMENT_AGG_SPEC[metric] for metric in PAYMENT_METRICS}
    measures = [Measure("n_payments", "count(1)"), *build_measures(spec, "instal_")]
    profile = aggregate_by_key(read_payments(spark, folder), APPLICANT_KEY, measures)
    applicants = read_applications(spark, folder).select(
        IS_TRAIN, APPLICANT_KEY, TARGET
    )
    joined = applicants.join(profile, APPLICANT_KEY, "left").fillna({"n_payments": 0})
    return joined.select(*applicants.columns, *profile.columns[1:])


def loan_level_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate payments by loan and then by applicant, so that loans are weighted equally.

    ``repaid`` is the total paid on a loan divided by its granted credit amount.
    """
    payments = read_payments(
        spark, folder, f"{APPLICANT_KEY} IS NOT NULL AND {LOAN_KEY} IS NOT NULL"
    )
    loan_measures = build_measures({"dpd": ("mean", "max"), "amt_payment": ("sum",)})
    loans = payments.groupBy(APPLICANT_KEY, LOAN_KEY).agg(
        *to_agg_columns(loan_measures)
    )
    previous = nan_to_null(read_table(spark, folder, "previous_application"))
    credit_amounts = aggregate_by_key(
        previous, LOAN_KEY, [Measure("amt_credit", "max(amt_credit)")]
    )
    loans = join_skewed(loans, credit_amounts, [LOAN_KEY], "left", key_source=payments)
    loans = loans.withColumn("repaid", safe_ratio("amt_payment_sum", "amt_credit"))
    count_measures = [
        Measure("n_loans", "count(1)"),
        Measure("late_loans", "count_if(dpd_max > 0)"),
    ]
    spec = {"dpd_mean": ("mean", "max"), "repaid": ("min", "mean")}
    return aggregate_by_key(loans, APPLICANT_KEY, count_measures + build_measures(spec))


def recent_payment_features(
    spark: SparkSession, folder: str, windows: Sequence[int] = RECENT_WINDOW_DAYS
) -> DataFrame:
    """Aggregate days past due and shortfall for the instalments due in each lookback window."""
    lookback_filter = f"days_instalment >= {-max(windows)} AND days_instalment <= 0"
    payments = read_payments(
        spark, folder, f"{APPLICANT_KEY} IS NOT NULL AND {lookback_filter}"
    )
    spec = {"dpd": ("max", "mean"), "payment_difference": ("sum",)}
    return (
        payments.withColumn("window_days", F.explode(F.lit(list(windows))))
        .filter("days_instalment >= -window_days")
        .groupBy(APPLICANT_KEY, "window_days")
        .agg(*to_agg_columns([Measure("n_rows", "count(1)"), *build_measures(spec)]))
    )


def point_in_time_features(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    cutoffs: Sequence[int] = CUTOFF_DAYS,
) -> DataFrame:
    """Backfill payment features as of each cutoff day, without leaking later payments.

    Writes ``payment_snapshots``, partitioned by cutoff day, and returns all stored snapshots. Only
    the partitions for the given ``cutoffs`` are overwritten.
    """
    cutoffs = sorted(set(cutoffs))
    due_filter = f"{APPLICANT_KEY} IS NOT NULL AND days_instalment <= {cutoffs[-1]}"
    payments = read_payments(spark, folder, due_filter)
    snapshots = _build_snapshots(payments, cutoffs)
    path = get_table_path(
        resolve_output_folder(spark, output, "snapshots"), "payment_snapshots"
    )
    writer = snapshots.write.partitionBy("cutoff_day").option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.parquet(path, mode="overwrite")
    # Dynamic partition overwrite skips cutoffs with no rows, so clear those partitions explicitly.
    for cutoff_day in cutoffs:
        if not payments.filter(f"days_instalment <= {cutoff_day}").isEmpty():
            break
        empty_snapshot = snapshots.drop("cutoff_day").filter("false")
        empty_snapshot.write.parquet(
            f"{path}/cutoff_day={cutoff_day}", mode="overwrite"
        )
    return spark.read.schema(snapshots.schema).parquet(path).select(*snapshots.columns)


def _build_snapshots(payments: DataFrame, cutoffs: list[int]) -> DataFrame:
    """Build all snapshots in one scan. Instalments paid after a cutoff count as unpaid for it."""
    is_paid_expr = "(days_entry_payment <= cutoff_day) IS TRUE"
    payments_by_cutoff = payments.withColumn("cutoff_day", F.explode(F.lit(cutoffs)))
    as_of_payments = payments_by_cutoff.filter(
        "days_instalment <= cutoff_day"
    ).selectExpr(
        "cutoff_day",
        APPLICANT_KEY,
        "amt_instalment",
        f"{is_paid_expr} AS paid",
        f"if({is_paid_expr}, dpd, 0) AS dpd",
        f"if({is_paid_expr}, amt_payment, NULL) AS amt_payment",
    )
    count_measures = [
        Measure("n_rows", "count(1)"),
        Measure("unpaid_rows", "count_if(NOT paid)"),
    ]
    spec = {"dpd": ("max", "mean"), "amt_instalment": ("sum",), "amt_payment": ("sum",)}
    return as_of_payments.groupBy("cutoff_day", APPLICANT_KEY).agg(
        *to_agg_columns(count_measures + build_measures(spec))
    )
