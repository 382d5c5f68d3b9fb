"""Incrementally update history features from streams of payments and monthly bureau reports.

These features accept arbitrarily late data, so their state never expires. State is kept in the
stored tables, and each micro-batch upserts only the affected applicants.
"""

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.aggregation import Measure, aggregate_by_key
from riskloom.operators.joins import join_skewed
from riskloom.plans.features.refresh import InstallmentFeatureStore
from riskloom.sources.buckets import BUCKET, in_buckets_of, write_bucketed
from riskloom.sources.delivery_store import DeliveryStore
from riskloom.sources.files import is_complete
from riskloom.sources.schemas import APPLICANT_KEY, ARREARS_STATUSES, CREDIT_KEY
from riskloom.sources.tables import read_table
from riskloom.sources.workspace import materialize, resolve_output_folder
from riskloom.streaming.runner import read_stream, run_stream

CREDIT_TOTALS_TABLE = "credit_totals"
BUREAU_SUMMARY_TABLE = "bureau_summary"

_REPORT_AGGREGATES = (
    Measure("months_min", "min(months_balance)"),
    Measure("months_max", "max(months_balance)"),
    Measure("size", "count(1)"),
    Measure("arrears", f"count_if(status IN {ARREARS_STATUSES})"),
)
_TOTALS_MERGE_AGGREGATES = (
    Measure("months_min", "min(months_min)"),
    Measure("months_max", "max(months_max)"),
    Measure("size", "sum(size)"),
    Measure("arrears", "sum(arrears)"),
)
_CREDIT_AGGREGATES = (
    Measure("n_credits", "count(1)"),
    Measure("months_min", "min(months_min)"),
    Measure("months_max", "max(months_max)"),
    Measure("size_mean", "avg(size)"),
    Measure("size_sum", "sum(size)"),
    Measure("arrears_share", "avg(arrears / size)"),
)


def stream_installment_features(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Update each applicant's installment features as payments arrive."""
    store = InstallmentFeatureStore(
        spark, resolve_output_folder(spark, output, "installments")
    )
    payments_df = read_stream(spark, folder, "installments_payments")
    run_stream(payments_df, store.tables, store.changes, interval)
    return store.features().drop("change")


def stream_bureau_features(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Update each applicant's bureau credit summary as monthly reports arrive.

    The ``bureau`` table is treated as static. Credits are weighted equally in ``arrears_share``.
    """
    owners_df = (
        read_table(spark, folder, "bureau").select(APPLICANT_KEY, CREDIT_KEY).dropna()
    )
    table_keys = {
        CREDIT_TOTALS_TABLE: [CREDIT_KEY],
        BUREAU_SUMMARY_TABLE: [APPLICANT_KEY],
    }
    store = DeliveryStore(
        spark, resolve_output_folder(spark, output, "bureau"), table_keys
    )
    reports_df = read_stream(spark, folder, "bureau_balance")
    run_stream(
        reports_df,
        store,
        lambda batch_df, _: _compute_bureau_changes(batch_df, owners_df, store),
        interval,
    )
    return store.read(BUREAU_SUMMARY_TABLE)


def _compute_bureau_changes(
    reports_df: DataFrame, owners_df: DataFrame, store: DeliveryStore
) -> dict[str, DataFrame]:
    """Return updated totals for the batch's credits and updated summaries for their applicants."""
    updated_totals_df = credits_df = materialize(
        aggregate_by_key(reports_df, CREDIT_KEY, _REPORT_AGGREGATES)
    )
    if store.applied():
        batch_keys_df = updated_totals_df.select(CREDIT_KEY)
        stored_totals_df = store.read(CREDIT_TOTALS_TABLE, batch_keys_df)
        updated_totals_df = materialize(
            aggregate_by_key(
                stored_totals_df.union(updated_totals_df),
                CREDIT_KEY,
                _TOTALS_MERGE_AGGREGATES,
            )
        )
        # Recomputing a summary also needs the applicant's credits that are not in this batch.
        affected_applicants_df = (
            _lookup_credit_owners(owners_df, batch_keys_df, store)
            .select(APPLICANT_KEY)
            .distinct()
        )
        owners_df = _lookup_credit_owners(owners_df, affected_applicants_df, store)
        unchanged_keys_df = (
            owners_df.select(CREDIT_KEY)
            .distinct()
            .join(batch_keys_df, CREDIT_KEY, "left_anti")
        )
        credits_df = store.read(CREDIT_TOTALS_TABLE, unchanged_keys_df).union(
            updated_totals_df
        )
    summaries_df = aggregate_by_key(
        join_skewed(owners_df, credits_df, [CREDIT_KEY]),
        APPLICANT_KEY,
        _CREDIT_AGGREGATES,
    )
    return {CREDIT_TOTALS_TABLE: updated_totals_df, BUREAU_SUMMARY_TABLE: summaries_df}


def _lookup_credit_owners(
    owners_df: DataFrame, keys_df: DataFrame, store: DeliveryStore
) -> DataFrame:
    """Return the applicant-credit pairs that match ``keys_df``.

    Reads from a copy of ``owners_df`` that is bucketed by the join key and written on first use.
    """
    (join_key,) = keys_df.columns
    path = f"{store.folder}/owners_by_{join_key}"
    if not is_complete(store.spark, path):
        write_bucketed(owners_df, path, join_key)
    pruned_df = (
        store.spark.read.parquet(path)
        .filter(in_buckets_of(keys_df, join_key))
        .drop(BUCKET)
    )
    return materialize(join_skewed(pruned_df, keys_df, [join_key]))
