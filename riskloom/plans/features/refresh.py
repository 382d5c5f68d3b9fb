"""Incrementally merge payment deliveries into the stored instalment features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators.incremental import IncrementalAggregator
from riskloom.plans.features.history import INSTALLMENT_AGG_SPEC, add_payment_metrics
from riskloom.sources.delivery_store import DeliveryStore
from riskloom.sources.schemas import APPLICANT_KEY
from riskloom.sources.tables import read_table
from riskloom.sources.workspace import materialize

TOTALS_TABLE = "installment_totals"
FEATURES_TABLE = "installment_features"

_INSTALLMENT_ROLLUP = IncrementalAggregator(
    APPLICANT_KEY, INSTALLMENT_AGG_SPEC, "instal_"
)


class InstallmentFeatureStore:
    """Stores per-applicant instalment features and the partial aggregates used to update them."""

    def __init__(self, spark: SparkSession, folder: str):
        self.tables = DeliveryStore(
            spark,
            folder,
            {TOTALS_TABLE: _INSTALLMENT_ROLLUP.grain, FEATURES_TABLE: [APPLICANT_KEY]},
        )

    def merge(self, payments: DataFrame, delivery: str) -> bool:
        """Upsert a delivery's applicants. Return False if that delivery name was already applied.

        The result matches a full recompute over all their payments, but only new payments are read.
        """
        return self.tables.apply(delivery, lambda: self.changes(payments, delivery))

    def changes(self, payments: DataFrame, delivery: str) -> dict[str, DataFrame]:
        """Return the rows to upsert into the totals and features tables for a delivery."""
        totals = materialize(_INSTALLMENT_ROLLUP.totals(add_payment_metrics(payments)))
        if not self.tables.applied():
            features = _INSTALLMENT_ROLLUP.finish(totals).withColumn(
                "change", F.lit("inserted")
            )
        else:
            affected_keys = totals.select(APPLICANT_KEY).distinct()
            existing_keys = self.tables.read(FEATURES_TABLE, affected_keys).selectExpr(
                APPLICANT_KEY, "'updated' AS change"
            )
            totals = materialize(
                _INSTALLMENT_ROLLUP.merge(
                    self.tables.read(TOTALS_TABLE, affected_keys).union(totals)
                )
            )
            features = _INSTALLMENT_ROLLUP.finish(totals).join(
                existing_keys, APPLICANT_KEY, "left"
            )
            features = features.fillna({"change": "inserted"})
        return {
            TOTALS_TABLE: totals,
            FEATURES_TABLE: features.withColumn("delivery", F.lit(delivery)),
        }

    def features(self) -> DataFrame:
        """Return the stored features with the ``change`` that the latest delivery made to each row."""
        is_latest = F.col("delivery") == self.tables.applied()[-1]
        change_type = (
            F.when(is_latest, F.col("change")).otherwise("unchanged").alias("change")
        )
        stored_features = self.tables.read(FEATURES_TABLE)
        feature_columns = [
            name
            for name in stored_features.columns
            if name.startswith(_INSTALLMENT_ROLLUP.prefix)
        ]
        return stored_features.select(APPLICANT_KEY, change_type, *feature_columns)


def merge_payment_delivery(
    spark: SparkSession, folder: str, output: str, delivery: str
) -> DataFrame:
    """Merge the payments in ``folder``, as the named delivery, into the features in ``output``.

    The merge is idempotent per delivery name, so a failed run is safe to retry.
    """
    store = InstallmentFeatureStore(spark, output)
    store.merge(read_table(spark, folder, "installments_payments"), delivery)
    return store.features()
