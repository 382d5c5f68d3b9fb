"""Tests for tables that are updated incrementally, one delivery at a time."""

import pytest
from pyarrow import parquet

from riskloom.plans.features.refresh import merge_payment_delivery
from riskloom.sources.delivery_store import DeliveryStore
from tests.awkward_tables import make_table, write
from tests.support import collect_by_key


@pytest.fixture
def store(spark, tmp_path):
    return DeliveryStore(spark, str(tmp_path), {"current": ["key"]}, snapshot_every=2)


def apply_delivery(store: DeliveryStore, delivery_id: str, *keys: int) -> bool:
    df = store.spark.createDataFrame(
        [(delivery_id, key) for key in keys], "value string, key int"
    )
    return store.apply(delivery_id, lambda: {"current": df, "log": df})


def test_keyed_tables_keep_latest_row_across_snapshots(store):
    for delivery_id, keys in {
        "a": (1, 2, 3),
        "b": (2,),
        "c/2024": (3, 4),
        "d": (),
        "e": (4,),
    }.items():
        assert apply_delivery(store, delivery_id, *keys)
    assert store.applied() == ["a", "b", "c/2024", "d", "e"]
    assert sorted(store.read("current").collect()) == [
        ("a", 1),
        ("b", 2),
        ("c/2024", 3),
        ("e", 4),
    ]
    assert all("version=4" in file for file in store.read("current").inputFiles())
    assert store.read("log").count() == 7


def test_failed_delivery_is_not_visible_and_retry_is_idempotent(store, failing_marker):
    apply_delivery(store, "a", 1)
    with failing_marker():
        apply_delivery(store, "b", 1, 2)
    assert store.read("current").collect() == store.read("log").collect() == [("a", 1)]

    assert apply_delivery(store, "b", 1, 2)
    assert not apply_delivery(store, "b", 1, 2)
    assert sorted(store.read("log").collect()) == [("a", 1), ("b", 1), ("b", 2)]


def test_payment_delivery_upserts_only_affected_applicants(spark, tmp_path):
    def merge_payments(delivery_id: str, *payments: tuple) -> dict:
        columns = ("sk_id_curr", "num_instalment_version", "amt_payment")
        table = make_table(
            "installments_payments", [dict(zip(columns, row)) for row in payments]
        )
        folder = write(tmp_path / delivery_id, {"installments_payments": table})
        merged_df = merge_payment_delivery(
            spark, folder, str(tmp_path / "store"), delivery_id
        )
        result_columns = (
            "change",
            "instal_num_instalment_version_nunique",
            "instal_amt_payment_mean",
        )
        rows = collect_by_key(
            merged_df.select("sk_id_curr", *result_columns), "sk_id_curr"
        )
        return {key: row[1:] for key, row in rows.items()}

    merge_payments("january", (1, 1.0, 10.0), (2, 0.0, 10.0), (2, None, 20.0))
    february_payments = [
        (2, -0.0, 60.0),
        (2, 3.0, None),
        (3, None, None),
        (None, 1.0, 1.0),
    ]
    expected = {
        1: ("unchanged", 1, 10.0),
        2: ("updated", 2, 30.0),
        3: ("inserted", 0, None),
    }
    assert merge_payments("february", *february_payments) == expected
    assert merge_payments("february", *february_payments) == expected
    written_df = spark.read.parquet(
        str(tmp_path / "store/installment_features/version=1")
    )
    assert collect_by_key(written_df, "sk_id_curr").keys() == {2, 3}
