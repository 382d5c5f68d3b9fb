"""Tests for comparing, merging and loading a later extract. All tables are synthetic."""

from unittest.mock import patch

import pyarrow as pa
import pytest
from pyarrow import csv

from riskloom.plans.features.delivered_blocks import store_delivered_blocks
from riskloom.plans.features.extract_merge import merge_extract, refresh_feature_tables
from riskloom.plans.features.wide_tables import FeatureTables
from riskloom.plans.profiling.changes import extract_changes
from riskloom.sources.tables import read_table, write_table
from tests.awkward_tables import make_table_from_tuples, write
from tests.support import collect_by_key

NAN = float("nan")

INITIAL_EXTRACT = {
    "application_train": make_table_from_tuples(
        "application_train",
        "sk_id_curr target occupation_type",
        (1, 0, "old"),
        (2, 1, "both"),
    ),
    "application_test": make_table_from_tuples(
        "application_test",
        "sk_id_curr occupation_type cnt_children amt_credit",
        *[(3, "old", 1, 50), (4, "both", 2, 60)],
    ),
    "bureau": make_table_from_tuples(
        "bureau", "sk_id_curr sk_id_bureau", (3, 10), (4, 11)
    ),
    "bureau_balance": make_table_from_tuples(
        "bureau_balance", "sk_id_bureau status", (10, "C"), (11, "X"), (9, "X")
    ),
    "pos_cash_balance": make_table_from_tuples(
        "pos_cash_balance", "sk_id_curr sk_dpd", (3, 1), (4, 2)
    ),
    "credit_card_balance": make_table_from_tuples(
        "credit_card_balance", "sk_id_curr sk_dpd", (1, 3)
    ),
}

LATER_EXTRACT = {
    "application_test": make_table_from_tuples(
        "application_test",
        "sk_id_curr occupation_type cnt_children",
        *[(4, None, 2), (70_000, "Both", 300), (6, "both", 0)],
    ).append_column("amt_rent", [[1.5, NAN, None]]),
    "bureau": make_table_from_tuples(
        "bureau", "sk_id_curr sk_id_bureau", (6, 20), (6, 20), (70_000, 20), (3, 21)
    ),
    "bureau_balance": make_table_from_tuples(
        "bureau_balance",
        "sk_id_bureau status",
        *[(20, "C"), (20, "R"), (20, "R"), (20, None), (21, "R")],
    ),
}

ACCOUNTS = (
    make_table_from_tuples(
        "credit_card_balance", "sk_id_curr sk_dpd", (6, 5), (6, 7), (6, 9)
    )
    .append_column("is_card", [[1, 0, None]])
    .append_column("cnt_instalment", pa.nulls(3, pa.float64()))
    .append_column("cnt_instalment_future", pa.nulls(3, pa.float64()))
    .append_column("amt_fees", pa.nulls(3, pa.float64()))
)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    later_tables = {f"later_{name}": table for name, table in LATER_EXTRACT.items()}
    later_tables["later_account_balance"] = ACCOUNTS
    return write(tmp_path_factory.mktemp("extracts"), INITIAL_EXTRACT | later_tables)


def test_changes_are_counted_in_extract_containing_the_column_or_level(spark, folder):
    assert sorted(extract_changes(spark, folder).collect()) == [
        ("application", "amt_rent", "column_added", "", 1, 1 / 3, 1),
        ("application", "occupation_type", "level_added", "Both", 1, 1 / 3, 1),
        ("application", "occupation_type", "level_dropped", "old", 2, 0.5, 2),
        ("bureau_balance", "status", "level_added", "R", 3, 0.6, 2),
        ("bureau_balance", "status", "level_dropped", "X", 2, 2 / 3, 1),
        ("credit_card_balance", "amt_fees", "column_added", "", 0, 0.0, 0),
    ]


def test_identical_extracts_have_no_changes(spark, folder):
    assert extract_changes(spark, folder, prefix="").collect() == []


@pytest.fixture(scope="module")
def refreshed(spark, folder, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("refreshed"))
    return output_dir, collect_by_key(
        refresh_feature_tables(spark, folder, output_dir), "sk_id_curr", "feature"
    )


@pytest.mark.parametrize(
    ("feature", "expected"),
    [
        ("amt_credit", [50, None, None, None]),
        ("cnt_children", [1, 2, 0, 300]),
        ("occupation_type_both", [0, 0, 1, 0]),
        ("occupation_type_nan", [0, 1, 0, 0]),
        ("bureau_status_C_mean_mean", [1, None, 0.25, 0.25]),
        ("bureau_status_nan_mean_mean", [0, None, 0.25, 0.25]),
        ("bureau_months_balance_size_sum", [1, None, 8, 4]),
        ("pos_sk_dpd_mean", [1, None, 8, None]),
        ("cc_sk_dpd_sum", [None, None, 5, None]),
    ],
)
def test_upsert_replaces_entire_stored_row(refreshed, feature, expected):
    rows = [refreshed[1][applicant_id, feature] for applicant_id in (3, 4, 6, 70_000)]
    assert [row.value for row in rows] == expected
    assert [row.change for row in rows] == ["kept", "replaced", "inserted", "inserted"]


def test_merge_preserves_columns_is_idempotent_and_recovers_from_failure(
    spark, folder, refreshed
):
    output_dir, feature_rows = refreshed
    version = FeatureTables.version(spark, output_dir)
    tables = FeatureTables.load(spark, output_dir)
    assert (
        spark.read.parquet(f"{output_dir}/test_features.parquet").columns
        == tables.test.columns
    )
    widened_dtypes = {("sk_id_curr", "int"), ("cnt_children", "smallint")}
    assert set(tables.test.dtypes) - set(tables.train.dtypes) == widened_dtypes
    assert (
        collect_by_key(
            refresh_feature_tables(spark, folder, output_dir), "sk_id_curr", "feature"
        )
        == feature_rows
    )

    def fail_after_partial_write(df, *args):
        write_table(df.limit(1), *args)
        raise OSError("halt")

    with patch(
        "riskloom.plans.features.extract_merge.write_table", fail_after_partial_write
    ):
        with pytest.raises(OSError, match="halt"):
            merge_extract(spark, folder, output_dir, name="the earlier again")
    changes = merge_extract(
        spark, folder, output_dir, name="the earlier again"
    ).collect()
    assert dict(changes) == {3: "replaced", 4: "replaced", 6: "kept", 70_000: "kept"}
    stored_df = read_table(spark, output_dir, "test_features").select(
        "sk_id_curr", "amt_credit"
    )
    assert sorted(stored_df.collect()) == [(3, 50), (4, 60), (6, None), (70_000, None)]
    assert FeatureTables.version(spark, output_dir) == version


def test_blocks_include_extra_source_columns_without_null_levels(spark, tmp_path):
    cards = make_table_from_tuples(
        "credit_card_balance", "sk_id_curr", (6,), (6,), (None,)
    )
    payments = make_table_from_tuples(
        "installments_payments", "sk_id_curr", (6,), (6,), (8,)
    )
    tables = {
        **LATER_EXTRACT,
        "credit_card_balance": cards.append_column("amt_fees", [[-1, -3, 50]]),
        "installments_payments": payments.append_column(
            "method", [["cash", None, "cash"]]
        ),
        "pos_cash_balance": INITIAL_EXTRACT["pos_cash_balance"][:0],
    }
    for name, table in tables.items():
        csv.write_csv(table, tmp_path / f"{name}.csv")
    totals = store_delivered_blocks(
        spark, str(tmp_path), str(tmp_path / "out"), null_level=False
    )
    totals = {
        key: row[2:] for key, row in collect_by_key(totals, "block", "feature").items()
    }
    assert {block for block, _ in totals} == {"application", "bureau", "instal", "cc"}
    assert not any("_nan" in feature for _, feature in totals)
    assert totals["application", "amt_rent"] == (3, 1, 1.5)
    assert totals["application", "occupation_type_Both"] == (3, 3, 1)
    assert totals["bureau", "bureau_status_R_mean_mean"] == (3, 3, 2)
    assert totals["instal", "instal_method_cash_mean"] == (2, 2, 1.5)
    assert totals["cc", "cc_amt_fees_sum"] == (1, 1, 4)
    assert totals["cc", "cc_amt_balance_var"] == (1, 0, 0)
