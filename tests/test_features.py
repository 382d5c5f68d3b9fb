"""Tests for feature values, checked against manual calculations, and for feature table storage."""

from pathlib import Path

import pyarrow as pa
import pytest
from pyarrow import csv, parquet

from riskloom.operators.encoding import fit_vocabulary
from riskloom.plans.features.history import card_block
from riskloom.plans.features.history_jobs import bureau_features, credit_card_features
from riskloom.plans.features.payments import point_in_time_features
from riskloom.plans.features.wide_tables import (
    FeatureTables,
    build_and_report_blocks,
    build_feature_tables,
    plan_features,
)
from riskloom.sources.schemas import SOURCES
from riskloom.sources.tables import read_table
from riskloom.sql import load_sql_definition
from tests.awkward_tables import make_table, write
from tests.support import assert_same_table, collect_by_key, run_duckdb_sql

FIXTURE_TABLES = {
    "application_train": (
        "sk_id_curr target occupation_type",
        [(1, 0, "b"), (2, 1, None)],
    ),
    "application_test": ("sk_id_curr occupation_type", [(3, "a")]),
    "bureau": (
        "sk_id_curr sk_id_bureau days_credit amt_credit_sum_debt",
        [(1, 10, -100, 50), (1, 11, -300, None), (2, 12, -40, None), (None, 13, -5, 7)],
    ),
    "bureau_balance": (
        "sk_id_bureau months_balance status",
        [
            (10, 0, "C"),
            (10, -1, "C"),
            (10, -2, "0"),
            (10, -3, None),
            (11, -5, "0"),
            (99, 0, "X"),
        ],
    ),
    "installments_payments": (
        "sk_id_curr num_instalment_version days_instalment days_entry_payment amt_instalment "
        "amt_payment",
        [
            (1, 1, -30, -25, 100, 100),
            (1, 1, -60, -70, 100, 40),
            (1, 2, -90, None, 100, None),
            (2, None, -10, -10, 0, 5),
        ],
    ),
    "pos_cash_balance": ("sk_id_prev sk_id_curr", [(1, None)]),
}


def write_fixture_tables(folder: Path, without: str = "") -> str:
    tables = {
        name: make_table(name, [dict(zip(columns.split(), row)) for row in rows])
        for name, (columns, rows) in FIXTURE_TABLES.items()
        if name != without
    }
    return write(folder, tables)


@pytest.fixture(scope="module")
def hand_made(tmp_path_factory):
    return write_fixture_tables(tmp_path_factory.mktemp("hand_made"))


@pytest.fixture(scope="module")
def built(spark, hand_made, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("built"))
    report = collect_by_key(
        build_and_report_blocks(spark, hand_made, output_dir), "block"
    )
    return report, FeatureTables.load(spark, output_dir)


@pytest.fixture(scope="module")
def applicants(built):
    return built[1].stacked().orderBy("sk_id_curr").collect()


@pytest.mark.parametrize(
    ("feature", "expected"),
    [
        ("occupation_type_a", [0, 0, 1]),
        ("occupation_type_nan", [0, 1, 0]),
        ("bureau_days_credit_var", [20000, None, None]),
        ("bureau_amt_credit_sum_debt_sum", [50, 0, None]),
        ("bureau_months_balance_min_min", [-5, None, None]),
        ("bureau_months_balance_size_mean", [2.5, None, None]),
        ("bureau_months_balance_size_sum", [5, 0, None]),
        ("bureau_status_C_mean_mean", [0.25, None, None]),
        ("bureau_status_X_mean_mean", [0, None, None]),
        ("bureau_status_nan_mean_mean", [0.125, None, None]),
        ("instal_num_instalment_version_nunique", [2, 0, None]),
        ("instal_dpd_mean", [5 / 3, 0, None]),
        ("instal_dbd_sum", [10, 0, None]),
        ("instal_payment_difference_mean", [30, -5, None]),
        ("instal_payment_ratio_max", [0.9999999, 500000, None]),
    ],
)
def test_features_match_manually_computed_values(applicants, feature, expected):
    assert [row[feature] for row in applicants] == pytest.approx(expected)


def test_missing_and_empty_history_adds_no_columns(built):
    report, tables = built
    assert report["instal"][1:] == ("joined", 29, 2, 0, 2, 1)
    assert report["pos"][1:] == ("empty", 0, 0, 0, 2, 1)
    assert report["cc"][1:] == report["prev"][1:] == ("missing", 0, 0, 0, 2, 1)
    assert {feature.block for feature in tables.features} == {
        "application",
        "bureau",
        "instal",
    }


def test_train_and_test_share_downcast_schema_with_target_last(built):
    _, tables = built
    assert tables.train.dtypes == [*tables.test.dtypes, ("target", "tinyint")]
    assert dict(tables.test.dtypes)["instal_dpd_mean"] == "float"


def test_null_level_can_be_disabled(spark, hand_made):
    all_names = {
        feature.raw_name for feature in plan_features(spark, hand_made).features
    }
    non_null_names = {
        feature.raw_name for feature in plan_features(spark, hand_made, False).features
    }
    assert (
        non_null_names
        == {name for name in all_names if "_nan" not in name}
        != all_names
    )


def test_missing_application_table_fails_before_writing(spark, tmp_path):
    folder = write_fixture_tables(tmp_path / "in", without="application_test")
    with pytest.raises(FileNotFoundError, match="application_test"):
        build_feature_tables(spark, folder, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_block_is_none_when_source_table_is_missing(spark, tmp_path):
    folder = write_fixture_tables(tmp_path, without="bureau_balance")
    assert bureau_features(spark, folder) is None
    assert credit_card_features(spark, folder) is None


def test_stored_block_has_share_column_per_level(spark, hand_made, tmp_path):
    returned_df = bureau_features(spark, hand_made, str(tmp_path))
    stored_df = spark.read.parquet(str(tmp_path / "bureau_block.parquet"))
    status_columns = [
        f"bureau_status_{level}_mean_mean" for level in ("0", "C", "X", "nan")
    ]
    category_columns = [
        f"bureau_credit_{column}_nan_mean" for column in ("active", "currency", "type")
    ]
    assert stored_df.columns == returned_df.columns + status_columns + category_columns


def test_null_level_can_be_disabled_for_single_block(spark, hand_made, tmp_path):
    returned_df = bureau_features(spark, hand_made, str(tmp_path), null_level=False)
    stored_df = spark.read.parquet(str(tmp_path / "bureau_block.parquet")).filter(
        "sk_id_curr = 1"
    )
    assert stored_df.drop(*returned_df.columns).collect() == [(0.625, 0.25, 0)]


def test_new_numeric_card_column_adds_five_aggregates(spark, sample):
    cards_df = read_table(spark, sample, "credit_card_balance")
    vocabulary = fit_vocabulary(cards_df)
    added_columns = [f"cc_fee_{name}" for name in ("min", "max", "mean", "sum", "var")]
    extended_block = card_block(cards_df.selectExpr("*", "1.5D AS fee"), vocabulary)
    assert (
        extended_block.fixed == card_block(cards_df, vocabulary).fixed + added_columns
    )


def test_builds_features_directly_from_csv_files(spark, sample, tmp_path):
    for name in SOURCES:
        table = parquet.read_table(f"{sample}/{name}.parquet")
        uppercase_table = table.rename_columns(
            [column.upper() for column in table.column_names]
        )
        csv.write_csv(
            uppercase_table, tmp_path / f"{name.replace('pos_cash', 'POS_CASH')}.csv"
        )
    expected_df = spark.createDataFrame(
        run_duckdb_sql(load_sql_definition("fixed_features"), sample)
    )
    # Schema inference reads whole-number amounts as integers, so cast and compare only the values.
    actual_df = build_feature_tables(spark, str(tmp_path)).to(expected_df.schema)
    assert_same_table(actual_df, expected_df.toArrow(), relative=2**-23)


def test_backfill_overwrites_only_requested_snapshots(
    spark, sample, hand_made, tmp_path
):
    before = point_in_time_features(spark, sample, str(tmp_path)).collect()
    after = point_in_time_features(
        spark, hand_made, str(tmp_path), cutoffs=[0, -360]
    ).collect()
    unchanged = {row for row in before if row.cutoff_day not in (0, -360)}
    assert set(after) == unchanged | {
        (0, 1, 3, 1, 5, 5 / 3, 300, 140),
        (0, 2, 1, 0, 0, 0, 0, 5),
    }
