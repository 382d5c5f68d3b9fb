"""End-to-end tests for the modelling jobs."""

from dataclasses import replace
from unittest.mock import patch

import numpy as np
import pytest
from pyarrow import compute, parquet
from riskloom.plans.features.extract_merge import refresh_feature_tables
from riskloom.plans.features.wide_tables import (
    FeatureTables,
    plan_features,
    ensure_feature_tables,
)
from riskloom.plans.modelling.application_only import (
    REGULARIZATION_PATH,
    logistic_coefficients,
    stratified_folds,
)
from riskloom.plans.modelling.reasons import score_reasons
from riskloom.sources.tables import read_table
from riskloom.sql import load_sql_definition
from riskloom.streaming.intake import stream_application_scoring
from tests import awkward_tables
from tests.support import (
    collect_by_key,
    reference_logistic_regression,
    run_duckdb_sql,
    get_sample_folder,
)


@pytest.fixture(scope="module")
def features(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("features"))
    plan_features(spark, get_sample_folder("sf0.01")).store(folder)
    return folder


@pytest.fixture(scope="module")
def outcomes():
    table = parquet.read_table(
        f"{get_sample_folder('sf0.01')}/application_train.parquet"
    )
    return dict(zip(table["sk_id_curr"].to_pylist(), table["target"].to_pylist()))


def test_restart_reuses_stored_features(spark, features, tmp_path):
    assert (
        ensure_feature_tables(spark, str(tmp_path / "no sources here"), features)
        == features
    )


def test_stored_features_are_rebuilt_when_sources_change(spark, tmp_path):
    def refresh_and_count_train_rows(n_source_rows: int | None) -> int:
        if n_source_rows:
            source_tables = {name: tables[name][:n_source_rows] for name in table_names}
            awkward_tables.write(tmp_path / "in", source_tables)
        folder = ensure_feature_tables(
            spark, str(tmp_path / "in"), str(tmp_path / "out")
        )
        return FeatureTables.load(spark, folder).train.count()

    tables = awkward_tables.build()
    table_names = ["application_train", "application_test"]
    assert refresh_and_count_train_rows(9) == 9
    with patch(
        "riskloom.plans.features.wide_tables.plan_features", side_effect=AssertionError
    ):
        assert refresh_and_count_train_rows(None) == 9
    assert refresh_and_count_train_rows(4) == 4


def test_stratified_folds_preserve_default_rate(spark, outcomes):
    folds = stratified_folds(spark, get_sample_folder("sf0.01")).toPandas()
    assert dict(zip(folds.sk_id_curr, folds.target)) == outcomes
    class_counts = folds.groupby(["fold", "target"]).size().unstack()
    assert class_counts.shape == (5, 2)
    assert (class_counts.max() - class_counts.min()).max() <= 1


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_logistic_coefficients_match_reference(spark, request, tables):
    folder = request.getfixturevalue(tables)
    coefficients = collect_by_key(logistic_coefficients(spark, folder), "c", "term")
    long_df = run_duckdb_sql(
        load_sql_definition("impute_and_scale_applications"), folder
    ).to_pandas()
    train_df = long_df[long_df.is_train].pivot(
        index="sk_id_curr", columns="feature", values="scaled"
    )
    labels = run_duckdb_sql(
        "SELECT target FROM application_train ORDER BY sk_id_curr", folder
    )["target"]
    for c in REGULARIZATION_PATH:
        actual = [
            coefficients[c, term].coefficient
            for term in [*train_df.columns, "intercept"]
        ]
        expected = reference_logistic_regression(
            train_df.to_numpy(), labels.to_numpy(), c
        )
        np.testing.assert_allclose(actual, expected, atol=1e-5)


def test_logistic_coefficients_are_null_for_single_class(spark, tmp_path):
    repaid = awkward_tables.build()["application_train"].filter(
        compute.field("target") == 0
    )
    folder = awkward_tables.write(tmp_path, {"application_train": repaid})
    assert {
        row.coefficient for row in logistic_coefficients(spark, folder).collect()
    } == {None}
