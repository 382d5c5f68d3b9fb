"""Test that jobs with exact results match their SQL definitions on sample and edge-case data."""

import pytest
from riskloom.plans.features import categories, payments, wide_tables
from riskloom.plans.modelling import application_only
from riskloom.plans.profiling import columns, keys, populations
from riskloom.sql import load_sql_definition
from tests.support import assert_same_table, run_duckdb_sql


@pytest.fixture(scope="module", params=["sample", "awkward"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def built(spark, folder, tmp_path_factory):
    output_folder = str(tmp_path_factory.mktemp("features"))
    return output_folder, wide_tables.build_feature_tables(spark, folder, output_folder)


def test_stored_features_match_sql_definition_at_single_precision(folder, built):
    assert_same_table(
        built[1],
        run_duckdb_sql(load_sql_definition("fixed_features"), folder),
        relative=2**-23,
    )


def test_feature_catalog_matches_sql_definition(spark, sample):
    expected = run_duckdb_sql(load_sql_definition("feature_catalog"), sample)
    assert_same_table(wide_tables.feature_catalog(spark, sample), expected)


def test_feature_catalog_deduplicates_colliding_names(spark, awkward):
    catalog_df = wide_tables.feature_catalog(spark, awkward)
    expected = run_duckdb_sql(load_sql_definition("feature_catalog"), awkward)
    assert_same_table(
        catalog_df.drop("stored_name"), expected.drop_columns("stored_name")
    )

    rows = catalog_df.orderBy("ordinal").collect()
    first_occurrences = {row.clean_name.lower(): row for row in reversed(rows)}.values()
    assert len({row.stored_name.lower() for row in rows}) == len(rows)
    assert all(row.stored_name == row.clean_name for row in first_occurrences)


@pytest.mark.parametrize(
    ("job", "n_rows"),
    [
        (columns.numeric_profile, 79),
        (columns.approx_medians, 79),
        (columns.categorical_profile, 18),
        (keys.source_key_audit, 9),
        (populations.train_test_drift, 22),
        (categories.category_vocabulary, 18),
        (application_only.class_weights, 0),
        (payments.point_in_time_features, 0),
    ],
)
def test_empty_input_returns_one_row_per_column_or_key_relationship(
    spark, empty, job, n_rows
):
    assert len(job(spark, empty).collect()) == n_rows
