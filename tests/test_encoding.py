from collections import Counter
from itertools import count, repeat

import pytest

from riskloom.operators.encoding import (
    Vocabulary,
    fit_vocabularies,
    fit_vocabulary,
    load_vocabularies,
    one_hot_encode,
    save_vocabularies,
)
from riskloom.plans.features.applications import union_applications
from riskloom.plans.features.categories import (
    category_vocabulary,
    encode_with_saved_vocabulary,
    one_hot_applications,
)
from riskloom.plans.features.history_jobs import bureau_status_shares
from riskloom.plans.features.wide_tables import feature_catalog
from riskloom.plans.profiling.arrears import status_roll_rates
from riskloom.sources.schemas import STRING_COLUMN_SOURCES
from riskloom.sources.tables import read_tables
from tests.awkward_tables import make_table_from_tuples, write
from tests.support import collect_by_key

N_LEVELS = 25_000


@pytest.fixture
def letters(spark):
    return spark.createDataFrame(
        [("b", 1), (None, 2), ("a", 3), ("A", 4)], "k string, id int"
    )


def test_indicator_columns_are_appended_with_null_level_last(letters):
    encoded_df = one_hot_encode(letters, fit_vocabulary(letters))
    assert encoded_df.columns == ["id", "k_A", "k_a_2", "k_b", "k_nan"]
    expected = [(1, 0, 0, 1, 0), (2, 0, 0, 0, 1), (3, 0, 1, 0, 0), (4, 1, 0, 0, 0)]
    assert sorted(encoded_df.collect()) == expected


def test_nulls_and_unseen_values_encode_as_zeros_without_null_level(letters):
    encoded_df = one_hot_encode(
        letters, Vocabulary({"k": ["a", "b"]}, null_level=False)
    )
    assert sorted(encoded_df.collect()) == [(1, 0, 1), (2, 0, 0), (3, 1, 0), (4, 0, 0)]


@pytest.fixture(scope="module")
def many_levels(tmp_path_factory):
    """Write synthetic tables with a distinct level per training applicant and bureau balance row."""
    levels = [f"L{i:05}" for i in range(N_LEVELS)]
    tables = {
        "application_train": ("sk_id_curr occupation_type", *enumerate(levels)),
        "application_test": (
            "sk_id_curr occupation_type",
            (-1, levels[-1]),
            (-2, "new"),
        ),
        "bureau": ("sk_id_curr sk_id_bureau", (1, 1)),
        "bureau_balance": (
            "months_balance status sk_id_bureau",
            *zip(count(), levels, repeat(1)),
        ),
    }
    folder = tmp_path_factory.mktemp("many_levels")
    return write(
        folder,
        {name: make_table_from_tuples(name, *table) for name, table in tables.items()},
    )


def test_long_format_encodings_support_high_cardinality(spark, many_levels):
    predicate = "column_name = 'occupation_type' AND sk_id_curr < 0"
    saved_vocab_df = (
        encode_with_saved_vocabulary(spark, many_levels)
        .filter(predicate)
        .orderBy("sk_id_curr")
    )
    assert saved_vocab_df.select("ordinal", "unseen").collect() == [
        (None, True),
        (N_LEVELS, False),
    ]
    shared_vocab_df = (
        one_hot_applications(spark, many_levels, wide=False)
        .filter(predicate)
        .orderBy("sk_id_curr")
    )
    assert [row.ordinal for row in shared_vocab_df.collect()] == [
        N_LEVELS + 6,
        N_LEVELS + 5,
    ]


def test_long_format_reports_support_high_cardinality(spark, many_levels):
    share_counts = Counter(
        row.share for row in bureau_status_shares(spark, many_levels).collect()
    )
    assert share_counts == {1 / N_LEVELS: N_LEVELS, 0: 1}
    assert (
        status_roll_rates(spark, many_levels).filter("roll_rate = 1").count()
        == N_LEVELS - 1
    )
    assert (
        feature_catalog(spark, many_levels).filter("raw_name LIKE '%L%'").count()
        == 2 * N_LEVELS
    )


def test_high_cardinality_vocabulary_round_trips(spark, many_levels, tmp_path):
    fitted = fit_vocabularies(read_tables(spark, many_levels))
    save_vocabularies(spark, fitted, str(tmp_path))
    assert load_vocabularies(spark, str(tmp_path)) == fitted
    assert len(fitted["bureau_balance"].conditions()) == N_LEVELS + 1


def test_vocabularies_round_trip(spark, tmp_path):
    vocabularies = {
        "with": Vocabulary({"z": ["", "b", "nan"], "a": ["nan"]}),
        "without": Vocabulary({"z": ["nan", "x"], "a": []}, null_level=False),
    }
    save_vocabularies(spark, vocabularies, str(tmp_path))
    loaded = load_vocabularies(spark, str(tmp_path))
    assert loaded == vocabularies
    assert loaded["with"].indicators == ["z_", "z_b", "z_nan", "a_nan"]


def test_category_vocabulary_output_matches_fitted_vocabularies(
    spark, awkward, tmp_path
):
    category_vocabulary(spark, awkward, str(tmp_path))
    fitted = fit_vocabularies(
        union_applications(read_tables(spark, awkward, STRING_COLUMN_SOURCES))
    )
    loaded = load_vocabularies(spark, str(tmp_path))
    assert {name: loaded[name].indicators for name in loaded} == {
        name: fitted[name].indicators for name in fitted
    }


def test_stored_wide_format_matches_returned_indicators(spark, awkward, tmp_path):
    returned_rows = one_hot_applications(spark, awkward, str(tmp_path)).collect()
    wide_df = spark.read.parquet(str(tmp_path / "encoded_applications.parquet"))
    first_indicator_index = wide_df.columns.index("is_train") + 1
    stored_indicators = {
        (*key, ordinal)
        for key, row in collect_by_key(wide_df, "is_train", "sk_id_curr").items()
        for ordinal, flag in enumerate(row[first_indicator_index:], 1)
        if flag == 1
    }
    assert stored_indicators == {
        (row.is_train, row.sk_id_curr, row.ordinal) for row in returned_rows
    }
