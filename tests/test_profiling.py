import pytest
from pyspark.sql.types import (
    ByteType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
)

from riskloom.operators.narrowing import narrowest_type
from riskloom.plans.profiling.columns import approx_distinct_counts, approx_medians
from riskloom.plans.profiling.storage import narrow_column_types
from riskloom.sources.schemas import ID_COLUMNS, NO_DATE_SENTINEL
from riskloom.sources.tables import read_tables
from riskloom.sql import load_sql_definition
from tests.support import (
    assert_same_table,
    collect_by_key,
    run_duckdb_sql,
    get_sample_folder,
)


@pytest.fixture(params=["larger", "awkward"])
def folder(request, awkward):
    return awkward if request.param == "awkward" else get_sample_folder("sf0.01")


def get_values_by_column(definition_name: str, folder: str) -> dict:
    long_df = run_duckdb_sql(load_sql_definition(definition_name), folder).to_pandas()
    grouped_values = long_df.groupby(["table_name", "column_name"]).value
    return {key: values.dropna() for key, values in grouped_values}


@pytest.mark.parametrize(
    ("data_type", "minimum", "maximum", "expected"),
    [
        (LongType(), -127, 126, ByteType()),
        (LongType(), 0, 127, ShortType()),
        (LongType(), -128, 0, ShortType()),
        (LongType(), 0, 32767, IntegerType()),
        (LongType(), 0, 2147483647, LongType()),
        (IntegerType(), None, None, IntegerType()),
        (DoubleType(), 0.5, 0.5, FloatType()),
        (DoubleType(), 0, 1e39, DoubleType()),
        (DoubleType(), None, None, DoubleType()),
    ],
)
def test_narrowest_type_uses_exclusive_bounds(data_type, minimum, maximum, expected):
    assert narrowest_type(data_type, minimum, maximum) == expected


def test_downcasting_preserves_rows(spark, awkward, tmp_path):
    report = collect_by_key(
        narrow_column_types(spark, awkward, str(tmp_path)), "table_name", "column_name"
    )
    stored_tables = read_tables(spark, str(tmp_path))
    for (table, column), row in report.items():
        assert dict(stored_tables[table].dtypes)[column] == row.new_type
    for name, source_df in read_tables(spark, awkward).items():
        assert_same_table(
            stored_tables[name].to(source_df.schema),
            source_df.toArrow(),
            relative=2**-23,
        )


def test_approx_medians_are_observed_values_within_rank_tolerance(spark, folder):
    estimates = collect_by_key(
        approx_medians(spark, folder), "table_name", "column_name"
    )
    column_values = get_values_by_column("source_numbers", folder)
    assert estimates.keys() == {
        key for key in column_values if key[1] not in ID_COLUMNS
    }
    for key, estimate in estimates.items():
        values = column_values[key]
        values = (
            values[values != NO_DATE_SENTINEL] if key[1].startswith("days_") else values
        )
        assert estimate.n_values == len(values)
        if values.empty:
            assert estimate.median is None
        else:
            assert (values == estimate.median).any()
            assert (values < estimate.median).mean() <= 0.501
            assert (values > estimate.median).mean() <= 0.501


def test_approx_distinct_counts_are_within_tolerance_and_bounded_by_value_count(
    spark, folder
):
    estimates = collect_by_key(
        approx_distinct_counts(spark, folder), "table_name", "column_name"
    )
    column_values = get_values_by_column(
        "source_numbers", folder
    ) | get_values_by_column("source_texts", folder)
    assert estimates.keys() == column_values.keys()
    for key, values in column_values.items():
        assert estimates[key].n_distinct <= estimates[key].n_values == len(values)
        assert estimates[key].n_distinct == pytest.approx(len(set(values)), rel=0.05)
