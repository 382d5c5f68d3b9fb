"""Downcast the source tables to smaller numeric types."""

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.narrowing import (
    BYTES_PER_VALUE,
    DowncastSpec,
    fit_downcasts,
    downcast,
)
from riskloom.sources.tables import read_tables, write_tables
from riskloom.sources.workspace import resolve_output_folder, create_small_df


def narrow_column_types(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the sources with numeric columns downcast to the smallest type that fits.

    Return a report of the space saved. Sizes are in-memory estimates (row count times type
    width); Parquet compresses further.
    """
    sources = read_tables(spark, folder)
    specs_by_table = fit_downcasts(sources)
    downcast_tables = {
        name: downcast(df, specs_by_table[name]) for name, df in sources.items()
    }
    write_tables(downcast_tables, resolve_output_folder(spark, output, "narrowed"))
    return create_small_df(
        spark,
        [
            row
            for name in sources
            for row in _generate_report_rows(name, specs_by_table[name])
        ],
        "table_name string, column_name string, old_type string, new_type string, "
        "min_value double, max_value double, bytes_before bigint, bytes_after bigint, "
        "table_saved_pct double",
    )


def _generate_report_rows(
    table_name: str, specs: Mapping[str, DowncastSpec]
) -> Iterator[tuple]:
    bytes_before = {
        name: spec.n_rows * BYTES_PER_VALUE[spec.old_type]
        for name, spec in specs.items()
    }
    bytes_after = {
        name: spec.n_rows * BYTES_PER_VALUE[spec.new_type]
        for name, spec in specs.items()
    }
    total_before = sum(bytes_before.values())
    saved_pct = (
        100 * (total_before - sum(bytes_after.values())) / total_before
        if total_before
        else None
    )
    for name, (old_type, new_type, minimum, maximum, _) in specs.items():
        type_names = old_type.simpleString(), new_type.simpleString()
        yield table_name, name, *type_names, minimum, maximum, bytes_before[
            name
        ], bytes_after[name], saved_pct
