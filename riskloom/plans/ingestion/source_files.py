"""Load the source extracts from CSV files into Parquet tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType, IntegralType, StringType, StructType

from riskloom.functions.names import quote
from riskloom.operators.columns import ColumnStack, columns_of_type, union_all
from riskloom.session import run_concurrently
from riskloom.sources.csv_files import read_csv_text, with_types
from riskloom.sources.schemas import SOURCE_SCHEMAS
from riskloom.sources.tables import find_tables, write_tables
from riskloom.sources.workspace import resolve_output_folder

# Each entry is (type family, common type used to compare values, expression to sum).
_TYPE_FAMILIES = (
    (IntegralType, "bigint", "value"),
    (FractionalType, "double", "value"),
    (StringType, "string", "length(value)"),
)


def load_sources(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    schemas: Mapping[str, str] = SOURCE_SCHEMAS,
    multiline: bool = False,
) -> DataFrame:
    """Load the source CSV files with their schemas, write them, and return control totals.

    Extra columns are kept after the declared ones, with inferred types. A missing application file
    or required column raises before anything is written. Missing history files are skipped.
    """
    output = resolve_output_folder(spark, output, "sources")
    return compute_control_totals(
        ingest_sources(spark, folder, output, schemas, multiline)
    )


def ingest_sources(
    spark: SparkSession,
    folder: str,
    output: str,
    schemas: Mapping[str, str],
    multiline: bool,
) -> dict[str, DataFrame]:
    """Run the ingestion step of ``load_sources`` and return the stored tables."""
    paths = find_tables(spark, folder, schemas, formats=("csv",))

    def read_source(name: str) -> DataFrame:
        raw_df = read_csv_text(spark, paths[name], multiline)
        schema = StructType.fromDDL(schemas[name])
        column_types = {
            field.name.lower(): field.dataType.simpleString() for field in schema
        }
        if missing_columns := [
            column for column in column_types if column not in raw_df.columns
        ]:
            raise ValueError(
                f"{paths[name]} lacks the required columns {missing_columns}"
            )
        return with_types(raw_df, column_types).select(
            *map(quote, dict.fromkeys([*column_types, *raw_df.columns]))
        )

    return write_tables(
        dict(zip(paths, run_concurrently(spark, read_source, paths))), output
    )


def compute_control_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute each column's row, null and distinct counts, and its sum of values or string lengths."""
    return union_all(
        _compute_type_family_totals(tables, *family) for family in _TYPE_FAMILIES
    )


def _compute_type_family_totals(
    tables: Mapping[str, DataFrame],
    type_family: type,
    value_type: str,
    amount_expr: str,
) -> DataFrame:
    stack = ColumnStack(tables, lambda df: columns_of_type(df, type_family), value_type)
    totals_df = (
        stack.value_counts()
        .groupBy("column_id")
        .agg(
            F.expr("sum(n_rows) AS n_rows"),
            F.expr("sum(if(value IS NULL, n_rows, 0)) AS n_missing"),
            F.expr("count(value) AS n_distinct"),
            F.expr(
                f"coalesce(sum(CAST({amount_expr} AS double) * n_rows), 0) AS total"
            ),
        )
    )
    return stack.named(totals_df)
