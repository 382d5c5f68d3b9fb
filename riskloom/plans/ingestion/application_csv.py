"""Ingest application CSV deliveries that may contain malformed records."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.columns import map_columns, union_all
from riskloom.operators.csv_lines import (
    STATUS_OK,
    infer_types,
    add_source_metadata,
    add_line_numbers,
    parse_lines,
)
from riskloom.sources.files import list_folder
from riskloom.sources.schemas import APPLICANT_KEY
from riskloom.sources.tables import read_table, write_tables
from riskloom.sources.workspace import materialize, resolve_output_folder

LINES_TABLE = "application_lines"
ACCEPTED_TABLE = "applications"
QUARANTINE_TABLE = "quarantine"

# Columns to extract from each delivered file, with their types.
DELIVERY_COLUMN_TYPES = {
    "sk_id_curr": "bigint",
    "target": "bigint",
    "name_contract_type": "string",
    "amt_income_total": "double",
    "amt_credit": "double",
    "amt_annuity": "double",
    "cnt_fam_members": "double",
    "days_employed": "bigint",
    "organization_type": "string",
    "remark": "string",
}


def has_line_table(spark: SparkSession, folder: str) -> bool:
    """Return whether the delivery is stored as a table of raw lines rather than as CSV files."""
    return f"{LINES_TABLE}.parquet" in list_folder(spark, folder)


def read_delivery_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read raw lines from the folder's line table, falling back to its ``.csv`` files."""
    if has_line_table(spark, folder):
        return read_table(spark, folder, LINES_TABLE)
    text_df = spark.read.text(folder, pathGlobFilter="*.csv")
    if text_df.isEmpty():
        raise FileNotFoundError(
            f"{folder} has neither a table {LINES_TABLE} nor CSV files with lines"
        )
    return add_line_numbers(add_source_metadata(text_df))


def parse_and_quarantine(lines_df: DataFrame) -> dict[str, DataFrame]:
    """Parse the lines once and split them into accepted rows and quarantined raw lines."""
    parsed_df = parse_lines(lines_df, DELIVERY_COLUMN_TYPES, APPLICANT_KEY)
    parsed_df = materialize(
        map_columns(parsed_df, ["raw_line"], f"if(status = '{STATUS_OK}', NULL, {{0}})")
    )
    return {
        ACCEPTED_TABLE: parsed_df.filter(f"status = '{STATUS_OK}'").drop(
            "raw_line", "status"
        ),
        QUARANTINE_TABLE: parsed_df.filter(f"status <> '{STATUS_OK}'").drop(
            *DELIVERY_COLUMN_TYPES
        ),
    }


def union_lines_with_status(
    accepted_df: DataFrame, quarantine_df: DataFrame
) -> DataFrame:
    """Union accepted and quarantined lines. Typed columns are null unless ``status`` is ``ok``."""
    return union_all(
        [
            quarantine_df.drop("raw_line"),
            accepted_df.selectExpr("*", f"'{STATUS_OK}' AS status"),
        ]
    )


def ingest_application_csv(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load CSV files into a typed table, matching columns by header and quarantining bad lines.

    Overwrites ``applications`` and ``quarantine``, and returns every data line with its status.
    """
    lines_df = read_delivery_lines(spark, folder)
    stored_tables = write_tables(
        parse_and_quarantine(lines_df), resolve_output_folder(spark, output, "delivery")
    )
    status_df = union_lines_with_status(
        stored_tables[ACCEPTED_TABLE], stored_tables[QUARANTINE_TABLE]
    )
    return status_df.drop("line_no") if "line_id" in lines_df.columns else status_df


def infer_csv_types(spark: SparkSession, folder: str) -> DataFrame:
    """Infer the column types of schemaless CSV files, per file and across the whole delivery."""
    return infer_types(read_delivery_lines(spark, folder))
