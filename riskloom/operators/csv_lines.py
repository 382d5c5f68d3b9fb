"""Parse CSV files line by line, so that bad lines are quarantined rather than dropped or repaired.

A lines DataFrame has ``file_name``, a 1-based ``line_no`` and ``raw_line``. Line 1 is the file's
header, and files may differ in their columns and column order. Only the header is looked up per
file, so the lines of a very large file stay distributed across many tasks.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.csv_fields import (
    null_if_missing,
    parse_field,
    split_fields,
    type_of_rank,
    type_rank,
)
from riskloom.operators.joins import join_lookup
from riskloom.operators.running_totals import add_row_numbers
from riskloom.sources.workspace import materialize

STATUS_OK = "ok"

# In order of precedence: the first reason that applies becomes the line's status.
REJECTION_REASONS = ("no_header", "malformed", "bad_number", "no_key")


def add_source_metadata(text_df: DataFrame) -> DataFrame:
    """Add each line's source file and block offset, for ``add_line_numbers``. Supports streaming."""
    return text_df.selectExpr(
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS block_start",
        "value AS raw_line",
    )


def add_line_numbers(source_df: DataFrame) -> DataFrame:
    """Number the lines from ``add_source_metadata``. Relies on tasks reading each block in order."""
    indexed_df = materialize(
        source_df.withColumn("read_order", F.monotonically_increasing_id())
    )
    numbered_df = add_row_numbers(
        indexed_df, ["file_name"], ["read_order"], "line_no", F.col("block_start")
    )
    return materialize(numbered_df.select("file_name", "line_no", "raw_line"))


def parse_lines(lines: DataFrame, schema: Mapping[str, str], key: str) -> DataFrame:
    """Parse each non-empty data line into a ``status`` and the typed columns in ``schema``.

    Fields are matched by header name, case-insensitively. A field missing from the line or the
    header is null.
    """
    position_exprs = ", ".join(
        f"CAST(array_position(names, '{column}') AS int) - 1" for column in schema
    )
    layouts = _parse_headers(lines).selectExpr(
        "file_name", "size(names) AS width", f"array({position_exprs}) AS positions"
    )
    split_df = _split_data_lines(lines, layouts, "left")
    text_exprs = [
        f"{null_if_missing(f'get(fields, positions[{i}])')} AS text_{i}"
        for i in range(len(schema))
    ]
    typed_exprs = [
        f"{parse_field(f'text_{i}', schema[name])} AS {name}"
        for i, name in enumerate(schema)
    ]
    parse_failures = [
        f"text_{i} IS NOT NULL AND {name} IS NULL" for i, name in enumerate(schema)
    ]
    conditions = (
        "width IS NULL",
        "NOT well_formed",
        " OR ".join(parse_failures),
        f"{key} IS NULL",
    )
    cases = " ".join(
        f"WHEN {condition} THEN '{reason}'"
        for condition, reason in zip(conditions, REJECTION_REASONS)
    )
    parsed_df = split_df.selectExpr("*", *text_exprs).selectExpr("*", *typed_exprs)
    return parsed_df.selectExpr(
        *lines.columns, f"CASE {cases} ELSE '{STATUS_OK}' END AS status", *schema
    )


def infer_types(lines: DataFrame) -> DataFrame:
    """Infer each column's type from all well-formed lines, per file and across files.

    Returns ``file_name``, ``column_name``, ``n_values``, ``n_missing``, ``inferred_type`` and
    ``merged_type``. Header lines repeated later in a file are ignored.
    """
    headers = _parse_headers(lines)
    layouts = headers.selectExpr("file_name", "header", "size(names) AS width")
    split_df = _split_data_lines(lines, layouts, "inner")
    # Filter inside the generator, since a separate filter would make Spark split each line again.
    valid_positions = (
        "if(well_formed AND raw_line <> header, sequence(0, width - 1), NULL)"
    )
    fields = split_df.selectExpr(
        "file_name",
        f"posexplode(transform({valid_positions}, i -> get(fields, i))) AS (position, field)",
    ).selectExpr("file_name", "position", f"{null_if_missing('field')} AS field")
    field_stats = fields.groupBy("file_name", "position").agg(
        F.expr("count(field) AS n_values"),
        F.expr("count(1) - count(field) AS n_missing"),
        F.expr(f"max({type_rank('field')}) AS rank"),
    )

    # For duplicate column names, keep the first occurrence.
    names = headers.selectExpr(
        "file_name", "names", "posexplode(names) AS (position, column_name)"
    )
    columns = names.filter("array_position(names, column_name) = position + 1").drop(
        "names"
    )
    file_stats = materialize(
        columns.join(field_stats, ["file_name", "position"], "left")
    )
    merged_ranks = file_stats.groupBy("column_name").agg(
        F.expr("max(rank) AS merged_rank")
    )
    return join_lookup(file_stats, merged_ranks, ["column_name"]).selectExpr(
        "file_name",
        "column_name",
        "coalesce(n_values, 0) AS n_values",
        "coalesce(n_missing, 0) AS n_missing",
        f"{type_of_rank('rank')} AS inferred_type",
        f"{type_of_rank('merged_rank')} AS merged_type",
    )


def _parse_headers(lines: DataFrame) -> DataFrame:
    """Return each file's ``header`` and lower-case column ``names``, empty if quoting is invalid."""
    header_expr = (
        "min_by(raw_line, line_id)" if "line_id" in lines.columns else "min(raw_line)"
    )
    headers = (
        lines.filter("line_no = 1")
        .groupBy("file_name")
        .agg(F.expr(f"{header_expr} AS header"))
    )
    names_expr = (
        f"coalesce(transform({split_fields('header')}, name -> lower(name)), array())"
    )
    return materialize(headers.selectExpr("*", f"{names_expr} AS names"))


def _split_data_lines(lines: DataFrame, layouts: DataFrame, how: str) -> DataFrame:
    data_lines = join_lookup(
        lines.filter("line_no <> 1 AND raw_line <> ''"), layouts, ["file_name"], how
    )
    split_df = data_lines.selectExpr("*", f"{split_fields('raw_line')} AS fields")
    return split_df.selectExpr(
        "*", "(array_size(fields) <= width) IS TRUE AS well_formed"
    )
