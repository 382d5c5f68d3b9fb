"""Profile the source columns: ranges, medians, missing values and cardinality."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.names import quote
from riskloom.operators.columns import (
    map_columns,
    numeric_columns,
    sketch_columns,
    nan_to_null,
)
from riskloom.operators.encoding import NULL_LEVEL, stack_string_columns
from riskloom.operators.packed import Packed, pack
from riskloom.operators.quantiles import summarize
from riskloom.plans.features.applications import union_applications
from riskloom.sources.schemas import ID_COLUMNS, NO_DATE_SENTINEL, STRING_COLUMN_SOURCES
from riskloom.sources.tables import read_tables
from riskloom.sources.workspace import create_small_df

# A string column with fewer distinct values than this is treated as categorical.
CATEGORICAL_CARDINALITY_THRESHOLD = 50

# HyperLogLog sketches with 2 ** 14 registers have a standard error of 0.8%.
SKETCH_BITS = 14

# KLL sketches of this size have a standard error of about 0.01% in rank, regardless of row order.
QUANTILE_SKETCH_SIZE = 12_000


def numeric_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile every numeric source column: exact median, spread, and null and sentinel counts."""
    sources = read_tables(spark, folder)
    packed_tables = {
        name: _pack_with_sentinels(table) for name, table in sources.items()
    }
    column_keys = [
        (name, column)
        for name, table in packed_tables.items()
        for column in table.columns
    ]
    summaries = dict(zip(column_keys, summarize(list(packed_tables.values()))))

    def build_profile_row(table: str, column: str) -> tuple:
        summary = summaries[table, column]
        n_sentinels = (
            summaries[table, _get_sentinel_column_name(column)].n_values
            if _is_days_column(column)
            else 0
        )
        stddev = None if summary.variance is None else math.sqrt(summary.variance)
        counts = summary.n_values, summary.n_missing - n_sentinels, n_sentinels
        stats = summary.minimum, summary.median, summary.maximum, summary.mean, stddev
        return table, column, *counts, *stats

    return create_small_df(
        spark,
        [
            build_profile_row(name, column)
            for name, table in sources.items()
            for column in _get_measure_columns(table)
        ],
        "table_name string, column_name string, n_values bigint, n_missing bigint, "
        "n_no_date bigint, min_value double, median double, max_value double, mean double, "
        "deviation double",
    )


def approx_medians(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each numeric source column's median in one pass, with rank error well under 0.1%."""
    sources = read_tables(spark, folder)
    sketches_df = sketch_columns(
        {
            name: _nullify_sentinels(nan_to_null(table))
            for name, table in sources.items()
        },
        _get_measure_columns,
        f"kll_sketch_agg_double(CAST({{0}} AS double), {QUANTILE_SKETCH_SIZE})",
        f"kll_merge_agg_double({{0}}, {QUANTILE_SKETCH_SIZE})",
    )
    median_expr = "if(n_values > 0, kll_sketch_get_quantile_double(sketch, 0.5D), NULL)"
    return sketches_df.withColumn("median", F.expr(median_expr)).drop("sketch")


def approx_distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the cardinality of every source column, for sizing encodings and joins."""
    sources = {
        name: nan_to_null(table) for name, table in read_tables(spark, folder).items()
    }
    # Hash the values first, since the HLL sketch supports neither doubles nor empty strings.
    sketch_template = (
        f"hll_sketch_agg(if({{0}} IS NULL, NULL, xxhash64({{0}})), {SKETCH_BITS})"
    )
    sketches_df = sketch_columns(
        sources, lambda table: table.columns, sketch_template, "hll_union_agg({0})"
    )
    n_distinct = F.least(F.hll_sketch_estimate("sketch"), "n_values")
    return sketches_df.withColumn("n_distinct", n_distinct).drop("sketch")


def categorical_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Report which string columns are categorical and how many one-hot columns each would add."""
    stack = stack_string_columns(
        union_applications(read_tables(spark, folder, STRING_COLUMN_SOURCES))
    )
    profile_df = (
        stack.value_counts()
        .groupBy("column_id")
        .agg(
            F.expr("count(value) AS n_distinct"),
            F.expr("sum(if(value IS NULL, n_rows, 0)) AS n_null"),
            F.expr(
                f"count(value) < {CATEGORICAL_CARDINALITY_THRESHOLD} AS is_categorical"
            ),
            F.expr(f"count_if(value <> '{NULL_LEVEL}') + 1 AS n_indicators"),
        )
    )
    return stack.named(profile_df)


def _get_measure_columns(table: DataFrame) -> list[str]:
    return numeric_columns(table, exclude=ID_COLUMNS)


def _is_days_column(column: str) -> bool:
    return column.startswith("days_")


def _get_sentinel_column_name(column: str) -> str:
    return f"{column} has no date"


def _nullify_sentinels(table: DataFrame) -> DataFrame:
    return map_columns(
        table,
        filter(_is_days_column, _get_measure_columns(table)),
        f"nullif({{0}}, {NO_DATE_SENTINEL})",
    )


def _pack_with_sentinels(table: DataFrame) -> Packed:
    """Pack the measures, moving no-date sentinels to flag columns that are counted in the same scans."""
    days_columns = list(filter(_is_days_column, _get_measure_columns(table)))
    flag_exprs = [
        f"if({quote(column)} = {NO_DATE_SENTINEL}, 1, NULL) AS {quote(_get_sentinel_column_name(column))}"
        for column in days_columns
    ]
    flagged_df = map_columns(
        table.selectExpr("*", *flag_exprs),
        days_columns,
        f"nullif({{0}}, {NO_DATE_SENTINEL})",
    )
    return pack(flagged_df, _get_measure_columns(flagged_df))
