"""Categorical encoding: fit vocabularies on string columns once, then apply to any DataFrame."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.names import deduplicate_names, quote
from riskloom.functions.scalars import string_array_literal
from riskloom.operators.columns import ColumnStack, text_columns
from riskloom.operators.joins import join_lookup
from riskloom.operators.running_totals import add_row_numbers
from riskloom.sources.tables import get_table_path, write_table
from riskloom.sources.workspace import materialize, create_small_df

# Placeholder level for nulls. The literal string "nan" maps to the same level.
NULL_LEVEL = "nan"

VOCABULARY_TABLE = "vocabulary"
_VOCABULARY_SCHEMA = (
    "table_name string, column_name string, column_order int, level string, ordinal int"
)


@dataclass(frozen=True)
class Vocabulary:
    """The ordered categorical levels of each string column in a table.

    If ``null_level`` is set, each column's last level is ``NULL_LEVEL``; otherwise nulls have
    no level.
    """

    levels: dict[str, list[str]]
    null_level: bool = True

    @property
    def indicators(self) -> list[str]:
        """The indicator column names, ``<column>_<level>``, in vocabulary order."""
        return [
            f"{column}_{level}"
            for column, levels in self.levels.items()
            for level in levels
        ]

    def encode(self, df: DataFrame) -> DataFrame:
        """Replace the values of each string column with their ordinal codes."""
        return df.withColumns(self.codes())

    def codes(self) -> dict[str, Column]:
        """Return an expression for each column that gives the 1-based index of its level.

        Unseen values encode to 0. Nulls stay null unless ``null_level`` is set.
        """
        codes = {}
        for column, levels in self.levels.items():
            value = F.col(quote(column)).cast("string")
            level = to_level(value) if self.null_level else value
            codes[column] = F.array_position(string_array_literal(levels), level)
        return codes

    def conditions(self) -> list[str]:
        """Return a SQL predicate on the encoded columns for each indicator, true where it is 1."""
        return [
            f"{quote(column)} <=> {code}"
            for column, levels in self.levels.items()
            for code in range(1, len(levels) + 1)
        ]


def to_level(column: Column | str) -> Column:
    """Convert a string column to levels by replacing nulls with ``NULL_LEVEL``."""
    return F.coalesce(column, F.lit(NULL_LEVEL))


def stack_string_columns(tables: Mapping[str, DataFrame]) -> ColumnStack:
    """Return a ``ColumnStack`` over all string columns of the given tables."""
    return ColumnStack(tables, text_columns, "string")


def fit_vocabularies(
    tables: Mapping[str, DataFrame], null_level: bool = True
) -> dict[str, Vocabulary]:
    """Fit a vocabulary for each table in a single job, with levels sorted by code point.

    All levels are collected to the driver, since each one becomes a column. Use ``count_levels``
    to keep them distributed.
    """
    stack = stack_string_columns(tables)
    distinct_levels: list[set[str]] = [set() for _ in stack.columns]
    if stack.columns:
        for column_id, level in stack.rows().dropna().distinct().collect():
            distinct_levels[column_id].add(level)

    vocabularies = {name: Vocabulary({}, null_level) for name in tables}
    for (table, column), levels in zip(stack.columns, distinct_levels):
        ordered = (
            [*sorted(levels - {NULL_LEVEL}), NULL_LEVEL]
            if null_level
            else sorted(levels)
        )
        vocabularies[table].levels[column] = ordered
    return vocabularies


def fit_vocabulary(df: DataFrame, null_level: bool = True) -> Vocabulary:
    """Fit the vocabulary of a single DataFrame; see ``fit_vocabularies``."""
    return fit_vocabularies({"table": df}, null_level)["table"]


def one_hot_encode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace the string columns with 0/1 indicator columns, appended after the other columns.

    Indicator names that differ only in case are deduplicated with a numeric suffix.
    """
    passthrough_cols = [
        column for column in df.columns if column not in vocabulary.levels
    ]
    indicator_exprs = [
        f"CAST({condition} AS int)" for condition in vocabulary.conditions()
    ]
    encoded_df = vocabulary.encode(df).selectExpr(
        *map(quote, passthrough_cols), *indicator_exprs
    )
    return encoded_df.toDF(*deduplicate_names(passthrough_cols + vocabulary.indicators))


def count_levels(tables: Mapping[str, DataFrame], null_level: bool = True) -> DataFrame:
    """Return the vocabularies as a DataFrame, with each level's row count in ``n_rows``.

    The levels stay distributed, so this scales to any cardinality. Once written, the result can
    be read with ``load_vocabularies``.
    """
    stack = stack_string_columns(tables)
    level = to_level("value") if null_level else F.col("value")
    grouped = stack.value_counts().groupBy("column_id", level.alias("level"))
    counts_df = grouped.agg(F.sum("n_rows").alias("n_rows"))
    nulls_last = [
        F.col("level").eqNullSafe(NULL_LEVEL if null_level else None),
        "level",
    ]
    numbered_df = add_row_numbers(
        counts_df, ["column_id"], nulls_last, "ordinal"
    ).withColumns(
        {"column_order": F.col("column_id"), "ordinal": F.col("ordinal").cast("int")}
    )
    return stack.named(numbered_df)


def sparse_one_hot_encode(
    df: DataFrame, levels_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """One-hot encode in long format, with one output row per input row and string column.

    Each row has the active ``indicator`` and its ``ordinal`` among all indicators. Both are null
    if the value has no level, and ``unseen`` flags non-null values missing from the vocabulary.

    ``levels_df`` is the stored ``count_levels`` output for one table. It is joined rather than
    collected, so it can be of any size.
    """
    columns = (
        levels_df.groupBy("column_name").agg(F.every(F.isnotnull("level"))).collect()
    )
    order_by = ["column_order", "ordinal"]
    numbered_df = add_row_numbers(
        levels_df.filter("level IS NOT NULL"), ["table_name"], order_by, "number"
    )
    indicators_df = numbered_df.selectExpr(
        "column_name",
        "level",
        "column_name || '_' || level AS indicator",
        "int(number) AS ordinal",
    )
    stack = ColumnStack(
        {"table": df}, lambda _: [name for name, _ in columns], "string"
    )
    level = (
        to_level("value")
        if all(has_null_level for _, has_null_level in columns)
        else F.col("value")
    )
    long_df = stack.named(stack.rows(keys)).select(
        *keys, "column_name", level.alias("level")
    )
    joined_df = join_lookup(
        long_df, materialize(indicators_df), ["column_name", "level"], "left"
    )
    is_unseen = F.expr("level IS NOT NULL AND ordinal IS NULL AS unseen")
    return joined_df.select(*keys, "column_name", "indicator", "ordinal", is_unseen)


def save_vocabularies(
    spark: SparkSession, vocabularies: Mapping[str, Vocabulary], folder: str
) -> None:
    """Write one row per level. Columns without ``NULL_LEVEL`` end with a null level instead."""
    rows = [
        (table, column, column_order, level, ordinal)
        for table, vocabulary in vocabularies.items()
        for column_order, (column, levels) in enumerate(vocabulary.levels.items())
        for ordinal, level in enumerate(
            levels if vocabulary.null_level else [*levels, None], 1
        )
    ]
    write_table(
        create_small_df(spark, rows, _VOCABULARY_SCHEMA).coalesce(1),
        folder,
        VOCABULARY_TABLE,
    )


def load_vocabularies(spark: SparkSession, folder: str) -> dict[str, Vocabulary]:
    """Load saved vocabularies, keyed by table name. Tables without string columns are absent."""
    vocabulary_df = spark.read.schema(_VOCABULARY_SCHEMA).parquet(
        get_table_path(folder, VOCABULARY_TABLE)
    )
    rows = vocabulary_df.collect()
    without_null_level = {row.table_name for row in rows if row.level is None}
    tables = {row.table_name for row in rows}
    vocabularies = {
        table: Vocabulary({}, table not in without_null_level) for table in tables
    }
    for row in sorted(rows, key=lambda row: (row.column_order, row.ordinal)):
        levels = vocabularies[row.table_name].levels.setdefault(row.column_name, [])
        if row.level is not None:
            levels.append(row.level)
    return vocabularies
