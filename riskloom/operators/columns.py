"""Bulk operations on the columns of a table.

Tables here have hundreds of columns, so generated expressions are passed as SQL strings. Each takes
one JVM call, where the Column API would make dozens.
"""

from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    FloatType,
    NumericType,
    StringType,
)

from riskloom.functions.names import quote, sanitize_identifiers
from riskloom.functions.scalars import string_array_literal
from riskloom.operators import merging

ColumnSelector = Callable[[DataFrame], Sequence[str]]


def columns_of_type(table: DataFrame, *types: type) -> list[str]:
    """Return the names of the columns with one of the given data types, in schema order."""
    return [field.name for field in table.schema if isinstance(field.dataType, types)]


def numeric_columns(table: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    """Return the names of the numeric and boolean columns, in schema order."""
    names = columns_of_type(table, NumericType, BooleanType)
    return [name for name in names if name not in exclude]


def text_columns(table: DataFrame) -> list[str]:
    """Return the names of the string columns, in schema order."""
    return columns_of_type(table, StringType)


def map_columns(table: DataFrame, columns: Iterable[str], template: str) -> DataFrame:
    """Apply an SQL template to each of the columns, with ``{0}`` as the column placeholder."""
    selected = {quote(name) for name in columns}
    expressions = [
        f"{template.format(column)} AS {column}" if column in selected else column
        for column in map(quote, table.columns)
    ]
    return table.selectExpr(*expressions) if selected else table


def nan_to_null(table: DataFrame) -> DataFrame:
    """Replace NaN with null. Spark sorts NaN above all numbers and propagates it through sums."""
    return map_columns(
        table, columns_of_type(table, FloatType, DoubleType), "nanvl({0}, NULL)"
    )


def cast_doubles_to_float(table: DataFrame) -> DataFrame:
    """Cast every double column to float."""
    return map_columns(table, columns_of_type(table, DoubleType), "CAST({0} AS float)")


def sanitize_column_names(table: DataFrame) -> DataFrame:
    """Restrict column names to letters, digits and underscores, keeping them unique."""
    return table.toDF(*sanitize_identifiers(table.columns))


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def sketch_columns(
    tables: Mapping[str, DataFrame],
    selector: ColumnSelector,
    sketch_sql: str,
    merge_sql: str,
) -> DataFrame:
    """Return each selected column's ``n_values`` and ``sketch``, by ``table_name`` and ``column_name``.

    ``sketch_sql`` and ``merge_sql`` are SQL aggregate templates, where ``{0}`` is the input column
    and the partial sketches respectively. Each table is scanned once in parallel, and the partial
    sketches are merged per column by tree aggregation.
    """

    def sketch_table(name: str, table: DataFrame) -> DataFrame:
        columns = selector(table)
        n_tasks = table.rdd.getNumPartitions() + 1
        stats_sql = ", ".join(
            f"struct(count({column}) AS n_values, {sketch_sql.format(column)} AS sketch)"
            for column in map(quote, columns)
        )
        # An all-null row leaves the aggregates unchanged, but gives an empty table a row per column.
        padded = union_all(
            [table, table.sparkSession.range(1, numPartitions=1).select()]
        )
        source_id = F.expr(f"spark_partition_id() DIV {merging.FAN_IN}")
        grouped = padded.withColumn(merging.SOURCE, source_id).groupBy(merging.SOURCE)
        sketches = grouped.agg(F.expr(f"array({stats_sql}) AS figures"))
        exploded = sketches.select(merging.SOURCE, F.posexplode("figures")).select(
            "*", "col.*"
        )
        merge_exprs = [
            F.sum("n_values").alias("n_values"),
            F.expr(f"{merge_sql.format('sketch')} sketch"),
        ]
        merged = merging.tree_aggregate(
            exploded, ["pos"], merge_exprs, merging.compute_level_sizes(n_tasks)[0]
        )
        column_name = F.get(string_array_literal(columns), "pos").alias("column_name")
        return merged.select(
            F.lit(name).alias("table_name"), column_name, "n_values", "sketch"
        )

    return union_all(
        sketch_table(name, table) for name, table in tables.items() if selector(table)
    )


class ColumnStack:
    """Columns of one or more tables, unpivoted into rows of ``column_id`` and ``value``.

    This keeps the query plan small for any number of columns. Rows carry an integer id instead of
    table and column names, which keeps hashing and shuffling cheap; ``named`` restores the names.
    """

    def __init__(
        self, tables: Mapping[str, DataFrame], selector: ColumnSelector, value_type: str
    ):
        if not tables:
            raise ValueError("None of the tables whose columns are wanted is there")
        self.tables = tables
        self.value_type = value_type
        self.columns = [
            (name, column)
            for name, table in tables.items()
            for column in selector(table)
        ]

    def rows(self, keep: Sequence[str] = ()) -> DataFrame:
        """Return one row per value, passing through the ``keep`` columns."""
        keep_columns = [quote(column) for column in keep]
        parts, first_id = [], 0
        for name, table in self.tables.items():
            columns = [
                quote(column)
                for table_name, column in self.columns
                if table_name == name
            ]
            values = ", ".join(
                f"CAST({column} AS {self.value_type})" for column in columns
            )
            values = f"CAST(array({values}) AS array<{self.value_type}>)"
            source = table if columns else table.filter("false")
            # Unlike posexplode, posexplode_outer adds no inferred filter that rebuilds each array.
            unpivoted = source.selectExpr(
                *keep_columns, f"{values} AS _values"
            ).selectExpr(
                *keep_columns, "posexplode_outer(_values) AS (position, value)"
            )
            parts.append(
                unpivoted.selectExpr(
                    *keep_columns, f"position + {first_id} AS column_id", "value"
                )
            )
            first_id += len(columns)
        return union_all(parts)

    def value_counts(
        self, keep: Sequence[str] = (), sum_exprs: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Return each column's distinct values, always including null, with their ``n_rows``.

        ``sum_exprs`` replaces the count with named sums of SQL expressions over the ``keep`` columns.
        """
        sum_exprs = sum_exprs or {"n_rows": "1"}
        aliased_exprs = [f"{sql} AS {name}" for name, sql in sum_exprs.items()]
        values = self.rows(keep).selectExpr("column_id", "value", *aliased_exprs)
        null_rows = values.sparkSession.range(
            len(self.columns), numPartitions=1
        ).selectExpr(
            "CAST(id AS int)",
            f"CAST(NULL AS {self.value_type})",
            *["0"] * len(sum_exprs),
        )
        sums = [F.expr(f"sum({name}) AS {name}") for name in sum_exprs]
        return values.union(null_rows).groupBy("column_id", "value").agg(*sums)

    def named(self, df: DataFrame) -> DataFrame:
        """Replace ``column_id`` with leading ``table_name`` and ``column_name`` columns."""
        table_names = string_array_literal([table for table, _ in self.columns])
        column_names = string_array_literal([column for _, column in self.columns])
        return df.select(
            F.get(table_names, "column_id").alias("table_name"),
            F.get(column_names, "column_id").alias("column_name"),
            "*",
        ).drop("column_id")
