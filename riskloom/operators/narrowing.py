"""Downcast numeric columns to the smallest type that fits their range."""

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ByteType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    IntegralType,
    LongType,
    ShortType,
    StructField,
    StructType,
)

from riskloom.functions.names import quote
from riskloom.operators.columns import union_all

BYTES_PER_VALUE = {
    ByteType(): 1,
    ShortType(): 2,
    IntegerType(): 4,
    LongType(): 8,
    FloatType(): 4,
    DoubleType(): 8,
}
_FLOAT32_MAX = float(np.finfo(np.float32).max)

# Spark skips whole-stage codegen above 100 fields, so columns are aggregated in batches.
# Column pruning ensures that each column is still read only once.
_COLUMNS_PER_AGGREGATE = 48


class DowncastSpec(NamedTuple):
    """The observed range of a numeric column, with its source and target types."""

    old_type: DataType
    new_type: DataType
    minimum: float | None
    maximum: float | None
    n_rows: int


def narrowest_type(
    data_type: DataType, minimum: float | None, maximum: float | None
) -> DataType:
    """Return the smallest type of the same numeric family whose bounds strictly contain the range.

    Doubles are downcast to float even if that loses precision. All-null columns keep their type.
    """
    if minimum is None:
        return data_type
    if not isinstance(data_type, IntegralType):
        fits_float32 = -_FLOAT32_MAX < minimum and maximum < _FLOAT32_MAX
        return FloatType() if fits_float32 else DoubleType()
    for candidate in (ByteType(), ShortType(), IntegerType()):
        limit = 2 ** (8 * BYTES_PER_VALUE[candidate] - 1)
        if -limit < minimum and maximum < limit - 1:
            return candidate
    return LongType()


def fit_downcasts(
    tables: Mapping[str, DataFrame],
) -> dict[str, dict[str, DowncastSpec]]:
    """Compute a ``DowncastSpec`` for each numeric column in one job, keyed by table and column."""
    batches = [
        (name, columns[start : start + _COLUMNS_PER_AGGREGATE])
        for name, columns in zip(tables, map(_downcastable_columns, tables.values()))
        for start in range(0, len(columns), _COLUMNS_PER_AGGREGATE)
    ]

    def compute_min_max(batch_id: int) -> DataFrame:
        name, columns = batches[batch_id]
        values = [f"nanvl(double({quote(column)}), NULL)" for column in columns]
        agg_exprs = {
            agg: ", ".join(f"{agg}({value})" for value in values)
            for agg in ("min", "max")
        }
        array_exprs = (f"array({exprs}) AS {agg}" for agg, exprs in agg_exprs.items())
        return tables[name].selectExpr(
            f"{batch_id} AS number", "count(1) AS n_rows", *array_exprs
        )

    specs: dict[str, dict[str, DowncastSpec]] = {name: {} for name in tables}
    batch_stats = (
        union_all(map(compute_min_max, range(len(batches)))).collect()
        if batches
        else []
    )
    for (name, columns), (_, n_rows, *bounds) in zip(batches, sorted(batch_stats)):
        for column, minimum, maximum in zip(columns, *bounds):
            old_type = tables[name].schema[column].dataType
            new_type = narrowest_type(old_type, minimum, maximum)
            specs[name][column] = DowncastSpec(
                old_type, new_type, minimum, maximum, n_rows
            )
    return specs


def widen_to_fit(schema: StructType, df: DataFrame) -> StructType:
    """Return a downcast table's schema, widening only the types that ``df`` does not fit."""
    specs = fit_downcasts({"rows": df})["rows"]

    def resolve_type(field: StructField) -> DataType:
        if field.name not in specs or specs[field.name].minimum is None:
            return field.dataType
        types = field.dataType, specs[field.name].new_type
        is_mixed = isinstance(types[0], IntegralType) != isinstance(
            types[1], IntegralType
        )
        return DoubleType() if is_mixed else max(types, key=BYTES_PER_VALUE.get)

    return StructType(
        [StructField(f.name, resolve_type(f), metadata=f.metadata) for f in schema]
    )


def downcast(table: DataFrame, specs: Mapping[str, DowncastSpec]) -> DataFrame:
    """Cast columns to their target types. Overflow is an error, so refit the specs on new data."""
    target_types = {column: spec.new_type for column, spec in specs.items()}
    fields = [
        StructField(
            field.name,
            target_types.get(field.name, field.dataType),
            metadata=field.metadata,
        )
        for field in table.schema
    ]
    return table.to(StructType(fields))


def _downcastable_columns(table: DataFrame) -> list[str]:
    return [field.name for field in table.schema if field.dataType in BYTES_PER_VALUE]
