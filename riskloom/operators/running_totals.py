"""Distributed running totals for groups of any size.

A window over an entire group runs in a single task. To avoid that, rows are split into ordered
buckets that are summed independently, and only the bucket totals go through a group-wide window.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.sources.workspace import materialize

BUCKET = "_bucket"


def add_range_buckets(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition evenly by ``order_by`` and add the partition ID as the ``BUCKET`` column.

    Tied rows share a bucket, so aggregate ties first. Spark resamples the range boundaries on
    each evaluation, so the result is materialized to give all consumers the same buckets.
    """
    return materialize(
        df.repartitionByRange(*order_by).withColumn(BUCKET, F.spark_partition_id())
    )


def add_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    value_cols: Sequence[str],
    bucket_expr: Column | None = None,
) -> DataFrame:
    """Add an inclusive ``running_<col>`` and a group-wide ``total_<col>`` for each value column.

    ``order_by`` must be unique within a group. ``bucket_expr`` can be any expression that is
    non-decreasing in that order and keeps buckets small; passing one avoids the shuffle in
    ``add_range_buckets``.
    """
    if bucket_expr is None:
        df = add_range_buckets(df, [*keys, *order_by])
    else:
        df = df.withColumn(BUCKET, bucket_expr)

    # Prepend an offset row to each bucket, holding the totals of all preceding buckets.
    # Unlike a join, this needs no extra shuffle and no special handling of null keys.
    bucket_window = Window.partitionBy(*keys).orderBy(BUCKET)
    preceding_window = bucket_window.rowsBetween(Window.unboundedPreceding, -1)
    group_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bucket_sums_df = df.groupBy(*keys, BUCKET).agg(
        *[F.sum(name).alias(name) for name in value_cols]
    )
    offsets_df = bucket_sums_df.select(
        *keys,
        BUCKET,
        F.lit(True).alias("_opening"),
        *[F.sum(name).over(preceding_window).alias(name) for name in value_cols],
        *[F.sum(name).over(group_window).alias(f"total_{name}") for name in value_cols],
    )

    running_window = (
        Window.partitionBy(*keys, BUCKET)
        .orderBy(F.desc("_opening"), *order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_cols = {
        f"running_{name}": F.sum(name).over(running_window) for name in value_cols
    }
    total_cols = {
        f"total_{name}": F.first(f"total_{name}").over(running_window)
        for name in value_cols
    }
    return (
        df.unionByName(offsets_df, allowMissingColumns=True)
        .withColumns(running_cols | total_cols)
        .filter(F.isnull("_opening"))
        .drop("_opening", BUCKET)
    )


def add_row_numbers(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
    bucket_expr: Column | None = None,
) -> DataFrame:
    """Add a 1-based row number within each group; see ``add_running_totals``."""
    numbered_df = add_running_totals(
        df.withColumn("row", F.lit(1)), keys, order_by, ["row"], bucket_expr
    )
    return numbered_df.withColumnRenamed("running_row", output_col).drop(
        "row", "total_row"
    )
