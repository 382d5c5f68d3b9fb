"""Compare the binned distributions of two groups of rows across many columns."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators.packed import Packed, reduce_columns

# Lower bound on a bin's share, which keeps the divergence finite when a bin is empty.
MIN_BIN_SHARE = 0.0001


def count_bins(
    packed: Packed, edges: Sequence[Sequence[float]], group_conditions: tuple[str, str]
) -> DataFrame:
    """Count the rows of two groups, given as SQL conditions, in each column's bins.

    Returns ``column_id``, ``bin``, ``first`` and ``second``. A value's bin is the number of its
    column's edges strictly below it. Missing values go in the null bin, which every column has.
    """
    n_columns = len(packed.columns)

    def count_batch(column_id: int, values: np.ndarray) -> dict[str, np.ndarray]:
        bins = np.where(
            np.isnan(values), -1, np.searchsorted(edges[column_id % n_columns], values)
        )
        return dict(zip(("bin", "size"), np.unique(bins, return_counts=True)))

    batch_counts = reduce_columns(
        [packed._replace(subsets=group_conditions)], count_batch, "bin int, size bigint"
    )
    counts = batch_counts.selectExpr(
        f"column_id % {n_columns} AS column_id",
        "nullif(bin, -1) AS bin",
        f"if(column_id < {n_columns}, size, 0) AS first",
        f"if(column_id < {n_columns}, 0, size) AS second",
    )
    column_ids = counts.sparkSession.range(n_columns, numPartitions=1)
    return (
        counts.union(column_ids.selectExpr("CAST(id AS int)", "NULL", "0", "0"))
        .groupBy("column_id", "bin")
        .agg(F.expr("sum(first) AS first"), F.expr("sum(second) AS second"))
    )


def count_group_sizes(
    df: DataFrame, group_conditions: tuple[str, str]
) -> tuple[int, int]:
    """Count the rows that match each of the two SQL conditions."""
    return tuple(
        df.selectExpr(
            *(f"count_if({condition})" for condition in group_conditions)
        ).first()
    )


def compare_bin_distributions(
    bin_counts: DataFrame, group_sizes: tuple[int, int]
) -> DataFrame:
    """Compute the divergence between the two groups' distributions for each ``column_id``.

    ``divergence`` sums, over bins, the difference in shares times the log of their ratio. This is
    the population stability index (PSI) when comparing periods, and the information value (IV) when
    comparing outcomes. Also returns ``n_bins`` (non-empty), ``first_missing`` and ``second_missing``.
    """
    shares = bin_counts.selectExpr(
        "column_id",
        "bin",
        f"first / {max(group_sizes[0], 1)} AS first",
        f"second / {max(group_sizes[1], 1)} AS second",
    )
    first, second = (
        f"greatest({name}, {MIN_BIN_SHARE}D)" for name in ("first", "second")
    )
    return shares.groupBy("column_id").agg(
        F.expr("CAST(count_if(first + second > 0) AS int) AS n_bins"),
        F.expr("sum(if(bin IS NULL, first, 0)) AS first_missing"),
        F.expr("sum(if(bin IS NULL, second, 0)) AS second_missing"),
        F.expr(f"sum(({second} - {first}) * ln({second} / {first})) AS divergence"),
    )
