"""Tree aggregation of large partial results, so that no single task has to merge them all."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Column holding the ID of the task, or group of tasks, that produced a partial result.
SOURCE = "_source"

# Maximum number of partial results per key merged in one task.
FAN_IN = 64


def compute_level_sizes(n_sources: int) -> list[int]:
    """Return the number of groups remaining after each merge level, ending with 1."""
    sizes = [max(1, math.ceil(n_sources / FAN_IN))]
    while sizes[-1] > 1:
        sizes.append(math.ceil(sizes[-1] / FAN_IN))
    return sizes


def tree_aggregate(
    partials_df: DataFrame,
    keys: Sequence[str],
    merge_exprs: Sequence[Column],
    n_sources: int,
) -> DataFrame:
    """Merge partial results level by level into one row per key.

    Each expression in ``merge_exprs`` must be aliased to the name of the column it merges.
    """
    for _ in compute_level_sizes(n_sources):
        group_id = F.expr(f"{SOURCE} DIV {FAN_IN}").alias(SOURCE)
        partials_df = partials_df.groupBy(*keys, group_id).agg(*merge_exprs)
    return partials_df.drop(SOURCE)
