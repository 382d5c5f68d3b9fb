"""Many-to-one joins from fact tables to lookup tables that handle key skew."""

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.session import get_shuffle_partitions

# Hot keys are salted into splits, sized so that this many fill an average join task.
SPLITS_PER_TASK = 2

# Rows sampled per split to estimate key frequencies, which gives an error of about 10%.
SAMPLES_PER_SPLIT = 100

MAX_BROADCAST_BYTES = 32 * 2**20


def join_skewed(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Join ``fact_df`` to a ``lookup_df`` of any size, salting the hot keys.

    A key is hot if it would fill half a task, so more shuffle partitions lower the threshold.
    Its salt count is proportional to its row count. Fact rows are salted by input partition ID,
    which is stable across task retries, and lookup rows are replicated once per salt. Without hot
    keys this falls back to a plain join, which reuses any existing partitioning on either side.

    If ``fact_df`` is expensive to compute, pass a cheaper DataFrame with the same join keys as
    ``key_source``.
    """
    if how not in ("inner", "left"):
        raise ValueError(
            f"Copying lookup rows is only right for inner and left joins, not {how}"
        )
    # Equal keys of different types hash differently, so cast both sides to the fact key types.
    key_hash = F.xxhash64(
        *[F.col(key).try_cast(fact_df.schema[key].dataType) for key in keys]
    )
    salt_counts = estimate_salt_counts(
        fact_df if key_source is None else key_source, key_hash
    )
    if not salt_counts:
        return fact_df.join(lookup_df, list(keys), how)
    n_salts = _salt_count_expr(key_hash, salt_counts)
    salted_df = fact_df.withColumn("_salt", F.spark_partition_id() % n_salts)
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def estimate_salt_counts(df: DataFrame, key: Column) -> dict[int, int]:
    """Estimate the number of salts for each hot key from a sample.

    The number of hot keys collected is roughly bounded by the total number of splits.
    """
    sample_size = SAMPLES_PER_SPLIT * SPLITS_PER_TASK * get_shuffle_partitions(df)
    sample_df = df.select(key.alias("key")).sample(
        sample_size / max(df.count(), sample_size), seed=0
    )
    counts_df = sample_df.groupBy("key").agg(
        F.ceil(F.count("*") / SAMPLES_PER_SPLIT).alias("n_salts")
    )
    return dict(counts_df.filter("n_salts > 1").collect())


def join_lookup(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Join to a lookup table, broadcasting it if it is small and using ``join_skewed`` otherwise.

    ``lookup_df`` should be stored or materialized, since its size is measured first. Broadcasting
    up front avoids the fact-side shuffle that adaptive query execution would already have started.
    """
    if _measured_bytes(lookup_df) <= max_broadcast_bytes:
        return fact_df.join(F.broadcast(lookup_df), list(keys), how)
    return join_skewed(fact_df, lookup_df, keys, how)


def broadcast_if_small(lookup_df: DataFrame) -> DataFrame:
    """Measure a stored or materialized DataFrame and add a broadcast hint if it is small.

    Use this for joins without key skew, where a larger table can simply be shuffled.
    """
    return (
        F.broadcast(lookup_df)
        if _measured_bytes(lookup_df) <= MAX_BROADCAST_BYTES
        else lookup_df
    )


def _salt_count_expr(key: Column, salt_counts: Mapping[int, int]) -> Column:
    """Build an expression for each key's salt count, defaulting to 1.

    Counts are rounded up to a power of two so that only a few ``isin`` checks are needed.
    """
    keys_by_count = defaultdict(list)
    for hot_key, count in salt_counts.items():
        keys_by_count[1 << (count - 1).bit_length()].append(hot_key)
    cases = (
        F.when(key.isin(hot_keys), count) for count, hot_keys in keys_by_count.items()
    )
    return F.coalesce(*cases, F.lit(1))


def _measured_bytes(df: DataFrame) -> int:
    return df.select(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
