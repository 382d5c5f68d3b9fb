"""Stratified k-fold assignment for cross-validation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators.running_totals import add_row_numbers
from riskloom.session import get_shuffle_partitions

FOLD = "fold"
N_FOLDS = 5
SEED = 42


def assign_folds(
    df: DataFrame,
    key_col: str,
    label_col: str,
    n_folds: int = N_FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Return each row's unique key and 0/1 label with a zero-based, stratified ``fold``.

    Each class is sorted by a seeded hash of the key and assigned round-robin: negatives from the
    first fold up, positives from the last fold down. Regardless of input order, fold sizes differ
    by at most one, both per class and overall, which ``hash % n_folds`` would not guarantee.
    """
    # Cast the key to string so that its hash does not depend on its integer type.
    key_hash = F.xxhash64(F.lit(seed), F.col(key_col).cast("string"))
    hashed_df = df.select(key_col, label_col, key_hash.alias("draw"))
    # The hash is uniform, so its high bits split each class into balanced, ordered buckets.
    bucket_bits = (4 * get_shuffle_partitions(df)).bit_length()
    numbered_df = add_row_numbers(
        hashed_df,
        [label_col],
        ["draw", key_col],
        "place",
        F.shiftright("draw", 64 - bucket_bits),
    )
    fold_expr = f"CAST(pmod(if({label_col} = 1, -place, place - 1), {n_folds}) AS int) AS {FOLD}"
    return numbered_df.selectExpr(key_col, label_col, fold_expr)
