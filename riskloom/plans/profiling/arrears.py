"""Compute roll rates between arrears statuses for credit bureau accounts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators.encoding import to_level
from riskloom.operators.joins import join_lookup
from riskloom.operators.running_totals import add_range_buckets
from riskloom.sources.schemas import ARREARS_STATUSES, CREDIT_KEY
from riskloom.sources.tables import read_table
from riskloom.sources.workspace import materialize

_TRANSITION_COLUMNS = ("from_status", "to_status")


def status_roll_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the month-to-month transition rates between credit statuses.

    Duplicate records for a credit and month resolve to the most severe arrears status or, if there
    is none, the last status in code point order. Each record ends one transition and starts the
    next, so a single aggregation by credit and month pairs them without a per-credit sort.
    """
    balances_df = read_table(spark, folder, "bureau_balance").dropna(
        subset=[CREDIT_KEY, "months_balance"]
    )
    balances_df = balances_df.withColumn(
        "months_balance", F.col("months_balance").cast("bigint")
    )
    status_codes_df = _encode_status_severity(balances_df)
    encoded_df = join_lookup(balances_df, status_codes_df, ["status"], "left").fillna(
        {"code": -1}
    )
    stack_expr = "stack(2, months_balance + 1, code, NULL, months_balance, NULL, code)"
    transitions_df = (
        encoded_df.selectExpr(
            CREDIT_KEY, f"{stack_expr} AS (month, from_status, to_status)"
        )
        .groupBy(CREDIT_KEY, "month")
        .agg(*[F.max(column).alias(column) for column in _TRANSITION_COLUMNS])
        .dropna()
    )
    counts_df = materialize(transitions_df.groupBy(*_TRANSITION_COLUMNS).count())
    for column in _TRANSITION_COLUMNS:
        decoded_df = join_lookup(
            counts_df.withColumnRenamed(column, "code"),
            status_codes_df,
            ["code"],
            "left",
        )
        counts_df = decoded_df.withColumn(column, to_level("status")).drop(
            "code", "status"
        )
    counts_df = counts_df.groupBy(*_TRANSITION_COLUMNS).agg(
        F.sum("count").alias("count")
    )
    roll_rate_expr = "count / sum(count) OVER (PARTITION BY from_status) AS roll_rate"
    return counts_df.selectExpr(
        *_TRANSITION_COLUMNS, "count AS n_moves", roll_rate_expr
    )


def _encode_status_severity(balances_df: DataFrame) -> DataFrame:
    """Map each ``status`` to an ordinal ``code``, since ``max`` on strings forces a sort aggregate."""
    sort_keys = [F.col("status").isin(*ARREARS_STATUSES), "status"]
    statuses_df = add_range_buckets(
        balances_df.select("status").dropna().distinct(), sort_keys
    )
    code = F.monotonically_increasing_id().alias("code")
    return materialize(
        statuses_df.sortWithinPartitions(*sort_keys).select("status", code)
    )
