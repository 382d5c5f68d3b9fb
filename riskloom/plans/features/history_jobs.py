"""Jobs that build and write a single history block, or return category shares in long format.

A block job writes the full block, with a share column for every category level in the data, and
returns only the columns that do not depend on those levels. It returns None if a source table is
missing. If ``null_level`` is False, nulls get no share column but still count in the denominators.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.functions.names import quote
from riskloom.functions.scalars import string_array_literal
from riskloom.operators.encoding import (
    NULL_LEVEL,
    fit_vocabulary,
    to_level,
    stack_string_columns,
)
from riskloom.operators.joins import join_skewed
from riskloom.plans.features.history import (
    HISTORY_BLOCK_SPECS,
    PREVIOUS_DATE_COLUMNS,
    build_balance_block,
    add_previous_application_metrics,
)
from riskloom.sources.schemas import (
    APPLICANT_KEY,
    CATEGORICAL_SOURCES,
    CREDIT_KEY,
    LOAN_KEY,
)
from riskloom.sources.tables import read_table, read_tables
from riskloom.sources.workspace import materialize, resolve_output_folder

# The documented monthly statuses: on time, 1 to 5 months past due, closed, unknown, not reported.
KNOWN_STATUSES = ("0", "1", "2", "3", "4", "5", "C", "X", "nan")


def bureau_balance_features(
    spark: SparkSession, folder: str, output: str | None = None, null_level: bool = True
) -> DataFrame:
    """Aggregate each bureau credit's monthly balances, including the share of each known status."""
    balance = read_table(spark, folder, "bureau_balance")
    block = build_balance_block(balance, fit_vocabulary(balance, null_level))
    block = block.store(
        resolve_output_folder(spark, output, "blocks"), "bureau_balance"
    )
    column_by_feature = {
        name: quote(column) for name, column in block.level_columns.items()
    }
    status_features = [
        f"status_{status}_mean"
        for status in KNOWN_STATUSES
        if null_level or status != "nan"
    ]
    share_exprs = [
        f"{column_by_feature.get(name, '0D')} AS {name.lower()}"
        for name in status_features
    ]
    return block.rows.selectExpr(CREDIT_KEY, *block.fixed, *share_exprs)


def bureau_features(
    spark: SparkSession, folder: str, output: str | None = None, null_level: bool = True
) -> DataFrame | None:
    """Aggregate each applicant's bureau credits (held at other lenders) and their monthly balances."""
    return _write_block(spark, folder, output, "bureau", null_level)


def previous_application_features(
    spark: SparkSession, folder: str, output: str | None = None, null_level: bool = True
) -> DataFrame | None:
    """Aggregate the amounts, terms and dates of each applicant's previous applications."""
    return _write_block(spark, folder, output, "prev", null_level)


def pos_cash_features(
    spark: SparkSession, folder: str, output: str | None = None, null_level: bool = True
) -> DataFrame | None:
    """Aggregate the monthly snapshots of each applicant's point-of-sale (POS) and cash loans."""
    return _write_block(spark, folder, output, "pos", null_level)


def installment_features(
    spark: SparkSession, folder: str, output: str | None = None, null_level: bool = True
) -> DataFrame | None:
    """Aggregate each applicant's instalment payment timing, amounts and shortfalls."""
    return _write_block(spark, folder, output, "instal", null_level)


def credit_card_features(
    spark: SparkSession, folder: str, output: str | None = None, null_level: bool = True
) -> DataFrame | None:
    """Compute five aggregations per applicant for every numeric non-ID credit card column."""
    return _write_block(spark, folder, output, "cc", null_level)


def clean_previous_applications(spark: SparkSession, folder: str) -> DataFrame:
    """Return each previous application's cleaned dates and ratio of requested to offered amount."""
    previous = add_previous_application_metrics(
        read_table(spark, folder, "previous_application")
    )
    return previous.select(
        LOAN_KEY, APPLICANT_KEY, *PREVIOUS_DATE_COLUMNS, "app_credit_perc"
    )


def bureau_status_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each applicant's mean share of every monthly status across their bureau credits.

    The share is null if none of the applicant's credits has balance records.
    """
    credits = (
        read_table(spark, folder, "bureau")
        .select(APPLICANT_KEY, CREDIT_KEY)
        .dropna(subset=APPLICANT_KEY)
    )
    balance = read_table(spark, folder, "bureau_balance")
    status_counts = materialize(
        balance.groupBy(CREDIT_KEY, to_level("status").alias("level")).count()
    )
    per_credit = status_counts.groupBy(CREDIT_KEY).agg(
        F.expr("sum(count) AS n_reports"),
        F.expr("collect_list(struct(level, count)) AS counts"),
    )
    shares_expr = "transform(counts, c -> (c.level AS level, c.count / n_reports AS share)) AS shares"
    credit_shares = join_skewed(
        credits, per_credit.selectExpr(CREDIT_KEY, shares_expr), [CREDIT_KEY], "left"
    )
    credit_shares = materialize(credit_shares.drop(CREDIT_KEY))
    share_sums = (
        credit_shares.select(APPLICANT_KEY, F.inline("shares"))
        .groupBy(APPLICANT_KEY, "level")
        .sum("share")
    )

    levels = {
        NULL_LEVEL,
        *(level for (level,) in status_counts.select("level").distinct().collect()),
    }
    applicants = credit_shares.groupBy(APPLICANT_KEY).agg(
        F.count("shares").alias("n_reported")
    )
    applicant_levels = applicants.withColumn(
        "level", F.explode(string_array_literal(sorted(levels)))
    )
    mean_share_expr = "try_divide(coalesce(`sum(share)`, 0), n_reported) AS share"
    joined = applicant_levels.join(share_sums, [APPLICANT_KEY, "level"], "left")
    return joined.selectExpr(APPLICANT_KEY, "level", mean_share_expr)


def history_category_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the share of each category level present in an applicant's history rows."""
    tables = read_tables(spark, folder, CATEGORICAL_SOURCES)
    stacked = stack_string_columns(
        {name: df.filter(F.isnotnull(APPLICANT_KEY)) for name, df in tables.items()}
    )
    level_counts = (
        stacked.rows(keep=[APPLICANT_KEY])
        .groupBy(APPLICANT_KEY, "column_id", to_level("value").alias("level"))
        .agg(F.count("*").alias("n_rows"))
    )
    # Aggregating first limits each window partition to one row per level, however long the history.
    total_rows = F.sum("n_rows").over(Window.partitionBy(APPLICANT_KEY, "column_id"))
    shares = stacked.named(
        level_counts.withColumn("share", F.col("n_rows") / total_rows)
    )
    return shares.select(
        "table_name", APPLICANT_KEY, "column_name", "level", "n_rows", "share"
    )


def _write_block(
    spark: SparkSession,
    folder: str,
    output: str | None,
    block_name: str,
    null_level: bool,
) -> DataFrame | None:
    block_spec = HISTORY_BLOCK_SPECS[block_name]
    tables = read_tables(spark, folder, block_spec.sources)
    if not block_spec.is_delivered(tables):
        return None
    block = block_spec.build(tables, block_spec.fit(tables, null_level))
    return block.store(
        resolve_output_folder(spark, output, "blocks"), block_name
    ).stable_columns()
