"""Check referential integrity and join coverage across the application and history tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.names import quote
from riskloom.operators.columns import union_all
from riskloom.plans.features.applications import APPLICATION, union_applications
from riskloom.plans.features.history import HISTORY_BLOCK_SPECS
from riskloom.session import run_concurrently
from riskloom.sources.schemas import (
    APPLICANT_KEY,
    APPLICATION_SOURCES,
    CREDIT_KEY,
    IS_TRAIN,
    LOAN_KEY,
    TARGET,
)
from riskloom.sources.tables import read_tables

_LOAN_DETAIL_TABLES = (
    "pos_cash_balance",
    "installments_payments",
    "credit_card_balance",
)

# Maps each join key to its parent table and the child tables that reference it.
KEY_RELATIONSHIPS = {
    APPLICANT_KEY: (
        APPLICATION,
        ("bureau", "previous_application", *_LOAN_DETAIL_TABLES),
    ),
    LOAN_KEY: ("previous_application", _LOAN_DETAIL_TABLES),
    CREDIT_KEY: ("bureau", ("bureau_balance",)),
}


def source_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report null keys, orphans, duplicate rows and maximum rows per key for each foreign key."""
    tables = union_applications(read_tables(spark, folder))
    history_names = [name for name in tables if name != APPLICATION]
    counts = run_concurrently(
        spark, lambda name: _count_duplicates(tables[name]), history_names
    )
    duplicate_counts = dict(zip(history_names, counts))
    return union_all(
        _audit_foreign_key(tables, key, parent, available_children, duplicate_counts)
        for key, (parent, children) in KEY_RELATIONSHIPS.items()
        if (available_children := [name for name in children if name in tables])
    )


def history_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Compute applicant counts and default rates for each combination of history sources."""
    source_by_flag = {
        f"has_{name}": spec.sources[0] for name, spec in HISTORY_BLOCK_SPECS.items()
    }
    tables = read_tables(
        spark, folder, [*APPLICATION_SOURCES, *source_by_flag.values()]
    )
    applications_df = union_applications(tables)[APPLICATION].select(
        IS_TRAIN, APPLICANT_KEY, TARGET
    )
    # Use a bitmask with one bit per history source, so all five share one aggregation and one join.
    bit_dfs = [
        tables[source].selectExpr(APPLICANT_KEY, f"{2**bit} AS kinds")
        for bit, source in enumerate(source_by_flag.values())
        if source in tables
    ]
    empty_df = applications_df.selectExpr(APPLICANT_KEY, "0 AS kinds").filter("false")
    bitmask_df = (
        union_all([empty_df, *bit_dfs])
        .groupBy(APPLICANT_KEY)
        .agg(F.expr("bit_or(kinds) AS kinds"))
    )
    flags = [
        F.expr(f"getbit(kinds, {bit}) <=> 1 AS {flag}")
        for bit, flag in enumerate(source_by_flag)
    ]
    coverage_df = (
        applications_df.join(bitmask_df, APPLICANT_KEY, "left")
        .groupBy(IS_TRAIN, *flags)
        .agg(F.expr("count(1) AS applicants"), F.expr(f"avg({TARGET}) AS default_rate"))
    )
    share_expr = f"applicants / sum(applicants) OVER (PARTITION BY {IS_TRAIN}) AS share"
    return coverage_df.selectExpr(
        IS_TRAIN, *source_by_flag, "applicants", share_expr, "default_rate"
    )


def _count_duplicates(df: DataFrame) -> int:
    row_counts_df = df.groupBy(*map(quote, df.columns)).agg(
        F.expr("count(1) AS _copies")
    )
    return row_counts_df.selectExpr("coalesce(sum(_copies - 1), 0)").first()[0]


def _audit_foreign_key(
    tables: Mapping[str, DataFrame],
    key: str,
    parent: str,
    children: Sequence[str],
    duplicate_counts: Mapping[str, int],
) -> DataFrame:
    """Return one audit row per child table, counting keys in a single aggregation to avoid joins."""
    table_names = [parent, *children]
    keys_df = union_all(
        tables[name].selectExpr(f"{key} AS key", f"{source_id} AS source")
        for source_id, name in enumerate(table_names)
        if name in tables
    )
    key_counts_df = keys_df.groupBy("key").agg(
        *[
            F.expr(f"count_if(source = {source_id}) AS {name}")
            for source_id, name in enumerate(table_names)
        ]
    )
    is_orphan = f"key IS NOT NULL AND {parent} = 0"
    struct_exprs = [f"""struct(
            '{child}' AS table_name,
            '{key}' AS key_column,
            coalesce(sum({child}), 0) AS n_rows,
            coalesce(sum({child}) FILTER (WHERE key IS NULL), 0) AS null_keys,
            count_if(key IS NOT NULL AND {child} > 0) AS distinct_keys,
            count_if({is_orphan} AND {child} > 0) AS orphan_keys,
            coalesce(sum({child}) FILTER (WHERE {is_orphan}), 0) AS orphan_rows,
            coalesce(max({child}) FILTER (WHERE key IS NOT NULL), 0) AS max_rows_per_key,
            {duplicate_counts[child]}L AS repeated_rows)""" for child in children]
    return key_counts_df.selectExpr(f"inline(array({', '.join(struct_exprs)}))")
