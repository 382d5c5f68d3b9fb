"""Detect schema and category changes between a model's training tables and a later extract."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.names import quote
from riskloom.operators.columns import ColumnStack, text_columns, union_all, nan_to_null
from riskloom.operators.encoding import stack_string_columns
from riskloom.operators.joins import join_lookup, join_skewed
from riskloom.plans.features.applications import APPLICATION, union_applications
from riskloom.session import run_concurrently
from riskloom.sources.extracts import LATER, read_extract
from riskloom.sources.schemas import APPLICANT_KEY, CREDIT_KEY, IS_TRAIN, TARGET
from riskloom.sources.tables import read_tables
from riskloom.sources.workspace import materialize

Tables = Mapping[str, DataFrame]

_OWNER_COLUMN = "_owner"
_VALUE_KEY_COLUMNS = ["table_name", "column_name", "value"]


def extract_changes(
    spark: SparkSession,
    folder: str,
    later_folder: str | None = None,
    prefix: str = LATER,
) -> DataFrame:
    """List added and dropped columns and category levels, with affected row and applicant counts.

    The later tables are named with ``prefix`` and read from ``later_folder``, which defaults to
    ``folder``. Counts come from the extract that contains the column or level. Identical extracts
    produce no rows.
    """
    baseline_tables = union_applications(read_tables(spark, folder))
    baseline_tables[APPLICATION] = baseline_tables[APPLICATION].drop(IS_TRAIN, TARGET)
    later_tables = read_extract(spark, later_folder or folder, prefix)
    later_tables[APPLICATION] = later_tables.pop("application_test")

    extract_pairs = [(baseline_tables, later_tables), (later_tables, baseline_tables)]
    old, new = run_concurrently(spark, lambda pair: _Side(*pair), extract_pairs)
    comparisons = [(old, new, "dropped"), (new, old, "added")]
    return union_all(
        run_concurrently(
            spark, lambda comparison: _Side.beyond(*comparison), comparisons
        )
    )


class _Side:
    """One side of an extract comparison, unpivoted to long format.

    Shared string columns keep their values. In columns that only this extract has, every non-null
    value is replaced with an empty string.
    """

    def __init__(self, tables: Tables, other_tables: Tables):
        self.tables = tables
        self.own_columns = {
            (name, column)
            for name, df in tables.items()
            for column in df.columns
            if name not in other_tables or column not in other_tables[name].columns
        }
        self.stack = self._stack(other_tables)
        self.counts = materialize(self.stack.value_counts())

    def beyond(self, other: "_Side", change_type: str) -> DataFrame:
        """Return report rows for the columns and levels in this extract but not in ``other``."""
        is_exclusive = F.col("column_id").isin(
            [
                column_id
                for column_id, column in enumerate(self.stack.columns)
                if column in self.own_columns
            ]
        )
        totals_df = self.counts.groupBy("column_id").agg(
            F.expr("sum(n_rows) AS table_rows"),
            F.expr("sum(if(value IS NULL, 0, n_rows)) AS filled"),
        )
        columns_df = totals_df.filter(is_exclusive).selectExpr(
            "*", "'' AS value", "filled AS n_rows"
        )
        levels_df = join_lookup(
            self.counts.filter(~is_exclusive).dropna(), totals_df, ["column_id"]
        )
        levels_df = self.stack.named(levels_df).join(
            other.stack.named(other.counts), _VALUE_KEY_COLUMNS, "left_anti"
        )
        columns_df = self.stack.named(columns_df).withColumn(
            "change", F.lit(f"column_{change_type}")
        )
        levels_df = levels_df.withColumn("change", F.lit(f"level_{change_type}"))
        changes_df = materialize(columns_df.unionByName(levels_df))
        return changes_df.join(
            self._count_applicants(changes_df.select(_VALUE_KEY_COLUMNS)),
            _VALUE_KEY_COLUMNS,
            "left",
        ).selectExpr(
            "table_name",
            "column_name",
            "change",
            "value AS level",
            "n_rows",
            "n_rows / greatest(table_rows, 1) AS share",
            "coalesce(n_applicants, 0) AS n_applicants",
        )

    def _stack(self, other_tables: Tables) -> ColumnStack:
        def select_comparison_columns(name: str, df: DataFrame) -> DataFrame:
            other_string_columns = (
                set(text_columns(other_tables[name])) if name in other_tables else set()
            )
            exclusive_columns = [
                quote(column)
                for column in df.columns
                if (name, column) in self.own_columns
            ]
            key = CREDIT_KEY if name == "bureau_balance" else APPLICANT_KEY
            return nan_to_null(df).selectExpr(
                f"CAST({key if key in df.columns else 'NULL'} AS bigint) AS {_OWNER_COLUMN}",
                *(
                    quote(column)
                    for column in text_columns(df)
                    if column in other_string_columns
                ),
                *(
                    f"if({column} IS NULL, NULL, '') AS {column}"
                    for column in exclusive_columns
                ),
            )

        return stack_string_columns(
            {
                name: select_comparison_columns(name, df)
                for name, df in self.tables.items()
            }
        )

    def _count_applicants(self, change_keys_df: DataFrame) -> DataFrame:
        matched_df = join_lookup(
            self.stack.named(self.stack.rows(keep=[_OWNER_COLUMN])),
            change_keys_df,
            _VALUE_KEY_COLUMNS,
        )
        owners_df = materialize(matched_df.distinct())
        is_credit_level = owners_df.table_name == "bureau_balance"
        affected_df = owners_df.filter(~is_credit_level).withColumnRenamed(
            _OWNER_COLUMN, APPLICANT_KEY
        )
        if "bureau" in self.tables:
            credits_df = self.tables["bureau"].selectExpr(
                f"{CREDIT_KEY} AS {_OWNER_COLUMN}", APPLICANT_KEY
            )
            credit_applicants_df = join_skewed(
                credits_df, owners_df.filter(is_credit_level), [_OWNER_COLUMN]
            )
            affected_df = affected_df.unionByName(
                credit_applicants_df.drop(_OWNER_COLUMN)
            )
        known_applicants_df = affected_df.join(
            self.tables[APPLICATION], APPLICANT_KEY, "left_semi"
        )
        return known_applicants_df.groupBy(_VALUE_KEY_COLUMNS).agg(
            F.count_distinct(APPLICANT_KEY).alias("n_applicants")
        )
