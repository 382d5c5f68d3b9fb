"""Build one table per feature block from a CSV delivery of unlabelled applicants and their history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.scalars import string_array_literal
from riskloom.operators.columns import union_all
from riskloom.operators.encoding import fit_vocabulary
from riskloom.plans.features.applications import APPLICATION, build_application_block
from riskloom.plans.features.blocks import Block
from riskloom.plans.features.history import HISTORY_BLOCK_SPECS
from riskloom.plans.ingestion.source_files import ingest_sources
from riskloom.session import run_concurrently
from riskloom.sources.schemas import HISTORY_SOURCES, SOURCE_SCHEMAS
from riskloom.sources.workspace import resolve_output_folder


def store_delivered_blocks(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    null_level: bool = True,
    multiline: bool = False,
) -> DataFrame:
    """Ingest all columns of a CSV delivery, write each feature block and return control totals.

    String columns outside the declared schema are always encoded. Extra numeric columns become
    features in the application table, get five aggregations in the credit card table, and are
    stored but unused in other tables. Empty blocks produce no control totals.
    """
    output = resolve_output_folder(spark, output, "blocks")
    schemas = {
        name: SOURCE_SCHEMAS[name] for name in ("application_test", *HISTORY_SOURCES)
    }
    tables = ingest_sources(spark, folder, output, schemas, multiline)

    def build_and_write_block(name: str) -> DataFrame:
        if name == APPLICATION:
            applications = tables["application_test"]
            block = build_application_block(
                applications, fit_vocabulary(applications, null_level)
            )
        else:
            block = HISTORY_BLOCK_SPECS[name].build(
                tables, HISTORY_BLOCK_SPECS[name].fit(tables, null_level)
            )
        return _compute_control_totals(name, block.store(output, name))

    history_block_names = [
        name
        for name, block_spec in HISTORY_BLOCK_SPECS.items()
        if block_spec.is_delivered(tables)
    ]
    return union_all(
        run_concurrently(
            spark, build_and_write_block, [APPLICATION, *history_block_names]
        )
    )


def _compute_control_totals(block_name: str, block: Block) -> DataFrame:
    """Return the row count, non-null count and sum of absolute values for each feature."""
    stats_sql = ", ".join(
        f"struct(count({c}) AS n_values, coalesce(sum(abs(CAST({c} AS double))), 0) AS total)"
        for c in block.quoted_features
    )
    totals = block.rows.selectExpr(
        "count(1) AS n_rows", f"array({stats_sql}) AS figures"
    )
    per_feature = totals.filter("n_rows > 0").select("n_rows", F.posexplode("figures"))
    feature_name = F.get(string_array_literal(block.features), "pos").alias("feature")
    return per_feature.select(
        F.lit(block_name).alias("block"), feature_name, "n_rows", "col.*"
    )
