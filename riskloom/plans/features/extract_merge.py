"""Upsert incremental extracts into the stored features of the applicants to be scored.

The merged table is first staged in the feature folder under the extract's name. It then overwrites
``test_features`` and is marked as applied. A run that fails before the overwrite leaves the
features unchanged, and an interrupted overwrite is completed by the next run. Concurrent merges
are not supported.
"""

from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.scalars import string_array_literal
from riskloom.operators.encoding import load_vocabularies
from riskloom.operators.narrowing import widen_to_fit
from riskloom.operators.packed import VALUES, pack
from riskloom.plans.features.recipe import FeatureRecipe
from riskloom.plans.features.wide_tables import (
    N_BLOCKS_COLUMN,
    TEST_FEATURES_TABLE,
    FeatureTables,
    ensure_feature_tables,
)
from riskloom.sources.extracts import LATER, find_extract, read_extract
from riskloom.sources.files import is_complete, list_folder
from riskloom.sources.schemas import APPLICANT_KEY
from riskloom.sources.stamps import (
    write_lineage_marker,
    has_lineage_marker,
    fingerprint_files,
)
from riskloom.sources.tables import write_table
from riskloom.sources.workspace import resolve_output_folder, stage_as_parquet

# Feature names never start with an underscore, so this cannot collide with one.
_CHANGE_TYPE_COLUMN = "_change"
_APPLIED_MARKER = "applied"


def merge_extract(
    spark: SparkSession,
    folder: str,
    feature_folder: str,
    prefix: str = "",
    name: str | None = None,
) -> DataFrame:
    """Upsert the applicants from the extract in ``folder`` into the stored ``test_features``.

    Their features are computed from the extract alone. Returns each stored applicant's ``change``:
    ``replaced``, ``inserted`` or ``kept``. The merge is idempotent: an extract is identified by
    ``name``, which defaults to a fingerprint of its files, and is applied only once.
    """
    # Rebuilding the feature tables starts a new merge log.
    log_folder = (
        f"{feature_folder}/extracts/{FeatureTables.version(spark, feature_folder)}"
    )
    for log_entry in list_folder(spark, log_folder):
        _publish_merged_features(spark, f"{log_folder}/{log_entry}", feature_folder)
    name = name or fingerprint_files(
        spark, find_extract(spark, folder, prefix).values()
    )
    staging_path = f"{log_folder}/extract-{quote(name, safe='')}"
    if not is_complete(spark, staging_path):
        sources = read_extract(spark, folder, prefix)
        _merge_extract(spark, sources, feature_folder).write.parquet(
            staging_path, mode="overwrite"
        )
        _publish_merged_features(spark, staging_path, feature_folder)
    changes = spark.read.parquet(staging_path)
    return changes.select(
        F.col(APPLICANT_KEY).cast("bigint"), F.col(_CHANGE_TYPE_COLUMN).alias("change")
    )


def refresh_feature_tables(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Ensure the feature tables for ``folder`` exist, then merge that folder's incremental extract.

    Returns ``test_features`` in long format, with the ``change`` that the extract made to each
    applicant.
    """
    feature_folder = ensure_feature_tables(
        spark, folder, resolve_output_folder(spark, output, "features")
    )
    changes = merge_extract(spark, folder, feature_folder, LATER)
    tables = FeatureTables.load(spark, feature_folder)
    packed = pack(
        tables.test,
        [feature.column for feature in tables.features],
        keep=[APPLICANT_KEY],
    )
    unpivoted = packed.rows.join(changes, APPLICANT_KEY, "left").select(
        "*", F.posexplode(VALUES)
    )
    return unpivoted.select(
        F.col(APPLICANT_KEY).cast("bigint"),
        F.get(
            string_array_literal([raw_name for raw_name, _, _ in tables.features]),
            "pos",
        ).alias("feature"),
        F.coalesce("change", F.lit("kept")).alias("change"),
        F.col("col").alias("value"),
    )


def _merge_extract(
    spark: SparkSession, sources: dict[str, DataFrame], feature_folder: str
) -> DataFrame:
    tables = FeatureTables.load(spark, feature_folder)
    recipe = FeatureRecipe(tables.features, load_vocabularies(spark, feature_folder))
    incoming = recipe.wide_table(
        sources["application_test"], recipe.history(sources)
    ).drop(N_BLOCKS_COLUMN)
    incoming = stage_as_parquet(
        incoming.select(tables.test.columns), "extract-features"
    )
    schema = widen_to_fit(tables.test.schema, incoming)
    existing = tables.test.to(schema)
    incoming = incoming.to(schema)

    existing_keys = existing.select(
        APPLICANT_KEY, F.lit("replaced").alias(_CHANGE_TYPE_COLUMN)
    )
    upserted = incoming.join(existing_keys, APPLICANT_KEY, "left").fillna(
        {_CHANGE_TYPE_COLUMN: "inserted"}
    )
    unchanged = existing.join(incoming, APPLICANT_KEY, "left_anti").withColumn(
        _CHANGE_TYPE_COLUMN, F.lit("kept")
    )
    return unchanged.unionByName(upserted)


def _publish_merged_features(
    spark: SparkSession, staging_path: str, feature_folder: str
) -> None:
    if is_complete(spark, staging_path) and not has_lineage_marker(
        spark, staging_path, _APPLIED_MARKER
    ):
        write_table(
            spark.read.parquet(staging_path).drop(_CHANGE_TYPE_COLUMN),
            feature_folder,
            TEST_FEATURES_TABLE,
        )
        write_lineage_marker(spark, staging_path, _APPLIED_MARKER)
