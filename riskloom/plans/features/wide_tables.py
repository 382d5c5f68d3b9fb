"""Build the wide feature tables: one row per applicant, with the features of every block."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructField, StructType

from riskloom.functions.names import clean_name, quote, sanitize_identifiers
from riskloom.operators.columns import sanitize_column_names
from riskloom.operators.encoding import (
    Vocabulary,
    fit_vocabularies,
    fit_vocabulary,
    save_vocabularies,
)
from riskloom.operators.narrowing import fit_downcasts, downcast
from riskloom.plans.features.applications import (
    APPLICATION,
    NON_FEATURE_COLUMNS,
    build_application_block,
    union_applications,
)
from riskloom.plans.features.blocks import Block
from riskloom.plans.features.history import HISTORY_BLOCK_SPECS, JOINED
from riskloom.session import run_concurrently
from riskloom.sources.files import is_complete, list_folder
from riskloom.sources.schemas import APPLICANT_KEY, IS_TRAIN, SOURCES, TARGET
from riskloom.sources.stamps import (
    write_lineage_marker,
    has_lineage_marker,
    fingerprint_files,
)
from riskloom.sources.tables import (
    find_tables,
    read_tables,
    get_table_path,
    write_tables,
)
from riskloom.sources.workspace import (
    resolve_output_folder,
    create_small_df,
    stage_as_parquet,
)

logger = logging.getLogger(__name__)

TRAIN_FEATURES_TABLE = "train_features"
TEST_FEATURES_TABLE = "test_features"
N_BLOCKS_COLUMN = "n_blocks"


class Feature(NamedTuple):
    """A feature's raw (unsanitized) name, its block, and its stored column name."""

    raw_name: str
    block: str | None
    column: str


@dataclass(frozen=True)
class FeatureTables:
    """The stored train and test tables, with the same features in the same order.

    Each feature's raw name and block are stored as column metadata, which Parquet preserves.
    """

    train: DataFrame
    test: DataFrame

    @staticmethod
    def are_stored(spark: SparkSession, folder: str) -> bool:
        """Return whether both tables exist in the folder and were completely written."""
        paths = (
            get_table_path(folder, name)
            for name in (TRAIN_FEATURES_TABLE, TEST_FEATURES_TABLE)
        )
        return all(is_complete(spark, path) for path in paths)

    @staticmethod
    def version(spark: SparkSession, folder: str) -> str:
        """Return a fingerprint that changes whenever the train table is rewritten."""
        return fingerprint_files(spark, [get_table_path(folder, TRAIN_FEATURES_TABLE)])

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "FeatureTables":
        """Read the tables, which another tool may have written, and log their shapes.

        Column names are sanitized, and ``test`` is aligned to the feature order of ``train``.
        """

        def read_and_log(name: str) -> DataFrame:
            df = spark.read.parquet(get_table_path(folder, name))
            logger.info(
                "%s has %d rows and %d columns", name, df.count(), len(df.columns)
            )
            return df

        train_df, test_df = run_concurrently(
            spark, read_and_log, [TRAIN_FEATURES_TABLE, TEST_FEATURES_TABLE]
        )
        feature_columns = [
            column
            for column in train_df.columns
            if column.lower() not in NON_FEATURE_COLUMNS
        ]
        missing_columns = sorted(set(feature_columns) - set(test_df.columns))
        if missing_columns:
            raise ValueError(
                f"{TEST_FEATURES_TABLE} lacks the features {missing_columns}"
            )
        train_df = train_df.selectExpr(
            APPLICANT_KEY, *map(quote, feature_columns), TARGET
        )
        test_df = test_df.selectExpr(APPLICANT_KEY, *map(quote, feature_columns))
        return cls(sanitize_column_names(train_df), sanitize_column_names(test_df))

    @property
    def features(self) -> list[Feature]:
        metadata_by_column = {field.name: field.metadata for field in self.train.schema}
        return [
            Feature(metadata.get("raw_name", column), metadata.get("block"), column)
            for column, metadata in metadata_by_column.items()
            if column not in NON_FEATURE_COLUMNS
        ]

    def stacked(self) -> DataFrame:
        """Return the union of both tables, with an ``is_train`` flag."""
        train_df = self.train.selectExpr("*", f"true AS {IS_TRAIN}")
        return train_df.union(self.test.selectExpr("*", "CAST(NULL AS int)", "false"))


@dataclass(frozen=True)
class FeaturePlan:
    """A lazily evaluated plan: the application block and the history blocks to join to it."""

    blocks: dict[str, Block]
    vocabularies: dict[str, Vocabulary]

    @classmethod
    def fit(
        cls, sources: Mapping[str, DataFrame], null_level: bool = True
    ) -> "FeaturePlan":
        """Fit vocabularies for all string columns, skipping missing or empty history blocks."""
        tables = union_applications(sources)

        def fit_block(name: str) -> tuple[Block | None, dict[str, Vocabulary]]:
            if name == APPLICATION:
                vocabulary = fit_vocabulary(tables[name], null_level)
                return build_application_block(tables[name], vocabulary), {
                    name: vocabulary
                }
            spec = HISTORY_BLOCK_SPECS[name]
            if spec.state(tables) != JOINED:
                return None, {}
            vocabularies = spec.fit(tables, null_level)
            return spec.build(tables, vocabularies), vocabularies

        block_names = [APPLICATION, *HISTORY_BLOCK_SPECS]
        fitted = run_concurrently(
            tables[APPLICATION].sparkSession, fit_block, block_names
        )
        return cls(
            {
                name: block
                for name, (block, _) in zip(block_names, fitted)
                if block is not None
            },
            {
                table: vocab
                for _, block_vocabs in fitted
                for table, vocab in block_vocabs.items()
            },
        )

    @property
    def features(self) -> list[Feature]:
        return assign_feature_names(
            {name: block.features for name, block in self.blocks.items()}
        )

    def wide_table(self) -> DataFrame:
        """Return all features for every application. Unmatched history features are null."""
        return join_blocks(self.blocks, self.features).drop(N_BLOCKS_COLUMN)

    def store(self, folder: str) -> FeatureTables:
        """Overwrite both feature tables and the vocabularies.

        Columns are downcast to the smallest types that fit both tables. ``target`` is the last
        column of the train table.
        """
        wide_df = stage_as_parquet(self.wide_table(), "wide", partition_by=[IS_TRAIN])
        downcast_df = downcast(
            self._annotate(wide_df), fit_downcasts({"wide": wide_df})["wide"]
        )
        features_expr = f"* EXCEPT ({IS_TRAIN}, {TARGET})"
        tables = {
            TRAIN_FEATURES_TABLE: downcast_df.filter(IS_TRAIN).selectExpr(
                features_expr, TARGET
            ),
            TEST_FEATURES_TABLE: downcast_df.filter(f"NOT {IS_TRAIN}").selectExpr(
                features_expr
            ),
        }
        save_vocabularies(wide_df.sparkSession, self.vocabularies, folder)
        return FeatureTables(*write_tables(tables, folder).values())

    def _annotate(self, wide_df: DataFrame) -> DataFrame:
        metadata_by_column = {
            column: {"raw_name": raw, "block": block}
            for raw, block, column in self.features
        }
        fields = [
            StructField(
                field.name, field.dataType, metadata=metadata_by_column.get(field.name)
            )
            for field in wide_df.schema
        ]
        return wide_df.to(StructType(fields))


def assign_feature_names(raw_names: Mapping[str, list[str]]) -> list[Feature]:
    """Assign a sanitized, unique column name to each block's features, preserving their order."""
    name_block_pairs = [
        (raw, block) for block, names in raw_names.items() for raw in names
    ]
    columns = sanitize_identifiers(
        [*NON_FEATURE_COLUMNS, *(raw for raw, _ in name_block_pairs)]
    )[len(NON_FEATURE_COLUMNS) :]
    return [
        Feature(raw, block, column)
        for (raw, block), column in zip(name_block_pairs, columns)
    ]


def join_blocks(blocks: Mapping[str, Block], features: list[Feature]) -> DataFrame:
    """Left-join history blocks to the application block; ``n_blocks`` counts the matched blocks.

    A block has one row per applicant, so the joins have no key skew, and each reuses the
    partitioning of the block's aggregation. Each block is packed into a single struct, which the
    join copies as a whole rather than field by field.
    """
    history_names = [name for name in blocks if name != APPLICATION]
    joined_df = blocks[APPLICATION].as_struct(APPLICATION)
    for name in history_names:
        joined_df = joined_df.join(blocks[name].as_struct(name), APPLICANT_KEY, "left")
    keys = blocks[APPLICATION].keys
    n_matched_expr = " + ".join(
        ["0", *(f"CAST({name} IS NOT NULL AS int)" for name in history_names)]
    )
    flattened_df = joined_df.selectExpr(
        *keys, n_matched_expr, *(f"{name}.*" for name in blocks)
    )
    return flattened_df.toDF(
        *keys, N_BLOCKS_COLUMN, *(feature.column for feature in features)
    )


def plan_features(
    spark: SparkSession, folder: str, null_level: bool = True
) -> FeaturePlan:
    """Fit a feature plan on the sources in a folder. Both application tables must exist."""
    return FeaturePlan.fit(read_tables(spark, folder), null_level)


def fingerprint_sources(spark: SparkSession, folder: str) -> str:
    """Return a fingerprint that changes whenever a source file in the folder changes."""
    return fingerprint_files(spark, find_tables(spark, folder, SOURCES).values())


def ensure_feature_tables(spark: SparkSession, folder: str, output: str) -> str:
    """Return ``folder`` if it has the feature tables; otherwise build them in ``output`` and return it.

    Existing tables in ``output`` are reused if they were built from the same source files, or if
    ``folder`` is empty.
    """
    if FeatureTables.are_stored(spark, folder):
        return folder
    if FeatureTables.are_stored(spark, output) and not list_folder(spark, folder):
        logger.warning(
            "%s is empty, so the features in %s are taken as they are", folder, output
        )
        return output
    fingerprint = fingerprint_sources(spark, folder)
    train_path = get_table_path(output, TRAIN_FEATURES_TABLE)
    if not (
        FeatureTables.are_stored(spark, output)
        and has_lineage_marker(spark, train_path, fingerprint)
    ):
        plan_features(spark, folder).store(output)
        write_lineage_marker(spark, train_path, fingerprint)
    return output


def build_feature_tables(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    null_level: bool = True,
    multiline: bool = False,
) -> DataFrame:
    """Build and write ``train_features`` and ``test_features`` from the available history tables.

    Returns the union of both stored tables. Indicator and share columns are omitted and the other
    features are widened to bigint or double, so the schema does not depend on the data. Set
    ``multiline`` for CSV sources whose fields contain line breaks.
    """
    plan = FeaturePlan.fit(read_tables(spark, folder, multiline=multiline), null_level)
    stored_df = plan.store(resolve_output_folder(spark, output, "features")).stacked()
    fixed_columns = [
        column
        for raw, block, column in plan.features
        if raw in plan.blocks[block].fixed
    ]
    cast_exprs = [
        _build_widening_cast(stored_df.schema[column])
        for column in (APPLICANT_KEY, *fixed_columns)
    ]
    return stored_df.selectExpr(
        IS_TRAIN, *cast_exprs, f"CAST({TARGET} AS int) AS {TARGET}"
    )


def build_and_report_blocks(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Build and write the feature tables, and report which history blocks were joined.

    Returns one row per block with its state, feature count and number of matched applicants.
    """
    sources = read_tables(spark, folder)
    feature_tables = FeaturePlan.fit(sources).store(
        resolve_output_folder(spark, output, "features")
    )
    applicants_df = feature_tables.stacked().select(APPLICANT_KEY, IS_TRAIN)
    feature_blocks = [feature.block for feature in feature_tables.features]

    def count_train_test_rows(df: DataFrame) -> tuple[int, int]:
        return df.select(F.count_if(IS_TRAIN), F.count_if(~F.col(IS_TRAIN))).first()

    def summarize_block(name: str) -> tuple:
        spec = HISTORY_BLOCK_SPECS[name]
        if name not in feature_blocks:
            return name, spec.state(sources), 0, 0, 0
        history_keys_df = sources[spec.sources[0]].select(APPLICANT_KEY).distinct()
        matched_counts = count_train_test_rows(
            applicants_df.join(history_keys_df, APPLICANT_KEY)
        )
        return name, JOINED, feature_blocks.count(name), *matched_counts

    total_counts = count_train_test_rows(applicants_df)
    return create_small_df(
        spark,
        [
            (*row, *total_counts)
            for row in run_concurrently(spark, summarize_block, HISTORY_BLOCK_SPECS)
        ],
        "block string, state string, n_features int, train_matched bigint, test_matched bigint, "
        "train_rows bigint, test_rows bigint",
    )


def feature_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """List every feature of the wide tables in order, with its block and sanitized names.

    No per-level columns are added to the query plan, so this also works when there are too many
    levels to build a wide table.
    """
    tables = union_applications(read_tables(spark, folder))
    indicators = {
        name: vocabulary.indicators
        for name, vocabulary in fit_vocabularies(tables).items()
    }
    application_block = build_application_block(tables[APPLICATION], Vocabulary({}))
    raw_names = {APPLICATION: application_block.fixed + indicators[APPLICATION]}
    for name, spec in HISTORY_BLOCK_SPECS.items():
        if spec.state(tables) == JOINED:
            raw_names[name] = spec.build(tables, {}).fixed
            # Share features from a block's second source come first and are averaged twice.
            for n_means, source in reversed(list(enumerate(spec.sources, 1))):
                suffix = "_mean" * n_means
                raw_names[name] += [
                    f"{name}_{level}{suffix}" for level in indicators[source]
                ]
    features = assign_feature_names(raw_names)
    rows = [
        (raw_name, ordinal, block, clean_name(raw_name), column)
        for ordinal, (raw_name, block, column) in enumerate(features, 1)
    ]
    schema = "raw_name string, ordinal int, block string, clean_name string, stored_name string"
    return create_small_df(spark, rows, schema)


def _build_widening_cast(field: StructField) -> str:
    wide_type = "bigint" if isinstance(field.dataType, IntegralType) else "double"
    return f"CAST({field.name} AS {wide_type}) AS {field.name}"
