"""Read and write tables stored as ``<name>.parquet`` or ``<name>.csv`` files or folders."""

import logging
from collections.abc import Collection, Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructType

from riskloom.session import run_concurrently
from riskloom.sources.csv_files import read_csv_text, with_types
from riskloom.sources.files import list_folder
from riskloom.sources.schemas import HISTORY_SOURCES, SOURCE_SCHEMAS, SOURCES

logger = logging.getLogger(__name__)


def find_tables(
    spark: SparkSession,
    folder: str,
    names: Iterable[str],
    formats: tuple[str, ...] = ("parquet", "csv"),
    optional: Collection[str] = (),
) -> dict[str, str]:
    """Return the path of each table, matching file names case-insensitively.

    Missing history tables are skipped with a warning, and missing ``optional`` tables are skipped
    silently. Any other missing table raises ``FileNotFoundError``.
    """
    entries = {entry.lower(): entry for entry in list_folder(spark, folder)}
    paths = {}
    for name in names:
        matches = [
            entries[file_name]
            for fmt in formats
            if (file_name := f"{name}.{fmt}") in entries
        ]
        if matches:
            paths[name] = f"{folder}/{matches[0]}"
        elif name in HISTORY_SOURCES:
            logger.warning("%s has no table %s", folder, name)
        elif name not in optional:
            raise FileNotFoundError(f"{folder} has no table {name}")
    return paths


def read_tables(
    spark: SparkSession,
    folder: str,
    names: Iterable[str] = SOURCES,
    multiline: bool = False,
) -> dict[str, DataFrame]:
    """Read the tables located by ``find_tables``."""
    return open_tables(spark, find_tables(spark, folder, names), multiline)


def open_tables(
    spark: SparkSession, paths: Mapping[str, str], multiline: bool = False
) -> dict[str, DataFrame]:
    """Read tables and lowercase their column names. Set ``multiline`` for multiline CSV records."""
    dfs = run_concurrently(
        spark, lambda name: _open(spark, name, paths[name], multiline), paths
    )
    return dict(zip(paths, dfs))


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a single table, raising ``FileNotFoundError`` if it is missing."""
    path = find_tables(spark, folder, [name]).get(name)
    if path is None:
        raise FileNotFoundError(f"{folder} has no table {name}")
    return _open(spark, name, path)


def write_table(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Overwrite ``<name>.parquet`` in the folder and return a DataFrame that reads it back."""
    path = get_table_path(folder, name)
    df.write.parquet(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_tables(tables: Mapping[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write several tables concurrently with ``write_table``."""
    spark = next(iter(tables.values())).sparkSession
    written_dfs = run_concurrently(
        spark, lambda name: write_table(tables[name], folder, name), tables
    )
    return dict(zip(tables, written_dfs))


def get_table_path(folder: str, name: str) -> str:
    """Return the Parquet path that ``write_table`` uses for a table."""
    return f"{folder}/{name}.parquet"


def _open(
    spark: SparkSession, name: str, path: str, multiline: bool = False
) -> DataFrame:
    if path.lower().endswith(".csv"):
        known_schema = (
            StructType.fromDDL(SOURCE_SCHEMAS[name]) if name in SOURCE_SCHEMAS else []
        )
        # Skip type inference for known string columns, since their codes may be all digits.
        type_overrides = {
            field.name: "string"
            for field in known_schema
            if field.dataType == StringType()
        }
        return with_types(read_csv_text(spark, path, multiline), type_overrides)
    df = spark.read.parquet(path)
    lowercase_columns = [column.lower() for column in df.columns]
    return df if lowercase_columns == df.columns else df.toDF(*lowercase_columns)
