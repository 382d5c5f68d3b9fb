"""Track the inputs a table was built from, so a restarted job can reuse up-to-date tables."""

import hashlib
from collections.abc import Iterable

from pyspark.sql import SparkSession

from riskloom.sources.files import create_marker, list_folder


def fingerprint_files(spark: SparkSession, paths: Iterable[str]) -> str:
    """Hash the path, size and modification time of all files under ``paths``. No file is opened."""
    files_df = spark.read.load(list(paths), "binaryFile", recursiveFileLookup=True)
    digest_expr = "hex(coalesce(bit_xor(xxhash64(path, length, modificationTime)), 0))"
    return files_df.selectExpr(digest_expr).first()[0]


def write_lineage_marker(spark: SparkSession, table_path: str, *inputs: object) -> None:
    """Record a table's inputs in a marker inside its folder. Overwriting the table removes it."""
    create_marker(spark, f"{table_path}/{_get_marker_name(inputs)}")


def has_lineage_marker(spark: SparkSession, table_path: str, *inputs: object) -> bool:
    """Return whether the table was completely written from these inputs."""
    return _get_marker_name(inputs) in list_folder(spark, table_path)


def _get_marker_name(inputs: tuple) -> str:
    return f"_from_{hashlib.sha256(repr(inputs).encode()).hexdigest()[:32]}"
