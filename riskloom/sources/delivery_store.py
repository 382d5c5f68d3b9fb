"""Versioned Parquet tables updated in batches (deliveries) with exactly-once semantics.

Each batch writes its rows to ``<table>/version=<n>`` and then creates a commit marker in
``_applied``. Readers only see committed versions, so a partial write stays invisible until a retry
overwrites it. Batches that are already committed are skipped. Concurrent writers are not supported.

Tables with keys are upserted (merge-on-read): a batch writes only the changed rows, and reads
return the latest row per key. A full snapshot is written every ``snapshot_every`` batches so that
readers can skip older versions; this module never deletes them. Each version is bucketed by the
first key column so that small batches read few files. Tables without keys are append-only.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.session import run_concurrently
from riskloom.sources.buckets import BUCKET, in_buckets_of, write_bucketed
from riskloom.sources.files import create_marker, list_folder

VERSION_COLUMN = "version"


@dataclass(frozen=True)
class DeliveryStore:
    """A folder of versioned tables. ``keys`` maps each upserted table to its key columns."""

    spark: SparkSession
    folder: str
    keys: Mapping[str, Sequence[str]] = field(default_factory=dict)
    snapshot_every: int = 32

    def applied(self) -> list[str]:
        """Return the names of the committed batches. A batch's index is its version."""
        markers = list_folder(self.spark, f"{self.folder}/_applied")
        return [unquote(marker.partition("-")[2]) for marker in markers]

    def apply(
        self, batch_name: str, compute_changes: Callable[[], Mapping[str, DataFrame]]
    ) -> bool:
        """Write and commit a batch's changes to each table. Return False if already committed."""
        committed_batches = self.applied()
        if batch_name in committed_batches:
            return False
        version = len(committed_batches)
        changes = compute_changes()
        run_concurrently(
            self.spark, lambda name: self._write(name, changes[name], version), changes
        )
        marker = f"{version:010}-{quote(batch_name, safe='')}"
        create_marker(self.spark, f"{self.folder}/_applied/{marker}")
        return True

    def read(self, table_name: str, filter_df: DataFrame | None = None) -> DataFrame:
        """Return a table's current rows, optionally filtered by a semi join with ``filter_df``."""
        n_versions = len(self.applied())
        if n_versions == 0:
            raise FileNotFoundError(f"No delivery has been applied to {self.folder}")
        keys = self.keys.get(table_name)
        start_version = (
            (n_versions - 1) // self.snapshot_every * self.snapshot_every if keys else 0
        )
        paths = [
            self._path(table_name, version)
            for version in range(start_version, n_versions)
        ]
        df = self.spark.read.option("basePath", f"{self.folder}/{table_name}").parquet(
            *paths
        )
        if filter_df is not None:
            if keys and keys[0] in filter_df.columns:
                df = df.filter(in_buckets_of(filter_df, keys[0]))
            df = _null_safe_join(df, filter_df, "left_semi")
        if keys and len(paths) > 1:
            version_rank = F.row_number().over(
                Window.partitionBy(*keys).orderBy(F.desc(VERSION_COLUMN))
            )
            df = df.withColumn("_age", version_rank).filter("_age = 1").drop("_age")
        return df.drop(VERSION_COLUMN, BUCKET)

    def _write(self, table_name: str, df: DataFrame, version: int) -> None:
        keys = self.keys.get(table_name)
        if keys and version > 0 and version % self.snapshot_every == 0:
            df = _null_safe_join(
                self.read(table_name), df.select(*keys), "left_anti"
            ).unionByName(df)
        if keys:
            write_bucketed(df, self._path(table_name, version), keys[0])
        else:
            df.write.parquet(self._path(table_name, version), mode="overwrite")

    def _path(self, table_name: str, version: int) -> str:
        return f"{self.folder}/{table_name}/{VERSION_COLUMN}={version}"


def _null_safe_join(df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    """Join on all columns of ``keys_df`` using null-safe equality."""
    return df.join(
        keys_df, [df[name].eqNullSafe(keys_df[name]) for name in keys_df.columns], how
    )
