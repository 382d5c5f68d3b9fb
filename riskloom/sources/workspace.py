"""Manage the working folder shared by all executors for checkpoints, staging and default output."""

import logging
import tempfile
import threading
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

logger = logging.getLogger(__name__)

_SHARED_FOLDER_LOCK = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a local session may leave the setting out, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _SHARED_FOLDER_LOCK:
        if sc.getCheckpointDir() is None:
            configured_dir = spark.conf.get("spark.checkpoint.dir", None)
            if not configured_dir and not sc.master.startswith("local"):
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that all executors share"
                )
            sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="riskloom-"))
        return sc.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, output: str | None, label: str) -> str:
    """Return ``output`` if set, otherwise a unique path under the shared folder."""
    folder = output or f"{get_shared_folder(spark)}/{label}-{uuid.uuid4().hex}"
    logger.info("Writing %s to %s", label, folder)
    return folder


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared folder so that it survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stage_as_parquet(
    rows: DataFrame, label: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Materialize a DataFrame as Parquet, for scan pruning and accurate size statistics."""
    folder = resolve_output_folder(rows.sparkSession, None, label)
    rows.write.parquet(folder, partitionBy=list(partition_by))
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Checkpoint and cache a DataFrame for repeated reads, and unpersist it on exit."""
    cached_df = materialize(rows).persist()
    try:
        yield cached_df
    finally:
        cached_df.unpersist()


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from driver-side data, such as fitted values or report rows.

    Converting through Arrow gives Spark the exact table size and avoids starting Python workers.
    """
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
