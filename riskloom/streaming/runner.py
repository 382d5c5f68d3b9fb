"""Read a table as a stream and apply each micro-batch to stored tables exactly once.

Each job keeps its checkpoint inside its output folder. Rerunning with the same folder resumes
from the unprocessed files, whether the previous run completed, was stopped or failed.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from riskloom.sources.delivery_store import DeliveryStore
from riskloom.sources.files import is_folder
from riskloom.sources.tables import get_table_path

# Cap the micro-batch size so that a backlog is processed and committed incrementally.
MAX_BYTES_PER_BATCH = 256 * 2**30

# Takes a micro-batch and its name, and returns the rows to write, keyed by table name.
BatchChanges = Callable[[DataFrame, str], Mapping[str, DataFrame]]


def read_stream(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table as a file stream, inferring the schema from its existing files."""
    path = get_table_path(folder, name)
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    reader = reader.option("maxBytesPerTrigger", MAX_BYTES_PER_BATCH)
    # The file source requires a folder or a glob, so match a single file with a glob.
    stream_df = reader.parquet(
        path if is_folder(spark, path) else f"{folder}/{{{name}}}.parquet"
    )
    return stream_df.toDF(*(column.lower() for column in stream_df.columns))


def run_stream(
    stream_df: DataFrame,
    store: DeliveryStore,
    compute_changes: BatchChanges,
    interval: str | None = None,
) -> None:
    """Process all available files and return, or keep polling every ``interval`` if it is set.

    Spark replays an uncommitted micro-batch with the same batch ID and rows. The store skips IDs
    it has already committed, so writes are idempotent and no rows are lost or duplicated.
    """

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_name = f"batch-{batch_id}"
        if not store.apply(batch_name, lambda: compute_changes(batch_df, batch_name)):
            # Consume the skipped batch anyway: stateful queries save state only for consumed rows.
            batch_df.write.format("noop").mode("append").save()

    writer = stream_df.writeStream.outputMode("update").foreachBatch(apply_batch)
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    query = writer.trigger(**trigger).start(
        checkpointLocation=f"{store.folder}/_checkpoint"
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
