"""Ingest and score applications as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators.csv_lines import (
    STATUS_OK,
    REJECTION_REASONS,
    add_source_metadata,
    add_line_numbers,
)
from riskloom.plans.ingestion.application_csv import (
    ACCEPTED_TABLE,
    LINES_TABLE,
    QUARANTINE_TABLE,
    has_line_table,
    union_lines_with_status,
    parse_and_quarantine,
)
from riskloom.plans.modelling.scoring import SCORES, saved_or_new_model
from riskloom.sources.buckets import in_buckets_of
from riskloom.sources.delivery_store import DeliveryStore
from riskloom.sources.schemas import APPLICANT_KEY
from riskloom.sources.tables import read_table
from riskloom.sources.workspace import materialize, resolve_output_folder
from riskloom.streaming.runner import MAX_BYTES_PER_BATCH, read_stream, run_stream


def stream_application_csv(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Ingest CSV files as they arrive and count the accepted and rejected lines per file.

    The folder contains either a table of raw lines or the ``.csv`` files themselves. Each file
    must be complete on arrival, but its rows in the lines table may span several micro-batches.
    """
    store = DeliveryStore(spark, resolve_output_folder(spark, output, "deliveries"))
    if has_line_table(spark, folder):
        lines_df = read_stream(spark, folder, LINES_TABLE)
        run_stream(
            lines_df,
            store,
            lambda batch_df, _: parse_and_quarantine(
                _add_missing_headers(batch_df, folder)
            ),
            interval,
        )
    else:
        reader = spark.readStream.option("maxBytesPerTrigger", MAX_BYTES_PER_BATCH)
        text_df = add_source_metadata(reader.text(folder, pathGlobFilter="*.csv"))
        run_stream(
            text_df,
            store,
            lambda batch_df, _: parse_and_quarantine(add_line_numbers(batch_df)),
            interval,
        )

    line_status_df = union_lines_with_status(
        store.read(ACCEPTED_TABLE), store.read(QUARANTINE_TABLE)
    )
    return line_status_df.groupBy("file_name").agg(
        *[
            F.expr(f"count_if(status = '{status}') AS n_{status}")
            for status in (STATUS_OK, *REJECTION_REASONS)
        ],
        F.expr(f"count(DISTINCT {APPLICANT_KEY}) AS n_applicants"),
        F.expr("coalesce(sum(amt_credit), 0) AS amt_credit_sum"),
    )


def stream_application_scoring(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Score unlabelled applications as they arrive, using a saved model and stored history.

    A model is trained first if the output folder has none. Nothing is fitted on the stream and
    restarts reuse the same model, so scores do not depend on arrival time.
    """
    output = resolve_output_folder(spark, output, "scoring")
    model = saved_or_new_model(spark, folder, output)

    def score_batch(applications_df: DataFrame, _: str) -> dict[str, DataFrame]:
        history = model.stored_history(
            spark, output, in_buckets_of(applications_df, APPLICANT_KEY)
        )
        # Filter first: a left join would shuffle all history in these buckets, even for a small batch.
        batch_history = {
            name: block.matching(applications_df) for name, block in history.items()
        }
        return {SCORES: model.score(applications_df, batch_history)}

    store = DeliveryStore(spark, f"{output}/stream")
    run_stream(
        read_stream(spark, folder, "application_test"), store, score_batch, interval
    )
    return store.read(SCORES)


def _add_missing_headers(lines_df: DataFrame, folder: str) -> DataFrame:
    """Add header rows from the full lines table for files whose header is not in the micro-batch."""
    files_df = lines_df.groupBy("file_name").agg(
        F.expr("bool_or(line_no = 1) AS has_header")
    )
    headerless_files_df = materialize(files_df.filter("NOT has_header"))
    if headerless_files_df.isEmpty():
        return lines_df
    headers_df = read_table(lines_df.sparkSession, folder, LINES_TABLE).filter(
        "line_no = 1"
    )
    return lines_df.unionByName(
        headers_df.join(headerless_files_df, "file_name", "left_semi")
    )
