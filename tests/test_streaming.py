"""Test that streaming results match batch results regardless of arrival order, batching or failures."""

from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pytest
from pyarrow import compute, parquet

from riskloom.sources.files import create_marker
from riskloom.sql import load_sql_definition
from riskloom.streaming.history import (
    stream_bureau_features,
    stream_installment_features,
)
from riskloom.streaming.intake import stream_application_csv
from riskloom.streaming.scores import stream_latest_scores, stream_score_monitor
from tests.awkward_tables import write
from tests.support import append_stream_file, assert_same_table, run_duckdb_sql

# (streaming job, source table, SQL definition of the expected final result)
STREAMS = [
    (stream_installment_features, "installments_payments", "installment_features"),
    (stream_bureau_features, "bureau_balance", "stream_bureau_features"),
    (stream_application_csv, "application_lines", "stream_application_csv"),
    (stream_score_monitor, "scorecard_log", "stream_score_monitor"),
    (stream_latest_scores, "scorecard_log", "stream_latest_scores"),
]


def split_into_three_batches(table: pa.Table) -> list[pa.Table]:
    """Split the rows into three out-of-order batches, keeping each CSV file's lines together."""
    if "file_name" not in table.column_names:
        return [table.take(list(range(start, len(table), 3))) for start in (2, 0, 1)]
    file_names = table["file_name"].unique().to_pylist()
    return [
        table.filter(compute.field("file_name").isin(file_names[start::3]))
        for start in (2, 0, 1)
    ]


@pytest.mark.parametrize(("job", "source", "definition"), STREAMS)
def test_stream_over_full_table_matches_batch_result(
    spark, sample, job, source, definition
):
    assert_same_table(
        job(spark, sample), run_duckdb_sql(load_sql_definition(definition), sample)
    )


@pytest.mark.parametrize(("job", "source", "definition"), STREAMS)
def test_stream_resumes_after_stops_and_failure(
    spark, awkward, tmp_path, failing_marker, job, source, definition
):
    input_folder = write(
        tmp_path / "in", {"bureau": parquet.read_table(f"{awkward}/bureau.parquet")}
    )
    output_folder = str(tmp_path / "out")
    first, second, third = split_into_three_batches(
        parquet.read_table(f"{awkward}/{source}.parquet")
    )
    append_stream_file(tmp_path / "in", source, first)
    job(spark, input_folder, output_folder)
    append_stream_file(tmp_path / "in", source, second)
    with failing_marker():
        job(spark, input_folder, output_folder)
    append_stream_file(tmp_path / "in", source, third)

    expected = run_duckdb_sql(load_sql_definition(definition), awkward)
    assert_same_table(job(spark, input_folder, output_folder), expected)
    assert_same_table(job(spark, input_folder, output_folder), expected)


def test_replay_of_written_but_unacknowledged_batch_is_idempotent(
    spark, awkward, tmp_path
):
    def create_marker_then_fail(*args):
        create_marker(*args)
        raise OSError("halt")

    input_folder = tmp_path / "in"
    output_folder = str(tmp_path / "out")
    first, *remaining = split_into_three_batches(
        parquet.read_table(f"{awkward}/scorecard_log.parquet")
    )
    append_stream_file(input_folder, "scorecard_log", first)
    marker_patch = patch(
        "riskloom.sources.delivery_store.create_marker", create_marker_then_fail
    )
    with marker_patch, pytest.raises(Exception, match="halt"):
        stream_score_monitor(spark, str(input_folder), output_folder)
    append_stream_file(input_folder, "scorecard_log", pa.concat_tables(remaining))
    expected = run_duckdb_sql(load_sql_definition("stream_score_monitor"), awkward)
    assert_same_table(
        stream_score_monitor(spark, str(input_folder), output_folder), expected
    )


def test_failed_calls_are_quarantined_unchanged(spark, awkward, tmp_path):
    stream_latest_scores(spark, awkward, str(tmp_path))
    failed_calls_sql = "FROM scorecard_log WHERE score IS NULL OR isnan(score) OR score < 0 OR score > 1"
    quarantined_df = spark.read.parquet(str(tmp_path / "failed_calls")).drop("version")
    assert_same_table(quarantined_df, run_duckdb_sql(failed_calls_sql, awkward))


def test_csv_files_are_ingested_incrementally_exactly_once(spark, tmp_path):
    input_folder = tmp_path / "in"
    output_folder = str(tmp_path / "out")
    input_folder.mkdir()
    # Synthetic files, each with one invalid row.
    (input_folder / "a.csv").write_text("SK_ID_CURR,AMT_CREDIT\n1,10\n1,10\n2,oops\n")
    stream_application_csv(spark, str(input_folder), output_folder)
    (input_folder / "b.csv").write_text("amt_credit,sk_id_curr\n5,3\n7,\n")
    summary_rows = stream_application_csv(
        spark, str(input_folder), output_folder
    ).collect()
    assert {Path(row.file_name).name: row[1:] for row in summary_rows} == {
        "a.csv": (2, 0, 0, 1, 0, 1, 20.0),
        "b.csv": (1, 0, 0, 0, 1, 1, 5.0),
    }


def test_csv_stream_handles_header_and_rows_in_separate_micro_batches(
    spark, awkward, tmp_path
):
    lines = parquet.read_table(f"{awkward}/application_lines.parquet")
    for is_header in (False, True):
        batch = lines.filter((compute.field("line_no") == 1) == is_header)
        append_stream_file(tmp_path / "in", "application_lines", batch)
    with patch("riskloom.streaming.runner.MAX_BYTES_PER_BATCH", 1):
        summary_df = stream_application_csv(
            spark, str(tmp_path / "in"), str(tmp_path / "out")
        )
    assert_same_table(
        summary_df,
        run_duckdb_sql(load_sql_definition("stream_application_csv"), awkward),
    )
    assert len(list((tmp_path / "out" / "applications").glob("version=*"))) == 2
