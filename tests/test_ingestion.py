"""Tests for CSV ingestion. All lines are synthetic, and many are deliberately malformed."""

import pytest
from riskloom.operators.csv_lines import add_source_metadata, add_line_numbers
from riskloom.plans.ingestion.application_csv import ingest_application_csv
from riskloom.plans.ingestion.source_files import load_sources
from riskloom.sources.tables import read_table, read_tables
from tests.support import collect_by_key, spark_settings

SCHEMAS = {
    "application_train": "sk_id_curr bigint, amt_credit double, remark string",
    "bureau_balance": "sk_id_bureau bigint, status string",
}


def test_each_line_gets_first_matching_status(spark, tmp_path):
    status_by_line = {
        '"a ""b"", c\\", +1 ,1e3': "ok",
        "NA,2": "ok",
        'st"ray,,oops': "malformed",
        "x,3,1,surplus": "malformed",
        "x,,1e999": "bad_number",
        "x,4.0,1": "bad_number",
        'x,"NULL",1': "no_key",
    }
    lines = ['Remark,"SK_ID_CURR",amt_credit', *status_by_line, "", ""]
    (tmp_path / "a.csv").write_text("\r\n".join(lines))
    results = ingest_application_csv(spark, str(tmp_path)).orderBy("line_no").collect()
    assert [row.status for row in results] == list(status_by_line.values())
    parsed_values = [(row.sk_id_curr, row.amt_credit, row.remark) for row in results]
    assert parsed_values == [
        (1, 1000.0, 'a "b", c\\'),
        (2, None, None),
        *[(None, None, None)] * 5,
    ]


def test_quarantine_keeps_raw_lines_and_is_overwritten_on_rerun(
    spark, sample, awkward, tmp_path
):
    ingest_application_csv(spark, sample, str(tmp_path))
    results = collect_by_key(
        ingest_application_csv(spark, awkward, str(tmp_path)), "line_id"
    )
    lines = collect_by_key(read_table(spark, awkward, "application_lines"), "line_id")
    accepted = collect_by_key(
        read_table(spark, str(tmp_path), "applications"), "line_id"
    )
    rejected = collect_by_key(read_table(spark, str(tmp_path), "quarantine"), "line_id")
    assert accepted.keys() == {
        key for key, row in results.items() if row.status == "ok"
    }
    assert rejected.keys() == results.keys() - accepted.keys()
    assert all(row.raw_line == lines[key].raw_line for key, row in rejected.items())


def test_empty_input_folder_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        ingest_application_csv(spark, str(tmp_path))


def test_line_numbers_continue_across_file_splits(spark, tmp_path):
    for name in ("a.csv", "b.csv"):
        (tmp_path / name).write_text("".join(f"{i}\n" for i in range(1, 1001)))
    with spark_settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        lines = add_line_numbers(
            add_source_metadata(spark.read.text(str(tmp_path)))
        ).collect()
    assert len(lines) == 2000
    assert all(row.line_no == int(row.raw_line) for row in lines)


def test_load_sources_maps_columns_by_header_and_keeps_extra_columns(spark, tmp_path):
    header = "REMARK,EXTRA,AMT_CREDIT,SK_ID_CURR"
    output_dir = str(tmp_path / "out")
    lines = [header, '" a, ""b"" ",5,NaN,1', "None,-1,2.5,2", "é\\,NA,NA,2"]
    (tmp_path / "application_train.csv").write_text("\n".join(lines), encoding="utf-8")
    totals = collect_by_key(
        load_sources(spark, str(tmp_path), output_dir, SCHEMAS), "column_name"
    )
    stored_df = read_table(spark, output_dir, "application_train")
    expected = [(1, None, ' a, "b" ', 5), (2, 2.5, None, -1), (2, None, "é\\", None)]
    assert stored_df.collect() == expected
    assert {column: row[2:] for column, row in totals.items()} == {
        "sk_id_curr": (3, 0, 2, 5.0),
        "amt_credit": (3, 2, 1, 2.5),
        "remark": (3, 1, 2, 10.0),
        "extra": (3, 1, 2, 4.0),
    }


def test_load_sources_fails_before_writing_on_missing_file_or_column(spark, tmp_path):
    (tmp_path / "bureau_balance.csv").write_text("SK_ID_BUREAU,STATUS\n1,0\n")
    with pytest.raises(FileNotFoundError, match="application_train"):
        load_sources(spark, str(tmp_path), str(tmp_path / "out"), SCHEMAS)
    (tmp_path / "application_train.csv").write_text("SK_ID_CURR,REMARK\n1,x\n")
    with pytest.raises(ValueError, match="amt_credit"):
        load_sources(spark, str(tmp_path), str(tmp_path / "out"), SCHEMAS)
    assert not (tmp_path / "out").exists()


def test_schema_inference_ignores_nulls_and_keeps_codes_as_strings(spark, tmp_path):
    lines = ["SK_ID_BUREAU,STATUS,LATE,BLANK,NOTE", "1,0,2,,3", "NA,1,2.5,null,x"]
    (tmp_path / "bureau_balance.csv").write_text("\n".join(lines))
    df = read_table(spark, str(tmp_path), "bureau_balance")
    assert [dtype for _, dtype in df.dtypes] == [
        "bigint",
        "string",
        "double",
        "double",
        "string",
    ]
    assert df.collect() == [(1, "0", 2.0, None, "3"), (None, "1", 2.5, None, "x")]


def write_statuses(folder, overrides: dict[int, str]) -> str:
    lines = [f"{i},{overrides.get(i, 'C')}" for i in range(1000)]
    (folder / "bureau_balance.csv").write_text(
        "\n".join(["SK_ID_BUREAU,STATUS", *lines])
    )
    return str(folder)


@pytest.mark.parametrize("multiline", [False, True])
@pytest.mark.parametrize("damaged", [[10], [999], [10, 500]])
def test_unclosed_quote_raises_instead_of_dropping_rows(
    spark, tmp_path, damaged, multiline
):
    folder = write_statuses(tmp_path, dict.fromkeys(damaged, '"C'))
    with pytest.raises(ValueError, match="unclosed quote"):
        read_tables(spark, folder, ["bureau_balance"], multiline)


def test_embedded_newlines_require_multiline_option(spark, tmp_path):
    folder = write_statuses(tmp_path, {10: '"a,""b""\n\nc"', 11: '"d\n"'})
    with pytest.raises(ValueError, match="set multiline"):
        read_table(spark, folder, "bureau_balance")
    (df,) = read_tables(spark, folder, ["bureau_balance"], multiline=True).values()
    statuses = dict(df.collect())
    assert (len(statuses), statuses[10], statuses[11]) == (1000, 'a,"b"\n\nc', "d\n")


def test_csv_table_is_materialized_as_parquet(spark, tmp_path):
    df = read_table(spark, write_statuses(tmp_path, {7: '5" disk'}), "bureau_balance")
    assert all(file.endswith(".parquet") for file in df.inputFiles())
    assert dict(df.collect())[7] == '5" disk'
