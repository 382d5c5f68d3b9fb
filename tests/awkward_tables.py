"""Small synthetic test tables in which nearly every value is an edge case."""

import random
from collections.abc import Mapping, Sequence
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from riskloom.sources.schemas import NO_DATE_SENTINEL, SOURCE_SCHEMAS

NAN = float("nan")

SCHEMAS = {
    **SOURCE_SCHEMAS,
    "scorecard_log": (
        "sk_id_curr bigint, model string, fold int, label int, score double, scored_at timestamp"
    ),
    "application_lines": "line_id bigint, file_name string, line_no int, raw_line string",
}
ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us"),
}

VALUES_BY_TYPE = {
    "bigint": [None, 0, 1, -1, 127, -128, -90, -720, NO_DATE_SENTINEL],
    "double": [
        None,
        NAN,
        0.0,
        -0.0,
        -1e-5,
        0.5,
        250.0,
        -90.0,
        -180.0,
        -365.0,
        -800.0,
        NO_DATE_SENTINEL,
    ],
    "string": [
        *(None, "", " ", "nan", "NaN", "NA", "a", "A", "a_2", "a b", "a/b", "é", "é"),
        *(
            "ｚ",
            "😀",
            "x`y.z",
            'say "hi", twice',
            "it's \\",
            "${env:HOME}",
            "two\nlines",
        ),
    ],
}
VALUES_BY_COLUMN = {
    "sk_id_curr": [None, *range(-5, 50), *[7] * 25],
    "sk_id_prev": [*range(30), *[3] * 15],
    "sk_id_bureau": [*range(60), *[5] * 30],
    "target": [0, 0, 1],
    "status": [None, "0", "1", "5", "C", "c", "nan", "1 "],
    "flag_phone": [1],
    "amt_savings": [None, NAN],
    "model": ["fine", "coarse", "", "NA", 'a, "b"'],
    "fold": [0, 1, 2, 7],
    "label": [None, 0, 0, 1, 2],
    "score": [
        None,
        NAN,
        -1.0,
        1.5,
        0.0,
        -0.0,
        1.0,
        0.1,
        0.3,
        0.7,
        1e-300,
        0.5,
        0.5 + 1e-16,
    ],
    "scored_at": [
        None,
        *(datetime(2024, 3, day, hour) for day in (9, 10) for hour in (2, 23)),
    ],
}

# Deliberately malformed CSV files. The first line is the header; None means it is missing.
CSV_FILES = {
    "plain.csv": [
        "SK_ID_CURR,TARGET,AMT_CREDIT,REMARK",
        *(
            "1,0,100.5,fine",
            "1,0,100.5,fine",
            " +2 , -0 , 1e3 , padded ",
            "3,NA,N/A,<NA>",
            "4",
        ),
        *(
            '5,"1",".5","a ""quoted"", remark"',
            '6,,5.,"NULL"',
            '7,0,1,"back\\"',
            '8,0,1,""""',
        ),
        *("", ",,,", " ", "9,0,1,x,y"),
        *('10,0,1,"open', '11,0,1,st"ray', '12,0,1,"a"b', '13,0,1, "a"'),
        *("14,1.0,1,x", "15,0,1e999,x", "16,0,Infinity,x", "17,0,1d,x", "18,0,0x10,x"),
        *(
            "19,\t1,1,x",
            "9223372036854775807,0,1,x",
            "9223372036854775808,0,1,x",
            "٣,0,1,x",
        ),
        "SK_ID_CURR,TARGET,AMT_CREDIT,REMARK",
        '20,0,1,"' + 'long, "" ' * 5000 + '"',
    ],
    "reordered.csv": [
        '"remark","amt_credit","Sk_Id_Curr","extra","SK_ID_CURR","days_employed"',
        *("x,1,21,?,22,-5", "y,2,23,7,bad", "z,3,,,24,"),
    ],
    "headless.csv": [None, "25,0,1,x", "", '26,"open'],
    "only_header.csv": ["SK_ID_CURR,UNUSED"],
    "broken_header.csv": ['SK_ID_CURR,"TARGET', "27,0"],
    "blank_header.csv": ["", "28", "29,0"],
}


def build(seed: int = 1) -> dict[str, pa.Table]:
    """Build all ten tables, with duplicate rows and a third of the history skewed to one applicant."""
    rng = random.Random(seed)

    def generate_rows(name: str, n_rows: int) -> list[dict]:
        value_pools = {
            column: VALUES_BY_COLUMN.get(column) or VALUES_BY_TYPE[data_type]
            for column, data_type in _parse_schema_columns(name)
        }
        return [
            {column: rng.choice(value_pools[column]) for column in value_pools}
            for _ in range(n_rows)
        ]

    def assign_ids(rows: list[dict], key: str, start: int) -> list[dict]:
        return [row | {key: row_id} for row_id, row in enumerate(rows, start)]

    rows_by_table = {
        name: generate_rows(name, 150) for name in [*SOURCE_SCHEMAS, "scorecard_log"]
    }
    rows_by_table["previous_application"] = assign_ids(
        generate_rows("previous_application", 60), "sk_id_prev", 2
    )
    rows_by_table["bureau_balance"] += [
        {"status": "only without a credit"},
        {"sk_id_bureau": 999},
    ]
    calls = generate_rows("scorecard_log", 200)
    rows_by_table["scorecard_log"] += [
        *(row | {"model": "fine", "score": rng.random()} for row in calls),
        *(row | {"model": "no defaults", "label": 0} for row in calls[:8]),
        *(row | {"model": "one fold", "label": 1, "fold": 0} for row in calls[:5]),
    ]
    rows_by_table = {name: [*rows, *rows[:10]] for name, rows in rows_by_table.items()}
    # Applicant 33 is in both train and test, and one categorical column is all null in train.
    train_rows = assign_ids(generate_rows("application_train", 37), "sk_id_curr", -3)
    rows_by_table["application_train"] = [
        row | {"flag_own_car": None} for row in train_rows
    ]
    rows_by_table["application_test"] = assign_ids(
        generate_rows("application_test", 12), "sk_id_curr", 33
    )
    rows_by_table["application_lines"] = assign_ids(
        make_line_records(CSV_FILES), "line_id", 0
    )
    return {name: make_table(name, rows) for name, rows in rows_by_table.items()}


def make_line_records(files: Mapping[str, Sequence[str | None]]) -> list[dict]:
    return [
        {"file_name": file_name, "line_no": line_no, "raw_line": line}
        for file_name, lines in files.items()
        for line_no, line in enumerate(lines, 1)
        if line is not None
    ]


def make_table(name: str, rows: Sequence[Mapping]) -> pa.Table:
    """Build an Arrow table with the named table's full schema. Omitted columns are null."""
    schema = pa.schema(
        [
            (column, ARROW_TYPES[data_type])
            for column, data_type in _parse_schema_columns(name)
        ]
    )
    return pa.Table.from_pylist(rows, schema)


def make_table_from_tuples(name: str, columns: str, *rows: Sequence) -> pa.Table:
    """Like ``make_table``, but from tuples of values for the space-separated ``columns``."""
    return make_table(
        name, [dict(zip(columns.split(), row, strict=True)) for row in rows]
    )


def write(folder: Path, tables: Mapping[str, pa.Table]) -> str:
    folder.mkdir(exist_ok=True)
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def _parse_schema_columns(name: str) -> list[list[str]]:
    return [column.split() for column in SCHEMAS[name].split(",")]
