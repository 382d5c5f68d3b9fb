"""Shared test helpers."""

import io
import os
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from operator import itemgetter
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyarrow import parquet
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession


def get_sample_folder(name: str) -> str:
    """Return the path of the named sample data folder under ``TEST_DATA_DIR``."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@contextmanager
def spark_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def append_stream_file(folder: Path, table_name: str, table: pa.Table) -> None:
    """Append a Parquet file to a streaming source directory."""
    table_dir = folder / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    parquet.write_table(table, table_dir / f"{len(list(table_dir.iterdir()))}.parquet")


def run_duckdb_sql(query: str, folder: str) -> pa.Table:
    """Run a query in DuckDB, loading the Parquet tables it references from ``folder``."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            if path.stem in query:
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE TABLE {path.stem} AS FROM '{files}'")
        return pa.table(connection.sql(query))


def assert_same_table(
    actual_df: DataFrame, expected: pa.Table, relative: float = 1e-9
) -> None:
    """Assert equal column names, types and rows, ignoring row order. Floats use a tolerance."""
    actual = actual_df.toArrow()
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_table(actual), _sort_table(expected)
    for name in actual.column_names:
        if pa.types.is_floating(actual[name].type):
            assert (
                actual[name].is_null().equals(expected[name].is_null())
            ), f"nulls of {name}"
            np.testing.assert_allclose(
                actual[name], expected[name], relative, 1e-7, err_msg=name
            )
        else:
            assert actual[name].to_pylist() == expected[name].to_pylist(), name


def collect_by_key(df: DataFrame, *key_columns: str) -> dict:
    """Collect rows into a dict indexed by ``key_columns``, asserting that keys are unique."""
    rows = df.collect()
    rows_by_key = {itemgetter(*key_columns)(row): row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan printed by ``explain``."""
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def get_max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    sizes = Counter(
        row[0] for row in df.selectExpr("spark_partition_id()", "*").collect()
    )
    return max(sizes.values()) / sizes.total()


def make_vector_df(
    spark: SparkSession, features: np.ndarray, labels: np.ndarray
) -> DataFrame:
    """Build a DataFrame of ``id``, ``label`` and ``features`` vectors from NumPy arrays."""
    table = pa.table(
        {"id": range(len(labels)), "label": labels, "features": list(features)}
    )
    return spark.createDataFrame(table).withColumn(
        "features", array_to_vector("features")
    )


def compute_pairwise_auc(labels: np.ndarray, scores: np.ndarray) -> float:
    """Compute ROC AUC by comparing the scores of every positive-negative pair."""
    margins = np.subtract.outer(scores[labels == 1], scores[labels == 0])
    return float((np.sign(margins).mean() + 1) / 2)


def reference_logistic_regression(
    features: np.ndarray, labels: np.ndarray, c: float
) -> np.ndarray:
    """Fit class-balanced logistic regression by Newton's method; return coefficients, intercept."""
    design = np.column_stack([features, np.ones(len(labels))])
    weights = c * len(labels) / (2 * np.bincount(labels)[labels])
    penalty = np.diag([*[1.0] * features.shape[1], 0.0])
    coefficients = np.zeros(design.shape[1])
    for _ in range(30):
        scores = 1 / (1 + np.exp(-design @ coefficients))
        gradient = design.T @ (weights * (scores - labels)) + penalty @ coefficients
        hessian = (design.T * (weights * scores * (1 - scores))) @ design + penalty
        coefficients -= np.linalg.solve(hessian, gradient)
    return coefficients


def _sort_table(table: pa.Table) -> pa.Table:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])
