"""Pairwise correlations between the columns of a standardised matrix."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators.packed import VALUES, to_matrix


def correlate_standardized(df: DataFrame) -> DataFrame:
    """Return the ``correlation`` of each pair of packed column indices, ``first`` < ``second``.

    For columns with zero mean and unit variance, the correlation is the mean of their product. Each
    partition computes its Gram matrix with one matrix multiplication per batch, and each matrix row
    is averaged separately, so the shuffle size does not depend on the number of input rows.
    """
    partial_means = df.select(VALUES).mapInArrow(
        _mean_products, "first int, n_rows double, means array<double>"
    )
    means = vector_to_array(Summarizer.mean(array_to_vector("means"), F.col("n_rows")))
    matrix_df = partial_means.groupBy("first").agg(means.alias("means"))
    pairs_df = matrix_df.selectExpr("first", "posexplode(means) AS (second, mean)")
    correlation = "greatest(-1, least(mean, 1)) AS correlation"
    return pairs_df.filter("first < second").selectExpr("first", "second", correlation)


def _mean_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    gram, n_rows = 0.0, 0
    for batch in batches:
        matrix = to_matrix(batch[VALUES])
        gram = gram + matrix.T @ matrix
        n_rows = n_rows + len(matrix)
    if n_rows:
        indices = np.arange(len(gram), dtype=np.int32)
        weights = np.full(len(gram), float(n_rows))
        yield pa.record_batch(
            {"first": indices, "n_rows": weights, "means": list(gram / n_rows)}
        )
