"""Aggregate detail rows to one row per key, from a declarative list of statistics."""

from collections.abc import Collection, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.names import quote, sanitize_identifiers
from riskloom.operators.columns import numeric_columns
from riskloom.operators.encoding import Vocabulary

# Maps each input column to the names of the statistics to compute for it.
AggregationSpec = Mapping[str, Sequence[str]]

# All statistics except size ignore nulls. The sum of no values is 0. The variance of constant values
# is forced to exactly 0, since merging per-partition variances introduces floating-point error.
STATISTICS = {
    "min": "min({0})",
    "max": "max({0})",
    "mean": "avg({0})",
    "sum": "coalesce(sum({0}), 0)",
    "var": "var_samp({0}) * CAST(min({0}) < max({0}) AS int)",
    "size": "count(1)",
    "nunique": "count(DISTINCT {0})",
}


class Measure(NamedTuple):
    """An output column's name and the SQL aggregate expression that computes it."""

    name: str
    sql: str


def build_measures(spec: AggregationSpec, prefix: str = "") -> list[Measure]:
    """Build one measure per statistic, in spec order, named ``<prefix><column>_<statistic>``."""
    return [
        Measure(
            f"{prefix}{column}_{statistic}", STATISTICS[statistic].format(quote(column))
        )
        for column, statistics in spec.items()
        for statistic in statistics
    ]


def build_numeric_spec(
    df: DataFrame, statistics: Sequence[str], exclude: Collection[str] = ()
) -> AggregationSpec:
    """Build a spec that applies the same statistics to every numeric column not in ``exclude``."""
    return dict.fromkeys(numeric_columns(df, exclude), statistics)


def category_share_measures(vocabulary: Vocabulary, prefix: str = "") -> list[Measure]:
    """Build measures of each category's share of a key's rows, for a vocabulary-encoded table."""
    return [
        Measure(
            f"{prefix}{indicator}_mean",
            f"count(CASE WHEN {condition} THEN 1 END) / count(1)",
        )
        for indicator, condition in zip(vocabulary.indicators, vocabulary.conditions())
    ]


def to_agg_columns(measures: Sequence[Measure]) -> list[Column]:
    """Convert measures to aggregate columns with sanitised, unique aliases."""
    names = sanitize_identifiers(measure.name for measure in measures)
    return [
        F.expr(f"{sql} AS {quote(name)}") for name, (_, sql) in zip(names, measures)
    ]


def aggregate_by_key(df: DataFrame, key: str, measures: Sequence[Measure]) -> DataFrame:
    """Return one row per non-null key, with the key followed by ``to_agg_columns(measures)``.

    Every measure is partially aggregated before the shuffle, so a hot key shuffles few rows.
    """
    return (
        df.filter(f"{quote(key)} IS NOT NULL")
        .groupBy(key)
        .agg(*to_agg_columns(measures))
    )
