"""Incremental aggregation from mergeable partial aggregates, without rescanning old detail rows."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from riskloom.operators.aggregation import (
    Measure,
    AggregationSpec,
    to_agg_columns,
    aggregate_by_key,
)

# Maps each statistic to the partial aggregates it needs and the SQL template that finalizes them.
_STATISTICS = {
    "min": (("min",), "min({0}_min)"),
    "max": (("max",), "max({0}_max)"),
    "sum": (("sum",), "coalesce(sum({0}_sum), 0)"),
    "mean": (("sum", "count"), "try_divide(sum({0}_sum), sum({0}_count))"),
    "nunique": ((), "count({0})"),
}

# The SQL function that merges each kind of partial aggregate.
_MERGE_FUNCTIONS = {"min": "min", "max": "max", "sum": "sum", "count": "sum"}


@dataclass(frozen=True)
class IncrementalAggregator:
    """Compute a spec's statistics by key in three steps: ``totals``, ``merge`` and ``finish``.

    For an exact distinct count, partial aggregates are stored per key and value of the counted
    column, which avoids an unbounded set per key. A spec may have at most one such column.
    """

    key: str
    spec: AggregationSpec
    prefix: str = ""

    def __post_init__(self) -> None:
        if len(self.grain) > 2:
            raise ValueError(
                f"Only one column's distinct values can be kept, not {self.grain[1:]}"
            )

    @property
    def grain(self) -> list[str]:
        """The grouping columns of the partial aggregates."""
        return [
            self.key,
            *(column for column in self.spec if "nunique" in self.spec[column]),
        ]

    def totals(self, detail_df: DataFrame) -> DataFrame:
        """Compute partial aggregates for a batch of detail rows. Missing values must be null."""
        measures = [
            Measure(f"{column}_{agg}", f"{agg}({column})") for column, agg in self._kept
        ]
        keyed_df = detail_df.filter(f"{self.key} IS NOT NULL")
        return keyed_df.groupBy(*self.grain).agg(*to_agg_columns(measures))

    def merge(self, partials_df: DataFrame) -> DataFrame:
        """Merge partial aggregates from multiple batches into one row per ``grain`` group."""
        merge_funcs = {
            f"{column}_{agg}": _MERGE_FUNCTIONS[agg] for column, agg in self._kept
        }
        measures = [
            Measure(name, f"{func}({name})") for name, func in merge_funcs.items()
        ]
        return partials_df.groupBy(*self.grain).agg(*to_agg_columns(measures))

    def finish(self, merged_df: DataFrame) -> DataFrame:
        """Compute the final statistics, with the schema of a full ``aggregate_by_key`` run."""
        measures = [
            Measure(
                f"{self.prefix}{column}_{stat}", _STATISTICS[stat][1].format(column)
            )
            for column, stats in self.spec.items()
            for stat in stats
        ]
        return aggregate_by_key(merged_df, self.key, measures)

    @property
    def _kept(self) -> list[tuple[str, str]]:
        required_aggs = (
            (column, agg)
            for column, stats in self.spec.items()
            for stat in stats
            for agg in _STATISTICS[stat][0]
        )
        return list(dict.fromkeys(required_aggs))
