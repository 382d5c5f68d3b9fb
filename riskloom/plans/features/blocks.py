"""Feature blocks: groups of features derived from one type of source, with one row per key."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from riskloom.functions.names import quote
from riskloom.operators.aggregation import (
    Measure,
    AggregationSpec,
    category_share_measures,
    aggregate_by_key,
    build_measures,
)
from riskloom.operators.encoding import Vocabulary
from riskloom.sources.tables import write_table


@dataclass(frozen=True)
class Block:
    """A feature block whose ``rows`` columns are ordered as ``keys``, ``fixed``, ``by_level``.

    The ``by_level`` features (one-hot indicators and category shares) depend on the vocabulary.
    Both feature lists hold raw names, which contain category levels verbatim; the corresponding
    DataFrame column names may be sanitized.
    """

    rows: DataFrame
    fixed: list[str]
    by_level: list[str]

    @property
    def features(self) -> list[str]:
        return self.fixed + self.by_level

    @property
    def keys(self) -> list[str]:
        return self.rows.columns[: len(self.rows.columns) - len(self.features)]

    @property
    def quoted_features(self) -> list[str]:
        """The feature column names as quoted SQL identifiers."""
        return list(map(quote, self.rows.columns[len(self.keys) :]))

    @property
    def level_columns(self) -> dict[str, str]:
        """A mapping from each ``by_level`` feature's raw name to its column name."""
        return dict(
            zip(self.by_level, self.rows.columns[len(self.keys) + len(self.fixed) :])
        )

    def stable_columns(self) -> DataFrame:
        """Return the rows without the ``by_level`` features, so the schema is data-independent."""
        column_names = self.rows.columns[: len(self.keys) + len(self.fixed)]
        return self.rows.selectExpr(*map(quote, column_names))

    def select(self, features: list[str]) -> "Block":
        """Return a block with only the given features, in the given order."""
        if features == self.features:
            return self
        column_by_feature = dict(
            zip(self.features, self.rows.columns[len(self.keys) :])
        )
        missing_features = [name for name in features if name not in column_by_feature]
        if missing_features:
            raise ValueError(f"The block lacks the features {missing_features}")
        selected_columns = [quote(column_by_feature[name]) for name in features]
        return Block(self.rows.selectExpr(*self.keys, *selected_columns), features, [])

    def matching(self, other: DataFrame) -> "Block":
        """Filter the block to the keys present in ``other`` using a left semi join."""
        return replace(self, rows=self.rows.join(other, self.keys, "left_semi"))

    def as_struct(self, name: str) -> DataFrame:
        """Return the key columns and a single struct column containing all features."""
        fields_sql = ", ".join(self.quoted_features)
        return self.rows.selectExpr(*self.keys, f"struct({fields_sql}) AS {name}")

    def store(self, folder: str, name: str) -> "Block":
        """Overwrite the block's table in ``folder`` and return a block backed by that table."""
        return replace(
            self, rows=write_table(self.rows, folder, get_block_table_name(name))
        )


def get_block_table_name(name: str) -> str:
    """Return the name of the table that a block is written to."""
    return f"{name}_block"


def build_aggregate_block(
    df: DataFrame,
    key: str,
    spec: AggregationSpec,
    vocabulary: Vocabulary,
    prefix: str = "",
    inherited_shares: Sequence[Measure] = (),
) -> Block:
    """Aggregate ``df`` by ``key`` into a feature block.

    Features are ordered as the aggregations in ``spec``, any ``inherited_shares`` rolled up from a
    finer grain, then the share of each category level.
    """
    fixed = build_measures(spec, prefix)
    by_level = [*inherited_shares, *category_share_measures(vocabulary, prefix)]
    aggregated = aggregate_by_key(vocabulary.encode(df), key, fixed + by_level)
    return Block(
        aggregated, [name for name, _ in fixed], [name for name, _ in by_level]
    )
