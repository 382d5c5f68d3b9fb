"""Sample weights that compensate for class imbalance."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.scalars import EPSILON


@dataclass(frozen=True)
class ClassCounts:
    """Row counts of the negative (0) and positive (1) classes."""

    negatives: int
    positives: int

    @classmethod
    def of(cls, df: DataFrame, label_col: str) -> "ClassCounts":
        return cls(
            *df.selectExpr(
                f"count_if({label_col} = 0)", f"count_if({label_col} = 1)"
            ).first()
        )

    def __add__(self, other: "ClassCounts") -> "ClassCounts":
        return ClassCounts(
            self.negatives + other.negatives, self.positives + other.positives
        )

    @property
    def n_rows(self) -> int:
        return self.negatives + self.positives

    @property
    def has_both(self) -> bool:
        return self.negatives > 0 and self.positives > 0

    @property
    def loss_ratio(self) -> float:
        """The positive class weight for the log loss, smoothed to stay finite without positives."""
        return self.negatives / (self.positives + EPSILON)

    @property
    def balanced(self) -> tuple[float, float]:
        """The (negative, positive) weights that give each class a total of ``n_rows / 2``."""
        weight_per_class = self.n_rows / 2
        return weight_per_class / max(self.negatives, 1), weight_per_class / max(
            self.positives, 1
        )

    @property
    def raised_positives(self) -> tuple[float, float]:
        """The (negative, positive) weights: 1 and the ratio of negatives to positives."""
        return 1.0, self.negatives / max(self.positives, 1)

    def balanced_weight(self, label_col: str) -> Column:
        """Return a weight column using the ``balanced`` class weights."""
        return _value_by_label(label_col, *self.balanced)

    def positive_weight(self, label_col: str) -> Column:
        """Return a weight column using the ``raised_positives`` class weights."""
        return _value_by_label(label_col, *self.raised_positives)

    def loss_weight(self, label_col: str) -> Column:
        """Return a weight column that is 1 for negatives and ``loss_ratio`` for positives."""
        return _value_by_label(label_col, 1.0, self.loss_ratio)


def _value_by_label(
    label_col: str, negative_value: float, positive_value: float
) -> Column:
    return F.when(F.col(label_col) == 1, positive_value).otherwise(negative_value)
