"""Null-safe and zero-safe arithmetic. Missing operands must be null, not NaN."""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Added to the denominator so that dividing by zero gives a large but finite ratio.
EPSILON = 1e-5


def safe_ratio(numerator: str, denominator: str) -> Column:
    """Return ``numerator / (denominator + EPSILON)``, or null on null input or a zero divisor."""
    return F.try_divide(numerator, F.col(denominator) + EPSILON)


def difference(minuend: str, subtrahend: str) -> Column:
    """Return the signed difference as a double, so that narrow types cannot overflow."""
    return F.col(minuend).cast("double") - F.col(subtrahend)


def clipped_difference(minuend: str, subtrahend: str) -> Column:
    """Return ``max(minuend - subtrahend, 0)``, or 0 if either operand is null."""
    return F.greatest(difference(minuend, subtrahend), F.lit(0.0))


def sentinel_to_null(column: str, sentinel: int) -> Column:
    """Replace a missing-value sentinel with null."""
    value = F.col(column)
    return F.when(value != sentinel, value)


def string_array_literal(values: Sequence[str | None]) -> Column:
    """Build a string array literal, sent to the JVM in one call rather than one per element."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<string>")
