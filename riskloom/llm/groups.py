"""Join group aggregates back to their rows, salting keys so no task receives an entire group."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.names import quote

SALT = "salt"

# The salts used by a group are tracked in a single 64-bit mask.
N_SALTS = 64


def add_salt(df: DataFrame, *hash_columns: str) -> DataFrame:
    """Add a ``salt`` column hashed from the row, so it is deterministic across task retries."""
    return df.withColumn(SALT, F.pmod(F.hash(*hash_columns), F.lit(N_SALTS)))


def aggregate_per_salt(
    salted_df: DataFrame, keys: Sequence[str], having: str, **aggregations: str
) -> DataFrame:
    """Aggregate by ``keys``, filter by ``having``, and replicate each group per salt it uses."""
    agg_columns = [
        F.expr(expression).alias(name) for name, expression in aggregations.items()
    ]
    salt_mask = F.expr(f"bit_or(shiftleft(1L, {SALT}))").alias(SALT)
    groups = salted_df.groupBy(*keys).agg(*agg_columns, salt_mask).filter(having)
    salts = f"filter(sequence(0, {N_SALTS - 1}), bit -> bit_get({SALT}, bit) = 1)"
    return groups.withColumn(SALT, F.explode(F.expr(salts)))


def join_group_totals(
    salted_df: DataFrame, keys: Sequence[str], having: str, **aggregations: str
) -> DataFrame:
    """Join each row to its group's aggregates, keeping only groups that satisfy ``having``."""
    groups = aggregate_per_salt(salted_df, keys, having, **aggregations)
    return salted_df.join(groups, [*keys, SALT]).drop(SALT)


def column(df: DataFrame, name: str) -> Column:
    """Reference a column by name, escaping special characters and avoiding ambiguity in joins."""
    return df[quote(name)]


def document_key(documents: DataFrame, id_column: str, text_column: str) -> Column:
    """Build an (id, text hash) key that distinguishes documents with duplicate or null ids."""
    version = F.xxhash64(column(documents, text_column))
    return F.struct(column(documents, id_column).alias("id"), version.alias("version"))


def pack_rows_with_key(
    documents: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Select ``document_key`` as ``document`` and pack all input columns into a ``row`` struct."""
    key = document_key(documents, id_column, text_column)
    return documents.select(key.alias("document"), F.struct("*").alias("row"))


def select_keyed_texts(
    documents: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Select ``document_key`` as ``document`` and the text column as ``text``."""
    key = document_key(documents, id_column, text_column)
    return documents.select(
        key.alias("document"), column(documents, text_column).alias("text")
    )


def unpack_struct(
    df: DataFrame, struct_column: str, overrides: Mapping[str, Column]
) -> DataFrame:
    """Expand ``struct_column`` into top-level columns, then replace or append ``overrides``.

    Operators pack the input columns into a struct to avoid name collisions with their own columns.
    """
    columns = {
        name.lower(): F.col(struct_column)[name].alias(name)
        for name in df.schema[struct_column].dataType.names
    }
    columns |= {name.lower(): value.alias(name) for name, value in overrides.items()}
    return df.select(*columns.values())
