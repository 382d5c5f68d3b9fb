"""Synthetic text and brute-force reference implementations for the corpus operator tests."""

import random

from pyspark.sql import DataFrame, SparkSession

from riskloom.sources.workspace import create_small_df


def generate_words(
    rng: random.Random, n_words: int, alphabet: str = "abcdefghijklmnop"
) -> list[str]:
    """Generate random words of 2 to 7 letters. Short words repeat more often."""
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(n_words)]


def make_documents_df(
    spark: SparkSession, rows: list[tuple], *extra_columns: str
) -> DataFrame:
    """Create a DataFrame of ``doc_id`` and ``text``.

    Each extra column holds its own name as a literal, for testing column name collisions.
    """
    df = create_small_df(spark, rows, "doc_id bigint, text string")
    return df.selectExpr("*", *(f"'{name}' AS `{name}`" for name in extra_columns))


def reference_connected_components(node_ids, edges) -> dict[int, int]:
    """Map each node ID to the smallest ID in its connected component."""
    components = {node: {node} for node in node_ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components.update(
                dict.fromkeys(merged := components[src] | components[dst], merged)
            )
    return {node: min(component) for node, component in components.items()}
