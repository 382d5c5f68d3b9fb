"""Group near-duplicate documents by the Jaccard similarity of their word shingles.

Documents with identical shingle sets are first reduced to one representative. ``chosen_path`` then
clusters candidate pairs by their sketches, and ``set_blocks`` verifies them on the full sets, which
are built only for clustered documents. There are no false positives, and recall is configurable.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.arrays import (
    map_text_batches,
    sizes_to_offsets,
    to_list_array,
    to_struct_array,
)
from riskloom.llm.chosen_path import ChosenPathForest, find_candidate_edges
from riskloom.llm.components import connected_components
from riskloom.llm.groups import column, add_salt, join_group_totals
from riskloom.llm.set_blocks import BLOCK_WEIGHT, find_verified_edges
from riskloom.llm.words import split_on_whitespace, window_hashes
from riskloom.operators.joins import broadcast_if_small
from riskloom.sources.workspace import materialize


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 5,
    forest: ChosenPathForest = ChosenPathForest(),
    id_column: str = "doc_id",
    text_column: str = "text",
    block_weight: int = BLOCK_WEIGHT,
) -> DataFrame:
    """Group documents into components, linking pairs with similarity >= ``forest.threshold``.

    Returns one row per input row, with its integer id, ``n_shingles``, ``component_id`` (the
    smallest id in its component) and ``kept`` (whether its id equals ``component_id``). Other
    columns are not read.

    Text is split into words on ASCII whitespace, and only A to Z are lowercased. A text with fewer
    than ``shingle_words`` words forms a single shingle. A null or blank text has no shingles and
    matches nothing. A row with a null id also matches nothing, and is kept. Rows that share an id
    count as one document, which can match through any of their texts. Empty input produces empty
    output.
    """
    texts = documents.select(
        column(documents, id_column).cast("bigint").alias("id"),
        column(documents, text_column).alias("text"),
    )
    sketches = materialize(_compute_sketches(texts, shingle_words, forest))
    valid_sketches = sketches.filter("id IS NOT NULL AND n_shingles > 0")
    digests = add_salt(valid_sketches.select("id", "digest"), "id")
    digests = join_group_totals(
        digests, ["digest"], "size > 1", size="count(*)", root="min(id)"
    )
    exact_duplicates = materialize(digests.filter("id <> root").drop("size").distinct())
    representatives = (
        valid_sketches.join(exact_duplicates, ["id", "digest"], "left_anti")
        .select("id", "sketch")
        .distinct()
    )

    clusters = connected_components(
        find_candidate_edges(materialize(representatives), forest)
    )
    members = materialize(_shingle_cluster_members(texts, clusters, shingle_words))
    edges = find_verified_edges(members, forest.threshold, block_weight)
    components = connected_components(
        edges.unionByName(exact_duplicates.drop("digest"))
    )
    return sketches.join(components, "id", "left").select(
        F.col("id").alias(id_column),
        "n_shingles",
        F.coalesce("root", "id").alias("component_id"),
        F.isnull("root").alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    forest: ChosenPathForest = ChosenPathForest(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that ``near_duplicate_groups`` marks as kept, with all their columns.

    Rows with the same id and text are deduplicated. Rows with a null id are all kept.
    """
    groups = near_duplicate_groups(
        documents, shingle_words, forest, id_column, text_column
    )
    id_counts = groups.groupBy(column(groups, id_column).alias("id"), "kept").count()
    flagged_ids = materialize(
        id_counts.filter("NOT kept OR count > 1").drop("count").dropna()
    )
    packed_rows = documents.select(
        column(documents, id_column).alias("id"), F.struct("*").alias("row")
    )
    unique_rows = packed_rows.join(
        broadcast_if_small(flagged_ids), "id", "left_anti"
    ).select("row.*")
    if flagged_ids.filter("kept").count() == 0:
        return unique_rows
    # Spark pushes the row_number limit below the shuffle, so only each group's first row is sent.
    dedup_window = Window.partitionBy("id", F.col("row")[text_column]).orderBy(
        F.to_json("row")
    )
    repeated_id_rows = packed_rows.join(
        broadcast_if_small(flagged_ids.filter("kept")), "id", "left_semi"
    )
    deduplicated = repeated_id_rows.withColumn(
        "place", F.row_number().over(dedup_window)
    ).filter("place = 1")
    return unique_rows.union(deduplicated.select("row.*"))


def compute_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes as a flat array with offsets."""
    words = split_on_whitespace(pc.ascii_lower(texts))
    windows, is_shingle = window_hashes(words.hashes(), words.offsets, shingle_words)
    is_shingle[words.offsets[:-1][np.diff(words.offsets) > 0]] = True
    shingles = windows[is_shingle]
    offsets = sizes_to_offsets(is_shingle)[words.offsets]
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[offsets] = True
    return shingles[is_first[:-1]].view(np.int64), sizes_to_offsets(is_first)[offsets]


def _compute_sketches(
    texts: DataFrame, shingle_words: int, forest: ChosenPathForest
) -> DataFrame:
    def sketch_batch(batch: pa.Array) -> pa.Array:
        shingles, offsets = compute_shingle_sets(batch, shingle_words)
        digests = [
            xxhash.xxh3_128_digest(shingles[start:end])
            for start, end in pairwise(offsets.tolist())
        ]
        sketch = forest.sketch(shingles, offsets)
        return to_struct_array(
            n_shingles=np.diff(offsets), digest=pa.array(digests), sketch=sketch
        )

    summary = map_text_batches(
        texts.text, sketch_batch, "n_shingles bigint, digest binary, sketch binary"
    )
    return texts.select("id", summary.alias("summary")).select("id", "summary.*")


def _shingle_cluster_members(
    texts: DataFrame, clusters: DataFrame, shingle_words: int
) -> DataFrame:
    assignments = clusters.selectExpr(
        "explode(array(id, root)) AS id", "root AS cluster"
    ).distinct()
    members = texts.join(broadcast_if_small(materialize(assignments)), "id").filter(
        r"text RLIKE '\\S'"
    )

    def shingle_batch(batch: pa.Array) -> pa.Array:
        return to_list_array(*compute_shingle_sets(batch, shingle_words))

    tokens = map_text_batches(members.text, shingle_batch, "array<bigint>")
    return members.select("id", "cluster", tokens.alias("tokens"))
