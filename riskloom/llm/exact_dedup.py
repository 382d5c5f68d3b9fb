"""Exact deduplication in three stages, so that no task receives every copy of a text.

Duplicates are merged within each batch, then within each (digest, salt) group, and finally across
salts. Every stage compares full texts; the digest is only used for partitioning. A text with a
unique digest cannot have a duplicate and skips all three stages.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.arrays import sizes_to_offsets, to_list_array
from riskloom.llm.groups import SALT, column, add_salt, aggregate_per_salt
from riskloom.operators.joins import broadcast_if_small
from riskloom.sources.workspace import materialize


def sha256(text: Column) -> Column:
    """Return the SHA-256 digest of the UTF-8 encoded text as lowercase hex."""
    return F.sha2(text, 256)


def exact_duplicates(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    normalize: Callable[[Column], Column] | None = None,
    digest: Callable[[Column], Column] = sha256,
) -> DataFrame:
    """Group rows with identical text, applying ``normalize`` first if provided.

    Returns one row per input row: its id, ``keep_id`` (the largest id in its group),
    ``group_size``, ``kept`` and the ``digest`` of the text. Other columns are not read.

    Null text is treated as empty, and null ids sort lowest. Duplicate rows are all counted, and
    exactly one row per group is ``kept``, even if its id is not unique. Empty input returns an
    empty result.
    """
    text = F.coalesce(column(documents, text_column), F.lit(""))
    content = normalize(text) if normalize else text
    rows = documents.select(
        column(documents, id_column).alias("id"), content.alias("content")
    )
    rows = add_salt(rows.withColumn("digest", digest(F.col("content"))), "id")

    join_keys = ["digest", SALT]
    digests = materialize(rows.drop("content"))
    duplicate_keys = aggregate_per_salt(
        digests, ["digest"], "size > 1", size="count(*)"
    )
    duplicate_keys = broadcast_if_small(materialize(duplicate_keys.select(join_keys)))
    unique_rows = digests.join(duplicate_keys, join_keys, "left_anti").selectExpr(
        "id", "id AS keep_id", "1L AS group_size", "true AS kept", "digest"
    )
    resolved = _resolve_duplicate_groups(
        rows.join(duplicate_keys, join_keys, "left_semi").select("id", "content"),
        digest,
    )
    return unique_rows.unionByName(resolved).withColumnRenamed("id", id_column)


def _resolve_duplicate_groups(
    df: DataFrame, digest: Callable[[Column], Column]
) -> DataFrame:
    id_type = df.schema["id"].dataType.simpleString()
    merged = df.mapInArrow(
        _deduplicate_batches, f"content string, ids array<{id_type}>"
    )
    # Batch boundaries can change on a task retry, so materialize before any shuffle.
    by_batch = materialize(
        merged.select(
            "*",
            digest(F.col("content")).alias("digest"),
            F.expr(
                "struct(ids[0] AS id, monotonically_increasing_id() AS serial) AS winner"
            ),
        )
    )

    salt_window = Window.partitionBy("digest", SALT, "content")
    by_salt = add_salt(by_batch, "winner").withColumns(
        {
            "salt_winner": F.max("winner").over(salt_window),
            "salt_size": F.sum(F.size("ids")).over(salt_window),
        }
    )
    winner_content = F.expr("if(winner = salt_winner, content, NULL)")
    by_salt = materialize(by_salt.withColumn("content", winner_content))

    content_window = Window.partitionBy("digest", "content")
    global_winners = by_salt.filter("content IS NOT NULL").select(
        "salt_winner",
        F.max("winner").over(content_window).alias("overall"),
        F.sum("salt_size").over(content_window).alias("group_size"),
    )
    resolved = by_salt.drop("content").join(global_winners, "salt_winner")
    return resolved.selectExpr("*", "posexplode(ids) AS (place, id)").selectExpr(
        "id",
        "overall.id AS keep_id",
        "group_size",
        "winner = overall AND place = 0 AS kept",
        "digest",
    )


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reduce each batch to one row per distinct text, with its ids in descending order."""
    for batch in batches:
        texts = batch["content"].dictionary_encode()
        members = pa.record_batch({"text": texts.indices, "id": batch["id"]})
        members = members.sort_by([("text", "ascending"), ("id", "descending")])
        offsets = sizes_to_offsets(np.bincount(texts.indices.to_numpy()))
        ids = to_list_array(members["id"], offsets)
        yield pa.record_batch({"content": texts.dictionary, "ids": ids})
