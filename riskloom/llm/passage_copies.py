"""Drop recurring lines and passages before near-duplicate removal, using only built-in functions.

Removing the passages that a near duplicate shares with its original would make the two dissimilar
and leave the edited lines behind as fragments. To avoid this, the few documents that share a
passage are compared first.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.chosen_path import ChosenPathForest
from riskloom.llm.groups import pack_rows_with_key, select_keyed_texts
from riskloom.llm.line_dedup import (
    TemplateTree,
    find_recurring_lines,
    add_remaining_text,
    apply_line_drops,
)
from riskloom.operators.joins import broadcast_if_small
from riskloom.sources.workspace import materialize


def drop_recurring_lines_preserving_near_duplicates(
    documents: DataFrame,
    tree: TemplateTree,
    shingle_words: int = 5,
    threshold: float = ChosenPathForest().threshold,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop recurring lines in preparation for ``drop_near_duplicates``.

    This matches ``drop_recurring_lines`` with ``keep_first``, except for a near duplicate of an
    earlier document with which it shares a rare passage (one found in fewer than
    ``tree.min_documents`` documents). If the original keeps all its rare passages, so does the
    duplicate, and ``drop_near_duplicates`` can remove the whole document. Otherwise that step might
    miss the duplicate, so its row is dropped here.
    """
    lines = find_recurring_lines(documents, tree, id_column, text_column).lines
    is_rare = F.col("n_documents") < tree.min_documents
    is_repeat = F.expr("NOT document.id <=> first_id")
    lines_by_doc = materialize(
        lines.groupBy("document").agg(
            F.collect_set(F.when(is_repeat, F.col("line_no"))).alias("repeated"),
            F.collect_set(F.when(is_repeat & ~is_rare, F.col("line_no"))).alias(
                "common"
            ),
            F.collect_set(F.when(is_rare, F.xxhash64("leaf", "template_id"))).alias(
                "passages"
            ),
        )
    )
    texts = select_keyed_texts(documents, id_column, text_column)
    near_duplicates = _find_passage_near_duplicates(
        texts, lines_by_doc.filter("size(passages) > 0"), shingle_words, threshold
    )
    affected_docs = lines_by_doc.filter("size(repeated) > 0").join(
        near_duplicates, "document", "left"
    )
    lines_to_drop = F.when(F.col("is_spared"), F.col("common")).otherwise(
        F.col("repeated")
    )
    decisions = materialize(
        affected_docs.select("document", "is_spared", lines_to_drop.alias("dropped"))
    )

    keyed_rows = pack_rows_with_key(documents, id_column, text_column)
    joined = keyed_rows.join(broadcast_if_small(decisions), "document", "left")
    return apply_line_drops(joined.filter("is_spared IS NOT FALSE"), text_column)


def _find_passage_near_duplicates(
    texts: DataFrame, passage_docs: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Find near duplicates of earlier documents with which they share a rare passage.

    ``is_spared`` is true if at least one matching original keeps all its rare passages.
    """
    doc_passages = passage_docs.select(
        "document", F.explode("passages").alias("passage")
    )
    docs_by_passage = doc_passages.groupBy("passage").agg(
        F.collect_list("document").alias("holders")
    )
    exploded = docs_by_passage.select("holders", F.explode("holders").alias("document"))
    pairs = exploded.select("document", F.explode("holders").alias("original"))
    pairs = pairs.filter("original.id < document.id").distinct()

    shingle_sets = materialize(
        _shingle_passage_documents(texts, passage_docs, shingle_words)
    )
    originals = shingle_sets.selectExpr(
        "document AS original", "shingles AS theirs", "stays_whole"
    )
    shingled_pairs = pairs.join(shingle_sets.drop("stays_whole"), "document").join(
        originals, "original"
    )
    sizes = F.size("shingles"), F.size("theirs")
    similarity = (sizes[0] + sizes[1] - F.col("n_all")) / F.col("n_all")
    candidates = shingled_pairs.filter(
        F.least(*sizes) / F.greatest(*sizes) >= threshold
    )
    candidates = candidates.withColumn(
        "n_all", F.size(F.array_union("shingles", "theirs"))
    )
    is_spared = F.max(F.when(similarity >= threshold, F.col("stays_whole"))).alias(
        "is_spared"
    )
    return candidates.groupBy("document").agg(is_spared).filter("is_spared IS NOT NULL")


def _shingle_passage_documents(
    texts: DataFrame, passage_docs: DataFrame, shingle_words: int
) -> DataFrame:
    """Shingle each document as ``near_dedup`` would, after removing its common lines."""
    lines_to_drop = passage_docs.selectExpr(
        "document", "common AS dropped", "size(common) = size(repeated) AS stays_whole"
    )
    cleaned = add_remaining_text(
        texts.join(broadcast_if_small(lines_to_drop), "document"), F.col("text")
    )
    lowercased = F.translate("rest", ascii_uppercase, ascii_lowercase)
    tokenized = cleaned.withColumn(
        "words", F.array_remove(F.split(lowercased, r"\s+"), "")
    )
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - shingle_words + 1, F.lit(1))
    )
    shingles = F.transform(
        starts, lambda start: F.xxhash64(F.slice("words", start, shingle_words))
    )
    return tokenized.select(
        "document", "stays_whole", F.array_distinct(shingles).alias("shingles")
    )
