"""Detect documents that contain a benchmark item, even if it is fragmented or reordered.

A seed is a short word n-gram. Documents and items are joined on their seeds, each candidate pair is
aligned with ``greedy_string_tiling``, and it is a match if the tiles cover enough of the item. Two
optimizations keep the join small without false negatives. A bitmap filter of the benchmark's seeds
prunes document words that cannot be in any tile. An item's most frequent seeds, such as a prompt
shared by all items, are excluded from the join as long as they alone cannot reach the coverage
threshold.
"""

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.arrays import (
    map_text_batches,
    sizes_to_offsets,
    offsets_to_positions,
    to_list_array,
    to_struct_array,
)
from riskloom.llm.groups import (
    pack_rows_with_key,
    select_keyed_texts,
    add_salt,
    unpack_struct,
    join_group_totals,
)
from riskloom.llm.tiling import greedy_string_tiling
from riskloom.llm.words import split_normalized_words, window_hashes
from riskloom.operators.joins import broadcast_if_small, join_lookup
from riskloom.sources.workspace import materialize

# The filter size is fixed at 8 MB. A larger benchmark only raises the false positive rate.
FILTER_BITS = 2**26

_TILE_TYPE = pa.struct(
    [(name, pa.int32()) for name in ("item_start", "document_start", "length")]
)


@dataclass(frozen=True)
class ContaminationRule:
    """A match must cover ``min_coverage`` of an item's words in tiles of ``seed_words`` or more."""

    seed_words: int = 4
    min_coverage: float = 0.5

    def words_needed(self, n_words: int) -> int:
        return max(1, math.ceil(Fraction(str(self.min_coverage)) * n_words))


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per matching pair of document and ``benchmark`` item (``item_id``, ``text``).

    The output columns are ``document`` (see ``document_key``), ``item_id``, ``coverage`` and
    ``tiles``. Tile offsets and lengths are measured in words from ``split_normalized_words``, so
    case and punctuation are ignored.
    """
    items = materialize(_hash_benchmark_items(benchmark, rule))
    seeds = items.select("item", F.posexplode("seeds").alias("place", "seed"))
    keyed = select_keyed_texts(documents, id_column, text_column)
    candidates = materialize(
        _find_candidate_documents(keyed, _build_seed_filter(seeds), rule)
    )

    document_seeds = candidates.select("document", F.explode("seeds").alias("seed"))
    seed_matches = join_lookup(
        document_seeds, materialize(_select_signature_seeds(seeds, rule)), ["seed"]
    )
    pairs = materialize(seed_matches.select("document", "item").distinct())
    document_words = candidates.drop("seeds").distinct()
    pairs = join_lookup(pairs, items.drop("seeds"), ["item"]).join(
        document_words, "document"
    )

    @F.arrow_udf("array<struct<item_start: int, document_start: int, length: int>>")
    def compute_tiles(*columns: pa.Array) -> pa.Array:
        rows = (
            [cell.values.to_numpy().tolist() for cell in row] for row in zip(*columns)
        )
        return pa.array(
            [_find_matching_tiles(*row, rule) for row in rows], pa.list_(_TILE_TYPE)
        )

    tiled = pairs.select(
        "document",
        F.col("item.id").alias("item_id"),
        F.size("item_words").alias("n_words"),
        compute_tiles("item_words", "words", "places").alias("tiles"),
    )
    coverage = "aggregate(tiles, 0, (total, tile) -> total + tile.length) / n_words AS coverage"
    matches = materialize(tiled).filter("tiles IS NOT NULL")
    return matches.selectExpr("document", "item_id", coverage, "tiles")


def flag_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add ``contaminated``, ``n_items``, and the best match's ``item_id`` and ``coverage``.

    The last two are null for clean rows, and ties go to the smallest item id. Documents and items
    whose text is null or shorter than a seed never match. Duplicate rows get the same result and
    count once, and ids may be null. If the benchmark is empty, every row is clean. Input columns
    are preserved unless they share a name with one of the four output columns.
    """
    matches = find_contamination(documents, benchmark, rule, id_column, text_column)
    match_stats = matches.groupBy("document").agg(
        F.expr("count(*) AS n_items"),
        F.expr("min(struct(-coverage, item_id, coverage)) AS best"),
    )
    keyed = pack_rows_with_key(documents, id_column, text_column)
    flags = {
        "contaminated": F.isnotnull("n_items"),
        "n_items": F.coalesce("n_items", F.lit(0)),
        "item_id": F.col("best.item_id"),
        "coverage": F.col("best.coverage"),
    }
    joined = keyed.join(
        broadcast_if_small(materialize(match_stats)), "document", "left"
    )
    return unpack_struct(joined, "row", flags)


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop the rows that ``flag_contaminated`` would flag, preserving the input schema."""
    contaminated_keys = find_contamination(
        documents, benchmark, rule, id_column, text_column
    ).select("document")
    keyed = pack_rows_with_key(documents, id_column, text_column)
    return keyed.join(
        broadcast_if_small(contaminated_keys), "document", "left_anti"
    ).select("row.*")


def _hash_benchmark_items(benchmark: DataFrame, rule: ContaminationRule) -> DataFrame:
    """Compute each distinct item's word hashes and the seed starting at each word position."""

    def hash_batch(texts: pa.Array) -> pa.Array:
        words = split_normalized_words(texts)
        hashes = words.hashes()
        seeds, is_full_window = window_hashes(hashes, words.offsets, rule.seed_words)
        return to_struct_array(
            item_words=to_list_array(hashes.view(np.int64), words.offsets),
            seeds=_filter_lists(seeds, is_full_window, words.offsets),
        )

    texts = select_keyed_texts(benchmark, "item_id", "text").withColumnRenamed(
        "document", "item"
    )
    parsed = map_text_batches(
        F.col("text"), hash_batch, "item_words array<bigint>, seeds array<bigint>"
    )
    return (
        texts.distinct()
        .select("item", parsed.alias("parsed"))
        .select("item", "parsed.*")
    )


def _build_seed_filter(seeds: DataFrame) -> np.ndarray:
    """Build an int64-packed bitmap in which each seed sets the bit indexed by its low bits."""
    bits = seeds.selectExpr(f"seed & {FILTER_BITS - 1} AS bit")
    mask = F.expr("bit_or(shiftleft(1L, int(bit % 64))) AS mask")
    slot_masks = bits.groupBy(F.expr("bit DIV 64 AS slot")).agg(mask).toArrow()
    bitmap = np.zeros(FILTER_BITS // 64, np.int64)
    bitmap[slot_masks["slot"].to_numpy()] = slot_masks["mask"].to_numpy()
    return bitmap


def _find_candidate_documents(
    documents: DataFrame, bitmap: np.ndarray, rule: ContaminationRule
) -> DataFrame:
    """Return each document's seeds that pass the filter, with their words and word positions."""
    bitmap_broadcast = documents.sparkSession.sparkContext.broadcast(bitmap)

    def filter_batch(texts: pa.Array) -> pa.Array:
        words = split_normalized_words(texts)
        hashes = words.hashes()
        seeds, is_full_window = window_hashes(hashes, words.offsets, rule.seed_words)
        bits = seeds.view(np.int64) & (FILTER_BITS - 1)
        is_hit = is_full_window & (
            bitmap_broadcast.value[bits >> 6] >> (bits & 63) & 1 == 1
        )
        is_covered = np.zeros(len(is_hit), bool)
        is_covered[np.add.outer(np.flatnonzero(is_hit), np.arange(rule.seed_words))] = (
            True
        )
        hits = to_struct_array(
            seeds=_filter_lists(seeds, is_hit, words.offsets),
            words=_filter_lists(hashes, is_covered, words.offsets),
            places=_filter_lists(
                offsets_to_positions(words.offsets), is_covered, words.offsets
            ),
        )
        # Return zero or one element per row, so Spark can drop misses without a second UDF call.
        has_seeds = hits.field("seeds").value_lengths().to_numpy() > 0
        return to_list_array(hits.filter(has_seeds), sizes_to_offsets(has_seeds))

    return_type = "array<struct<seeds: array<bigint>, words: array<bigint>, places: array<bigint>>>"
    candidates = documents.select(
        "document",
        F.inline(map_text_batches(documents.text, filter_batch, return_type)),
    )
    return candidates.withColumn("seeds", F.array_distinct("seeds"))


def _select_signature_seeds(seeds: DataFrame, rule: ContaminationRule) -> DataFrame:
    """Select each item's rarest seeds, such that every match contains at least one of them."""

    @F.udf("array<bigint>", useArrow=True)
    def drop_frequent_seeds(
        seeds_by_frequency: list[int], positions: list[int]
    ) -> list[int]:
        min_words = rule.words_needed(len(positions) + rule.seed_words - 1)
        covered = set()
        for n_skipped, position in enumerate(positions):
            covered.update(range(position, position + rule.seed_words))
            if len(covered) >= min_words:
                return sorted(set(seeds_by_frequency[n_skipped:]))
        return []

    seed_counts = join_group_totals(
        add_salt(seeds, "item"), ["seed"], "true", n_uses="count(*)"
    )
    ranking = F.sort_array(
        F.collect_list(F.struct("n_uses", "place", "seed")), asc=False
    )
    ranked = seed_counts.groupBy("item").agg(ranking.alias("ranked"))
    return ranked.select(
        "item",
        F.explode(drop_frequent_seeds("ranked.seed", "ranked.place")).alias("seed"),
    )


def _find_matching_tiles(
    item_words: list[int],
    document_words: list[int],
    positions: list[int],
    rule: ContaminationRule,
) -> list[tuple[int, int, int]] | None:
    """Return the tiles shared by an item and a document, or None if coverage is too low."""
    tokens, source_positions = [], []
    for word, position in zip(document_words, positions):
        if source_positions and source_positions[-1] != position - 1:
            tokens.append(None)
            source_positions.append(None)
        tokens.append(word)
        source_positions.append(position)
    tiles = greedy_string_tiling(item_words, tokens, rule.seed_words)
    if sum(tile.length for tile in tiles) < rule.words_needed(len(item_words)):
        return None
    return sorted(
        (item_start, source_positions[token_start], length)
        for item_start, token_start, length in tiles
    )


def _filter_lists(
    values: np.ndarray, mask: np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    return to_list_array(values[mask].view(np.int64), sizes_to_offsets(mask)[offsets])
