"""Draw a bounded sample of full texts for classifier training, with near-duplicates capped.

Without the cap, a text posted a million times would make each of its words look predictive and
drown out the signal in all other examples.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.arrays import map_text_batches, sizes_to_offsets, to_list_array
from riskloom.llm.groups import column
from riskloom.llm.words import split_on_whitespace, window_hashes
from riskloom.operators.joins import broadcast_if_small
from riskloom.sources.workspace import materialize, stage_as_parquet

# MinHash LSH over five-word shingles. Texts with a Jaccard similarity of 0.9 almost certainly share
# a band hash; at a similarity of 0.1 the probability is below 1%.
N_SIGNATURE_BANDS = 8
HASHES_PER_BAND = 3
SHINGLE_WORDS = 5


class TrainingSample(NamedTuple):
    """Sampled rows (``text``, ``draw`` in [0, 1]) and row counts after and before deduplication."""

    rows: DataFrame
    n_rows: int
    n_drawn: int

    @property
    def kept_share(self) -> float:
        return self.n_rows / self.n_drawn


def draw_sample(
    df: DataFrame,
    sample_size: int,
    max_ids_per_group: int,
    id_column: str,
    text_column: str,
) -> TrainingSample:
    """Sample up to about ``sample_size`` rows, then cap the ids in each near-duplicate group.

    Sampling uses a hash of the id, so rows with the same id, or a null id, are kept or dropped
    together. Null texts become empty, and blank texts are never treated as duplicates. The texts
    are read once and then staged as Parquet.
    """
    fraction = min(1.0, sample_size / max(df.count(), 1))
    draw = F.pmod(F.xxhash64(column(df, id_column)), F.lit(2**53)) / (fraction * 2**53)
    text = F.coalesce(column(df, text_column), F.lit(""))
    sampled_df = df.select(draw.alias("draw"), text.alias("text")).filter("draw <= 1")
    sampled_df = stage_as_parquet(sampled_df.hint("rebalance", "draw"), "sample")

    band_hash = F.explode(
        map_text_batches(sampled_df.text, _compute_band_hashes, "array<bigint>")
    ).alias("mark")
    row_number = F.row_number().over(Window.partitionBy("mark").orderBy("draw"))
    ranked_df = (
        sampled_df.select("draw", band_hash).distinct().withColumn("place", row_number)
    )
    duplicates_df = materialize(
        ranked_df.filter(ranked_df.place > max_ids_per_group).select("draw").distinct()
    )
    deduplicated_df = sampled_df.join(
        broadcast_if_small(duplicates_df), "draw", "left_anti"
    )
    return TrainingSample(deduplicated_df, deduplicated_df.count(), sampled_df.count())


def _compute_band_hashes(texts: pa.Array) -> pa.Array:
    words = split_on_whitespace(texts)
    shingles, _ = window_hashes(words.hashes(), words.offsets, SHINGLE_WORDS)
    has_words = np.diff(words.offsets) > 0
    starts = words.offsets[:-1][has_words]
    seeds = np.random.default_rng(0).integers(
        2**64, size=N_SIGNATURE_BANDS * HASHES_PER_BAND, dtype=np.uint64
    )
    min_hashes = np.column_stack(
        [np.minimum.reduceat(shingles * multiplier, starts) for multiplier in seeds | 1]
    )
    band_hashes = min_hashes.reshape(-1, HASHES_PER_BAND).sum(axis=1)
    return to_list_array(
        band_hashes.view(np.int64), sizes_to_offsets(has_words * N_SIGNATURE_BANDS)
    )
