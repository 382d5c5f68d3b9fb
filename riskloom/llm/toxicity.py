"""Score toxicity with a positive-unlabelled (PU) classifier.

Moderation confirms abuse, but seldom confirms that a text is harmless, so no text is treated as a
negative: ``pu_learning`` corrects for the toxic fraction of the unlabelled texts instead. Features
are hashed words and word prefixes. Spark counts them and selects those that are significantly more
common in toxic texts; only the selected features of a bounded sample are collected for training.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.arrays import (
    from_list_array,
    map_text_batches,
    sizes_to_offsets,
    offsets_to_parent_indices,
    slice_by_bytes,
    to_list_array,
    to_struct_array,
)
from riskloom.llm.pu_learning import SparseRows, fit_positive_unlabelled, sigmoid
from riskloom.llm.training_sample import draw_sample
from riskloom.llm.words import TokenizedTexts, hash_strings, split_normalized_words

N_BUCKETS = 2**22
STEM_LENGTH = 5

# Feature selection thresholds: minimum document frequency in toxic texts, and minimum z-score.
MIN_EXAMPLES = 3
MIN_EVIDENCE = 3.0

# In texts longer than this, feature counts are scaled down by the square root of relative length.
SHORT_TEXT_WORDS = 50


@dataclass(frozen=True)
class TrainingLimits:
    """Limits on the toxic and unlabelled texts (sampled by id hash) and on selected features."""

    toxic: int = 20_000
    unlabelled: int = 60_000
    cues: int = 1024


@dataclass(frozen=True)
class ToxicityModel:
    """The selected features' hash buckets (``cues``), and their weights followed by the bias."""

    cues: np.ndarray
    parameters: np.ndarray

    def probability(self, text: Column) -> Column:
        """Score each full text from 0 to 1; a score of 0.5 or more counts as toxic.

        Null and empty texts get the lowest score, as does any text with no selected feature.
        """

        def score(texts: pa.Array) -> pa.Array:
            return pa.array(
                sigmoid(
                    _build_feature_matrix(texts, self.cues).margins(self.parameters)
                )
            )

        return map_text_batches(text, score, "double")


def fit_toxicity(
    toxic_df: DataFrame,
    unlabelled_df: DataFrame,
    prior: float,
    limits: TrainingLimits = TrainingLimits(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> ToxicityModel:
    """Fit a model on confirmed toxic rows and unlabelled rows, a ``prior`` share of them toxic.

    The inputs may overlap. Null texts are treated as empty. Each group of near-duplicates is capped
    at fewer ids than ``MIN_EXAMPLES``, though repeated rows of one id all count. If either input is
    empty, or the prior is 0 or 1, there are no classes to separate and every score is 0.
    """
    if not 0 <= prior <= 1:
        raise ValueError(f"The prior must be a share, not {prior}")
    positives = draw_sample(
        toxic_df, limits.toxic, MIN_EXAMPLES - 1, id_column, text_column
    )
    unlabelled = draw_sample(
        unlabelled_df, limits.unlabelled, MIN_EXAMPLES - 1, id_column, text_column
    )
    if not (positives.n_rows and unlabelled.n_rows and 0 < prior < 1):
        return ToxicityModel(np.empty(0, np.int64), np.array([-math.inf]))
    # Adjust the prior, assuming unlabelled toxic texts were deduplicated at the confirmed ones' rate.
    prior = min(prior * positives.kept_share / unlabelled.kept_share, (1 + prior) / 2)
    sample_df = positives.rows.selectExpr("*", "true AS toxic")
    sample_df = sample_df.union(unlabelled.rows.selectExpr("*", "false"))
    feature_buckets = _select_features(
        sample_df, positives.n_rows, unlabelled.n_rows, limits.cues
    )

    def featurize(texts: pa.Array) -> pa.Array:
        n_rows, rows, columns, values = _build_feature_matrix(texts, feature_buckets)
        offsets = sizes_to_offsets(np.bincount(rows, minlength=n_rows))
        return to_struct_array(
            columns=to_list_array(columns, offsets),
            values=to_list_array(values, offsets),
        )

    features = map_text_batches(
        sample_df.text, featurize, "columns array<int>, values array<float>"
    )
    train_data = sample_df.select("toxic", "draw", features.alias("cues")).select(
        "toxic", "draw", "cues.*"
    )
    # Rows with the same id are sampled together, so the sample could otherwise exceed the limits.
    train_data = (
        train_data.orderBy("draw", "toxic")
        .limit(limits.toxic + limits.unlabelled)
        .toArrow()
    )
    (columns, offsets), (values, _) = (
        from_list_array(train_data[name].combine_chunks())
        for name in ("columns", "values")
    )
    matrix = SparseRows(
        train_data.num_rows, offsets_to_parent_indices(offsets), columns, values
    )
    # Regularisation: each unit of weight costs this fraction of one toxic example's loss.
    penalty = 0.05 * prior / positives.n_rows
    parameters = fit_positive_unlabelled(
        matrix, train_data["toxic"].to_numpy(), len(feature_buckets), prior, penalty
    )
    return ToxicityModel(feature_buckets, parameters)


def _select_features(
    sample_df: DataFrame, n_toxic: int, n_unlabelled: int, max_features: int
) -> np.ndarray:
    """Return the buckets most over-represented in toxic texts, by two-proportion z-score."""
    partial_counts = sample_df.mapInArrow(
        _count_document_frequencies, "bucket bigint, in_others int, in_toxic int"
    )
    counts = (
        partial_counts.groupBy("bucket")
        .sum("in_others", "in_toxic")
        .toDF(*partial_counts.columns)
    )
    pooled_rate = f"((in_toxic + in_others) / {n_toxic + n_unlabelled})"
    std_error = f"sqrt({pooled_rate} * (1 - {pooled_rate}) * (1 / {n_toxic} + 1 / {n_unlabelled}))"
    z_score = F.expr(
        f"try_divide(in_toxic / {n_toxic} - in_others / {n_unlabelled}, {std_error})"
    )
    candidates = counts.filter(f"in_toxic >= {MIN_EXAMPLES}").filter(
        z_score >= MIN_EVIDENCE
    )
    return (
        candidates.orderBy(z_score.desc(), "bucket")
        .limit(max_features)
        .toArrow()["bucket"]
        .to_numpy()
    )


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count the unlabelled and toxic texts that contain each bucket, within one partition."""
    counts = np.zeros((2, N_BUCKETS), np.int32)
    for batch in batches:
        labels = batch["toxic"].cast(pa.int64()).to_numpy()
        for row_slice in slice_by_bytes(batch["text"]):
            words = split_normalized_words(batch["text"][row_slice])
            entries = (
                offsets_to_parent_indices(words.offsets) * N_BUCKETS
                + _hash_vocabulary(words)[:, words.codes]
            )
            rows, buckets = np.divmod(
                np.unique(entries, return_counts=True)[0], N_BUCKETS
            )
            np.add.at(
                counts.ravel(),
                labels[row_slice][rows] * N_BUCKETS + buckets,
                np.int32(1),
            )
    used_buckets = np.flatnonzero(counts.any(axis=0))
    yield pa.record_batch(
        [used_buckets, *counts[:, used_buckets]], ["bucket", "in_others", "in_toxic"]
    )


def _build_feature_matrix(texts: pa.Array, feature_buckets: np.ndarray) -> SparseRows:
    """Build a sparse matrix of length-normalised feature counts, with one row per text."""
    words = split_normalized_words(texts)
    buckets = _hash_vocabulary(words)
    feature_ids = (
        pc.index_in(buckets.ravel(), pa.array(feature_buckets)).fill_null(-1).to_numpy()
    )
    token_features = feature_ids.reshape(buckets.shape)[:, words.codes]
    feature_types, positions = np.nonzero(token_features >= 0)
    text_indices = np.searchsorted(words.offsets, positions, "right") - 1
    entries, counts = np.unique(
        text_indices * N_BUCKETS + token_features[feature_types, positions],
        return_counts=True,
    )
    rows, columns = np.divmod(entries, N_BUCKETS)
    length_norm = np.sqrt(np.maximum(np.diff(words.offsets) / SHORT_TEXT_WORDS, 1))
    values = (counts / length_norm[rows]).astype(np.float32)
    return SparseRows(len(texts), rows, columns.astype(np.int32), values)


def _hash_vocabulary(words: TokenizedTexts) -> np.ndarray:
    """Return the hash buckets of the vocabulary's words (row 0) and of their stems (row 1)."""
    stems = pc.utf8_slice_codeunits(
        words.vocabulary, 0, STEM_LENGTH
    ).dictionary_encode()
    stem_hashes = ~hash_strings(stems.dictionary)[stems.indices.to_numpy()]
    return (np.stack([hash_strings(words.vocabulary), stem_hashes]) % N_BUCKETS).astype(
        np.int64
    )
