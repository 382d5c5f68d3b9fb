"""Identify languages by multinomial naive Bayes over hashed character n-grams.

Spark sums the n-gram counts of all training texts. The model is a matrix of log probabilities with
one row per language. Its size is independent of the corpus size, and it is broadcast for scoring.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.arrays import (
    map_text_batches,
    sizes_to_offsets,
    slice_by_bytes,
    to_struct_array,
    utf8_bytes,
)
from riskloom.llm.groups import column, unpack_struct

UNDETERMINED = "und"

# Maximum number of entries in the model matrix, at four bytes each.
MAX_MODEL_SIZE = 2**25

# Sentinel bucket that stores each language's document count during training.
_DOC_COUNT_BUCKET = -1


@dataclass(frozen=True)
class CharacterNgrams:
    """Hashes lowercase character n-grams of length 1 to ``longest`` into ``2 ** bits`` buckets."""

    longest: int = 4
    bits: int = 17

    def buckets(self, texts: pa.Array) -> tuple[np.ndarray, Iterator[np.ndarray]]:
        """Return the text start offsets and, for each n, the n-gram bucket at every position.

        Texts are padded with a space at both ends. N-grams that extend past the end of their text
        are assigned to an overflow bucket.
        """
        padded = pc.binary_join_element_wise(
            " ", pc.utf8_lower(texts.cast(pa.string())), " ", ""
        )
        offsets = sizes_to_offsets(pc.utf8_length(padded).to_numpy())
        joined = utf8_bytes(padded)[0].tobytes().decode() + " " * self.longest
        code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        return offsets[:-1], self._by_length(code_points, offsets)

    def _by_length(
        self, code_points: np.ndarray, offsets: np.ndarray
    ) -> Iterator[np.ndarray]:
        hashes = np.zeros(offsets[-1], np.uint32)
        for n in range(self.longest):
            hashes += code_points[n : n + len(hashes)]
            hashes *= np.uint32(0x9E3779B1)
            buckets = (hashes >> (32 - self.bits)).astype(np.intp)
            for distance_from_end in range(1, n + 1):
                buckets[np.maximum(offsets[1:] - distance_from_end, offsets[:-1])] = (
                    2**self.bits
                )
            yield buckets


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes model with a log prior and row of log probabilities per language, sorted by name."""

    ngrams: CharacterNgrams
    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def predict(self, documents: DataFrame, text_column: str = "text") -> DataFrame:
        """Add ``lang_pred``, the most likely language of each row's full text, and its ``score``.

        The score is the posterior probability; ties go to the first language in sort order. Texts
        that are null or contain no letters get ``und`` and 0, as do all texts if the model has no
        languages. Input columns are preserved unless they share a name with an output column.
        """
        matrix_broadcast = documents.sparkSession.sparkContext.broadcast(
            self.log_probabilities
        )
        ngrams = self.ngrams
        log_priors = self.log_priors
        labels = [*self.languages, UNDETERMINED]

        def predict_batch(texts: pa.Array) -> pa.Array:
            label_indices = np.full(len(texts), len(log_priors))
            score = np.zeros(len(texts))
            has_letters = pc.match_substring_regex(texts, r"\p{L}").to_numpy(
                zero_copy_only=False
            )
            if len(log_priors) and has_letters.any():
                log_joint = log_priors + _log_likelihoods(
                    texts.filter(has_letters), ngrams, matrix_broadcast.value
                )
                label_indices[has_letters] = log_joint.argmax(axis=1)
                score[has_letters] = 1 / np.exp(
                    log_joint - log_joint.max(axis=1, keepdims=True)
                ).sum(axis=1)
            return to_struct_array(
                lang_pred=pa.array(labels).take(label_indices), score=score
            )

        text = column(documents, text_column)
        prediction = map_text_batches(
            text, predict_batch, "lang_pred string, score double"
        )
        packed = documents.select(F.struct("*").alias("row"), prediction.alias("found"))
        return unpack_struct(
            packed, "row", {name: packed.found[name] for name in ("lang_pred", "score")}
        )


def fit_language_model(
    documents: DataFrame,
    text_column: str = "text",
    language_column: str = "lang",
    ngrams: CharacterNgrams = CharacterNgrams(),
    smoothing: float = 0.1,
) -> LanguageModel:
    """Fit a model on the n-gram counts of the full texts, with additive ``smoothing``.

    Rows with a null text or language are skipped, and duplicate rows are all counted. Empty input
    produces a model with no languages.
    """
    labelled = documents.select(
        column(documents, language_column).alias("language"),
        column(documents, text_column).alias("text"),
    ).dropna(subset="language")
    if labelled.select("language").distinct().count() * 2**ngrams.bits > MAX_MODEL_SIZE:
        raise ValueError(
            f"So many languages need fewer than {ngrams.bits} bits per n-gram"
        )
    partial_counts = labelled.dropna().mapInArrow(
        lambda batches: _count_ngrams(batches, ngrams),
        "language string, bucket int, count bigint",
    )
    totals = partial_counts.groupBy("language", "bucket").agg(
        F.sum("count").alias("count")
    )
    bucket_counts = F.collect_list(F.struct("bucket", "count")).alias("counts")
    language_counts = (
        totals.groupBy("language").agg(bucket_counts).toArrow().sort_by("language")
    )

    # The last column initially holds document counts, then is zeroed to act as the overflow bucket.
    matrix = np.zeros((language_counts.num_rows, 2**ngrams.bits + 1), np.float32)
    for row, counts in zip(matrix, language_counts["counts"]):
        row[counts.values.field("bucket").to_numpy()] = counts.values.field(
            "count"
        ).to_numpy()
    log_priors = np.log(
        matrix[:, _DOC_COUNT_BUCKET] / matrix[:, _DOC_COUNT_BUCKET].sum()
    )
    smoothed = matrix[:, :-1] + smoothing
    matrix[:, :-1], matrix[:, -1] = (
        np.log(smoothed / smoothed.sum(axis=1, keepdims=True)),
        0,
    )
    return LanguageModel(
        ngrams, language_counts["language"].to_pylist(), log_priors, matrix
    )


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], ngrams: CharacterNgrams
) -> Iterator[pa.RecordBatch]:
    """Count the n-grams in one partition by language and bucket."""
    n_buckets = 2**ngrams.bits
    totals = defaultdict(lambda: np.zeros(n_buckets + 1, np.int64))
    for batch in batches:
        for language in batch["language"].unique():
            texts = batch["text"].filter(pc.equal(batch["language"], language))
            counts = totals[language.as_py()]
            counts[_DOC_COUNT_BUCKET] += len(texts)
            for row_slice in slice_by_bytes(texts):
                for buckets in ngrams.buckets(texts[row_slice])[1]:
                    counts[:n_buckets] += np.bincount(buckets, minlength=n_buckets)[
                        :n_buckets
                    ]
    bucket_ids = np.append(np.arange(n_buckets), _DOC_COUNT_BUCKET).astype(np.int32)
    for language, counts in totals.items():
        nonzero = np.flatnonzero(counts)
        yield pa.record_batch(
            [pa.repeat(language, len(nonzero)), bucket_ids[nonzero], counts[nonzero]],
            ["language", "bucket", "count"],
        )


def _log_likelihoods(
    texts: pa.Array, ngrams: CharacterNgrams, matrix: np.ndarray
) -> np.ndarray:
    """Multiply the sparse n-gram count matrix by the transposed log probability matrix."""
    totals = np.zeros((len(matrix), len(texts)))
    starts, buckets_by_length = ngrams.buckets(texts)
    for buckets in buckets_by_length:
        for total, log_probabilities in zip(totals, matrix):
            total += np.add.reduceat(log_probabilities.take(buckets), starts)
    return totals.T
