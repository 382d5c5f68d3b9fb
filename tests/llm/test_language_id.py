import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from riskloom.llm.jobs import identify_languages
from riskloom.llm.language_id import CharacterNgrams, fit_language_model
from riskloom.sources.tables import read_table
from riskloom.sources.workspace import create_small_df
from tests.llm.support import make_documents_df, generate_words
from tests.support import get_sample_folder

NGRAMS = CharacterNgrams(longest=3, bits=10)

# Two synthetic languages.
ALPHABETS_BY_LANGUAGE = {"north": "aeknrtä", "south": "aeilnos"}


def count_ngram_buckets(text: str) -> Counter:
    """Count a text's n-grams per hash bucket, as a non-vectorized reference implementation."""
    padded, counts = f" {text.lower()} ", Counter()
    for start in range(len(padded)):
        hash_value = 0
        for character in padded[start : start + NGRAMS.longest]:
            hash_value = (hash_value + ord(character)) * 0x9E3779B1 % 2**32
            counts[hash_value >> (32 - NGRAMS.bits)] += 1
    return counts


@pytest.fixture(scope="module")
def examples():
    rng = random.Random(2)
    languages = ["north", "north", "south"] * 8
    return [
        (" ".join(generate_words(rng, 12, ALPHABETS_BY_LANGUAGE[language])), language)
        for language in languages
    ]


@pytest.fixture(scope="module")
def model(spark, examples):
    rows = [*examples, (None, "north"), ("no language", None)]
    return fit_language_model(
        create_small_df(spark, rows, "text string, lang string"), ngrams=NGRAMS
    )


def test_posteriors_match_reference_naive_bayes(spark, examples, model):
    texts = ["Ä", "so", "a", "ne an", "K😀"]
    predictions = (
        model.predict(make_documents_df(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    for text, row in zip(texts, predictions):
        joint = {}
        for language in ALPHABETS_BY_LANGUAGE:
            example_counts = [
                count_ngram_buckets(example)
                for example, label in examples
                if label == language
            ]
            counts = sum(example_counts, Counter())
            total = counts.total() + 0.1 * 2**NGRAMS.bits
            likelihoods = [
                (counts[bucket] + 0.1) / total
                for bucket in count_ngram_buckets(text).elements()
            ]
            joint[language] = len(example_counts) * np.prod(likelihoods)
        assert row.lang_pred == max(joint, key=joint.get)
        assert row.score == pytest.approx(
            max(joint.values()) / sum(joint.values()), rel=1e-4
        )


def test_ngrams_do_not_cross_text_boundaries():
    offsets, buckets_by_length = NGRAMS.buckets(pa.array(["ab", "", "cde"]))
    first_text_counts = Counter(
        np.concatenate(
            [buckets[: offsets[1]] for buckets in buckets_by_length]
        ).tolist()
    )
    del first_text_counts[2**NGRAMS.bits]
    assert first_text_counts == count_ngram_buckets("ab")


def test_edge_case_rows(spark, model):
    long_text = "solo " * 1000 + "ränkt " * 300_000
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + ½ …"),
        (None, long_text),
        (4, "los"),
        (4, "los"),
    ]
    predictions = model.predict(make_documents_df(spark, rows, "score", "row", "found"))
    assert predictions.columns == [
        "doc_id",
        "text",
        "score",
        "row",
        "found",
        "lang_pred",
    ]
    predictions = predictions.select("lang_pred", "score").collect()
    assert predictions[:4] == [("und", 0.0)] * 3 + [("north", 1.0)]
    assert predictions[4] == predictions[5] and predictions[4].lang_pred == "south"


def test_breaks_language_ties_alphabetically(spark):
    tied_df = create_small_df(
        spark, [("abc", "y"), ("abc", "x")], "text string, lang string"
    )
    assert fit_language_model(tied_df).predict(tied_df).first()[2:] == ("x", 0.5)


def test_empty_input(spark, model):
    assert model.predict(make_documents_df(spark, [])).collect() == []
    untrained_model = fit_language_model(make_documents_df(spark, [], "lang"))
    assert untrained_model.predict(make_documents_df(spark, [(1, "text")])).first()[
        2:
    ] == ("und", 0.0)


def test_held_out_accuracy(spark):
    sample_dir = get_sample_folder("sf0.01")
    predictions_df = identify_languages(spark, sample_dir).join(
        read_table(spark, sample_dir, "documents"), "doc_id"
    )
    held_out = predictions_df.where("held_out").toPandas()
    assert 250 < len(held_out) < 420
    assert (held_out.lang == held_out.lang_pred).mean() > 0.98
