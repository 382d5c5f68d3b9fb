"""Tests for the toxicity classifier. All toxic words are synthetic."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.llm.jobs import learn_toxicity, score_toxicity
from riskloom.llm.pu_learning import Risk
from riskloom.llm.toxicity import TrainingLimits, fit_toxicity
from riskloom.sources.tables import read_table
from tests.llm.support import make_documents_df, generate_words
from tests.support import compute_pairwise_auc, get_sample_folder

TOXIC_WORDS = ["zqurg", "wyxxer", "vrutz"]


@pytest.fixture(scope="module")
def documents(spark):
    """Return a synthetic corpus in which every fifth document is toxic."""
    rng = random.Random(4)
    texts = [generate_words(rng, 40) for _ in range(1500)]
    for words in texts[::5]:
        words += rng.sample(TOXIC_WORDS, 2)
    return make_documents_df(
        spark, enumerate(map(" ".join, texts)), "toxic", "draw", "cues"
    )


@pytest.fixture(scope="module")
def model(documents):
    positive_df = documents.where("doc_id % 5 = 0 AND doc_id < 300")
    unlabelled_df = documents.where("doc_id BETWEEN 300 AND 1199")
    return fit_toxicity(
        positive_df, unlabelled_df, 0.2, TrainingLimits(toxic=50, unlabelled=800)
    )


def test_unlabelled_toxic_texts_are_not_learned_as_negatives(documents, model):
    scores = documents.select("doc_id", model.probability(documents.text)).collect()
    assert (
        np.mean([(score >= 0.5) == (doc_id % 5 == 0) for doc_id, score in scores])
        > 0.99
    )


def test_near_duplicate_positives_do_not_dominate_training(spark, documents):
    rng = random.Random(6)
    toxic_tokens = [*generate_words(rng, 300), *TOXIC_WORDS * 3]
    near_duplicates = [
        (doc_id, " ".join([*toxic_tokens, *generate_words(rng, 3)]))
        for doc_id in range(1500, 5250, 5)
    ]
    corpus_df = documents.select("doc_id", "text").union(
        make_documents_df(spark, near_duplicates)
    )
    positive_df = corpus_df.where("doc_id % 10 = 0")
    model = fit_toxicity(positive_df, corpus_df, 1050 / 2250, TrainingLimits(cues=100))
    scores = corpus_df.select("doc_id", model.probability(corpus_df.text)).collect()
    assert (
        np.mean([(score >= 0.5) == (doc_id % 5 == 0) for doc_id, score in scores])
        > 0.99
    )
    assert len(model.cues) < 100


def test_negative_class_risk_is_clamped_at_zero():
    is_positive = np.array([True, False, False, False, False])
    baseline_risk = Risk.of(np.array([9.0, 9, 9, -9, -9]), is_positive, prior=0.25)
    assert baseline_risk.corrected == pytest.approx(0.25, abs=1e-3)
    overfit_risk = Risk.of(np.array([9.0, -9, -9, -9, -9]), is_positive, prior=0.25)
    assert overfit_risk.negative == pytest.approx(-0.25, abs=1e-3)
    assert overfit_risk.corrected == overfit_risk.positive
    # When the model overfits, a gradient descent step pushes the unlabelled margins back up.
    assert (overfit_risk.step_slopes[1:] < 0).all() and (
        baseline_risk.step_slopes[1:] > 0
    ).all()


def test_edge_case_rows(spark, model):
    long_text = "calm words " * 200_000 + "ZQURG! Wyxxer, vrutz. " * 2000
    documents_df = make_documents_df(
        spark, [(1, None), (2, ""), (3, "calm"), (None, long_text)] * 2
    )
    scores = [
        score
        for (score,) in documents_df.select(
            model.probability(documents_df.text)
        ).collect()
    ]
    assert 0 <= scores[0] == scores[1] == scores[2] < 0.5 < scores[3] <= 1
    assert scores[:4] == scores[4:]


@pytest.mark.parametrize("toxic", [[], [(None, None), (1, ""), (1, "")]])
def test_predicts_non_toxic_without_informative_positives(spark, documents, toxic):
    model = fit_toxicity(make_documents_df(spark, toxic), documents, 0.2)
    assert documents.select(F.max(model.probability(documents.text))).first()[0] < 0.5


def test_held_out_labels_do_not_leak_into_training(documents):
    labels_df = documents.selectExpr("doc_id", "int(doc_id % 5 = 0) AS toxic")
    flip_held_out_expr = "if(crc32(string(doc_id)) % 5 = 0, 1 - toxic, toxic)"
    baseline_model = learn_toxicity(documents, labels_df)
    flipped_model = learn_toxicity(
        documents.repartition(3),
        labels_df.withColumn("toxic", F.expr(flip_held_out_expr)),
    )
    np.testing.assert_array_equal(baseline_model.parameters, flipped_model.parameters)


def test_held_out_accuracy(spark):
    sample_dir = get_sample_folder("sf0.1")
    scored_df = score_toxicity(spark, sample_dir).join(
        read_table(spark, sample_dir, "labels"), "doc_id"
    )
    held_out = scored_df.where("held_out").toPandas()
    assert all(zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in held_out.doc_id)
    assert (
        compute_pairwise_auc(held_out.toxic.to_numpy(), held_out.score.to_numpy())
        > 0.95
    )
    positive_rate_by_label = held_out.groupby("toxic").predicted.mean()
    assert positive_rate_by_label[0] < 0.01 and positive_rate_by_label[1] > 0.9
