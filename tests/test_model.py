"""The classifier on a model small enough to check by hand, and scoring against the weights."""

from __future__ import annotations

import ast
import math
import subprocess
import sys
import tempfile

import pytest
from pyspark.ml import PipelineModel

from songlab.operators import scoring
from songlab.operators.model import fit_text_classifier, model_parts, naive_bayes_weights

# Made-up training texts: rock [guitar guitar loud], rock [guitar night],
# pop [love love night], jazz [night blue].
HAND_ROWS = [
    (1, "rock", "guitar guitar loud"),
    (2, "rock", "guitar night"),
    (3, "pop", "love love night"),
    (4, "jazz", "night blue"),
]


@pytest.fixture(scope="module")
def hand_model(spark):
    train = spark.createDataFrame(HAND_ROWS, "doc_id long, genre string, lyrics string")
    return fit_text_classifier(train, vocab_size=100, min_df=1, smoothing=1.0)


def test_hand_model_weights(spark, hand_model):
    parts = model_parts(hand_model)
    assert parts.labels == ["rock", "jazz", "pop"]
    assert parts.vocabulary == ["guitar", "night", "love", "blue", "loud"]
    w = {(r.genre, r.term): r for r in naive_bayes_weights(spark, hand_model).collect()}
    assert math.isclose(math.exp(w[("rock", "guitar")].log_prior), 3 / 7)
    assert math.isclose(math.exp(w[("rock", "guitar")].log_likelihood), 4 / 10)
    assert math.isclose(math.exp(w[("jazz", "blue")].log_likelihood), 2 / 7)
    assert math.isclose(math.exp(w[("pop", "love")].log_likelihood), 3 / 8)


def test_hand_model_predictions(spark, hand_model):
    requests = spark.createDataFrame(
        [(1, "Love, NIGHT!"), (2, "guitar guitar"), (3, "oov")], "request_id long, lyrics string"
    )
    got = {r.request_id: r for r in scoring.predict_requests(hand_model, requests).collect()}
    expected = {
        1: ("pop", [0.182297, 0.248024, 0.569679]),
        2: ("rock", [0.869461, 0.073934, 0.056606]),
        3: ("rock", [0.428571, 0.285714, 0.285714]),
    }
    for rid, (genre, probs) in expected.items():
        assert got[rid].predicted_genre == genre
        assert [round(got[rid].probabilities[g], 6) for g in ["rock", "jazz", "pop"]] == probs
        assert math.isclose(sum(got[rid].probabilities.values()), 1.0)


def test_unseen_genre_gets_index_k(spark, hand_model):
    test = spark.createDataFrame([(9, "country", "guitar")], "doc_id long, genre string, lyrics string")
    row = scoring.score_documents(hand_model, test).collect()[0]
    assert row.label_index == 3


def test_empty_vocabulary_raises(spark):
    train = spark.createDataFrame(HAND_ROWS, "doc_id long, genre string, lyrics string")
    with pytest.raises(Exception, match="empty vocabulary"):
        fit_text_classifier(train, vocab_size=10, min_df=50, smoothing=1.0)


def test_scores_equal_brute_force_from_weights(spark, hand_model):
    """raw_score = log_prior + sum of count x log_likelihood, recomputed in Python."""
    docs = spark.createDataFrame(
        [(1, "rock", "guitar love love night zzz"), (2, "pop", ""), (3, "jazz", "blue blue loud")],
        "doc_id long, genre string, lyrics string",
    )
    weights = {(r.label_index, r.term): r for r in naive_bayes_weights(spark, hand_model).collect()}
    counts = {1: {"guitar": 1, "love": 2, "night": 1}, 2: {}, 3: {"blue": 2, "loud": 1}}
    for row in scoring.score_documents(hand_model, docs).collect():
        for c in range(3):
            prior = weights[(c, "guitar")].log_prior
            expect = prior + sum(n * weights[(c, t)].log_likelihood for t, n in counts[row.doc_id].items())
            assert math.isclose(row.raw_score[c], expect, rel_tol=1e-12)
        best = max(range(3), key=lambda c: (row.raw_score[c], -c))
        assert row.prediction == best


def test_saved_model_scores_the_same_in_a_new_process(spark, hand_model):
    path = tempfile.mkdtemp(prefix="songlab-model-") + "/model"
    hand_model.write().overwrite().save(path)
    script = (
        "from pyspark.sql import SparkSession\n"
        "from pyspark.ml import PipelineModel\n"
        "from pyspark.ml.functions import vector_to_array\n"
        "s = SparkSession.builder.master('local[1]').config('spark.ui.enabled', 'false').getOrCreate()\n"
        f"m = PipelineModel.load({path!r})\n"
        "df = s.createDataFrame([(1, 'love night')], 'doc_id long, lyrics string')\n"
        "print(m.transform(df).select(vector_to_array('probability')).first()[0])\n"
    )
    out = subprocess.run([sys.executable, "-c", script], capture_output=True, text=True, timeout=300)
    probs = ast.literal_eval(out.stdout.strip().splitlines()[-1])
    assert [round(p, 6) for p in probs] == [0.182297, 0.248024, 0.569679]
    loaded = PipelineModel.load(path)
    assert model_parts(loaded).vocabulary == model_parts(hand_model).vocabulary


def test_per_genre_totals_fit_equals_plain_fit(spark):
    """Fitting on one weighted row per genre gives the weights of a fit on every row."""
    from pyspark.ml.classification import NaiveBayes

    from songlab.plans.training import train_rows
    from tests.conftest import folder

    model = fit_text_classifier(train_rows(spark, folder("sf0.01")), vocab_size=3000, min_df=3, smoothing=1.5)
    stages = model.stages
    rows = train_rows(spark, folder("sf0.01"))
    prep = PipelineModel(stages=stages[:4])
    featured = stages[5].transform(stages[4].transform(prep.transform(rows)))
    plain = NaiveBayes(smoothing=1.5, modelType="multinomial").fit(featured)
    ours = model.stages[-1]
    assert ours.pi.toArray() == pytest.approx(plain.pi.toArray(), rel=1e-12, abs=1e-12)
    assert ours.theta.toArray().ravel() == pytest.approx(plain.theta.toArray().ravel(), rel=1e-12, abs=1e-12)
