"""Evaluation reports recomputed by brute force from the prediction table."""

from __future__ import annotations

import math

import pytest

from songlab.operators import scoring
from songlab.plans import training
from tests.conftest import folder


@pytest.fixture(scope="module")
def predictions(spark):
    return training.holdout_predictions(spark, folder("sf0.01")).toPandas()


def test_confidence_calibration(spark, predictions):
    frame = spark.createDataFrame(predictions)
    got = {r.bin: r for r in scoring.confidence_calibration(frame).collect()}
    predictions = predictions.assign(
        bin=[min(int(math.floor(p * 10)), 9) for p in predictions["predicted_prob"]],
        hit=(predictions["label"] == predictions["prediction"]).astype(int),
    )
    for b, group in predictions.groupby("bin"):
        assert got[b].n_rows == len(group)
        assert got[b].mean_confidence == pytest.approx(group["predicted_prob"].mean())
        assert got[b].accuracy == pytest.approx(group["hit"].mean())
    assert sum(r.n_rows for r in got.values()) == len(predictions)


def test_precision_recall_and_confusion(spark, predictions):
    frame = spark.createDataFrame(predictions)
    pr = {r.genre: r for r in scoring.precision_recall_by_genre(frame).collect()}
    conf = scoring.confusion_matrix(frame).toPandas()
    assert conf["n_rows"].sum() == len(predictions)
    for genre in set(predictions["genre"]) | set(predictions["predicted_genre"]):
        tp = int(((predictions["genre"] == genre) & (predictions["predicted_genre"] == genre)).sum())
        n_true = int((predictions["genre"] == genre).sum())
        n_pred = int((predictions["predicted_genre"] == genre).sum())
        assert (pr[genre].tp, pr[genre].n_true, pr[genre].n_predicted) == (tp, n_true, n_pred)
        if n_pred:
            assert pr[genre].precision == pytest.approx(tp / n_pred)
        if n_true:
            assert pr[genre].recall == pytest.approx(tp / n_true)


def test_probability_strings_have_six_decimals(predictions):
    for text, prob in zip(predictions["probability_str"], predictions["predicted_prob"]):
        parts = text.split(",")
        assert all(len(p.split(".")[1]) == 6 for p in parts)
        assert f"{prob:.6f}" in parts
