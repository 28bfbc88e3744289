"""The model that learns from streamed labels equals one fit on all rows."""

from __future__ import annotations

import pytest

from songlab.operators.model import SAVED_SETTINGS, fit_text_classifier, naive_bayes_weights
from songlab.operators.scoring import predict_genre
from songlab.plans.serving import confirmed_requests, requests_table
from songlab.plans.streaming import update_model_from_stream
from songlab.plans.training import train_rows
from songlab.sources.models import load_model
from songlab.sources.tables import read_table
from songlab.streaming import requests as rs
from songlab.streaming.labels import LABEL_SCHEMA, latest_model, learn_from_labels, start_counts
from tests.conftest import folder


def weights(frame) -> dict:
    return {(r["genre"], r["term"]): (r["label_index"], r["term_index"], r["log_prior"], r["log_likelihood"]) for r in frame.collect()}


@pytest.fixture(scope="module")
def expected(spark):
    path = folder("sf0.01")
    rows = train_rows(spark, path).select("genre", "lyrics").unionByName(confirmed_requests(spark, path).select("genre", "lyrics"))
    return weights(naive_bayes_weights(spark, fit_text_classifier(rows, **SAVED_SETTINGS)))


def assert_same_weights(actual: dict, expected: dict) -> None:
    assert actual.keys() == expected.keys()
    assert all(a[:2] == expected[k][:2] and a[2:] == pytest.approx(expected[k][2:], abs=1e-9) for k, a in actual.items())


def test_stored_labels_give_the_model_of_one_fit(spark, expected):
    assert_same_weights(weights(update_model_from_stream(spark, folder("sf0.01"))), expected)


def test_restarts_and_repeated_batches_count_once(spark, expected, tmp_path):
    path, run, source = folder("sf0.01"), f"{tmp_path}/run", f"{tmp_path}/labels"
    start_counts(train_rows(spark, path), run)
    before = weights(naive_bayes_weights(spark, latest_model(spark, run)))
    labels = sorted(read_table(spark, path, "request_labels").collect(), key=lambda r: -r["request_id"])
    for part in (labels[::2], labels[1::2]):
        spark.createDataFrame(part, LABEL_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        learn_from_labels(rs.read_request_stream(spark, source, schema=LABEL_SCHEMA), requests_table(spark, path), run)
    # A batch whose end was not recorded runs again after a restart.
    (tmp_path / "run/checkpoint/commits/1").unlink()
    (tmp_path / "run/checkpoint/commits/.1.crc").unlink(missing_ok=True)
    learn_from_labels(rs.read_request_stream(spark, source, schema=LABEL_SCHEMA), requests_table(spark, path), run)
    assert_same_weights(weights(naive_bayes_weights(spark, latest_model(spark, run))), expected)
    assert before.keys() != expected.keys()
    request = spark.createDataFrame([("a river in the morning",)], "lyrics string")
    assert predict_genre(load_model(f"{run}/models/1"), request).first()["predicted_genre"] in {g for g, _ in expected}
