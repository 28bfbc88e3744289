"""The base corpus model, and the stream of unsure predictions, against the same results taken another way."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from songlab.operators import scoring, tuning
from songlab.operators.model import text_classifier_pipeline
from songlab.plans import serving, streaming, training
from tests.conftest import folder


def test_accuracy_of_the_base_corpus_model(spark):
    path = folder("sf0.01")
    train, test = tuning.train_test(training.base_songs(spark, path))
    model = text_classifier_pipeline(vocab_size=10_000, min_df=3, smoothing=1.5).fit(train)
    right, total = Counter(), Counter()
    for r in model.transform(test).select("genre", "label", "prediction").collect():
        total[r.genre] += 1
        right[r.genre] += r.label == r.prediction
    reported = {r.genre: (r.correct, r.total) for r in training.original_corpus_model(spark, path).collect()}
    assert reported == {genre: (right[genre], n) for genre, n in total.items()}


def test_unsure_predictions_of_the_stream(spark):
    path = folder("sf0.01")
    requests = serving.requests_table(spark, path)
    scored = scoring.predict_requests(serving.serving_model(spark, path), scoring.scorable_requests(requests))
    sure = {r.request_id: r.confidence for r in scored.collect()}
    received = Counter(r.request_id for r in scoring.drop_blank_requests(requests).select("request_id").collect())
    streamed = Counter(r.request_id for r in streaming.stream_low_confidence_requests(spark, path).select(F.col("request_id")).collect())
    assert streamed and streamed == {i: n for i, n in received.items() if sure[i] < 0.5}
