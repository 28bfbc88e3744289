"""The learning curve against a separate fit for each limit."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from songlab.operators import scoring
from songlab.operators.evaluation import learning_curve
from songlab.operators.model import fit_text_classifier, model_parts
from songlab.plans import training
from tests.conftest import folder

SCHEMA = "doc_id long, bucket int, genre string, lyrics string"


def test_each_point_equals_a_plain_fit(spark):
    path = folder("sf0.01")
    train, test = training.train_rows(spark, path), training.test_rows(spark, path)
    points = {r.bucket_limit: r for r in training.learning_curve(spark, path).collect()}
    assert sorted(points) == [10, 20, 30, 40, 50, 60, 70, 80]
    for limit in (10, 50, 80):
        rows = train.filter(F.col("bucket") < limit)
        model = fit_text_classifier(rows)
        plain = scoring.holdout_accuracy(scoring.score_documents(model, test)).first()
        point = points[limit]
        assert (point.n_train, point.n_terms) == (rows.count(), len(model_parts(model).vocabulary))
        assert (point.total, point.correct, point.accuracy) == (plain.n_test, plain.n_correct, pytest.approx(plain.accuracy))


def test_few_rows(spark):
    train = [(1, 15, "rock", "moon"), (2, 15, "rock", "rain"), (3, 16, "blues", "sun"), *[(i, 25, "blues", "river") for i in range(4, 7)]]
    test = [(10, 90, "rock", "moon"), (11, 91, "blues", "river"), (12, 92, "jazz", "river"), (13, 93, "blues", "")]
    train, test = spark.createDataFrame(train, SCHEMA), spark.createDataFrame(test, SCHEMA)
    # No rows at first, then no frequent term, so that the most frequent genre is predicted, then one term.
    curve = [tuple(r) for r in learning_curve(train, test, limits=(10, 20, 30)).collect()]
    assert curve == [(10, 0, 0, 4, 0, 0.0), (20, 3, 0, 4, 1, 0.25), (30, 6, 1, 4, 2, 0.5)]
    assert [r.accuracy for r in learning_curve(train, test.limit(0), limits=(30,)).collect()] == [None]
