"""Where Spark ML has the same operation, the library agrees with it."""

from __future__ import annotations

import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import StopWordsRemover, StringIndexer
from pyspark.sql import functions as F

from songlab.functions.text import remove_stop_words, text_tokens
from songlab.operators import scoring, tuning
from songlab.plans import training
from tests.conftest import folder


def test_stop_word_filter_equals_stop_words_remover(spark):
    base = training.train_rows(spark, folder("sf0.01")).select("doc_id", text_tokens("lyrics").alias("t"))
    ours = base.select("doc_id", remove_stop_words("t").alias("a"))
    spark_ml = StopWordsRemover(inputCol="t", outputCol="b").transform(base).select("doc_id", "b")
    joined = ours.join(spark_ml, "doc_id")
    assert joined.count() == base.count()
    assert joined.filter(F.col("a") != F.col("b")).count() == 0


def test_genre_index_equals_string_indexer(spark):
    train = training.train_rows(spark, folder("sf0.01"))
    ours = [r.genre for r in tuning.index_genres(train).orderBy("label_index").collect()]
    labels = StringIndexer(inputCol="genre", outputCol="i", stringOrderType="frequencyDesc").fit(train).labels
    assert ours == list(labels)


def test_holdout_accuracy_equals_evaluator(spark):
    model = training.fitted_model(spark, folder("sf0.01"))
    test = training.test_rows(spark, folder("sf0.01"))
    ours = scoring.holdout_accuracy(scoring.score_documents(model, test)).collect()[0].accuracy
    scored = model.transform(test)
    theirs = MulticlassClassificationEvaluator(metricName="accuracy").evaluate(scored)
    assert ours == pytest.approx(theirs, abs=1e-12)
