"""Splits, folds and the shared-count grid search against plain per-fold fits."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from songlab.operators import scoring, tuning
from songlab.operators.model import fit_text_classifier
from songlab.plans.corpus import merged_corpus
from tests.conftest import folder

GRID = tuning.Grid(vocab_sizes=(20, 200, 2000), min_dfs=(1, 3, 6), smoothings=(0.5, 1.5, 3.0))


@pytest.fixture(scope="module")
def train(spark):
    return tuning.train_test(merged_corpus(spark, folder("sf0.01")))[0].cache()


def test_split_is_disjoint_complete_and_partition_free(spark):
    merged = tuning.labelled_rows(merged_corpus(spark, folder("sf0.01")))
    one = tuning.split_train_test(merged.repartition(1)).select("doc_id", "split")
    many = tuning.split_train_test(merged.repartition(7)).select("doc_id", "split")
    assert sorted(one.collect()) == sorted(many.collect())
    assert one.count() == merged.count() == one.select("doc_id").distinct().count()


def test_folds_cover_training_rows(train):
    folds = tuning.assign_folds(train)
    assert folds.count() == train.count()
    assert {r.fold for r in folds.select("fold").distinct().collect()} <= {0, 1, 2}


def test_grid_equals_per_fold_pipeline_fits(spark, train):
    cv = {r.grid_index: r for r in tuning.cross_validate_grid(train, GRID).collect()}
    assert sorted(cv) == list(range(27))
    folded = tuning.assign_folds(train).cache()
    checked = [p for p in GRID.points() if p[0] in (0, 13, 26, 7, 19)]
    for g, vs, md, s in checked:
        for f in range(3):
            model = fit_text_classifier(
                folded.filter(F.col("fold") != f), vocab_size=vs, min_df=md, smoothing=s
            )
            held = folded.filter(F.col("fold") == f)
            acc = scoring.holdout_accuracy(scoring.score_documents(model, held)).collect()[0].accuracy
            assert cv[g][f"accuracy_fold{f}"] == pytest.approx(acc, abs=1e-12), (g, f)
        row = cv[g]
        mean = (row.accuracy_fold0 + row.accuracy_fold1 + row.accuracy_fold2) / 3
        assert row.mean_accuracy == pytest.approx(mean)


def test_refit_best_picks_highest_mean_then_lowest_index(spark, train):
    cv = spark.createDataFrame(
        [(0, 5000, 3, 0.5, 0.5), (1, 5000, 3, 1.0, 0.7), (2, 5000, 3, 1.5, 0.7)],
        "grid_index int, vocab_size int, min_df int, smoothing double, mean_accuracy double",
    )
    assert tuning.best_point(cv)["grid_index"] == 1


def test_grid_equals_spark_cross_validator(spark, train):
    """Spark's CrossValidator over the unfitted pipeline, with the same folds, agrees."""
    from pyspark.ml.evaluation import MulticlassClassificationEvaluator
    from pyspark.ml.tuning import CrossValidator, ParamGridBuilder

    from songlab.operators.model import text_classifier_pipeline
    from songlab.operators.stages import RankedVocabulary

    small = tuning.Grid(vocab_sizes=(200,), min_dfs=(1, 3), smoothings=(0.5,))
    ours = sorted(tuning.cross_validate_grid(train, small).collect(), key=lambda r: r.grid_index)
    pipeline = text_classifier_pipeline(vocab_size=200, smoothing=0.5)
    vocab = next(s for s in pipeline.getStages() if isinstance(s, RankedVocabulary))
    grid = ParamGridBuilder().addGrid(vocab.minDF, [1, 3]).build()
    cv = CrossValidator(
        estimator=pipeline,
        estimatorParamMaps=grid,
        evaluator=MulticlassClassificationEvaluator(metricName="accuracy"),
        foldCol="fold",
    )
    folded = tuning.assign_folds(train).withColumn("fold", F.col("fold").cast("int"))
    metrics = cv.fit(folded).avgMetrics
    assert [r.mean_accuracy for r in ours] == pytest.approx(metrics, abs=1e-12)
