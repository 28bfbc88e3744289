"""Training from a CSV without ids, and the report of training runs."""

from __future__ import annotations

import hashlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from songlab.functions.text import normalize_text
from songlab.operators import scoring, tuning
from songlab.operators.model import fit_text_classifier
from songlab.plans import training
from songlab.plans.corpus import merged_corpus
from songlab.session import output_root
from songlab.sources import csv as csv_io
from songlab.sources.models import load_model
from tests.conftest import folder


def bucket(text: str, modulo: int) -> int:
    return int(hashlib.md5(text.encode()).hexdigest()[:8], 16) % modulo


def test_csv_without_ids_is_split_by_content_and_counts_repeated_rows(spark, tmp_path):
    songs = merged_corpus(spark, folder("sf0.001")).select("lyrics", "genre")
    csv_io.write_corpus_csv(songs.union(songs), str(tmp_path / "songs"))
    got = training.train_on_csv(spark, str(tmp_path / "songs"), str(tmp_path / "model"), str(tmp_path / "predictions")).collect()

    rows = songs.filter("genre is not null and lyrics != ''").select("genre", normalize_text("lyrics").alias("lyrics")).collect()
    keys = [(hashlib.md5(f"{r.genre}\n{r.lyrics}".encode()).hexdigest(), r) for r in rows]
    test = [(key, r.genre, r.lyrics) for key, r in keys if bucket(f"42:{key}", 100) >= 80]
    assert {r.genre: r.total for r in got} == {g: 2 * n for g, n in Counter(g for _, g, _ in test).items()}

    saved = csv_io.read_predictions(spark, str(tmp_path / "predictions")).collect()
    assert Counter(r.doc_id for r in saved) == Counter(2 * [key for key, _, _ in test])
    model = load_model(str(tmp_path / "model"))
    scored = scoring.score_documents(model, spark.createDataFrame(test, "doc_id string, genre string, lyrics string"))
    assert sum(r.correct for r in got) == 2 * scored.filter("label_index = prediction").count()


def test_grid_search_keeps_given_folds_and_repeated_rows(spark):
    songs = tuning.labelled_rows(merged_corpus(spark, folder("sf0.001"))).select("genre", "lyrics")
    folds = tuning.assign_folds(songs.union(songs), key="lyrics").withColumn("doc_id", F.monotonically_increasing_id()).cache()
    point = tuning.cross_validate_grid(folds, tuning.Grid((100,), (2,), (1.0,))).collect()[0]
    for fold in range(3):
        model = fit_text_classifier(folds.filter(F.col("fold") != fold), vocab_size=100, min_df=2, smoothing=1.0)
        expected = scoring.holdout_accuracy(scoring.score_documents(model, folds.filter(F.col("fold") == fold))).collect()[0]
        assert point[f"accuracy_fold{fold}"] == pytest.approx(expected.accuracy)


def test_run_report_has_both_corpora_and_keeps_earlier_runs(spark):
    got = {r.run: r for r in training.training_run_report(spark, folder("sf0.001")).collect()}
    sizes = {"original": training.base_songs(spark, folder("sf0.001")), "merged": merged_corpus(spark, folder("sf0.001"))}
    for name, songs in sizes.items():
        assert got[name].n_train + got[name].n_test == tuning.labelled_rows(songs).count()
        assert min(got[name].tune_seconds, got[name].refit_seconds, got[name].evaluate_seconds) >= 0
    training.training_run_report(spark, folder("sf0.001"))
    lasting = spark.read.parquet(f"{output_root(spark)}/training_runs").collect()
    assert len([r for r in lasting if r.started_at >= got["original"].started_at]) == 4
    # Repeating the runs changes the timings alone.
    assert len({r[:9] for r in lasting}) == 2
