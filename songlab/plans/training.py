"""Training jobs: split, index, vocabulary, fit, tune, evaluate and save the genre model."""

from __future__ import annotations

import time
from collections.abc import Callable
from datetime import datetime, timezone
from functools import reduce
from typing import Any

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from songlab.functions.text import normalize_text, text_terms
from songlab.operators import evaluation, scoring, tuning
from songlab.operators.model import (
    DEFAULT_SETTINGS,
    ORIGINAL_SETTINGS,
    SAVED_SETTINGS,
    TERMS_COL,
    fit_text_classifier,
    naive_bayes_weights,
    prepare_terms,
)
from songlab.operators.profile import document_terms
from songlab.operators.stages import vocabulary_table
from songlab.plans import sql_text as sql
from songlab.plans.corpus import base_table, merged_corpus
from songlab.session import materialize, new_run_dir, output_root, spread
from songlab.sources import csv as csv_io
from songlab.sources.models import load_model, save_model

RUN_REPORT_SCHEMA = (
    "run string, n_train long, n_test long, vocab_size int, min_df int, smoothing double, mean_accuracy double, n_terms int, "
    "accuracy double, started_at timestamp, tune_seconds double, refit_seconds double, evaluate_seconds double"
)


def train_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Training rows (80% by key hash) of the folder's merged corpus."""
    return tuning.train_test(merged_corpus(spark, folder))[0]


def test_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Test rows (20% by key hash) of the folder's merged corpus."""
    return tuning.train_test(merged_corpus(spark, folder))[1]


def fitted_model(spark: SparkSession, folder: str, settings: dict = SAVED_SETTINGS, stemmed: bool = True) -> PipelineModel:
    """The classifier fitted on the folder's training rows."""
    return fit_text_classifier(train_rows(spark, folder), stemmed=stemmed, **settings)


def split_train_test(spark: SparkSession, folder: str) -> DataFrame:
    """Hash bucket and train/test assignment of every labelled merged row."""
    labelled = tuning.labelled_rows(merged_corpus(spark, folder))
    return tuning.split_train_test(labelled).select("doc_id", "bucket", "split")


def assign_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Validation fold (0-2) of every training row."""
    return tuning.assign_folds(train_rows(spark, folder)).select("doc_id", "fold")


def index_genres(spark: SparkSession, folder: str) -> DataFrame:
    """The label dictionary: genres of the training rows numbered by falling frequency."""
    return tuning.index_genres(train_rows(spark, folder))


def train_terms(spark: SparkSession, folder: str, stemmed: bool = True) -> DataFrame:
    """The classifier terms of the folder's training rows."""
    return spread(train_rows(spark, folder)).select(
        "doc_id", "genre", text_terms("lyrics", stemmed=stemmed).alias("terms")
    )


def build_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Default-settings vocabulary of the training terms, with document frequency and total count."""
    s = DEFAULT_SETTINGS
    terms = materialize(train_terms(spark, folder))
    return vocabulary_table(terms, "terms", s["vocab_size"], s["min_df"])


def count_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Sparse (doc_id, term_index, n) entries of the training rows over the vocabulary."""
    s = DEFAULT_SETTINGS
    terms = materialize(train_terms(spark, folder))
    vocab = vocabulary_table(terms, "terms", s["vocab_size"], s["min_df"]).select("term", "term_index")
    # The vocabulary is capped at vocab_size rows, so it can be broadcast.
    return document_terms(terms.select("doc_id", "terms")).join(F.broadcast(vocab), "term").select(
        "doc_id", "term_index", "n"
    )


def fit_naive_bayes(spark: SparkSession, folder: str) -> DataFrame:
    """Weights of the default-settings model on unstemmed tokens."""
    return naive_bayes_weights(spark, fitted_model(spark, folder, DEFAULT_SETTINGS, stemmed=False))


def fit_text_classifier_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Weights of the saved-settings model (stemmed terms)."""
    return naive_bayes_weights(spark, fitted_model(spark, folder))


def cross_validate_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Three-fold cross-validated accuracy of the 27 settings."""
    return tuning.cross_validate_grid(train_rows(spark, folder))


def refit_best(spark: SparkSession, folder: str) -> DataFrame:
    """The best grid point, refit on all training rows and saved, with its vocabulary and genre counts."""
    train = train_rows(spark, folder)
    model, summary = tuning.refit_best(train, tuning.cross_validate_grid(train))
    path = new_run_dir(spark, "refit") + "/genre_model"
    save_model(model, path)
    print(f"refit model: {path}")
    return spark.createDataFrame(
        [summary],
        "grid_index int, vocab_size int, min_df int, smoothing double, mean_accuracy double, n_terms int, n_genres int",
    )


def split_leakage(spark: SparkSession, folder: str) -> DataFrame:
    """Test rows whose normalized lyrics also occur among training rows."""
    labelled = tuning.split_train_test(tuning.labelled_rows(merged_corpus(spark, folder)))
    norm = normalize_text("lyrics")
    # Both sides of the join and their filters need the digests. Stored without the texts, they are
    # computed once; otherwise every filter and both sides normalize the lyrics again.
    digests = materialize(
        labelled.select("doc_id", "genre", "split", F.sha2(norm, 256).alias("digest"), F.length(norm).alias("len"))
    )
    keyed = digests.filter(F.col("len") > 0)
    train = (
        keyed.filter(F.col("split") == "train")
        .groupBy("digest", "len")
        .agg(F.count(F.lit(1)).alias("n_train_copies"), F.collect_set("genre").alias("train_genres"))
    )
    test = keyed.filter(F.col("split") == "test")
    return test.join(train, ["digest", "len"]).select(
        "doc_id", "n_train_copies", F.array_contains("train_genres", F.col("genre")).alias("same_genre")
    )


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Raw scores, probabilities and predicted index of every test row."""
    return scoring.score_documents(fitted_model(spark, folder), test_rows(spark, folder))


def _predictions(spark, folder):
    return scoring.holdout_predictions(fitted_model(spark, folder), test_rows(spark, folder))


def holdout_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """The seven-column prediction table of the test rows, also written as header CSV."""
    predictions = materialize(_predictions(spark, folder))
    path = new_run_dir(spark, "predictions") + "/holdout"
    write_holdout_predictions(predictions, path)
    print(f"holdout predictions: {path}")
    return predictions


def holdout_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Overall share of test rows predicted right."""
    return scoring.holdout_accuracy(score_documents(spark, folder))


def accuracy_by_genre(spark: SparkSession, folder: str) -> DataFrame:
    """Correct, total and accuracy (recall) per true genre of the test rows."""
    return scoring.accuracy_by_genre(_predictions(spark, folder))


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Test rows per (true genre, predicted genre) pair."""
    return scoring.confusion_matrix(_predictions(spark, folder))


def precision_recall_by_genre(spark: SparkSession, folder: str) -> DataFrame:
    """Precision, recall and F1 per genre on the test rows."""
    return scoring.precision_recall_by_genre(_predictions(spark, folder))


def distinctive_terms_by_genre(spark: SparkSession, folder: str) -> DataFrame:
    """The ten terms that most favour each genre, to explain predictions."""
    return scoring.distinctive_terms_by_genre(fit_text_classifier_weights(spark, folder))


def confidence_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Reliability of the saved-settings model's confidence on the test rows, in ten bins."""
    return scoring.confidence_calibration(_predictions(spark, folder))


def accuracy_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Test accuracy with its 95% interval, overall (null genre) and per genre."""
    test = test_rows(spark, folder)
    predicted = scoring.predict_genre(fitted_model(spark, folder), test.select("genre", "artist_name", "lyrics"))
    judged = predicted.select("genre", "artist_name", F.coalesce(F.col("genre") == F.col("predicted_genre"), F.lit(False)).alias("is_right"))
    return evaluation.accuracy_intervals(materialize(judged))


def learning_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Test accuracy of the saved-settings model by the share of songs that it learns from."""
    return evaluation.learning_curve(train_rows(spark, folder), test_rows(spark, folder))


def audit_genre_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Training songs whose genre is contradicted by a model that was not fitted on them."""
    folded = tuning.assign_folds(train_rows(spark, folder))
    terms = materialize(prepare_terms(folded).select("doc_id", "fold", "genre", TERMS_COL))
    audits = []
    for fold in range(tuning.N_FOLDS):
        model = fit_text_classifier(terms.filter(F.col("fold") != fold), prepared=True, **SAVED_SETTINGS)
        audits.append(scoring.contradicted_labels(model, terms.filter(F.col("fold") == fold)))
    return reduce(DataFrame.unionByName, audits)


def model_save_and_reload(spark: SparkSession, folder: str) -> DataFrame:
    """Save the saved-settings model, load it in a new session, and score the test rows with it there."""
    path = new_run_dir(spark, "model") + "/genre_model"
    save_model(fitted_model(spark, folder), path)
    other = spark.newSession()
    # Models load in the active session, which is the one that made a table last.
    other.createDataFrame([(0,)], "n int")
    try:
        return materialize(scoring.score_documents(load_model(path), test_rows(other, folder)))
    finally:
        spark.createDataFrame([(0,)], "n int")


def write_holdout_predictions(predictions: DataFrame, path: str) -> None:
    """Write the prediction table as header CSV with predicted_prob at six decimals."""
    formatted = predictions.withColumn(
        "predicted_prob", F.format_string("%.6f", F.col("predicted_prob"))
    )
    csv_io.write_predictions(formatted, path)


def first_predictions(spark: SparkSession, path: str, n: int = 10) -> DataFrame:
    """The ``n`` saved predictions with the lowest doc_id, read back as text."""
    back = csv_io.read_predictions(spark, path)
    return (
        back.orderBy(F.col("doc_id").cast("long"))
        .limit(n)
        .select("doc_id", "genre", "predicted_genre", "predicted_prob", "probability_str")
    )


def predictions_csv_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the prediction table as CSV and show the first ten rows read back as text."""
    path = new_run_dir(spark, "predictions") + "/holdout"
    write_holdout_predictions(_predictions(spark, folder), path)
    return first_predictions(spark, path)


def tune_and_evaluate(train: DataFrame, test: DataFrame, model_path: str, predictions_path: str) -> DataFrame:
    """Tune and refit the genre classifier on ``train``, and evaluate it on ``test``.

    Writes the model and the prediction CSV to the given paths, replacing what is there, and
    prints both paths and the overall accuracy. Returns correct/total/accuracy per true genre.
    """
    # Stemmed once: the grid search and the refit both read these terms.
    keys = [c for c in ("doc_id", "fold", "genre") if c in train.columns]
    terms = materialize(prepare_terms(train).select(*keys, TERMS_COL))
    model, summary = tuning.refit_best(terms, tuning.cross_validate_grid(terms))
    print(f"best settings: {summary}")
    save_model(model, model_path)
    print(f"model: {model_path}")
    predictions = materialize(scoring.holdout_predictions(model, test))
    write_holdout_predictions(predictions, predictions_path)
    print(f"predictions: {predictions_path}")
    per_genre = scoring.accuracy_by_genre(predictions)
    overall = per_genre.agg(F.sum("correct").alias("c"), F.sum("total").alias("t")).collect()[0]
    if overall.t:
        print(f"test accuracy: {overall.c / overall.t:.4f} ({overall.c} of {overall.t})")
    return per_genre


def train_and_evaluate(spark: SparkSession, folder: str) -> DataFrame:
    """Tune, refit, save and evaluate the classifier into a fresh output folder."""
    run = new_run_dir(spark, "training")
    train, test = tuning.train_test(merged_corpus(spark, folder))
    per_genre = tune_and_evaluate(train, test, f"{run}/genre_model", f"{run}/holdout_predictions")
    first_predictions(spark, f"{run}/holdout_predictions").show(truncate=60)
    return per_genre


def train_on_csv(spark: SparkSession, path: str, model_path: str, predictions_path: str) -> DataFrame:
    """Tune, save and evaluate the classifier on a header CSV of genre and lyrics without row ids.

    Rows without a genre or lyrics are dropped; repeated rows all count. Split and folds hash a
    row's genre and normalized lyrics, so equal rows stay together, and neither the order of the
    rows nor the number of files matters. That hash is the doc_id of the saved predictions.
    """
    rows = tuning.labelled_rows(csv_io.read_labelled_texts(spark, path)).withColumn("lyrics", normalize_text("lyrics"))
    keyed = rows.withColumn("row_key", F.md5(F.concat_ws("\n", "genre", "lyrics")))
    split = tuning.split_train_test(keyed, key="row_key")
    train = tuning.assign_folds(split.filter("split = 'train'"), key="row_key")
    return tune_and_evaluate(
        train.withColumn("doc_id", F.monotonically_increasing_id()),
        split.filter("split = 'test'").withColumn("doc_id", F.col("row_key")),
        model_path,
        predictions_path,
    )


def train_from_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write the merged corpus as CSV without ids, and train and evaluate on that file."""
    run = new_run_dir(spark, "csv_training")
    csv_io.write_corpus_csv(merged_corpus(spark, folder).select("genre", "lyrics"), f"{run}/songs")
    return train_on_csv(spark, f"{run}/songs", f"{run}/genre_model", f"{run}/holdout_predictions")


def timed(work: Callable[[], Any]) -> tuple[Any, float]:
    """The result of ``work`` and the seconds it took."""
    start = time.monotonic()
    return work(), time.monotonic() - start


def training_run(name: str, songs: DataFrame, model_path: str) -> tuple:
    """Tune, refit, save and evaluate on ``songs``; one row of the run report."""
    started_at = datetime.now(timezone.utc)
    train, test = tuning.train_test(songs)

    def tune() -> tuple[DataFrame, DataFrame]:
        terms = materialize(prepare_terms(train).select("doc_id", "genre", TERMS_COL))
        return terms, tuning.cross_validate_grid(terms)

    (terms, cv), tune_seconds = timed(tune)
    (model, best), refit_seconds = timed(lambda: tuning.refit_best(terms, cv))
    save_model(model, model_path)
    result, evaluate_seconds = timed(lambda: scoring.holdout_accuracy(scoring.score_documents(model, test)).collect()[0])
    settings = [best[c] for c in ("vocab_size", "min_df", "smoothing", "mean_accuracy", "n_terms")]
    seconds = [tune_seconds, refit_seconds, evaluate_seconds]
    return (name, terms.count(), result.n_test, *settings, result.accuracy, started_at, *seconds)


def training_run_report(spark: SparkSession, folder: str) -> DataFrame:
    """Settings, accuracy and timings of a model tuned on the base corpus and one on the merged corpus.

    The rows are also appended to the lasting table ``training_runs`` in the output folder.
    """
    run = new_run_dir(spark, "training_runs_models")
    corpora = {"original": base_songs(spark, folder), "merged": merged_corpus(spark, folder)}
    rows = [training_run(name, songs, f"{run}/{name}") for name, songs in corpora.items()]
    report = spark.createDataFrame(rows, RUN_REPORT_SCHEMA)
    report.write.mode("append").parquet(f"{output_root(spark)}/training_runs")
    return report


def base_songs(spark: SparkSession, folder: str) -> DataFrame:
    """Songs of the base corpus that have a release year, as training input."""
    return base_table(spark, folder).filter(F.col("release_date").isNotNull()).select(
        F.col("song_id").alias("doc_id"), "genre", "lyrics"
    )


def original_corpus_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train and evaluate on the base corpus alone with the first model's settings."""
    train, test = tuning.train_test(base_songs(spark, folder))
    model = fit_text_classifier(train, **ORIGINAL_SETTINGS)
    save_model(model, new_run_dir(spark, "original_model") + "/genre_model")
    return scoring.accuracy_by_genre(scoring.holdout_predictions(model, test))


# ---------------------------------------------------------------- expected-result SQL (DuckDB), for tests

SPLIT_TRAIN_TEST_SQL = f"""WITH {sql.split_cte()}
SELECT doc_id, bucket, CASE WHEN bucket < 80 THEN 'train' ELSE 'test' END AS split FROM labelled"""

ASSIGN_FOLDS_SQL = f"""WITH {sql.split_cte()}
SELECT doc_id, CAST(('0x' || substr(md5('fold:42:' || CAST(doc_id AS VARCHAR)), 1, 8))::BIGINT % 3 AS INTEGER) AS fold
FROM train"""

INDEX_GENRES_SQL = f"""WITH {sql.split_cte()}, g AS (SELECT genre, count(*) AS n_docs FROM train GROUP BY genre)
SELECT genre, CAST(row_number() OVER (ORDER BY n_docs DESC, genre) - 1 AS INTEGER) AS label_index, n_docs FROM g"""

SPLIT_LEAKAGE_SQL = f"""WITH {sql.split_cte()},
tr AS (SELECT {sql.normalized('lyrics')} AS t, genre FROM train),
te AS (SELECT doc_id, {sql.normalized('lyrics')} AS t, genre FROM test)
SELECT te.doc_id, count(*) AS n_train_copies, bool_or(tr.genre = te.genre) AS same_genre
FROM te JOIN tr ON te.t = tr.t WHERE te.t <> '' GROUP BY te.doc_id"""

FIT_NAIVE_BAYES_SQL = f"""WITH {sql.split_cte()},
toks AS (SELECT doc_id, genre, unnest({sql.kept_tokens('lyrics')}) AS term FROM train),
stats AS (SELECT term, count(DISTINCT doc_id) AS df, count(*) AS cf FROM toks GROUP BY term),
vocab AS (
  SELECT term, CAST(row_number() OVER (ORDER BY cf DESC, term) - 1 AS INTEGER) AS term_index
  FROM stats WHERE df >= 5 QUALIFY row_number() OVER (ORDER BY cf DESC, term) <= 10000
),
g AS (SELECT genre, count(*) AS n_c FROM train GROUP BY genre),
gi AS (
  SELECT genre, n_c, CAST(row_number() OVER (ORDER BY n_c DESC, genre) - 1 AS INTEGER) AS label_index,
         sum(n_c) OVER () AS n, count(*) OVER () AS k
  FROM g
),
tc AS (SELECT genre, term, count(*) AS t FROM toks JOIN vocab USING (term) GROUP BY ALL),
cells AS (
  SELECT gi.genre, gi.label_index, gi.n_c, gi.n, gi.k, v.term, v.term_index, coalesce(tc.t, 0) AS t
  FROM gi CROSS JOIN vocab v LEFT JOIN tc ON tc.genre = gi.genre AND tc.term = v.term
),
tot AS (SELECT genre, sum(t) AS s FROM cells GROUP BY genre)
SELECT genre, label_index, term, term_index,
       ln(n_c + 1.0::DOUBLE) - ln(n + k * 1.0::DOUBLE) AS log_prior,
       ln(t + 1.0::DOUBLE) - ln(s + (SELECT count(*) FROM vocab) * 1.0::DOUBLE) AS log_likelihood
FROM cells JOIN tot USING (genre)"""
