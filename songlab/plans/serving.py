"""Serving jobs: score submitted request texts with the saved-settings model."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from songlab.functions.text import has_text, strip_header_line
from songlab.operators import evaluation, scoring, tuning
from songlab.operators.model import SAVED_SETTINGS, fit_text_classifier
from songlab.plans.sql_text import WS
from songlab.plans.training import fitted_model, test_rows, train_rows
from songlab.session import materialize, new_run_dir
from songlab.sources.csv import write_csv
from songlab.sources.models import load_any_model, save_model
from songlab.sources.tables import read_table

MODEL_DIR_CONF = "songlab.model.dir"


def requests_table(spark: SparkSession, folder: str) -> DataFrame:
    """The submitted-request table of ``folder``."""
    return read_table(spark, folder, "song_requests")


def serving_model(spark: SparkSession, folder: str) -> PipelineModel:
    """The model folder that ``songlab.model.dir`` names; if it is unset, a model fitted on the
    folder's corpus, saved and loaded again."""
    path = spark.conf.get(MODEL_DIR_CONF, None)
    if not path:
        path = new_run_dir(spark, "serving_model") + "/genre_model"
        save_model(fitted_model(spark, folder), path)
    return load_any_model(spark, path)


def predict_batch(model: PipelineModel, requests: DataFrame) -> DataFrame:
    """Score each non-blank request id once; report how many rows were rejected as blank."""
    rejected = scoring.blank_requests(requests).count()
    print(f"rejected blank requests: {rejected}")
    return scoring.predict_requests(model, scoring.scorable_requests(requests))


def predict_text(spark: SparkSession, text: str, model_path: str) -> DataFrame:
    """One row with the genre of a single text, its confidence and the full distribution.

    Raises ValueError if the text is blank.
    """
    if not text.strip():
        raise ValueError("the text is blank")
    request = spark.createDataFrame([(0, text)], "request_id long, lyrics string")
    return scoring.predict_requests(load_any_model(spark, model_path), request).drop("request_id")


def predict_requests_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Genre, confidence and full distribution for every non-blank request, from the saved model."""
    return predict_batch(serving_model(spark, folder), requests_table(spark, folder))


def calibrated_confidence(spark: SparkSession, folder: str) -> DataFrame:
    """Every request's predicted genre with its confidence, as stated and as test songs bear it out."""
    model = fitted_model(spark, folder)
    curve = evaluation.confidence_curve(scoring.score_documents(model, test_rows(spark, folder)))
    predictions = scoring.predict_requests(model, _scorable(spark, folder)).select("request_id", "predicted_genre", "confidence")
    return evaluation.calibrate(curve, predictions)


def drop_blank_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Request rows whose text holds something other than whitespace."""
    return scoring.drop_blank_requests(requests_table(spark, folder))


def _scorable(spark, folder):
    return scoring.scorable_requests(requests_table(spark, folder))


def class_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Per request and model genre: probability and winner flag (distribution chart data)."""
    return scoring.class_probabilities(serving_model(spark, folder), _scorable(spark, folder))


def top_vs_other(spark: SparkSession, folder: str) -> DataFrame:
    """Per request: winning genre's probability against all others (pie chart data)."""
    return scoring.top_vs_other(serving_model(spark, folder), _scorable(spark, folder))


def prediction_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per request: 'genre (xx.xx%)' display text."""
    preds = scoring.predict_requests(serving_model(spark, folder), _scorable(spark, folder))
    return scoring.prediction_summary(preds)


def request_vocabulary_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per request: terms, terms the model knows, and their share."""
    return scoring.request_vocabulary_coverage(serving_model(spark, folder), _scorable(spark, folder))


def genre_prior_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Each genre's share of predictions against its share of training rows."""
    index = tuning.index_genres(train_rows(spark, folder))
    preds = scoring.predict_requests(serving_model(spark, folder), _scorable(spark, folder))
    return scoring.genre_prior_drift(index, preds)


def unknown_request_terms(spark: SparkSession, folder: str) -> DataFrame:
    """The hundred most frequent terms of scorable requests that the saved model does not know."""
    return scoring.unknown_request_terms(serving_model(spark, folder), _scorable(spark, folder))


def label_texts(model: PipelineModel, lyrics: DataFrame, path: str) -> DataFrame:
    """Predict a genre for every text of a lyrics table and write the result to ``path``.

    Header lines are removed first. Rows without text get no prediction; their number is
    printed with the path.
    """
    texts = lyrics.select("lyrics_id", "title", "artist", strip_header_line("lyrics").alias("lyrics"))
    seen = Observation()
    blank = F.count_if(~F.coalesce(has_text("lyrics"), F.lit(False)))
    labelled = scoring.predict_genre(model, scoring.drop_blank_requests(texts.observe(seen, blank.alias("blank"))))
    labelled.drop("lyrics").write.mode("overwrite").parquet(path)
    print(f"labelled lyrics: {path}\nrows without text: {seen.get['blank']}")
    return lyrics.sparkSession.read.parquet(path)


def label_lyrics_library(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted genre and confidence for every text of the lyrics lookup, from the saved model."""
    lyrics = read_table(spark, folder, "lyrics_lookup")
    return label_texts(serving_model(spark, folder), lyrics, new_run_dir(spark, "lyrics_labels") + "/labelled")


def confirmed_requests(spark: SparkSession, folder: str) -> DataFrame:
    """The folder's requests with a confirmed genre and a text."""
    return scoring.confirmed_requests(requests_table(spark, folder), read_table(spark, folder, "request_labels"))


def evaluate_on_requests(model: PipelineModel, confirmed: DataFrame, path: str) -> DataFrame:
    """Accuracy and mean confidence of ``model`` per confirmed genre.

    Writes the scored requests as header CSV to ``path`` and prints the overall accuracy.
    """
    predicted = materialize(scoring.predict_genre(model, confirmed))
    write_csv(predicted, path)
    total, correct = predicted.agg(
        F.count(F.lit(1)), F.count_if(F.col("genre") == F.col("predicted_genre"))
    ).first()
    print(f"scored requests: {path}\naccuracy: {correct} of {total}")
    return scoring.served_accuracy(predicted)


def evaluate_saved_model(spark: SparkSession, folder: str) -> DataFrame:
    """The saved model's accuracy and confidence per genre on requests with a confirmed genre."""
    path = new_run_dir(spark, "evaluation") + "/scored_requests"
    return evaluate_on_requests(serving_model(spark, folder), confirmed_requests(spark, folder), path)


def retrain_with_feedback(spark: SparkSession, folder: str) -> DataFrame:
    """Right predictions on held-out confirmed requests, before and after training on the others.

    The new model is saved to its own folder; the old one stays as it is.
    """
    feedback = materialize(tuning.split_train_test(confirmed_requests(spark, folder).withColumnRenamed("request_id", "doc_id")))
    row = ["doc_id", "genre", "lyrics"]
    old = serving_model(spark, folder)
    more = feedback.filter(F.col("split") == "train").select(*row)
    new = fit_text_classifier(train_rows(spark, folder).select(*row).unionByName(more), **SAVED_SETTINGS)
    path = new_run_dir(spark, "retrained_model") + "/genre_model"
    save_model(new, path)
    test = feedback.filter(F.col("split") == "test").select(*row)
    before = scoring.predict_genre(old, test).select(*row, F.col("predicted_genre").alias("before"))
    after = scoring.predict_genre(new, before)
    per_genre = materialize(
        after.groupBy("genre").agg(
            F.count(F.lit(1)).alias("total"),
            F.count_if(F.col("before") == F.col("genre")).alias("correct_before"),
            F.count_if(F.col("predicted_genre") == F.col("genre")).alias("correct_after"),
        )
    )
    total, was, now = per_genre.agg(F.sum("total"), F.sum("correct_before"), F.sum("correct_after")).first()
    print(f"retrained model: {path}\nright before: {was} of {total}, after: {now}")
    return per_genre


def request_arrival_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Per client: deliveries, mean and largest delay from submission to arrival
    (seconds), and how many arrived more than an hour late."""
    requests = requests_table(spark, folder)
    delay = F.unix_micros("received_at") - F.unix_micros("submitted_at")
    return (
        requests.select("client_id", (delay / 1e6).alias("delay_s"))
        .groupBy("client_id")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.avg("delay_s").alias("mean_delay_s"),
            F.max("delay_s").alias("max_delay_s"),
            F.count_if(F.col("delay_s") > 3600).alias("late_over_1h"),
        )
        .withColumn("late_share", F.col("late_over_1h") / F.col("deliveries"))
    )


def request_volume_by_client(spark: SparkSession, folder: str) -> DataFrame:
    """Per client: deliveries, distinct requests, distinct blank requests, submission span."""
    requests = requests_table(spark, folder)
    blank = ~F.coalesce(has_text("lyrics"), F.lit(False))
    per_request = requests.groupBy("client_id", "request_id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.max(blank.cast("int")).alias("blank"),
        F.min("submitted_at").alias("first_submitted"),
        F.max("submitted_at").alias("last_submitted"),
    )
    return per_request.groupBy("client_id").agg(
        F.sum("deliveries").cast("long").alias("deliveries"),
        F.count(F.lit(1)).alias("requests"),
        F.sum("blank").cast("long").alias("blank"),
        F.min("first_submitted").alias("first_submitted"),
        F.max("last_submitted").alias("last_submitted"),
    )


# ---------------------------------------------------------------- expected-result SQL (DuckDB), for tests

DROP_BLANK_REQUESTS_SQL = f"""SELECT request_id, client_id, submitted_at, received_at, lyrics FROM song_requests
WHERE regexp_matches(lyrics, '[^{WS}]')"""

REQUEST_VOLUME_BY_CLIENT_SQL = f"""SELECT client_id, count(*) AS deliveries, count(DISTINCT request_id) AS requests,
  count(DISTINCT request_id) FILTER (WHERE lyrics IS NULL OR NOT regexp_matches(lyrics, '[^{WS}]')) AS blank,
  min(submitted_at) AS first_submitted, max(submitted_at) AS last_submitted
FROM song_requests GROUP BY client_id"""

REQUEST_ARRIVAL_DELAY_SQL = """WITH d AS (
  SELECT client_id, (epoch_us(received_at) - epoch_us(submitted_at)) / 1e6 AS delay_s FROM song_requests
)
SELECT client_id, count(*) AS deliveries, avg(delay_s) AS mean_delay_s, max(delay_s) AS max_delay_s,
       count(*) FILTER (WHERE delay_s > 3600) AS late_over_1h,
       count(*) FILTER (WHERE delay_s > 3600) / count(*) AS late_share
FROM d GROUP BY client_id"""
