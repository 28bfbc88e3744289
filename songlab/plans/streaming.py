"""Streaming jobs over the folder's request log, each run into a fresh sink folder.

Each function runs its stream until the available input is processed
(``availableNow``) and returns what the sink holds.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from songlab.operators.model import naive_bayes_weights
from songlab.plans.serving import requests_table, serving_model
from songlab.plans.training import train_rows
from songlab.session import new_run_dir
from songlab.streaming import requests as rs
from songlab.streaming.labels import LABEL_SCHEMA, confirmed_predictions, latest_model, learn_from_labels, start_counts


def _stream(spark, folder):
    return rs.read_request_stream(spark, f"{folder.rstrip('/')}/song_requests.parquet")


def predict_requests_stream(spark: SparkSession, folder: str) -> DataFrame:
    """One prediction per received non-blank request row, appended to a checkpointed sink."""
    model = serving_model(spark, folder)
    run = new_run_dir(spark, "prediction_stream")
    rs.run_to_sink(rs.prediction_stream(model, _stream(spark, folder)), f"{run}/sink", f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/sink")


def stream_low_confidence_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Streamed predictions with confidence below one half."""
    model = serving_model(spark, folder)
    run = new_run_dir(spark, "low_confidence_stream")
    rs.run_to_sink(rs.low_confidence_stream(model, _stream(spark, folder)), f"{run}/sink", f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/sink")


def stream_confirmed_genres(spark: SparkSession, folder: str) -> DataFrame:
    """Confirmed genres beside the predictions of their requests, matched as both stream in."""
    model = serving_model(spark, folder)
    run = new_run_dir(spark, "confirmed_genres")
    labels = rs.read_request_stream(spark, f"{folder.rstrip('/')}/request_labels.parquet", schema=LABEL_SCHEMA)
    rs.run_to_sink(confirmed_predictions(model, _stream(spark, folder), labels), f"{run}/sink", f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/sink")


def update_model_from_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Weights of the genre model after it has learned from all confirmed genres as they streamed in."""
    run = new_run_dir(spark, "learning_model")
    start_counts(train_rows(spark, folder), run)
    labels = rs.read_request_stream(spark, f"{folder.rstrip('/')}/request_labels.parquet", schema=LABEL_SCHEMA)
    learn_from_labels(labels, requests_table(spark, folder), run)
    print(f"models, one for each batch of labels: {run}/models")
    return naive_bayes_weights(spark, latest_model(spark, run))


def _run_to_end(spark: SparkSession, run: str, build: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Run the stream that ``build`` makes from an end-of-input stream, until all its rows are final.

    The stream runs over the available requests, then an end-of-input marker is appended and
    the same checkpointed query runs again, which closes the windows still open.
    """
    markers = f"{run}/end_of_input"
    rs.empty_marker_folder(spark, markers)

    def start():
        stream = build(rs.read_request_stream(spark, markers))
        rs.run_until_drained(stream, f"{run}/sink", f"{run}/checkpoint")

    start()
    rs.end_of_input_marker(spark, markers)
    start()
    return spark.read.parquet(f"{run}/sink")


def stream_prediction_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Final hourly counts per predicted genre from the request stream."""
    model = serving_model(spark, folder)

    def counts(markers: DataFrame) -> DataFrame:
        return rs.hourly_prediction_counts(rs.prediction_stream(model, _stream(spark, folder)), markers)

    return _run_to_end(spark, new_run_dir(spark, "hourly_counts"), counts)


def dedup_request_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The request stream with redeliveries dropped (first arrival per request_id)."""
    run = new_run_dir(spark, "dedup_stream")
    return _run_to_end(spark, run, lambda markers: rs.dedup_requests(_stream(spark, folder), markers))
