"""Streams of confirmed genres: live accuracy of served predictions, and a model that learns from them."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from songlab.functions.text import has_text
from songlab.operators.model import SAVED_SETTINGS, genre_term_counts, model_of_counts, prepare_terms
from songlab.operators.scoring import confirmed_requests, predict_genre
from songlab.sources.models import save_model

LABEL_SCHEMA = T.StructType(
    [T.StructField("request_id", T.LongType()), T.StructField("genre", T.StringType()), T.StructField("labelled_at", T.TimestampType())]
)
#: A label counts for a request if it comes at most this long after the request's first arrival.
LABEL_DAYS = 30
#: Rows of one stream may arrive out of order by this much.
LATENESS = "1 hour"
#: Letters of a text that order deliveries which arrived and were submitted at one time.
TIE_LETTERS = 100

CONFIRMED = "request_id long, labelled_at timestamp, genre string, predicted_genre string, confidence double"
#: Requests share states, as each state costs more time than the few rows of one request. Running streams fix their number.
SHARED_STATES = 256
#: What a state keeps: first deliveries with their prediction and whether their row is out, and labels that wait for their request.
KEPT_ROWS = pa.schema(
    {
        "request_id": pa.int64(), "micros": pa.int64(), "submitted": pa.float64(), "tie": pa.string(), "predicted_genre": pa.string(),
        "confidence": pa.float64(), "genre": pa.string(), "done": pa.bool_(),
    }
)
MATCH_STATE = "rows binary"
_DAY = 86_400_000_000


def match_labels(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The rows of requests for which both the first delivery and a label in time are known.

    ``frames`` has new deliveries and labels of all requests that share the state. Times are in microseconds.
    """
    if state.hasTimedOut:
        state.remove()
        return
    kept = [pa.ipc.open_stream(pa.py_buffer(state.get[0])).read_pandas()] if state.exists else []
    rows = pd.concat([*kept, *(frame[KEPT_ROWS.names] for frame in frames)], ignore_index=True)
    is_label = rows["genre"].notna()
    labels, deliveries = rows[is_label], rows[~is_label]
    first = deliveries.sort_values(["micros", "submitted", "tie"], na_position="first").drop_duplicates("request_id")
    first = first.assign(done=first["request_id"].isin(deliveries.loc[deliveries["done"], "request_id"]))

    open_requests = first[~first["done"] & first["predicted_genre"].notna()].drop(columns="genre")
    pairs = open_requests.merge(labels[["request_id", "micros", "genre"]].rename(columns={"micros": "labelled"}), on="request_id")
    in_time = pairs[(pairs["labelled"] - pairs["micros"]).between(0, LABEL_DAYS * _DAY)]
    matched = in_time.sort_values(["labelled", "genre"]).drop_duplicates("request_id")
    if len(matched):
        labelled_at = pd.to_datetime(matched["labelled"], unit="us", utc=True)
        yield matched.assign(labelled_at=labelled_at)[["request_id", "labelled_at", "genre", "predicted_genre", "confidence"]]

    # A request is kept while labels can match it; a label, until all requests that came before it are read.
    first = first.assign(done=first["done"] | first["request_id"].isin(matched["request_id"]))
    rows = pd.concat([first, labels[~labels["request_id"].isin(first["request_id"])]])
    until = (rows["micros"] + rows["genre"].isna() * LABEL_DAYS * _DAY) // 1000 + 1
    alive = until > state.getCurrentWatermarkMs()
    if not alive.any():
        state.remove()
        return
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, KEPT_ROWS) as out:
        out.write_table(pa.Table.from_pandas(rows[alive], KEPT_ROWS, preserve_index=False))
    state.update((sink.getvalue().to_pybytes(),))
    state.setTimeoutTimestamp(int(until.max()))


def confirmed_predictions(model: PipelineModel, requests: DataFrame, labels: DataFrame) -> DataFrame:
    """Labelled requests with their confirmed and predicted genre, as soon as both streams have them.

    At most one row per request: that of its first delivery and its first label in time. Labels without a
    genre and requests without text give none. The slower stream decides what can be forgotten, so it
    doesn't matter which one is ahead.
    """
    blank = ~F.coalesce(has_text("lyrics"), F.lit(False))
    deliveries = requests.filter("request_id is not null").withWatermark("received_at", LATENESS).withColumns(
        {"tie": F.substring("lyrics", 1, TIE_LETTERS), "blank": blank, "lyrics": F.when(blank, "").otherwise(F.col("lyrics"))}
    )
    served = predict_genre(model, deliveries).select(
        "request_id", F.col("received_at").alias("at"), F.unix_micros("received_at").alias("micros"), F.unix_micros("submitted_at").alias("submitted"), "tie",
        F.when(~F.col("blank"), F.col("predicted_genre")).alias("predicted_genre"), "confidence", F.lit(None).cast("string").alias("genre"), F.lit(False).alias("done"),
    )
    nothing = lambda kind: F.lit(None).cast(kind)
    confirmed = labels.filter("request_id is not null and genre is not null").withWatermark("labelled_at", LATENESS).select(
        "request_id", F.col("labelled_at").alias("at"), F.unix_micros("labelled_at").alias("micros"), nothing("long").alias("submitted"),
        nothing("string").alias("tie"), nothing("string").alias("predicted_genre"), nothing("double").alias("confidence"), "genre", F.lit(False).alias("done"),
    )
    shared = F.pmod(F.xxhash64("request_id"), F.lit(SHARED_STATES))
    matched = served.union(confirmed).withColumn("shared", shared).groupBy("shared").applyInPandasWithState(
        match_labels, CONFIRMED, MATCH_STATE, "append", GroupStateTimeout.EventTimeTimeout
    )
    return matched.withColumn("is_correct", F.col("genre") == F.col("predicted_genre"))


def learn_from_labels(labels: DataFrame, requests: DataFrame, path: str) -> None:
    """Add each confirmed request to the term counts at ``path``, and save a model after each batch of labels.

    ``path/counts`` must hold the counts of the corpus (see :func:`start_counts`); the corpus itself is not read
    again. Every batch writes its own part of the counts under its number, so a batch that is repeated after a
    failure replaces its part, and nothing counts twice. ``path/models`` has a model folder for each batch.
    """

    def add(batch: DataFrame, number: int) -> None:
        rows = prepare_terms(confirmed_requests(requests, batch))
        genre_term_counts(rows).write.mode("overwrite").parquet(f"{path}/counts/batch={number}")
        save_model(latest_model(batch.sparkSession, path), f"{path}/models/{number}")

    query = labels.writeStream.foreachBatch(add).option("checkpointLocation", f"{path}/checkpoint").trigger(availableNow=True).start()
    query.awaitTermination()


def start_counts(songs: DataFrame, path: str) -> None:
    """Count the terms of the labelled ``songs`` into ``path``, as the start for :func:`learn_from_labels`."""
    genre_term_counts(prepare_terms(songs)).write.parquet(f"{path}/counts/batch=-1")


def latest_model(spark: SparkSession, path: str) -> PipelineModel:
    """The saved-settings model of all counts at ``path``, from the corpus and the labels so far."""
    return model_of_counts(spark.read.parquet(f"{path}/counts"), **SAVED_SETTINGS)
