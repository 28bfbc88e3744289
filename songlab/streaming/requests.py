"""Streaming jobs over submitted requests.

Every job reads the request folder as a file stream with a declared schema
and appends to a Parquet sink with a checkpoint, so a restart resumes from the
checkpoint without losing or repeating rows (the file sink commits each batch
once). Scoring is stateless, so its output does not depend on batch
boundaries.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from songlab.operators.scoring import drop_blank_requests, scored_columns, decode_label

REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("client_id", T.StringType()),
        T.StructField("submitted_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("lyrics", T.StringType()),
    ]
)
# Late arrivals up to this long after a newer submission still count in windows.
WINDOW_LATENESS = "2 hours"
# Redeliveries arrive within this long of the first delivery.
REDELIVERY_WINDOW = "10 minutes"
# A session ends before this gap, so it is a little longer than the window.
REDELIVERY_GAP = "10 minutes 1 second"
# Event time of the end-of-input marker: far past any real submission.
END_OF_INPUT = "9000-01-01 00:00:00"


def read_request_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None, schema: T.StructType = REQUEST_SCHEMA
) -> DataFrame:
    """The table at ``path`` as a stream with a declared schema, that of requests by default.

    ``path`` may be a folder of Parquet files (new files are picked up as they
    land) or a single Parquet file, which is read through its folder filtered
    to that file name, since a file stream needs a folder.
    """
    folder, pattern = _stream_location(spark, path)
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _stream_location(spark: SparkSession, path: str) -> tuple[str, str]:
    """The folder to watch and the names to read in it, for a folder of files or one file."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path.rstrip("/"))
    files = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.getFileStatus(place).isFile():
        return place.getParent().toString(), place.getName()
    return place.toString(), "*.parquet"


def score_requests(model: PipelineModel, requests: DataFrame) -> DataFrame:
    """Each non-blank request row with its predicted genre and confidence (stateless)."""
    scored = scored_columns(model, drop_blank_requests(requests))
    pred = F.col("prediction_idx")
    return scored.select(
        "request_id",
        "client_id",
        "submitted_at",
        "received_at",
        decode_label(pred, model).alias("predicted_genre"),
        F.get("probability_arr", pred).alias("confidence"),
    )


def run_to_sink(stream: DataFrame, sink: str, checkpoint: str, output_mode: str = "append") -> None:
    """Process everything available into a Parquet sink, then return."""
    query = (
        stream.writeStream.format("parquet")
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(sink)
    )
    query.awaitTermination()


def run_until_drained(stream: DataFrame, sink: str, checkpoint: str, output_mode: str = "append") -> None:
    """Process all available input, including the no-data batch that applies a
    moved watermark, then stop the query. Used for windowed aggregations, whose
    closed windows are only emitted by the batch after the watermark moves."""
    query = (
        stream.writeStream.format("parquet")
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(processingTime="0 seconds")
        .start(sink)
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    if query.exception() is not None:
        raise query.exception()


def prediction_stream(model: PipelineModel, requests: DataFrame) -> DataFrame:
    """Stateless stream of scored non-blank requests (see score_requests)."""
    return score_requests(model, requests)


def low_confidence_stream(model: PipelineModel, requests: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Scored requests whose confidence is below ``threshold``, for review."""
    return score_requests(model, requests).filter(F.col("confidence") < threshold).select(
        "request_id", "client_id", "received_at", "predicted_genre", "confidence"
    )


def hourly_prediction_counts(scored: DataFrame, markers: DataFrame | None = None) -> DataFrame:
    """Predictions per (submission hour, genre); a window is emitted once the
    two-hour watermark on submitted_at passes its end.

    ``markers`` is an optional stream of end-of-input rows: their event time
    moves the watermark past every open window, so a bounded input ends with
    all windows final. They are never counted.
    """
    rows = scored.select("submitted_at", "predicted_genre", F.lit(False).alias("is_marker"))
    if markers is not None:
        rows = rows.unionByName(
            markers.select(
                "submitted_at", F.lit(None).cast("string").alias("predicted_genre"), F.lit(True).alias("is_marker")
            )
        )
    # Markers are excluded by the count, not by a filter: a filter would be
    # pushed below the watermark and the markers would never move it. A
    # marker's own window lies far in the future and never closes.
    counted = (
        rows.withWatermark("submitted_at", WINDOW_LATENESS)
        .groupBy(F.window("submitted_at", "1 hour"), "predicted_genre")
        .agg(F.count_if(~F.col("is_marker")).alias("n_rows"))
        .filter(F.col("n_rows") > 0)
    )
    return counted.select(F.col("window.start").alias("window_start"), "predicted_genre", "n_rows")


def dedup_requests(requests: DataFrame, markers: DataFrame | None = None) -> DataFrame:
    """First arrival of each request_id; later redeliveries are dropped.

    The deliveries of a request form one session, which is final once the received_at
    watermark passes its end; then its earliest row is emitted and its state is dropped.
    ``markers`` is an optional stream of end-of-input rows, which close the last sessions of
    a bounded input; requests that arrive after a marker are too late to count.
    """
    rows = requests if markers is None else requests.unionByName(markers)
    return (
        rows.withWatermark("received_at", REDELIVERY_WINDOW)
        .groupBy("request_id", F.session_window("received_at", REDELIVERY_GAP))
        .agg(F.min(F.struct("received_at", "submitted_at", "client_id", "lyrics")).alias("first"))
        .select("request_id", "first.client_id", "first.submitted_at", "first.received_at", "first.lyrics")
    )


def end_of_input_marker(spark: SparkSession, folder: str) -> None:
    """Append one end-of-input marker row to a marker folder."""
    row = spark.createDataFrame(
        [(None, None, None, None, None)], REQUEST_SCHEMA
    ).withColumns({c: F.to_timestamp(F.lit(END_OF_INPUT)) for c in ("submitted_at", "received_at")})
    row.write.mode("append").parquet(folder)


def empty_marker_folder(spark: SparkSession, folder: str) -> None:
    """Create an empty end-of-input marker folder, so its stream can start before any marker."""
    spark.createDataFrame([], REQUEST_SCHEMA).write.mode("append").parquet(folder)
