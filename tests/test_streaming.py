"""Streams give the batch answer, survive restarts, and close their windows."""

from __future__ import annotations

import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from songlab.operators import scoring
from songlab.plans.training import fitted_model
from songlab.sources.tables import read_table
from songlab.streaming import requests as rs
from tests.conftest import folder


@pytest.fixture(scope="module")
def model(spark):
    return fitted_model(spark, folder("sf0.01"))


@pytest.fixture(scope="module")
def request_parts(spark):
    """The request table split into four files by arrival order, in a fresh folder."""
    requests = read_table(spark, folder("sf0.01"), "song_requests").toPandas()
    requests = requests.sort_values("received_at", kind="stable").reset_index(drop=True)
    base = tempfile.mkdtemp(prefix="songlab-requests-")
    chunks = [requests.iloc[i::1] for i in range(1)]
    size = -(-len(requests) // 4)
    chunks = [requests.iloc[i * size:(i + 1) * size] for i in range(4)]
    return base, chunks, requests


def _write_part(spark, base, i, chunk):
    spark.createDataFrame(chunk, rs.REQUEST_SCHEMA).coalesce(1).write.parquet(f"{base}/part{i}")


def test_stream_equals_batch_across_restart(spark, model, request_parts):
    base, chunks, requests = request_parts
    src = f"{base}/src"
    run = tempfile.mkdtemp(prefix="songlab-stream-")
    for i, chunk in enumerate(chunks[:2]):
        spark.createDataFrame(chunk, rs.REQUEST_SCHEMA).coalesce(1).write.mode("append").parquet(src)

    def run_once():
        stream = rs.read_request_stream(spark, src, max_files_per_trigger=1)
        rs.run_to_sink(rs.prediction_stream(model, stream), f"{run}/sink", f"{run}/ckpt")

    run_once()
    for chunk in chunks[2:]:
        spark.createDataFrame(chunk, rs.REQUEST_SCHEMA).coalesce(1).write.mode("append").parquet(src)
    run_once()
    run_once()
    streamed = spark.read.parquet(f"{run}/sink")
    all_rows = spark.createDataFrame(requests, rs.REQUEST_SCHEMA)
    assert streamed.count() == scoring.drop_blank_requests(all_rows).count()
    batch = scoring.predict_requests(model, scoring.scorable_requests(all_rows))
    joined = streamed.join(batch.withColumnRenamed("confidence", "b_conf")
                           .withColumnRenamed("predicted_genre", "b_genre"), "request_id", "left")
    bad = joined.filter(
        F.col("b_genre").isNull() | (F.col("b_genre") != F.col("predicted_genre"))
        | (F.abs(F.col("b_conf") - F.col("confidence")) > 1e-12)
    )
    assert bad.count() == 0


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles"])
def test_dedup_stream_keeps_first_arrival_across_restarts(spark, request_parts, zone):
    base, chunks, requests = request_parts
    src = tempfile.mkdtemp(prefix="songlab-dedup-src-")
    run = tempfile.mkdtemp(prefix="songlab-dedup-")
    markers = f"{run}/markers"
    rs.empty_marker_folder(spark, markers)

    def run_once():
        stream = rs.read_request_stream(spark, src, max_files_per_trigger=1)
        deduped = rs.dedup_requests(stream, rs.read_request_stream(spark, markers))
        rs.run_until_drained(deduped, f"{run}/sink", f"{run}/ckpt")

    parts = [spark.createDataFrame(chunk, rs.REQUEST_SCHEMA).coalesce(1) for chunk in chunks]
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        for part in parts:
            part.write.mode("append").parquet(src)
            run_once()
        rs.end_of_input_marker(spark, markers)
        run_once()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    got = spark.read.parquet(f"{run}/sink").toPandas()
    assert got["request_id"].is_unique
    first = requests.sort_values("received_at", kind="stable").groupby("request_id").head(1)
    assert len(got) == len(first)
    merged = got.merge(first, on="request_id", suffixes=("", "_exp"))
    assert (merged["received_at"] == merged["received_at_exp"]).all()


def test_hourly_counts_within_watermark_bounds(spark, model):
    from songlab.plans.streaming import stream_prediction_counts

    got = {(r.window_start, r.predicted_genre): r.n_rows
           for r in stream_prediction_counts(spark, folder("sf0.01")).collect()}
    requests = read_table(spark, folder("sf0.01"), "song_requests")
    scored = rs.score_requests(model, requests).toPandas().sort_values("received_at", kind="stable")
    latest = scored["submitted_at"].cummax().shift(1)
    scored["late"] = scored["submitted_at"] < latest - pd.Timedelta(hours=2)
    scored["window"] = scored["submitted_at"].dt.floor("h")
    all_counts = scored.groupby(["window", "predicted_genre"]).size()
    on_time = scored[~scored["late"]].groupby(["window", "predicted_genre"]).size()
    for key, total in all_counts.items():
        low = on_time.get(key, 0)
        n = got.get((key[0].to_pydatetime().replace(tzinfo=None), key[1]), 0)
        assert low <= n <= total, (key, low, n, total)
    assert sum(got.values()) <= len(scored)


def test_hourly_counts_survive_restart(spark, model, request_parts):
    base, chunks, requests = request_parts
    src = f"{base}/counts_src"
    markers = f"{base}/counts_markers"
    run = tempfile.mkdtemp(prefix="songlab-counts-")
    rs.empty_marker_folder(spark, markers)

    def run_once():
        scored = rs.prediction_stream(model, rs.read_request_stream(spark, src, max_files_per_trigger=1))
        counts = rs.hourly_prediction_counts(scored, rs.read_request_stream(spark, markers))
        rs.run_until_drained(counts, f"{run}/sink", f"{run}/ckpt")

    for chunk in chunks[:2]:
        spark.createDataFrame(chunk, rs.REQUEST_SCHEMA).coalesce(1).write.mode("append").parquet(src)
    run_once()
    for chunk in chunks[2:]:
        spark.createDataFrame(chunk, rs.REQUEST_SCHEMA).coalesce(1).write.mode("append").parquet(src)
    run_once()
    rs.end_of_input_marker(spark, markers)
    run_once()

    got = spark.read.parquet(f"{run}/sink").toPandas()
    assert not got.duplicated(["window_start", "predicted_genre"]).any()
    scored = rs.score_requests(model, spark.createDataFrame(requests, rs.REQUEST_SCHEMA)).toPandas()
    scored = scored.sort_values("received_at", kind="stable")
    latest = scored["submitted_at"].cummax().shift(1)
    scored["late"] = scored["submitted_at"] < latest - pd.Timedelta(hours=2)
    scored["window"] = scored["submitted_at"].dt.floor("h")
    total = scored.groupby(["window", "predicted_genre"]).size()
    on_time = scored[~scored["late"]].groupby(["window", "predicted_genre"]).size()
    emitted = {(r.window_start, r.predicted_genre): r.n_rows for r in got.itertuples()}
    for key, n_all in total.items():
        n = emitted.get((key[0], key[1]), 0)
        assert on_time.get(key, 0) <= n <= n_all, (key, n)
