"""Results in rare cases: unusual page bodies, genres never seen as truth, tied terms, settings."""

from __future__ import annotations

import json

import pytest

from songlab.operators import scoring
from songlab.plans import serving
from songlab.session import PYTHON_PARTITIONS_CONF, spread
from songlab.sources.pages import flatten_track_pages, malformed_pages

HIT = {"name": "A", "artists": [{"name": "B"}], "album": {"release_date": "1999"}}
PAGE = json.dumps({"tracks": {"items": [HIT, 5, {"name": None}]}})


def test_page_bodies_are_read_or_quarantined(spark):
    # Made-up bodies, most of them damaged on purpose.
    bodies = [PAGE, '{"tracks": {"items": []}}', None, "", " ", PAGE + " x", PAGE.replace('"', "'"), PAGE[:-3], f"{PAGE},{PAGE}", "[1]", '{"tracks": {"items": 3}}', PAGE + "]", PAGE + "] x", PAGE + "],[", PAGE + '}, {"c": 1']
    pages = spark.createDataFrame(
        [(i, "pop", 10 * i, None, b) for i, b in enumerate(bodies)], "page_id long, query_genre string, page_offset int, fetched_at timestamp, body string"
    )
    read = [(r.page_id, r.rank, r.track_name, r.artist_name, r.release_date) for r in flatten_track_pages(pages).collect()]
    assert sorted(read, key=str) == [(0, 0, "A", "B", "1999"), (0, 1, None, None, None), (0, 2, None, None, None)]
    assert {r.page_id: r.reason for r in malformed_pages(pages).collect()} == {2: "null_body", **dict.fromkeys(range(3, 9), "invalid_json"), 9: "no_items", 10: "no_items", **dict.fromkeys(range(11, 15), "invalid_json")}


def test_a_genre_that_is_only_predicted_has_precision_zero(spark):
    rows = spark.createDataFrame([("pop", "country"), ("pop", "pop")], "genre string, predicted_genre string")
    found = {r.genre: tuple(r)[1:] for r in scoring.precision_recall_by_genre(rows).collect()}
    assert found["country"] == (0, 0, 1, 0.0, None, None)
    assert found["pop"] == (1, 2, 1, 1.0, 0.5, pytest.approx(2 / 3))


def test_terms_with_equal_weights_are_ordered_by_name(spark):
    weights = (-0.1, -0.7, -2.3, -0.3)
    rows = [(f"g{g}", f"t{t:02}", weights[g]) for t in range(40) for g in range(4)]
    table = spark.createDataFrame(rows[::-1], "genre string, term string, log_likelihood double").repartition(5)
    found = scoring.distinctive_terms_by_genre(table).filter("genre = 'g0'").orderBy("position").collect()
    assert [r.term for r in found] == [f"t{t:02}" for t in range(10)]


def test_spreading_follows_its_setting_alone(spark):
    rows = spark.range(100).coalesce(1)
    assert spread(rows).rdd.getNumPartitions() == 1
    spark.conf.set(PYTHON_PARTITIONS_CONF, "3")
    try:
        assert spread(rows).rdd.getNumPartitions() == 3
        assert sorted(spread(rows).collect()) == sorted(rows.collect())
    finally:
        spark.conf.unset(PYTHON_PARTITIONS_CONF)


def test_a_named_model_folder_is_loaded_without_training(spark, monkeypatch):
    monkeypatch.setattr(serving, "load_any_model", lambda spark, path: path)
    spark.conf.set(serving.MODEL_DIR_CONF, "/models/genre")
    try:
        assert serving.serving_model(spark, "/no/such/tables") == "/models/genre"
    finally:
        spark.conf.unset(serving.MODEL_DIR_CONF)
