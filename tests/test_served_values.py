"""Values served with predictions, against naive Bayes computed by hand on a few made-up songs."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from songlab.__main__ import parsed, result_of
from songlab.functions.text import join_terms
from songlab.operators import scoring, tuning
from songlab.operators.model import fit_text_classifier
from songlab.plans.serving import predict_text
from songlab.plans.training import first_predictions, write_holdout_predictions
from songlab.sources import csv as csv_io
from songlab.sources.models import save_model

SONGS = [
    (1, "rock", "guitar drum guitar"), (2, "rock", "drum drum moon"), (3, "rock", "guitar rain"),
    (4, "blues", "rain moon rain"), (5, "blues", "moon guitar rain"),
]
REQUESTS = {1: "guitar drum", 2: "rain rain moon", 3: "moon", 4: "nothing known"}


def by_hand(text: str, smoothing: float = 1.0) -> dict[str, float]:
    docs, counts = Counter(g for _, g, _ in SONGS), {g: Counter(" ".join(t for _, h, t in SONGS if h == g).split()) for g in ("rock", "blues")}
    vocabulary = set().union(*counts.values())
    weight = {}
    for genre, seen in counts.items():
        total = sum(seen.values()) + smoothing * len(vocabulary)
        likely = sum(math.log((seen[w] + smoothing) / total) for w in text.split() if w in vocabulary)
        weight[genre] = math.exp(math.log((docs[genre] + smoothing) / (len(SONGS) + 2 * smoothing)) + likely)
    return {genre: w / sum(weight.values()) for genre, w in weight.items()}


@pytest.fixture(scope="module")
def model(spark):
    return fit_text_classifier(spark.createDataFrame(SONGS, "doc_id long, genre string, lyrics string"), vocab_size=10, min_df=1, smoothing=1.0)


@pytest.fixture(scope="module")
def requests(spark):
    return spark.createDataFrame(list(REQUESTS.items()), "request_id long, lyrics string")


def test_class_probabilities(model, requests):
    rows = scoring.class_probabilities(model, requests).collect()
    assert len(rows) == 2 * len(REQUESTS)
    for r in rows:
        hand = by_hand(REQUESTS[r.request_id])
        assert r.probability == pytest.approx(hand[r.genre])
        assert r.is_predicted == (r.genre == max(hand, key=hand.get)) and r.label_index == ["rock", "blues"].index(r.genre)


def test_top_genre_and_summary(model, requests):
    summaries = {r.request_id: r.summary for r in scoring.prediction_summary(scoring.predict_requests(model, requests)).collect()}
    for r in scoring.top_vs_other(model, requests).collect():
        hand = by_hand(REQUESTS[r.request_id])
        top = max(hand, key=hand.get)
        assert (r.top_genre, r.top_probability, r.other_probability) == (top, pytest.approx(hand[top]), pytest.approx(1 - hand[top]))
        assert summaries[r.request_id] == f"{top} ({100 * hand[top]:.2f}%)"


def test_prior_drift(spark, model, requests):
    index = tuning.index_genres(spark.createDataFrame(SONGS, "doc_id long, genre string, lyrics string"))
    drift = {r.genre: r for r in scoring.genre_prior_drift(index, scoring.predict_requests(model, requests)).collect()}
    tops = Counter(max(hand, key=hand.get) for hand in map(by_hand, REQUESTS.values()))
    for genre, share in (("rock", 3 / 5), ("blues", 2 / 5)):
        assert drift[genre].train_share == pytest.approx(share) and drift[genre].request_share == pytest.approx(tops[genre] / 4)


def test_one_text_from_a_saved_model(spark, model, tmp_path):
    save_model(model, f"{tmp_path}/model")
    args = parsed(["classify", "rain rain moon", "--model", f"{tmp_path}/model"])
    (row,) = result_of(spark, args).collect()
    assert row.predicted_genre == "blues" and row.probabilities == pytest.approx(by_hand("rain rain moon"))
    with pytest.raises(ValueError):
        predict_text(spark, " \n", f"{tmp_path}/model")
    for incomplete in (["classify", "text"], ["train", "songs.csv", "--model", "m"], ["no such job", "x"]):
        with pytest.raises(SystemExit):
            parsed(incomplete)


def test_predictions_come_back_from_csv_as_text(spark, model, tmp_path):
    songs = spark.createDataFrame(SONGS, "doc_id long, genre string, lyrics string")
    write_holdout_predictions(scoring.holdout_predictions(model, songs), f"{tmp_path}/predictions")
    rows = first_predictions(spark, f"{tmp_path}/predictions", 3).collect()
    assert [r.doc_id for r in rows] == ["1", "2", "3"]
    for r in rows:
        hand = by_hand(SONGS[int(r.doc_id) - 1][2])
        assert r.predicted_genre == max(hand, key=hand.get) and r.predicted_prob == f"{max(hand.values()):.6f}"


def test_long_tables_are_written_as_several_files(spark, tmp_path, monkeypatch):
    monkeypatch.setitem(csv_io._WRITE_OPTIONS, "maxRecordsPerFile", "10")
    csv_io.write_csv(spark.range(35).coalesce(1), f"{tmp_path}/table")
    assert len(list((tmp_path / "table").glob("*.csv"))) == 4
    assert csv_io.read_csv(spark, f"{tmp_path}/table", "id long").count() == 35


def test_refit_model_equals_a_plain_fit(spark):
    songs = spark.createDataFrame([(i, g, t) for i, (_, g, t) in enumerate(SONGS * 6)], "doc_id long, genre string, lyrics string")
    cv = tuning.cross_validate_grid(songs, tuning.Grid(vocab_sizes=(2, 4), min_dfs=(1,), smoothings=(0.5, 1.0)))
    model, best = tuning.refit_best(songs, cv)
    plain = fit_text_classifier(songs, vocab_size=best["vocab_size"], min_df=best["min_df"], smoothing=best["smoothing"])
    scores = lambda m: {r.doc_id: r.predicted_prob for r in scoring.holdout_predictions(m, songs).collect()}
    assert scores(model) == pytest.approx(scores(plain))


def test_join_terms(spark):
    rows = spark.createDataFrame([(["a", "b c", ""],), ([],), (None,)], "terms array<string>").select(join_terms("terms").alias("t")).collect()
    assert [r.t for r in rows] == ["a b c ", "", None]
