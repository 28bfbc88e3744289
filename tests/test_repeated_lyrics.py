"""Jobs that look for equal lyrics: odd rows, and how often they normalize a text."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from songlab.plans import corpus, training

# Made-up lyrics: three spellings of one text, another text, texts without words, and none at all.
LYRICS = ["La la, LA!", "la la la", "  La-la\tla ", "Other words", "...", "", None]
GENRES = ["pop", "rock", None]


@pytest.fixture(scope="module")
def songs(spark, tmp_path_factory):
    """A folder of made-up song tables in which every tenth song comes twice, and its rows."""
    rows = [(i, "A", "T", 1999, GENRES[i // 7 % 3], LYRICS[i % 7]) for i in range(210)]
    rows += rows[::10]
    path = str(tmp_path_factory.mktemp("songs"))
    columns = "artist_name string, track_name string, release_date"
    spark.createDataFrame(rows, f"song_id long, {columns} long, genre string, lyrics string").write.parquet(f"{path}/base_songs.parquet")
    spark.createDataFrame([], f"collected_id long, {columns} string, genre string, lyrics string").write.parquet(f"{path}/supplement_songs.parquet")
    return path, [(i, genre, "la la la" if n < 3 else "other words") for i, _, _, _, genre, lyrics in rows if (n := LYRICS.index(lyrics)) < 4]


def test_leaks_are_found_among_odd_rows(spark, songs):
    path, rows = songs
    split = {r.doc_id: r.split for r in training.split_train_test(spark, path).collect()}
    train = defaultdict(list)
    for i, genre, text in rows:
        if genre and split[i] == "train":
            train[text].append(genre)
    expected = Counter((i, len(train[text]), genre in train[text]) for i, genre, text in rows if genre and split[i] == "test")
    assert Counter(map(tuple, training.split_leakage(spark, path).collect())) == expected
    assert max(expected.values()) == 2


def test_leaks_are_compared_without_normalizing_the_lyrics_again(spark, songs):
    plan = training.split_leakage(spark, songs[0])._jdf.queryExecution().executedPlan().toString()
    assert "Join" in plan and "regexp_replace" not in plan


def test_groups_are_found_among_odd_rows(spark, songs):
    path, rows = songs
    found = {r.first_doc_id: (r.n_docs, r.n_genres, r.genres) for r in corpus.duplicate_lyrics_groups(spark, path).collect()}
    counts = Counter(text for _, _, text in rows)
    assert found == {0: (counts["la la la"], 2, ["pop", "rock"]), 3: (counts["other words"], 2, ["pop", "rock"])}


def test_no_filter_normalizes_the_lyrics_to_group_them(spark, songs):
    plan = corpus.duplicate_lyrics_groups(spark, songs[0])._jdf.queryExecution().executedPlan().toString()
    assert "regexp_replace" in plan
    assert not [line for line in plan.splitlines() if "Filter" in line and "regexp_replace" in line]
