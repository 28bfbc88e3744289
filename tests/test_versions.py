"""Rows that are one song, against groups found by comparing keys one by one."""

from __future__ import annotations

from collections import Counter

import pytest

from songlab.functions.text import normalize_text
from songlab.operators.catalog import match_key
from songlab.operators.versions import resolve_song_versions
from songlab.plans import corpus
from songlab.sources import csv as csv_io
from tests.conftest import folder

SCHEMA = "doc_id long, genre string, artist_name string, track_name string, release_date long, lyrics string"


def one_by_one(songs) -> dict[int, tuple]:
    """song_id -> (n_rows, genre, genres, lyrics), by merging groups of row ids."""
    keyed = songs.filter("genre is not null and lyrics is not null").select(
        "doc_id", "genre", "lyrics", normalize_text("lyrics").alias("text"), match_key("track_name").alias("track"), match_key("artist_name").alias("artist")
    ).collect()
    rows, group, seen = {r.doc_id: r for r in keyed}, {r.doc_id: {r.doc_id} for r in keyed}, {}
    for r in keyed:
        for key in (r.text or None, (r.track, r.artist) if r.track and r.artist else None):
            if key is not None:
                other = group[seen.setdefault(key, r.doc_id)]
                if other is not group[r.doc_id]:
                    other |= group[r.doc_id]
                    for member in group[r.doc_id]:
                        group[member] = other
    songs = {}
    for ids in {id(g): g for g in group.values()}.values():
        genres = Counter(rows[i].genre for i in ids)
        genre = min(genres, key=lambda g: (-genres[g], min(i for i in ids if rows[i].genre == g)))
        songs[min(ids)] = (len(ids), genre, sorted(genres), rows[min(ids)].lyrics)
    return songs


def found(df) -> dict[int, tuple]:
    rows = df.collect()
    assert len({r.song_id for r in rows}) == len(rows)
    return {r.song_id: (r.n_rows, r.genre, list(r.genres), r.lyrics) for r in rows}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_songs_of_the_merged_corpus(spark, scale):
    assert found(corpus.resolve_song_versions(spark, folder(scale))) == one_by_one(corpus.merged_corpus(spark, folder(scale)))


def test_long_chains_and_blank_keys(spark):
    # Song 0's rows are linked in a chain, each by its text with the next and by its name with the one before.
    chain = [(100 - i, "rock" if i % 2 else "pop", f"artist {i // 2}", " Track", 2000, f"words {(i + 1) // 2}") for i in range(60)]
    blank = [(200 + i, "jazz", None if i % 2 else " ", "Track", None, "!?") for i in range(4)]
    copies = [(300 + i, "blues", "same", "same", 1990, "same") for i in range(500)]
    dropped = [(1, None, "same", "same", 1990, "same"), (2, "blues", "same", "same", 1990, None)]
    songs = spark.createDataFrame(chain + blank + copies + dropped, SCHEMA)
    result = found(resolve_song_versions(songs))
    assert result == one_by_one(songs)
    assert result[41][:2] == (60, "rock") and result[300][0] == 500 and all(result[200 + i][0] == 1 for i in range(4))
    assert resolve_song_versions(songs.limit(0)).count() == 0


def test_songs_are_written_for_training(spark, capsys):
    resolved = corpus.resolve_song_versions(spark, folder("sf0.01"))
    path = capsys.readouterr().out.split("songs: ")[1].splitlines()[0]
    back = {r.doc_id: (r.genre, r.lyrics) for r in csv_io.read_corpus_csv(spark, path).collect()}
    # An empty text comes back from CSV as null.
    assert back == {r.song_id: (r.genre, r.lyrics or None) for r in resolved.collect()}
