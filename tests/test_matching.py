"""Approximate name matching against a comparison of all names."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from songlab.operators import matching
from songlab.operators.catalog import lyrics_ids_by_key, match_key
from songlab.plans.collection import suggest_lyrics_matches
from songlab.sources.pages import flatten_track_pages
from songlab.sources.tables import read_table
from tests.conftest import folder


def fits(a: str, b: str) -> int | None:
    """The edit distance by the textbook table, or None if it is over a fifth of the longer name."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1] if 5 * row[-1] <= max(len(a), len(b)) else None


def test_no_fitting_name_is_missed(spark):
    draw = random.Random(4)
    names = {"".join(draw.choice("aéb ") for _ in range(draw.randint(0, 24))) for _ in range(60)}
    for name in list(names):  # the same names with a few random edits
        for edits in range(1, 6):
            letters = list(name)
            for _ in range(edits):
                at = draw.randint(0, len(letters))
                letters[at : at + draw.randint(0, 1)] = [draw.choice("aéb ")] * draw.randint(0, 1)
            names.add("".join(letters))
    table = spark.createDataFrame([(n,) for n in names], "name string")
    found = {tuple(r) for r in matching.fitting_names(table, table).collect()}
    assert found == {(a, b, d) for a in names for b in names if (d := fits(a, b)) is not None}
    assert len(found) > 2 * len(names)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_suggestions_match_all_pairs(spark, scale):
    path = folder(scale)
    names = ["track_name", "artist_name"]
    songs = flatten_track_pages(read_table(spark, path, "search_pages")).select(*names).union(read_table(spark, path, "chart_tracks").select(*names))
    songs = songs.select(match_key("track_name").alias("t"), match_key("artist_name").alias("a")).dropna().distinct()
    known = lyrics_ids_by_key(read_table(spark, path, "lyrics_lookup")).cache()
    open_songs = songs.join(known, (F.col("t") == F.col("title_key")) & (F.col("a") == F.col("artist_key")), "left_anti")
    title, artist = F.levenshtein("t", "title_key"), F.levenshtein("a", "artist_key")
    near = (5 * title <= F.greatest(F.length("t"), F.length("title_key"))) & (5 * artist <= F.greatest(F.length("a"), F.length("artist_key")))
    best = open_songs.crossJoin(known).filter(near).groupBy("t", "a").agg(F.min(F.struct((title + artist).alias("d"), "lyrics_id")).alias("b"))
    expected = {tuple(r) for r in best.select("t", "a", "b.lyrics_id", "b.d").collect()}
    assert {tuple(r) for r in suggest_lyrics_matches(spark, path).collect()} == expected and expected


def test_odd_songs(spark):
    lyrics = spark.createDataFrame(
        [(5, "Blue Sky Tonight", "The Band", "words"), (3, "blue sky tonight", "the band", "words"), (1, "blue sky tonite", "the band", None)],
        "lyrics_id long, title string, artist string, lyrics string",
    )
    songs = spark.createDataFrame(
        [("Blu Sky Tonight ", "The Bandd"), ("blu sky tonight", "the bandd"), ("BLUE SKY TONIGHT", "the band"), ("blue sky", "the band"), (None, "the band"), ("", "")],
        "track_name string, artist_name string",
    )
    assert [tuple(r) for r in matching.suggest_lyrics_matches(songs, lyrics).collect()] == [("blu sky tonight", "the bandd", 3, 2)]
    assert matching.suggest_lyrics_matches(songs.limit(0), lyrics).collect() == []
