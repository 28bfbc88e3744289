"""Corpus operators on inputs built here."""

from __future__ import annotations

from pyspark.sql import functions as F

from songlab.operators.corpus import dedup_keep_first, with_ordinal


def test_ordinal_is_dense_and_ordered_beyond_the_range_sample(spark):
    # Far more rows than the range partitioner samples, in scrambled order.
    n = 200_000
    df = spark.range(n).select(((F.col("id") * 7919) % n).alias("key")).repartition(13)
    rows = with_ordinal(df, ["key"]).collect()
    assert sorted((r.ordinal, r.key) for r in rows) == [(i + 1, i) for i in range(n)]


def test_keep_first_per_key_with_null_keys(spark):
    rows = [
        (1, "a", "x", "first"), (2, "a", "x", "second"), (3, None, "x", "null-a"),
        (4, None, "x", "null-b"), (5, "a", "y", "other"), (0, "a", "x", "earliest"),
    ]
    df = spark.createDataFrame(rows, "ordinal long, track string, artist string, tag string")
    got = {(r.track, r.artist): r.tag for r in dedup_keep_first(df, ["track", "artist"], "ordinal", ["tag"]).collect()}
    assert got == {("a", "x"): "earliest", (None, "x"): "null-a", ("a", "y"): "other"}


def test_merge_relabels_only_the_supplement_and_keeps_repeats(spark):
    from songlab.operators.corpus import merge_song_corpora

    # Made-up songs: one appears in both inputs, 'retro' appears in both.
    base = spark.createDataFrame(
        [(1, "Band, The", "Song\tOne", 1999, "retro", "words\nhere"),
         (2, "Solo", "Two", None, "pop", "dropped: no year"),
         (3, "Same", "Shared", 2001, "rock", "shared text")],
        "song_id long, artist_name string, track_name string, release_date long, genre string, lyrics string",
    )
    supplement = spark.createDataFrame(
        [(10, 0, "Same", "Shared", "2001-05", "retro", "shared text"),
         (11, 1, "Old", "Tune", "1999-02-30", "classic", "bad date"),
         (12, 2, "Case", "Kept", "1980", "Retro", "case matters")],
        "collected_id long, rank long, artist_name string, track_name string, "
        "release_date string, genre string, lyrics string",
    )
    got = {r.doc_id: r for r in merge_song_corpora(base, supplement).collect()}
    assert set(got) == {1, 3, 10, 12}
    assert got[1].genre == "retro" and got[10].genre == "country" and got[12].genre == "Retro"
    assert (got[1].artist_name, got[1].track_name, got[1].lyrics) == ("Band The", "Song One", "words here")
    assert got[10].release_date == 2001 and got[12].release_date == 1980
    assert {got[3].source, got[10].source} == {"base", "supplement"}
