"""Collection operators on hand-made pages and lookup rows, odd cases included.

All page bodies, titles, artists and lyrics below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from songlab.operators import catalog
from songlab.sources import pages as page_io

T0 = dt.datetime(2024, 1, 1)


def page(items, offset=0):
    return json.dumps({"tracks": {"limit": 50, "offset": offset, "total": 100, "items": items}})


def hit(name, artists, date="1999-07-04", album=True):
    item = {"name": name, "artists": [{"name": a} for a in artists]}
    item["album"] = {"release_date": date} if album else None
    return item


def pages_df(spark, rows):
    return spark.createDataFrame(
        [(pid, genre, off, T0 + dt.timedelta(hours=pid), body) for pid, genre, off, body in rows],
        "page_id long, query_genre string, page_offset int, fetched_at timestamp, body string",
    )


def lyrics_df(spark, rows):
    return spark.createDataFrame(
        [(lid, t, a, txt, T0) for lid, t, a, txt in rows],
        "lyrics_id long, title string, artist string, lyrics string, fetched_at timestamp",
    )


def test_flatten_and_quarantine(spark):
    rows = [
        (1, "pop", 0, page([hit("A", ["First", "Second"]), hit("B", []), hit("C", ["X"], album=False)])),
        (2, "pop", 50, page([])),
        (3, "rock", 0, '{"tracks": {"items": [{"name": "A"}, {"na'),
        (4, "rock", 0, '{"error": {"status": 500}}'),
        (5, "jazz", 10, None),
        (6, "jazz", 20, '{"tracks": {"items": "none"}}'),
    ]
    df = pages_df(spark, rows)
    hits = {(r.page_id, r.position): r for r in page_io.flatten_track_pages(df).collect()}
    assert set(hits) == {(1, 0), (1, 1), (1, 2)}
    assert hits[(1, 0)].artist_name == "First" and hits[(1, 0)].rank == 0
    assert hits[(1, 1)].artist_name is None
    assert hits[(1, 2)].release_date is None and hits[(1, 2)].rank == 2
    bad = {r.page_id: r.reason for r in page_io.malformed_pages(df).collect()}
    assert bad == {3: "invalid_json", 4: "no_items", 5: "null_body", 6: "no_items"}


def test_rank_boundaries(spark):
    ranks = [49, 80, 129, 200, 249, 50, 79, 130, 199, 250]
    hits = spark.createDataFrame([(1, i, r, "pop") for i, r in enumerate(ranks)],
                                 "page_id long, position int, rank long, query_genre string")
    kept = sorted(r.rank for r in catalog.select_page_ranks(hits).collect())
    assert kept == [49, 80, 129, 200, 249]


def test_matching_rules(spark):
    pages = pages_df(spark, [(1, "pop", 0, page([
        hit("Love Song", ["Band"]),        # two lookup rows: lowest id wins
        hit(" love song ", ["BAND "]),  # matches after trim and lowercase
        hit("Nothing", ["Nobody"]),        # no lookup row
        hit("Silent", ["Quiet"]),          # only a null-lyrics row
        hit(None, ["Band"]),               # null title never matches
        hit("Old Tune", ["Traditional"]),  # the hot artist matches like any other
    ]))])
    lookup = lyrics_df(spark, [
        (20, "Love Song", "Band", "Love Song Lyrics\nla la"),
        (10, "love song", "band", "Love Song Lyrics\n\nfirst verse"),
        (30, "Silent", "Quiet", None),
        (40, "Old Tune", "Traditional", "no header at all"),
    ])
    hits = page_io.flatten_track_pages(pages)
    matched = {r.position: r.lyrics_id for r in catalog.attach_lyrics(hits, lookup).collect()}
    assert matched == {0: 10, 1: 10, 5: 40}
    missing = {r.position for r in catalog.unmatched_tracks(hits, lookup).collect()}
    assert missing == {2, 3, 4}


def test_catalog_keeps_lowest_rank_and_cleans_lyrics(spark):
    pages = pages_df(spark, [
        (1, "pop", 0, page([hit("Song", ["Band"], date="2001"), hit("Song", ["Other"])])),
        (2, "pop", 80, page([hit("Song", ["Band"], date="1999-07")], offset=80)),
    ])
    lookup = lyrics_df(spark, [
        (1, "Song", "Band", "3 Contributors Song Lyrics\r\n\n\nline one two\x0b three "),
        (2, "Song", "Other", "only words"),
    ])
    songs = {(r.track_name, r.artist_name): r for r in catalog.assemble_song_catalog(pages, lookup).collect()}
    assert set(songs) == {("Song", "Band"), ("Song", "Other")}
    band = songs[("Song", "Band")]
    assert (band.rank, band.page_id, band.release_date) == (0, 1, "2001")
    assert band.lyrics == "line one two three "
    assert songs[("Song", "Other")].lyrics == "only words"
