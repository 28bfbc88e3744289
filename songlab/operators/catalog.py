"""Collecting songs: search hits joined to the lyrics lookup.

The collector reads three pages per searched genre, looks every hit's lyrics up
by title and first artist, cleans the lyrics text and keeps one row per song.
Here that is a narrow flatten, a keep-first aggregation of the hits, one aggregation
of the lookup to a row per key, and an equi-join that fetches each text once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from songlab.functions.text import collapse_whitespace, strip_header_line, trim_whitespace
from songlab.session import materialize
from songlab.sources.pages import flatten_track_pages, parse_pages

# Rank ranges of the three pages the collector reads per genre (bounds included).
COLLECTED_RANKS = ((0, 49), (80, 129), (200, 249))


def select_page_ranks(hits: DataFrame, ranges=COLLECTED_RANKS) -> DataFrame:
    """Keep the hits whose rank lies in one of ``ranges``; repeated fetches stay."""
    cond = None
    for low, high in ranges:
        part = F.col("rank").between(low, high)
        cond = part if cond is None else cond | part
    return hits.filter(cond)


def song_rank_history(hits: DataFrame) -> DataFrame:
    """The periods in which one song held a search rank, over repeated fetches of the pages.

    A period is a longest run of hits of one (query_genre, rank) with the same track and artist name, in the
    order of their fetches. Fetches that don't reach the rank neither end nor extend it.
    """
    fetches = Window.partitionBy("query_genre", "rank").orderBy("fetched_at", "page_id", "position")
    song = F.struct("track_name", "artist_name")
    before = F.lag(song).over(fetches)
    started = hits.withColumn("starts", F.when(before.isNull() | ~song.eqNullSafe(before), 1).otherwise(0))
    numbered = started.withColumn("period", F.sum("starts").over(fetches))
    return numbered.groupBy("query_genre", "rank", "period", "track_name", "artist_name").agg(
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
        F.count(F.lit(1)).alias("n_fetches"),
    )


def match_key(c) -> F.Column:
    """Lookup key for titles and artists: edge whitespace trimmed, Unicode lowercase."""
    return F.lower(trim_whitespace(c))


def _keyed_lyrics(lyrics: DataFrame) -> DataFrame:
    return lyrics.filter(F.col("lyrics").isNotNull()).select(
        match_key("title").alias("title_key"), match_key("artist").alias("artist_key"), "lyrics_id", "lyrics"
    )


def lyrics_ids_by_key(lyrics: DataFrame) -> DataFrame:
    """The lowest lyrics_id with a text per (title, artist) key, without the text.

    Partial aggregation runs before the shuffle, so a hot artist such as
    'Traditional' only contributes one row per title and map task.
    """
    return _keyed_lyrics(lyrics).groupBy("title_key", "artist_key").agg(F.min("lyrics_id").alias("lyrics_id"))


def attach_texts(matches: DataFrame, lyrics: DataFrame) -> DataFrame:
    """``matches`` (title_key, artist_key, lyrics_id and more) with the text of their lookup row.

    Lookup rows that no match needs go before the aggregation, which has the partitioning
    of both joins, so that a text is shuffled once at most. Of several texts under one id
    and key the lowest counts.
    """
    row = ["title_key", "artist_key", "lyrics_id"]
    texts = (
        _keyed_lyrics(lyrics)
        .join(matches.select(*row).distinct(), row, "left_semi")
        .groupBy(*row)
        .agg(F.min("lyrics").alias("lyrics"))
    )
    return matches.join(texts, row)


def _keyed_hits(hits: DataFrame) -> DataFrame:
    return hits.withColumn("title_key", match_key("track_name")).withColumn(
        "artist_key", match_key("artist_name")
    )


def match_hits(hits: DataFrame, lyrics: DataFrame) -> DataFrame:
    """Every hit with the lyrics_id it matches, or null (left outer equi-join).

    Null titles or artists give null keys, which never join.
    """
    return (
        _keyed_hits(hits)
        .join(lyrics_ids_by_key(lyrics), ["title_key", "artist_key"], "left")
        .drop("title_key", "artist_key")
    )


def attach_lyrics(hits: DataFrame, lyrics: DataFrame) -> DataFrame:
    """Hits that match a lookup row: page_id, position and the lowest matching lyrics_id."""
    return (
        _keyed_hits(hits)
        .join(lyrics_ids_by_key(lyrics), ["title_key", "artist_key"], "inner")
        .select("page_id", "position", "lyrics_id")
    )


def unmatched_tracks(hits: DataFrame, lyrics: DataFrame) -> DataFrame:
    """Hits without lyrics (null names included): the rows a collector would drop."""
    return (
        _keyed_hits(hits)
        .join(lyrics_ids_by_key(lyrics), ["title_key", "artist_key"], "left_anti")
        .select("page_id", "position", "query_genre", "track_name", "artist_name")
    )


def clean_lyrics(c) -> F.Column:
    """Lyrics as collected: header line removed, then whitespace runs collapsed."""
    return collapse_whitespace(strip_header_line(c))


def assemble_song_catalog(pages: DataFrame, lyrics: DataFrame, ranges=COLLECTED_RANKS) -> DataFrame:
    """The collected song table: one row per (genre, track_name, artist_name).

    Hits of the collected ranks with a first artist are matched to lyrics; of
    several hits of one song the lowest rank wins, then the earliest page
    fetch, then the lowest page_id.
    """
    hits = select_page_ranks(flatten_track_pages(pages), ranges).filter(
        F.col("artist_name").isNotNull()
    )
    # Hits of one song have equal names and so match the same lyrics: the song's hit is
    # chosen before any lyrics are looked up.
    first = F.min(F.struct("rank", "fetched_at", "page_id", "release_date"))
    songs = hits.groupBy(F.col("query_genre").alias("genre"), "track_name", "artist_name").agg(first.alias("first"))
    # Stored, because the texts are first reduced to those that these rows need.
    matches = materialize(_keyed_hits(songs).join(lyrics_ids_by_key(lyrics), ["title_key", "artist_key"]))
    return attach_texts(matches, lyrics).select(
        "genre",
        "track_name",
        "artist_name",
        "first.release_date",
        clean_lyrics("lyrics").alias("lyrics"),
        "first.rank",
        "first.page_id",
        "lyrics_id",
    )


def catalog_match_rate(pages: DataFrame, lyrics: DataFrame) -> DataFrame:
    """Per searched genre: pages, unreadable pages, hits, hits with lyrics and the rate.

    Each page body is parsed once: ``posexplode_outer`` gives every page at
    least one row (position null when it has no hits or cannot be read), so
    pages, unreadable pages, hits and matches all come from one aggregation.
    """
    rows = parse_pages(pages).select(
        "page_id",
        "query_genre",
        "reason",
        F.posexplode_outer("parsed.tracks.items").alias("position", "hit"),
    )
    hits = rows.select(
        "query_genre",
        "reason",
        "position",
        F.col("hit.name").alias("track_name"),
        F.get(F.col("hit.artists"), 0)["name"].alias("artist_name"),
    )
    counts = match_hits(hits, lyrics).groupBy("query_genre").agg(
        F.count_if(F.col("position").isNull() | (F.col("position") == 0)).alias("pages"),
        F.count_if(F.col("reason").isNotNull()).alias("bad_pages"),
        F.count("position").alias("hits"),
        F.count("lyrics_id").alias("matched"),
    )
    return counts.select(
        "query_genre",
        "pages",
        "bad_pages",
        "hits",
        "matched",
        F.when(F.col("hits") > 0, F.col("matched") / F.col("hits")).alias("match_rate"),
    )


def lookup_key_collisions(lyrics: DataFrame) -> DataFrame:
    """Lookup keys (trimmed, lowercased title and artist) held by two or more rows.

    Shows how often the lookup is ambiguous: rows, rows with lyrics, distinct
    lyrics texts among them, and the lyrics_id that matching picks. Distinct
    texts are counted by SHA-256 digest so the shuffle carries digests, not texts.
    """
    keyed = lyrics.select(
        match_key("title").alias("title_key"),
        match_key("artist").alias("artist_key"),
        "lyrics_id",
        "lyrics",
    )
    grouped = keyed.groupBy("title_key", "artist_key").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("lyrics").alias("n_with_lyrics"),
        F.count_distinct(F.sha2("lyrics", 256)).alias("n_distinct_lyrics"),
        F.min(F.when(F.col("lyrics").isNotNull(), F.col("lyrics_id"))).alias("chosen_lyrics_id"),
    )
    return grouped.filter(F.col("n_rows") >= 2)
