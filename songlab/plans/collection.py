"""Collection jobs: search pages and the lyrics lookup -> collected songs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from songlab.functions import dates
from songlab.functions.text import strip_header_line
from songlab.operators import catalog, corpus, matching
from songlab.plans.corpus import merged_corpus
from songlab.plans.sql_text import WS, candidates_cte, hits_cte, match_key, merged_corpus_cte, release_year, sanitized
from songlab.session import materialize, new_run_dir
from songlab.sources import csv as csv_io
from songlab.sources import pages as page_io
from songlab.sources.tables import read_table


def _pages(spark, folder):
    return read_table(spark, folder, "search_pages")


def _lyrics(spark, folder):
    return read_table(spark, folder, "lyrics_lookup")


def flatten_track_pages(spark: SparkSession, folder: str) -> DataFrame:
    """One row per hit of every readable stored search page."""
    return page_io.flatten_track_pages(_pages(spark, folder)).drop("fetched_at")


def malformed_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Stored pages that cannot be read as a page of hits, with the reason."""
    return page_io.malformed_pages(_pages(spark, folder))


def select_page_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Hits of the three collected pages per genre (ranks 0-49, 80-129, 200-249)."""
    hits = page_io.flatten_track_pages(_pages(spark, folder))
    return catalog.select_page_ranks(hits).select("page_id", "position", "rank", "query_genre")


def attach_lyrics(spark: SparkSession, folder: str) -> DataFrame:
    """Hits with the lowest lyrics_id matching their title and first artist."""
    hits = page_io.flatten_track_pages(_pages(spark, folder))
    return catalog.attach_lyrics(hits, _lyrics(spark, folder))


def unmatched_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """Hits that find no lyrics."""
    hits = page_io.flatten_track_pages(_pages(spark, folder))
    return catalog.unmatched_tracks(hits, _lyrics(spark, folder))


def song_rank_history(spark: SparkSession, folder: str) -> DataFrame:
    """Which song held each search rank, from when to when, over repeated fetches."""
    return catalog.song_rank_history(page_io.flatten_track_pages(_pages(spark, folder)))


def suggest_lyrics_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Lyrics for songs of the search pages and charts that the lyrics source spells differently."""
    names = ["track_name", "artist_name"]
    songs = page_io.flatten_track_pages(_pages(spark, folder)).select(*names)
    charts = read_table(spark, folder, "chart_tracks").select(*names)
    return matching.suggest_lyrics_matches(songs.unionByName(charts), _lyrics(spark, folder))


def strip_lyrics_header(spark: SparkSession, folder: str) -> DataFrame:
    """Lookup lyrics without their header line."""
    return _lyrics(spark, folder).select("lyrics_id", strip_header_line("lyrics").alias("lyrics"))


def collapse_lyrics_whitespace(spark: SparkSession, folder: str) -> DataFrame:
    """Header-stripped lookup lyrics with every whitespace run collapsed to one space."""
    return _lyrics(spark, folder).select("lyrics_id", catalog.clean_lyrics("lyrics").alias("lyrics"))


def catalog_match_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Per searched genre: pages, unreadable pages, hits, matched hits and the match rate."""
    return catalog.catalog_match_rate(_pages(spark, folder), _lyrics(spark, folder))


def page_fetch_history(spark: SparkSession, folder: str) -> DataFrame:
    """Per searched genre and page offset: how often it was fetched, how often unreadably, and when."""
    return page_io.page_fetch_history(_pages(spark, folder))


def lookup_key_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Ambiguous lookup keys: several lyrics rows for one trimmed, lowercased title and artist."""
    return catalog.lookup_key_collisions(_lyrics(spark, folder))


def run_collection(spark: SparkSession, pages: DataFrame, lyrics: DataFrame, out_dir: str) -> DataFrame:
    """The collection job: quarantine bad pages, record misses, write the song table.

    Writes ``malformed_pages`` (Parquet), ``unmatched_tracks`` (Parquet) and
    ``songs`` (header CSV) under ``out_dir``, overwriting, and returns the song table.
    """
    page_io.malformed_pages(pages).write.mode("overwrite").parquet(f"{out_dir}/malformed_pages")
    hits = page_io.flatten_track_pages(pages)
    catalog.unmatched_tracks(hits, lyrics).write.mode("overwrite").parquet(f"{out_dir}/unmatched_tracks")
    songs = materialize(catalog.assemble_song_catalog(pages, lyrics))
    csv_io.write_corpus_csv(songs, f"{out_dir}/songs")
    return songs


def assemble_song_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Run the collection job over the folder's tables into a fresh output folder."""
    out_dir = new_run_dir(spark, "collection")
    return run_collection(spark, _pages(spark, folder), _lyrics(spark, folder), out_dir)


def extend_corpus(merged: DataFrame, songs: DataFrame, path: str) -> DataFrame:
    """``merged`` with the collected ``songs`` it lacks, also written as header CSV to ``path``.

    Prints how many songs were added, and how many had no valid date. The others repeat a
    song that the corpus or the collection already has.
    """
    added = materialize(corpus.new_songs(merged, songs))
    extended = merged.select(*added.columns).unionByName(added)
    csv_io.write_corpus_csv(extended, path)
    undated = F.count_if(dates.release_year("release_date").isNull())
    total = songs.agg(F.count(F.lit(1)).alias("songs"), undated.alias("undated")).first()
    n_added = added.count()
    print(
        f"extended corpus: {path}\n{n_added} songs added, {total.undated} without a valid date, "
        f"{total.songs - total.undated - n_added} already held"
    )
    return extended


def refresh_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """The merged corpus extended with the songs newly collected from search pages."""
    songs = materialize(catalog.assemble_song_catalog(_pages(spark, folder), _lyrics(spark, folder)))
    return extend_corpus(merged_corpus(spark, folder), songs, new_run_dir(spark, "refresh") + "/corpus")


# ---------------------------------------------------------------- expected-result SQL (DuckDB), for tests


FLATTEN_TRACK_PAGES_SQL = f"""WITH {hits_cte()}
SELECT page_id, position, rank, query_genre, track_name, artist_name, release_date FROM hits"""

MALFORMED_PAGES_SQL = """SELECT page_id, query_genre, page_offset,
  CASE WHEN body IS NULL THEN 'null_body' WHEN NOT json_valid(body) THEN 'invalid_json' ELSE 'no_items' END AS reason
FROM search_pages
WHERE body IS NULL OR NOT json_valid(body) OR coalesce(json_type(body, '$.tracks.items'), '') <> 'ARRAY'"""

SELECT_PAGE_RANKS_SQL = f"""WITH {hits_cte()}
SELECT page_id, position, rank, query_genre FROM hits
WHERE rank BETWEEN 0 AND 49 OR rank BETWEEN 80 AND 129 OR rank BETWEEN 200 AND 249"""

ATTACH_LYRICS_SQL = f"""WITH {hits_cte()}, {candidates_cte()}
SELECT h.page_id, h.position, c.lyrics_id FROM hits h
JOIN candidates c ON {match_key('h.track_name')} = c.tk AND {match_key('h.artist_name')} = c.ak"""

UNMATCHED_TRACKS_SQL = f"""WITH {hits_cte()}, {candidates_cte()}
SELECT h.page_id, h.position, h.query_genre, h.track_name, h.artist_name FROM hits h
WHERE NOT EXISTS (SELECT 1 FROM candidates c
                  WHERE {match_key('h.track_name')} = c.tk AND {match_key('h.artist_name')} = c.ak)"""

STRIP_LYRICS_HEADER_SQL = r"""SELECT lyrics_id, regexp_replace(lyrics, '^[^\n]*\n+', '') AS lyrics FROM lyrics_lookup"""

COLLAPSE_WHITESPACE_SQL = (
    "SELECT lyrics_id, regexp_replace(regexp_replace(lyrics, '^[^\\n]*\\n+', ''), "
    f"'[{WS}]+', ' ', 'g') AS lyrics FROM lyrics_lookup"
)

CATALOG_MATCH_RATE_SQL = f"""WITH {hits_cte()}, {candidates_cte()},
matched AS (
  SELECT h.query_genre, count(*) AS hits, count(c.lyrics_id) AS matched FROM hits h
  LEFT JOIN candidates c ON {match_key('h.track_name')} = c.tk AND {match_key('h.artist_name')} = c.ak
  GROUP BY h.query_genre
),
pages AS (
  SELECT query_genre, count(*) AS pages,
         count(*) FILTER (WHERE body IS NULL OR NOT json_valid(body)
                          OR coalesce(json_type(body, '$.tracks.items'), '') <> 'ARRAY') AS bad_pages
  FROM search_pages GROUP BY query_genre
)
SELECT p.query_genre, p.pages, p.bad_pages, coalesce(m.hits, 0) AS hits, coalesce(m.matched, 0) AS matched,
       CASE WHEN coalesce(m.hits, 0) > 0 THEN m.matched / m.hits END AS match_rate
FROM pages p LEFT JOIN matched m USING (query_genre)"""

ASSEMBLE_SONG_CATALOG_SQL = f"""WITH {hits_cte()},
cand AS (
  SELECT {match_key('title')} AS tk, {match_key('artist')} AS ak, lyrics_id, lyrics,
         row_number() OVER (PARTITION BY {match_key('title')}, {match_key('artist')} ORDER BY lyrics_id) AS rn
  FROM lyrics_lookup WHERE lyrics IS NOT NULL
),
songs AS (
  SELECT h.query_genre AS genre, h.track_name, h.artist_name, h.release_date,
         regexp_replace(regexp_replace(c.lyrics, '^[^\\n]*\\n+', ''), '[{WS}]+', ' ', 'g') AS lyrics,
         h.rank, p.fetched_at, h.page_id, c.lyrics_id
  FROM hits h JOIN search_pages p USING (page_id)
  JOIN cand c ON c.rn = 1 AND {match_key('h.track_name')} = c.tk AND {match_key('h.artist_name')} = c.ak
  WHERE h.artist_name IS NOT NULL
    AND (h.rank BETWEEN 0 AND 49 OR h.rank BETWEEN 80 AND 129 OR h.rank BETWEEN 200 AND 249)
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY genre, track_name, artist_name
                               ORDER BY rank, fetched_at, page_id) AS k
  FROM songs
)
SELECT genre, track_name, artist_name, release_date, lyrics, rank, page_id, lyrics_id FROM ranked WHERE k = 1"""

LOOKUP_KEY_COLLISIONS_SQL = f"""SELECT {match_key('title')} AS title_key, {match_key('artist')} AS artist_key,
  count(*) AS n_rows, count(lyrics) AS n_with_lyrics, count(DISTINCT lyrics) AS n_distinct_lyrics,
  min(lyrics_id) FILTER (WHERE lyrics IS NOT NULL) AS chosen_lyrics_id
FROM lyrics_lookup GROUP BY ALL HAVING count(*) >= 2"""

PAGE_FETCH_HISTORY_SQL = """SELECT query_genre, page_offset, count(*) AS fetches,
  count(*) FILTER (WHERE body IS NULL OR NOT json_valid(body)
                   OR coalesce(json_type(body, '$.tracks.items'), '') <> 'ARRAY') AS bad_fetches,
  min(fetched_at) AS first_fetched, max(fetched_at) AS last_fetched,
  CAST(max(CASE WHEN body IS NOT NULL AND json_valid(body) AND json_type(body, '$.tracks.items') = 'ARRAY'
           THEN json_array_length(body, '$.tracks.items') END) AS BIGINT) AS max_hits
FROM search_pages GROUP BY query_genre, page_offset"""

REFRESH_CORPUS_SQL = f"""WITH {merged_corpus_cte()},
collected AS ({ASSEMBLE_SONG_CATALOG_SQL}),
fresh AS (
  SELECT {sanitized('artist_name')} AS artist_name, {sanitized('track_name')} AS track_name,
         {release_year('release_date')} AS release_date,
         CASE WHEN genre = 'retro' THEN 'country' ELSE genre END AS genre, {sanitized('lyrics')} AS lyrics, rank, page_id
  FROM collected WHERE {release_year('release_date')} IS NOT NULL
)
SELECT source, artist_name, track_name, release_date, genre, lyrics FROM merged
UNION ALL
SELECT 'collected', artist_name, track_name, release_date, genre, lyrics FROM (
  SELECT * FROM fresh f
  WHERE NOT EXISTS (SELECT 1 FROM merged m WHERE m.track_name = f.track_name AND m.artist_name = f.artist_name)
  QUALIFY row_number() OVER (PARTITION BY genre, track_name, artist_name ORDER BY rank, page_id) = 1
)"""


SONG_RANK_HISTORY_SQL = f"""WITH {hits_cte()},
ordered AS (
  SELECT h.*, p.fetched_at, row_number() OVER w AS nth,
         row_number() OVER (PARTITION BY h.query_genre, h.rank, h.track_name, h.artist_name ORDER BY p.fetched_at, h.page_id) AS nth_of_song
  FROM hits h JOIN search_pages p USING (page_id)
  WINDOW w AS (PARTITION BY h.query_genre, h.rank ORDER BY p.fetched_at, h.page_id)
),
periods AS (
  SELECT query_genre, rank, track_name, artist_name, min(nth) AS start, min(fetched_at) AS first_fetched_at,
         max(fetched_at) AS last_fetched_at, count(*) AS n_fetches
  FROM ordered GROUP BY query_genre, rank, track_name, artist_name, nth - nth_of_song
)
SELECT query_genre, rank, row_number() OVER (PARTITION BY query_genre, rank ORDER BY start) AS period, track_name, artist_name,
       first_fetched_at, last_fetched_at, n_fetches
FROM periods"""
