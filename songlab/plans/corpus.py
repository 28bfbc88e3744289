"""Corpus jobs: clean, merge and profile the base corpus and the collected supplement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from songlab.functions import text
from songlab.operators import corpus, profile, similarity, versions
from songlab.plans import sql_text as sql
from songlab.session import materialize, new_run_dir, spread
from songlab.sources import csv as csv_io
from songlab.sources.tables import read_table


def base_table(spark: SparkSession, folder: str) -> DataFrame:
    """The base corpus table of ``folder``."""
    return read_table(spark, folder, "base_songs")


def supplement_table(spark: SparkSession, folder: str) -> DataFrame:
    """The collected supplement table of ``folder``."""
    return read_table(spark, folder, "supplement_songs")


def merged_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """The merged corpus of the folder's base and supplement tables (lazy)."""
    return corpus.merge_song_corpora(base_table(spark, folder), supplement_table(spark, folder))


def run_merge(spark: SparkSession, base: DataFrame, supplement: DataFrame, out_dir: str) -> DataFrame:
    """The merge job.

    Writes the cleaned supplement (before sanitizing) and the merged corpus as
    header CSV, and the supplement rows with unreadable dates as Parquet, all
    under ``out_dir``; prints the table shapes; returns the merged corpus.
    """
    csv_io.write_corpus_csv(corpus.clean_supplement(supplement), f"{out_dir}/supplement_clean")
    invalid = corpus.invalid_release_dates(supplement)
    invalid.write.mode("overwrite").parquet(f"{out_dir}/invalid_release_dates")
    # Not checkpointed: the merge is narrow, and the shape counts below read
    # only the date and genre columns, so recomputing beats rewriting the corpus.
    merged = corpus.merge_song_corpora(base, supplement)
    csv_io.write_corpus_csv(merged, f"{out_dir}/merged")
    for row in corpus.corpus_shape(merged).collect():
        print(f"{row.table_name}: {row.n_rows} rows x {row.n_columns} columns")
    return merged


def merge_song_corpora(spark: SparkSession, folder: str) -> DataFrame:
    """Run the merge job over the folder's tables into a fresh output folder."""
    out_dir = new_run_dir(spark, "merge")
    return run_merge(spark, base_table(spark, folder), supplement_table(spark, folder), out_dir)


def union_corpora(spark: SparkSession, folder: str) -> DataFrame:
    """Base rows then supplement rows, unchanged, numbered by a stable ordinal."""
    return corpus.union_corpora(base_table(spark, folder), supplement_table(spark, folder))


def dedup_songs_keep_first(spark: SparkSession, folder: str) -> DataFrame:
    """The first row of each exact track and artist pair, base corpus first."""
    return corpus.dedup_songs_keep_first(base_table(spark, folder), supplement_table(spark, folder))


def base_corpus_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Base corpus narrowed to the song columns, rows without a release year dropped."""
    return corpus.base_corpus_projection(base_table(spark, folder))


def parse_release_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Each collected song's raw release date and the year it gives, or null."""
    return corpus.parse_release_dates(supplement_table(spark, folder))


def invalid_release_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Collected songs whose release date is missing or unreadable, to be fixed at the source."""
    return corpus.invalid_release_dates(supplement_table(spark, folder))


def remap_genres(spark: SparkSession, folder: str) -> DataFrame:
    """Collected genre with 'retro' relabelled 'country'."""
    return corpus.remap_genres(supplement_table(spark, folder))


def sanitize_song_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Base corpus text fields with whitespace and comma runs turned into single spaces."""
    base = base_table(spark, folder).select("song_id", "artist_name", "track_name", "lyrics")
    return corpus.sanitize_fields(base)


def corpus_shape(spark: SparkSession, folder: str) -> DataFrame:
    """Row and column counts of the corpus parts and the training input."""
    return corpus.corpus_shape(merged_corpus(spark, folder))


def distinct_genre_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of distinct genre labels in the merged corpus (null counts as one)."""
    return corpus.distinct_genre_count(merged_corpus(spark, folder))


def genre_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Merged-corpus rows per genre label."""
    return corpus.genre_distribution(merged_corpus(spark, folder))


def top_genres(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most frequent genre labels of the merged corpus."""
    return corpus.top_genres(merged_corpus(spark, folder))


def release_date_precision_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Collected rows per genre and release-date precision (day, month, year, invalid, null)."""
    return corpus.release_date_precision_profile(supplement_table(spark, folder))


def songs_per_decade_by_genre(spark: SparkSession, folder: str) -> DataFrame:
    """Merged-corpus songs per release decade and genre."""
    return corpus.songs_per_decade_by_genre(merged_corpus(spark, folder))


def genre_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Exact (track, artist) pairs labelled with more than one genre."""
    return corpus.genre_conflicts(merged_corpus(spark, folder))


def artist_genre_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Artists labelled with several genres, with song counts."""
    return corpus.artist_genre_spread(merged_corpus(spark, folder))


def resolve_song_versions(spark: SparkSession, folder: str) -> DataFrame:
    """One row per song of the merged corpus, however often it occurs, also written as CSV for training."""
    resolved = materialize(versions.resolve_song_versions(merged_corpus(spark, folder)))
    path = new_run_dir(spark, "song_versions") + "/songs"
    csv_io.write_corpus_csv(resolved.withColumnRenamed("song_id", "doc_id").select(*csv_io.CORPUS_SCHEMA.names), path)
    print(f"songs: {path}")
    return resolved.select("song_id", "n_rows", "genre", "genres", "artist_name", "track_name", "release_date", "lyrics")


def similar_songs(spark: SparkSession, folder: str) -> DataFrame:
    """For every song of the merged corpus, the ten others whose words are most alike."""
    return similarity.similar_songs(merged_corpus(spark, folder))


def corpus_csv_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the merged corpus as header CSV and read it back with its declared types."""
    path = new_run_dir(spark, "corpus_csv") + "/merged"
    csv_io.write_corpus_csv(merged_corpus(spark, folder), path)
    return csv_io.read_corpus_csv(spark, path)


def load_training_input(spark: SparkSession, folder: str) -> DataFrame:
    """Merged corpus read back from its CSV: doc_id, genre and normalized lyrics."""
    path = new_run_dir(spark, "training_input") + "/merged"
    csv_io.write_corpus_csv(merged_corpus(spark, folder), path)
    back = csv_io.read_corpus_csv(spark, path)
    return back.select("doc_id", "genre", text.normalize_text("lyrics").alias("lyrics"))


def lyrics_length_by_genre(spark: SparkSession, folder: str) -> DataFrame:
    """Token-length statistics of lyrics per genre."""
    return profile.lyrics_length_by_genre(merged_corpus(spark, folder))


def top_terms_by_genre(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty most frequent classifier terms of each genre."""
    return profile.top_terms_by_genre(merged_corpus(spark, folder))


def genre_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty two-word phrases most typical of each genre."""
    return profile.genre_phrases(merged_corpus(spark, folder))


def duplicate_lyrics_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of songs with identical normalized lyrics and the genres they carry."""
    return profile.duplicate_lyrics_groups(merged_corpus(spark, folder))


def approx_distinct_terms_by_genre(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of distinct classifier terms per genre."""
    return profile.approx_distinct_terms_by_genre(merged_corpus(spark, folder))


def approx_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile lyric length per genre."""
    return profile.approx_length_quantiles(merged_corpus(spark, folder))


def approx_top_terms(spark: SparkSession, folder: str) -> DataFrame:
    """The hundred most frequent classifier terms of the merged corpus."""
    return profile.approx_top_terms(merged_corpus(spark, folder))


# ------------------------------------------------------- text stages over the base corpus


def normalize_lyrics(spark: SparkSession, folder: str) -> DataFrame:
    """Base corpus lyrics reduced to lowercase ASCII words separated by single spaces."""
    return base_table(spark, folder).select("song_id", text.normalize_text("lyrics").alias("lyrics"))


def tokenize_lyrics(spark: SparkSession, folder: str) -> DataFrame:
    """Base corpus lyrics as ordered token lists."""
    return base_table(spark, folder).select("song_id", text.text_tokens("lyrics").alias("tokens"))


def remove_stop_words(spark: SparkSession, folder: str) -> DataFrame:
    """Base corpus tokens without English stop words."""
    tokens = text.remove_stop_words(text.text_tokens("lyrics"))
    return base_table(spark, folder).select("song_id", tokens.alias("tokens"))


def stem_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Base corpus classifier terms: tokens without stop words, stemmed."""
    return spread(base_table(spark, folder)).select("song_id", text.text_terms("lyrics").alias("terms"))


def join_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Base corpus classifier terms joined into one string per song."""
    joined = text.join_terms(text.text_terms("lyrics"))
    return spread(base_table(spark, folder)).select("song_id", joined.alias("text"))


# ---------------------------------------------------------------- expected-result SQL (DuckDB), for tests

MERGE_SONG_CORPORA_SQL = f"WITH {sql.merged_corpus_cte()} SELECT * FROM merged"

UNION_CORPORA_SQL = """WITH u AS (
  SELECT song_id AS doc_id, 0 AS o, 'base' AS source, artist_name, track_name,
         CAST(release_date AS VARCHAR) AS release_date, genre, lyrics FROM base_songs
  UNION ALL
  SELECT collected_id, 1, 'supplement', artist_name, track_name, release_date, genre, lyrics
  FROM supplement_songs
)
SELECT doc_id, row_number() OVER (ORDER BY o, doc_id) AS ordinal, source, artist_name, track_name,
       release_date, genre, lyrics FROM u"""

DEDUP_SONGS_KEEP_FIRST_SQL = f"""WITH o AS ({UNION_CORPORA_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY track_name, artist_name ORDER BY ordinal) AS k FROM o)
SELECT doc_id, source, track_name, artist_name, genre FROM r WHERE k = 1"""

BASE_CORPUS_PROJECTION_SQL = """SELECT song_id, artist_name, track_name, release_date, genre, lyrics
FROM base_songs WHERE release_date IS NOT NULL"""

PARSE_RELEASE_DATES_SQL = (
    f"SELECT collected_id, release_date, {sql.release_year('release_date')} AS release_year FROM supplement_songs"
)

INVALID_RELEASE_DATES_SQL = f"""SELECT collected_id, release_date, track_name, artist_name FROM supplement_songs
WHERE {sql.release_year('release_date')} IS NULL"""

REMAP_GENRES_SQL = """SELECT collected_id, CASE WHEN genre = 'retro' THEN 'country' ELSE genre END AS genre
FROM supplement_songs"""

SANITIZE_SONG_FIELDS_SQL = f"""SELECT song_id, {sql.sanitized('artist_name')} AS artist_name,
  {sql.sanitized('track_name')} AS track_name, {sql.sanitized('lyrics')} AS lyrics FROM base_songs"""

CORPUS_SHAPE_SQL = f"""WITH {sql.merged_corpus_cte()},
c AS (SELECT count(*) FILTER (WHERE source = 'base') AS b, count(*) FILTER (WHERE source = 'supplement') AS s,
             count(*) AS m FROM merged)
SELECT 'base' AS table_name, b AS n_rows, 5 AS n_columns FROM c
UNION ALL SELECT 'supplement', s, 5 FROM c
UNION ALL SELECT 'merged', m, 5 FROM c
UNION ALL SELECT 'training_input', m, 2 FROM c"""

DISTINCT_GENRE_COUNT_SQL = f"""WITH {sql.merged_corpus_cte()}
SELECT count(*) AS n_genres FROM (SELECT DISTINCT genre FROM merged)"""

GENRE_DISTRIBUTION_SQL = f"""WITH {sql.merged_corpus_cte()}
SELECT genre, count(*) AS n_rows FROM merged GROUP BY genre"""

TOP_GENRES_SQL = f"""WITH {sql.merged_corpus_cte()},
d AS (SELECT genre, count(*) AS n_rows FROM merged GROUP BY genre)
SELECT CAST(row_number() OVER (ORDER BY n_rows DESC, genre ASC NULLS FIRST) AS INTEGER) AS position,
       genre, n_rows
FROM d ORDER BY n_rows DESC, genre ASC NULLS FIRST LIMIT 10"""

RELEASE_DATE_PRECISION_PROFILE_SQL = f"""SELECT genre,
  CASE WHEN release_date IS NULL THEN 'null'
       WHEN {sql.release_year('release_date')} IS NULL THEN 'invalid'
       WHEN length(release_date) = 10 THEN 'day'
       WHEN length(release_date) = 7 THEN 'month'
       ELSE 'year' END AS precision,
  count(*) AS n_rows
FROM supplement_songs GROUP BY ALL"""

SONGS_PER_DECADE_BY_GENRE_SQL = f"""WITH {sql.merged_corpus_cte()}
SELECT CAST(floor(release_date / 10) * 10 AS BIGINT) AS decade, genre, count(*) AS n_songs
FROM merged GROUP BY ALL"""

GENRE_CONFLICTS_SQL = f"""WITH {sql.merged_corpus_cte()}
SELECT track_name, artist_name, count(*) AS n_rows, list_sort(list_distinct(list(genre))) AS genres
FROM merged WHERE track_name IS NOT NULL AND artist_name IS NOT NULL
GROUP BY track_name, artist_name HAVING count(DISTINCT genre) >= 2"""

ARTIST_GENRE_SPREAD_SQL = f"""WITH {sql.merged_corpus_cte()}
SELECT artist_name, count(*) AS n_songs, CAST(count(DISTINCT genre) AS INTEGER) AS n_genres,
       list_sort(list_distinct(list(genre))) AS genres
FROM merged WHERE artist_name IS NOT NULL GROUP BY artist_name HAVING count(DISTINCT genre) >= 2"""

CORPUS_CSV_ROUND_TRIP_SQL = f"""WITH {sql.merged_corpus_cte()}
SELECT doc_id, source, nullif(artist_name, '') AS artist_name, nullif(track_name, '') AS track_name,
       release_date, nullif(genre, '') AS genre, nullif(lyrics, '') AS lyrics FROM merged"""

LOAD_TRAINING_INPUT_SQL = f"""WITH {sql.merged_corpus_cte()}
SELECT doc_id, nullif(genre, '') AS genre, {sql.normalized("nullif(lyrics, '')")} AS lyrics FROM merged"""

LYRICS_LENGTH_BY_GENRE_SQL = f"""WITH {sql.merged_corpus_cte()},
n AS (SELECT genre, CASE WHEN lyrics IS NOT NULL THEN len({sql.tokens('lyrics')}) END AS n FROM merged)
SELECT genre, count(*) AS n_docs, count(*) FILTER (WHERE n IS NULL) AS n_null,
       CAST(sum(n) AS BIGINT) AS total_tokens, CAST(min(n) AS BIGINT) AS min_tokens,
       CAST(max(n) AS BIGINT) AS max_tokens, avg(n) AS mean_tokens
FROM n GROUP BY genre"""

DUPLICATE_LYRICS_GROUPS_SQL = f"""WITH {sql.merged_corpus_cte()},
k AS (SELECT doc_id, genre, {sql.normalized('lyrics')} AS t FROM merged)
SELECT min(doc_id) AS first_doc_id, count(*) AS n_docs,
       CAST(count(DISTINCT genre) AS INTEGER) AS n_genres,
       list_sort(list_distinct(list(genre) FILTER (WHERE genre IS NOT NULL))) AS genres
FROM k WHERE t IS NOT NULL AND t <> '' GROUP BY t HAVING count(*) >= 2"""

NORMALIZE_LYRICS_SQL = f"SELECT song_id, {sql.normalized('lyrics')} AS lyrics FROM base_songs"

TOKENIZE_LYRICS_SQL = f"SELECT song_id, {sql.tokens('lyrics')} AS tokens FROM base_songs"

REMOVE_STOP_WORDS_SQL = f"SELECT song_id, {sql.kept_tokens('lyrics')} AS tokens FROM base_songs"


GENRE_PHRASES_SQL = f"""WITH {sql.merged_corpus_cte()},
songs AS (SELECT doc_id, genre, {sql.tokens('lyrics')} AS w FROM merged WHERE genre IS NOT NULL AND lyrics IS NOT NULL),
totals AS (SELECT genre, count(*)::DOUBLE AS g, sum(count(*)) OVER ()::DOUBLE AS n FROM songs GROUP BY genre),
held AS (
  SELECT genre, unnest(list_distinct(list_transform(range(1, len(w)), lambda i: w[i] || ' ' || w[i + 1]))) AS phrase FROM songs
),
counts AS (SELECT genre, phrase, count(*)::DOUBLE AS a, sum(count(*)) OVER (PARTITION BY phrase)::DOUBLE AS p FROM held GROUP BY genre, phrase),
cells AS (SELECT *, p - a AS b, g - a AS c, n - g - p + a AS d FROM counts JOIN totals USING (genre)),
scored AS (
  SELECT genre, phrase, CAST(a AS BIGINT) AS n_songs, round(2 * (
    a * ln(a * n / (g * p)) + CASE WHEN b > 0 THEN b * ln(b * n / ((n - g) * p)) ELSE 0 END
    + CASE WHEN c > 0 THEN c * ln(c * n / (g * (n - p))) ELSE 0 END
    + CASE WHEN d > 0 THEN d * ln(d * n / ((n - g) * (n - p))) ELSE 0 END), 6) AS score
  FROM cells WHERE a * (n - g) > b * g
)
SELECT genre, CAST(row_number() OVER w AS INTEGER) AS position, phrase, n_songs, score FROM scored
WINDOW w AS (PARTITION BY genre ORDER BY score DESC, phrase) QUALIFY position <= 20"""
