"""Every job that has expected-result SQL returns exactly what DuckDB computes from it."""

from __future__ import annotations

import os

import pytest

from songlab.plans import collection, corpus, serving, training
from tests.conftest import assert_same_rows, duck_for, folder, rows_of_duck, rows_of_spark

CASES = {
    "flatten_track_pages": (collection.flatten_track_pages, collection.FLATTEN_TRACK_PAGES_SQL),
    "malformed_pages": (collection.malformed_pages, collection.MALFORMED_PAGES_SQL),
    "select_page_ranks": (collection.select_page_ranks, collection.SELECT_PAGE_RANKS_SQL),
    "attach_lyrics": (collection.attach_lyrics, collection.ATTACH_LYRICS_SQL),
    "unmatched_tracks": (collection.unmatched_tracks, collection.UNMATCHED_TRACKS_SQL),
    "strip_lyrics_header": (collection.strip_lyrics_header, collection.STRIP_LYRICS_HEADER_SQL),
    "collapse_whitespace": (collection.collapse_lyrics_whitespace, collection.COLLAPSE_WHITESPACE_SQL),
    "catalog_match_rate": (collection.catalog_match_rate, collection.CATALOG_MATCH_RATE_SQL),
    "assemble_song_catalog": (collection.assemble_song_catalog, collection.ASSEMBLE_SONG_CATALOG_SQL),
    "merge_song_corpora": (corpus.merge_song_corpora, corpus.MERGE_SONG_CORPORA_SQL),
    "union_corpora": (corpus.union_corpora, corpus.UNION_CORPORA_SQL),
    "dedup_songs_keep_first": (corpus.dedup_songs_keep_first, corpus.DEDUP_SONGS_KEEP_FIRST_SQL),
    "base_corpus_projection": (corpus.base_corpus_projection, corpus.BASE_CORPUS_PROJECTION_SQL),
    "parse_release_dates": (corpus.parse_release_dates, corpus.PARSE_RELEASE_DATES_SQL),
    "invalid_release_dates": (corpus.invalid_release_dates, corpus.INVALID_RELEASE_DATES_SQL),
    "remap_genres": (corpus.remap_genres, corpus.REMAP_GENRES_SQL),
    "sanitize_song_fields": (corpus.sanitize_song_fields, corpus.SANITIZE_SONG_FIELDS_SQL),
    "corpus_shape": (corpus.corpus_shape, corpus.CORPUS_SHAPE_SQL),
    "distinct_genre_count": (corpus.distinct_genre_count, corpus.DISTINCT_GENRE_COUNT_SQL),
    "genre_distribution": (corpus.genre_distribution, corpus.GENRE_DISTRIBUTION_SQL),
    "top_genres": (corpus.top_genres, corpus.TOP_GENRES_SQL),
    "release_date_precision_profile": (
        corpus.release_date_precision_profile,
        corpus.RELEASE_DATE_PRECISION_PROFILE_SQL,
    ),
    "songs_per_decade_by_genre": (corpus.songs_per_decade_by_genre, corpus.SONGS_PER_DECADE_BY_GENRE_SQL),
    "genre_conflicts": (corpus.genre_conflicts, corpus.GENRE_CONFLICTS_SQL),
    "artist_genre_spread": (corpus.artist_genre_spread, corpus.ARTIST_GENRE_SPREAD_SQL),
    "corpus_csv_round_trip": (corpus.corpus_csv_round_trip, corpus.CORPUS_CSV_ROUND_TRIP_SQL),
    "load_training_input": (corpus.load_training_input, corpus.LOAD_TRAINING_INPUT_SQL),
    "lyrics_length_by_genre": (corpus.lyrics_length_by_genre, corpus.LYRICS_LENGTH_BY_GENRE_SQL),
    "duplicate_lyrics_groups": (corpus.duplicate_lyrics_groups, corpus.DUPLICATE_LYRICS_GROUPS_SQL),
    "normalize_lyrics": (corpus.normalize_lyrics, corpus.NORMALIZE_LYRICS_SQL),
    "tokenize_lyrics": (corpus.tokenize_lyrics, corpus.TOKENIZE_LYRICS_SQL),
    "remove_stop_words": (corpus.remove_stop_words, corpus.REMOVE_STOP_WORDS_SQL),
    "split_train_test": (training.split_train_test, training.SPLIT_TRAIN_TEST_SQL),
    "assign_folds": (training.assign_folds, training.ASSIGN_FOLDS_SQL),
    "index_genres": (training.index_genres, training.INDEX_GENRES_SQL),
    "split_leakage": (training.split_leakage, training.SPLIT_LEAKAGE_SQL),
    "fit_naive_bayes": (training.fit_naive_bayes, training.FIT_NAIVE_BAYES_SQL),
    "drop_blank_requests": (serving.drop_blank_requests, serving.DROP_BLANK_REQUESTS_SQL),
    "request_volume_by_client": (serving.request_volume_by_client, serving.REQUEST_VOLUME_BY_CLIENT_SQL),
    "lookup_key_collisions": (collection.lookup_key_collisions, collection.LOOKUP_KEY_COLLISIONS_SQL),
    "request_arrival_delay": (serving.request_arrival_delay, serving.REQUEST_ARRIVAL_DELAY_SQL),
    "page_fetch_history": (collection.page_fetch_history, collection.PAGE_FETCH_HISTORY_SQL),
    "song_rank_history": (collection.song_rank_history, collection.SONG_RANK_HISTORY_SQL),
    "genre_phrases": (corpus.genre_phrases, corpus.GENRE_PHRASES_SQL),
    "refresh_corpus": (collection.refresh_corpus, collection.REFRESH_CORPUS_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_expected_sql(spark, name, scale):
    job, sql = CASES[name]
    path = folder(scale)
    if not os.path.isdir(path):
        pytest.skip(f"no {scale} tables under TEST_DATA_DIR")
    actual = rows_of_spark(job(spark, path))
    expected = rows_of_duck(duck_for(path), sql)
    assert_same_rows(actual, expected)
