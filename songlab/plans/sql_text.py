"""Shared fragments of the expected-result SQL (DuckDB dialect) used to test the jobs.

The jobs themselves never run this SQL; tests run it in DuckDB over the same
tables and compare the results with the Spark output.
"""

from __future__ import annotations

from songlab.functions.text import english_stop_words

# Whitespace (Unicode White_Space plus U+001C-U+001F) as an RE2 class body.
WS = r"\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"


def normalized(col: str) -> str:
    """SQL for normalized text."""
    return f"trim(lower(regexp_replace({col}, '[^A-Za-z0-9_]+', ' ', 'g')))"


def tokens(col: str) -> str:
    """SQL for the token list of normalized text."""
    return f"list_filter(string_split({normalized(col)}, ' '), lambda t: t <> '')"


def stop_word_list() -> str:
    """SQL list literal of the English stop words."""
    quoted = ", ".join("'" + w.replace("'", "''") + "'" for w in english_stop_words())
    return f"[{quoted}]"


def kept_tokens(col: str) -> str:
    """SQL for tokens without stop words."""
    return f"list_filter({tokens(col)}, lambda t: NOT list_contains({stop_word_list()}, lower(t)))"


def release_year(col: str) -> str:
    """SQL for the release year of a raw date, or null."""
    padded = (
        f"CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN {col} "
        f"WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}') THEN {col} || '-01' "
        f"WHEN regexp_full_match({col}, '[0-9]{{4}}') THEN {col} || '-01-01' END"
    )
    year = f"year(try_strptime({padded}, '%Y-%m-%d'))"
    return f"CASE WHEN {year} BETWEEN 1678 AND 2261 THEN CAST({year} AS BIGINT) END"


def sanitized(col: str) -> str:
    """SQL replacing whitespace and comma runs with one space."""
    return f"regexp_replace({col}, '[{WS},]+', ' ', 'g')"


def merged_corpus_cte() -> str:
    """SQL CTE ``merged``: the merged corpus."""
    return f"""merged AS (
  SELECT song_id AS doc_id, 'base' AS source, {sanitized('artist_name')} AS artist_name,
         {sanitized('track_name')} AS track_name, CAST(release_date AS BIGINT) AS release_date,
         genre, {sanitized('lyrics')} AS lyrics
  FROM base_songs WHERE release_date IS NOT NULL
  UNION ALL
  SELECT collected_id, 'supplement', {sanitized('artist_name')}, {sanitized('track_name')},
         {release_year('release_date')},
         CASE WHEN genre = 'retro' THEN 'country' ELSE genre END, {sanitized('lyrics')}
  FROM supplement_songs WHERE {release_year('release_date')} IS NOT NULL
)"""


def split_cte() -> str:
    """SQL CTEs ``labelled``, ``train`` and ``test`` over the merged corpus."""
    bucket = "CAST(('0x' || substr(md5('42:' || CAST(doc_id AS VARCHAR)), 1, 8))::BIGINT % 100 AS INTEGER)"
    return f"""{merged_corpus_cte()},
labelled AS (
  SELECT *, {bucket} AS bucket FROM merged WHERE genre IS NOT NULL AND lyrics IS NOT NULL
),
train AS (SELECT * FROM labelled WHERE bucket < 80),
test AS (SELECT * FROM labelled WHERE bucket >= 80)"""


def hits_cte() -> str:
    """SQL CTEs down to ``hits``: one row per search hit of readable pages."""
    return """readable AS (
  SELECT page_id, query_genre, page_offset, body FROM search_pages
  WHERE body IS NOT NULL AND json_valid(body) AND json_type(body, '$.tracks.items') = 'ARRAY'
),
positions AS (
  SELECT page_id, query_genre, page_offset, body,
         unnest(range(CAST(json_array_length(body, '$.tracks.items') AS BIGINT))) AS position
  FROM readable
),
hits AS (
  SELECT page_id, CAST(position AS INTEGER) AS position, page_offset + position AS rank, query_genre,
         json_extract_string(body, '$.tracks.items[' || position || '].name') AS track_name,
         json_extract_string(body, '$.tracks.items[' || position || '].artists[0].name') AS artist_name,
         json_extract_string(body, '$.tracks.items[' || position || '].album.release_date') AS release_date
  FROM positions
)"""


def match_key(col: str) -> str:
    """SQL for the lookup key: edge whitespace trimmed, lowercased."""
    return f"lower(regexp_replace({col}, '^[{WS}]+|[{WS}]+$', '', 'g'))"


def candidates_cte() -> str:
    """SQL CTE ``candidates``: lowest lyrics_id per lookup key."""
    return f"""candidates AS (
  SELECT {match_key('title')} AS tk, {match_key('artist')} AS ak, min(lyrics_id) AS lyrics_id
  FROM lyrics_lookup WHERE lyrics IS NOT NULL GROUP BY ALL
)"""
