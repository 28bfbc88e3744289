"""Corpus work: cleaning, relabelling, appending and profiling song tables.

The merged corpus is the base corpus (rows with a release year) appended to
the collected supplement (rows whose raw date parses), with the supplement's
'retro' label folded into 'country' and the text fields made safe for CSV.
All of it is narrow (no shuffle) until a caller groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from songlab.functions.dates import date_precision, release_year
from songlab.functions.text import sanitize_field
from songlab.session import materialize

SONG_COLUMNS = ("artist_name", "track_name", "release_date", "genre", "lyrics")
SANITIZED_COLUMNS = ("artist_name", "track_name", "lyrics")
GENRE_REMAP = {"retro": "country"}


def with_ordinal(df: DataFrame, order_cols: list[str], name: str = "ordinal") -> DataFrame:
    """Number rows 1..n in ``order_cols`` order without moving them to one task.

    Rows are range-partitioned and sorted on the order, numbered inside each
    partition, and offset by the sizes of the partitions before them (a table with
    one row per partition). ``order_cols`` must be a total order.
    """
    # The range boundaries come from a sample that differs between executions, so
    # each row's place is stored once; numbers and partition sizes both come from it.
    placed = materialize(
        df.repartitionByRange(*order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn("_place", F.monotonically_increasing_id())
    )
    # The upper bits of the id are the partition, the lower 33 the row inside it.
    located = placed.withColumn("_part", F.shiftright("_place", 33)).withColumn(
        "_local", F.col("_place").bitwiseAND(2**33 - 1) + 1
    )
    sizes = located.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset"),
    )
    # One row per partition: a broadcast of known, tiny size.
    return (
        located.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + F.col("_local")).cast("long"))
        .drop("_part", "_place", "_local", "_offset")
    )


def base_rows(base: DataFrame) -> DataFrame:
    """Base corpus rows as (doc_id, source, five song columns), release year as text."""
    return base.select(
        F.col("song_id").alias("doc_id"),
        F.lit("base").alias("source"),
        "artist_name",
        "track_name",
        F.col("release_date").cast("string").alias("release_date"),
        "genre",
        "lyrics",
    )


def supplement_rows(supplement: DataFrame) -> DataFrame:
    """Supplement rows as (doc_id, source, five song columns), raw date text."""
    return supplement.select(
        F.col("collected_id").alias("doc_id"),
        F.lit("supplement").alias("source"),
        "artist_name",
        "track_name",
        "release_date",
        "genre",
        "lyrics",
    )


def _appended(base: DataFrame, supplement: DataFrame) -> DataFrame:
    """All base and supplement rows; ``source_order`` puts the base first."""
    return base_rows(base).unionByName(supplement_rows(supplement)).withColumn(
        "source_order", F.when(F.col("source") == "base", 0).otherwise(1)
    )


def union_corpora(base: DataFrame, supplement: DataFrame) -> DataFrame:
    """All base rows then all supplement rows, unchanged, with a stable ordinal.

    The ordinal numbers base rows by song_id first, then supplement rows by
    collected_id. Duplicates are kept.
    """
    numbered = with_ordinal(_appended(base, supplement), ["source_order", "doc_id"])
    return numbered.select(
        "doc_id", "ordinal", "source", "artist_name", "track_name", "release_date", "genre", "lyrics"
    )


def dedup_keep_first(df: DataFrame, keys: list[str], order_col: str, keep: list[str]) -> DataFrame:
    """Keep the row with the lowest ``order_col`` per exact key (nulls compare equal).

    A min over a struct aggregates map-side first, so a hot key costs one row
    per map task in the shuffle rather than all of its rows.
    """
    first = F.min(F.struct(order_col, *keep))
    return df.groupBy(*keys).agg(first.alias("_first")).select(
        *keys, *[F.col(f"_first.{c}").alias(c) for c in keep]
    )


def dedup_songs_keep_first(base: DataFrame, supplement: DataFrame) -> DataFrame:
    """First row of each exact (track_name, artist_name) pair: base rows by song_id, then
    supplement rows by collected_id. Needs neither row numbers nor lyrics."""
    kept = dedup_keep_first(
        _appended(base, supplement), ["track_name", "artist_name"], "source_order", ["doc_id", "source", "genre"]
    )
    return kept.select("doc_id", "source", "track_name", "artist_name", "genre")


def base_corpus_projection(base: DataFrame) -> DataFrame:
    """The five song columns of base rows with a release year (and song_id)."""
    return base.filter(F.col("release_date").isNotNull()).select("song_id", *SONG_COLUMNS)


def parse_release_dates(supplement: DataFrame) -> DataFrame:
    """Raw release date and the year it gives (null when unreadable)."""
    return supplement.select(
        "collected_id", "release_date", release_year("release_date").alias("release_year")
    )


def invalid_release_dates(supplement: DataFrame) -> DataFrame:
    """Supplement rows whose release date is missing or unreadable."""
    return supplement.filter(release_year("release_date").isNull()).select(
        "collected_id", "release_date", "track_name", "artist_name"
    )


def remap_labels(c, mapping: dict[str, str] = GENRE_REMAP) -> F.Column:
    """Replace whole, case-sensitive label values by ``mapping``; other values stay."""
    out = F.col(c) if isinstance(c, str) else c
    expr = out
    for old, new in mapping.items():
        expr = F.when(out == old, F.lit(new)).otherwise(expr)
    return expr


def remap_genres(supplement: DataFrame) -> DataFrame:
    """Collected genre with 'retro' relabelled 'country'."""
    return supplement.select("collected_id", remap_labels("genre").alias("genre"))


def sanitize_fields(df: DataFrame, cols=SANITIZED_COLUMNS) -> DataFrame:
    """Whitespace and comma runs in ``cols`` become one space; no trim; null stays null."""
    return df.withColumns({c: sanitize_field(c) for c in cols})


def clean_supplement(supplement: DataFrame) -> DataFrame:
    """Supplement rows with a readable date: year as bigint, genre relabelled, unsanitized."""
    year = release_year("release_date")
    return supplement.filter(year.isNotNull()).select(
        F.col("collected_id").alias("doc_id"),
        F.lit("supplement").alias("source"),
        "artist_name",
        "track_name",
        year.alias("release_date"),
        remap_labels("genre").alias("genre"),
        "lyrics",
    )


def clean_base(base: DataFrame) -> DataFrame:
    """Base rows with a release year in the merged-corpus layout."""
    return base.filter(F.col("release_date").isNotNull()).select(
        F.col("song_id").alias("doc_id"),
        F.lit("base").alias("source"),
        "artist_name",
        "track_name",
        F.col("release_date").cast("long").alias("release_date"),
        "genre",
        "lyrics",
    )


def merge_song_corpora(base: DataFrame, supplement: DataFrame) -> DataFrame:
    """The merged, sanitized labelled corpus (no deduplication).

    Columns: doc_id, source, artist_name, track_name, release_date (bigint), genre, lyrics.
    """
    return sanitize_fields(clean_base(base).unionByName(clean_supplement(supplement)))


def new_songs(merged: DataFrame, songs: DataFrame) -> DataFrame:
    """Collected ``songs`` in the merged corpus's layout, without those it already holds.

    ``songs`` is the collected song table. Songs without a readable release date are left
    out; 'retro' becomes 'country' and text fields are sanitized. Of songs alike in genre,
    track and artist the one with the lowest rank stays, then the lowest page_id. A song
    is held already if any merged row has its track and artist, whatever the genre.
    """
    dated = sanitize_fields(
        songs.withColumns({"release_date": release_year("release_date"), "genre": remap_labels("genre")})
    ).filter(F.col("release_date").isNotNull())
    names = ["track_name", "artist_name"]
    unheld = dated.join(merged.select(*names).distinct(), names, "left_anti")
    return dedup_keep_first(unheld, ["genre", *names], "rank", ["page_id", "release_date", "lyrics"]).select(
        F.lit("collected").alias("source"), *SONG_COLUMNS
    )


def corpus_shape(merged: DataFrame) -> DataFrame:
    """Row and column counts of the base part, cleaned supplement, merged corpus and training input."""
    counts = merged.agg(
        F.count_if(F.col("source") == "base").alias("base"),
        F.count_if(F.col("source") == "supplement").alias("supplement"),
        F.count(F.lit(1)).alias("merged"),
    )
    shaped = counts.selectExpr(
        "stack(4, 'base', base, 5, 'supplement', supplement, 5, "
        "'merged', merged, 5, 'training_input', merged, 2) AS (table_name, n_rows, n_columns)"
    )
    return shaped.select(
        "table_name", F.col("n_rows").cast("long"), F.col("n_columns").cast("int")
    )


def genre_distribution(df: DataFrame, col: str = "genre") -> DataFrame:
    """Rows per exact label value, null as its own label."""
    return df.groupBy(col).agg(F.count(F.lit(1)).alias("n_rows"))


def distinct_genre_count(df: DataFrame, col: str = "genre") -> DataFrame:
    """Number of distinct label values, null counting as one."""
    return genre_distribution(df, col).agg(F.count(F.lit(1)).alias("n_genres"))


def top_genres(df: DataFrame, col: str = "genre", k: int = 10) -> DataFrame:
    """The ``k`` most frequent labels; ties by label ascending with null first."""
    top = genre_distribution(df, col).orderBy(F.desc("n_rows"), F.asc_nulls_first(col)).limit(k)
    # At most k rows reach this window.
    pos = F.row_number().over(Window.orderBy(F.desc("n_rows"), F.asc_nulls_first(col)))
    return top.select(pos.cast("int").alias("position"), col, "n_rows")


def release_date_precision_profile(supplement: DataFrame) -> DataFrame:
    """Rows per (genre, date precision), precision in null/day/month/year/invalid."""
    return (
        supplement.select("genre", date_precision("release_date").alias("precision"))
        .groupBy("genre", "precision")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def songs_per_decade_by_genre(merged: DataFrame) -> DataFrame:
    """Songs per (release decade, genre)."""
    decade = (F.floor(F.col("release_date") / 10) * 10).cast("long")
    return (
        merged.select(decade.alias("decade"), "genre")
        .groupBy("decade", "genre")
        .agg(F.count(F.lit(1)).alias("n_songs"))
    )


def genre_conflicts(merged: DataFrame) -> DataFrame:
    """Exact (track, artist) pairs labelled with two or more genres."""
    grouped = (
        merged.filter(F.col("track_name").isNotNull() & F.col("artist_name").isNotNull())
        .groupBy("track_name", "artist_name")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.collect_set("genre").alias("genres"))
    )
    return grouped.filter(F.size("genres") >= 2).select(
        "track_name", "artist_name", "n_rows", F.array_sort("genres").alias("genres")
    )


def artist_genre_spread(merged: DataFrame) -> DataFrame:
    """Artists labelled with two or more genres, with their song counts.

    collect_set holds at most the label domain per artist and merges map-side,
    so a hot artist is no heavier than any other.
    """
    grouped = (
        merged.filter(F.col("artist_name").isNotNull())
        .groupBy("artist_name")
        .agg(F.count(F.lit(1)).alias("n_songs"), F.collect_set("genre").alias("genres"))
    )
    return grouped.filter(F.size("genres") >= 2).select(
        "artist_name",
        "n_songs",
        F.size("genres").cast("int").alias("n_genres"),
        F.array_sort("genres").alias("genres"),
    )
