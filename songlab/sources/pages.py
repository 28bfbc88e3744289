"""Stored track-search responses: parse, flatten, quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def parse_pages(pages: DataFrame, body_col: str = "body") -> DataFrame:
    """Add ``parsed`` (the part of the page that the collector reads) and ``reason`` (null for a readable page).

    ``reason`` is 'null_body', 'invalid_json' or 'no_items' (valid JSON without
    an array at tracks.items). An empty items array is a readable page, and an
    item that is no object is a hit without fields.
    """
    # The parser ignores text after a value. In brackets, a body must be an array of one value; as a
    # field, it must not close the brackets itself.
    wrapped = F.try_parse_json(F.concat(F.lit("["), F.col(body_col), F.lit("]")))
    field = F.try_parse_json(F.concat(F.lit('{"b":'), F.col(body_col), F.lit("}")))
    hit = lambda v: F.struct(
        F.try_variant_get(v, "$.name", "string").alias("name"),
        F.transform(
            F.try_variant_get(v, "$.artists", "array<variant>"),
            lambda a: F.struct(F.try_variant_get(a, "$.name", "string").alias("name")),
        ).alias("artists"),
        F.struct(F.try_variant_get(v, "$.album.release_date", "string").alias("release_date")).alias("album"),
    )
    items = F.transform(F.try_variant_get(wrapped, "$[0].tracks.items", "array<variant>"), hit)
    values = F.size(F.try_variant_get(wrapped, "$", "array<variant>"))
    with_page = pages.withColumns(
        {"parsed": F.struct(F.struct(items.alias("items")).alias("tracks")), "reason": F.coalesce((values == 1) & field.isNotNull(), F.lit(False))}
    )
    reason = (
        F.when(F.col(body_col).isNull(), "null_body")
        .when(~F.col("reason"), "invalid_json")
        .when(F.col("parsed.tracks.items").isNull(), "no_items")
    )
    return with_page.withColumn("reason", reason)


def flatten_track_pages(pages: DataFrame, body_col: str = "body") -> DataFrame:
    """One row per search hit of every readable page.

    Columns: page_id, position (0-based in items), rank (page_offset + position),
    query_genre, track_name, artist_name (first artist, null if none),
    release_date (raw album text), fetched_at. A narrow operator: no shuffle.
    """
    parsed = parse_pages(pages, body_col).filter(F.col("reason").isNull())
    hits = parsed.select(
        "page_id",
        "query_genre",
        "page_offset",
        "fetched_at",
        F.posexplode("parsed.tracks.items").alias("position", "hit"),
    )
    return hits.select(
        "page_id",
        F.col("position").cast("int").alias("position"),
        (F.col("page_offset").cast("long") + F.col("position")).alias("rank"),
        "query_genre",
        F.col("hit.name").alias("track_name"),
        F.get(F.col("hit.artists"), 0)["name"].alias("artist_name"),
        F.col("hit.album.release_date").alias("release_date"),
        "fetched_at",
    )


def malformed_pages(pages: DataFrame, body_col: str = "body") -> DataFrame:
    """Pages that cannot be read as a page of hits, with the reason."""
    return (
        parse_pages(pages, body_col)
        .filter(F.col("reason").isNotNull())
        .select("page_id", "query_genre", "page_offset", "reason")
    )


def page_fetch_history(pages: DataFrame, body_col: str = "body") -> DataFrame:
    """Per searched genre and page offset: fetches, unreadable fetches, first and
    last fetch time, and the most hits any fetch returned (repeated fetches of a
    page may differ)."""
    parsed = parse_pages(pages, body_col)
    hits = F.when(F.col("reason").isNull(), F.size("parsed.tracks.items"))
    return parsed.groupBy("query_genre", "page_offset").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count_if(F.col("reason").isNotNull()).alias("bad_fetches"),
        F.min("fetched_at").alias("first_fetched"),
        F.max("fetched_at").alias("last_fetched"),
        F.max(hits).cast("long").alias("max_hits"),
    )
