"""Find the rows of a corpus that are one song, and reduce each song to one row with one genre.

Rows with the same text, or the same track and artist, are one song, and so are rows that a chain
of such matches connects. Texts and names are the nodes of a graph, and every row links its text
with its name. So any number of equal rows is a single link, and no two rows are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from songlab.functions.text import normalize_text
from songlab.operators.catalog import match_key
from songlab.session import materialize


def _node(kind: str, *parts: Column) -> Column:
    """A node's name: a digest of its parts. Each part's length keeps (ab, c) and (a, bc) apart."""
    sized = [F.concat(F.length(p).cast("string"), F.lit(" "), p) for p in parts]
    return F.unhex(F.md5(F.concat(F.lit(kind), *sized)))


def same_song_nodes(songs: DataFrame) -> DataFrame:
    """(doc_id, genre, text, name) of every row; a blank text or name is null and matches nothing."""
    text, track, artist = normalize_text("lyrics"), match_key("track_name"), match_key("artist_name")
    return songs.select(
        "doc_id",
        "genre",
        F.when(text != "", _node("text", text)).alias("text"),
        F.when((track != "") & (artist != ""), _node("name", track, artist)).alias("name"),
    )


def smallest_connected(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b): the smallest node that links lead to.

    Every node points its larger neighbours to the smallest one, then its smaller neighbours, until
    all point to their root. The rounds grow with the logarithm of the longest chain, and the table
    of links doesn't grow (Kiveris et al., "Connected Components in MapReduce and Beyond").
    """

    def pointed(pairs: DataFrame) -> DataFrame:
        """Pairs (node, other) with the smallest of the node and all its others."""
        least = pairs.groupBy("node").agg(F.min("other").alias("least"))
        return pairs.join(least, "node").select("node", "other", F.least("node", "least").alias("least"))

    def state(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "other").cast("decimal(20,0)"))).first())

    pairs = materialize(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")).filter("node <> other").distinct())
    before, now = None, state(pairs)
    while now != before:
        both = pairs.union(pairs.select(F.col("other").alias("node"), F.col("node").alias("other")))
        down = pointed(both).filter("other > node").select(F.col("other").alias("node"), F.col("least").alias("other")).distinct()
        up = pointed(down)
        pairs = materialize(
            up.select("node", F.col("least").alias("other"))
            .union(up.filter("other <> least").select(F.col("other").alias("node"), F.col("least").alias("other")))
            .distinct()
        )
        before, now = now, state(pairs)
    roots = pairs.select(F.col("other").alias("node"), F.col("other").alias("root")).distinct()
    return pairs.select("node", F.col("other").alias("root")).union(roots)


def resolve_song_versions(songs: DataFrame) -> DataFrame:
    """One row per song: song_id, n_rows, genre, genres, and the other columns of the row song_id.

    ``songs`` has doc_id, genre, artist_name, track_name and lyrics; rows without a genre or
    lyrics are left out. ``song_id`` is the song's lowest doc_id. ``genre`` is the one with most rows; of
    equals, the one whose lowest doc_id is lowest.
    """
    songs = songs.filter("genre is not null and lyrics is not null")
    # Equal rows are counted before anything is joined, so a text with very many copies is a few rows here.
    alone = F.when(F.col("text").isNull() & F.col("name").isNull(), F.col("doc_id"))
    rows = materialize(
        same_song_nodes(songs).groupBy("text", "name", "genre", alone.alias("alone"))
        .agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("first"))
    )
    roots = smallest_connected(rows.filter("text is not null and name is not null").select(F.col("text").alias("a"), F.col("name").alias("b")))
    own = F.coalesce("text", "name")
    per_genre = (
        rows.withColumn("own", own).join(roots, F.col("own") == F.col("node"), "left")
        .groupBy(F.coalesce("root", "own").alias("song"), "alone", "genre")
        .agg(F.sum("n").alias("n"), F.min("first").alias("first"))
    )
    resolved = per_genre.groupBy("song", "alone").agg(
        F.min("first").alias("song_id"),
        F.sum("n").alias("n_rows"),
        F.max(F.struct("n", (-F.col("first")).alias("early"), "genre"))["genre"].alias("genre"),
        F.sort_array(F.collect_list("genre")).alias("genres"),
    )
    kept = songs.withColumnRenamed("doc_id", "song_id").drop("genre")
    return resolved.select("song_id", "n_rows", "genre", "genres").join(kept, "song_id")
