"""Approximate matching of song names that another service spells a little differently.

Two names fit if their edit distance is at most a fifth of the longer one's length. Comparing all
names is avoided without losing a match: a name of length l that fits another is cut into more parts
than there can be edits, so one part is found unchanged in the other name, near its own place. The
parts are join keys, and the built-in edit distance confirms what meets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from songlab.operators.catalog import lyrics_ids_by_key, match_key
from songlab.session import materialize


def _most_edits(size: Column) -> Column:
    """The most edits between a name of this length and any that fits it."""
    return F.floor(size / 4).cast("int")


def _part_start(size: Column, part: Column) -> Column:
    """Where a part of a name of length ``size`` starts; the part after the last starts at its end."""
    return F.floor(size * part / (_most_edits(size) + 1)).cast("int")


def _key(size: Column, part: Column, text: Column) -> Column:
    return F.struct(size.alias("size"), part.alias("part"), text.alias("text"))


def part_keys(name: Column) -> Column:
    """The keys under which a name is filed: its length, and each part with its number."""
    size = F.length(name)

    def part(i: Column) -> Column:
        start = _part_start(size, i)
        return _key(size, i, name.substr(start + 1, _part_start(size, i + 1) - start))

    return F.transform(F.sequence(F.lit(0), _most_edits(size)), part)


def search_keys(name: Column) -> Column:
    """The keys by which all fitting names are found.

    Part i of a name has at most i edits before it, or at most as many after it as parts follow. So it
    lies within that distance of its own place, counted from the start or from the end.
    """
    own = F.length(name)

    def of_size(size: Column) -> Column:
        last = _most_edits(size)

        def of_part(i: Column) -> Column:
            start, length = _part_start(size, i), _part_start(size, i + 1) - _part_start(size, i)
            low = F.greatest(F.lit(0), start - i, start + own - size - (last - i))
            high = F.least(own - length, start + i, start + own - size + (last - i))
            places = F.when(low <= high, F.sequence(low, high)).otherwise(F.array().cast("array<int>"))
            return F.transform(places, lambda at: _key(size, i, name.substr(at + 1, length)))

        return F.flatten(F.transform(F.sequence(F.lit(0), last), of_part))

    sizes = F.sequence(F.ceil(own * 0.8 - 1e-9).cast("int"), F.floor(own * 1.25 + 1e-9).cast("int"))
    return F.array_distinct(F.flatten(F.transform(sizes, of_size)))


def fitting_distance(a: Column, b: Column) -> Column:
    """The edit distance of two names, or null if they don't fit."""
    distance = F.levenshtein(a, b)
    return F.when(5 * distance <= F.greatest(F.length(a), F.length(b)), distance)


def fitting_names(names: DataFrame, others: DataFrame) -> DataFrame:
    """(name, other, distance) for all names that fit, from two tables of distinct names."""
    searched = names.select("name", F.explode(search_keys(F.col("name"))).alias("key"))
    filed = others.select(F.col("name").alias("other"), F.explode(part_keys(F.col("name"))).alias("key"))
    return (
        searched.join(filed, "key")
        .select("name", "other")
        .distinct()
        .withColumn("distance", fitting_distance(F.col("name"), F.col("other")))
        .filter("distance is not null")
    )


def suggest_lyrics_matches(songs: DataFrame, lyrics: DataFrame) -> DataFrame:
    """The lookup row whose title and artist are closest to those of each song that has no exact match.

    ``songs`` has track_name and artist_name; those with a null are left out, and repeated ones count once.
    Both names must fit. The smallest sum of both distances decides, then the lowest lyrics_id.

    Artists are matched first, each once. Titles are then only compared under one artist, by the
    same parts, so that an artist with very many songs doesn't bring all of them together.
    """
    candidates = materialize(lyrics_ids_by_key(lyrics))
    wanted = materialize(
        songs.select(match_key("track_name").alias("track_name"), match_key("artist_name").alias("artist_name"))
        .dropna()
        .distinct()
        .join(
            candidates.select(F.col("title_key").alias("track_name"), F.col("artist_key").alias("artist_name")),
            ["track_name", "artist_name"], "left_anti",
        )
    )
    artists = fitting_names(
        wanted.select(F.col("artist_name").alias("name")).distinct(),
        candidates.select(F.col("artist_key").alias("name")).distinct(),
    ).select(F.col("name").alias("artist_name"), F.col("other").alias("artist_key"), F.col("distance").alias("artist_distance"))
    searched = wanted.join(artists, "artist_name").withColumn("key", F.explode(search_keys(F.col("track_name"))))
    filed = candidates.withColumn("key", F.explode(part_keys(F.col("title_key"))))
    distance = fitting_distance(F.col("track_name"), F.col("title_key")) + F.col("artist_distance")
    return (
        searched.join(filed, ["artist_key", "key"])
        .withColumn("distance", distance)
        .filter("distance is not null")
        .groupBy("track_name", "artist_name")
        .agg(F.min(F.struct("distance", "lyrics_id")).alias("best"))
        .select("track_name", "artist_name", "best.lyrics_id", "best.distance")
    )
