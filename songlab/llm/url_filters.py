"""Judge every page capture by the URL lists that were in force when it was fetched.

List entries come as dated changes. Each becomes an interval of validity that ends with the
entry's next change, and a capture meets only the entries valid at its own time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

OUTPUTS = ("blocked", "entry", "category", "listed_at")


def normal_address(url: Column) -> Column:
    """Host and path in lower case, without scheme, user, port, query, fragment or final slash."""
    bare = F.regexp_replace(F.lower(F.trim(url)), r"^(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?|[?#].*$", "")
    return F.regexp_replace(F.regexp_replace(bare, r"^([^/:]*):\d*", "$1"), r"/+$", "")


def covering_entries(address: Column) -> Column:
    """All entries that would cover an address: its host, the domains above, and each leading part of its path."""
    host, parts = F.split(F.substring_index(address, "/", 1), r"\."), F.split(address, "/")
    domains = F.transform(host, lambda _, i: F.array_join(F.slice(host, i + 1, F.size(host)), "."))
    paths = F.transform(parts, lambda _, i: F.array_join(F.slice(parts, 1, i + 1), "/"))
    return F.array_distinct(F.concat(domains, paths))


def validity_intervals(changes: DataFrame) -> DataFrame:
    """(entry, category, listed_at, until) from dated changes (entry, category, listed, changed_at).

    ``listed`` says whether the change puts the entry on the list or takes it off. ``until`` is the
    entry's next change, or null. Of changes at one time, taking off comes last and wins.
    """
    order = W.partitionBy("entry", "category").orderBy("changed_at", F.col("listed").desc())
    return (
        changes.filter("entry is not null and changed_at is not null and listed is not null")
        .select(normal_address(F.col("entry")).alias("entry"), "category", "listed", "changed_at")
        .withColumn("until", F.lead("changed_at").over(order))
        .filter("listed and (until is null or until > changed_at)")
        .select("entry", "category", F.col("changed_at").alias("listed_at"), "until")
    )


def judge_captures(captures: DataFrame, changes: DataFrame, url: str = "url", fetched_at: str = "fetched_at") -> DataFrame:
    """Add ``blocked`` and the ``entry``, its ``category`` and ``listed_at`` that block a capture.

    An entry covers its host or path and all below. Of several valid ones the longest decides, then
    the latest, then a hash of the category. Captures without a URL or time are not blocked. Repeated rows are
    judged alike. New columns replace input columns of the same names. Empty lists block nothing.
    """
    kept = captures.select(*[c for c in captures.columns if c.lower() not in OUTPUTS])
    seen = kept.select(F.col(url).alias("__url"), F.col(fetched_at).alias("__at")).distinct().dropna()
    keys = seen.select("__url", "__at", F.explode(covering_entries(normal_address(F.col("__url")))).alias("__covering"))
    valid = (F.col("__covering") == F.col("entry")) & (F.col("__at") >= F.col("listed_at"))
    valid &= F.col("until").isNull() | (F.col("__at") < F.col("until"))
    rank = F.struct(F.length("entry").alias("length"), "listed_at", (-F.xxhash64("category").cast("decimal(20,0)")).alias("tie"))
    verdicts = (
        keys.join(validity_intervals(changes), valid)
        .groupBy("__url", "__at")
        .agg(F.max_by(F.struct("entry", "category", "listed_at"), rank).alias("__by"))
    )
    same = (F.col(url) == F.col("__url")) & (F.col(fetched_at) == F.col("__at"))
    return kept.join(verdicts, same, "left").select(
        *[kept[c] for c in kept.columns], F.col("__by").isNotNull().alias("blocked"), "__by.entry", "__by.category", "__by.listed_at"
    )
