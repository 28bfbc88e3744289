"""Connected components of a table of links, by Spark joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from songlab.llm.common import written


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); a component's name is its smallest node.

    Alternates two steps until nothing changes (Kiveris et al., "Connected Components in MapReduce
    and Beyond"): every node hands its larger neighbours to the smallest one, then its smaller
    neighbours. The number of links never grows. Nodes without links are left out.
    """
    links = written(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = fingerprint(links)
    while True:
        both = links.union(links.select("b", "a"))
        larger = to_smallest(both).filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        smaller = to_smallest(larger)
        links = written(
            smaller.filter("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
            .union(smaller.select("a", F.col("least").alias("b")))
            .distinct(),
            "links",
        )
        before, state = state, fingerprint(links)
        if state == before:
            roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def to_smallest(links: DataFrame) -> DataFrame:
    """Links (a, b) with the smallest of a and all its neighbours."""
    smallest = links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
    return links.join(smallest, F.col("a") == F.col("node")).select("a", "b", F.least("a", "least").alias("least"))


def fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())
