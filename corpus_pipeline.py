"""Prepare a text corpus for training: filter, deduplicate, decontaminate, mix and shard it.

Each stage takes (spark, docs, folder) and returns the documents for the next one, which
reads them back from Parquet. ``folder`` holds the table of benchmark items.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from songlab.llm.common import written
from songlab.llm.decontamination import without_leaks
from songlab.llm.mixing import OUTPUTS, mix_sources, repeated
from songlab.llm.near_dedup import without_near_duplicates
from songlab.llm.quality import good_documents
from songlab.llm.sharding import shard_documents


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules, without the boilerplate lines of their source."""
    return good_documents(docs)


def keep_distinct(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every group of near-duplicates."""
    return without_near_duplicates(docs)


def keep_clean(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in which no benchmark item is found."""
    return without_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as a mix of the sources by target weights takes them."""
    # Columns named like the operator's results would be replaced, so they are renamed meanwhile.
    own = {c: f"own {c}" for c in docs.columns if c.lower() in OUTPUTS}
    mixed = repeated(mix_sources(docs.withColumnsRenamed(own)))
    return mixed.drop(*OUTPUTS).withColumnsRenamed({new: c for c, new in own.items()}).select(*docs.columns)


def shard(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with their shard and place along the curve."""
    return shard_documents(docs)


STAGES = [
    ("quality rules", keep_good),
    ("near-duplicates", keep_distinct),
    ("benchmark decontamination", keep_clean),
    ("source mix", mix),
    ("shards", shard),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents, each written before the next one starts."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
