from __future__ import annotations

from itertools import product

import pytest
from pyspark.sql import functions as F

from songlab.llm.sharding import BITS, hilbert_index, log_cell, shard_documents, write_shards

SCHEMA = "doc_id long, source string, lang string, text string, slot string"


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 4), (3, 3), (4, 2)])
def test_the_curve_visits_every_cell_by_single_steps(spark, dimensions, bits):
    names = [f"x{i}" for i in range(dimensions)]
    cells = spark.createDataFrame(list(product(range(1 << bits), repeat=dimensions)), names)
    path = sorted((r[-1], r[:-1]) for r in cells.withColumn("at", hilbert_index([F.col(n) for n in names], bits)).collect())
    assert [at for at, _ in path] == list(range(1 << bits * dimensions))
    for (_, a), (_, b) in zip(path[:-1], path[1:], strict=True):
        assert sum(abs(x - y) for x, y in zip(a, b, strict=True)) == 1


def test_shards_are_even_and_their_slots_have_no_gaps(spark):
    rows = [(i, "hot" if i % 3 else f"s{i % 8}", "en", "word " * (i % 50), "clash") for i in range(1000)]
    shards: dict[int, list[int]] = {}
    for r in shard_documents(spark.createDataFrame(rows, SCHEMA)).collect():
        shards.setdefault(r.shard, []).append(r.slot)
    assert sorted(shards) == list(range(24))
    assert {len(s) for s in shards.values()} == {41, 42}
    assert all(sorted(s) == list(range(len(s))) for s in shards.values())


def test_files_of_a_shard_cover_few_sources(spark, tmp_path):
    rows = [(i, f"s{i % 16}", "en", "word " * (i % 64), None) for i in range(3000)]
    write_shards(shard_documents(spark.createDataFrame(rows, SCHEMA)), str(tmp_path / "shards"))
    covered = spark.read.parquet(str(tmp_path / "shards")).groupBy("shard").agg(F.countDistinct("source").alias("n"))
    assert covered.agg(F.avg("n")).first()[0] < 8


def test_very_long_texts_lie_apart_by_length(spark):
    lengths = [50_000, 100_000, 1_000_000, 100_000_000, 2**31 - 1]
    cells = [r[0] for r in spark.createDataFrame([(n,) for n in lengths], "n long").select(log_cell(F.col("n"))).collect()]
    assert cells == sorted(set(cells))
    assert cells[-1] < 1 << BITS


def test_files_hold_runs_of_slots(spark, tmp_path):
    rows = [(i, "a", "en", "word " * (i % 64), None) for i in range(3000)]
    merging = "spark.sql.adaptive.coalescePartitions.enabled"  # else Spark would merge these few rows into one task
    spark.conf.set(merging, "false")
    try:
        write_shards(shard_documents(spark.createDataFrame(rows, SCHEMA), shards=2), str(tmp_path / "shards"))
    finally:
        spark.conf.unset(merging)
    files = spark.read.parquet(str(tmp_path / "shards")).groupBy("shard", F.input_file_name().alias("file")).agg(
        F.min("slot").alias("first"), F.max("slot").alias("last"), F.count(F.lit(1)).alias("n")
    )
    found = files.collect()
    assert len(found) > 2
    assert all(f.last - f.first + 1 == f.n for f in found)


def test_odd_rows(spark):
    rows = [(None, None, None, None, None)] * 3 + [(1, "a", "en", "", None), (1, "a", "en", "x" * 200_000, None)]
    assert sorted((r.shard, r.slot) for r in shard_documents(spark.createDataFrame(rows, SCHEMA), shards=2).collect()) == [
        (0, 0), (0, 1), (0, 2), (1, 0), (1, 1),
    ]
    assert shard_documents(spark.createDataFrame([], SCHEMA)).count() == 0
