from __future__ import annotations

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_acts_on_what_the_one_before_kept(spark, tmp_path):
    rng = random.Random(8)
    prose = lambda n: " ".join("".join(rng.choices("abcdefghijklm", k=6)) for _ in range(n))
    item, texts = prose(30), [prose(80) for _ in range(60)]
    texts[10] = texts[11] = texts[12]
    texts[20] = "too short"
    texts[30] += " " + item
    folder = str(tmp_path)
    rows = [(i, t, "en", f"s{i % 2}", len(t)) for i, t in enumerate(texts)] + [(None, None, None, None, None)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")

    docs, left = spark.read.parquet(f"{folder}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, folder)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        left.append({r.doc_id for r in docs.collect()})
    assert left[0] == set(range(60)) - {20}
    assert left[1] == left[0] - {11, 12}
    assert left[2] == left[1] - {30}

    shards = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in shards} <= left[2] and len(shards) > len(left[2])
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, spark.createDataFrame([], SCHEMA), folder).count() == 0


def test_columns_of_the_input_come_back_unchanged(spark, tmp_path):
    """Columns that are named like an operator's own results."""
    rng = random.Random(9)
    own = {"kept": "mine", "size": -1, "boilerplate": None, "taken": 7.5, "component_id": 3, "name": "n", "key": 0}
    rows = [(i, " ".join("".join(rng.choices("abcdefghijklm", k=6)) for _ in range(50)), "en", "s", 350, *own.values()) for i in range(8)]
    kinds = "kept string, size long, boilerplate string, taken double, component_id int, name string, key int"
    spark.createDataFrame([(1, "words of a test " * 10)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame(rows, f"{SCHEMA}, {kinds}")
    for name, stage in corpus_pipeline.STAGES[:4]:
        result = stage(spark, docs, str(tmp_path))
        assert result.columns == docs.columns
        assert {tuple(r)[5:] for r in result.collect()} == {tuple(own.values())}, name
