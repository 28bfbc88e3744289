"""The index search against a comparison of all pairs, and odd rows."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from songlab.llm import spelling
from songlab.llm.spelling import LETTERS, spelling_variants, vocabulary
from tests.conftest import folder


def one_error(a: str, b: str) -> bool:
    """Whether the words differ by exactly one inserted, deleted or replaced letter."""
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[same + (len(a) >= len(b)) :] == b[same + (len(b) >= len(a)) :]


def expected(counts: dict[str, int], times: int = 2) -> set[tuple]:
    """All results by comparing every word with those of a similar length."""
    rows = {}
    for word, n in counts.items():
        near = [w for w in counts if one_error(word, w)]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        form = best if best and counts[best] >= times * n else None
        rows[word] = (form, n, len(near), counts[form] if form else None)

    def root(word: str) -> str:
        return root(rows[word][0]) if rows[word][0] else word

    return {(word, form, root(word), n, near, form_n) for word, (form, n, near, form_n) in rows.items()}


def found(spark, counts) -> set[tuple]:
    rows = list(counts.items()) if isinstance(counts, dict) else counts
    return {tuple(r) for r in spelling_variants(spark.createDataFrame(rows, "word string, n long")).collect()}


def made_up_words(seed: int) -> dict[str, int]:
    """Words over few letters, so that many are near each other, with repeated letters and all lengths."""
    draw = random.Random(seed)
    words = {"".join(draw.choice("abcé") for _ in range(draw.randint(1, 9))) for _ in range(700)}
    return {w: draw.randint(1, 40) for w in words}


def test_matches_all_pairs(spark):
    counts = made_up_words(1)
    assert found(spark, counts) == expected(counts)


def test_large_groups_are_searched_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(spelling, "INDEX_WORDS", 7)
    counts = made_up_words(2)
    assert found(spark, counts) == expected(counts)


def test_forms_lead_to_a_root(spark):
    counts = {"colour": 100, "color": 40, "colr": 10, "clr": 3, "other": 5}
    assert found(spark, counts) == expected(counts)
    assert {(r[0], r[2]) for r in found(spark, counts)} == {
        ("colour", "colour"), ("color", "colour"), ("colr", "colour"), ("clr", "colour"), ("other", "other")
    }


def test_odd_words(spark):
    long = "a" * 5000
    rows = [("word", 2), ("word", 3), (None, 9), ("", 9), (long, 4), (long + "a", 9), ("word\U0001f3b5", None)]
    assert found(spark, rows) == {
        ("word", None, "word", 5, 1, None), (long, long + "a", long + "a", 4, 1, 9), (long + "a", None, long + "a", 9, 1, None),
        ("word\U0001f3b5", "word", "word", 0, 1, 5),
    }
    assert found(spark, []) == set()


def test_words_of_documents(spark):
    texts = spark.read.parquet(folder("sf0.001") + "/documents.parquet").select("doc_id", "text").union(
        spark.createDataFrame([(-1, None), (-2, ""), (-3, "ÉCOLE École école ÉCOLE"), (-3, "ÉCOLE École école ÉCOLE")], "doc_id long, text string")
    )
    counts = Counter()
    for row in texts.collect():
        lower = (row["text"] or "").translate({c: c + 32 for c in range(65, 91)})
        counts.update(LETTERS.findall(lower))
    wanted = {(w, n) for w, n in counts.items() if len(w) >= 5 and n >= 3}
    assert len(wanted) > 100
    assert {tuple(r) for r in vocabulary(texts.withColumn("word", F.lit("x"))).collect()} == wanted
