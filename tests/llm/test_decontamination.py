from __future__ import annotations

import random

import numpy as np

from songlab.llm import decontamination
from songlab.llm.decontamination import common_length, find_leaks, without_leaks

DOCS, ITEMS = "doc_id long, text string, doc string", "item_id long, text string, answer string"


def prose(rng: random.Random, n: int) -> list[str]:
    rare = ["".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(n)]
    return [rng.choice(("the", "of", "and", "to")) if rng.random() < 0.4 else w for w in rare]


def planted(rng: random.Random) -> tuple[list, list, set]:
    items = [prose(rng, n) for n in range(15, 100, 3)]
    docs, leaks = [], set()
    for i in range(300):
        words = prose(rng, rng.randint(20, 400))
        if i % 5 == 0:
            k, at = i // 5 % len(items), rng.randint(0, len(words))
            item = list(items[k])
            if i % 10 == 0:  # a paraphrase: every seventh word is another one
                item[3::7] = prose(rng, len(item[3::7]))
            words[at:at] = [w.upper() + "," for w in item]
            leaks.add((i, k))
        docs.append((i, " ".join(words), "clash"))
    return docs, [(k, " ".join(w), None) for k, w in enumerate(items)], leaks


def test_planted_items_are_found_and_nothing_else(spark, monkeypatch):
    docs, items, leaks = planted(random.Random(5))
    for at_a_time in (250, 10):
        monkeypatch.setattr(decontamination, "ITEMS_PER_PASS", at_a_time)
        found = find_leaks(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS)).collect()
        assert {(r.doc_id, r.item_id) for r in found} == leaks


def test_a_loose_paraphrase_needs_the_answer(spark):
    rng = random.Random(6)
    item = prose(rng, 30)
    loose = [w if i % 5 < 3 else f"new{i}" for i, w in enumerate(item)]
    answer = "seventeen elephants"
    texts = [" ".join([*loose, answer]), " ".join(loose)] + [" ".join(prose(rng, 60)) for _ in range(50)]
    found = find_leaks(
        spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], DOCS), spark.createDataFrame([(1, " ".join(item), answer)], ITEMS)
    )
    assert [r.doc_id for r in found.collect()] == [0]


def test_common_length_matches_the_plain_recurrence():
    rng = np.random.default_rng(1)
    for _ in range(200):
        a, b = rng.integers(0, 5, rng.integers(1, 30)), rng.integers(0, 5, rng.integers(0, 40))
        table = np.zeros((len(a) + 1, len(b) + 1), dtype=int)
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1, j + 1] = table[i, j] + 1 if x == y else max(table[i, j + 1], table[i + 1, j])
        assert common_length(a, b) == table[-1, -1]


def test_odd_rows(spark):
    item = " ".join(prose(random.Random(7), 20))
    docs = spark.createDataFrame([(None, None, None), (None, item, None), (1, "", None), (2, item, None), (2, item, None), (3, "of " * 90_000 + item, None)], DOCS)
    items = spark.createDataFrame([(1, item, None), (1, item, None), (None, None, None), (2, "", None)], ITEMS)
    assert sorted(r.doc_id or 0 for r in find_leaks(docs, items).select("doc_id", "doc").distinct().collect()) == [0, 2, 3]
    assert without_leaks(docs, items).count() == 2
    assert without_leaks(docs, items.limit(0)).count() == 6
    assert without_leaks(docs.limit(0), items).count() == 0
