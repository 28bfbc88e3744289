from __future__ import annotations

import random
import re
from itertools import combinations

import pytest

from songlab.llm import near_dedup
from songlab.llm.components import connected_components
from songlab.llm.near_dedup import near_duplicates, without_near_duplicates

SCHEMA = "doc_id long, text string, kept string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def components(links, nodes) -> dict:
    """The smallest node that links lead to, by plain union-find."""
    parent = {n: n for n in nodes}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return {n: root(n) for n in nodes}


def expected(texts: dict[int, str], size: int) -> dict:
    sets = {}
    for i, text in texts.items():
        w = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
        sets[i] = {tuple(w[j : j + size]) for j in range(max(1, len(w) - size + 1))} if w else set()
    links = [(a, b) for a, b in combinations(texts, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    of = components(links, texts)
    return {i: (len(sets[i]), of[i], of[i] == i) for i in texts}


def edited_copies(seed: int, groups: int, copies: int) -> dict[int, str]:
    rng, texts = random.Random(seed), {}
    for _ in range(groups):
        base = [rng.choice("abcdefgh") * rng.randint(1, 5) for _ in range(rng.randint(5, 120))]
        for _ in range(copies):
            words = [("É" + w if rng.random() < rng.choice((0, 0.02, 0.05, 0.1)) else w) for w in base]
            texts[len(texts)] = rng.choice((" ", "\n")).join(words).capitalize()
    return texts


@pytest.mark.parametrize("blocks", [(2_000, 1_000_000), (7, 400)])
def test_components_match_all_pairs(spark, monkeypatch, blocks):
    monkeypatch.setattr(near_dedup, "BLOCK_DOCUMENTS", blocks[0])
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", blocks[1])
    texts = edited_copies(3, groups=12, copies=20)
    found = near_duplicates(spark.createDataFrame([(i, t, None) for i, t in texts.items()], SCHEMA), size=4).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == expected(texts, 4)


def test_components_of_long_chains(spark):
    links = [(i, i + 1) for i in range(0, 60) if i != 30] + [(7, 7)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == components(links, range(61))


def test_odd_rows(spark):
    long = " ".join(map(str, range(30_000)))
    rows = [(None, long, None), (None, None, None), (4, "", None), (5, " \n", None), (6, long, None), (6, long, None), (7, "Hi", None), (8, "hi", None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = sorted((r.doc_id or 0, r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs).collect())
    assert found == [
        (0, 0, None, True), (0, 29_996, 6, False), (4, 0, 4, True), (5, 0, 5, True), (6, 29_996, 6, True), (6, 29_996, 6, True), (7, 1, 7, True), (8, 1, 7, False),
    ]
    assert sorted(r.doc_id for r in without_near_duplicates(docs.filter("doc_id > 0")).collect()) == [4, 5, 6, 7]
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_documents_without_an_id_are_compared_too(spark):
    text = lambda name, last: " ".join(f"{name}{i}" for i in range(200)) + f" {last}"
    rows = [(7, text("a", "x")), (None, text("a", "y")), (3, text("a", "z")), (None, text("b", "x")), (None, text("b", "y")), (None, text("c", "x"))]
    kept = without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text[0]) for r in kept) == [(0, "b"), (0, "c"), (3, "a")]
