"""The closest songs against a comparison of all pairs."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from songlab.functions.text import normalize_text, text_terms
from songlab.plans import corpus
from tests.conftest import folder


def all_pairs(songs, most: int = 10) -> dict[tuple, tuple]:
    rows = songs.filter("lyrics is not null").select("doc_id", normalize_text("lyrics").alias("text"), text_terms("lyrics").alias("terms")).collect()
    first = {r.text: r for r in sorted(rows, key=lambda r: -r.doc_id) if r.terms}
    counts = {r.doc_id: Counter(r.terms) for r in first.values()}
    holders = Counter(t for c in counts.values() for t in c)
    vectors = {i: {t: n * math.log(len(counts) / holders[t]) for t, n in c.items()} for i, c in counts.items()}
    length = {i: math.sqrt(math.fsum(w * w for w in v.values())) for i, v in vectors.items()}
    found = {}
    for i, v in vectors.items():
        scores = []
        for j, u in vectors.items():
            product = math.fsum(w * u[t] for t, w in v.items() if t in u) if i != j else 0
            if product and round(product / (length[i] * length[j]), 9) > 0:
                scores.append((-round(product / (length[i] * length[j]), 9), j))
        found |= {(i, k): (j, pytest.approx(-s, abs=2e-9)) for k, (s, j) in enumerate(sorted(scores)[:most], 1)}
    return found


def found(df) -> dict[tuple, tuple]:
    return {(r.doc_id, r.position): (r.similar_doc_id, r.similarity) for r in df.collect()}


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_songs_of_the_merged_corpus(spark, scale):
    assert found(corpus.similar_songs(spark, folder(scale))) == all_pairs(corpus.merged_corpus(spark, folder(scale)))
