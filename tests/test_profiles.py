"""Text profiles and sketches checked against exact values computed in Python."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import pytest

from songlab.functions.porter2 import stem
from songlab.functions.stopwords import ENGLISH_STOP_WORDS
from songlab.plans import corpus, serving
from songlab.plans.training import fitted_model
from songlab.operators.model import model_parts
from tests.conftest import folder

STOP = set(ENGLISH_STOP_WORDS)


def py_tokens(text):
    norm = re.sub(r"[^A-Za-z0-9_]+", " ", text).lower().strip()
    return [t for t in norm.split(" ") if t]


def py_terms(text):
    return [stem(t) for t in py_tokens(text) if t not in STOP]


@pytest.fixture(scope="module")
def merged(spark):
    return corpus.merged_corpus(spark, folder("sf0.01")).toPandas()


@pytest.fixture(scope="module")
def exact(merged):
    by_genre = defaultdict(Counter)
    docs = defaultdict(Counter)
    lengths = defaultdict(list)
    for genre, lyrics in zip(merged["genre"], merged["lyrics"]):
        if genre is None or lyrics is None:
            continue
        terms = py_terms(lyrics)
        by_genre[genre].update(terms)
        docs[genre].update(set(terms))
        lengths[genre].append(len(py_tokens(lyrics)))
    return by_genre, docs, lengths


def test_top_terms_by_genre(spark, exact):
    by_genre, docs, _ = exact
    got = corpus.top_terms_by_genre(spark, folder("sf0.01")).collect()
    for genre, counts in by_genre.items():
        expect = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:20]
        rows = sorted((r for r in got if r.genre == genre), key=lambda r: r.position)
        assert [(r.term, r.n) for r in rows] == expect
        assert all(r.n_docs == docs[genre][r.term] for r in rows)


def test_approx_distinct_terms_within_five_percent(spark, exact):
    by_genre, _, _ = exact
    got = {r.genre: r.approx_terms for r in corpus.approx_distinct_terms_by_genre(spark, folder("sf0.01")).collect()}
    assert set(got) == set(by_genre)
    for genre, counts in by_genre.items():
        assert abs(got[genre] - len(counts)) <= 0.05 * len(counts)


def test_approx_length_quantiles_rank_bound(spark, exact):
    _, _, lengths = exact
    got = {r.genre: r for r in corpus.approx_length_quantiles(spark, folder("sf0.01")).collect()}
    for genre, values in lengths.items():
        ordered = sorted(values)
        n = len(ordered)
        for q, value in ((0.5, got[genre].q50), (0.9, got[genre].q90), (0.99, got[genre].q99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(ordered) if v == value]
            assert ranks, (genre, q, value)
            assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9


def test_approx_top_terms_bounds(spark, merged):
    counts = Counter()
    for lyrics in merged["lyrics"]:
        if lyrics is not None:
            counts.update(py_terms(lyrics))
    ranked = sorted(counts.values(), reverse=True)
    f = ranked[min(99, len(ranked) - 1)]
    got = {r.term: r.approx_count for r in corpus.approx_top_terms(spark, folder("sf0.01")).collect()}
    assert len(got) <= 100
    for term, c in counts.items():
        if c > 1.01 * f:
            assert term in got
    for term, approx in got.items():
        assert counts[term] >= 0.99 * f
        assert abs(approx - counts[term]) <= 0.01 * counts[term]


def test_request_vocabulary_coverage(spark):
    vocab = set(model_parts(fitted_model(spark, folder("sf0.01"))).vocabulary)
    requests = serving.requests_table(spark, folder("sf0.01")).toPandas()
    got = {r.request_id: r for r in serving.request_vocabulary_coverage(spark, folder("sf0.01")).collect()}
    seen = set()
    for rid, lyrics in zip(requests["request_id"], requests["lyrics"]):
        if lyrics is None or not re.search(r"[^\s\x1c-\x1f]", lyrics) or rid in seen:
            continue
        seen.add(rid)
        terms = py_terms(lyrics)
        known = sum(1 for t in terms if t in vocab)
        assert (got[rid].n_terms, got[rid].n_known) == (len(terms), known)
    assert set(got) == seen


def test_unknown_request_terms(spark):
    vocab = set(model_parts(fitted_model(spark, folder("sf0.01"))).vocabulary)
    requests = serving.requests_table(spark, folder("sf0.01")).toPandas()
    occurrences, holders, seen = Counter(), Counter(), set()
    for rid, lyrics in zip(requests["request_id"], requests["lyrics"]):
        if lyrics is None or not re.search(r"[^\s\x1c-\x1f]", lyrics) or rid in seen:
            continue
        seen.add(rid)
        unknown = [t for t in py_terms(lyrics) if t not in vocab]
        occurrences.update(unknown)
        holders.update(set(unknown))
    expect = sorted(occurrences.items(), key=lambda kv: (-kv[1], kv[0]))[:100]
    got = serving.unknown_request_terms(spark, folder("sf0.01")).collect()
    assert [(r.term, r.occurrences) for r in got] == expect
    assert all(r.requests == holders[r.term] for r in got)
