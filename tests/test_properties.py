"""Properties: idempotent cleaners, complete partitions of hits, normalized
distributions, and Python evaluation confined to the stemmer."""

from __future__ import annotations

import math
import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from songlab.functions import text
from songlab.operators import catalog, scoring
from songlab.plans import collection, corpus, serving
from songlab.plans.training import fitted_model
from songlab.sources import pages as page_io
from songlab.sources.tables import read_table
from tests.conftest import folder

# Random text with the separators and odd whitespace the corpus cleaners handle.
TEXT = st.text(
    alphabet=st.sampled_from(list("aZ9_ ,\t\n\r\x0b\x1c\x1f  　éü'!あり")),
    max_size=40,
)


@settings(max_examples=5, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=40))
def test_cleaners_are_idempotent(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    for fn in (text.collapse_whitespace, text.sanitize_field, text.normalize_text):
        once = df.select(fn("x").alias("x"))
        twice = once.select(fn("x").alias("x"))
        assert [r.x for r in once.collect()] == [r.x for r in twice.collect()]


def test_matched_and_unmatched_hits_partition_all_hits(spark):
    pages = read_table(spark, folder("sf0.01"), "search_pages")
    lyrics = read_table(spark, folder("sf0.01"), "lyrics_lookup")
    hits = page_io.flatten_track_pages(pages)
    keys = {(r.page_id, r.position) for r in hits.select("page_id", "position").collect()}
    matched = {(r.page_id, r.position) for r in catalog.attach_lyrics(hits, lyrics).collect()}
    unmatched = {(r.page_id, r.position) for r in catalog.unmatched_tracks(hits, lyrics).collect()}
    assert matched | unmatched == keys
    assert not matched & unmatched


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_request_probabilities_sum_to_one(spark, scale):
    if not os.path.isdir(folder(scale)):
        pytest.skip(f"no {scale} tables under TEST_DATA_DIR")
    rows = serving.predict_requests_batch(spark, folder(scale)).collect()
    ids = [r.request_id for r in rows]
    assert len(ids) == len(set(ids))
    assert rows
    for r in rows:
        assert math.isclose(sum(r.probabilities.values()), 1.0, rel_tol=1e-9)
        assert r.confidence == max(r.probabilities.values())


def _python_nodes(df) -> list[str]:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line.strip() for line in plan.splitlines() if "EvalPython" in line]


def test_only_the_stemmer_runs_python(spark):
    merged = corpus.merged_corpus(spark, folder("sf0.01"))
    assert _python_nodes(merged) == []
    assert _python_nodes(collection.flatten_track_pages(spark, folder("sf0.01"))) == []
    model = fitted_model(spark, folder("sf0.01"))
    requests = scoring.scorable_requests(serving.requests_table(spark, folder("sf0.01")))
    nodes = _python_nodes(scoring.predict_requests(model, requests))
    assert len(nodes) == 1 and "_stem_arrays" in nodes[0]


def test_blank_filter_keeps_punctuation_only(spark):
    # Made-up request texts: blank, whitespace variants, punctuation, emoji.
    values = ["", " ", " ", "\t\n", None, "?!", "\U0001f3b5", "la"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "request_id long, lyrics string")
    kept = {r.request_id for r in scoring.drop_blank_requests(df).collect()}
    assert kept == {5, 6, 7}
    assert scoring.blank_requests(df).count() == 5
    assert df.filter(F.col("lyrics").isNull()).count() == 1
