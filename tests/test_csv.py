"""Header CSV keeps every field whole: quotes, commas, line breaks, edge spaces, 'NA'."""

from __future__ import annotations

import tempfile

from songlab.sources import csv as csv_io


def test_corpus_round_trip_edge_fields(spark):
    rows = [
        (1, "base", 'Earth, "Wind" & Fire', " edge ", 1999, "pop", "line one\nline two"),
        (2, "base", "NA", "", 2001, None, "plain"),
        (3, "supplement", None, "tab\there", None, "rock", "naïve café ありがとう"),
    ]
    df = spark.createDataFrame(rows, csv_io.CORPUS_SCHEMA)
    path = tempfile.mkdtemp(prefix="songlab-csv-") + "/corpus"
    csv_io.write_corpus_csv(df.repartition(3), path)
    back = sorted(csv_io.read_corpus_csv(spark, path).collect())
    expected = [tuple(None if v == "" else v for v in r) for r in rows]
    assert [tuple(r) for r in back] == expected


def test_sanitized_corpus_reads_the_same_without_multiline(spark):
    from songlab.plans.corpus import merged_corpus
    from tests.conftest import folder

    path = tempfile.mkdtemp(prefix="songlab-csv-") + "/merged"
    csv_io.write_corpus_csv(merged_corpus(spark, folder("sf0.01")), path)
    split = sorted(csv_io.read_corpus_csv(spark, path, multi_line=False).collect())
    whole = sorted(csv_io.read_corpus_csv(spark, path).collect())
    assert split == whole
