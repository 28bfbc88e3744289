"""Column functions on small hand-made rows, including odd whitespace and nulls."""

from __future__ import annotations

import re
import tracemalloc

import pyarrow as pa
import pytest
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import functions as F

from songlab.functions import text
from songlab.functions.dates import date_precision, release_year
from songlab.functions.porter2 import stem
from songlab.functions.stopwords import ENGLISH_STOP_WORDS


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_strip_header_line(spark):
    got = one_col(spark, ["h\n\nb\nc", "one", "h\r\nb", "\nb\nc", None], text.strip_header_line)
    assert got == ["b\nc", "one", "b", "b\nc", None]


def test_collapse_whitespace_unicode(spark):
    values = ["a b", "a b", "a\x1cb", "a\x0bb", " a\t\n b ", None]
    assert one_col(spark, values, text.collapse_whitespace) == ["a b", "a b", "a b", "a b", " a b ", None]


def test_sanitize_field(spark):
    got = one_col(spark, ["Earth, Wind\t& Fire\n", None, ",,a ,b"], text.sanitize_field)
    assert got == ["Earth Wind & Fire ", None, " a b"]
    again = one_col(spark, got, text.sanitize_field)
    assert again == got


def test_normalize_tokenize_and_stop_words(spark):
    values = ["I'll LOVE you, love!", "Café_42 día", "\nhey\n", "?!", "don't stop", None]
    assert one_col(spark, values, text.normalize_text) == [
        "i ll love you love", "caf _42 d a", "hey", "", "don t stop", None,
    ]
    kept = one_col(spark, values, lambda c: text.remove_stop_words(text.text_tokens(c)))
    assert kept == [["ll", "love", "love"], ["caf", "_42", "d"], ["hey"], [], ["stop"], None]


def test_every_character_but_ascii_words_separates(spark):
    value = "x".join(chr(i) for i in range(0x110000) if not 0xD800 <= i < 0xE000)
    assert one_col(spark, [value], text.normalize_text) == [re.sub("[^A-Za-z0-9_]+", " ", value).lower().strip(" ")]


def test_has_text(spark):
    values = [" \n ", None, "a", "?!", ""]
    assert one_col(spark, values, text.has_text) == [False, None, True, True, False]


def test_stop_words_equal_spark_default(spark):
    assert list(ENGLISH_STOP_WORDS) == StopWordsRemover.loadDefaultStopWords("english")


@pytest.mark.parametrize(
    "word, expected",
    [
        ("running", "run"), ("ponies", "poni"), ("generously", "generous"), ("skies", "sky"),
        ("dying", "die"), ("news", "news"), ("knightly", "knight"), ("hopping", "hop"),
        ("hoped", "hope"), ("cries", "cri"), ("ties", "tie"), ("gas", "gas"), ("gaps", "gap"),
        ("relational", "relat"), ("conspiracy", "conspiraci"), ("consolingly", "consol"),
        ("innings", "inning"), ("a", "a"), ("_42", "_42"),
    ],
)
def test_stem(word, expected):
    assert stem(word) == expected


def test_stem_terms_udf_keeps_order_and_nulls(spark):
    df = spark.createDataFrame([(["running", "skies", "running"],), ([],), (None,)], "t array<string>")
    got = [r[0] for r in df.select(text.stem_terms("t")).collect()]
    assert got == [["run", "sky", "run"], [], None]


def test_release_year_and_precision(spark):
    values = ["1999", "1999-07", "1999-07-04", "0000", "1500", "1999-13-01", "1999-02-30",
              "2000-02-29", "unknown", "", None, "1999\n", "１９９９"]
    years = one_col(spark, values, release_year)
    assert years == [1999, 1999, 1999, None, None, None, None, 2000, None, None, None, None, None]
    precision = one_col(spark, values, date_precision)
    assert precision[:4] == ["year", "month", "day", "invalid"]
    assert precision[10] == "null"


def test_stemming_holds_each_different_token_once():
    lists = pa.array([["skip"], *[["running", "songs"] * 500] * 400, None, [], ["songs"]])[1:]
    tracemalloc.start()
    stemmed = text.stem_lists(lists)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert stemmed.to_pylist() == [*[["run", "song"] * 500] * 400, None, [], ["song"]]
    assert peak < 1_000_000
