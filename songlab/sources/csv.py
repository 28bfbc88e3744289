"""Header CSV for song corpora and prediction tables.

Quotes are escaped by doubling them, edge spaces are written as they are, and
null and empty strings are both written as an empty field, which reads back as
null. Fields may hold line breaks, so readers parse multi-line records by
default; a multi-line file is read by one task, so writers start a new file after
a fixed number of rows. Tables whose fields hold no line breaks (the merged corpus,
whose text fields are sanitized) can be read with ``multi_line=False``, which
lets Spark split large files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CORPUS_SCHEMA = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("artist_name", T.StringType()),
        T.StructField("track_name", T.StringType()),
        T.StructField("release_date", T.LongType()),
        T.StructField("genre", T.StringType()),
        T.StructField("lyrics", T.StringType()),
    ]
)

PREDICTION_COLUMNS = (
    "doc_id",
    "genre",
    "lyrics",
    "label",
    "prediction",
    "predicted_genre",
    "predicted_prob",
    "probability_str",
)

#: Rows of one file: a few hundred MB of lyrics at most, which one task reads in seconds.
ROWS_PER_FILE = 50_000

_WRITE_OPTIONS = {
    "maxRecordsPerFile": str(ROWS_PER_FILE),
    "header": "true",
    "escape": '"',
    "quote": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": "",
    "nullValue": "",
}
_READ_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "mode": "FAILFAST",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as header CSV at ``path``, replacing what is there."""
    df.write.mode("overwrite").options(**_WRITE_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType, multi_line: bool = True) -> DataFrame:
    """Read header CSV written by :func:`write_csv` with a declared schema."""
    options = dict(_READ_OPTIONS, multiLine=str(multi_line).lower())
    return spark.read.schema(schema).options(**options).csv(path)


def write_corpus_csv(df: DataFrame, path: str) -> None:
    """Write a song corpus (any columns) as header CSV, overwriting."""
    write_csv(df, path)


def read_corpus_csv(
    spark: SparkSession, path: str, schema: T.StructType = CORPUS_SCHEMA, multi_line: bool = True
) -> DataFrame:
    """Read a corpus CSV back with its declared column types."""
    return read_csv(spark, path, schema, multi_line)


def read_labelled_texts(spark: SparkSession, path: str) -> DataFrame:
    """(genre, lyrics) of any header CSV that has these columns, in any order."""
    return spark.read.options(**_READ_OPTIONS).csv(path).select("genre", "lyrics")


def write_predictions(df: DataFrame, path: str) -> None:
    """Write the prediction table (doc_id plus the seven prediction columns), overwriting."""
    write_csv(df.select(*PREDICTION_COLUMNS), path)


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    """Read a prediction CSV back with every column as text."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in PREDICTION_COLUMNS])
    return read_csv(spark, path, schema)
