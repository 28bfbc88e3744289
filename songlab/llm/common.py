"""Helpers shared by the corpus operators: words, row packing and tables kept between steps."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from songlab.session import checkpoint_dir

#: The characters that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
SEPARATORS = " \t\n\x0b\f\r"
SEPARATOR_RUN = r"[\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """Maximal runs of non-separator characters, in order; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SEPARATOR_RUN), "")


def packed(docs: DataFrame, name: str = "doc") -> Column:
    """The whole input row as one struct, so that no input column can clash with a working column."""
    return F.struct(*[F.col(quoted(c)) for c in docs.columns]).alias(name)


def unpacked(docs: DataFrame, outputs: list[str] | tuple[str, ...] = (), name: str = "doc") -> list[Column]:
    """The packed input columns, without those that the operator's ``outputs`` replace."""
    taken = {c.lower() for c in outputs}
    return [F.col(f"{name}.{quoted(c)}").alias(c) for c in docs.columns if c.lower() not in taken]


def quoted(column: str) -> str:
    return "`" + column.replace("`", "``") + "`"


def written(df: DataFrame, step: str) -> DataFrame:
    """``df`` computed once into a new table in the shared checkpoint folder, and read back.

    Later steps read the table, so that a lost executor repeats none of the work before it.
    """
    spark = df.sparkSession
    path = f"{shared_folder(spark)}/songlab-steps/{step}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def shared_folder(spark: SparkSession) -> str:
    return (spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir(spark)).rstrip("/")
