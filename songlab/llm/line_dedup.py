"""Drop lines that follow a template found in many documents.

Lines are parsed by a tree of fixed depth, as log messages are: first by their number of
tokens, then by their leading tokens. Within such a leaf, the tokens that many lines have at
one place are the fixed part of a template, and all others vary, wherever they are. Tokens with
digits always vary. Notices that differ in names, dates or numbers so end in one template, and
lines whose template enough documents have are dropped. A template needs several fixed words, so
that rows of numbers and short lines of code stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from songlab.llm.common import written

LEADING = 3
#: At least this share of a template's tokens without digits is fixed, and at least so many of them are words.
MIN_FIXED = 0.75
MIN_WORDS = 3
#: Words have two characters beside punctuation, and none that code puts between and around names.
PUNCTUATION = r"!\"',\-.:;?"
CODE = r"#$%&*+/<=>@\[\\\]\^_`{|}~()"
WORD = rf"\A(?:[{PUNCTUATION}]*+[^{PUNCTUATION}{CODE}]){{2}}[^{CODE}]*+\z"
MIN_DOCUMENTS = 10
OUTPUTS = ("n_lines", "n_dropped")


def varies(token: Column) -> Column:
    """Whether a token had a digit, from which on it is a zero; a lone star counts as one."""
    return token.endswith("0") | (token == "*")


def token_key(token: Column) -> Column:
    """A hash that is odd for words, and 0 for tokens with digits."""
    return F.when(varies(token), 0).otherwise(F.hash(token).bitwiseAND(-4).bitwiseOR(F.when(token.rlike(WORD), 3).otherwise(2)))


def parsed_lines(text: Column) -> Column:
    """(line number, leaf of count and leading tokens, token keys) of every line with a token."""
    # A search for digits passes over all other text at once; one for whole tokens would try each of its characters.
    general = F.regexp_replace(F.lower(text), r"\d\S*+", "0")
    lines = F.transform(
        F.split(general, "\n"), lambda line, i: F.struct(i.alias("line"), F.array_remove(F.split(line, r"\s+"), "").alias("t"))
    )
    leading = lambda tokens: F.transform(F.slice(tokens, 1, LEADING), lambda t: F.when(varies(t), "*").otherwise(t))
    return F.transform(F.filter(lines, lambda x: F.size(x["t"]) > 0), lambda x: F.struct(
        x["line"].alias("line"),
        F.xxhash64(F.size(x["t"]), leading(x["t"])).alias("leaf"),
        F.transform(x["t"], token_key).alias("tokens"),
    ))


def line_templates(lines: DataFrame, min_documents: int) -> DataFrame:
    """(key, line, template) of the lines that have enough fixed tokens, from rows (key, line, leaf, tokens).

    A template's fixed tokens are at least as frequent at their places as the template itself, and its
    varying ones are less so. So the most frequent tokens of a line, up to the share that has to be
    fixed, set the bound for all its tokens.
    """
    size = F.size(F.filter("tokens", lambda t: t != 0))
    place = F.xxhash64("leaf", "at", "token").bitwiseAND(-2).bitwiseOR(F.col("token").bitwiseAND(1))
    tokens = (
        lines.select("key", "line", size.alias("size"), "leaf", F.posexplode("tokens").alias("at", "token"))
        .filter("token <> 0")
        .select("key", "line", "size", place.alias("place"))
    )
    counts = tokens.groupBy("place").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= min_documents)
    needed = F.ceil(F.col("size") * MIN_FIXED).cast("int")
    return (
        tokens.join(counts, "place")
        .groupBy("key", "line", "size")
        .agg(F.sort_array(F.collect_list(F.struct("n", "place")), asc=False).alias("places"))
        .filter(F.size("places") >= needed)
        .withColumn("least", F.element_at("places.n", needed))
        .withColumn("fixed", F.filter("places", lambda p: p["n"] >= F.col("least")).getField("place"))
        .filter(F.size(F.filter("fixed", lambda p: p.bitwiseAND(1) == 1)) >= MIN_WORDS)
        .select("key", "line", F.xxhash64(F.sort_array("fixed")).alias("template"))
    )


def recurring(nodes: DataFrame, node: str, min_documents: int) -> DataFrame:
    """Nodes that at least ``min_documents`` different texts reach."""
    reached = nodes.groupBy(node, "key").agg(F.count(F.lit(1)).alias("n"))
    return reached.groupBy(F.col(node).alias("known")).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= min_documents).select("known")


def drop_templates(docs: DataFrame, text: str = "text", min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Remove from ``text`` every line whose template at least ``min_documents`` different texts have.

    Adds ``n_lines`` and ``n_dropped``, which replace input columns of the same names. Other lines stay as
    they were. Copies of one text count once. Blank lines have no template and stay. The first three tokens
    of a template, and three quarters of all, are fixed, apart from tokens with digits, and three of the fixed
    ones are words. A null text stays null with 0 lines; an empty one has 1. An empty table stays empty.
    """
    # Numbered names can't clash with those of working columns.
    names = {c: f"in{i}" for i, c in enumerate(docs.columns)}
    body = F.col(names[text])
    rows = docs.toDF(*names.values()).withColumn("key", F.xxhash64(body))
    lines = written(
        rows.filter(body.isNotNull()).select("key", F.explode(parsed_lines(body)).alias("l")).select("key", "l.*"),
        "parsed-lines",
    )
    frequent = lines.join(recurring(lines, "leaf", min_documents), F.col("leaf") == F.col("known"), "left_semi")
    nodes = written(line_templates(frequent.dropDuplicates(["key", "line"]), min_documents), "line-templates")
    dropped = (
        nodes.join(recurring(nodes, "template", min_documents), F.col("template") == F.col("known"), "left_semi")
        .groupBy(F.col("key").alias("of"))
        .agg(F.collect_set("line").alias("dropped"))
    )
    own = F.split(body, "\n")
    kept = F.array_join(F.filter(own, lambda _, i: ~F.array_contains("dropped", i)), "\n")
    changed = F.col("dropped").isNotNull()
    results = {"n_lines": F.coalesce(F.size(own), F.lit(0)), "n_dropped": F.when(changed, F.size("dropped")).otherwise(0)}
    columns = {c: F.col(name) for c, name in names.items() if c.lower() not in OUTPUTS}
    columns[text] = F.when(changed, kept).otherwise(body)
    return rows.join(dropped, F.col("key") == F.col("of"), "left").select(*[value.alias(c) for c, value in (columns | results).items()])


def drop_repeated_lines(spark, folder: str) -> DataFrame:
    """Every document without its templated lines."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return drop_templates(docs)
