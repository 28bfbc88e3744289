"""Reject low-quality documents by counts within a text and by lines that a host repeats.

Two kinds of rules. Within a text: too few words, or too many words in repeated passages.
Across texts: a line that many unrelated documents of one host share is boilerplate. Such
lines are removed, and a document that consists of little else is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from songlab.llm.common import SEPARATORS, packed, quoted, unpacked, words, written

SYMBOLS = "#*$%&|<>"
#: Words of a repeated passage.
WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
#: Hashes of four-word passages that stand for a line, or a text, when edited copies are looked for.
MARKS = 8
#: Own lines tell documents apart if they make at least this share of the text.
MIN_OWN = 0.05
#: A line in more unrelated documents of a host than this is boilerplate.
MAX_DOCUMENTS = 20
#: A document is rejected if less than this share of its characters is left.
MIN_LEFT = 0.25
FEATURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
OUTPUTS = (*FEATURES, "base_failed", "left_share", "kept", "boilerplate")
# Tables with a row per text are joined by merging ("merge" hints): they grow with the corpus, so none is
# broadcast, and small runs show the shuffles of large ones.


def next_to(values: Column, distance: int) -> Column:
    """Hash of every value with the one ``distance`` places on; the last ones meet null."""
    return F.zip_with(values, F.slice(values, distance + 1, 1 << 30), lambda a, b: F.xxhash64(a, b))


def smallest(marks: Column) -> Column:
    """The smallest different marks: texts that share most passages share most of these."""
    return F.slice(F.array_sort(F.array_distinct(marks)), 1, MARKS)


def text_features(rows: DataFrame) -> DataFrame:
    """Counts over ``body``, and the keys, lengths and marks of its lines, which edited copies of a line share.

    Eight-word windows are hashed by doubling: pairs of words, pairs of pairs, and again.
    """
    body, host = F.col("body"), F.col("host")
    has_word = lambda line: F.length(F.translate(line, SEPARATORS, "")) > 0
    plain = lambda line: F.lower(F.trim(F.regexp_replace(line, r"\s+", " ")))
    rows = rows.withColumns({
        "lines": F.filter(F.split(body, "\n"), has_word),
        "word_chars": F.length(F.translate(body, SEPARATORS, "")).cast("long"),
        "n_symbols": (F.length(body) - F.length(F.translate(body, SYMBOLS, ""))).cast("long"),
        "text_key": F.xxhash64(host, body),
    }).drop("body")
    rows = rows.withColumns({
        "line_words": F.transform("lines", lambda line: F.transform(words(line), lambda w: F.xxhash64(w))),
        "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
        "line_keys": F.transform("lines", lambda line: F.xxhash64(host, plain(line))),
        "line_chars": F.transform("lines", F.length),
    }).drop("lines")
    passages = lambda w: F.slice(next_to(next_to(w, 1), 2), 1, F.greatest(F.size(w) - 3, F.lit(1)))
    of_host = lambda w: F.transform(passages(w), lambda p: p.bitwiseXOR(F.xxhash64(host)))
    rows = rows.withColumns({
        "h": F.flatten("line_words"),
        "line_marks": F.transform("line_words", lambda w: smallest(of_host(w))),
    }).drop("line_words")
    rows = rows.withColumns({"n_words": F.size("h").cast("long"), "pairs": next_to(F.col("h"), 1)}).drop("h")
    rows = rows.withColumn("fours", next_to(F.col("pairs"), 2)).drop("pairs")
    rows = rows.withColumn("eights", next_to(F.col("fours"), 4)).drop("fours")
    windows = F.slice("eights", 1, F.greatest(F.col("n_words") - (WINDOW - 1), F.lit(0)).cast("int"))
    rows = rows.withColumn("windows", windows).drop("eights")
    placed = F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"),
        F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
    )
    rows = rows.withColumn("placed", placed).drop("windows")
    twins = F.filter(
        F.zip_with("placed", F.slice("placed", 2, 1 << 30), lambda a, b: F.struct(a["i"].alias("a"), b["i"].alias("b"), (a["h"] == b["h"]).alias("same"))),
        lambda x: x["same"],
    )
    rows = rows.withColumn("twins", twins).drop("placed")
    rows = rows.withColumn("starts", F.sort_array(F.array_distinct(F.concat("twins.a", "twins.b")))).drop("twins")
    covered = F.zip_with("starts", F.slice("starts", 2, 1 << 30), lambda a, b: F.least(F.lit(WINDOW), F.coalesce(b - a, F.lit(WINDOW))))
    repeated = F.aggregate(covered, F.lit(0).cast("long"), lambda total, n: total + n)
    return rows.withColumn("n_repeat_words", F.coalesce(repeated, F.lit(0).cast("long"))).drop("starts")


def holders(marks: DataFrame, text: str = "text_key") -> DataFrame:
    """(text, alike): how many texts typically hold a mark of each text, from distinct rows (text, mark).

    That is about the size of a text's group of copies. A phrase that many texts have in common changes
    few of a text's marks, and so doesn't count.
    """
    common = written(marks.groupBy("mark").agg(F.count(F.lit(1)).alias("n")).filter("n > 1"), "common-marks")
    # Five of eight marks: copies may differ in the others.
    typical = F.percentile_approx(F.coalesce("n", F.lit(1)), F.lit(0.6), F.lit(100))
    return marks.join(common, "mark", "left").groupBy(text).agg(typical.alias("alike"))


def copy_weights(features: DataFrame, held: DataFrame) -> DataFrame:
    """(text_key, weight) of texts that have near copies: 1 / the number of copies.

    ``held`` has the widely held lines (line, n) of each text. Pages that consist mostly of such lines look
    like copies too. So the texts are compared by their own lines, which are neither widely held nor an
    edited form of those; an edited line shares marks with the original. Texts without own lines are
    copies, and are counted by the rarest line they hold.
    """
    # Copies of a text hold its lines, so they are looked for among the texts with such lines only.
    sketches = features.select("text_key", smallest(F.flatten("line_marks")).alias("marks"))
    holding = sketches.join(held.select("text_key").hint("merge"), "text_key", "left_semi").dropDuplicates(["text_key"])
    sketch = holding.select("text_key", F.explode("marks").alias("mark"))
    suspects = written(
        holders(sketch).filter("alike > 1").join(held, "text_key")
        .groupBy("text_key").agg(F.min("n").alias("rarest"), F.collect_list("line").alias("held")),
        "suspected-copies",
    )
    marked = F.transform(
        F.arrays_zip("line_keys", "line_marks", "line_chars"),
        lambda x, i: F.struct(i.alias("at"), F.array_contains("held", x["line_keys"]).alias("wide"), x["line_marks"].alias("marks"), x["line_chars"].alias("chars")),
    )
    texts = features.select("text_key", "line_keys", "line_marks", "line_chars").join(suspects.hint("merge"), "text_key").dropDuplicates(["text_key"])
    lines = written(texts.select("text_key", F.explode(marked).alias("l")).select("text_key", "l.*"), "suspected-lines")
    known = written(lines.filter("wide").select(F.explode("marks").alias("mark")).distinct(), "known-marks")
    probes = lines.filter("not wide").select("text_key", "at", F.explode("marks").alias("mark"))
    edited = probes.join(known, "mark", "left_semi").select("text_key", "at").distinct().withColumn("edited", F.lit(True))
    own = F.when(~F.col("wide") & F.col("edited").isNull(), F.lit(True))
    parts = written(
        lines.join(edited, ["text_key", "at"], "left").groupBy("text_key").agg(
            F.sum("chars").alias("chars"),
            F.coalesce(F.sum(F.when(own, F.col("chars"))), F.lit(0)).alias("own_chars"),
            smallest(F.flatten(F.collect_list(F.when(own, F.col("marks"))))).alias("marks"),
        ),
        "own-lines",
    )
    telling = parts.filter(F.col("own_chars") >= MIN_OWN * F.col("chars")).select("text_key", F.explode("marks").alias("mark"))
    return suspects.join(holders(telling), "text_key", "left").select("text_key", (1 / F.coalesce("alike", "rarest")).alias("weight"))


def boilerplate_lines(features: DataFrame, max_documents: int) -> DataFrame:
    """(text_key, boilerplate): the keys of a text's lines that more than ``max_documents`` unrelated documents of a host have.

    Equal texts count once, and near copies count as one text together. Texts without such lines are left out.
    """
    lines = features.select("text_key", F.explode(F.array_distinct("line_keys")).alias("line"))
    # Copies count here, so that most lines are out before texts are told apart.
    frequent = written(lines.groupBy("line").agg(F.count(F.lit(1)).alias("rows")).filter(F.col("rows") > max_documents).select("line"), "frequent-lines")
    lines = written(lines.join(frequent, "line").select("text_key", "line").distinct(), "lines-of-texts")
    wide = written(lines.groupBy("line").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > max_documents), "wide-lines")
    held = written(lines.join(wide, "line"), "held-lines")
    unrelated = F.sum(F.coalesce("weight", F.lit(1.0)))
    counts = held.join(copy_weights(features, held), "text_key", "left").groupBy("line").agg(unrelated.alias("unrelated"))
    boilerplate = written(counts.filter(F.col("unrelated") > max_documents).select("line"), "boilerplate-lines")
    return written(held.join(boilerplate, "line").groupBy("text_key").agg(F.collect_list("line").alias("boilerplate")), "boilerplate-of-texts")


def judged(docs: DataFrame, carry: list[str], host: str, text: str, max_documents: int, min_left: float) -> DataFrame:
    """The columns ``carry`` packed as ``doc``, the text's key, the counts and the verdict of every document."""
    rows = docs.select(packed(docs.select(*carry)), F.col(host).alias("host"), F.coalesce(F.col(text), F.lit("")).alias("body"))
    features = written(text_features(rows), "text-features")
    removed = boilerplate_lines(features, max_documents)
    cut = F.aggregate(
        F.zip_with("line_keys", "line_chars", lambda key, n: F.when(F.array_contains("boilerplate", key), n).otherwise(0)),
        F.lit(0).cast("long"),
        lambda total, n: total + n,
    )
    chars = F.aggregate("line_chars", F.lit(0).cast("long"), lambda total, n: total + n)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    left = F.when(F.col("boilerplate").isNull(), 1.0).otherwise(1 - cut / chars)
    return features.select("doc", "text_key", "line_keys", "line_chars", *FEATURES).join(removed.hint("merge"), "text_key", "left").select(
        "doc",
        "text_key",
        *FEATURES,
        failed.alias("base_failed"),
        left.alias("left_share"),
        (~failed & (left >= min_left)).alias("kept"),
        "boilerplate",
    )


def judge_documents(
    docs: DataFrame,
    carry: list[str] | None = None,
    host: str = "source",
    text: str = "text",
    max_documents: int = MAX_DOCUMENTS,
    min_left: float = MIN_LEFT,
) -> DataFrame:
    """Add the counts, the verdict ``kept`` and the keys of the lines to remove (``boilerplate``).

    ``carry`` names the input columns to return, all by default. New columns replace input columns
    of the same names. Null and empty texts have no words and fail. Null hosts form one host.
    Repeated rows get equal verdicts and count as one document. An empty table stays empty.
    """
    carry = docs.columns if carry is None else carry
    rows = judged(docs, carry, host, text, max_documents, min_left)
    return rows.select(*unpacked(docs.select(*carry), OUTPUTS), *OUTPUTS)


def without_boilerplate(text: Column, host: Column, boilerplate: Column) -> Column:
    """``text`` without the lines whose keys ``boilerplate`` lists; all other lines as they were."""
    key = lambda line: F.xxhash64(host, F.lower(F.trim(F.regexp_replace(line, r"\s+", " "))))
    rest = F.filter(F.split(text, "\n"), lambda line: ~F.array_contains(boilerplate, key(line)))
    return F.when(boilerplate.isNull(), text).otherwise(F.array_join(rest, "\n"))


def good_documents(docs: DataFrame, host: str = "source", text: str = "text") -> DataFrame:
    """The documents that pass, with their own columns, their text without boilerplate lines, and
    ``n_chars``, if they have it, to match.

    Odd rows are judged as in :func:`judge_documents`, so documents without words go. Only texts that are
    rejected or change are written and joined, by their keys.
    """
    verdicts = judged(docs, [host], host, text, MAX_DOCUMENTS, MIN_LEFT).filter("not kept or boilerplate is not null")
    changes = written(verdicts.select("text_key", "kept", "boilerplate").dropDuplicates(["text_key"]), "changed-texts")
    rows = docs.select(packed(docs), F.xxhash64(F.col(host), F.coalesce(F.col(text), F.lit(""))).alias("key"))
    good = rows.join(changes.hint("merge"), F.col("key") == F.col("text_key"), "left").filter("kept is null or kept")
    own = {c: F.col(f"doc.{quoted(c)}") for c in docs.columns}
    own[text] = without_boilerplate(own[text], own[host], F.col("boilerplate"))
    if "n_chars" in own:
        own["n_chars"] = F.when(F.col("boilerplate").isNull(), own["n_chars"]).otherwise(F.length(own[text]).cast(docs.schema["n_chars"].dataType))
    return good.select(*[value.alias(c) for c, value in own.items()])


def judge_corpus(spark, folder: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source", "text")
    return judge_documents(docs, carry=["doc_id"]).select("doc_id", *FEATURES, "base_failed", "kept", "left_share")
