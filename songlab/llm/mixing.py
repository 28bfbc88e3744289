"""Mix document sources to target weights by weighted sampling without replacement.

Every source gets a budget of words. Whole passes over the source come first; the rest
of the budget is filled with a weighted random sample: each document draws an exponential
key divided by its quality weight, documents are taken in key order, and a running sum of
their sizes stops at the budget (Efraimidis and Spirakis).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from songlab.llm.common import packed, unpacked, words, written

#: Key cells per natural-log unit. An exponential key has a log density of at most 1/e whatever
#: its weight, so one cell holds at most 1 / (e * 4096), about 0.009%, of a source's documents.
CELLS_PER_LOG = 4096
OUTPUTS = ("size", "source_size", "target", "copies", "taken")


def quality_weight(text: Column) -> Column:
    """Share of letters, digits and white space in the text, from 0.05 to 1; 0.05 for no text."""
    plain = F.length(F.regexp_replace(text, r"[^\p{L}\p{N}\s]+", ""))
    return F.greatest(F.lit(0.05), F.coalesce(F.try_divide(plain, F.length(text)), F.lit(0.0)))


def source_targets(
    sizes: DataFrame, source: str, size: str, weights: Sequence[float], budget: float, max_epochs: float
) -> DataFrame:
    """The word budget of every source: (source, source_size, target).

    Sources in code-point order, null last, get ``weights`` in turn and share ``budget`` times
    the total size. No target exceeds ``max_epochs`` times its source; what is cut off goes to
    the other sources by weight until none is above. The windows run over one row per source.
    """
    per_source = sizes.groupBy(F.col(source).alias("source")).agg(F.sum(size).alias("source_size"))
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    rank = F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1
    ranked = per_source.select("source", "source_size", F.get(cycle, rank % len(weights)).alias("weight"))
    # Sources reach their cap in order of cap / weight: a source is capped if the level that the
    # remaining budget gives the sources from it on would lift it above its cap.
    cap = F.col("source_size") * F.lit(float(max_epochs))
    order = W.orderBy((F.col("cap") / F.col("weight")).asc(), F.col("source").asc_nulls_last())
    before = order.rowsBetween(W.unboundedPreceding, -1)
    onward = order.rowsBetween(W.currentRow, W.unboundedFollowing)
    total = F.sum("source_size").over(W.partitionBy()) * F.lit(float(budget))
    level = (total - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(onward)
    levels = ranked.withColumn("cap", cap).withColumn("level", level)
    capped = F.col("level") * F.col("weight") >= F.col("cap")
    # The first source below its cap sets the level of all that follow.
    shared = F.min(F.when(~capped, F.struct(F.col("cap") / F.col("weight"), "level"))).over(W.partitionBy())["level"]
    return levels.select(
        "source",
        "source_size",
        F.least("cap", F.coalesce(shared * F.col("weight"), F.col("cap"))).alias("target"),
    )


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    budget: float = 1.5,
    max_epochs: float = 2,
    seed: int = 42,
    source: str = "source",
    text: str = "text",
    doc_id: str = "doc_id",
) -> DataFrame:
    """Add to every document how often the mix takes it.

    New columns: ``size`` (words), ``source_size``, ``target`` (words wanted from its source),
    ``copies`` (times the document is taken) and ``taken`` (size times copies). They replace
    input columns of the same names. Every source takes its target to within half of one document.

    Null or empty texts have size 0. A source without any words has target 0 and 0 copies.
    Null sources form one source of their own. Equal rows draw equal keys and may be taken
    one without the other. An empty table gives an empty result.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    # A key in (0, 1) from a hash, so that reruns agree.
    uniform = ((F.xxhash64(F.lit(seed), F.col(doc_id), F.col(text)).bitwiseAND(F.lit((1 << 52) - 1))) + 0.5) / (1 << 52)
    rows = docs.select(
        packed(docs),
        F.col(source).alias("source"),
        # Never null, so that the join below finds rows where the window has put them.
        F.coalesce(F.concat(F.lit("="), F.col(source)), F.lit("")).alias("name"),
        F.size(words(body)).cast("long").alias("size"),
        (-F.log(uniform) / quality_weight(F.col(text))).alias("key"),
        F.col(doc_id).alias("id"),
    ).withColumn("cell", F.floor(F.log("key") * CELLS_PER_LOG))

    # Running sums in two levels: over the cells of a source, then within one cell.
    cells = written(rows.groupBy("name", "source", "cell").agg(F.sum("size").alias("cell_size")), "key-cells")
    targets = source_targets(cells, "source", "cell_size", weights, budget, max_epochs)
    by_cell = W.partitionBy("source").orderBy("cell").rowsBetween(W.unboundedPreceding, -1)
    starts = cells.select(
        F.col("name").alias("n"), F.col("source").alias("s"), F.col("cell").alias("c"), F.coalesce(F.sum("cell_size").over(by_cell), F.lit(0)).alias("start")
    ).join(targets, F.col("s").eqNullSafe(F.col("source"))).drop("s", "source")

    within = W.partitionBy("name", "cell").orderBy("key", "id", "size").rowsBetween(W.unboundedPreceding, W.currentRow)
    placed = (
        rows.withColumn("upto", F.sum("size").over(within))
        .join(starts, (F.col("name") == F.col("n")) & (F.col("cell") == F.col("c")))
    )
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    rest = F.col("target") - epochs * F.col("source_size")
    # The sample takes a document if most of it lies within the rest of the budget.
    middle = F.col("start") + F.col("upto") - F.col("size") / 2
    copies = (epochs + F.when(middle < rest, 1).otherwise(0)).cast("int")
    return placed.select(
        *unpacked(docs, OUTPUTS), "size", "source_size", "target", copies.alias("copies")
    ).withColumn("taken", F.col("size") * F.col("copies"))


def repeated(mixed: DataFrame) -> DataFrame:
    """The mix itself: every document as many times as it is taken."""
    return mixed.withColumn("copies", F.explode(F.expr("array_repeat(copies, copies)")))


def mix_documents(spark, folder: str) -> DataFrame:
    """How many words of each document a mix with source weights 5, 2, 1 takes."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source", "text")
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken", "source", "copies")
