"""Shard documents along a Hilbert curve over their metadata.

Each document's metadata values are quantised into a cell of a multidimensional grid. Cells
are visited in the order of a Hilbert curve, which moves by one step in one dimension at a
time, and the visit is cut into runs of equal row counts. Every shard then covers a compact
region of all dimensions, so that a filter on any of them skips most files.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from songlab.llm.common import packed, unpacked, written

#: Two cells for each doubling of a count take 6 bits for the longest text there can be.
BITS = 6
#: A cell is numbered in so many parts, so that one full cell isn't sorted by one task.
PARTS = 4096
OUTPUTS = ("curve_index", "shard", "slot")


def hilbert_index(cell: list[Column], bits: int) -> Column:
    """Position of a grid cell on the Hilbert curve through ``len(cell)`` dimensions.

    Walks from the highest bit down. ``entry`` is the corner at which the curve enters the
    current subcube and ``axis`` the direction in which it leaves (Hamilton's formulation).
    """
    n, mask = len(cell), (1 << len(cell)) - 1

    def trailing_ones(i: int) -> int:
        return 0 if not i & 1 else 1 + trailing_ones(i >> 1)

    def gray(i: int) -> int:
        return i ^ (i >> 1)

    position = sorted(range(1 << n), key=gray)
    enters = [0 if i == 0 else gray((i - 1) // 2 * 2) for i in range(1 << n)]
    leaves = [0 if i == 0 else trailing_ones(i if i & 1 else i - 1) % n for i in range(1 << n)]

    def lookup(values: list[int], i: Column) -> Column:
        return F.get(F.array(*[F.lit(v) for v in values]), i)

    def turned(x: Column, by: Column, left: bool) -> Column:
        """``x`` rotated by ``by`` bits within n bits, through a table of all cases."""
        cases = [
            ((v << k | v >> (n - k)) if left else (v >> k | v << (n - k))) & mask for k in range(n) for v in range(1 << n)
        ]
        return lookup(cases, (by % n) * (1 << n) + x)

    corners = []
    for bit in reversed(range(bits)):
        corner = F.lit(0)
        for d, value in enumerate(cell):
            corner = corner.bitwiseOR(F.shiftleft(F.shiftright(value.cast("int"), bit).bitwiseAND(F.lit(1)), d))
        corners.append(corner)

    def step(state: Column, corner: Column) -> Column:
        at = lookup(position, turned(corner.bitwiseXOR(state["entry"]), state["axis"] + 1, left=False))
        return F.struct(
            (state["index"] * (1 << n) + at).alias("index"),
            state["entry"].bitwiseXOR(turned(lookup(enters, at), state["axis"] + 1, left=True)).alias("entry"),
            ((state["axis"] + lookup(leaves, at) + 1) % n).alias("axis"),
        )

    start = F.struct(F.lit(0).cast("long").alias("index"), F.lit(0).alias("entry"), F.lit(0).alias("axis"))
    return F.aggregate(F.array(*corners), start, step, lambda s: s["index"])


def log_cell(value: Column, bits: int = BITS) -> Column:
    """A count quantised by its logarithm: two cells for each doubling; null is 0."""
    cell = F.floor(2 * F.log2(F.greatest(F.coalesce(value, F.lit(0)), F.lit(0)) + 1))
    return F.least(cell, F.lit((1 << bits) - 1)).cast("int")


def with_ordinal_cell(rows: DataFrame, column: str, cell: str, bits: int = BITS) -> DataFrame:
    """Add a label's place among all distinct labels, scaled to the grid; null comes first.

    The window sorts the distinct labels only. They are written first, so that Spark knows their
    size and need not shuffle the rows to join a few of them.
    """
    labels = rows.groupBy(F.col(column).alias("label")).agg(F.count(F.lit(1)).alias("n"))
    place = F.row_number().over(W.orderBy(F.col("label").asc_nulls_first())) - 1
    cells = labels.select(
        "label", F.floor(place * (1 << bits) / F.count(F.lit(1)).over(W.partitionBy())).cast("int").alias(cell)
    )
    return rows.join(written(cells, "label-cells"), F.col(column).eqNullSafe(F.col("label"))).drop("label")


def shard_documents(
    docs: DataFrame,
    shards: int = 24,
    labels: tuple[str, ...] = ("source", "lang"),
    counts: Mapping[str, Column] | None = None,
    doc_id: str = "doc_id",
    text: str = "text",
    bits: int = BITS,
) -> DataFrame:
    """Add ``curve_index``, ``shard`` (0 to shards - 1) and ``slot`` (place in the shard, from 0).

    The grid's dimensions are the columns ``labels`` and the numbers ``counts`` (the text's
    length unless given). Row counts of shards differ by one at most. New columns replace
    input columns of the same names. Null labels come first along their dimension and null texts
    count as empty. Within a cell, a hash decides. Repeated rows get a slot each. An empty table
    stays empty.
    """
    counts = {"length": F.length(F.col(text))} if counts is None else counts
    rows = docs.select(
        packed(docs),
        *[F.col(c).alias(f"label{i}") for i, c in enumerate(labels)],
        *[log_cell(value, bits).alias(f"count{i}") for i, value in enumerate(counts.values())],
        F.crc32(F.coalesce(F.col(text), F.lit("")).cast("binary")).alias("crc"),
        F.col(doc_id).alias("id"),
    )
    for i in range(len(labels)):
        rows = with_ordinal_cell(rows, f"label{i}", f"ordinal{i}", bits)
    cell = [F.col(f"ordinal{i}") for i in range(len(labels))] + [F.col(f"count{i}") for i in range(len(counts))]
    rows = rows.select(
        "doc", "id", "crc", hilbert_index(cell, bits).alias("curve_index"), F.pmod(F.xxhash64("crc", "id"), F.lit(PARTS)).alias("part")
    )
    # Row numbers in three levels: cells along the curve, parts of a cell, rows of a part.
    parts = rows.groupBy("curve_index", "part").agg(F.count(F.lit(1)).alias("n"))
    cells = parts.groupBy(F.col("curve_index").alias("cell")).agg(F.sum("n").alias("n"))
    along = W.orderBy("cell").rowsBetween(W.unboundedPreceding, -1)
    starts = cells.select(
        "cell", F.coalesce(F.sum("n").over(along), F.lit(0)).alias("cell_start"), F.sum("n").over(W.partitionBy()).alias("total")
    )
    inside = W.partitionBy("curve_index").orderBy("part").rowsBetween(W.unboundedPreceding, -1)
    offsets = (
        parts.withColumn("part_start", F.coalesce(F.sum("n").over(inside), F.lit(0)))
        .join(starts, F.col("curve_index") == F.col("cell"))
        .select(F.col("curve_index").alias("c"), F.col("part").alias("p"), (F.col("cell_start") + F.col("part_start")).alias("start"), "total")
    )
    number = F.row_number().over(W.partitionBy("curve_index", "part").orderBy("crc", "id")) - 1
    place = F.col("start") + F.col("number")
    shard = F.expr(f"(start + number) * {shards} div total")
    first = F.expr(f"(shard * total + {shards - 1}) div {shards}")
    return (
        rows.withColumn("number", number)
        .join(offsets, (F.col("curve_index") == F.col("c")) & (F.col("part") == F.col("p")))
        .withColumn("shard", shard)
        .select(*unpacked(docs, OUTPUTS), "curve_index", F.col("shard").cast("int").alias("shard"), (place - first).alias("slot"))
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one folder per shard, so that file statistics prune every dimension.

    Several tasks share a large shard. Each of its files holds a run of slots, in order.
    """
    sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def shard_corpus(spark, folder: str) -> DataFrame:
    """All documents in 24 shards of equal row counts along the curve."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = spark.read.parquet(f"{folder}/documents.parquet").select(
        "doc_id",
        "source",
        "lang",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        "text",
    )
    return shard_documents(docs).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )
