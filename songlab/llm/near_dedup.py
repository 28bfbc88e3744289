"""Group near-duplicate documents: MinHash signatures joined by Hamming distance, then exact checks.

A signature has 48 symbols of 16 bits, in 12 chunks of 4. Two signatures that differ in at
most 23 symbols agree in at least 3 of the 4 symbols of some chunk, by the pigeonhole
principle. So each document is filed under every chunk with each one of its symbols left
out, and every pair within that distance meets under some key. Two texts with a similarity
of 0.8 differ in 24 or more symbols with a probability of about 4 in a million.

Pairs found this way are confirmed on the full shingle sets. Texts with equal sets are
merged first, so that thousands of copies are one document in all later steps.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from songlab.llm.common import packed, unpacked, written
from songlab.llm.components import connected_components
from songlab.llm.shingles import key_changes, mixed, runs, shingle_hashes, slices

SYMBOLS, CHUNKS = 48, 12
MAX_DISTANCE = 2 * CHUNKS - 1
#: Documents, and shingles, that one task compares at a time. Larger groups are compared in
#: pairs of blocks of this size.
BLOCK_DOCUMENTS = 2_000
BLOCK_SHINGLES = 1_000_000
_SEEDS = mixed(np.arange(1, 2 * SYMBOLS + 1, dtype=np.uint64))


def text_sketches(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """(doc_id, n_shingles, two digests of the set, signature) of every text."""
    for batch in batches:
        done = 0
        for texts in slices(batch["text"]):
            hashes, bounds = shingle_hashes(texts, size)
            n, first, second = (np.zeros(len(texts), dtype=np.int64) for _ in range(3))
            for i in np.flatnonzero(np.diff(bounds)):
                distinct = np.unique(hashes[bounds[i] : bounds[i + 1]])
                n[i] = len(distinct)
                first[i] = distinct.sum().view(np.int64)
                second[i] = mixed(distinct).sum().view(np.int64)
            symbols = np.zeros((len(texts), SYMBOLS), dtype=np.uint16)
            full = np.flatnonzero(np.diff(bounds))
            if len(full):
                for k in range(SYMBOLS):
                    values = (hashes ^ _SEEDS[k]) * (_SEEDS[SYMBOLS + k] | np.uint64(1))
                    symbols[full, k] = mixed(np.minimum.reduceat(values, bounds[full])).astype(np.uint16)
            signature = pa.FixedSizeListArray.from_arrays(pa.array(symbols.view(np.int64).ravel()), CHUNKS)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].slice(done, len(texts)), pa.array(n), pa.array(first), pa.array(second), signature.cast(pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "digest1", "digest2", "signature"],
            )
            done += len(texts)


def in_blocks(rows: DataFrame, group: str, doc: str, weight: str, most: int) -> DataFrame:
    """Rows of groups of two or more, with a ``block`` number for each part to compare at once.

    A group whose ``weight`` adds up to more than ``most`` is dealt into parts by a hash of
    ``doc``, and each row goes to every pair of parts that includes its own.
    """
    sizes = rows.groupBy(F.col(group).alias("g")).agg(F.count(F.lit(1)).alias("n"), F.sum(weight).alias("total"))
    parts = sizes.filter("n > 1").select("g", F.ceil(F.col("total") / most).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64(doc), F.col("parts")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda j: F.least(own, j) * F.col("parts") + F.greatest(own, j))
    return rows.join(parts, F.col(group) == F.col("g")).withColumn("block", F.explode(pairs)).drop("g", "parts")


def linked(ids: np.ndarray, near) -> Iterator[tuple[int, int]]:
    """Links from each of ``ids`` to the smallest in its connected component.

    ``near(i, rest)`` says which of the positions ``rest`` are linked with position i.
    """
    rest = np.arange(len(ids))
    while len(rest):
        members, at = [rest[0]], 0
        rest = rest[1:]
        while at < len(members) and len(rest):
            close = near(members[at], rest)
            members.extend(rest[close])
            rest = rest[~close]
            at += 1
        least = min(ids[m] for m in members)
        yield from ((ids[m], least) for m in members if ids[m] != least)


def links_batch(found: list[tuple[int, int]]) -> pa.RecordBatch:
    pairs = np.array(found, dtype=np.int64).reshape(-1, 2)
    return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])


def signature_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between documents of one key and block whose signatures are close enough."""
    keys = ["key", "block"]
    for batch in runs(batches, keys):
        ids = batch["doc"].to_numpy()
        symbols = batch["signature"].flatten().to_numpy().reshape(-1, CHUNKS).view(np.uint16)
        bounds = np.concatenate([[0], np.flatnonzero(key_changes(batch, keys)) + 1, [len(ids)]])
        length = np.diff(bounds)
        # Most keys have two documents: those are compared all at once.
        two = bounds[:-1][length == 2]
        close = two[(symbols[two] != symbols[two + 1]).sum(axis=1) <= MAX_DISTANCE]
        found = list(zip(ids[close], ids[close + 1], strict=True))
        for start, n in zip(bounds[:-1][length > 2], length[length > 2], strict=True):
            own = symbols[start : start + n]
            near = lambda i, rest, own=own: (own[rest] != own[i]).sum(axis=1) <= MAX_DISTANCE
            found.extend(linked(ids[start : start + n], near))
        yield links_batch(found)


def confirmed_links(batches: Iterator[pa.RecordBatch], size: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Links between documents of one group and block whose shingle sets are similar enough."""
    keys = ["component", "block"]
    for batch in runs(batches, keys):
        bounds = np.concatenate([[0], np.flatnonzero(key_changes(batch, keys)) + 1, [batch.num_rows]])
        found: list[tuple[int, int]] = []
        for start, end in zip(bounds[:-1], bounds[1:], strict=True):
            sets = []
            for texts in slices(batch["text"].slice(start, end - start)):
                hashes, at = shingle_hashes(texts, size)
                sets += [np.unique(hashes[i:j]) for i, j in zip(at[:-1], at[1:], strict=True)]
            n = np.array([len(s) for s in sets])
            offsets = np.concatenate([[0], np.cumsum(n)[:-1]])
            values, numbers = np.unique(np.concatenate(sets), return_inverse=True)
            own = np.zeros(len(values), dtype=np.int32)

            def near(i, rest):
                own[numbers[offsets[i] : offsets[i] + n[i]]] = 1
                both = np.add.reduceat(own[numbers], offsets)[rest]
                own[numbers[offsets[i] : offsets[i] + n[i]]] = 0
                return 100 * both >= percent * (n[i] + n[rest] - both)

            found.extend(linked(batch["doc"].to_numpy()[start:end], near))
        yield links_batch(found)


def near_duplicates(
    docs: DataFrame, size: int = 5, percent: int = 80, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every document.

    Two documents are linked if their sets of ``size``-word shingles have a Jaccard similarity of
    at least ``percent`` / 100; a text of fewer words is one shingle. ``component_id`` is the
    smallest doc_id that links lead to, and that document is ``kept``.

    Null, empty and blank texts have no shingles, are linked with nothing and are kept. Rows that
    share a doc_id count as one document. Rows without a doc_id can only be copies: they join the
    component of an equal text that has one, and otherwise have a null component_id and are kept.
    An empty table gives an empty result. Other columns are left out.
    """
    slim = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    schema = "doc_id long, n_shingles long, digest1 long, digest2 long, signature array<long>"
    sketches = written(slim.mapInArrow(lambda b: text_sketches(b, size), schema), "sketches")

    # One document for each distinct set.
    digest = ["digest1", "digest2"]
    distinct = written(
        sketches.filter("n_shingles > 0").groupBy(*digest, "signature", "n_shingles").agg(F.min("doc_id").alias("doc")), "distinct-texts"
    )
    named = distinct.filter("doc is not null")

    # Every chunk of the signature, with each of its four symbols left out in turn.
    keys = F.flatten(
        F.transform(
            "signature",
            lambda chunk, i: F.array(*[
                F.xxhash64(i * 4 + j, chunk.bitwiseAND(F.lit(~(0xFFFF << 16 * j) if j < 3 else (1 << 48) - 1).cast("long"))) for j in range(4)
            ]),
        )
    )
    filed = named.select("doc", F.explode(keys).alias("key"), F.lit(1).alias("one"))
    together = in_blocks(filed, "key", "doc", "one", BLOCK_DOCUMENTS).join(named.select("doc", "signature"), "doc")
    candidates = (
        together.select("key", "block", "doc", "signature")
        .repartition("key", "block")
        .sortWithinPartitions("key", "block")
        .mapInArrow(signature_links, "a long, b long")
    )
    groups = connected_components(candidates)

    members = named.groupBy("doc").agg(F.max("n_shingles").alias("n")).join(groups, F.col("doc") == F.col("node")).drop("node")
    texts = in_blocks(members, "component", "doc", "n", BLOCK_SHINGLES).join(
        slim.filter("doc_id is not null"), F.col("doc") == F.col("doc_id")
    )
    links = (
        texts.select("component", "block", "doc", "text")
        .repartition("component", "block")
        .sortWithinPartitions("component", "block")
        .mapInArrow(lambda b: confirmed_links(b, size, percent), "a long, b long")
    )
    components = connected_components(links)

    of_set = distinct.join(components, F.col("doc") == F.col("node"), "left").select(
        *digest, F.coalesce("component", "doc").alias("component_id")
    )
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return (
        sketches.join(of_set, digest, "left")
        .select("doc_id", "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.col("component_id").isNull() | F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)))
    )


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """The document with the smallest doc_id of each component, and one of all rows that share an id and a text.

    Rows are compared by a hash of id and text, so that those without a doc_id take part. They are
    kept only where no document of the component has an id. Texts without words are kept. An empty
    table stays empty.
    """
    name = F.xxhash64("doc_id", "text")
    components = near_duplicates(docs.select(name.alias("name"), "text"), doc_id="name").select(F.col("doc_id").alias("name"), "component_id")
    ids = docs.select(name.alias("name"), F.col("doc_id").alias("id")).dropDuplicates(["name"])
    rank = F.struct(F.col("id").isNull().alias("missing"), "id", "name")
    first = components.dropDuplicates(["name"]).join(ids, "name").groupBy("component_id").agg(F.min(rank).alias("first"))
    kept = written(first.select(F.col("first.name").alias("kept")), "kept-documents")
    # Repeated rows have one name, so they meet in the partition of the join.
    rows = docs.select(packed(docs), name.alias("name")).join(kept, F.col("name") == F.col("kept"), "left_semi").dropDuplicates(["name"])
    return rows.select(*unpacked(docs))


def group_near_duplicates(spark, folder: str) -> DataFrame:
    """Components of documents whose four-word shingles are at least 80% the same."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), size=4)
