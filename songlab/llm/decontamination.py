"""Find documents that contain benchmark items, word for word or paraphrased.

Documents are read as overlapping passages of 64 words, weighted by TF-IDF over the whole
corpus. A randomised singular value decomposition of the passages, sketched by all tasks
together, gives a latent space. Passages close to an item there are candidates, and are
confirmed by the longest common subsequence of words and, for paraphrases, by the answer.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from songlab.llm.common import written
from songlab.llm.shingles import PUNCTUATION, slices, word_hashes

#: A passage is two neighbouring segments of this many words.
SEGMENT = 32
#: Items searched for at a time, and dimensions of the latent space, enough to tell them apart.
ITEMS_PER_PASS = 250
RANK = 256
#: Words in more than this share of the documents do not tell passages apart, and have no weight
#: unless they are among the KEY_WORDS rarest words of an item.
MAX_DOCUMENT_SHARE = 0.02
KEY_WORDS = 8
#: A candidate passage points towards the item in the latent space, and reaches this part of its length.
MIN_COSINE = 0.5
MIN_REACH = 0.3
#: Shares of an item's words found in order: enough alone, and enough if the answer is there too.
COPIED = 0.7
PARAPHRASED = 0.5
#: Where a benchmark has no answers, an item's rarest words stand for its answer.
ANSWER_WORDS = 5
PART_DOCUMENTS = 500
HITS = "doc_id long, doc long, item_id long, share double, answered boolean"


@dataclass
class Items:
    """Benchmark items as word codes; code 0 is any word that no item has."""

    ids: list[int]
    vocabulary: np.ndarray
    words: list[np.ndarray]
    answers: list[np.ndarray | None]

    @property
    def code_type(self) -> type:
        return np.uint16 if len(self.vocabulary) < 1 << 16 else np.uint32

    def codes(self, hashes: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.vocabulary, hashes).clip(max=max(len(self.vocabulary) - 1, 0))
        return np.where(self.vocabulary[at] == hashes, at + 1, 0).astype(self.code_type)

    def stored(self, batch: pa.RecordBatch) -> list[np.ndarray]:
        """The word codes of every document in a batch that ``encoded`` made."""
        return [np.frombuffer(c.as_py(), dtype=self.code_type) for c in batch["codes"]]


def read_items(rows: list) -> Items | None:
    """Items from rows (item_id, text, answer); None if none has a word."""

    def hashed(texts: list[str | None]) -> list[np.ndarray]:
        hashes, first = word_hashes(pc.utf8_lower(pa.array(texts, pa.string())), PUNCTUATION)
        return [hashes[a:b] for a, b in zip(first[:-1], first[1:], strict=True)]

    found = [x for x in zip(rows, hashed([r[1] for r in rows]), hashed([r[2] for r in rows]), strict=True) if len(x[1])]
    if not found:
        return None
    items = Items([r[0] for r, _, _ in found], np.unique(np.concatenate([h for x in found for h in x[1:]])), [], [])
    items.words = [items.codes(w) for _, w, _ in found]
    items.answers = [items.codes(a) if len(a) else None for _, _, a in found]
    return items


def encoded(batches: Iterator[pa.RecordBatch], items: Items) -> Iterator[pa.RecordBatch]:
    """Every document as its word codes; those without any known word are left out."""
    for batch in batches:
        done = 0
        for texts in slices(batch["text"]):
            hashes, first = word_hashes(pc.utf8_lower(texts), PUNCTUATION)
            codes = items.codes(hashes)
            known = [i for i, (a, b) in enumerate(zip(first[:-1], first[1:], strict=True)) if codes[a:b].any()]
            kept = pa.array(known, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [
                    *(batch[name].slice(done, len(texts)).take(kept) for name in ("doc_id", "doc")),
                    pa.array([codes[first[i] : first[i + 1]].tobytes() for i in known], pa.binary()),
                ],
                ["doc_id", "doc", "codes"],
            )
            done += len(texts)


def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in parts of at most PART_DOCUMENTS, which bound the memory for their passages."""
    for batch in batches:
        yield from (batch.slice(i, PART_DOCUMENTS) for i in range(0, batch.num_rows, PART_DOCUMENTS))


def document_counts(batches: Iterator[pa.RecordBatch], items: Items) -> Iterator[pa.RecordBatch]:
    """For each code, the number of documents that have it."""
    counts = np.zeros(len(items.vocabulary) + 1, dtype=np.int64)
    for batch in batches:
        for codes in items.stored(batch):
            counts[np.unique(codes)] += 1
    at = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(at.astype(np.int32)), pa.array(counts[at])], ["code", "n"])


def passages(texts: list[np.ndarray], weights: np.ndarray, space: np.ndarray):
    """Passages with weighted words, as vectors in ``space`` (a row per code, weights included).

    Returns the vectors, each passage's document and first word, and for each weighted word its
    code and its segment; passage i begins with segment i.
    """
    length = np.array([len(t) for t in texts])
    codes = np.concatenate(texts)
    first = np.concatenate([[0], np.cumsum(length)])
    at = np.flatnonzero(weights[codes])
    doc = np.searchsorted(first, at, side="right") - 1
    # A free number between documents keeps their segments apart.
    numbers = np.concatenate([[0], np.cumsum(length // SEGMENT + 2)])
    segment = numbers[doc] + (at - first[doc]) // SEGMENT
    starts = np.flatnonzero(np.diff(segment, prepend=-1))
    if not len(starts):
        return np.zeros((0, space.shape[1]), dtype=np.float32), starts, starts, codes[at], segment
    vectors = np.add.reduceat(space[codes[at]], starts)
    follows = np.flatnonzero(np.diff(segment[starts]) == 1)
    joined = vectors.copy()
    joined[follows] += vectors[follows + 1]
    own = doc[starts]
    own_segment = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(at)))
    return joined, own, (segment[starts] - numbers[own]) * SEGMENT, codes[at], own_segment


def gram_sketch(
    batches: Iterator[pa.RecordBatch], items: Items, weights: np.ndarray, test: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """This task's part of A'A T for the passage matrix A and the random test matrix T."""
    total = np.zeros(test.shape)
    space = (weights[:, None] * test).astype(np.float32)
    for batch in parts(batches):
        vectors, own, start, codes, segment = passages(items.stored(batch), weights, space)
        if not len(vectors):
            continue
        # A word lies in the passage that begins with its segment and in the one before it.
        both = vectors.copy()
        follows = np.flatnonzero((np.diff(own) == 0) & (np.diff(start) == SEGMENT))
        both[follows + 1] += vectors[follows]
        order = np.argsort(codes, kind="stable")
        starts = np.flatnonzero(np.diff(codes[order].astype(np.int64), prepend=-1))
        rows = codes[order][starts]
        total[rows] += weights[rows, None] * np.add.reduceat(both[segment[order]], starts)
    at = np.flatnonzero(total.any(axis=1))
    values = pa.FixedSizeListArray.from_arrays(pa.array(total[at].ravel()), test.shape[1]).cast(pa.list_(pa.float64()))
    yield pa.RecordBatch.from_arrays([pa.array(at.astype(np.int32)), values], ["code", "values"])


def latent_space(sketch: np.ndarray, test: np.ndarray, item_rows: np.ndarray) -> np.ndarray:
    """Leading right singular vectors of passages and items, which count as much as all passages.

    The Nystroem form of the randomised decomposition needs a single look at the passages.
    """
    energy = np.einsum("ij,ij->", test, sketch) / test.shape[1]
    share = energy / max((item_rows**2).sum(), 1e-9) if energy > 0 else 1.0
    sketch = sketch + share * item_rows.T @ (item_rows @ test)
    values, vectors = np.linalg.eigh(test.T @ sketch)
    keep = values > 1e-9 * max(values.max(), 1e-300)
    return np.linalg.svd(sketch @ vectors[:, keep] / np.sqrt(values[keep]), full_matrices=False)[0]


def item_passages(items: Items, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weighted word counts of every item's passages, and the item of each."""
    rows, of = [], []
    for i, words in enumerate(items.words):
        for start in range(0, max(1, len(words) - SEGMENT), SEGMENT):
            rows.append(np.bincount(words[start : start + 2 * SEGMENT], minlength=len(weights)) * weights)
            of.append(i)
    return np.array(rows), np.array(of)


def common_length(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the longest common subsequence, with one bit per element of ``a``."""
    places: dict[int, int] = {}
    for i, x in enumerate(a.tolist()):
        places[x] = places.get(x, 0) | 1 << i
    full = state = (1 << len(a)) - 1
    for x in b.tolist():
        if match := places.get(x, 0) & state:
            state = (state + match | state - match) & full
    return len(a) - state.bit_count()


def item_hits(
    batches: Iterator[pa.RecordBatch], items: Items, weights: np.ndarray, basis: np.ndarray, min_cosine: float
) -> Iterator[pa.RecordBatch]:
    """(doc_id, doc, item_id, share, answered) for each document and item whose passages match."""
    space = (weights[:, None] * basis).astype(np.float32)
    rows, of = item_passages(items, weights)
    wanted = rows @ basis
    length = np.maximum(np.linalg.norm(wanted, axis=1), 1e-6)
    wanted = (wanted / length[:, None]).T.astype(np.float32)
    answers = [a if a is not None else rare_words(w, weights) for w, a in zip(items.words, items.answers, strict=True)]
    for batch in parts(batches):
        texts = items.stored(batch)
        vectors, own, start, _, _ = passages(texts, weights, space)
        best: dict[tuple[int, int], tuple[float, bool]] = {}
        along = vectors @ wanted
        near = (along >= min_cosine * np.linalg.norm(vectors, axis=1, keepdims=True)) & (along >= MIN_REACH * length)
        for p, q in zip(*np.nonzero(near), strict=True):
            doc, item, at = int(own[p]), int(of[q]), int(start[p])
            words = items.words[item]
            around = texts[doc][max(0, at - len(words)) : at + 2 * SEGMENT + len(words)]
            share = common_length(words, around) / len(words)
            answered = share >= PARAPHRASED and bool(np.isin(answers[item], around).mean() >= 0.8)
            best[doc, item] = max(best.get((doc, item), (0.0, False)), (share, answered))
        which = pa.array([d for d, _ in best], pa.int64())
        yield pa.RecordBatch.from_arrays(
            [
                batch["doc_id"].take(which),
                batch["doc"].take(which),
                pa.array([items.ids[i] for _, i in best], pa.int64()),
                pa.array([share for share, _ in best.values()], pa.float64()),
                pa.array([answered for _, answered in best.values()], pa.bool_()),
            ],
            ["doc_id", "doc", "item_id", "share", "answered"],
        )


def rare_words(words: np.ndarray, weights: np.ndarray) -> np.ndarray:
    distinct = np.unique(words)
    return distinct[np.argsort(-weights[distinct], kind="stable")[:ANSWER_WORDS]]


def word_weights(items: Items, counts: np.ndarray, n_docs: int) -> np.ndarray:
    """Inverse document frequencies by code, 0 for words that are common and no item's key words."""
    weights = np.log((n_docs + 1) / (counts + 1)) + 0.1
    common = counts > MAX_DOCUMENT_SHARE * n_docs + 10
    for words in items.words:
        distinct = np.unique(words)
        common[distinct[np.argsort(np.where(counts[distinct] > 0, counts[distinct], np.inf), kind="stable")[:KEY_WORDS]]] = False
    weights[common] = 0
    weights[0] = 0
    return weights


def search_items(codes: DataFrame, n_docs: int, items: Items, min_cosine: float = MIN_COSINE) -> DataFrame:
    """Candidates with the share of the item's words that they have in order, from encoded documents."""
    size = len(items.vocabulary)
    counted = codes.mapInArrow(lambda b: document_counts(b, items), "code int, n long").groupBy("code").agg(F.sum("n"))
    counts = np.zeros(size + 1)
    for code, n in counted.collect():  # one row per word of the items
        counts[code] = n
    weights = word_weights(items, counts, n_docs)

    test = np.random.default_rng(0).standard_normal((size + 1, RANK))
    parts = codes.mapInArrow(lambda b: gram_sketch(b, items, weights, test), "code int, values array<double>")
    summed = parts.groupBy("code").agg(*[F.sum(F.get("values", F.lit(i))).alias(f"v{i}") for i in range(RANK)])
    sketch = np.zeros(test.shape)
    for row in summed.collect():
        sketch[row[0]] = row[1:]
    basis = latent_space(sketch, test, item_passages(items, weights)[0])
    return codes.mapInArrow(
        lambda b: item_hits(b, items, weights, basis, min_cosine), HITS
    )


def find_leaks(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, doc, item_id, share, answered) for every benchmark item found in a document.

    ``share`` is the part of the item's words that a passage has in the same order: 0.7 or more is a
    copy, 0.5 or more a paraphrase if the passage also has the item's answer (column ``answer`` of
    the benchmark, or else most of the item's rarest words). ``doc`` is the row's ``document_key``.

    The benchmark is the list of queries: it is read in blocks of about ITEMS_PER_PASS items. Items
    and documents without words, or null, match nothing. Repeated rows give repeated findings. An
    empty table on either side gives an empty result.
    """
    spark = docs.sparkSession
    slim = docs.select(F.col(doc_id).cast("long").alias("doc_id"), document_key(doc_id, text).alias("doc"), F.col(text).alias("text"))
    answer = F.col("answer").cast("string") if "answer" in benchmark.columns else F.lit(None).cast("string")
    listed = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text", answer.alias("answer"))
    found = spark.createDataFrame([], HITS)
    n_docs = docs.count()
    blocks = -(-listed.count() // ITEMS_PER_PASS)
    for block in range(blocks):
        mine = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block
        items = read_items(listed.filter(mine).orderBy("item_id", "text").collect())
        if items is not None:
            codes = written(slim.mapInArrow(lambda b, items=items: encoded(b, items), "doc_id long, doc long, codes binary"), "word-codes")
            found = found.union(search_items(codes, n_docs, items))
    return found.filter((F.col("share") >= COPIED) | ((F.col("share") >= PARAPHRASED) & F.col("answered")))


def document_key(doc_id: str = "doc_id", text: str = "text") -> Column:
    """Tells documents apart even if their ids are null or repeated."""
    return F.xxhash64(F.col(doc_id), F.col(text))


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents in which no benchmark item is found, with all their columns."""
    leaks = written(find_leaks(docs, benchmark).select(F.col("doc").alias("__leak")).distinct(), "leaks")
    return docs.join(leaks, document_key() == F.col("__leak"), "left_anti")


def contaminated_documents(spark, folder: str) -> DataFrame:
    """Every document that holds benchmark items, with the items and the best match."""
    leaks = find_leaks(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return leaks.groupBy("doc", "doc_id").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids"), F.max("share").alias("best_share")
    ).drop("doc")
