"""Group spelling variants: vocabulary words that differ by one letter, searched in an FM-index.

A word with one error has an exact half. So every word is searched twice: its first half is
matched exactly and extended to the right, and its second half to the left, either with one
inserted, deleted or replaced letter in the other half. Words are dealt out by such halves, and
each task indexes the words it gets in both directions. A search is an interval of suffix
ranks, which a letter narrows.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from songlab.llm.common import written
from songlab.llm.shingles import key_changes, runs

LETTERS = re.compile(r"[A-Za-zÀ-ÿ]+")
#: Words that one index holds at most; more words with one half are searched index by index.
INDEX_WORDS = 20_000
#: Words searched at a time.
SEARCHED = 4_000
#: Different words that a task counts before it hands them on.
COUNTED = 500_000


class WordIndex:
    """Suffix ranks of delimited words, read so that a search runs from a word's first letter to its last."""

    def __init__(self, words: list[np.ndarray]):
        count = len(words)
        # Every word is stored backwards and ends with a delimiter of its own, which sorts before all letters.
        text = np.concatenate([np.append(w[::-1], 0) for w in words]).astype(np.int64)
        owner = np.repeat(np.arange(count), [len(w) + 1 for w in words])
        rank = np.where(text == 0, owner, text + count)
        step, size = 1, len(text)
        while True:
            rank = np.unique(rank, return_inverse=True)[1]
            if rank.max() == size - 1:
                break
            rank = rank * (size + 1) + np.append(rank[step:] + 1, np.zeros(min(step, size), dtype=np.int64))[:size]
            step *= 2
        order = np.argsort(rank)
        self.size, self.roots = size, count
        self.owner = owner[order]
        # The letter before each suffix; the letters of one kind, in order of rank, lead to the longer suffixes.
        self.before = text[order - 1]
        self.keys = np.sort(self.before * size + np.arange(size))

    def step(self, letters: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The intervals after one more letter of each search."""
        return np.searchsorted(self.keys, letters * self.size + low), np.searchsorted(self.keys, letters * self.size + high)

    def ends(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The word that ends at each interval, or -1."""
        row = self.keys[np.minimum(np.searchsorted(self.keys, low), self.size - 1)]
        return np.where((row >= low) & (row < high), self.owner[np.minimum(row, self.size - 1)], -1)

    def children(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(search, letter, low, high) for every letter that can follow in each search."""
        both, search = np.unique(low * (self.size + 1) + high, return_inverse=True)
        start, end = both // (self.size + 1), both % (self.size + 1)
        n = end - start
        rows = np.arange(n.sum()) + np.repeat(start - np.cumsum(n) + n, n)
        most = int(self.before.max()) + 1
        pairs = np.unique(np.repeat(np.arange(len(both)), n) * most + self.before[rows])
        pairs = pairs[pairs % most > 0]
        node, letter = pairs // most, pairs % most
        first, n = np.searchsorted(node, np.arange(len(both))), np.bincount(node, minlength=len(both))
        low, high = self.step(letter, start[node], end[node])
        of = np.repeat(np.arange(len(search)), n[search])
        at = np.arange(len(of)) + np.repeat(first[search] - np.cumsum(n[search]) + n[search], n[search])
        return of, letter[at], low[at], high[at]


def one_error_matches(index: WordIndex, words: list[np.ndarray], exact: np.ndarray) -> np.ndarray:
    """Pairs (word, indexed word) one error apart whose first ``exact`` letters are equal."""
    size = np.array([len(w) for w in words])
    start = np.cumsum(size + 1) - size - 1
    text = np.concatenate([np.append(w, 0) for w in words]).astype(np.int64)
    q, low, high = np.arange(len(words)), np.zeros(len(words), dtype=np.int64), np.full(len(words), index.roots)
    wrong: tuple[np.ndarray, ...] = tuple(np.zeros(0, dtype=np.int64) for _ in range(4))
    found, at = [], 0
    while len(q) or len(wrong[0]):
        # Searches with their error behind them match the rest exactly.
        w, place, lo, hi = wrong
        done = place == size[w]
        match = index.ends(lo[done], hi[done])
        found.append(np.stack([w[done][match >= 0], match[match >= 0]], axis=1))
        w, place, lo, hi = w[~done], place[~done], lo[~done], hi[~done]
        lo, hi = index.step(text[start[w] + place], lo, hi)
        parts = [(w, place + 1, lo, hi)]
        open_ = at >= exact[q]
        if open_.any():
            w, lo, hi = q[open_], low[open_], high[open_]
            of, letter, child_low, child_high = index.children(lo, hi)
            expected = text[start[w[of]] + at]
            other = letter != expected
            of, child_low, child_high, more = of[other], child_low[other], child_high[other], expected[other] > 0
            parts.append((w[of], np.full(len(of), at), child_low, child_high))
            parts.append((w[of][more], np.full(int(more.sum()), at + 1), child_low[more], child_high[more]))
            left = size[w] > at
            parts.append((w[left], np.full(int(left.sum()), at + 1), lo[left], hi[left]))
        wrong = tuple(np.concatenate(x) for x in zip(*parts, strict=True))
        alive = wrong[3] > wrong[2]
        wrong = tuple(x[alive] for x in wrong)
        going = size[q] > at
        q, low, high = q[going], low[going], high[going]
        low, high = index.step(text[start[q] + at], low, high)
        q, low, high = q[high > low], low[high > low], high[high > low]
        at += 1
    return np.unique(np.concatenate(found), axis=0)


def letters_of(words: list[str]) -> list[np.ndarray]:
    """The words as numbers from 1 for each letter that occurs, in code-point order."""
    text = np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32)
    numbers = np.unique(text, return_inverse=True)[1] + 1
    return np.split(numbers, np.cumsum([len(w) for w in words])[:-1])


def near_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(word, n_near, form_n, form) from the words of each half; a word may have several rows.

    Rows (left, half, block, word, n, indexed, searched) come sorted by the first three.
    """
    for batch in runs(batches, ["left", "half", "block"]):
        bounds = np.concatenate([[0], np.flatnonzero(key_changes(batch, ["left"])) + 1, [batch.num_rows]])
        for start, end in zip(bounds[:-1], bounds[1:], strict=True):
            part = batch.slice(start, end - start)
            yield from searched(part, part["left"][0].as_py())


def searched(batch: pa.RecordBatch, left: bool) -> Iterator[pa.RecordBatch]:
    """Search the words of whole groups. One index serves them all, as a group's words alone begin with its half.

    Of the blocks of one group, each is searched for itself.
    """
    words, n = batch["word"].to_pylist(), batch["n"].to_numpy()
    letters = letters_of(words)
    indexed, wanted = (np.flatnonzero(batch[c].to_numpy(zero_copy_only=False)) for c in ("indexed", "searched"))
    group = np.concatenate([[0], np.cumsum(key_changes(batch, ["half", "block"]))])
    if not len(indexed):
        return
    # A group's number stands before its words, so that equal words of other groups aren't met.
    named = [np.concatenate([[g], w if left else w[::-1]]) for g, w in zip(group + 1 + max(int(x.max()) for x in letters), letters, strict=True)]
    index = WordIndex([named[i] for i in indexed])
    # Best forms first: the most frequent, then the smallest in code-point order.
    order = np.array(sorted(range(len(indexed)), key=lambda i: (-n[indexed[i]], words[indexed[i]])))
    place = np.empty(len(order), dtype=np.int64)
    place[order] = np.arange(len(order))
    for at in range(0, len(wanted), SEARCHED):
        own = wanted[at : at + SEARCHED]
        half = np.array([len(words[i]) // 2 for i in own])
        exact = 1 + (half if left else np.array([len(words[i]) for i in own]) - half)
        pairs = one_error_matches(index, [named[i] for i in own], exact)
        if not left:
            # Those with an equal first half are found from there.
            new = [words[indexed[b]][: half[a]] != words[own[a]][: half[a]] for a, b in pairs.tolist()]
            pairs = pairs[np.array(new, dtype=bool)]
        if len(pairs):
            a, first = np.unique(pairs[:, 0], return_index=True)
            best = indexed[order[np.minimum.reduceat(place[pairs[:, 1]], first)]]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([words[own[i]] for i in a], pa.string()), pa.array(np.diff(np.append(first, len(pairs)))),
                    pa.array(n[best]), pa.array([words[i] for i in best], pa.string()),
                ],
                ["word", "n_near", "form_n", "form"],
            )


def counted_words(batches: Iterator[pa.RecordBatch], min_length: int) -> Iterator[pa.RecordBatch]:
    """(word, n) of all texts; a word may have several rows."""
    counts: Counter[str] = Counter()

    def rows() -> pa.RecordBatch:
        long = {w: n for w, n in counts.items() if len(w) >= min_length}
        return pa.RecordBatch.from_arrays([pa.array(long, pa.string()), pa.array(long.values(), pa.int64())], ["word", "n"])

    for batch in batches:
        for text in batch["text"]:
            # The case of bytes changes for A-Z only.
            counts.update(LETTERS.findall((text.as_py() or "").encode().lower().decode()))
            if len(counts) > COUNTED:
                yield rows()
                counts.clear()
    yield rows()


def vocabulary(docs: DataFrame, text: str = "text", min_length: int = 5, min_count: int = 3) -> DataFrame:
    """(word, n): the runs of Latin letters in all texts, A-Z in lower case, and how often they occur.

    Words shorter than ``min_length`` code points or rarer than ``min_count`` are left out. Null and empty
    texts have no words. Repeated rows count each.
    """
    counts = docs.select(F.col(text).alias("text")).mapInArrow(lambda b: counted_words(b, min_length), "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count)


def filed(words: DataFrame) -> DataFrame:
    """Every word under the halves by which it can be searched and found, in blocks of bounded size.

    A word is found by words one letter shorter or longer too, whose halves may end one letter apart.
    """
    size = F.length("word")
    cuts = F.array_distinct(F.array(*[F.floor((size + d) / 2).cast("int") for d in (-1, 0, 1)]))
    rest = F.array_distinct(F.array(*[(size + d - F.floor((size + d) / 2)).cast("int") for d in (-1, 0, 1)]))
    halves = F.concat(
        F.transform(cuts, lambda k: F.struct(
            F.lit(True).alias("left"), F.col("word").substr(F.lit(1), k).alias("half"), (k == F.floor(size / 2)).alias("searched"))),
        F.transform(rest, lambda k: F.struct(
            F.lit(False).alias("left"), F.col("word").substr(size - k + 1, k).alias("half"), (k == size - F.floor(size / 2)).alias("searched"))),
    )
    rows = words.select("word", "n", F.explode(halves).alias("h")).select("word", "n", "h.*")
    large = rows.groupBy("left", "half").agg(F.count(F.lit(1)).alias("words")).filter(F.col("words") > INDEX_WORDS)
    blocks = large.select("left", "half", F.ceil(F.col("words") / INDEX_WORDS).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("word"), F.coalesce("blocks", F.lit(1))).cast("int")
    return (
        rows.join(blocks, ["left", "half"], "left")
        .withColumn("own", own)
        .withColumn("block", F.explode(F.when(F.col("searched"), F.sequence(F.lit(0), F.coalesce("blocks", F.lit(1)) - 1)).otherwise(F.array("own"))))
        .select("left", "half", "block", "word", "n", (F.col("block") == F.col("own")).alias("indexed"), "searched")
    )


def spelling_variants(words: DataFrame, times: int = 2) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every row (word, n) of a vocabulary.

    Words are near if they differ by one inserted, deleted or replaced code point; ``n_near`` counts them.
    ``form`` is the near word with the largest ``n``, of equals the smallest in code-point order, if it is at
    least ``times`` times as frequent as the word itself; else null. ``root`` is the last form reached from
    form to form, or the word itself.

    Repeated words are added up first. Null and empty words are left out. An empty table gives an empty result.
    """
    clean = words.filter(F.length("word") > 0).groupBy("word").agg(F.sum(F.coalesce("n", F.lit(0))).cast("long").alias("n"))
    words = written(clean, "vocabulary")
    order = ["left", "half", "block"]
    near = (
        filed(words).repartition(*order).sortWithinPartitions(*order)
        .mapInArrow(near_words, "word string, n_near long, form_n long, form string")
        .groupBy("word")
        .agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("n"), F.col("form").alias("form"))).alias("best"))
    )
    better = F.coalesce(-F.col("best.n") >= times * F.col("n"), F.lit(False))
    formed = written(
        words.join(near, "word", "left").select(
            "word", F.when(better, F.col("best.form")).alias("form"), "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(better, -F.col("best.n")).alias("form_n"),
        ),
        "word-forms",
    )
    # Every pass doubles the forms that a link spans. Forms grow in frequency, so chains are short.
    links = formed.filter("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = links.select(F.col("word").alias("via"), F.col("root").alias("next"))
        joined = written(links.join(further, F.col("root") == F.col("via"), "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word-roots")
        links = joined.select("word", "root")
        if joined.filter("moved").isEmpty():
            break
    return formed.join(links, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_variants(docs: DataFrame) -> DataFrame:
    """Spelling variants among all words of the documents' texts."""
    return spelling_variants(vocabulary(docs))
