"""Word shingles of Arrow text columns as 64-bit hashes, computed on the raw bytes with numpy."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
#: White space and ASCII punctuation: all bytes but ASCII letters, digits and those of other characters.
PUNCTUATION = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])
#: An odd base for the polynomial word hash, and its inverse modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
#: Texts are hashed in slices of about this many bytes.
SLICE_BYTES = 1 << 20


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache
def power_table(base: int, size: int) -> np.ndarray:
    steps = np.full(size, base, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2**64; those for usual slices are kept."""
    return power_table(base, SLICE_BYTES)[:n] if n <= SLICE_BYTES else power_table.__wrapped__(base, n)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts, and where each text starts and ends in them; null is empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64, count=len(texts) + 1, offset=8 * texts.offset)
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return raw[bounds[0] : bounds[-1]], bounds - bounds[0]


def slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Consecutive parts of a text column, each of about SLICE_BYTES or one longer text."""
    _, bounds = text_bytes(texts)
    start = 0
    while start < len(texts):
        end = max(start + 1, int(np.searchsorted(bounds, bounds[start] + SLICE_BYTES, side="right")) - 1)
        yield texts.slice(start, end - start)
        start = end


def word_hashes(texts: pa.Array, separators: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word, A-Z in lower case, and the number of the first word of each text."""
    raw, bounds = text_bytes(texts)
    if not len(raw):
        return np.zeros(0, dtype=np.uint64), np.zeros(len(bounds), dtype=np.int64)
    inside = ~separators[raw]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    # A word ends with its text.
    edges = bounds[(bounds > 0) & (bounds < len(raw))]
    starts[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends)
    sums = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum((_LOWER[raw].astype(np.uint64) + np.uint64(1)) * powers(_BASE, len(raw)), out=sums[1:])
    hashes = (sums[ends + 1] - sums[starts]) * powers(_INVERSE, len(raw))[starts]
    return mixed(hashes), np.searchsorted(starts, bounds)


def shingle_hashes(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every run of ``size`` words, and where each text's runs start.

    A text of fewer words has one run, all of it; a text without words has none.
    """
    hashes, first = word_hashes(texts)
    counts = np.diff(first)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    bounds = np.concatenate([[0], np.cumsum(runs)])
    at = np.arange(bounds[-1]) + np.repeat(first[:-1] - bounds[:-1], runs)
    end = np.repeat(first[1:], runs)
    total = np.zeros(len(at), dtype=np.uint64)
    padded = np.concatenate([hashes, np.zeros(size, dtype=np.uint64)])
    for i, factor in enumerate(powers(0xD1342543DE82EF95, size + 1)[1:]):
        total += np.where(at + i < end, padded[at + i] * factor, np.uint64(0))
    return mixed(total), bounds


def runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.RecordBatch]:
    """The same rows, sorted by ``keys`` already, in batches that never part rows of one key."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        changed = np.flatnonzero(key_changes(batch, keys))
        if held and all(held[-1][k][-1].equals(batch[k][0]) for k in keys):
            if not len(changed):
                held.append(batch)
                continue
        cut = int(changed[-1]) + 1 if len(changed) else 0
        yield from combined([*held, batch.slice(0, cut)])
        held = [batch.slice(cut)]
    yield from combined(held)


def combined(batches: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return iter(pa.Table.from_batches(batches).combine_chunks().to_batches() if batches else [])


def key_changes(batch: pa.RecordBatch, keys: list[str]) -> np.ndarray:
    """Whether each row but the first differs from the one before it in any key."""
    changed = np.zeros(max(batch.num_rows - 1, 0), dtype=bool)
    for k in keys:
        values = batch[k].to_numpy(zero_copy_only=False)
        changed |= values[1:] != values[:-1]
    return changed
