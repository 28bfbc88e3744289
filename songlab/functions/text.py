"""Column functions for lyrics text.

Every function maps a Column to a Column, passes null through, and (apart from
:func:`stem_terms`) compiles to built-in JVM expressions so it stays inside
whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from songlab.functions.porter2 import stem
from songlab.functions.stopwords import ENGLISH_STOP_WORDS

# Whitespace as the corpus jobs define it: the Unicode White_Space characters
# plus the information separators U+001C-U+001F, as a Java regex class body.
WHITESPACE_CHARS = (
    r"\t\n\x0B\f\r\x1C-\x20\x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000"
)
WHITESPACE_RUN = f"[{WHITESPACE_CHARS}]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_header_line(c: Column | str) -> Column:
    """Drop everything up to the first line feed and the line feeds right after it.

    Text without a line feed is unchanged; a carriage return is an ordinary character.
    """
    return F.regexp_replace(_col(c), r"\A[^\n]*\n+", "")


def collapse_whitespace(c: Column | str) -> Column:
    """Replace each whitespace run with one space, without trimming."""
    return F.regexp_replace(_col(c), WHITESPACE_RUN, " ")


def sanitize_field(c: Column | str) -> Column:
    """Replace each run of whitespace and commas with one space (safe for line-based CSV)."""
    return F.regexp_replace(_col(c), f"[{WHITESPACE_CHARS},]+", " ")


def trim_whitespace(c: Column | str) -> Column:
    """Remove leading and trailing whitespace (Unicode White_Space and U+001C-U+001F)."""
    return F.regexp_replace(_col(c), f"\\A{WHITESPACE_RUN}|{WHITESPACE_RUN}\\z", "")


def has_text(c: Column | str) -> Column:
    """True when the text holds a non-whitespace character; null for null text."""
    return _col(c).rlike(f"[^{WHITESPACE_CHARS}]")


def normalize_text(c: Column | str) -> Column:
    """Lowercase ASCII words, digits and underscores separated by single spaces.

    Every run of other characters (accented letters and apostrophes included)
    becomes one space; the result is lowercased and trimmed.
    """
    # In Java, \W is [^A-Za-z0-9_]. Written out, that class is matched through a chain of
    # small objects, several times slower and slower still when many tasks share a JVM.
    return F.trim(F.lower(F.regexp_replace(_col(c), r"\W+", " ")))


def tokenize(normalized: Column | str) -> Column:
    """Split normalized text at spaces, in order, never emitting an empty token."""
    return F.filter(F.split(_col(normalized), " "), lambda t: t != "")


def text_tokens(c: Column | str) -> Column:
    """Tokens of raw text: :func:`normalize_text` followed by :func:`tokenize`."""
    return tokenize(normalize_text(c))


def english_stop_words() -> list[str]:
    """The English stop-word list of the classifier (Spark's default list, 181 words)."""
    return list(ENGLISH_STOP_WORDS)


def remove_stop_words(tokens: Column | str, words: list[str] | None = None) -> Column:
    """Drop tokens that equal a stop word, ignoring case; order and repeats are kept."""
    stop = [w.lower() for w in (words if words is not None else english_stop_words())]
    return F.filter(_col(tokens), lambda t: ~F.lower(t).isin(stop))


def join_terms(terms: Column | str) -> Column:
    """Join terms with single spaces; an empty list gives '' and null stays null."""
    return F.array_join(_col(terms), " ")


# Stems are cached per Python worker: corpora repeat a small set of distinct
# tokens, so most lookups hit. The cache is cleared when it reaches this size.
_STEM_CACHE_LIMIT = 100_000
_stem_cache: dict[str, str] = {}


def _stem_cached(token: str) -> str:
    hit = _stem_cache.get(token)
    if hit is None:
        if len(_stem_cache) >= _STEM_CACHE_LIMIT:
            _stem_cache.clear()
        hit = stem(token)
        _stem_cache[token] = hit
    return hit


def stem_lists(lists: pa.ListArray) -> pa.ListArray:
    """Stem every token of the lists. Only different tokens become Python strings."""
    tokens = lists.flatten().dictionary_encode()
    stems = pa.array([_stem_cached(t) for t in tokens.dictionary.to_pylist()], pa.string())
    ends = np.cumsum(lists.value_lengths().fill_null(0).to_numpy(), dtype=np.int32)
    offsets = pa.array(np.concatenate([np.zeros(1, np.int32), ends]))
    return pa.ListArray.from_arrays(offsets, stems.take(tokens.indices), mask=lists.is_null())


@F.arrow_udf(T.ArrayType(T.StringType()))
def _stem_arrays(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for lists in batches:
        yield stem_lists(lists)


def stem_terms(tokens: Column | str) -> Column:
    """Replace every token by its English Snowball (Porter2) stem; null stays null.

    Runs as an Arrow UDF with a per-worker stem cache.
    """
    return _stem_arrays(_col(tokens))


def text_terms(c: Column | str, stop_words: list[str] | None = None, stemmed: bool = True) -> Column:
    """Classifier terms of raw text: normalize, tokenize, drop stop words, stem."""
    kept = remove_stop_words(text_tokens(c), stop_words)
    return stem_terms(kept) if stemmed else kept
