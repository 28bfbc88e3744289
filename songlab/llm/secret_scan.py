"""Find secrets in texts, and confirm by structure what only looks random.

Patterns find assigned passwords and tokens, cloud access keys and long hex runs. Beyond
those, base64 and hex runs are decoded and reported if their bytes have the structure of a
private key: nested ASN.1 lengths that add up after a version number, or the private SSH format.
Signed tokens are reported if their header names an algorithm. Public keys, certificates and
keys that are themselves encrypted are no secrets.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: In the order of spans that start at the same character.
KINDS = ("assign", "access", "hex", "signed_token", "private_key", "ssh_key")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
SIGNED_TOKEN = re.compile(r"(?<![A-Za-z0-9_-])(eyJ[A-Za-z0-9_-]+)\.([A-Za-z0-9_-]+)\.([A-Za-z0-9_-]+)")
#: Between lines of base64: a line break, plain or escaped, with spaces and tabs around it.
BREAK = r"[\x20\t]*+(?:\r?\n|(?:\\r)?\\n)[\x20\t]*+"
#: Base64 in one run or wrapped into lines of equal style, not from within an escaped line break, and runs of hex digits in either case.
BASE64 = re.compile(
    rf"(?:(?<![A-Za-z0-9+/])(?!(?<=\\)[nr])|(?<=\\n))[A-Za-z0-9+/]{{40,}}(?:{BREAK}[A-Za-z0-9+/]{{16,}})*(?:{BREAK}[A-Za-z0-9+/]{{1,15}})?={{0,2}}"
)
ANY_HEX = re.compile(r"(?<![0-9A-Fa-f])(?:[0-9A-Fa-f]{2}){24,}(?![0-9A-Fa-f])")
SPAN = T.StructType().add("start", T.IntegerType()).add("kind_order", T.IntegerType()).add("end", T.IntegerType()).add("kind", T.StringType())


def der_end(data: bytes, at: int = 0, limit: int | None = None, depth: int = 0) -> int | None:
    """End of the ASN.1 element at ``at`` if its length, and those nested in it, fit before ``limit``; else None."""
    limit = len(data) if limit is None else limit
    if at + 2 > limit or depth > 16:
        return None
    tag, length, start = data[at], data[at + 1], at + 2
    if length & 0x80:
        size = length & 0x7F
        if not 1 <= size <= 4 or start + size > limit:
            return None
        length, start = int.from_bytes(data[start : start + size], "big"), start + size
    end = start + length
    if end > limit:
        return None
    if tag & 0x20:  # holds other elements
        while start < end:
            inner = der_end(data, start, end, depth + 1)
            if inner is None:
                return None
            start = inner
    return end


def key_structure(data: bytes) -> str | None:
    """The kind of private key that the bytes encode, if any."""
    if data.startswith(b"openssh-key-v1\0"):
        return "ssh_key"
    if data[:1] == b"\x30" and len(data) >= 24 and (end := der_end(data)) is not None:
        start = 2 + (data[1] & 0x7F if data[1] & 0x80 else 0)
        # A public key begins with its algorithm or its modulus, a certificate with a sequence.
        if data[start : start + 3] in (b"\x02\x01\0", b"\x02\x01\x01") and start + 3 < end:
            return "private_key"
    return None


def decoded_base64(run: str) -> bytes:
    plain = re.sub(r"\\[rn]|[\s=]", "", run)
    plain = plain[: len(plain) - (len(plain) % 4 == 1)]
    return base64.b64decode(plain + "=" * (-len(plain) % 4))


def is_signed_token(header: str) -> bool:
    try:
        fields = json.loads(base64.urlsafe_b64decode(header + "=" * (-len(header) % 4)))
    except (ValueError, RecursionError):
        return False
    return isinstance(fields, dict) and "alg" in fields


def secret_spans(text: str | None) -> list[tuple[int, int, int, str]]:
    """(start, order of kind, end, kind) of every secret in the text, in order."""
    if not text:
        return []
    found = [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [(m.start(), m.end(), "access") for m in ACCESS.finditer(text) if len(m[0]) >= 18]
    found += [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]
    found += [(m.start(), m.end(), "signed_token") for m in SIGNED_TOKEN.finditer(text) if is_signed_token(m[1])]
    for pattern, decode in ((BASE64, decoded_base64), (ANY_HEX, binascii.unhexlify)):
        for m in pattern.finditer(text):
            if kind := key_structure(decode(m[0])):
                found.append((m.start(), m.end(), kind))
    return sorted((start, KINDS.index(kind), end, kind) for start, end, kind in found)


@F.pandas_udf(T.ArrayType(SPAN))
def find_secrets(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """All secrets of each text; none for null or empty texts."""
    for batch in texts:
        yield batch.map(secret_spans)


def joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def scan_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``secrets``: an array of (start, kind_order, end, kind), offsets in code points.

    The whole text is scanned. Null and empty texts have no secrets. An input column named
    ``secrets`` is replaced. Repeated rows are scanned each; an empty table stays empty.
    """
    return docs.withColumn("secrets", find_secrets(F.col(text)))


def scan_documents(spark, folder: str) -> DataFrame:
    """Counts, a digest and the places of the secrets in every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    of_kind = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    by_pattern = F.filter("secrets", lambda s: s["kind_order"] < 3)
    return scan_secrets(docs).select(
        "doc_id",
        of_kind("assign").alias("n_assign"),
        of_kind("access").alias("n_access"),
        of_kind("hex").alias("n_hex"),
        F.sha2(joined(by_pattern).cast("binary"), 256).alias("base_sha256"),
        joined(F.col("secrets")).alias("spans"),
    )
