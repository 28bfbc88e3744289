"""All credentials and keys here are made up for the tests."""

from __future__ import annotations

import base64
import hashlib
import json
import random
import re

from songlab.llm.secret_scan import der_end, scan_documents, scan_secrets, secret_spans

TOKEN = ".".join(base64.urlsafe_b64encode(x).decode().rstrip("=") for x in (json.dumps({"alg": "HS256"}).encode(), b'{"sub":"made-up"}', b"signature-bytes"))


def der(tag: int, body: bytes) -> bytes:
    length = bytes([len(body)]) if len(body) < 128 else b"\x82" + len(body).to_bytes(2, "big")
    return bytes([tag]) + length + body


KEY = der(0x30, der(0x02, b"\0") + der(0x30, der(0x02, b"\x05" * 40)) + der(0x04, b"\x07" * 120))


def kinds(text):
    return [(text[start:end], kind) for start, _, end, kind in secret_spans(text)]


def test_patterns():
    assert kinds("é my PassWord = 'abcdefghijkl' ok") == [("PassWord = 'abcdefghijkl", "assign")]
    assert kinds("token: short") == []
    # The leftmost match uses up its text even if it fails.
    assert kinds("secret=token:abcdefghijklm") == []
    assert kinds("AKIA" + "A1B2" * 4 + " AKIASHORT") == [("AKIA" + "A1B2" * 4, "access")]
    assert kinds("x0123456789abcdefg") == [("0123456789abcdef", "hex")]


def test_structures_are_confirmed_and_look_alikes_are_not():
    assert kinds(f"see {TOKEN} end") == [(TOKEN, "signed_token")]
    wrapped = base64.encodebytes(KEY).decode().strip()
    assert kinds(f"-----\n{wrapped}\n-----") == [(wrapped, "private_key")]
    assert (KEY.hex().upper(), "private_key") in kinds(KEY.hex().upper())
    assert kinds("Supercalifragilisticexpialidocious" * 3) == []
    assert der_end(KEY) == len(KEY) and der_end(KEY[:-1]) is None
    # The inner element says that it is longer than the one around it.
    assert der_end(der(0x30, b"\x02\x05\0") + bytes(20)) is None


def test_public_keys_and_certificates_are_no_secrets():
    algorithm = der(0x30, der(0x06, b"\x2a\x86\x48\x86\xf7\x0d\x01\x01\x01") + b"\x05\0")
    modulus = der(0x02, b"\0" + b"\xc3" * 64)
    public = der(0x30, algorithm + der(0x03, b"\0" + der(0x30, modulus + der(0x02, b"\1\0\1"))))
    certificate = der(0x30, der(0x30, b"\xa0\x03\x02\x01\x02" + der(0x02, b"\x11" * 8) + algorithm) + algorithm + der(0x03, b"\0" + b"\x0f" * 64))
    field = lambda data: len(data).to_bytes(4, "big") + data
    for data in (public, certificate, der(0x30, modulus + der(0x02, b"\1\0\1")), field(b"ssh-rsa") + field(b"\1\0\1") + field(b"\xc3" * 64)):
        assert kinds(base64.b64encode(data).decode()) == []
    private = der(0x30, der(0x02, b"\0") + algorithm + der(0x04, b"\x5a" * 60))
    ssh = b"openssh-key-v1\0" + field(b"none") * 2 + field(b"\x5a" * 60)
    for data, kind in ((private, "private_key"), (ssh, "ssh_key")):
        assert [k for _, k in kinds(base64.b64encode(data).decode())] == [kind]


def test_keys_in_indented_and_escaped_lines():
    lines = base64.encodebytes(KEY).decode().split()
    for gap in ("\n    ", "\r\n\t", " \n  ", "\\n", "\\r\\n"):
        wrapped = gap.join(lines)
        assert kinds(f"key: |{gap}-----BEGIN-----{gap}{wrapped}{gap}-----END-----{gap}") == [(wrapped, "private_key")]


def test_digests_match_a_plain_version(spark, tmp_path):
    """The patterns of the three plain kinds, applied one after the other."""
    rng = random.Random(5)
    parts = ["token=", "Secret : ", "api-key", "api_key:'", "AKIA", "\n", " ", "é", "0123456789abcdef", "abcdefghijkl", "Z9", "Q7X", "pass", "password=", '"', "=/+"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 60))) for _ in range(300)] + [None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    for row in scan_documents(spark, str(tmp_path)).collect():
        text = texts[row.doc_id] or ""
        assign = re.finditer(r"""(?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text)
        found = [(m.start(), 0, "assign", m.end()) for m in assign if len(m[1]) >= 12]
        found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
        found += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
        plain = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(found))
        assert row.base_sha256 == hashlib.sha256(plain.encode()).hexdigest()
        assert [row.n_assign, row.n_access, row.n_hex] == [sum(f[1] == i for f in found) for i in range(3)]


def test_odd_rows(spark):
    long = "word " * 100_000 + "api_key=abcdefghijklmnop"
    rows = [(None, "clash"), ("", None), (long, None), (long, None)]
    found = [len(r.secrets) for r in scan_secrets(spark.createDataFrame(rows, "text string, secrets string")).collect()]
    assert found == [0, 0, 1, 1]
    assert scan_secrets(spark.createDataFrame([], "text string")).count() == 0
