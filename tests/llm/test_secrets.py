"""Secrets against plain patterns and against keys of known structure. All are made up for the tests."""

import base64
import json
import random
import re

import pytest

from ledgerflow.llm import secrets

RULES = {"assign": r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         "access": r"AKIA[A-Z0-9]+", "hex": r"[0-9a-f]+"}


def element(tag, *parts):
    data = b"".join(parts)
    size = bytes([len(data)]) if len(data) < 128 else b"\x82" + len(data).to_bytes(2)
    return bytes([tag]) + size + data


def number(size):
    return element(2, random.Random(size).randbytes(size))


ALGORITHM = element(0x30, element(6, b"\x2b\x65\x70"))
FIELD = lambda data: len(data).to_bytes(4) + data
KEYS = {
    "rsa": element(0x30, element(2, b"\0"), *map(number, (65, 3, 64, 33, 33, 32, 32, 33))),
    "any": element(0x30, element(2, b"\0"), ALGORITHM, element(4, element(4, bytes(range(32))))),
    "curve": element(0x30, element(2, b"\1"), element(4, bytes(range(32)))),
    "encrypted": element(0x30, ALGORITHM, element(4, bytes(range(200)))),
    "openssh": b"openssh-key-v1\0" + FIELD(b"none") + FIELD(b"none") + FIELD(b"") + (1).to_bytes(4) + FIELD(bytes(51)) + FIELD(bytes(136)),
}
OTHERS = {
    "public": element(0x30, ALGORITHM, element(3, bytes(33))),
    "cut": KEYS["rsa"][:-9],
    "random": random.Random(1).randbytes(200),
}


def token(header, size):
    part = lambda data: base64.urlsafe_b64encode(data).decode().rstrip("=")
    return ".".join([part(json.dumps(header).encode()), part(b'{"sub":"1"}'), part(random.Random(2).randbytes(size))])


@pytest.mark.parametrize("name", KEYS)
def test_private_keys(name):
    for text in (base64.encodebytes(KEYS[name]).decode(), base64.b64encode(KEYS[name]).decode(), KEYS[name].hex(), KEYS[name].hex().upper()):
        text = "-----BEGIN KEY-----\n" + text.strip()
        tail = "\nmore\nwords" if name != "openssh" else "\n-----END KEY-----"
        spans = [s for s in secrets.secret_spans("é " + text + tail) if s[0] == "private_key"]
        assert spans == [("private_key", 22, 2 + len(text))]


@pytest.mark.parametrize("name", OTHERS)
def test_other_encoded_data(name):
    for text in (base64.encodebytes(OTHERS[name]).decode(), OTHERS[name].hex()):
        assert not [s for s in secrets.secret_spans(text) if s[0] == "private_key"]


def test_signed_tokens():
    good = [token({"alg": "HS256"}, 32), token({"typ": "JWT", "alg": "RS256"}, 256), token({"alg": "ES512"}, 132)]
    bad = [token({"alg": "HS256"}, 31), token({"alg": "none"}, 32), token({"alg": ["HS256"]}, 32), token({}, 32), token(["alg"], 32), "eyJhbGciOiJIUzI1NiJ9.x.y"]
    assert [s for t in good for s in secrets.secret_spans(f"é {t}.")] == [("signed_token", 2, 2 + len(t)) for t in good]
    assert not [s for t in bad for s in secrets.secret_spans(t)]


def test_rules_on_odd_texts(spark):
    rng = random.Random(5)
    parts = ["password", "Token", "SECRET", "api_key", "apiKEY", "ſecret", "toKen", "=", ":", " ", " ", "'", '"', "AKIA", "AKIAAAAABBBBCCCC", "0f" * 9, "0f" * 16, "abc.def-", "é", "\n", "😀"]
    texts = [None, "", "word " * 100_000 + "token=abcdefgh"] + ["".join(rng.choice(parts) for _ in range(rng.randint(1, 30))) for _ in range(2000)]
    rows = spark.createDataFrame(list(enumerate(texts)) + [(None, "token=abcdefgh"), (5, texts[5])], "doc_id long, text string").selectExpr("*", "1 as spans")
    found = secrets.find_secrets(rows).collect()
    assert len(found) == len(texts) + 2
    for row in found:
        text = "token=abcdefgh" if row.doc_id is None else texts[row.doc_id] or ""
        expected = [(kind, m.start(), m.end()) for kind, pattern in RULES.items() for m in re.finditer(pattern, text)
                    if {"assign": lambda: len(m[2]) >= 8, "access": lambda: len(m[0]) >= 16, "hex": lambda: len(m[0]) >= 32}[kind]()]
        assert [tuple(s) for s in row.spans if s.kind in secrets.RULES] == sorted(expected, key=lambda s: (s[1], list(RULES).index(s[0])))
    assert secrets.find_secrets(rows.limit(0)).count() == 0
