"""Secrets in texts: assigned passwords, access keys, long hex strings, private keys, signed tokens.

Rules find the usual written forms. Runs of base64 or hex are then decoded, and reported as
private keys or signed tokens only if their structure holds: every nested length of a key must
fit the bytes around it, and a token's header must name an algorithm whose signatures have the
length of the one that follows. Random strings, images and public keys don't pass.
"""

from __future__ import annotations

import base64
import binascii
import json
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ledgerflow.llm.arrow import Batch, map_batches

RULES = ("assign", "access", "hex")
KINDS = (*RULES, "private_key", "signed_token")
Span = tuple[str, int, int]

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")

#: Keys begin with an ASN.1 sequence (0x30) or OpenSSH's magic words, which fixes their first characters.
_BASE64_KEYS = (re.compile(r"M[A-I][A-Za-z0-9+/]{40,}(?:\r?\n[A-Za-z0-9+/]+)*={0,2}"),
                re.compile(r"b3BlbnNzaC1rZXktdjE[A-Za-z0-9+/]{40,}(?:\r?\n[A-Za-z0-9+/]+)*={0,2}"))
_HEX_RUN = re.compile(r"[0-9A-Fa-f]{64,}")
#: The header of a signed token is an object, so its first letters are those of an opening brace.
_TOKEN = re.compile(r"(?<![A-Za-z0-9_-])(e[wy][A-Za-z0-9_-]{10,})\.([A-Za-z0-9_-]+)\.([A-Za-z0-9_-]+)")

#: Texts without any of these hold no secret. One pass over a column of texts finds them.
_TRACE = (r"(?i:password|passwd|secret|token|api_?key)|AKIA[A-Z0-9]{12}|[0-9A-Fa-f]{32}|M[A-I][A-Za-z0-9+/]{40}"
          r"|b3BlbnNzaC1rZXktdjE|e[wy][A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]")

_OPENSSH = b"openssh-key-v1\0"
_INTEGER, _BITS, _OCTETS, _NAME, _SEQUENCE = 0x02, 0x03, 0x04, 0x06, 0x30

#: Bytes of a signature by algorithm; those of RSA are as long as the key, 128 at least.
SIGNATURE_BYTES = {"HS256": 32, "HS384": 48, "HS512": 64, "ES256": 64, "ES256K": 64, "ES384": 96, "ES512": 132, "EdDSA": 64}
RSA = ("RS256", "RS384", "RS512", "PS256", "PS384", "PS512")


def _elements(data: bytes) -> list[tuple[int, bytes]] | None:
    """(tag, content) of the ASN.1 elements that fill ``data`` exactly, or None."""
    out, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, size, at = data[at], data[at + 1], at + 2
        if size >= 0x80:
            width = size & 0x7F
            if not 1 <= width <= 4 or at + width > len(data):
                return None
            size, at = int.from_bytes(data[at:at + width]), at + width
        if at + size > len(data):
            return None
        out.append((tag, data[at:at + size]))
        at += size
    return out


def _is_asn1_key(data: bytes) -> bool:
    whole = _elements(data)
    if not whole or len(whole) != 1 or whole[0][0] != _SEQUENCE or not (parts := _elements(whole[0][1])):
        return False
    tags = [tag for tag, _ in parts]
    algorithm = lambda content: bool(inner := _elements(content)) and inner[0][0] == _NAME
    if tags[:2] == [_SEQUENCE, _OCTETS] and len(tags) == 2:      # encrypted
        return algorithm(parts[0][1])
    if tags[0] != _INTEGER or parts[0][1] not in (b"\0", b"\1"):
        return False
    if tags[1:3] == [_SEQUENCE, _OCTETS]:                        # any algorithm
        return algorithm(parts[1][1])
    if tags[1:2] == [_OCTETS]:                                   # elliptic curve
        return len(parts[1][1]) >= 16
    return len(tags) in (6, 9, 10) and set(tags[:9]) == {_INTEGER} and len(parts[1][1]) >= 16  # DSA and RSA


def _is_openssh_key(data: bytes) -> bool:
    if not data.startswith(_OPENSSH):
        return False
    at, fields = len(_OPENSSH), []
    for k in range(6):  # cipher, key derivation and its options, number of keys, public key, private part
        if at + 4 > len(data):
            return False
        size, at = int.from_bytes(data[at:at + 4]), at + 4
        if k == 3:
            if size != 1:
                return False
            continue
        if at + size > len(data):
            return False
        fields.append(data[at:at + size])
        at += size
    return at == len(data) and len(fields[4]) % 8 == 0 and len(fields[4]) > 0


def is_private_key(data: bytes) -> bool:
    """Whether ``data`` is one private key in ASN.1 or OpenSSH form, judged by its nested lengths."""
    return _is_openssh_key(data) or _is_asn1_key(data)


def _base64(text: str) -> bytes | None:
    """The decoded text, with or without its padding; None where the letters fit no bytes."""
    text = re.sub(r"[\r\n]", "", text).rstrip("=").replace("-", "+").replace("_", "/")
    try:
        return base64.b64decode(text + "=" * (-len(text) % 4), validate=True)
    except binascii.Error:
        return None


def _object(text: str) -> dict | None:
    try:
        found = json.loads(_base64(text) or b"")
    except (ValueError, RecursionError):
        return None
    return found if isinstance(found, dict) else None


def is_signed_token(header: str, payload: str, signature: str) -> bool:
    """Whether three base64url parts are a token: objects, and a signature as long as the header's algorithm gives."""
    head, signed = _object(header), _base64(signature)
    if head is None or signed is None or _object(payload) is None:
        return False
    algorithm = head.get("alg")
    return len(signed) >= 128 if algorithm in RSA else isinstance(algorithm, str) and SIGNATURE_BYTES.get(algorithm) == len(signed)


def secret_spans(text: str) -> list[Span]:
    """(kind, start, end) of all secrets, in code points, by start and then kind."""
    found = [("assign", m.start(), m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(kind, m.start(), m.end()) for kind, pattern in (("access", _ACCESS), ("hex", _HEX)) for m in pattern.finditer(text)]
    found += [("private_key", m.start(), m.start() + end) for pattern in _BASE64_KEYS for m in pattern.finditer(text) if (end := _key_end(m[0]))]
    found += [("private_key", m.start(), m.end()) for m in _HEX_RUN.finditer(text) if len(m[0]) % 2 == 0 and is_private_key(bytes.fromhex(m[0]))]
    found += [("signed_token", m.start(), m.end()) for m in _TOKEN.finditer(text) if is_signed_token(*m.groups())]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def _key_end(run: str) -> int:
    """Where the key at the start of ``run`` ends, or 0.

    Words on the lines below a key look like more of it, so the length that an ASN.1 key states
    says where to stop. OpenSSH keys always stand between lines of dashes.
    """
    head, end = _base64(run[:12]), len(run)
    if head and head[0] == _SEQUENCE:
        width = head[1] & 0x7F if head[1] >= 0x80 else 0
        size = 2 + width + (int.from_bytes(head[2:2 + width]) if width else head[1])
        letters, end = (4 * size + 2) // 3, 0
        while end < (longer := min(len(run), letters + run.count("\n", 0, end) + run.count("\r", 0, end))):
            end = longer
        end += len(re.match("={0,2}", run[end:end + 2])[0])
    data = _base64(run[:end])
    return end if data and is_private_key(data) else 0


def find_secrets(docs: DataFrame) -> DataFrame:
    """doc_id and ``spans``, an array of (kind, start, end), for every row.

    Bounds are code points, end exclusive. Spans come by start and then kind; those of one kind
    never overlap, those of different kinds may.

    Null and empty texts have an empty array. Repeated rows give repeated rows; other columns
    are ignored. An empty table gives no rows.
    """

    def find(batch: Batch) -> Batch:
        texts = batch.column("text")
        spans: list[list[dict]] = [[] for _ in range(len(texts))]
        for row in np.flatnonzero(pc.match_substring_regex(texts, _TRACE).fill_null(False).to_numpy(zero_copy_only=False)):
            spans[row] = [dict(zip(("kind", "start", "end"), s)) for s in secret_spans(texts[int(row)].as_py())]
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        return pa.record_batch([batch.column("doc_id"), pa.array(spans, kind)], names=["doc_id", "spans"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(docs.select("doc_id", "text"), find, f"doc_id {kind}, spans array<struct<kind:string,start:int,end:int>>")
