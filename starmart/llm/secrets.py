"""Find credentials in texts and confirm encoded ones by their structure.

Patterns name candidates.  Candidates that claim an encoding are decoded and parsed before they are
reported: a key block must hold a private key in one of the usual DER forms with fitting nested lengths, an
SSH private key, or an encrypted key with its cipher; a signed token must have a JSON header that names an
algorithm and a JSON body; long base64 or hex runs must decode to one of these, however often they are
encoded.  Public keys, certificates and random text that only looks alike are left out.
"""

from __future__ import annotations

import base64
import binascii
import hashlib
import json
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame

#: Kinds in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "key", "jwt", "encoded_key", "encoded_jwt")

_ASSIGN = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")
_ENCODED_HEX = re.compile(r"(?<![0-9A-Fa-f])[0-9A-Fa-f]{32,}")
_KEY_BLOCK = re.compile(r"-----BEGIN ([A-Z ]*PRIVATE KEY)-----"
                        r"(?:(?:\s|\\[rn])*Proc-Type: 4,ENCRYPTED(?:\s|\\[rn])+DEK-Info: ([A-Z0-9-]+),([0-9A-Fa-f]+))?"
                        r"([A-Za-z0-9+/=\s\\]+?)-----END \1-----")
_JWT = re.compile(r"(?<![A-Za-z0-9_-])(eyJ[A-Za-z0-9_-]+)\.([A-Za-z0-9_-]+)\.([A-Za-z0-9_-]*)")
_ENCODED = re.compile(r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{64,}={0,2}")

_SSH_MAGIC = b"openssh-key-v1\x00"
_INTEGER, _OCTETS, _OBJECT_ID, _SEQUENCE = 0x02, 0x04, 0x06, 0x30


def _base64(text: str) -> bytes:
    """Decode either base64 alphabet, with or without padding; empty if it is not base64."""
    text = re.sub(r"\\[rn]|\s", "", text).rstrip("=").replace("-", "+").replace("_", "/")
    try:
        return base64.b64decode(text + "=" * (-len(text) % 4), validate=True)
    except (binascii.Error, ValueError):
        return b""


def _der_element(data: bytes, at: int) -> tuple[int, int, int] | None:
    """Tag, start and end of the DER element at a place, or None if its length doesn't fit."""
    if at + 2 > len(data):
        return None
    tag, length, start = data[at], data[at + 1], at + 2
    if length & 0x80:
        n = length & 0x7F
        if not 1 <= n <= 4 or start + n > len(data):
            return None
        length, start = int.from_bytes(data[start:start + n], "big"), start + n
    return (tag, start, start + length) if start + length <= len(data) else None


def _der_elements(data: bytes, start: int, end: int) -> list[tuple[int, int, int]]:
    """The DER elements that fill a range of bytes exactly; none if they don't."""
    found = []
    while start < end:
        element = _der_element(data, start)
        if not element or element[2] > end:
            return []
        found.append(element)
        start = element[2]
    return found


def _is_ssh_key(data: bytes) -> bool:
    """Does an SSH private key's header name a cipher and a key derivation, and hold a public key?"""
    at, fields = len(_SSH_MAGIC), []
    for k in range(5):  # cipher, key derivation, its options, (number of keys) public key, private part
        at += 4 * (k == 3)
        size = int.from_bytes(data[at:at + 4], "big")
        if at + 4 + size > len(data):
            return False
        fields.append(data[at + 4:at + 4 + size])
        at += 4 + size
    return bool(fields[0] and fields[1] and fields[3] and fields[4])


def is_key(data: bytes) -> bool:
    """Is this a private key: an SSH one, or one of the usual DER forms?

    These are RSA and DSA keys (a version and all their numbers), elliptic curve keys (version 1 and the secret),
    wrapped keys (version, algorithm and a nested key), and encrypted ones (algorithm and ciphertext).
    """
    if data.startswith(_SSH_MAGIC):
        return _is_ssh_key(data)
    outer = _der_element(data, 0)
    if not outer or outer[0] != _SEQUENCE or outer[2] != len(data):
        return False
    inner = _der_elements(data, *outer[1:])
    tags = [tag for tag, _, _ in inner]

    def is_algorithm(element: tuple[int, int, int]) -> bool:
        return [tag for tag, _, _ in _der_elements(data, *element[1:])][:1] == [_OBJECT_ID]

    if tags == [_SEQUENCE, _OCTETS]:
        return is_algorithm(inner[0]) and inner[1][2] - inner[1][1] >= 16
    if tags[:1] != [_INTEGER] or inner[0][2] - inner[0][1] != 1:
        return False
    if tags[1:3] == [_SEQUENCE, _OCTETS]:
        nested = _der_element(data, inner[2][1])
        return is_algorithm(inner[1]) and nested is not None and nested[2] == inner[2][2]
    if tags[1:2] == [_OCTETS]:
        return data[inner[0][1]] == 1 and inner[1][2] - inner[1][1] >= 16
    return set(tags) <= {_INTEGER, _SEQUENCE} and tags[:6] == [_INTEGER] * 6 and len(tags) in (6, 9, 10)


def _is_encrypted(cipher: str, start: str, body: bytes) -> bool:
    """Is the body whole blocks of a cipher whose first block (16 or 32 hex digits) the header states?"""
    return "-" in cipher and len(start) in (16, 32) and len(body) >= 16 and len(body) % (len(start) // 2) == 0


def _is_signed_token(header: str, body: str) -> bool:
    try:
        first, second = json.loads(_base64(header)), json.loads(_base64(body))
    except (ValueError, RecursionError):
        return False
    return isinstance(first, dict) and isinstance(first.get("alg"), str) and isinstance(second, dict)


def _keys(text: str) -> list[re.Match]:
    if "-----BEGIN " not in text:
        return []
    return [m for m in _KEY_BLOCK.finditer(text)
            if (_is_encrypted(m[2], m[3], _base64(m[4])) if m[2] else is_key(_base64(m[4])))]


def _tokens(text: str) -> list[re.Match]:
    return [m for m in _JWT.finditer(text) if _is_signed_token(m[1], m[2])] if "eyJ" in text else []


def _decoded_kinds(data: bytes) -> list[str]:
    """The kinds of secrets that decoded bytes hold: a bare key, or text with keys or signed tokens.

    These may be encoded again.  Every decoding makes the text shorter, so this ends.
    """
    if is_key(data):
        return ["encoded_key"]
    text = data.decode("latin-1")
    found = {"encoded_key"} if _keys(text) else set()
    found |= {"encoded_jwt"} if _tokens(text) else set()
    for coded, decode in ((_ENCODED_HEX, _from_hex), (_ENCODED, _base64)):
        for match in coded.finditer(text):
            found.update(_decoded_kinds(decode(match[0])))
    return sorted(found, key=KINDS.index)


def _from_hex(text: str) -> bytes:
    return bytes.fromhex(text) if len(text) % 2 == 0 else b""


def find_secrets(text: str | None) -> list[tuple[int, str, int]]:
    """All secrets of a text as (start, kind, end) in code points, by start, then by order of kinds."""
    if not text:
        return []
    found = [(m.start(), "assign", m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), "access", m.end()) for m in _ACCESS.finditer(text)]
    found += [(m.start(), "hex", m.end()) for m in _HEX.finditer(text)]
    found += [(m.start(), kind, m.end()) for m in _ENCODED_HEX.finditer(text) for kind in _decoded_kinds(_from_hex(m[0]))]
    blocks = [m.span() for m in _keys(text)]
    found += [(start, "key", end) for start, end in blocks]
    found += [(m.start(), "jwt", m.end()) for m in _tokens(text)]
    found += [(m.start(), kind, m.end()) for m in _ENCODED.finditer(text)
              if not any(a <= m.start() < b for a, b in blocks) for kind in _decoded_kinds(_base64(m[0]))]
    return sorted(set(found), key=lambda x: (x[0], KINDS.index(x[1]), x[2]))


def mask_secrets(text: str | None) -> str | None:
    """Replace every secret by its kind in angle brackets; overlapping ones become one mask."""
    spans = find_secrets(text)
    if not spans:
        return text
    out, at = [], 0
    for start, kind, end in spans:
        if start >= at:
            out += [text[at:start], f"<{kind}>"]
        at = max(at, end)
    return "".join(out) + text[at:]


def _joined(spans: list[tuple[int, str, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, kind, end in spans)


def secret_report(docs: DataFrame) -> DataFrame:
    """Per document: counts of plain secrets, the digest of their spans, and all spans.

    Null and empty texts hold no secrets; repeated rows and null ids each keep their row.
    """
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [find_secrets(t) for t in batch["text"]]
            plain = [[s for s in spans if s[1] in KINDS[:3]] for spans in found]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"].astype("Int64"),
                **{f"n_{kind}": [sum(s[1] == kind for s in spans) for spans in plain] for kind in KINDS[:3]},
                "base_sha256": [hashlib.sha256(_joined(spans).encode()).hexdigest() for spans in plain],
                "spans": [_joined(spans) for spans in found]})

    return docs.select("doc_id", "text").mapInPandas(
        scan, "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")


def mask_documents(docs: DataFrame) -> DataFrame:
    """The same rows and columns with every secret in ``text`` masked; null texts stay null."""
    def mask(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield texts.map(mask_secrets, na_action="ignore")

    from pyspark.sql.functions import pandas_udf
    masked = pandas_udf(mask, "string")
    return docs.withColumn("text", masked("text"))
