"""Secrets in texts: by pattern, and by decoding what looks like key material.

Patterns find assignments of credentials, access key ids and long hexadecimal
strings. Runs of base64 or hexadecimal text are reported as keys or signed
tokens only when they hold up structurally: the run decodes, the nested lengths
of the key encoding fill it exactly, or the token's header names an algorithm.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatsieve.llm.batches import text_groups

KINDS = ("assign", "access", "hex", "key", "token")
# The name may be in either case; the value is judged by its length afterwards.
ASSIGNMENT = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ASSIGNED_CHARS = 6
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX_STRING = re.compile(r"[0-9a-f]{24,}")
SIGNED_TOKEN = re.compile(r"(?<![A-Za-z0-9_-])(eyJ[A-Za-z0-9_-]+)\.([A-Za-z0-9_-]+)\.([A-Za-z0-9_-]*)")
ARMOURED_KEY = re.compile(r"-----BEGIN ([A-Z ]*PRIVATE KEY)-----((?:[^-]|-(?!----))*+)-----END \1-----")
# Inside quoted strings, as in JSON files, line breaks and slashes are escaped, perhaps more than once.
ESCAPED_BREAK = re.compile(r"\\+[rn]")
ESCAPED_SLASH = re.compile(r"\\+/")
# The header of an encrypted body: the cipher and its start value.
CIPHER_HEADER = re.compile(r"\s*DEK-Info:\s*[A-Za-z0-9-]+,\s*[0-9A-Fa-f]+\s*")
ENCODED_RUN = re.compile(r"[A-Za-z0-9+/_-]{40,}={0,2}")
# Algorithms that encrypt by a password (PKCS #5 and PKCS #12), as the encoded start of their identifiers.
PASSWORD_CIPHERS = (bytes.fromhex("06092a864886f70d0105"), bytes.fromhex("060a2a864886f70d010c01"))
OPENSSH_MAGIC = b"openssh-key-v1\0"
SPANS = "array<struct<kind:string,start:int,end:int>>"


def decoded_base64(text: str) -> bytes | None:
    """The bytes of plain or URL-safe base64, padded or not; None if it is neither."""
    body = text.rstrip("=").translate({ord("-"): "+", ord("_"): "/"})
    try:
        return base64.b64decode(body + "=" * (-len(body) % 4), validate=True)
    except (binascii.Error, ValueError):
        return None


def der_element(data: bytes, at: int, end: int) -> tuple[int, int, int] | None:
    """``(tag, start, stop)`` of the value of the DER element at ``at``; None if it doesn't fit before ``end``."""
    if at + 2 > end:
        return None
    tag, size, start = data[at], data[at + 1], at + 2
    if size & 0x80:
        more = size & 0x7F
        if not 1 <= more <= 4 or start + more > end:
            return None
        size, start = int.from_bytes(data[start : start + more], "big"), start + more
    return (tag, start, start + size) if start + size <= end else None


def is_der_private_key(data: bytes) -> bool:
    """A sequence that fills ``data``: a small version number, then what private keys hold, nested lengths included.

    An encrypted key has two parts instead: a password cipher and the encrypted bytes.
    """
    top = der_element(data, 0, len(data))
    if top is None or top[0] != 0x30 or top[2] != len(data):
        return False
    parts, at = [], top[1]
    while at < top[2]:
        part = der_element(data, at, top[2])
        if part is None:
            return False
        parts.append(part)
        at = part[2]
    tags = [p[0] for p in parts]
    if tags == [0x30, 0x04]:
        return data.startswith(PASSWORD_CIPHERS, parts[0][1])
    if len(parts) < 3 or tags[0] != 0x02 or parts[0][2] - parts[0][1] != 1:
        return False
    numbers = len(tags) >= 6 and set(tags[:6]) == {0x02}  # RSA and DSA
    named = tags[1:3] == [0x30, 0x04]  # any algorithm, by its identifier
    curve = tags[1] == 0x04 and tags[2] in (0xA0, 0xA1)
    return numbers or named or curve


def is_openssh_key(data: bytes) -> bool:
    """The OpenSSH container: after its magic, cipher, key derivation and options, each with its length."""
    if not data.startswith(OPENSSH_MAGIC):
        return False
    at = len(OPENSSH_MAGIC)
    for _ in range(3):
        size = int.from_bytes(data[at : at + 4], "big")
        at += 4 + size
        if at + 4 > len(data):
            return False
    return int.from_bytes(data[at : at + 4], "big") >= 1


def is_private_key(data: bytes | None) -> bool:
    return data is not None and (is_der_private_key(data) or is_openssh_key(data))


def is_armoured_key(body: str) -> bool:
    """True when what stands between the first and last line of an armoured key is one, plain or encrypted."""
    lines = ESCAPED_SLASH.sub("/", ESCAPED_BREAK.sub("\n", body)).splitlines()
    # Header lines of the form "Name: value" may stand before the data.
    data = decoded_base64("".join("".join(line.split()) for line in lines if ":" not in line))
    return is_private_key(data) or bool(data) and any(CIPHER_HEADER.fullmatch(line) for line in lines)


def is_signed_token(header: str, body: str) -> bool:
    """True when both parts decode to JSON objects and the header names an algorithm.

    JSON that is nested too deeply to be read is no token.
    """
    try:
        head, claims = (json.loads(decoded_base64(x) or b"") for x in (header, body))
    except (ValueError, RecursionError):
        return False
    return isinstance(head, dict) and isinstance(claims, dict) and isinstance(head.get("alg"), str)


def secret_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind index, end)`` of every secret, in order; spans of different kinds may overlap."""
    found = [(m.start(), 0, m.end()) for m in ASSIGNMENT.finditer(text) if m.end(2) - m.start(2) >= ASSIGNED_CHARS]
    found += [(m.start(), 1, m.end()) for m in ACCESS_KEY.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX_STRING.finditer(text)]
    if "-----BEGIN " in text:
        for m in ARMOURED_KEY.finditer(text):
            if is_armoured_key(m[2]):
                found.append((m.start(), 3, m.end()))
    for m in ENCODED_RUN.finditer(text):
        as_hex = re.fullmatch(r"(?:[0-9A-Fa-f]{2})+", m[0])
        if is_private_key(bytes.fromhex(m[0]) if as_hex else decoded_base64(m[0])):
            found.append((m.start(), 3, m.end()))
    if "eyJ" in text:
        found += [(m.start(), 4, m.end()) for m in SIGNED_TOKEN.finditer(text) if is_signed_token(m[1], m[2])]
    return sorted(found)


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, secrets`` for every row: the kind, start and end (exclusive, in characters) of each secret.

    A null or empty text has none. Repeated rows give repeated results; other
    columns of ``docs`` are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in text_groups(batches, "text"):
            spans = [[(KINDS[k], start, end) for start, k, end in secret_spans(t or "")] for t in batch.column(1).to_pylist()]
            rows = [[{"kind": k, "start": s, "end": e} for k, s, e in one] for one in spans]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, kind)], names=[id_col, "secrets"])

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"`{id_col}` {kind}, secrets {SPANS}")


def redact(text: str, mask: str) -> str:
    """``text`` with every secret replaced by ``mask``; overlapping secrets share one."""
    out, at = [], 0
    for start, _, end in secret_spans(text):
        if start >= at:
            out += [text[at:start], mask]
        at = max(at, end)
    return "".join(out) + text[at:]


def redact_secrets(docs: DataFrame, text_col: str = "text", mask: str = "[secret]") -> DataFrame:
    """``docs`` with the secrets of ``text_col`` masked; rows, columns and their order stay. Null texts stay null."""
    at = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_groups(batches, "c%d" % at):
            texts = [t if t is None else redact(t, mask) for t in batch.column(at).to_pylist()]
            columns = [pa.array(texts, pa.string()) if i == at else c for i, c in enumerate(batch.columns)]
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names)

    # Inside, columns go by number, so that names may clash in any way.
    numbered = docs.toDF(*(f"c{i}" for i in range(len(docs.columns))))
    return numbered.mapInArrow(run, numbered.schema).toDF(*docs.columns)


def _joined(spans: str) -> F.Column:
    return F.expr(f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts of the pattern kinds, a digest of their spans, and all spans."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    by_pattern = "filter(secrets, s -> s.kind IN ('assign', 'access', 'hex'))"
    counts = [F.expr(f"size(filter(secrets, s -> s.kind = '{k}'))").cast("long").alias(f"n_{k}") for k in KINDS[:3]]
    return find_secrets(docs).select(
        "doc_id", *counts, F.sha2(_joined(by_pattern), 256).alias("base_sha256"), _joined("secrets").alias("spans")
    )
