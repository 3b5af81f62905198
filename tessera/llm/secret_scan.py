"""Secrets in text, with structural confirmation of encoded keys and signed tokens.

Assignments, access key ids and long hex runs are found by their form alone.  Encoded
candidates are decoded before they are reported: a run of base64 or hex digits counts
as a key only if its bytes parse as nested DER lengths or as an OpenSSH key, and a
dotted token only if its header is a JSON object that names an algorithm.
"""

from __future__ import annotations

import base64
import binascii
import hashlib
import json
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.words import bounded
from tessera.sources.tables import read_table

KINDS = ("assign", "access", "hex", "key", "token")

# Forms of secrets, each with the group and least length that count.
_FORMS = {
    "assign": (
        re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A),
        2,
        12,
    ),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile(r"[0-9a-f]{16,}"), 0, 16),
}
# Line breaks, also as written out in JSON strings.
_BREAK = r"(?:\r?\n|(?:\\+r)?\\+n)"
_BASE64_LINES = re.compile(rf"(?:(?<!\\)|(?![nr]))[A-Za-z0-9+/]{{40,}}(?:{_BREAK}[A-Za-z0-9+/]+)*={{0,2}}")
_BREAKS = re.compile(_BREAK)
_HEX_BYTES = re.compile(r"[0-9A-Fa-f]{64,}")
# Three or more runs joined by full stops, which may hold signed tokens.
_DOTTED = re.compile(r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]++(?:\.[A-Za-z0-9_-]*+){2,}+")

SPANS = "array<struct<kind:string,start:int,end:int>>"


def _der_end(data: bytes, at: int, end: int) -> int | None:
    """Where the DER value at ``at`` ends, if its length fits in ``end``."""
    if at + 2 > end:
        return None
    length, at = data[at + 1], at + 2
    if length > 0x80:
        size = length - 0x80
        if size > 4 or at + size > end:
            return None
        length, at = int.from_bytes(data[at : at + size], "big"), at + size
    elif length == 0x80:
        return None
    return at + length if at + length <= end else None


def is_key(data: bytes) -> bool:
    """Whether the bytes are a private key: OpenSSH's, or a DER sequence with the values of one of the usual kinds.

    That is a version number, then either at least five numbers (RSA and DSA), or an algorithm
    and the key's bytes (PKCS #8), or the key's bytes (elliptic curves).  All lengths must fit.  Public
    keys and certificates have no version number in front.
    """
    if data.startswith(b"openssh-key-v1\x00"):
        return True
    if len(data) < 24 or data[0] != 0x30 or _der_end(data, 0, len(data)) != len(data):
        return False
    at, kinds = 2 + (data[1] - 0x80 if data[1] > 0x80 else 0), []
    version = data[at : at + 3] in (b"\x02\x01\x00", b"\x02\x01\x01")
    while version and at < len(data):
        kinds.append(data[at])
        if data[at] == 0x30 and kinds == [0x02, 0x30]:  # the algorithm starts with its name
            name = at + 2 + (data[at + 1] - 0x80 if data[at + 1] > 0x80 else 0)
            if data[name : name + 1] != b"\x06":
                return False
        at = _der_end(data, at, len(data))
        if at is None:
            return False
    numbers = len(kinds) >= 6 and set(kinds) == {0x02}
    key = kinds[1:3] == [0x30, 0x04] or kinds[1:2] == [0x04]
    return version and (numbers or key and set(kinds[2:]) <= {0x04, 0xA0, 0xA1})


def _key_digits(digits: str) -> int | None:
    """How many of the base64 digits the key that they start with takes, by the length in its header."""
    if digits.startswith("b3BlbnNzaC1rZXktdjEA"):
        return len(digits)
    if digits[:1] != "M" or len(digits) < 32:  # a DER sequence starts with M
        return None
    end = _der_end(base64.b64decode(digits[:8]), 0, len(digits) * 3 // 4)
    if end is None:
        return None
    n = -(-end * 4 // 3)
    return n if is_key(base64.b64decode(digits[:n] + "=" * (-n % 4))[:end]) else None


def _base64_keys(text: str) -> Iterator[tuple[int, int]]:
    """Where keys in base64 start and end; each starts a line or follows another key."""
    for m in _BASE64_LINES.finditer(text):
        run = m[0].rstrip("=")
        breaks = [b.span() for b in _BREAKS.finditer(run)]
        starts, ends = [0, *[b for _, b in breaks]], [*[a for a, _ in breaks], len(run)]
        digits = "".join(run[a:b] for a, b in zip(starts, ends))
        first = [0, *accumulate(b - a for a, b in zip(starts, ends))]  # digits before each line
        line = at = 0
        while line < len(starts):
            at = max(at, first[line])
            if n := _key_digits(digits[at:] if digits[at : at + 1] in ("M", "b") else ""):
                last = bisect_left(first, at + n) - 1
                end = starts[last] + at + n - first[last]
                yield m.start() + starts[line] + at - first[line], m.end() if end == len(run) else m.start() + end
                at += n
                line = bisect_right(first, at) - 1
            else:
                line += 1


def _is_signed_token(text: str) -> bool:
    head = text.split(".", 1)[0]
    try:
        header = json.loads(base64.urlsafe_b64decode(head + "=" * (-len(head) % 4)))
    except (ValueError, binascii.Error):
        return False
    return isinstance(header, dict) and "alg" in header


def _signed_tokens(text: str) -> Iterator[tuple[int, int]]:
    """Where signed tokens start and end: a header, a body and a signature, which may be empty."""
    for m in _DOTTED.finditer(text):
        runs, at, n = m[0].split("."), m.start(), 0
        while n + 2 < len(runs):
            head = runs[n].find("eyJ")
            length = len(runs[n]) + len(runs[n + 1]) + len(runs[n + 2]) + 2
            if head >= 0 and runs[n + 1] and _is_signed_token(runs[n][head:]):
                yield at + head, at + length
                at, n = at + length + 1, n + 3
            else:
                at, n = at + len(runs[n]) + 1, n + 1


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all secrets in code points, by start and then kind; kinds may overlap."""
    found = []
    for kind, (form, group, least) in _FORMS.items():
        if kind == "access" and "AKIA" not in text:
            continue
        found += [(kind, *m.span()) for m in form.finditer(text) if len(m[group]) >= least]
    found += [("key", *span) for span in _base64_keys(text)]
    for m in _HEX_BYTES.finditer(text):
        data = bytes.fromhex(m[0][: len(m[0]) // 2 * 2])
        end = _der_end(data, 0, len(data)) if data[0] == 0x30 else len(data)
        if end and is_key(data[:end]):
            found.append(("key", m.start(), m.start() + 2 * end))
    if "eyJ" in text:
        found += [("token", *span) for span in _signed_tokens(text)]
    return sorted(found, key=lambda span: (span[1], KINDS.index(span[0]), span[2]))


def redact(text: str, spans: list[tuple[str, int, int]]) -> str:
    """``text`` with each stretch of overlapping spans replaced by its first kind in angle brackets."""
    out, at, covered = [], 0, 0
    for kind, start, end in spans:
        if start >= covered:
            out += [text[at:start] if start >= at else "", f"<{kind}>"]
        covered = at = max(covered, end)
    return "".join([*out, text[at:]])


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
    for batch in bounded(batches):
        texts = [t or "" for t in batch.column("text").to_pylist()]
        spans = [find_secrets(t) for t in texts]
        clean = [redact(t, s) if s else t for t, s in zip(texts, spans)]
        rows = pa.array([[dict(zip(("kind", "start", "end"), s)) for s in x] for x in spans], pa.list_(kind))
        yield pa.record_batch([batch.column("doc_id"), rows, pa.array(clean, pa.string())], names=["doc_id", "spans", "redacted"])


def scan_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) as doc_id, spans and redacted, the text with every secret replaced by its kind.

    A null text is empty.  Each row is judged by itself, in the task that reads it, also where rows repeat a doc_id.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    return docs.mapInArrow(_scan, f"doc_id long, spans {SPANS}, redacted string")


def _redact_all(texts: pa.Array) -> pa.Array:
    parts = []
    for batch in bounded(iter([pa.record_batch([texts], names=["text"])]), 0):
        part = [redact(t, spans) if t and (spans := find_secrets(t)) else t for t in batch.column(0).to_pylist()]
        parts.append(pa.array(part, pa.string()))
    return pa.concat_arrays(parts) if parts else pa.array([], pa.string())


def redacted(text: str = "text") -> Column:
    """A text column with every secret replaced by its kind; null stays null."""
    return F.arrow_udf(_redact_all, "string")(text)


def _listed(spans: str) -> str:
    return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"


def run_scan_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Counts and places of secrets in all ``documents``."""
    rows = scan_secrets(read_table(spark, tables, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = _listed("filter(spans, s -> s.kind in ('assign', 'access', 'hex'))")
    return rows.select(
        "doc_id", *[count(k) for k in KINDS[:3]],
        F.sha2(F.expr(base), 256).alias("base_sha256"), F.expr(_listed("spans")).alias("spans"),
    )
