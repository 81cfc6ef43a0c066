"""Secrets in documents, also under layers of URL, Unicode, base64 and compressed encoding.

Each text starts a worklist of layers. A layer is scanned for secrets, then every encoding found in it is
undone and the result joins the worklist, until nothing new appears; a layer seen before is skipped, so a
cycle ends. Each character of a layer knows the span of the document that it came from, and so does each
secret found in it.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobledger.llm.tables import table
from jobledger.llm.words import pieces

KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
SHORTEST_VALUE = 6

PERCENT = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
ESCAPES = re.compile(r"(?:\\u[0-9A-Fa-f]{4}|\\x[0-9A-Fa-f]{2})+")
CODE = re.compile(r"[A-Za-z0-9+/_-]+")
#: One run, or successive lines of which the last may be short.
BASE64 = re.compile(r"""(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}(?:\r?\n[\x20\t]*[A-Za-z0-9+/_-]{16,})*(?:\r?\n[\x20\t]*[A-Za-z0-9+/_-]+(?=[="'\r\n]|\Z))?={0,2}""")
URL_SAFE = str.maketrans("-_", "+/")
#: How gzip and zlib streams begin in base64.
STREAM = re.compile(r"H4sI|e(?:A[E-H]|F[4-7]|J[w-z]|N[o-r])")
#: No secret and no encoding of one is shorter.
READABLE = re.compile(rb"[\x20-\x7e]{12}")
STREAM_PIECE = 1 << 16
SUSPECT = r"""(?i:passw|secret|token|api_?key)(?i:ord|d|)["']?\x20*[:=]|AKIA[A-Z0-9]{16}|[0-9a-f]{24}|%[0-9A-Fa-f]{2}|\\[ux][0-9A-Fa-f]{2}|[A-Za-z0-9+/_-]{16}"""
INFLATED_PIECE = 1 << 20
OVERLAP = 1 << 16


class Span(NamedTuple):
    """A secret's kind and its place in the document, in code points, end exclusive."""

    start: int
    kind: int
    end: int


class Layer(NamedTuple):
    """A text, and for each of its characters the span of the document behind it (None: the document itself)."""

    text: str
    begins: np.ndarray | None
    ends: np.ndarray | None

    def span(self, start: int, end: int) -> tuple[int, int]:
        if self.begins is None:
            return start, end
        return int(self.begins[start:end].min()), int(self.ends[start:end].max())


def plain_secrets(text: str) -> Iterator[Span]:
    """Secrets written openly, leftmost and without overlap within each kind."""
    for m in ASSIGN.finditer(text):
        if m.end(1) - m.start(1) >= SHORTEST_VALUE:
            yield Span(m.start(), 0, m.end())
    for kind, pattern in ((1, ACCESS), (2, HEX)):
        for m in pattern.finditer(text):
            yield Span(m.start(), kind, m.end())


def _percent(code: str) -> str:
    """One character for each byte. Bytes other than ASCII are no part of any secret and only keep their place."""
    return bytes.fromhex(code.replace("%", "")).decode("ascii", "replace")


def _escapes(code: str) -> str:
    units = (int(x[1:], 16) for x in re.findall(r"[ux][0-9A-Fa-f]+", code))
    return "".join(chr(u) if u < 128 else "\ufffd" for u in units)


def _replaced(layer: Layer, pattern: re.Pattern, decode) -> Layer | None:
    """The layer with each match of ``pattern`` decoded in place; None if nothing could be."""
    text, begins, ends, at = [], [], [], 0

    def keep(a: int, b: int) -> None:
        text.append(layer.text[a:b])
        begins.append(np.arange(a, b) if layer.begins is None else layer.begins[a:b])
        ends.append(np.arange(a + 1, b + 1) if layer.ends is None else layer.ends[a:b])

    for m in pattern.finditer(layer.text):
        plain = decode(m[0])
        keep(at, m.start())
        step = len(m[0]) // len(plain) if len(m[0]) % len(plain) == 0 else 0
        for i in range(len(plain)):
            a, b = layer.span(m.start() + i * step, m.start() + (i + 1) * step) if step else layer.span(*m.span())
            begins.append([a])
            ends.append([b])
        text.append(plain)
        at = m.end()
    if not at:
        return None
    keep(at, len(layer.text))
    return Layer("".join(text), np.concatenate(begins).astype(np.int64), np.concatenate(ends).astype(np.int64))


def _decoded(code: str) -> bytes:
    """The bytes of base64 characters; a last one that is too many is left out."""
    code = code[:-1] if len(code) % 4 == 1 else code
    return base64.b64decode(code + "=" * (-len(code) % 4))


def _inflated(code: str, start: int) -> Iterator[bytes]:
    """What gzip or zlib streams that follow each other from ``start`` of base64 characters hold, as far as they can be read.

    Pieces overlap, so that no secret is cut.
    """
    held, stream = b"", zlib.decompressobj(wbits=47)
    for a in range(start, len(code), STREAM_PIECE):
        data = _decoded(code[a : a + STREAM_PIECE])
        while data:
            try:
                held += stream.decompress(data, INFLATED_PIECE)
            except zlib.error:
                yield held
                return
            data = stream.unconsumed_tail
            if stream.eof:
                data, stream = stream.unused_data, zlib.decompressobj(wbits=47)
            if len(held) > INFLATED_PIECE:
                yield held
                held = held[-OVERLAP:]
    yield held + stream.flush()


def _base64_layers(layer: Layer) -> Iterator[Layer]:
    """What base64 in the layer holds, wrapped lines taken together.

    Other characters of the same class may stand before the code, as in a path, so it is decoded from each of
    its first four characters on. Bytes other than ASCII are no part of any secret and only keep their place.
    """
    for m in BASE64.finditer(layer.text):
        lines = [x.span() for x in CODE.finditer(layer.text, *m.span())]
        code = "".join(layer.text[a:b] for a, b in lines).translate(URL_SAFE)
        spans = np.array([layer.span(a, b) for a, b in [*lines[:-1], (lines[-1][0], m.end())]])
        begins, ends = np.repeat(spans, [b - a for a, b in lines], axis=0).T
        for start in range(4):
            data = _decoded(code[start:])
            if READABLE.search(data):
                place = start + np.arange(len(data)) * 4 // 3
                yield Layer(data.decode("ascii", "replace"), begins[place], ends[place + 1])
        for x in STREAM.finditer(code):
            for data in _inflated(code, x.start()):
                if READABLE.search(data):
                    yield Layer(data.decode("ascii", "replace"), np.broadcast_to(begins[x.start()], len(data)), np.broadcast_to(ends[-1], len(data)))


def secrets_of(text: str) -> tuple[list[Span], list[Span]]:
    """The openly written secrets of a text, and all secrets with those under encodings, each in order."""
    base = sorted(plain_secrets(text))
    found, seen, work = set(base), {(text, None)}, [Layer(text, None, None)]
    while work:
        layer = work.pop()
        if layer.begins is not None:
            for s in plain_secrets(layer.text):
                a, b = layer.span(s.start, s.end)
                found.add(Span(a, s.kind, b))
        below = [_replaced(layer, PERCENT, _percent) if "%" in layer.text else None, _replaced(layer, ESCAPES, _escapes) if "\\" in layer.text else None, *_base64_layers(layer)]
        for x in below:
            if x is not None and (key := (x.text, int(x.begins[0]) if len(x.text) else None)) not in seen:
                seen.add(key)
                work.append(x)
    return base, sorted(found)


def joined(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[s.kind]}:{s.start}:{s.end}" for s in spans)


def _suspects(column: pa.Array) -> np.ndarray:
    """Rows that can hold a secret or an encoding at all."""
    return np.flatnonzero(pc.fill_null(pc.match_substring_regex(column, SUSPECT), False).to_numpy(zero_copy_only=False))


def scan_documents(documents: DataFrame) -> DataFrame:
    """One row per row of ``documents`` (doc_id, text; more columns are ignored) with its secrets.

    n_assign, n_access and n_hex count the openly written secrets; base_sha256 is the SHA-256 of their list
    and ``spans`` the list of all secrets, written ``kind:start:end``. A null or empty text has none.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nothing = hashlib.sha256(b"").hexdigest()
        for batch in pieces(batches, "text"):
            counts = np.zeros((3, batch.num_rows), np.int64)
            sums, spans = [nothing] * batch.num_rows, [""] * batch.num_rows
            rows = _suspects(batch.column("text"))
            for i, text in zip(rows.tolist(), batch.column("text").take(pa.array(rows)).to_pylist()):
                base, found = secrets_of(text)
                for s in base:
                    counts[s.kind, i] += 1
                if base:
                    sums[i] = hashlib.sha256(joined(base).encode()).hexdigest()
                spans[i] = joined(found)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, counts), pa.array(sums, pa.string()), pa.array(spans, pa.string())], names=["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")


def redacted(text: str) -> str:
    """The text with each secret replaced by its kind in brackets; overlapping ones go together."""
    out, at = [], 0
    for s in secrets_of(text)[1]:
        if s.start >= at:
            out += [text[at : s.start], f"[{KINDS[s.kind]}]"]
        at = max(at, s.end)
    return "".join([*out, text[at:]]) if out else text


def redact_documents(documents: DataFrame) -> DataFrame:
    """The same rows and columns with the secrets in ``text`` replaced and ``n_chars``, if there, counted anew.

    Null and empty texts stay as they are; the ``n_chars`` of a null text is null.
    """
    names = documents.columns

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            column = batch.column("text")
            rows = _suspects(column)
            texts = column.to_pylist()
            for i in rows.tolist():
                texts[i] = redacted(texts[i])
            yield batch.set_column(names.index("text"), "text", pa.array(texts, column.type))

    out = documents.mapInArrow(clean, documents.schema)
    return out.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType)) if "n_chars" in names else out


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets of every document of the corpus."""
    return scan_documents(table(spark, folder, "documents"))
