"""Full-text PDFs: page text in page order, with per-file errors.

Files are read as binary rows (path, content) and parsed inside tasks with
``mapInPandas``: one Arrow batch of files at a time, so no file passes
through the driver.  The parser handles what full-text archives of simple
text PDFs contain: a page tree, content streams (plain or Flate-compressed)
and the text-showing operators ``Tj``, ``TJ``, ``'`` and ``"``.  A file that
is empty, cut off or not a PDF yields an error message instead of text, and
the job goes on.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

OUTPUT_SCHEMA = "path string, n_pages int, text string, error string"

_OBJECT = re.compile(rb"(\d+)\s+(\d+)\s+obj\b(.*?)\bendobj", re.S)
_REF = re.compile(rb"(\d+)\s+\d+\s+R")
_STREAM = re.compile(rb"stream\r?\n(.*?)\r?\n?endstream", re.S)
_TOKEN = re.compile(rb"\((?:\\.|[^\\()]|\((?:\\.|[^\\()])*\))*\)|<[0-9A-Fa-f\s]*>|\[|\]|[A-Za-z'\"*]+|[-+.\d]+|/[^\s/\[\]()<>]+", re.S)
_ESCAPES = {b"n": b"\n", b"r": b"\r", b"t": b"\t", b"b": b"\b", b"f": b"\f", b"(": b"(", b")": b")", b"\\": b"\\"}


class PdfError(ValueError):
    """The bytes are not a readable PDF."""


def _literal(raw: bytes) -> bytes:
    out = bytearray()
    i, n = 1, len(raw) - 1
    while i < n:
        c = raw[i:i + 1]
        if c != b"\\":
            out += c
            i += 1
            continue
        nxt = raw[i + 1:i + 2]
        if nxt in _ESCAPES:
            out += _ESCAPES[nxt]
            i += 2
        elif nxt.isdigit():
            m = re.match(rb"[0-7]{1,3}", raw[i + 1:i + 4])
            out.append(int(m.group(0), 8) & 0xFF)
            i += 1 + len(m.group(0))
        elif nxt in (b"\r", b"\n"):
            i += 2 + (1 if raw[i + 1:i + 3] == b"\r\n" else 0)
        else:
            i += 1
    return bytes(out)


def _hex(raw: bytes) -> bytes:
    digits = re.sub(rb"\s", b"", raw[1:-1])
    if len(digits) % 2:
        digits += b"0"
    return bytes.fromhex(digits.decode("ascii"))


def _decode(b: bytes) -> str:
    if b.startswith(b"\xfe\xff"):
        return b[2:].decode("utf-16-be", errors="replace")
    return b.decode("latin-1")


def content_text(stream: bytes) -> str:
    """Text shown by one content stream, strings joined without separator."""
    parts: list[str] = []
    operands: list[bytes] = []
    in_array = False
    array: list[bytes] = []
    for m in _TOKEN.finditer(stream):
        tok = m.group(0)
        if tok.startswith(b"("):
            (array if in_array else operands).append(_literal(tok))
        elif tok.startswith(b"<"):
            (array if in_array else operands).append(_hex(tok))
        elif tok == b"[":
            in_array, array = True, []
        elif tok == b"]":
            in_array = False
            operands.append(b"".join(array))
        elif tok in (b"Tj", b"TJ", b"'", b'"'):
            if operands:
                parts.append(_decode(operands[-1]))
            operands = []
        elif tok[:1].isalpha() or tok in (b"T*",):
            operands = []
    return "".join(parts)


def extract_pages(data: bytes) -> list[str]:
    """Text of each page, in page-tree order.  Raises PdfError on unreadable files."""
    if not data or not data.startswith(b"%PDF-"):
        raise PdfError("not a PDF file")
    if b"%%EOF" not in data[-1024:]:
        raise PdfError("file is cut off (no end-of-file marker)")
    objects = {int(m.group(1)): m.group(3) for m in _OBJECT.finditer(data)}
    catalog = next((body for body in objects.values() if re.search(rb"/Type\s*/Catalog\b", body)), None)
    if catalog is None:
        raise PdfError("no document catalog")
    root = re.search(rb"/Pages\s+(\d+)\s+\d+\s+R", catalog)
    if root is None:
        raise PdfError("catalog names no page tree")

    def body(num: int) -> bytes:
        if num not in objects:
            raise PdfError(f"missing object {num}")
        return objects[num]

    def stream_of(num: int) -> bytes:
        obj = body(num)
        m = _STREAM.search(obj)
        if m is None:
            raise PdfError(f"object {num} has no complete stream")
        raw = m.group(1)
        if re.search(rb"/Filter\s*/FlateDecode", obj):
            try:
                raw = zlib.decompress(raw)
            except zlib.error as e:
                raise PdfError(f"object {num}: bad compressed stream: {e}") from e
        return raw

    pages: list[str] = []

    def walk(num: int, depth: int = 0) -> None:
        if depth > 64:
            raise PdfError("page tree too deep")
        node = body(num)
        if re.search(rb"/Type\s*/Pages\b", node):
            kids = re.search(rb"/Kids\s*\[(.*?)\]", node, re.S)
            for ref in _REF.finditer(kids.group(1) if kids else b""):
                walk(int(ref.group(1)), depth + 1)
        else:
            contents = re.search(rb"/Contents\s*(\[(.*?)\]|(\d+)\s+\d+\s+R)", node, re.S)
            refs = [] if contents is None else [int(r.group(1)) for r in _REF.finditer(contents.group(1))]
            pages.append("".join(content_text(stream_of(r)) for r in refs))

    walk(int(root.group(1)))
    return pages


def _extract_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for path, content in zip(batch["path"], batch["content"]):
            try:
                pages = extract_pages(bytes(content) if content is not None else b"")
                rows.append((path, len(pages), "".join(pages), None))
            except Exception as e:  # one unreadable file must not stop the job
                rows.append((path, None, None, f"{type(e).__name__}: {e}"))
        out = pd.DataFrame(rows, columns=["path", "n_pages", "text", "error"])
        out["n_pages"] = out["n_pages"].astype("Int32")
        yield out


def extract_text(files: DataFrame) -> DataFrame:
    """(path, content) rows -> (path, n_pages, text, error), one row per file."""
    return files.select("path", "content").mapInPandas(_extract_batches, OUTPUT_SCHEMA)


def read_pdf_files(spark: SparkSession, path: str) -> DataFrame:
    """PDF files of a folder tree as binary rows (path, modificationTime, length, content)."""
    return spark.read.format("binaryFile").option("pathGlobFilter", "*.pdf").option("recursiveFileLookup", "true").load(path)


def publication_number(path_col="path"):
    """EP number from a full-text file name such as ``EP1234567A1.pdf``: ``EP1234567``."""
    c = F.col(path_col) if isinstance(path_col, str) else path_col
    num = F.regexp_extract(c, r"(EP[0-9]{7})[A-Z][0-9]?\.pdf$", 1)
    return F.when(num != "", num)
