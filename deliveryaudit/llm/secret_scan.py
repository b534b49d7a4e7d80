"""Secrets in documents, also under nested encodings.

The text and every decoded layer of it go through a worklist: each layer is
scanned, then its URL escapes, Unicode escapes, base64 runs and compressed data
are decoded in place, which gives new layers, until no layer changes. Layers seen
before are skipped, which ends cycles. A find in a decoded layer is reported at the
stretch of the original text that it came from.
"""

from __future__ import annotations

import base64
import binascii
import bz2
import codecs
import hashlib
import lzma
import re
import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deliveryaudit.llm.tables import documents
from deliveryaudit.llm.words import slices

# What each kind looks like, and which group of it needs how many characters.
KINDS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII), 2, 8),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    # Whole runs of at least 32; shorter ones would be dropped anyway.
    "hex": (re.compile(r"[0-9a-f]{32,}"), 0, 32),
}
ORDER = list(KINDS)
Span = tuple[int, int, str]

# Compressed data that grows beyond this many bytes is scanned in chunks of about that size.
MAX_LAYER_BYTES = 64_000_000
# Characters that a chunk shares with the one before, so that nothing shorter is cut.
OVERLAP = 1_000_000

_URL = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
_UNICODE = re.compile(r"(?:\\u[0-9A-Fa-f]{4}|\\x[0-9A-Fa-f]{2})+")
_BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
# Base64 over several lines, which may be indented.
_WRAPPED = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}+(?:[ \t]*+\r?\n[ \t]*+[A-Za-z0-9+/_-]++)++={0,2}")
_LINE = re.compile(r"[^ \t\r\n]+")
_ENCODED = re.compile(r"[A-Za-z0-9+/_=%\\\r\n-]*")
_ODD_CHARACTER = re.compile(r"[\x00-\x08\x0e-\x1f\x7f�]")


def scan(text: str) -> list[Span]:
    """Secrets in one layer as start, end and kind, without overlaps within a kind."""
    found = []
    for kind, (pattern, group, least) in KINDS.items():
        if kind == "access" and "AKIA" not in text:
            continue
        for m in pattern.finditer(text):
            if m.end(group) - m.start(group) >= least:
                found.append((m.start(), m.end(), kind))
    return found


class Large(Exception):
    """Compressed data beyond the limit: the kinds of secrets in it, and how many encoded stretches were read in parts only."""

    def __init__(self, kinds: set[str], unread: int):
        super().__init__(kinds, unread)
        self.kinds, self.unread = kinds, unread


def _reader(data: bytes):
    if data[:2] == b"\x1f\x8b":
        return zlib.decompressobj(31)
    if data[:2] in (b"\x78\x01", b"\x78\x5e", b"\x78\x9c", b"\x78\xda"):
        return zlib.decompressobj()
    if data[:3] == b"BZh":
        return bz2.BZ2Decompressor()
    if data[:6] == b"\xfd7zXZ\x00":
        return lzma.LZMADecompressor()
    return None


def _inflate(data: bytes) -> Iterator[bytes]:
    """The content of compressed data in chunks, or the data itself if it isn't compressed."""
    reader = _reader(data)
    if reader is None:
        yield data
        return
    held, size = [], 0
    while True:
        out = reader.decompress(data, MAX_LAYER_BYTES - size)
        held.append(out)
        size += len(out)
        if size >= MAX_LAYER_BYTES:
            yield b"".join(held)
            held, size = [], 0
        if reader.eof:
            # Compressed files can be several in a row.
            data = reader.unused_data
            reader = _reader(data)
            if reader is None:
                break
        else:
            data = getattr(reader, "unconsumed_tail", b"")
            if not data and not out:
                break
    yield b"".join(held)


def _read_text(chunks: Iterator[bytes]) -> str | None:
    """The chunks as one text, or None if they are none; raises Large with what is in them if there are several."""
    utf8 = codecs.getincrementaldecoder("utf-8")()
    text, kinds, unread, large = "", set(), 0, False

    def scan_chunk() -> None:
        nonlocal unread
        _, found, _, missed = find_secrets(text)
        kinds.update(kind for _, _, kind in found)
        unread += missed

    for chunk in chunks:
        fresh = utf8.decode(chunk)
        if _ODD_CHARACTER.search(fresh):
            return None
        if text and fresh:
            large = True
            scan_chunk()
            text = text[-OVERLAP:]
            unread += _ENCODED.fullmatch(text) is not None
        text += fresh
    utf8.decode(b"", final=True)
    if large:
        scan_chunk()
        raise Large(kinds, unread)
    return text


def _from_url(run: str) -> str | None:
    try:
        return bytes.fromhex(run.replace("%", "")).decode()
    except UnicodeDecodeError:
        return None


def _from_unicode(run: str) -> str | None:
    units = "".join(chr(int(x, 16)) for x in re.findall(r"\\[ux]([0-9A-Fa-f]+)", run))
    try:
        return units.encode("utf-16", "surrogatepass").decode("utf-16")
    except UnicodeDecodeError:
        return None


def _from_base64(run: str) -> str | None:
    bare = run.rstrip("=").replace("-", "+").replace("_", "/")
    if len(bare) % 4 == 1:
        return None
    try:
        return _read_text(_inflate(base64.b64decode(bare + "=" * (-len(bare) % 4))))
    except (binascii.Error, UnicodeDecodeError, zlib.error, OSError, lzma.LZMAError, EOFError):
        return None


Decoded = Iterator[tuple[int, int, str | Large]]


def _runs(pattern: re.Pattern, decoder: Callable[[str], str | None]) -> Callable[[str], Decoded]:
    """Finds every run of the pattern that can be decoded: start, end and what it says."""
    def find(text: str) -> Decoded:
        for m in pattern.finditer(text):
            try:
                decoded = decoder(m[0])
            except Large as large:
                decoded = large
            if decoded is not None and decoded != m[0]:
                yield m.start(), m.end(), decoded
    return find


def _wrapped_runs(text: str) -> Decoded:
    """Base64 over several lines: all as wide as the second, but for the first, which can follow other text, and a shorter last."""
    def decode(a: int, b: int) -> str | Large | None:
        try:
            return _from_base64("".join(text[x:y] for x, y in lines[a:b + 1]))
        except Large as large:
            return large

    for m in _WRAPPED.finditer(text):
        lines = [x.span() for x in _LINE.finditer(text, m.start(), m.end())]
        width = [b - a for a, b in lines]
        first = 0
        while first + 1 < len(lines):
            last = first + 1
            while last + 1 < len(lines) and width[first] <= width[first + 1] == width[last] >= width[last + 1]:
                last += 1
            following = last
            # A word can stand on the line before or after.
            for a, b in ((first, last), (first, last - 1), (first + 1, last), (first + 1, last - 1)):
                if a >= b:
                    continue
                decoded = decode(a, b)
                if decoded is not None:
                    yield lines[a][0], lines[b][1], decoded
                    following = b + 1
                    break
            first = following


# Lines of base64 are also decoded one by one, since each can be a text of its own.
DECODERS: list[tuple[str, Callable[[str], Decoded]]] = [
    ("%", _runs(_URL, _from_url)), ("\\", _runs(_UNICODE, _from_unicode)), ("\n", _wrapped_runs), ("", _runs(_BASE64, _from_base64))]


class Layer:
    """A decoded text that knows where each of its decoded stretches stood in the original."""

    def __init__(self, text: str, pieces: list[tuple[int, int, int, int]]):
        self.text, self.pieces = text, pieces  # start and end here, start and end in the original
        self.starts = [p[0] for p in pieces]

    def origin(self, start: int, end: int) -> tuple[int, int]:
        def place(at: int, side: int) -> int:
            k = bisect_right(self.starts, at) - 1
            if k < 0:
                return at
            here, until, first, last = self.pieces[k]
            return (first, last)[side] if at < until else last + at - until
        return place(start, 0), place(max(start, end - 1), 1) + (not self._decoded(max(start, end - 1)))

    def _decoded(self, at: int) -> bool:
        k = bisect_right(self.starts, at) - 1
        return k >= 0 and at < self.pieces[k][1]


def _decode(layer: Layer, runs: Callable[[str], Decoded]) -> tuple[Layer | None, set[Span], int]:
    """The layer with every run decoded that can be, or None; secrets in runs too large for a layer, and how many stretches of those were read in parts only."""
    out, pieces, at, length, found, unread = [], [], 0, 0, set(), 0

    def copy(until: int) -> None:
        nonlocal length
        # Stretches decoded by an earlier layer keep their origin.
        k = max(0, bisect_right(layer.starts, at) - 1)
        while k < len(layer.pieces) and layer.pieces[k][0] < until:
            here, end, first, last = layer.pieces[k]
            if end > at:
                pieces.append((length + max(here, at) - at, length + min(end, until) - at, first, last))
            k += 1
        out.append(layer.text[at:until])
        length += until - at

    for start, end, text in runs(layer.text):
        first, last = layer.origin(start, end)
        if isinstance(text, Large):
            found.update((first, last, kind) for kind in text.kinds)
            unread += text.unread
            continue
        copy(start)
        pieces.append((length, length + len(text), first, last))
        out.append(text)
        length += len(text)
        at = end
    if not out:
        return None, found, unread
    copy(len(layer.text))
    return Layer("".join(out), pieces), found, unread


def find_secrets(text: str) -> tuple[list[Span], list[Span], int, int]:
    """Secrets as the text stands, secrets of all layers, the number of decoded layers and of stretches read in parts only."""
    base = scan(text)
    found, seen, work, layers, unread = set(base), set(), [Layer(text, [])], 0, 0
    while work:
        layer = work.pop()
        for sign, runs in DECODERS:
            if sign not in layer.text:
                continue
            decoded, large, missed = _decode(layer, runs)
            found.update(large)
            unread += missed
            if decoded is None:
                continue
            mark = hashlib.blake2b(decoded.text.encode("utf-8", "surrogatepass"), digest_size=16).digest()
            if mark in seen:
                continue
            seen.add(mark)
            layers += 1
            found.update((*decoded.origin(a, b), kind) for a, b, kind in scan(decoded.text))
            work.append(decoded)
    return base, sorted(found, key=_position), layers, unread


def _position(span: Span) -> tuple[int, int, int]:
    return span[0], ORDER.index(span[2]), span[1]


def written(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{a}:{b}" for a, b, kind in sorted(spans, key=_position))


def _scan_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            rows = [find_secrets(text.as_py() or "") for text in part.column(1)]
            counts = {f"n_{kind}": pa.array([sum(s[2] == kind for s in base) for base, *_ in rows], pa.int64()) for kind in KINDS}
            yield pa.record_batch({"doc_id": part.column(0), **counts,
                                   "base_spans": pa.array([written(r[0]) for r in rows], pa.string()), "spans": pa.array([written(r[1]) for r in rows], pa.string()),
                                   "n_layers": pa.array([r[2] for r in rows], pa.int64()), "n_unread": pa.array([r[3] for r in rows], pa.int64())})


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Secrets of every row of ``docs`` (``doc_id``, ``text``).

    Returns one row per input row: the number of secrets of each kind in the text
    as it stands (``n_assign``, ``n_access``, ``n_hex``), ``base_spans`` with those,
    ``spans`` with the ones from decoded layers too, ``n_layers`` decoded, and
    ``n_unread`` encoded stretches of over a million characters that were read in
    parts only, which happens inside compressed data that grows beyond 64 MB.
    Spans are ``kind:start:end`` in characters, the end not included. A null or
    empty text has none. Repeated rows are scanned alike, other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(_scan_documents, "doc_id long, n_assign long, n_access long, n_hex long, base_spans string, spans string, n_layers long, n_unread long")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document, with a digest of those that need no decoding."""
    return (scan_secrets(documents(spark, tables_dir))
            .select("doc_id", "n_assign", "n_access", "n_hex", F.sha2(F.col("base_spans").cast("binary"), 256).alias("base_sha256"), "spans", "n_layers", "n_unread"))
