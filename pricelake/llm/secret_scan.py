"""Finds credentials in texts, also under nested encodings.

A worklist starts with the text itself. Each layer is scanned, then unwrapped in every way that changes it: percent
escapes, ``\\u0041``-style escapes, and base64 that holds text or gzip/zlib data. Results that were not seen before
join the worklist, so it ends at a fixpoint even if encodings lead back to an earlier layer. A layer knows which stretch
of the original text each of its own stretches came from, and findings are reported in original positions.

Base64 may be wrapped over lines and may touch other characters of its alphabet, as in ``/path/<base64>`` or
``id_<base64>``. So lines are joined and decoded from each of four offsets, one of which is in step with the token, and
what is readable in the result counts.
"""

from __future__ import annotations

import binascii
import bisect
import hashlib
import itertools
import re
import zlib
from collections import deque
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame

from pricelake.llm.frames import add_text_columns

#: Kinds in their order of report.
KINDS = ("assign", "access", "hex", "oversized")
_ASSIGN = re.compile(
    "(password|passwd|secret|token|api_?key)[\"']?\\x20*[:=]\\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.IGNORECASE | re.ASCII
)
_ACCESS = re.compile("AKIA[A-Z0-9]+")
_HEX = re.compile("[0-9a-f]{32,}")

# Bytes from 80 on only mean something together, so a run of them is one unit; plain characters map one by one.
_PERCENT = re.compile("%[0-7][0-9A-Fa-f]|(?:%[89A-Fa-f][0-9A-Fa-f])+")
_ESCAPE = re.compile(r"\\u[dD][89abAB][0-9A-Fa-f]{2}\\u[dD][c-fC-F][0-9A-Fa-f]{2}|\\u[0-9A-Fa-f]{4}|\\x[0-9A-Fa-f]{2}")
_DIGIT, _BREAK = "[A-Za-z0-9+/_-]", r"[ \t]*\r?\n[ \t]*"
_BASE64 = re.compile(f"(?<!{_DIGIT})(?:{_DIGIT}{{16,}}+|{_DIGIT}++(?={_BREAK}{_DIGIT}))(?:{_BREAK}{_DIGIT}++)*+={{0,2}}")
_LINE = re.compile(f"{_DIGIT}+")
_STANDARD = str.maketrans("-_", "+/")

#: Least length of readable text: no secret, and no encoding of one, has a shorter run of ASCII characters.
READABLE = 14
_ASCII = re.compile(rb"[\t\n\r -~]{%d}" % READABLE)
_TEXT = re.compile(rb"(?:[\t\n\r -~]++|[\xc2-\xdf][\x80-\xbf]|[\xe0-\xef][\x80-\xbf]{2}|[\xf0-\xf4][\x80-\xbf]{3})++")
# The first bytes of gzip data, and of zlib data for each window size.
_PACKED = re.compile(b"(?=\x1f\x8b\x08|%s)" % b"|".join(
    re.escape(bytes([size])) + b"[%s]" % b"".join(re.escape(bytes([flags])) for flags in range(256) if (size << 8 | flags) % 31 == 0)
    for size in range(0x08, 0x80, 0x10)
), re.DOTALL)

#: Characters one unwrapped token may have. A larger one (a decompression bomb) is reported as ``oversized``, not read.
MAX_UNWRAPPED = 32_000_000

Span = tuple[str, int, int]
#: Start and end of an encoded stretch, and its meaning; None if that is oversized.
Piece = tuple[int, int, str | None]


def scan(text: str) -> Iterator[Span]:
    """(kind, start, end) of the secrets that stand openly in ``text``, leftmost and non-overlapping per kind."""
    for m in _ASSIGN.finditer(text):
        if len(m[2]) >= 8:
            yield "assign", m.start(), m.end()
    for m in _ACCESS.finditer(text):
        if m.end() - m.start() >= 16:
            yield "access", m.start(), m.end()
    for m in _HEX.finditer(text):
        yield "hex", m.start(), m.end()


def _from_percent(found: str) -> str | None:
    raw = bytes.fromhex(found.replace("%", ""))
    try:
        return raw.decode()
    except UnicodeDecodeError:
        return raw.decode("latin-1")


def _from_escape(found: str) -> str | None:
    codes = [int(part[1:], 16) for part in found.split("\\")[1:]]
    if len(codes) == 2:
        return chr(0x10000 + (codes[0] - 0xD800 << 10) + codes[1] - 0xDC00)
    return None if 0xD800 <= codes[0] < 0xE000 else chr(codes[0])


def _inflate(raw: memoryview) -> tuple[bytes, int]:
    """What compressed data at the start of ``raw`` holds, up to its end or first damage, and how many bytes it takes."""
    try:  # Most bytes that look like a header fail at once. What fails so early is too short to hold a secret.
        zlib.decompressobj(wbits=47).decompress(raw[:16])
    except zlib.error:
        return b"", 0
    reader, out, size, at, step = zlib.decompressobj(wbits=47), [], 0, 0, 256
    while step and at < len(raw) and not reader.eof:
        trial = reader.copy()
        try:
            part = trial.decompress(raw[at : at + step], MAX_UNWRAPPED - size + 1)
        except zlib.error:
            step //= 2
            continue
        size += len(part)
        if size > MAX_UNWRAPPED:
            raise OverflowError
        reader, at, step = trial, at + step, step * 2
        out.append(part)
    return b"".join(out), min(at, len(raw)) - len(reader.unused_data)


def _decoded(body: str) -> Iterator[tuple[int, int, str | None]]:
    """(start, end, text) of all that base64 digits ``body`` mean, from any offset; text is None if it is oversized."""
    standard = body.translate(_STANDARD)
    for shift in range(4):
        part = standard[shift : len(body) - ((len(body) - shift) % 4 == 1)]
        raw = binascii.a2b_base64(part + "=" * (-len(part) % 4))
        until = 0
        for m in _PACKED.finditer(raw):
            if m.start() % 3 or m.start() < until:
                continue
            start = shift + m.start() // 3 * 4
            try:
                inner, taken = _inflate(memoryview(raw)[m.start() :])
            except OverflowError:
                yield start, len(body), None
                break
            if _ASCII.search(inner):
                until = m.start() + taken
                yield start, min(shift - (-until * 4 // 3), len(body)), inner.decode("utf-8", "replace")
        if not _ASCII.search(raw):
            continue
        for m in _TEXT.finditer(raw):
            if m.end() - m.start() < READABLE:
                continue
            first, last = m.span()
            start, end = shift + first * 4 // 3, min(shift - (-last * 4 // 3), len(body))
            # Neighbours of the token can look readable by chance. They end at a mark that no secret's base64 contains.
            if start and standard[start - 1] not in "+/":
                mark = next((i for i in range(start + -(start - shift) % 4, min(start + 12, end), 4) if i and standard[i - 1] in "+/"), start)
                start, first = (mark, (mark - shift) // 4 * 3) if mark > start else (start, first)
            if end < len(body):
                mark = next((i for i in range(max(end - 8, start), end) if standard[i] in "+/"), end)
                end, last = (mark, (mark - shift) * 3 // 4) if mark < end else (end, last)
            if last - first >= READABLE:
                yield start, end, raw[first:last].decode("utf-8", "replace")


def _base64(text: str) -> Iterator[Piece]:
    for m in _BASE64.finditer(text):
        if m.end() - m.start() < 16:
            continue
        lines = [line.span() for line in _LINE.finditer(text, *m.span())]
        body = "".join(text[start:end] for start, end in lines)
        before = [0, *itertools.accumulate(end - start for start, end in lines)]

        def place(at: int) -> int:
            line = bisect.bisect_right(before, at) - 1
            return lines[line][0] + at - before[line]

        for start, end, meaning in _decoded(body):
            yield place(start), m.end() if end == len(body) else place(end - 1) + 1, meaning


def _each(pattern: re.Pattern, decode: Callable[[str], str | None]) -> Callable[[str], Iterator[Piece]]:
    return lambda text: ((m.start(), m.end(), found) for m in pattern.finditer(text) if (found := decode(m[0])) is not None)


#: Each finds the encoded stretches of a text; those of one encoding may overlap.
UNWRAP: tuple[Callable[[str], Iterator[Piece]], ...] = (_each(_PERCENT, _from_percent), _each(_ESCAPE, _from_escape), _base64)


class _Layer:
    """A text with the places where it was unwrapped: own start and end, and start and end in ``parent``."""

    def __init__(self, text: str, parent: _Layer | None = None, pieces: tuple[list, ...] = ()):
        self.text, self.parent, self.pieces = text, parent, pieces

    def _outer(self, at: int, end: bool) -> int:
        """Position in the parent; a place inside an unwrapped stretch maps to that stretch's outer edge."""
        own_start, own_end, from_start, from_end = self.pieces
        i = (bisect.bisect_left if end else bisect.bisect_right)(own_start, at) - 1
        if i < 0:
            return at
        if at < own_end[i] or end and at == own_end[i]:
            return from_end[i] if end else from_start[i]
        return from_end[i] + at - own_end[i]

    def origin(self, start: int, end: int) -> tuple[int, int]:
        layer = self
        while layer.parent:
            start, end, layer = layer._outer(start, False), layer._outer(end, True), layer.parent
        return start, end


def _replaced(layer: _Layer, found: list[Piece]) -> _Layer:
    """``layer`` with the stretches in ``found`` replaced by their meaning."""
    out: list[str] = []
    pieces: tuple[list, ...] = ([], [], [], [])
    at = size = 0
    for start, end, text in found:
        size += start - at
        for values, value in zip(pieces, (size, size + len(text), start, end), strict=True):
            values.append(value)
        out += [layer.text[at:start], text]
        at, size = end, size + len(text)
    return _Layer("".join([*out, layer.text[at:]]), layer, pieces)


def _unwrap(layer: _Layer, find: Callable[[str], Iterator[Piece]], spans: set[Span]) -> Iterator[_Layer]:
    """``layer`` with all that ``find`` yields replaced by its meaning, in as many layers as overlaps need."""
    rest = []
    for piece in find(layer.text):
        if piece[2] is None:
            spans.add(("oversized", *layer.origin(*piece[:2])))
        else:
            rest.append(piece)
    rest.sort(key=lambda piece: piece[:2])
    while rest:
        now, later, until = [], [], 0
        for piece in rest:
            if piece[0] >= until:
                now.append(piece)
                until = piece[1]
            else:
                later.append(piece)
        yield _replaced(layer, now)
        rest = later


def _digest(text: str) -> bytes:
    return hashlib.sha256(text.encode("utf-8", "surrogatepass")).digest()


def find_secrets(text: str | None) -> tuple[list[Span], list[Span]]:
    """(open spans, all spans): those in the text as it stands, and with those found under encodings.

    Spans are (kind, start, end) in code points of ``text``, end exclusive, in order of start and kind.
    """
    first = _Layer(text or "")
    base = set(scan(first.text))
    spans = set(base)
    work, seen = deque([first]), {_digest(first.text)}
    while work:
        layer = work.popleft()
        if layer.parent:
            spans |= {(kind, *layer.origin(start, end)) for kind, start, end in scan(layer.text)}
        for find in UNWRAP:
            for inner in _unwrap(layer, find, spans):
                if (key := _digest(inner.text)) not in seen:
                    seen.add(key)
                    work.append(inner)
    order = lambda s: (s[1], KINDS.index(s[0]), s[2])
    return sorted(base, key=order), sorted(spans, key=order)


def joined(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def redact(text: str | None, mark: str = "[SECRET]") -> str | None:
    """``text`` with every found stretch replaced by ``mark``; overlapping stretches become one."""
    if text is None:
        return None
    out, at, until = [], 0, -1
    for _, start, end in find_secrets(text)[1]:
        if start >= max(until, 0) or until < 0:
            out += [text[at:start] if start > at else "", mark]
        until = at = max(until, end)
    return "".join([*out, text[at:]])


def scan_documents(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): counts of open secrets by kind, a digest of their places, and all ``spans``.

    ``base_sha256`` is the SHA-256 of the open spans written as ``spans`` is. NULL and empty texts have no secrets.
    """

    def compute(texts):
        found = [find_secrets(text) for text in texts]
        counts = [[sum(kind == k for kind, _, _ in base) for base, _ in found] for k in KINDS[:3]]
        return [*counts, [hashlib.sha256(joined(base).encode()).hexdigest() for base, _ in found], [joined(every) for _, every in found]]

    added = "n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, spans string"
    return add_text_columns(docs, "text", lambda: compute, added, ["doc_id"])


def redact_documents(docs: DataFrame) -> DataFrame:
    """All rows and columns of ``docs``, with secrets in ``text`` replaced by a mark and ``n_chars``, if there, counted anew."""
    keep = [c for c in docs.columns if c not in ("text", "n_chars")]
    clean = add_text_columns(
        docs, "text", lambda: lambda texts: [t := [redact(x) for x in texts], [None if x is None else len(x) for x in t]],
        "text string, n_chars bigint", keep,
    )
    return clean.select(*docs.columns)
