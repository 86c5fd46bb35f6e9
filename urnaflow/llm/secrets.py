"""Find credentials in documents.

An Aho-Corasick automaton finds the places where a credential can start (a
keyword such as ``token`` or a prefix such as ``AKIA``).  Only there are the
regular expressions tried, anchored at the hit.  Long hexadecimal strings have
no keyword; they are anchored by looking at every eighth character, because a
run of 32 covers four of those.  Tokens that carry a checksum (GitHub and npm)
are reported only if it is right, so lookalikes are left out.
"""

from __future__ import annotations

import re
import zlib
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from urnaflow.llm.shared import id_and_text, map_texts, send_code

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "github", "npm")
SPANS = "array<struct<kind:string,start:int,end:int>>"
REDACTED = "[SECRET]"

#: Lower-case keywords and the kind of secret that can start with them.
KEYWORDS = {"password": "assign", "passwd": "assign", "secret": "assign", "token": "assign", "api_key": "assign",
            "apikey": "assign", "akia": "access", "ghp_": "github", "gho_": "github", "ghu_": "github",
            "ghs_": "github", "ghr_": "github", "npm_": "npm"}

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.ASCII | re.IGNORECASE)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_CHECKED = re.compile(r"(?:gh[pousr]|npm)_([0-9A-Za-z]{30})([0-9A-Za-z]{6})(?![0-9A-Za-z])")
_HEX_SAMPLE = re.compile(r"[0-9a-f]{4,}")
_HEX = re.compile(r"[0-9a-f]{32,}")
_STRIDE = 8
_BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"


@cache
def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for word, kind in KEYWORDS.items():
        found.add_word(word, (len(word), kind))
    found.make_automaton()
    return found


def base62_crc32(payload: str) -> str:
    """The six-character checksum at the end of GitHub and npm tokens."""
    value, digits = zlib.crc32(payload.encode()), ""
    while value:
        value, digit = divmod(value, 62)
        digits = _BASE62[digit] + digits
    return digits.rjust(6, "0")


def _match(text: str, kind: str, start: int) -> tuple[int, bool] | None:
    """End of the match at ``start`` and whether it counts as a secret."""
    if kind == "assign":
        m = _ASSIGN.match(text, start)
        return m and (m.end(), len(m[2]) >= 8)
    if kind == "access":
        m = _ACCESS.match(text, start)
        return m and (m.end(), m.end() - start >= 16)
    m = _CHECKED.match(text, start)
    return m and (m.end(), base62_crc32(m[1]) == m[2])


def secret_spans(text: str | None) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret, by start and kind; matches of one
    kind don't overlap.  Positions are code points, the end is exclusive."""
    if not text:
        return []
    hits: dict[str, list[int]] = {}
    lowered = text.encode().lower().decode()  # bytes.lower() changes only A to Z, so positions stay
    for last, (length, kind) in _automaton().iter(lowered):
        hits.setdefault(kind, []).append(last - length + 1)
    spans = []
    for kind, starts in hits.items():
        free = 0
        for start in sorted(starts):
            if start >= free and (m := _match(text, kind, start)):
                free = m[0]
                if m[1]:
                    spans.append((kind, start, free))
    for m in _HEX_SAMPLE.finditer(text[_STRIDE - 1::_STRIDE]):
        # Between the sampled characters before and after this run, which are no hexadecimal digits.
        for run in _HEX.finditer(text, _STRIDE * m.start(), min(len(text), _STRIDE * (m.end() + 1) - 1)):
            spans.append(("hex", run.start(), run.end()))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row (doc_id, spans) for each document, with ``spans`` as listed by
    ``secret_spans``.  A null or empty text has no spans; rows that repeat are
    scanned like any other."""
    def row(text: str | None) -> tuple:
        return ([{"kind": k, "start": a, "end": b} for k, a, b in secret_spans(text)],)

    return map_texts(id_and_text(docs, id_col, text_col), row, f"spans {SPANS}")


def redact(text: str | None) -> str | None:
    """The text with every secret replaced by ``[SECRET]``; spans that overlap
    or touch become one."""
    parts, done = [], 0
    merged: list[list[int]] = []
    for _, start, end in secret_spans(text):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    if not merged:
        return text
    for start, end in merged:
        parts += [text[done:start], REDACTED]
        done = end
    return "".join([*parts, text[done:]])


def redacted(text: Column) -> Column:
    """``redact`` as a column expression; null stays null."""
    send_code()

    @F.arrow_udf("string")
    def run(texts: pa.Array) -> pa.Array:
        return pa.array((redact(t.as_py()) for t in texts), pa.string())

    return run(text)


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
