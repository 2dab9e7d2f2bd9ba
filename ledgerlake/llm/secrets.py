"""Credentials in texts, alone or in parts that belong together.

Strong patterns count wherever they occur: values assigned to a password-like
name, cloud access keys, long hexadecimal strings.  Weak candidates (a login
name, an endpoint, a random-looking string) are common in harmless text.  They
count only beside what completes them: an identifier and a secret in one scope.
Scopes come from joining the parts' intervals: parts belong together when no
more than ``reach`` characters and no empty line lie between them.  The join is
a sweep over the sorted parts, linear after sorting, within each text.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

REACH = 200
MASK = "[SECRET]"
STRONG = ("assign", "access", "hex")
KINDS = (*STRONG, "identifier", "secret", "endpoint")
SPANS = "array<struct<kind:string,start:int,end:int>>"

_ASSIGN = re.compile(
    r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_IDENTIFIER = re.compile(
    r"""\b(?i:user(?:_?name)?|login|account|client_?id|key_?id)["']?\x20*[:=]\x20*["']?[\w.@+-]{3,}""", re.ASCII
)
_ENDPOINT = re.compile(r"""\b[a-z][a-z0-9+.-]{1,15}://[^\s"'<>]+""")
_RANDOM = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
_EMPTY_LINE = re.compile(r"\n[ \t\r]*\n")


class Span(NamedTuple):
    start: int
    rank: int
    end: int


def _spans(kind: str, matches) -> list[Span]:
    return [Span(match.start(), KINDS.index(kind), match.end()) for match in matches]


def _looks_random(text: str) -> bool:
    return bool(re.search("[0-9]", text) and re.search("[a-z]", text) and re.search("[A-Z]", text))


def _strong(text: str) -> list[Span]:
    return (
        _spans("assign", (m for m in _ASSIGN.finditer(text) if len(m[2]) >= 6))
        + _spans("access", (m for m in _ACCESS.finditer(text) if len(m[0]) >= 20))
        + _spans("hex", _HEX.finditer(text))
    )


def _outside(candidates: list[Span], taken: list[Span]) -> list[Span]:
    """The candidates that overlap none of the taken spans."""
    kept, covered, i = [], 0, 0
    taken = sorted(taken)
    for span in sorted(candidates):
        while i < len(taken) and taken[i].start < span.end:
            covered, i = max(covered, taken[i].end), i + 1
        if covered <= span.start:
            kept.append(span)
    return kept


def _scopes(text: str, parts: list[Span], reach: int) -> list[list[Span]]:
    scopes, end = [], 0
    for part in sorted(parts):
        if scopes and part.start - end <= reach and not _EMPTY_LINE.search(text, end, max(end, part.start)):
            scopes[-1].append(part)
        else:
            scopes.append([part])
        end = max(end, part.end)
    return scopes


def find(text: str, reach: int = REACH) -> list[Span]:
    """Spans of a text's credentials by start and kind, in code points, end exclusive."""
    strong = _strong(text)
    identifiers = _outside(_spans("identifier", _IDENTIFIER.finditer(text)), strong)
    if not identifiers and not any(KINDS[span.rank] == "access" for span in strong):
        return sorted(strong)
    endpoints = _outside(_spans("endpoint", _ENDPOINT.finditer(text)), strong)
    random = _spans("secret", (m for m in _RANDOM.finditer(text) if _looks_random(m[0])))
    weak = identifiers + endpoints + _outside(random, strong + identifiers + endpoints)
    found = list(strong)
    for scope in _scopes(text, strong + weak, reach):
        kinds = {KINDS[part.rank] for part in scope}
        if kinds & {"identifier", "access"} and kinds & {"secret", "assign", "hex"}:
            found += [part for part in scope if KINDS[part.rank] not in STRONG]
    return sorted(found)


def secrets(text: Column, reach: int = REACH) -> Column:
    """ARRAY of (kind, start, end) of each text's credentials; empty for NULL."""
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    @F.arrow_udf(SPANS)
    def of(texts: pa.Array) -> pa.Array:
        return pa.array(
            [[(KINDS[s.rank], s.start, s.end) for s in find(text.as_py() or "", reach)] for text in texts], kind
        )

    return of(text)


def _masked(text: str, reach: int) -> str:
    parts, end = [], 0
    for span in find(text, reach):
        if span.start >= end:
            parts += [text[end : span.start], MASK]
        end = max(end, span.end)
    return "".join([*parts, text[end:]]) if parts else text


def masked(text: Column, reach: int = REACH) -> Column:
    """Each text with a mask in place of every credential; NULL stays NULL."""

    @F.arrow_udf("string")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array((None if (t := text.as_py()) is None else _masked(t, reach) for text in texts), pa.string())

    return of(text)
