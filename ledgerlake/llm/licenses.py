"""Licences in a corpus, by digests of their texts in a canonical form.

The canonical form leaves out copyright lines, case and punctuation, and writes
equivalent spellings alike.  A whole text, each of its paragraphs and each of
its lines is digested as one unit; a hash join with the digests of known
licences tells which units are a licence or a licence notice from end to end.

A licence inside a longer text is a run of its paragraphs.  Where a paragraph opens
a known licence, runs as long as that licence are digested too.
"""

from __future__ import annotations

import hashlib
import re
from dataclasses import dataclass
from importlib.resources import files

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.license_texts import NAMES, NOTICES, SAME_WORDS, TEXTS

# A line that starts with one of these is a copyright statement, unless a word of licence prose follows.
_COPYRIGHT_LINE = re.compile(
    r"\W*(?:(?:copyright\b|\(c\))(?!\W*(?:also|and|are|disclaimer|doctrines|holders?|if|interest|law|license|like|line|notices?"
    r"|of|on|or|owner|ownership|patent|permission|representations|resulting|statement|the|those|treaty|under|you)\b)"
    r"|©|all rights reserved)",
    re.IGNORECASE,
)
_WORD = re.compile(r"\w+(?:-infringement)?")
UNITS = "array<struct<unit:string,start:int,end:int,digest:binary>>"


def _canonical_line(line: str) -> str:
    if _COPYRIGHT_LINE.match(line):
        return ""
    return " ".join(SAME_WORDS.get(word, word) for word in _WORD.findall(line.lower()))


def _digest(lines: list[str]) -> bytes:
    return hashlib.blake2b(" ".join(filter(None, lines)).encode(), digest_size=16).digest()


def canonical_digest(text: str) -> bytes:
    """Digest of a text's canonical form."""
    return _digest([_canonical_line(line) for line in text.split("\n")])


def _paragraphs(raw: list[str], lines: list[str]) -> list[tuple[int, int]]:
    """(first line, line after the last) of the paragraphs that have a word."""
    found, first = [], 0
    for i, line in enumerate([*raw, ""]):
        if i == len(raw) or not line.strip():
            if any(lines[first:i]):
                found.append((first, i))
            first = i + 1
    return found


@dataclass(frozen=True)
class Runs:
    """Known licences of several paragraphs: how long those are that a paragraph opens, and their digests."""

    lengths: dict[bytes, list[int]]
    digests: frozenset[bytes]

    def longest(self, lines: list[str], paragraphs: list[tuple[int, int]]) -> tuple[int, int] | None:
        """(first line, line after the last) of the longest licence that the first paragraph opens."""
        for length in self.lengths.get(_digest(lines[slice(*paragraphs[0])]), ()):
            first, last = paragraphs[0][0], paragraphs[:length][-1][1]
            if length <= len(paragraphs) and _digest(lines[first:last]) in self.digests:
                return first, last
        return None


def _units(text: str, runs: Runs) -> list[tuple[str, int, int, bytes]]:
    """(unit, start, end, digest) of a text and its parts; units without a word are left out."""
    raw = text.split("\n")
    lines = [_canonical_line(line) for line in raw]
    if not any(lines):
        return []
    starts = [0]
    for line in raw:
        starts.append(starts[-1] + len(line) + 1)
    paragraphs, found = _paragraphs(raw, lines), [("text", 0, len(text), _digest(lines))]
    for i, (first, last) in enumerate(paragraphs):
        if 1 < last - first < len(raw):
            found.append(("paragraph", starts[first], starts[last] - 1, _digest(lines[first:last])))
        run = runs.longest(lines, paragraphs[i:])
        if run and run != (paragraphs[0][0], paragraphs[-1][1]):
            found.append(("paragraphs", starts[run[0]], starts[run[1]] - 1, _digest(lines[slice(*run)])))
    if len(raw) > 1:
        found += [("line", starts[i], starts[i + 1] - 1, _digest([line])) for i, line in enumerate(lines) if line]
    return found


def units(text: Column, runs: Runs) -> Column:
    """ARRAY of the units of each text with their places and canonical digests; empty for NULL."""
    fields = [("unit", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("digest", pa.binary())]

    @F.arrow_udf(UNITS)
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([_units(text.as_py() or "", runs) for text in texts], pa.list_(pa.struct(fields)))

    return of(text)


def full_texts() -> list[tuple[str, str]]:
    """(license_id, text) of the complete licences in ``license_files``.

    Each comes with and without what follows its terms, and also with every
    paragraph on one line, which joins a copyright statement with what follows it.
    """
    found = []
    for file in files("ledgerlake.llm").joinpath("license_files").iterdir():
        text = file.read_text(encoding="utf-8")
        terms, end, _ = text.partition("END OF TERMS AND CONDITIONS")
        for part in dict.fromkeys((text, terms, terms + end)):
            joined = "\n\n".join(" ".join(paragraph.split()) for paragraph in re.split(r"\n\s*\n", part))
            found += [(file.name.removesuffix(".txt"), form) for form in (part, joined)]
    return found


def _known_texts(more: tuple[tuple[str, str], ...]) -> list[tuple[str, str]]:
    notices = [(name, form.format(alias)) for name, aliases in NAMES.items() for alias in aliases for form in NOTICES]
    return [*notices, *TEXTS, *full_texts(), *more]


def known_digests(spark: SparkSession, more: tuple[tuple[str, str], ...] = ()) -> DataFrame:
    """(license_id, digest) of the well-known licences and of ``more`` pairs of an identifier and a text.

    The list is short whatever the corpus, so joins broadcast it.
    """
    digests = {canonical_digest(text): name for name, text in _known_texts(more)}
    rows = [(name, digest) for digest, name in digests.items()]
    return F.broadcast(spark.createDataFrame(rows, "license_id string, digest binary"))


def known_runs(more: tuple[tuple[str, str], ...] = ()) -> Runs:
    """The known licences of several paragraphs, to be found inside longer texts."""
    lengths, digests = {}, set()
    for _, text in _known_texts(more):
        raw = text.split("\n")
        lines = [_canonical_line(line) for line in raw]
        paragraphs = _paragraphs(raw, lines)
        if len(paragraphs) > 1:
            lengths.setdefault(_digest(lines[slice(*paragraphs[0])]), set()).add(len(paragraphs))
            digests.add(_digest(lines))
    return Runs({opening: sorted(found, reverse=True) for opening, found in lengths.items()}, frozenset(digests))


def scan(
    docs: DataFrame, known: DataFrame, id_column: str = "doc_id", text_column: str = "text", runs: Runs | None = None
) -> DataFrame:
    """(id, license_id, unit, start, end) for every unit of a text that is a known licence.

    ``unit`` is text, paragraphs (several that make up a licence), paragraph or
    line; places are in code points, end exclusive.  ``runs`` are those of the
    well-known licences by default.
    """
    parts = units(F.col(text_column), runs or known_runs())
    found = docs.select(id_column, F.explode(parts).alias("found")).select(id_column, "found.*")
    return found.join(known, "digest").select(id_column, "license_id", "unit", "start", "end")
