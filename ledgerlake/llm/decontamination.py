"""Benchmark items that occur in training texts, edited or not.

Word n-grams of the items are seeds; an item of one or two words is a seed of
its own.  Where a text holds a rare one, the words around it are aligned with the
item by Smith and Waterman's algorithm.  A word counts more the fewer items have
it, so a shared "which of the following" is no leak.  The score is the share of the
greatest score that the item can reach; changed, missing and added words lower it.

Seeds that many items share are left out for every item that has rarer ones.
Places that hold too few of the item's words to reach the least score are passed
over before the alignment, which loses nothing.

In scripts without spaces between words every character is a word.  Items are
handled in blocks of a bounded number of words, one after the other.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Thai to Burmese, Khmer, kana and Han characters: scripts written without spaces between words.
_UNSPACED = "\u0e00-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
WORD = re.compile(rf"[^\W{_UNSPACED}]+|[{_UNSPACED}]")
SEED_WORDS = 3
MATCH, MISMATCH, GAP = 2, -1, -1
LEAST_SCORE = 0.6
#: Items of fewer words are reported, but no text is dropped for them.
LEAST_WORDS = 5
#: A seed that more items share is no rare one.
MOST_SHARED = 20
BLOCK_WORDS = 500_000
FOUND = "array<struct<item:string,score:double,start:int,end:int>>"


def _lowered(text: str) -> str:
    """The text in lower case, character by character where that would change its length."""
    lowered = text.lower()
    return lowered if len(lowered) == len(text) else "".join(c.lower() if len(c.lower()) == 1 else c for c in text)


@dataclass(frozen=True)
class Items:
    """A block of benchmark items as word codes, and their seeds sorted by key."""

    ids: list[str]
    codes: list[np.ndarray]
    vocabulary: dict[str, int]
    weights: np.ndarray
    keys: np.ndarray
    item: np.ndarray
    position: np.ndarray
    widths: list[int]

    def text_codes(self, text: str) -> np.ndarray:
        """Codes of a text's words; 0 for words that no item has."""
        words = WORD.findall(_lowered(text))
        return np.fromiter(map(self.vocabulary.get, words, repeat(0)), dtype=np.int64, count=len(words))

    def seed_keys(self, codes: np.ndarray, width: int) -> np.ndarray:
        """One key for each n-gram of a text; -1 where a word belongs to no item.  Widths share no key."""
        if len(codes) < width:
            return np.zeros(0, dtype=np.int64)
        parts = [codes[i : len(codes) - width + 1 + i] for i in range(width)]
        known = np.logical_and.reduce([part > 0 for part in parts])
        base = len(self.vocabulary) + 1
        return np.where(known, reduce(lambda key, part: key * base + part, parts), -1)


def _rare(keys: np.ndarray, item: np.ndarray) -> np.ndarray:
    """Which seeds to look for: those that few items have, or else an item's least shared ones."""
    pairs = np.unique(np.stack((keys, item)), axis=1)
    shared_by = np.unique(pairs[0], return_counts=True)[1][np.unique(keys, return_inverse=True)[1]]
    least = np.full(item.max(initial=0) + 1, np.iinfo(np.int64).max)
    np.minimum.at(least, item, shared_by)
    return shared_by <= np.maximum(least[item], MOST_SHARED)


def _block(rows: list) -> Items:
    words = [WORD.findall(_lowered(row["text"])) for row in rows]
    n_items = Counter(chain.from_iterable(map(set, words)))
    vocabulary = {word: code for code, word in enumerate(sorted(n_items), 1)}
    having = np.array([0, *(n_items[word] for word in vocabulary)])
    weights = 1 + np.log10((len(rows) + 1) / (having + 1))
    codes = [np.array([vocabulary[w] for w in item], dtype=np.int64) for item in words]
    empty = Items([], [], vocabulary, weights, *([np.zeros(0, dtype=np.int64)] * 3), [])
    widths = [min(SEED_WORDS, len(item)) for item in codes]
    seeds = [empty.seed_keys(item, width) for item, width in zip(codes, widths, strict=True)]
    keys = np.concatenate(seeds)
    item = np.repeat(np.arange(len(seeds)), [len(s) for s in seeds])
    position = np.concatenate([np.arange(len(s)) for s in seeds])
    rare = _rare(keys, item)
    keys, item, position = keys[rare], item[rare], position[rare]
    order = np.argsort(keys, kind="stable")
    ids = [row["id"] for row in rows]
    return Items(ids, codes, vocabulary, weights, keys[order], item[order], position[order], sorted(set(widths)))


def blocks(benchmark: DataFrame, id_column="item_id", text_column="text", least_words: int = 1) -> Iterator[Items]:
    """The benchmark's items in blocks, each built when it is asked for.

    Items without an id or with fewer than ``least_words`` words are left out.
    """
    given = benchmark.select(F.col(id_column).cast("string").alias("id"), F.col(text_column).alias("text"))
    given = given.where(F.col("id").isNotNull() & F.col("text").rlike(r"(?U)\w")).distinct()
    size = given.agg(F.sum(F.size(F.split("text", " ")))).first()[0] or 0
    number = -(-size // BLOCK_WORDS)
    for k in range(number):
        part = given.where(F.pmod(F.xxhash64("id", "text"), F.lit(number)) == k).collect()
        part = [row for row in part if len(WORD.findall(_lowered(row["text"]))) >= max(least_words, 1)]
        if part:
            yield _block(part)


def align(text: np.ndarray, item: np.ndarray, weights: np.ndarray) -> tuple[float, int, int]:
    """Best local alignment of two code sequences: score, end in the text, end in the item.

    A word of the item counts by its weight, whether it is matched, changed or
    missing; a word added to the text costs one gap.
    """
    costs = GAP * np.arange(1, len(text) + 1)
    row, best = np.zeros(len(text) + 1), (0.0, 0, 0)
    for i, (code, weight) in enumerate(zip(item, weights[item], strict=True), 1):
        reached = np.maximum(row[:-1] + weight * np.where(text == code, MATCH, MISMATCH), row[1:] + weight * GAP)
        reached = np.maximum(reached, 0)
        row = np.concatenate(([0], np.maximum.accumulate(reached - costs) + costs))
        end = int(row.argmax())
        if row[end] > best[0]:
            best = (float(row[end]), end, i)
    return best


def _windows(items: Items, codes: np.ndarray, least_score: float) -> Iterator[tuple[int, int, int]]:
    """(item, first word, last word) of the places where a text may hold an item, each once."""
    of_width = [items.seed_keys(codes, width) for width in items.widths]
    keys, at = np.concatenate(of_width), np.concatenate([np.arange(len(part)) for part in of_width])
    low, high = np.searchsorted(items.keys, keys), np.searchsorted(items.keys, keys, side="right")
    hits = high - low
    if not hits.any():
        return
    seeds = np.arange(hits.sum()) + np.repeat(low - np.cumsum(hits) + hits, hits)
    item, first = items.item[seeds], np.repeat(at, hits) - items.position[seeds]
    order = np.lexsort((first, item))
    item, first = item[order], first[order]
    present = np.zeros(len(items.vocabulary) + 1, dtype=bool)
    present[codes] = True
    present[0] = False
    bounds = np.flatnonzero(np.diff(item, prepend=-1, append=-1))
    for low_at, high_at in zip(bounds[:-1], bounds[1:], strict=True):
        wanted = items.codes[item[low_at]]
        length, weights = len(wanted), items.weights[wanted]
        if weights[present[wanted]].sum() < least_score * weights.sum():
            continue
        starts = np.maximum(first[low_at:high_at] - length // 2, 0)
        ends = np.minimum(first[low_at:high_at] + length + length // 2, len(codes))
        apart = np.flatnonzero(starts[1:] > ends[:-1]) + 1
        for start, end in zip(starts[[0, *apart]], ends[[*(apart - 1), -1]], strict=True):
            yield int(item[low_at]), int(start), int(end)


def _found(items: Items, text: str, least_score: float) -> list[tuple[str, float, int, int]]:
    codes = items.text_codes(text)
    if not codes.any():
        return []
    best: dict[int, tuple[float, int, int]] = {}
    for item, start, end in _windows(items, codes, least_score):
        part, wanted = codes[start:end], items.codes[item]
        weights = items.weights[wanted]
        full = MATCH * weights.sum()
        if MATCH * weights[np.isin(wanted, part)].sum() < least_score * full:
            continue
        score, last, upto = align(part, wanted, items.weights)
        if score >= least_score * full and score / full > best.get(item, (0.0,))[0]:
            _, length, _ = align(part[:last][::-1], wanted[:upto][::-1], items.weights)
            best[item] = (score / full, start + last - length, start + last)
    spans = [match.span() for match in WORD.finditer(_lowered(text))] if best else []
    return [
        (items.ids[item], score, spans[first][0], spans[end - 1][1])
        for item, (score, first, end) in sorted(best.items())
    ]


def found(text: Column, items: Items, least_score: float = LEAST_SCORE) -> Column:
    """ARRAY of a block's items in each text with score (0 to 1) and place.

    An item that occurs repeatedly has its best place, in code points, end exclusive.  NULL and empty texts hold nothing.
    """
    fields = [("item", pa.string()), ("score", pa.float64()), ("start", pa.int32()), ("end", pa.int32())]

    @F.arrow_udf(FOUND)
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([_found(items, t.as_py() or "", least_score) for t in texts], pa.list_(pa.struct(fields)))

    return of(text)


def without_leaks(
    docs: DataFrame, benchmark: DataFrame, text_column="text", least_score=LEAST_SCORE, least_words: int = LEAST_WORDS
) -> DataFrame:
    """The rows of ``docs`` whose text holds no benchmark item, with all their columns.

    Items of fewer than ``least_words`` words are too common to drop a text for.
    """
    for items in blocks(benchmark, least_words=least_words):
        docs = docs.where(F.size(found(F.col(text_column), items, least_score)) == 0)
    return docs


def leaks(
    docs: DataFrame, benchmark: DataFrame, id_column="doc_id", text_column="text", least_score=LEAST_SCORE, item_column="item_id"
) -> DataFrame:
    """(id, item_id, score, start, end) for every benchmark item that a text of ``docs`` holds.

    Several blocks are searched one after the other, and only what they found is kept.
    """
    empty = docs.limit(0).select(id_column, F.lit(None).cast(FOUND[6:-1]).alias("found"))
    parts: list[DataFrame] = []
    for items in blocks(benchmark, item_column):
        parts[-1:] = [part.checkpoint() for part in parts[-1:]]
        parts.append(docs.select(id_column, F.explode(found(F.col(text_column), items, least_score)).alias("found")))
    item = F.col("found.item").cast(benchmark.schema[item_column].dataType).alias("item_id")
    return reduce(DataFrame.union, parts or [empty]).select(id_column, item, "found.score", "found.start", "found.end")
