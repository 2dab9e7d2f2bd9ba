"""Stupid-backoff scores of texts under the word pairs of their own corpus.

A word w after v scores f(v w) / f(v), where f counts in the whole corpus, and
``BACKOFF * f(w) / N`` if no other text has the pair.  A text's own pairs do
not count for it, so its score tells how well the rest of the corpus predicts
it.

The tables of counts are partitioned by hash.  Each text is taken apart into
its word pairs, which travel to the partition of their first word, where its
count and those of all pairs that it starts are known.  Pairs that nothing else
has go on to the partition of their second word.  What the partitions find
comes together in blocks of texts and is summed by text.

Pairs travel as packed arrays, a few thousand to a row, since a row for each
would cost several times the bytes.  Words that make up more than a thousandth
of the corpus, at most a thousand of them, are known to every task: pairs that
they start are spread by both words.  Pairs that frequent are counted first and known
to every task too.  They are spread by text, so no partition has to hold all of them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from ledgerlake.llm.words import WordTable

WORD = re.compile(r"\w+")
BACKOFF = 0.4
ID_BITS = 40  # two of a billion different words share an id with a chance of a thousandth each
ID_BYTES = ID_BITS // 8
BEGIN = 0  # stands before the first word of a text
HOT_SHARE = 1_000
PART_WORDS = 2_000_000
CHUNK_WORDS = 1_000_000
CHUNK_DOCS = 50_000
SUMS = 3  # log score, words that backed off, words
PACKED = "part long, docs binary, sums binary, at binary, first binary, runs binary, second binary"


@dataclass(frozen=True)
class Corpus:
    """What every task knows: corpus size, number of partitions, the frequent words and the frequent pairs."""

    words: int
    parts: int
    hot: np.ndarray
    hot_counts: np.ndarray
    hot_pairs: np.ndarray
    hot_pair_counts: np.ndarray

    def part(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Partition of each pair: by its first word, and by both if that is frequent."""
        return _mixed(np.where(np.isin(first, self.hot), first * np.uint64(31) + second, first)) % np.uint64(self.parts)

    def part_in_text(self, first: np.ndarray, second: np.ndarray, texts: np.ndarray) -> np.ndarray:
        """Partition of each pair of a text: that of the text if the pair is frequent."""
        frequent = np.isin(_pair_keys(first, second), self.hot_pairs)
        return np.where(frequent, _mixed(texts.astype(np.uint64)) % np.uint64(self.parts), self.part(first, second))


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return (values ^ (values >> np.uint64(32))) & np.uint64((1 << 62) - 1)


def _pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return _mixed(first * np.uint64(0x9E3779B97F4A7C15) + second)


@lru_cache(maxsize=1)
def _ids() -> WordTable:
    import xxhash

    return WordTable(lambda word: max(1, xxhash.xxh64_intdigest(word) >> (64 - ID_BITS)))


def _word_ids(text: str) -> np.ndarray:
    return np.fromiter(map(_ids().__getitem__, WORD.findall(text.lower())), dtype=np.uint64)


def _pack(ids: np.ndarray) -> bytes:
    return ids.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :ID_BYTES].tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    ids = np.zeros((len(packed) // ID_BYTES, 8), dtype=np.uint8)
    ids[:, :ID_BYTES] = np.frombuffer(packed, dtype=np.uint8).reshape(-1, ID_BYTES)
    return ids.view("<u8").ravel()


def _squeezed(values: np.ndarray) -> bytes:
    """An array's bytes, compressed; text ids go as steps and sums column by column, which repeat themselves."""
    import zstandard

    return zstandard.ZstdCompressor(level=1).compress(np.ascontiguousarray(values).tobytes())


def _ids_packed(ids: np.ndarray) -> bytes:
    return _squeezed(np.diff(ids, prepend=np.int64(0)))


def _ids_unpacked(packed: bytes) -> np.ndarray:
    import zstandard

    return np.cumsum(np.frombuffer(zstandard.decompress(packed), dtype=np.int64))


def _sums_packed(sums: np.ndarray) -> bytes:
    """Log scores in single precision, and the counts."""
    return _squeezed(np.concatenate((sums[:, :1].T.astype("<f4").view("<u4"), sums[:, 1:].T.astype("<u4"))))


def _sums_unpacked(packed: bytes) -> np.ndarray:
    import zstandard

    columns = np.frombuffer(zstandard.decompress(packed), dtype="<u4").reshape(SUMS, -1)
    return np.concatenate((columns[:1].view("<f4"), columns[1:]), dtype=np.float64).T


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    """Texts with words, as ids and word arrays, about a million words at a time."""
    docs, texts, size = [], [], 0
    for batch in batches:
        for doc, text in zip(batch["text_key"].to_pylist(), batch["text"], strict=True):
            words = _word_ids(text.as_py())
            if len(words):
                docs.append(doc)
                texts.append(words)
                size += len(words)
            if size >= CHUNK_WORDS or len(docs) >= CHUNK_DOCS:
                yield np.array(docs, dtype=np.int64), texts
                docs, texts, size = [], [], 0
    if docs:
        yield np.array(docs, dtype=np.int64), texts


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of the words of a task; a text's begin counts as a word of its own."""
    words, counts = np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    for docs, texts in _chunks(batches):
        more, n = np.unique(np.concatenate(texts), return_counts=True)
        words, at = np.unique(np.concatenate((words, more, [np.uint64(BEGIN)])), return_inverse=True)
        counts = np.bincount(at, np.concatenate((counts, n, [len(docs)]))).astype(np.int64)
        if len(words) > 2 * CHUNK_WORDS:
            yield pa.RecordBatch.from_arrays([pa.array(words.astype(np.int64)), pa.array(counts)], ["word", "n"])
            words, counts = words[:0], counts[:0]
    yield pa.RecordBatch.from_arrays([pa.array(words.astype(np.int64)), pa.array(counts)], ["word", "n"])


def _word_pairs(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First words, second words and the places of their texts; every text starts with a pair of BEGIN."""
    lengths = [len(text) for text in texts]
    second = np.concatenate(texts)
    first = np.concatenate(([np.uint64(BEGIN)], second[:-1]))
    first[np.cumsum([0, *lengths[:-1]])] = BEGIN
    return first, second, np.repeat(np.arange(len(texts)), lengths)


def _count_pairs(hot: np.ndarray):
    """Counts of the pairs of two frequent words in a task; there are at most a million different ones."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts = np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
        for _, texts in _chunks(batches):
            first, second, _ = _word_pairs(texts)
            both = np.isin(first, hot) & np.isin(second, hot)
            more, n = np.unique(_pair_keys(first[both], second[both]), return_counts=True)
            pairs, at = np.unique(np.concatenate((pairs, more)), return_inverse=True)
            counts = np.bincount(at, np.concatenate((counts, n)), minlength=len(pairs)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(pairs.astype(np.int64)), pa.array(counts)], ["pair", "n"])

    return of


def _packed_pairs(part, doc_ids, at, first, second) -> Iterator[dict]:
    """A row for each partition with the pairs that go there; ``at`` points into ``doc_ids``."""
    order = np.argsort((part << np.uint64(ID_BITS)) | first, kind="stable")
    part, at, first, second = part[order], at[order], first[order], second[order]
    bounds = np.flatnonzero(np.concatenate(([True], part[1:] != part[:-1], [True]))) if len(part) else []
    for start, end in zip(bounds[:-1], bounds[1:], strict=True):
        used, where = np.unique(at[start:end], return_inverse=True)
        words, runs = np.unique(first[start:end], return_counts=True)
        yield {
            "part": int(part[start]),
            "docs": _ids_packed(doc_ids[used]),
            "sums": b"",
            "at": where.astype("<u2" if len(used) <= 1 << 16 else "<u4").tobytes(),
            "first": _pack(words),
            "runs": runs.astype("<u4").tobytes(),
            "second": _pack(second[start:end]),
        }


def _batch(rows: list[dict]) -> pa.RecordBatch:
    names = ["part", "docs", "sums", "at", "first", "runs", "second"]
    kinds = [pa.int64()] + [pa.binary()] * 6
    return pa.RecordBatch.from_arrays([pa.array([r[n] for r in rows], k) for n, k in zip(names, kinds)], names)


def _pairs(corpus: Corpus):
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for docs, texts in _chunks(batches):
            first, second, at = _word_pairs(texts)
            yield _batch(list(_packed_pairs(corpus.part_in_text(first, second, docs[at]), docs, at, first, second)))

    return of


@dataclass(frozen=True)
class _Gathered:
    """The pairs of a partition, each with the place of its text in ``ids``, and the sums known so far."""

    ids: np.ndarray
    at: np.ndarray
    first: np.ndarray
    second: np.ndarray
    sums: np.ndarray

    def with_scores(self, scores: np.ndarray) -> np.ndarray:
        """Sums by text after adding a row of scores for each pair."""
        added = [np.bincount(self.at, column, minlength=len(self.ids)) for column in scores.T]
        return self.sums + np.stack(added, axis=1)


def _gathered(table: pa.Table) -> _Gathered:
    rows = table.to_pylist()
    docs = [_ids_unpacked(row["docs"]) for row in rows]
    ids = np.unique(np.concatenate([np.zeros(0, dtype=np.int64), *docs]))
    sums = np.zeros((len(ids), SUMS))
    none = np.zeros(0, dtype=np.uint64)
    at, first, second = [none.astype(np.int64)], [none], [none]
    for row, own in zip(rows, docs, strict=True):
        places = np.searchsorted(ids, own)
        if row["sums"]:
            np.add.at(sums, places, _sums_unpacked(row["sums"]))
            continue
        words = _unpack(row["second"])
        wide = len(row["at"]) == 4 * len(words)
        at.append(places[np.frombuffer(row["at"], dtype="<u4" if wide else "<u2")])
        first.append(np.repeat(_unpack(row["first"]), np.frombuffer(row["runs"], dtype="<u4")))
        second.append(words)
    return _Gathered(ids, np.concatenate(at), np.concatenate(first), np.concatenate(second), sums)


def _counts_of(words: np.ndarray, corpus: Corpus, table: pa.Table) -> np.ndarray:
    """Corpus counts of words that are frequent or belong to this partition."""
    known = np.concatenate((corpus.hot, table["word"].to_numpy().astype(np.uint64)))
    counts = np.concatenate((corpus.hot_counts, table["n"].to_numpy()))
    order = np.argsort(known)
    return counts[order[np.searchsorted(known, words, sorter=order)]]


def _repeats(keys: np.ndarray) -> np.ndarray:
    """For each key, how often it occurs."""
    _, at, counts = np.unique(keys, return_inverse=True, return_counts=True)
    return counts[at]


def _in_other_texts(corpus: Corpus, pairs: _Gathered) -> np.ndarray:
    """For each pair, how often texts other than its own have it."""
    key = _pair_keys(pairs.first, pairs.second)
    counts, frequent = _repeats(key), np.isin(key, corpus.hot_pairs)
    counts[frequent] = corpus.hot_pair_counts[np.searchsorted(corpus.hot_pairs, key[frequent])]
    shared = counts > 1
    counts[shared] -= _repeats(_mixed(key[shared] * np.uint64(31) + pairs.at[shared].astype(np.uint64)))
    return np.where(shared, counts, 0)


def _score_pairs(corpus: Corpus):
    """Scores of the pairs of a partition; pairs that no other text has go on with their second word."""

    def of(table: pa.Table, words: pa.Table) -> pa.Table:
        pairs = _gathered(table)
        if not len(pairs.at):
            return pa.Table.from_batches([_batch([])])
        first, second, elsewhere = pairs.first, pairs.second, _in_other_texts(corpus, pairs)
        hit = elsewhere > 0
        frequent = ~hit & np.isin(second, corpus.hot)
        left = ~hit & ~frequent
        scores = np.stack([np.zeros(len(hit)), ~hit, np.ones(len(hit))], axis=1)
        scores[hit, 0] = np.log(elsewhere[hit] / _counts_of(first[hit], corpus, words))
        scores[frequent, 0] = np.log(BACKOFF * _counts_of(second[frequent], corpus, words[:0]) / corpus.words)
        done = {"part": table["part"][0].as_py(), "docs": _ids_packed(pairs.ids), "sums": _sums_packed(pairs.with_scores(scores))}
        none = np.zeros(int(left.sum()), dtype=np.uint64)
        rest = _packed_pairs(corpus.part(second[left], none), pairs.ids, pairs.at[left], second[left], none)
        return pa.Table.from_batches([_batch([done | dict.fromkeys(("at", "first", "runs", "second"), b""), *rest])])

    return of


def _score_words(corpus: Corpus):
    """Adds the scores of single words to the sums that come along."""

    def of(table: pa.Table, words: pa.Table) -> pa.Table:
        rows = _gathered(table)
        scores = np.zeros((len(rows.at), SUMS))
        if len(rows.at):
            scores[:, 0] = np.log(BACKOFF * _counts_of(rows.first, corpus, words) / corpus.words)
        sums, block = rows.with_scores(scores), _mixed(rows.ids.astype(np.uint64)) % np.uint64(corpus.parts)
        order = np.argsort(block, kind="stable")
        blocks, starts = np.unique(block[order], return_index=True)
        of_block = np.split(order, starts[1:]) if len(blocks) else []
        return pa.table(
            {
                "block": blocks.astype(np.int64),
                "docs": pa.array([_ids_packed(rows.ids[at]) for at in of_block], pa.binary()),
                "sums": pa.array([_sums_packed(sums[at]) for at in of_block], pa.binary()),
            }
        )

    return of


def _sum_texts(rows: pa.Table) -> pa.Table:
    """A row for each text of a block with its sums over all partitions."""
    docs = np.concatenate([_ids_unpacked(packed) for packed in rows["docs"].to_pylist()])
    sums = np.concatenate([_sums_unpacked(packed) for packed in rows["sums"].to_pylist()])
    ids, at = np.unique(docs, return_inverse=True)
    log_score, backed_off, words = (np.bincount(at, column) for column in sums.T)
    return pa.table({"text_key": ids, "log_score": log_score, "backed_off": backed_off.astype(int), "words": words.astype(int)})


def scores(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, n_words, n_backed_off, log_score, mean_log_score) for each id of ``docs``.

    ``log_score`` sums the natural logarithms of the words' scores.  Texts
    without a word have the sum 0 and no mean.  Rows that share an id count as
    one text, rows without an id are left out.  Ids may be of any type that can be
    compared; other than whole numbers, they are told apart by a 64-bit hash.
    """
    key = F.col(id_column)
    whole = isinstance(docs.schema[id_column].dataType, IntegralType)
    given = docs.where(key.isNotNull()).select(
        key.alias("id"), (key.cast("long") if whole else F.xxhash64(key)).alias("text_key"), F.col(text_column).alias("text")
    )
    texts = given.select("text_key", "text").where("text <> ''")
    counts = texts.mapInArrow(_count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).checkpoint()
    total = counts.where(F.col("word") != BEGIN).agg(F.sum("n")).first()[0] or 0
    frequent = F.col("n") * HOT_SHARE > total
    hot = counts.where(frequent).toPandas()
    hot_words = hot["word"].to_numpy(np.uint64)
    pair_counts = texts.mapInArrow(_count_pairs(hot_words), "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    pairs = pair_counts.where(frequent).toPandas().sort_values("pair")
    corpus = Corpus(
        words=total,
        parts=-(-total // PART_WORDS) or 1,
        hot=hot_words,
        hot_counts=hot["n"].to_numpy(np.int64),
        hot_pairs=pairs["pair"].to_numpy(np.uint64),
        hot_pair_counts=pairs["n"].to_numpy(np.int64),
    )

    @F.arrow_udf("long")
    def part_of(word: pa.Array) -> pa.Array:
        ids = word.to_numpy(zero_copy_only=False).astype(np.uint64)
        return pa.array(corpus.part(ids, np.zeros_like(ids)).astype(np.int64))

    rare = counts.where(~frequent).select(part_of("word").alias("part"), "word", "n")
    by_part = rare.groupBy("part")
    scored = texts.mapInArrow(_pairs(corpus), PACKED).groupBy("part").cogroup(by_part).applyInArrow(_score_pairs(corpus), PACKED)
    found = scored.groupBy("part").cogroup(by_part).applyInArrow(_score_words(corpus), "block long, docs binary, sums binary")
    summed = found.groupBy("block").applyInArrow(_sum_texts, "text_key long, log_score double, backed_off long, words long")
    zero = F.lit(0).cast("long")
    return (
        given.select("id", "text_key")
        .distinct()
        .join(summed, "text_key", "left")
        .select(
            F.col("id").alias(id_column),
            F.coalesce("words", zero).alias("n_words"),
            F.coalesce("backed_off", zero).alias("n_backed_off"),
            F.coalesce("log_score", F.lit(0.0)).alias("log_score"),
            (F.col("log_score") / F.col("words")).alias("mean_log_score"),
        )
    )
