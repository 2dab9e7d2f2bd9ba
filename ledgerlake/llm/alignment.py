"""Token alignment between two tokenizers over a corpus.

Both tokenizers cut the same bytes.  Where a token of each ends at the same
byte, the two are linked; the tokens between two such places form a group.  How
often two ids are linked in the whole corpus tells which id of the one
vocabulary stands for an id of the other.

Of two linked tokens one ends with the other's bytes.  The pairs that can ever be
linked therefore follow from the vocabularies alone: fewer than both hold bytes,
however large the corpus.  A minimal perfect hash numbers them, so counts are one
dense vector.  The first pass over the texts counts links into a vector for each
partition, the vectors are summed in two steps, and the second pass aligns the
texts again and looks the counts up.

Both tokenizers always cut between a word and a space after it.  Each Python
worker aligns a distinct word once and puts texts together from a table of words.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.perfect_hash import PerfectHash

SPACE_MARK = "▁"
BLOCK = 64
BUNDLE = 64
TABLE_CHARACTERS = 8_000_000
TEXTS_AT_ONCE = 64
_SPACE_AFTER_SPACE = re.compile(r"[\s᠎] ")
_WORD_END = re.compile(r"(?<=[^\s᠎])(?= )")
_BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>")
#: How byte-level BPE splits texts before it merges bytes.
_BYTE_LEVEL_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_COUNTS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
ALIGNED = pa.struct([*((name, pa.int64()) for name in _COUNTS), ("groups_sha256", pa.string())])


@dataclass(frozen=True)
class Tokenizers:
    """A byte-level BPE tokenizer file (A) and a SentencePiece model (B), as their bytes."""

    byte_level: bytes
    pieces: bytes

    @classmethod
    def read(cls, byte_level_path: str, pieces_path: str) -> Tokenizers:
        with open(byte_level_path, "rb") as a, open(pieces_path, "rb") as b:
            return cls(a.read(), b.read())


#: A word's number of A and B tokens, its links as packed pair numbers, and its groups as text.
Aligned = tuple[int, int, bytes, str]


def _byte_of_character() -> dict[str, int]:
    """Byte-level BPE writes printable Latin-1 bytes as themselves, the others as U+0100 and up."""
    own = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    others = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(others)}


def _byte_level_ranks(tokenizer: bytes) -> dict[bytes, int]:
    """Ids by token bytes, without special tokens; ids have to follow the order of the merges."""
    model, of = json.loads(tokenizer)["model"], _byte_of_character()
    merges = [merge.split(" ") if isinstance(merge, str) else merge for merge in model["merges"]]
    merged = [model["vocab"]["".join(merge)] for merge in merges]
    if merged != sorted(merged):
        raise ValueError("the ids of the byte-level tokenizer do not follow the order of its merges")
    regular = {*merged, *(model["vocab"][c] for c in of)}
    return {bytes(map(of.__getitem__, name)): i for name, i in model["vocab"].items() if i in regular}


def _piece_token(piece: str) -> bytes:
    as_byte = _BYTE_PIECE.fullmatch(piece)
    return bytes([int(as_byte[1], 16)]) if as_byte else piece.replace(SPACE_MARK, " ").encode()


def linkable_pairs(a_tokens: dict[bytes, int], b_tokens: list[bytes]) -> np.ndarray:
    """Keys (a * len(b_tokens) + b) of all id pairs where one token ends with the other."""
    of_b: dict[bytes, list[int]] = {}
    for b, token in enumerate(b_tokens):
        of_b.setdefault(token, []).append(b)
    width = len(b_tokens)
    pairs = {a * width + b for token, a in a_tokens.items() for i in range(len(token)) for b in of_b.get(token[i:], ())}
    for b, token in enumerate(b_tokens):
        pairs.update(a_tokens[token[i:]] * width + b for i in range(len(token)) if token[i:] in a_tokens)
    return np.array(sorted(pairs), dtype=np.int64)


class Aligner:
    """Aligns texts by a table of words, which leave out the space before each."""

    def __init__(self, tokenizers: Tokenizers):
        import sentencepiece
        import tiktoken

        ranks = _byte_level_ranks(tokenizers.byte_level)
        self._a = tiktoken.Encoding("a", pat_str=_BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self._b = sentencepiece.SentencePieceProcessor(model_proto=tokenizers.pieces)
        self._lone_mark = self._b.piece_to_id(SPACE_MARK)
        self._a_tokens = np.full(max(ranks.values()) + 1, b"", dtype=object)
        self._a_tokens[list(ranks.values())] = list(ranks)
        self._b_tokens = np.array([_piece_token(self._b.id_to_piece(i)) for i in range(self._b.vocab_size())], dtype=object)
        self._a_sizes, self._b_sizes = (np.array(list(map(len, tokens))) for tokens in (self._a_tokens, self._b_tokens))
        ids = range(max(len(self._a_tokens), len(self._b_tokens)))
        self._marked_ids = np.array([[f"{i}{mark}" for i in ids] for mark in (",", "|", ";", "\n")], dtype=object)
        self.pairs = PerfectHash(linkable_pairs(ranks, list(self._b_tokens)))
        self.pair_b = self.pairs.keys % len(self._b_tokens)
        self._words: dict[str, Aligned | None] = {}
        self._taken = 0

    def _learn(self, words: set[str]) -> None:
        """Take the words into the table; None for those that a tokenizer doesn't give back."""
        new = words.difference(self._words)
        if self._taken > TABLE_CHARACTERS:
            self._words, self._taken, new = {}, 0, words
        self._taken += sum(map(len, new))
        # A space after one of these belongs to the next word; others can only end a text.
        joinable = [word for word in new if word and not word[-1].isspace() and word[-1] != "᠎"]
        for some in [joinable, *([word] for word in new.difference(joinable))]:
            self._words.update(zip(some, self._aligned(some), strict=True))

    def _aligned(self, words: list[str]) -> list[Aligned | None]:
        """The alignments of words, found in one text of them all."""
        if not words:
            return []
        text = " " + " ".join(words)
        a = np.array(self._a.encode_ordinary(text), dtype=np.int64)
        b = np.array(self._b.encode(text[1:]) or [self._lone_mark], dtype=np.int64)
        given = text.encode()
        if given != b"".join(self._a_tokens[a]) or given != b"".join(self._b_tokens[b]):
            half = len(words) // 2
            return self._aligned(words[:half]) + self._aligned(words[half:]) if half else [None]
        a_ends, b_ends = np.cumsum(self._a_sizes[a]), np.cumsum(self._b_sizes[b])
        link_ends, a_last, b_last = np.intersect1d(a_ends, b_ends, assume_unique=True, return_indices=True)
        links = self.pairs.numbers(a[a_last] * len(self._b_tokens) + b[b_last]).astype("<i4").tobytes()
        word_ends = np.cumsum([len(word.encode()) + 1 for word in words])
        n_a, n_b, n_links = (np.searchsorted(ends, word_ends, side="right") for ends in (a_ends, b_ends, link_ends))
        # A group's A ids come before its B ids, so each id moves back by the other side's earlier ones.
        a_place = np.arange(len(a)) + np.concatenate(([0], b_last + 1))[np.searchsorted(a_last, np.arange(len(a)))]
        b_place = np.arange(len(b)) + (a_last + 1)[np.searchsorted(b_last, np.arange(len(b)))]
        a_mark, b_mark = np.zeros_like(a), np.zeros_like(b)
        a_mark[a_last], b_mark[b_last], b_mark[n_b - 1] = 1, 2, 3
        ids = np.empty(len(a) + len(b), dtype=object)
        ids[a_place], ids[b_place] = self._marked_ids[a_mark, a], self._marked_ids[b_mark, b]
        groups = "".join(ids.tolist()).split("\n")
        ends = (4 * n_links).tolist()
        parts = [links[start:end] for start, end in zip([0, *ends], ends)]
        return list(zip(np.diff(n_a, prepend=0).tolist(), np.diff(n_b, prepend=0).tolist(), parts, groups))

    def texts(self, texts: pa.Array) -> Iterator[list[Aligned]]:
        """The aligned words of each text; none if it is missing, empty or not given back whole."""
        given = iter(texts)
        while some := [_words(text.as_py()) for text in islice(given, TEXTS_AT_ONCE)]:
            self._learn(set(chain.from_iterable(some)))
            for words in some:
                aligned = [self._words[word] for word in words]
                yield [] if None in aligned else aligned


def _words(text: str | None) -> list[str]:
    if not text:
        return []
    if text[0] == " " or _SPACE_AFTER_SPACE.search(text):
        return [word[1:] for word in _WORD_END.split(" " + text)]
    return text.split(" ")


@lru_cache(maxsize=1)
def _aligner(tokenizers: Tokenizers) -> Aligner:
    return Aligner(tokenizers)


def _links(aligned: list[Aligned]) -> np.ndarray:
    return np.frombuffer(b"".join([links for _, _, links, _ in aligned]), dtype="<i4")


def pair_counts(texts: DataFrame, tokenizers: Tokenizers, text_column: str = "text") -> np.ndarray:
    """How many links of the corpus hold each pair, by the pair's number."""
    n_pairs = len(_aligner(tokenizers).pairs)
    length = -(-n_pairs // BLOCK) * BLOCK

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, counts = _aligner(tokenizers), np.zeros(length, dtype=np.int64)
        for batch in batches:
            for aligned in aligner.texts(batch.column(0)):
                np.add.at(counts, _links(aligned), 1)
        blocks = counts.reshape(-1, BLOCK)
        filled = np.flatnonzero(blocks.any(axis=1))
        yield pa.record_batch({"block": pa.array(filled, pa.int32()), "counts": pa.array(blocks[filled].tolist(), pa.list_(pa.int64()))})

    def summed(rows: DataFrame, *keys: Column | str) -> DataFrame:
        places = [F.sum(F.get("counts", F.lit(i))) for i in range(BLOCK)]
        return rows.groupBy(*keys).agg(F.array(*places).alias("counts"))

    partial = texts.select(text_column).mapInArrow(vectors, "block int, counts array<long>")
    bundles = summed(partial.withColumn("bundle", F.floor(F.spark_partition_id() / BUNDLE)), "block", "bundle")
    counts = np.zeros(length, dtype=np.int64)
    for row in summed(bundles, "block").collect():  # bounded by the vocabularies
        counts[row["block"] * BLOCK : (row["block"] + 1) * BLOCK] = row["counts"]
    return counts[:n_pairs]


def alignment(text: Column, tokenizers: Tokenizers, counts: np.ndarray) -> Column:
    """STRUCT with each text's tokens, groups and links, and what the corpus says of the links.

    ``n_best`` counts the links whose pair no other pair of the same B id exceeds,
    ``count_sum`` adds up the links' counts.  NULL and empty texts, and texts that a
    tokenizer doesn't give back byte for byte, have zeros and an empty digest.
    """

    @F.arrow_udf("struct<n_a:long,n_b:long,n_groups:long,n_links:long,n_best:long,count_sum:long,groups_sha256:string>")
    def of(texts: pa.Array) -> pa.Array:
        aligner = _aligner(tokenizers)
        highest = np.zeros(aligner.pair_b.max(initial=0) + 1, dtype=np.int64)
        np.maximum.at(highest, aligner.pair_b, counts)
        best = counts == highest[aligner.pair_b]

        def measured(aligned: list[Aligned]) -> tuple:
            if not aligned:
                return (0, 0, 0, 0, 0, 0, "")
            n_a, n_b, parts, groups = zip(*aligned)
            links = np.frombuffer(b"".join(parts), dtype="<i4")
            of_links = len(links), int(np.count_nonzero(best[links])), int(counts[links].sum())
            digest = hashlib.sha256(";".join(groups).encode()).hexdigest()
            return (sum(n_a), sum(n_b), len(links), *of_links, digest)  # each group ends with its only link

        return pa.array(map(measured, aligner.texts(texts)), ALIGNED)

    return of(text)
