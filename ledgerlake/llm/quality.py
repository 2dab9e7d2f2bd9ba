"""Quality rules for texts: length, repetition and how well a text compresses.

Prose of a given length compresses to a predictable share of its size.  Text
that shrinks much further repeats itself; text that hardly shrinks is noise such
as encoded binary data.  The share is taken over the whole text and over chunks
of a fixed size, so that a long text can't hide junk in its average, and is
held against limits for the length in question.  These come from ordinary prose
in some eighty languages, whose scripts differ so much that encoded data can lie
between them.  A chunk is therefore also compressed with its bytes shuffled: prose
loses by that, noise does not.
"""

from __future__ import annotations

import random
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlake.llm.words import WordTable

SPACES = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
WINDOW = 8
LEAST_WORDS = 20
MOST_REPEATED = 30
CHUNK_BYTES = 2048
MOST_BAD_CHUNKS = 0.15
LEVEL = 3
# Least and greatest compressed share of texts from so many bytes up.  Shorter texts are not judged.
BANDS = ((256, 0.35, 1.0), (512, 0.35, 0.95), (1024, 0.25, 0.82), (1536, 0.25, 0.75), (4096, 0.20, 0.62), (16384, 0.15, 0.50))
# Compressed size over that of the shuffled bytes: at most 0.95 for prose from so many bytes up, at least 0.97 for noise.
ORDERED_FROM, MOST_OF_SHUFFLED = 1536, 0.96
MEASURES = {
    "n_words": "long",
    "word_chars": "long",
    "n_symbols": "long",
    "n_dup_lines": "long",
    "n_repeat_words": "long",
    "compressed_share": "double",
    "bad_chunk_share": "double",
    "base_failed": "boolean",
    "kept": "boolean",
}
_ARROW = {"long": pa.int64(), "double": pa.float64(), "boolean": pa.bool_()}
_FACTORS = np.array([random.Random(i).getrandbits(64) | 1 for i in range(WINDOW)], dtype=np.uint64)


@lru_cache(maxsize=1)
def _word_hashes() -> WordTable:
    import xxhash

    return WordTable(xxhash.xxh64_intdigest)


@lru_cache(maxsize=1)
def _compressor():
    import zstandard

    return zstandard.ZstdCompressor(level=LEVEL)


def _repeated_words(words: list[bytes]) -> int:
    """Words inside any window of eight that occurs twice or more, by 64-bit hashes of the windows."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    hashes = np.fromiter(map(_word_hashes().__getitem__, words), dtype=np.uint64, count=len(words))
    windows = np.zeros(n, dtype=np.uint64)
    for i, factor in enumerate(_FACTORS):
        windows += hashes[i : i + n] * factor
    order = np.argsort(windows, kind="stable")
    equal = windows[order[1:]] == windows[order[:-1]]
    if not equal.any():
        return 0
    steps = np.zeros(len(words) + 1, dtype=np.int64)
    starts = np.union1d(order[1:][equal], order[:-1][equal])
    steps[starts] += 1
    steps[starts + WINDOW] -= 1
    return int((np.cumsum(steps) > 0).sum())


def _share(data: bytes) -> float:
    return len(_compressor().compress(data)) / len(data)


def _outside_limits(share: float, size: int) -> bool:
    for least_size, low, high in reversed(BANDS):
        if size >= least_size:
            return not low <= share <= high
    return False


@lru_cache(maxsize=CHUNK_BYTES)
def _shuffled_places(size: int) -> np.ndarray:
    return np.random.default_rng(0).permutation(size)


def _is_bad(chunk: bytes) -> bool:
    share = _share(chunk)
    if _outside_limits(share, len(chunk)):
        return True
    if len(chunk) < ORDERED_FROM:
        return False
    shuffled = np.frombuffer(chunk, dtype=np.uint8)[_shuffled_places(len(chunk))].tobytes()
    return share > MOST_OF_SHUFFLED * _share(shuffled)


def _bad_chunk_share(data: bytes) -> float:
    chunks = [data[i : i + CHUNK_BYTES] for i in range(0, len(data), CHUNK_BYTES)]
    return sum(len(chunk) for chunk in chunks if _is_bad(chunk)) / len(data)


def measure(text: str) -> dict:
    """The measures of one text, keyed as in ``MEASURES``."""
    data = text.encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    repeated = _repeated_words(words)
    share = _share(data) if data else 1.0
    bad_chunks = _bad_chunk_share(data) if data else 0.0
    failed = len(words) < LEAST_WORDS or 100 * repeated > MOST_REPEATED * len(words)
    return {
        "n_words": len(words),
        "word_chars": len(text) - len(data) + len(data.translate(None, SPACES)),
        "n_symbols": len(data) - len(data.translate(None, SYMBOLS)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": repeated,
        "compressed_share": share,
        "bad_chunk_share": bad_chunks,
        "base_failed": failed,
        "kept": not failed and not _outside_limits(share, len(data)) and bad_chunks <= MOST_BAD_CHUNKS,
    }


def quality(text: Column) -> Column:
    """STRUCT of the measures and the verdict ``kept``; a NULL text counts as empty and is not kept."""
    kind = pa.struct([(name, _ARROW[of]) for name, of in MEASURES.items()])

    @F.arrow_udf("struct<" + ",".join(f"{name}:{of}" for name, of in MEASURES.items()) + ">")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([measure(text.as_py() or "") for text in texts], kind)

    return of(text)
