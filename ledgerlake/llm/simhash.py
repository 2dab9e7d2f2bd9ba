"""SimHash fingerprints of word shingles and groups of nearly equal ones.

Two fingerprints link when they differ in at most ``max_bits`` bits (2 by
default).  Such fingerprints agree in at least 8 - max_bits of their eight
byte positions.  Cut into four two-byte blocks, they agree in at least
4 - max_bits blocks, so an inverted index keyed by that many positional blocks
brings every linked pair together.  A pair's shared positional bytes are then
counted; pairs below the guaranteed number are dropped and the rest verified
bit by bit.

Equal fingerprints are one entry of the index.  An index key that many
different fingerprints share (thousands of near copies of one page) would give
quadratically many pairs.  Members of such crowded keys meet at the values
halfway between them instead: two fingerprints differ in at most two bits
exactly when some value is at most one bit away from both.  That takes 65 rows
for each member, whatever the size of its group, and finds the same links.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.components import smallest_reachable

SEED = 42
BITS, BYTES, BLOCKS = 64, 8, 4
SHINGLES_AT_ONCE = 1 << 16
CROWDED = 32


def _fingerprint(text: str, shingle_words: int) -> int:
    import xxhash

    words = text.encode().lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    set_bits = np.zeros(BITS, dtype=np.int64)
    for start in range(0, n, SHINGLES_AT_ONCE):
        part = words[start : min(n, start + SHINGLES_AT_ONCE) + shingle_words - 1]
        width = min(shingle_words, len(part))
        shingles = map(b" ".join, zip(*(part[i:] for i in range(width))))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), dtype=">u8")
        set_bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, BYTES), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * set_bits > n).tobytes(), "big", signed=True)


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """64-bit SimHash of each text as a signed LONG.

    A-Z count as lower case, words are runs without ASCII white space, and a
    text of fewer words than a shingle is one shingle.  A bit is set when more
    than half of the shingles' XXH64 values have it.  Texts without a word and
    NULL texts get zero.
    """

    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array((_fingerprint(text.as_py() or "", shingle_words) for text in texts), pa.int64())

    return of(text)


def _index_keys(value: Column, max_bits: int) -> Column:
    """One key for each choice of positional blocks that a linked pair may share."""
    block = [F.shiftrightunsigned(value, 16 * i).bitwiseAND(0xFFFF) for i in range(BLOCKS)]
    keys = []
    for number, chosen in enumerate(combinations(range(BLOCKS), BLOCKS - max_bits)):
        packed = reduce(lambda key, i: F.shiftleft(key, 16).bitwiseOR(block[i]), chosen, F.lit(0).cast("long"))
        keys.append(F.struct(F.lit(number).alias("blocks"), packed.alias("content")))
    return F.array(*keys)


def _shared_bytes(difference: Column) -> Column:
    return reduce(
        lambda n, i: n + (F.shiftrightunsigned(difference, 8 * i).bitwiseAND(0xFF) == 0).cast("int"),
        range(BYTES),
        F.lit(0),
    )


def _pairs_in_index(postings: DataFrame, max_bits: int) -> DataFrame:
    difference = F.col("a").bitwiseXOR(F.col("b"))
    return (
        postings.withColumnRenamed("fingerprint", "a")
        .join(postings.withColumnRenamed("fingerprint", "b"), ["blocks", "content"])
        .where("a < b")
        .where(_shared_bytes(difference) >= BYTES - max_bits)
        .where(F.bit_count(difference) <= max_bits)
        .select("a", "b")
    )


def _stars_around_halfway_values(members: DataFrame, max_bits: int) -> DataFrame:
    """Links of each member with the smallest one that shares a halfway value.

    At most 65 different fingerprints lie within a bit of a value, so the lists
    stay short.  At distance 1 the halfway value has to be a member itself.
    """
    flips = F.array(*(F.lit(flip).cast("long") for flip in (0, *(1 << i for i in range(BITS - 1)), -(1 << (BITS - 1)))))
    around = F.transform(flips, lambda flip: F.col("fingerprint").bitwiseXOR(flip))
    met = (
        members.select("fingerprint", F.explode(around).alias("halfway"))
        .groupBy("halfway")
        .agg(F.collect_list("fingerprint").alias("near"))
        .where(F.size("near") > 1)
    )
    if max_bits == 1:
        met = met.where(F.array_contains("near", F.col("halfway")))
    return met.select(F.array_min("near").alias("a"), F.explode("near").alias("b")).where("a < b").distinct()


def links(fingerprints: DataFrame, max_bits: int = 2, crowded: int = CROWDED) -> DataFrame:
    """Links (a, b) between the different values of column ``fingerprint``.

    Following them leads from a value to exactly those that it reaches over
    steps of at most ``max_bits`` (1 or 2) bits.  ``crowded`` is the number of
    fingerprints beyond which an index key is not spread out into pairs.
    """
    if max_bits not in (1, 2):
        raise ValueError("max_bits must be 1 or 2")
    postings = fingerprints.select("fingerprint", F.explode(_index_keys(F.col("fingerprint"), max_bits)).alias("key"))
    postings = postings.select("fingerprint", "key.*")
    sizes = postings.groupBy("blocks", "content").count().where("count > 1")
    few = postings.join(sizes.where(F.col("count") <= crowded).drop("count"), ["blocks", "content"])
    many = postings.join(sizes.where(F.col("count") > crowded), ["blocks", "content"], "left_semi")
    return _pairs_in_index(few, max_bits).union(
        _stars_around_halfway_values(many.select("fingerprint").distinct(), max_bits)
    )


def near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """(id, fingerprint, component_id) for every row of ``docs``.

    ``component_id`` is the smallest id whose fingerprint can be reached over
    steps of at most ``max_bits`` bits, the row's own included.  Repeated rows
    come back as often as they are given; a row without an id gets the smallest
    id of its group, or NULL if the group has none.
    """
    marked = docs.select(
        F.col(id_column).alias("id"), fingerprint(F.col(text_column), shingle_words).alias("fingerprint")
    ).checkpoint()
    values = marked.groupBy("fingerprint").agg(F.min("id").alias("smallest"))
    roots = smallest_reachable(links(values.select("fingerprint"), max_bits))
    grouped = values.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("root", "fingerprint").alias("root"), "smallest"
    )
    components = grouped.groupBy("root").agg(F.min("smallest").alias("component_id"))
    by_value = grouped.join(components, "root").select("fingerprint", "component_id")
    return marked.join(by_value, "fingerprint").select(F.col("id").alias(id_column), "fingerprint", "component_id")
