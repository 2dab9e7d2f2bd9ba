"""Archives, vector clusters and token alignment against plain versions of their rules.

All texts, pages and vectors are made up for the tests.
"""

import hashlib
import math
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlake.llm import alignment, centroids, queries, warc
from ledgerlake.llm.perfect_hash import PerfectHash
from ledgerlake.session import fresh_dir

PAGES = [
    None, "", "a", "x" * 999, "x" * 999, "x" * 1000, "x" * 1000, "x" * 1000, "long é\r\n" * 9000, "\r\n", "\r\r\n", "a\r",
    "WARC/1.1\r\n\r\n" * 100, "0\r\n\r\n" * 4000, "y" * 16384, "y" * 16385, "漢" * 20000, "\r\n" * 8192, "\r\n" * 8193,
]


def test_archives_give_back_every_payload(spark, tmp_path):
    rows = [(i, f"http://example.org/{i}\r\nType: forged" if i % 3 else None, html, "clash") for i, html in enumerate(PAGES)]
    schema = "page_id long, url string, html string, digest string"
    spark.createDataFrame([*rows, (None, None, "z", "")], schema).write.parquet(str(tmp_path / "pages.parquet"))
    found = {r.page_id: r for r in queries.archived_pages(spark, str(tmp_path)).collect()}
    assert len(found) == len(PAGES) + 1 and found[None].payload_bytes == 1
    for i, html in enumerate(PAGES):
        payload = (html or "").encode()
        last = max(j for j, other in enumerate(PAGES) if (other or "").encode() == payload)
        revisits = len(payload) >= 1000 and last != i
        assert tuple(found[i]) == (
            i, len(payload), hashlib.sha1(payload).hexdigest(), "revisit" if revisits else "response", last if revisits else None,
        )


def test_archived_payloads_are_read_in_pieces(spark):
    folder = fresh_dir(spark, "archives")
    warc.write_archives(spark.createDataFrame(list(enumerate(PAGES)), "page_id long, html string").withColumn("url", F.lit("u")), folder)
    records = {r.record_id: r for r in warc.read_records(spark, folder).collect()}
    pieces = {}
    for row in sorted(warc.read_chunks(spark, folder).collect(), key=lambda r: r.chunk):
        payload = pieces[row.record_id] = pieces.get(row.record_id, b"") + row.data
        assert row.payload_bytes == len(payload) and row.payload_digest == hashlib.sha1(payload).hexdigest()
    assert pieces == {str(i): (h or "").encode() for i, h in enumerate(PAGES) if records[str(i)].record_type == "response"}
    assert all(r.intact for r in records.values())


def test_archives_of_no_pages_are_empty(spark):
    folder = fresh_dir(spark, "archives")
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), folder)
    assert warc.read_records(spark, folder).count() == warc.read_chunks(spark, folder).count() == 0


def _plain_clusters(rows):
    kept = {i: [math.floor(1024 * x) for x in v] for i, v in rows if v and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)}
    first = sorted(kept, key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())[:8]
    centres = [kept[i] for i in first]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centres))

    for _ in range(10):
        groups = {}
        for v in kept.values():
            groups.setdefault(nearest(v)[1], []).append(v)
        centres = [[sum(x) // len(groups[k]) for x in zip(*groups[k])] if k in groups else c for k, c in enumerate(centres)]
    found = {i: nearest(v) for i, v in kept.items()}
    inertia = Counter()
    for distance, k in found.values():
        inertia[k] += distance
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres]
    return {(i, k, d, inertia[k], sum(inertia.values()), digests[k]) for i, (d, k) in found.items()}


@pytest.mark.parametrize("spread", [0.01, 1.0, 500.0])
def test_clusters_equal_plain_rounds(spark, tmp_path, spread):
    rng = np.random.default_rng(4)
    rows = [(i, (rng.normal(size=64) * spread + rng.integers(3)).tolist()) for i in range(150)]
    rows += [(150 + i, rows[i % 3][1]) for i in range(30)]  # ties
    rows += [(200, None), (201, []), (202, [0.5] * 63), (203, [0.5] * 63 + [None]), (204, [0.5] * 63 + [float("nan")])]
    rows += [(205, [0.5] * 63 + [float("-inf")]), (206, [0.0] * 64), (207, [-0.25] * 64)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("cluster", F.lit("clash"))
    table.write.parquet(str(tmp_path / "embeddings.parquet"))
    assert set(map(tuple, queries.vector_clusters(spark, str(tmp_path)).collect())) == _plain_clusters(rows)


def test_clusters_of_few_or_no_vectors(spark):
    table = spark.createDataFrame([(1, [1.0] * 64), (2, [3.0] * 64), (2, [3.0] * 64)], "vec_id long, embedding array<float>")
    found = centroids.clusters(table).collect()
    assert len(found) == 3 and {r.inertia for r in found} == {0}
    assert centroids.clusters(table.limit(0)).count() == 0


def test_perfect_hash_numbers_keys_without_gaps():
    keys = np.unique(np.random.default_rng(1).integers(0, 1 << 40, 5000))
    numbered, strangers = PerfectHash(keys), np.setdiff1d(np.arange(5000), keys)
    assert sorted(numbered.numbers(keys)) == list(range(len(keys)))
    assert (numbered.numbers(strangers) == -1).all()
    assert len(PerfectHash(keys[:0])) == 0


def _texts():
    parts = [' ', '  ', '\n', '\t', '\x1c', '\x85', '\xa0', '\u3000', '\u200b', '\u180e', 'a', 'b', 'Cd', '12', '.', "'s", 'é', '漢', '字字', '😀', '\x00', '▁', 'ﬁ', '</s>', '<0x0A>', ' the', ' of the', 'ing']
    rng = random.Random(2)
    made = ["".join(rng.choices([*parts, "<|endoftext|>"], k=rng.randint(1, 12))) for _ in range(1500)]
    return [None, "", " ", "  ", "word", "word", " lead", "trail ", "two  spaces", "漢" * 3000, "the " * 5000, *made]


def _plain_alignment(texts):
    """Both libraries over whole texts, token by token."""
    import sentencepiece
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    a_model = Tokenizer.from_file(os.path.join(folder, queries.BYTE_LEVEL_TOKENIZER))
    a_model.encode_special_tokens = True
    b_model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, queries.PIECE_MODEL))
    byte_of = alignment._byte_of_character()

    def b_bytes(piece):
        return bytes([int(piece[3:5], 16)]) if piece.startswith("<0x") and len(piece) == 6 else piece.replace("▁", " ").encode()

    groups = []
    for text in texts:
        groups.append([])
        if not text:
            continue
        a = [(i, bytes(byte_of[c] for c in a_model.id_to_token(i))) for i in a_model.encode(" " + text, add_special_tokens=False).ids]
        b = [(i, b_bytes(b_model.id_to_piece(i))) for i in b_model.encode(text)]
        if not b"".join(t for _, t in a) == b"".join(t for _, t in b) == f" {text}".encode():
            continue
        while a:
            group, size = ([a.pop(0)], [b.pop(0)]), 0
            while (size := sum(len(t) for _, t in group[0]) - sum(len(t) for _, t in group[1])) != 0:
                group[size > 0].append((b if size > 0 else a).pop(0))
            groups[-1].append(tuple([i for i, _ in side] for side in group))
    return groups


def test_alignment_equals_both_libraries(spark, tmp_path):
    texts = _texts()
    spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, n_a int").repartition(5).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    expected = _plain_alignment(texts)
    counts = Counter((a[-1], b[-1]) for groups in expected for a, b in groups)
    highest = {}
    for (_, b), n in counts.items():
        highest[b] = max(highest.get(b, 0), n)
    rows = queries.token_alignment(spark, str(tmp_path)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        groups = expected[row.doc_id]
        links = [(a[-1], b[-1]) for a, b in groups]
        listed = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        assert tuple(row)[1:] == (
            sum(len(a) for a, _ in groups),
            sum(len(b) for _, b in groups),
            len(groups),
            len(groups),
            sum(counts[link] == highest[link[1]] for link in links),
            sum(counts[link] for link in links),
            hashlib.sha256(listed.encode()).hexdigest() if groups else "",
        )
