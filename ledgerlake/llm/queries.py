"""Jobs over a folder of corpus tables (``<dir>/documents.parquet`` and others).

Each takes (spark, data_dir) and applies one operation with production
parameters to its whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import (
    alignment,
    centroids,
    chat,
    decontamination,
    html_text,
    licenses,
    ngram_lm,
    quality,
    secrets,
    sentencepiece_codec,
    simhash,
    toxicity,
    warc,
)
from ledgerlake.session import fresh_dir
from ledgerlake.sources.tables import read_table

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"


def piece_model() -> bytes:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return sentencepiece_codec.read_model(os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL))


def sentencepiece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of ids and digests of the ids and of the decoded text of each document."""
    model = piece_model()
    docs = read_table(spark, data_dir, "documents")
    encoded = docs.select("doc_id", sentencepiece_codec.encode(F.col("text"), model).alias("ids"))
    decoded = encoded.select("doc_id", "ids", sentencepiece_codec.decode(F.col("ids"), model).alias("decoded"))
    return decoded.select(
        "doc_id",
        sentencepiece_codec.count(F.col("ids")).alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of each document and the smallest doc_id of its near-duplicate group."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=3, max_bits=2)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each document, learned from the labels outside the held-out fifth of ids."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = toxicity.fit(docs, labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(F.col("text"), model).alias("found"))
    return scored.select(
        "doc_id",
        "held_out",
        F.col("found.score").alias("score"),
        (F.col("found.score") >= 0.5).cast("int").alias("predicted"),
        F.col("found.passages").alias("passages"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials of each document: counts and a digest of the strong ones, and all spans."""
    docs = read_table(spark, data_dir, "documents")
    found = docs.select("doc_id", secrets.secrets(F.col("text")).alias("found"))
    strong = F.filter("found", lambda span: span["kind"].isin(*secrets.STRONG))

    def of_kind(kind):
        return F.size(F.filter("found", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans):
        return F.array_join(
            F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ","
        )

    return found.select(
        "doc_id",
        *map(of_kind, secrets.STRONG),
        F.sha2(listed(strong).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of each document and whether it is kept."""
    docs = read_table(spark, data_dir, "documents")
    measured = docs.select("doc_id", quality.quality(F.col("text")).alias("measured"))
    columns = "n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept compressed_share bad_chunk_share"
    return measured.select("doc_id", *(f"measured.{name}" for name in columns.split()))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of each web page and its length in code points."""
    pages = read_table(spark, data_dir, "pages")
    extracted = pages.select("page_id", "url", html_text.extracted(F.col("html")).alias("text"))
    return extracted.withColumn("n_chars", F.char_length("text").cast("long"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of a document and a benchmark item that it holds, edited or not."""
    docs, benchmark = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")
    return decontamination.leaks(docs, benchmark)


def chat_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged conversations as training texts, without snapshots that later ones continue."""
    return chat.training_texts(read_table(spark, data_dir, "conversations"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences and licence notices in the documents, with their places."""
    return licenses.scan(read_table(spark, data_dir, "documents"), licenses.known_digests(spark))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the word pairs of all other documents predict each document."""
    return ngram_lm.scores(read_table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What WARC archives of the pages hold: each page's payload, and the page that it repeats."""
    folder = fresh_dir(spark, "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), folder)
    return warc.read_records(spark, folder).select(
        F.col("record_id").cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast("long").alias("refers_to"),
    )


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of each embedding among eight, with distances and inertia."""
    return centroids.clusters(read_table(spark, data_dir, "embeddings"))


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in each document, and how common their pairs are."""
    folder = os.environ["TOKENIZER_DIR"]
    tokenizers = alignment.Tokenizers.read(*(os.path.join(folder, name) for name in (BYTE_LEVEL_TOKENIZER, PIECE_MODEL)))
    docs = read_table(spark, data_dir, "documents")
    counts = alignment.pair_counts(docs, tokenizers)
    return docs.select("doc_id", alignment.alignment(F.col("text"), tokenizers, counts).alias("aligned")).select("doc_id", "aligned.*")
