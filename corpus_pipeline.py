"""Cleans the documents of a corpus step by step and encodes what is left.

Each stage takes (spark, docs, data_dir) and returns a DataFrame.  ``run``
writes every stage's result as Parquet under the shared folder and reads it
again for the next, so a lost executor never repeats more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import decontamination, secrets, sentencepiece_codec, simhash, toxicity
from ledgerlake.llm.queries import piece_model
from ledgerlake.session import fresh_dir
from ledgerlake.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose toxicity score is below 0.5."""
    model = toxicity.fit(docs, read_table(spark, data_dir, "labels"))
    return docs.where(toxicity.toxicity(F.col("text"), model)["score"] < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest doc_id of each near-duplicate group; rows without one come last.

    Rows are told apart by a key of their own, so missing and repeated ids do no harm.
    """
    keyed = docs.withColumn("row_key", F.monotonically_increasing_id()).checkpoint()
    rank = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key")
    found = simhash.near_duplicates(keyed.select(rank.alias("rank"), "text"), shingle_words=3, max_bits=2, id_column="rank")
    first = found.where("rank.row_key = component_id.row_key").select("rank.row_key")
    return keyed.join(first, "row_key", "left_semi").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.without_leaks(docs, read_table(spark, data_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with a mask in place of every credential."""
    masked = docs.withColumn("text", secrets.masked(F.col("text")))
    return masked.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else masked


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents with their SentencePiece ids and how many there are."""
    encoded = docs.withColumn("token_ids", sentencepiece_codec.encode(F.col("text"), piece_model()))
    return encoded.withColumn("n_tokens", sentencepiece_codec.count(F.col("token_ids")))


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``."""
    docs, folder = read_table(spark, data_dir, "documents"), fresh_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
