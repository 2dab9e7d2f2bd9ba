"""Training texts from logged conversations.

A chat service that logs the whole conversation after every reply leaves many
snapshots of one conversation, each a prefix of the next.  A rolling hash over
the turns names every prefix; an anti-join drops conversations whose full hash
is a prefix of a longer one, and equal conversations stay once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"


def _role(given: Column) -> Column:
    """A role in lower case, without signs that could end its line or frame another turn."""
    word = F.trim(F.regexp_replace(F.lower(given), r"[^\p{L}\p{N}_ -]", ""))
    return F.coalesce(F.nullif(word, F.lit("")), F.lit("unknown"))


def _turns(conversations: DataFrame) -> DataFrame:
    """Turns by place with two hashes of everything up to and including them."""
    given = conversations.where("conv_id is not null").select(
        "conv_id",
        "turn",
        _role(F.col("role")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    within = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    placed = given.distinct().withColumn("place", F.row_number().over(within))
    so_far = Window.partitionBy("conv_id").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    hashes = [F.bit_xor(F.xxhash64(F.lit(salt), "place", "role", "text")).over(so_far) for salt in (1, 2)]
    return placed.select(
        "*",
        F.struct("place", hashes[0].alias("one"), hashes[1].alias("two")).alias("prefix"),
        F.lead("place").over(Window.partitionBy("conv_id").orderBy("place")).isNull().alias("is_last"),
    )


def maximal(turns: DataFrame) -> DataFrame:
    """(conv_id, copies) of the conversations that are no prefix of a longer one.

    Of equal conversations the smallest conv_id stays.
    """
    whole = turns.where("is_last").groupBy("prefix").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("copies"))
    continued = turns.where("not is_last").select("prefix").distinct()
    return whole.join(continued, "prefix", "left_anti").select("conv_id", "copies")


def _rendered(turn: Column) -> Column:
    """A turn in its frame; frame marks inside a text lose their bars."""
    text = F.regexp_replace(turn["text"], r"<\|(im_start|im_end)\|>", "<$1>")
    return F.concat(F.lit(START), turn["role"], F.lit("\n"), text, F.lit(END))


def training_texts(conversations: DataFrame) -> DataFrame:
    """(conv_id, n_turns, copies, text): every maximal conversation as one framed text.

    Turns go by their number, then role and text; exact repeats of a turn count
    once.  A missing or empty role reads ``unknown``, a missing text is empty, and rows
    without a conv_id belong to no conversation and are left out.
    """
    turns = _turns(conversations)
    return (
        turns.join(maximal(turns), "conv_id")
        .groupBy("conv_id")
        .agg(
            F.count("*").alias("n_turns"),
            F.max("copies").alias("copies"),
            F.sort_array(F.collect_list(F.struct("place", "role", "text"))).alias("turns"),
        )
        .select("conv_id", "n_turns", "copies", F.array_join(F.transform("turns", _rendered), "\n").alias("text"))
    )
