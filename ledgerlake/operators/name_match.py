"""Which registered company a fetched document belongs to, by its name.

Names are compared by the three-letter pieces that they share.  A registered name
at least as similar as the best one known so far has to share one of the document
name's rarest pieces, so only entries found by these are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PIECE = 3
FIRST_PIECES = 2


def pieces(name: Column) -> Column:
    """The distinct three-character pieces of a name's letters and digits; a shorter name is one piece."""
    plain = F.trim(F.regexp_replace(F.lower(name), r"[^\p{L}\p{Nd}]+", " "))
    starts = F.sequence(F.lit(1), F.greatest(F.char_length(plain) - (PIECE - 1), F.lit(1)))
    return F.array_remove(F.array_distinct(F.transform(starts, lambda at: F.substr(plain, at, F.lit(PIECE)))), "")


def similarity(one: Column, other: Column) -> Column:
    """Pieces in both names over pieces in either; 0 if they share none."""
    shared = F.size(F.array_intersect(one, other))
    return F.when(shared > 0, shared / (F.size(one) + F.size(other) - shared)).otherwise(F.lit(0.0))


def _most_similar(documents: DataFrame, entries: DataFrame, number: Column) -> DataFrame:
    """Each document with the most similar entry that has one of its ``number`` rarest pieces."""
    index = entries.select(F.col("ticker").alias("best_ticker"), "registered_pieces", F.explode("registered_pieces").alias("piece"))
    searched = documents.select("ticker", "document_pieces", F.explode(F.slice("rarest", F.lit(1), number)).alias("piece"))
    found = searched.join(index, "piece").select("ticker", "best_ticker", similarity(F.col("document_pieces"), F.col("registered_pieces")).alias("s"))
    # The least struct: most similar, then the document's own ticker, then the first one.
    order = F.struct((-F.col("s")).alias("s"), (F.col("best_ticker") != F.col("ticker")).alias("strange"), "best_ticker")
    best = found.groupBy("ticker").agg(F.min(order).alias("best"))
    return best.select("ticker", F.col("best.best_ticker").alias("best_ticker"), (-F.col("best.s")).alias("best_similarity"))


def document_company_match(named: DataFrame, registry: DataFrame) -> DataFrame:
    """Each document's name next to its ticker's registered name and to the most similar one.

    ``named`` has ticker, document_name and document_cik, ``registry`` the valid entries.
    """
    entries = registry.select(
        "ticker",
        F.col("company_name").alias("registered_name"),
        F.col("cik").alias("registered_cik"),
        pieces(F.col("company_name")).alias("registered_pieces"),
    )
    own = similarity(F.col("document_pieces"), F.col("registered_pieces"))
    documents = (
        named.withColumn("document_pieces", pieces(F.col("document_name")))
        .join(entries, "ticker", "left")
        .withColumn("similarity", F.when(F.col("document_name").isNotNull() & F.col("registered_name").isNotNull(), own))
    )
    frequency = entries.select(F.explode("registered_pieces").alias("piece")).groupBy("piece").agg(F.count("*").alias("n"))
    rarest = (
        documents.select("ticker", F.explode("document_pieces").alias("piece"))
        .join(frequency, "piece")
        .groupBy("ticker")
        .agg(F.sort_array(F.collect_list(F.struct("n", "piece")))["piece"].alias("rarest"))
    )
    searched = documents.select("ticker", "document_pieces", "similarity").join(rarest, "ticker")
    first = _most_similar(searched, entries, F.lit(FIRST_PIECES)).select("ticker", F.col("best_similarity").alias("reached"))
    # Pieces that no entry has count as not shared, so they shorten the search.
    size, known = F.size("document_pieces"), F.size("rarest")
    least = F.ceil(F.greatest(F.coalesce("similarity", F.lit(0.0)), F.coalesce("reached", F.lit(0.0))) * size - F.lit(1e-9))
    number = F.greatest(known - F.greatest(least, F.lit(1)) + 1, F.lit(0)).cast("int")
    best = _most_similar(searched.join(first, "ticker", "left"), entries, number)
    return documents.join(best, "ticker", "left").select(
        "ticker",
        "document_name",
        "document_cik",
        "registered_name",
        "registered_cik",
        "similarity",
        "best_ticker",
        "best_similarity",
        (F.col("best_similarity") > F.col("similarity")).alias("misfiled"),
    )
