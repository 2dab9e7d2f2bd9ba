"""The landed store: one row per datapoint of each company's current document.

``land_company_facts`` is the lazy definition used by every downstream job:
the datapoints of each ticker's winning document, plus the earlier landed
rows of tickers that have no usable new document (exact repeats collapsed).
``write_landed_store`` persists it incrementally: only tickers with a new
document are rewritten (dynamic partition overwrite on ``ticker``).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.dates import is_bad_date, parse_date
from ledgerlake.schemas import DATAPOINT_KEY, LANDED_COLUMNS, LANDED_FACT, SERIES_KEY
from ledgerlake.session import newest_version
from ledgerlake.sources import documents as D

DATE_FIELDS = ("period_start", "period_end", "filed")

# A company with more landed rows than this is handled by several tasks.
ROWS_PER_TASK = 250_000


def land_company_facts(
    filer_documents: DataFrame,
    fact_points: DataFrame,
    where: Column | None = None,
    distinct: bool = True,
    winners: DataFrame | None = None,
    columns: tuple[str, ...] = LANDED_COLUMNS,
) -> DataFrame:
    """Landed-store rows after landing the newly fetched documents.

    ``where`` is applied to both branches before repeats are collapsed, so
    callers that need a slice (one form, one taxonomy) never shuffle the rest.
    With ``distinct=False`` exact repeats of earlier landed rows are kept,
    which is harmless for callers that pick one row per group anyway.
    ``columns`` are those to return; repeats are still told by whole rows.
    """
    if winners is None:
        winners = D.winners_for_join(filer_documents)
    fresh = D.winning_datapoints(filer_documents, winners)
    kept = fact_points.select(*LANDED_COLUMNS).join(winners.select("ticker"), "ticker", "left_anti")
    if where is not None:
        fresh = fresh.where(where)
        kept = kept.where(where)
    if distinct:
        kept = _without_copies(kept, fact_points, columns)
    return fresh.select(*columns).unionByName(kept.select(*columns))


def _row_hash() -> Column:
    """A hash of a whole landed row.  Hashing skips NULLs, so their places are hashed too."""
    return F.xxhash64(*LANDED_COLUMNS, *(F.col(name).isNull() for name in LANDED_COLUMNS))


def _without_copies(rows: DataFrame, fact_points: DataFrame, columns: tuple[str, ...] = LANDED_COLUMNS) -> DataFrame:
    """Landed rows with exact repeats collapsed, each company's rows together.

    One shuffle serves the distinct and whatever groups or writes by company
    afterwards.  Rows of a company stay next to each other in it and so compress
    well.  A company with very many rows in ``fact_points`` is spread over several
    tasks by its series.  If only some ``columns`` are wanted, a hash stands for the
    others: name the series among them, so that only its rows have to differ in it.
    """
    shares = F.ceil(F.count(F.lit(1)) / ROWS_PER_TASK).cast("int").alias("_shares")
    large = fact_points.groupBy("ticker").agg(shares).where("_shares > 1")
    share = F.coalesce(F.pmod(F.hash("taxonomy", "tag", "unit"), "_shares"), F.lit(0))
    others = [] if set(columns) == set(LANDED_COLUMNS) else [_row_hash().alias("_row")]
    spread = rows.join(F.broadcast(large), "ticker", "left").select(*columns, *others, share.alias("_share"))
    return spread.repartition("ticker", "_share").distinct().select(*columns)


def tickers_with_data(fact_points: DataFrame, winners: DataFrame) -> DataFrame:
    """Tickers that have a winning document or landed rows (one row each)."""
    return winners.select("ticker").unionByName(fact_points.select("ticker")).distinct()


# --- incremental store -------------------------------------------------------

def _points_path(store: str) -> str:
    return f"{store}/points"


def _register_path(store: str) -> str:
    return f"{store}/register"


def store_exists(spark: SparkSession, store: str) -> bool:
    return newest_version(spark, _register_path(store)) > 0


def seed_landed_store(spark: SparkSession, fact_points: DataFrame, store: str) -> None:
    """Create the store from earlier landed rows (exact repeats collapsed).

    The register maps each ticker to the ``landed_at`` of its current rows;
    ``from_document`` is false for seeded rows, so any usable document
    replaces them.
    """
    seed = _without_copies(fact_points, fact_points)
    seed.write.mode("overwrite").partitionBy("ticker").parquet(_points_path(store))
    (
        fact_points.groupBy("ticker")
        .agg(F.max("landed_at").alias("landed_at"))
        .withColumn("from_document", F.lit(False))
        .write.mode("overwrite")
        .parquet(f"{_register_path(store)}/1")
    )


def read_register(spark: SparkSession, store: str) -> DataFrame:
    """The newest completely written version of the register."""
    folder = _register_path(store)
    return spark.read.parquet(f"{folder}/{newest_version(spark, folder)}")


def _write_register(register: DataFrame, store: str) -> None:
    folder = _register_path(store)
    version = newest_version(register.sparkSession, folder) + 1
    register.write.mode("overwrite").parquet(f"{folder}/{version}")


def land_documents(spark: SparkSession, documents: DataFrame, store: str) -> DataFrame:
    """Land the usable documents among ``documents`` that are newer than what the
    store holds for their ticker; returns the keys that were landed.

    Only partitions of tickers with a newer document are rewritten (dynamic
    partition overwrite), and a new version of the register is written afterwards.  A run
    that stops in between leaves the last version, so the next one lands the same
    documents again.  Running the same
    call twice leaves the same store: the second time nothing is newer.
    """
    register = read_register(spark, store)
    candidates = D.winning_documents(documents)
    newer = (
        candidates.join(register, "ticker", "left")
        .where(
            F.col("from_document").isNull()
            | ~F.col("from_document")
            | (candidates["fetched_at"] > register["landed_at"])
        )
        .select("ticker", candidates["fetched_at"])
        .checkpoint()
    )
    # A document is flattened by one task, so its company gets one file.
    fresh = D.winning_datapoints(documents, F.broadcast(newer))
    (
        fresh.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("ticker")
        .parquet(_points_path(store))
    )
    merged = register.join(newer.select("ticker"), "ticker", "left_anti").unionByName(
        newer.select("ticker", F.col("fetched_at").alias("landed_at"), F.lit(True).alias("from_document"))
    )
    _write_register(merged, store)
    return newer


def write_landed_store(
    spark: SparkSession, filer_documents: DataFrame, fact_points: DataFrame, store: str
) -> DataFrame:
    """Land newly fetched documents into the store at ``store``; returns the store's rows.

    The first run writes the earlier landed rows together with each ticker's
    latest usable document; later runs rewrite only tickers with a newer
    document.  A run stopped part way and started again ends in the same
    state.
    """
    # Unusable files are listed beside the store, with their reason.
    D.document_problems(filer_documents).write.mode("overwrite").parquet(f"{store}/quarantine")
    if store_exists(spark, store):
        land_documents(spark, filer_documents, store)
    else:
        create_landed_store(spark, filer_documents, fact_points, store)
    return read_landed_store(spark, store)


def create_landed_store(spark: SparkSession, filer_documents: DataFrame, fact_points: DataFrame, store: str) -> None:
    """Write a new store in one pass: the landed rows, then the register.

    Equivalent to seeding from the earlier rows and landing the documents,
    without writing the replaced tickers twice.  The register is written
    last, so a stopped run has no register and is simply redone.
    """
    winners = D.winners_for_join(filer_documents)
    rows = land_company_facts(filer_documents, fact_points, winners=winners)
    rows.write.mode("overwrite").partitionBy("ticker").parquet(_points_path(store))
    earlier = (
        fact_points.join(winners.select("ticker"), "ticker", "left_anti")
        .groupBy("ticker")
        .agg(F.max("landed_at").alias("landed_at"))
        .withColumn("from_document", F.lit(False))
    )
    documents = winners.select("ticker", F.col("fetched_at").alias("landed_at"), F.lit(True).alias("from_document"))
    _write_register(earlier.unionByName(documents), store)


def read_landed_store(spark: SparkSession, store: str) -> DataFrame:
    """Current rows of a landed store: of a ticker landed from a document that
    landing's rows, of any other all rows that it came with."""
    points = spark.read.schema(LANDED_FACT).parquet(_points_path(store))
    register = read_register(spark, store).select("ticker", F.col("landed_at").alias("registered"), "from_document")
    current = points.join(F.broadcast(register), "ticker").where(~F.col("from_document") | (F.col("landed_at") == F.col("registered")))
    return current.select(*LANDED_COLUMNS)


# --- store diagnostics ------------------------------------------------------

def duplicate_datapoints(fact_points: DataFrame) -> DataFrame:
    """Datapoint keys stored more than once; ``identical`` when all copies match.

    Two aggregations on one partitioning: full rows are counted first, then
    per key the counts are summed and the variants counted.  The rows of a series
    stay next to each other in the shuffle, so they compress well.
    """
    variants = (
        fact_points.select(*LANDED_COLUMNS)
        .repartition(*SERIES_KEY)
        .groupBy(*LANDED_COLUMNS)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    grouped = variants.groupBy(*DATAPOINT_KEY).agg(
        F.sum("n").alias("copies"), F.count(F.lit(1)).alias("_variants")
    )
    return grouped.where(F.col("copies") > 1).select(
        *DATAPOINT_KEY, "copies", (F.col("_variants") == 1).alias("identical")
    )


def has_bad_date() -> Column:
    """Row filter of datapoints that the report of malformed dates lists."""
    return reduce(Column.__or__, map(is_bad_date, DATE_FIELDS))


def malformed_dates_report(landed: DataFrame) -> DataFrame:
    """One row per datapoint and date field whose text is present but not a date."""
    checks = F.array(
        *[
            F.when(is_bad_date(f), F.struct(F.lit(f).alias("field"), F.col(f).alias("raw_text")))
            for f in DATE_FIELDS
        ]
    )
    return landed.select(*DATAPOINT_KEY, F.explode(F.array_compact(checks)).alias("bad")).select(
        *DATAPOINT_KEY, "bad.field", "bad.raw_text"
    )


def refetch_changes(filer_documents: DataFrame, fact_points: DataFrame) -> DataFrame:
    """Per re-fetched ticker: datapoints added, dropped, changed and unchanged.

    Both sides are reduced to (key, fingerprint) and full-outer joined on the
    datapoint key; the per-ticker counts are a hash aggregate, so a ticker with
    a very large document does not land in one task.
    """
    winners = D.winners_for_join(filer_documents)
    compared = (
        "period_start",
        "period_end",
        "value",
        "accession_number",
        "fiscal_year",
        "fiscal_period",
        "form",
        "filed",
    )

    def fingerprint(df: DataFrame) -> DataFrame:
        return df.select(
            *DATAPOINT_KEY,
            F.struct(*[F.col(c) for c in compared]).alias("fp"),
        )

    new = fingerprint(D.winning_datapoints(filer_documents, winners)).withColumnRenamed("fp", "new_fp")
    old = fingerprint(
        fact_points.join(winners.select("ticker"), "ticker", "left_semi").select(*LANDED_COLUMNS).distinct()
    ).withColumnRenamed("fp", "old_fp")
    both = new.join(old, list(DATAPOINT_KEY), "full_outer")
    counted = both.groupBy("ticker").agg(
        F.count("old_fp").alias("landed_before"),
        F.count_if(F.col("old_fp").isNull()).alias("added"),
        F.count_if(F.col("new_fp").isNull()).alias("dropped"),
        F.count_if(
            F.col("old_fp").isNotNull()
            & F.col("new_fp").isNotNull()
            & ~F.col("old_fp").eqNullSafe(F.col("new_fp"))
        ).alias("changed"),
        F.count_if(F.col("old_fp").eqNullSafe(F.col("new_fp")) & F.col("old_fp").isNotNull()).alias(
            "same"
        ),
    )
    # Only tickers that had rows before are re-fetches.
    return counted.where("landed_before > 0").select("ticker", "added", "dropped", "changed", "same")


def landed_store_freshness(
    filer_documents: DataFrame, fact_points: DataFrame, registry: DataFrame
) -> DataFrame:
    """Per ticker: when its facts were landed, its latest filing, whether a newer
    usable document waits, and whether the ticker is registered."""
    landed_at = fact_points.groupBy("ticker").agg(F.max("landed_at").alias("landed_at"))
    usable = (
        D.document_index(filer_documents)
        .where(F.col("ticker").isNotNull() & F.col("usable"))
        .groupBy("ticker")
        .agg(F.max("fetched_at").alias("latest_document"))
    )
    latest_filed = (
        land_company_facts(filer_documents, fact_points, distinct=False)
        .groupBy("ticker")
        .agg(F.max(parse_date("filed")).alias("latest_filed"))
    )
    tickers = landed_at.join(usable, "ticker", "full_outer")
    registered = registry.select("ticker").distinct().withColumn("registered", F.lit(True))
    return (
        tickers.join(latest_filed, "ticker", "left")
        .join(registered, "ticker", "left")
        .select(
            "ticker",
            "landed_at",
            "latest_filed",
            F.coalesce(
                F.when(F.col("landed_at").isNull(), F.col("latest_document").isNotNull()),
                F.col("latest_document") > F.col("landed_at"),
                F.lit(False),
            ).alias("newer_document"),
            F.coalesce(F.col("registered"), F.lit(False)).alias("registered"),
        )
    )
