"""Company-facts documents: recognise, validate, pick the latest, flatten.

A fetched file is a company-facts document when its name is
``<ticker>_companyfacts.json``.  Its body is usable when it is the JSON text
of one object.  Per ticker the usable document fetched last wins; its
datapoints replace the company's earlier landed rows.

Validity is tested by a strict pass that builds no nested values, and only the
winning bodies are parsed into the nested schema, so each body is tokenised at
most twice and no body crosses a shuffle.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.schemas import COMPANY_FACTS, LANDED_COLUMNS
from ledgerlake.settings import COMPANYFACTS_SUFFIX

_NAME_PATTERN = r"(?s)^(.+)" + re.escape(COMPANYFACTS_SUFFIX) + r"\z"
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def read_document_files(spark, folder: str) -> DataFrame:
    """Fetched documents stored as files: one row per ``*_companyfacts.json``.

    Each file is read whole as text (one row per file, split across tasks by
    file) and shaped like ``filer_documents``: its name, its modification time
    as the fetch time, and its body.  Other files in the folder, such as a run
    summary, are skipped by the name filter.
    """
    raw = (
        spark.read.option("wholetext", True)
        .option("pathGlobFilter", "*" + COMPANYFACTS_SUFFIX)
        .text(folder)
    )
    return raw.select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("fetched_at"),
        F.col("value").alias("body"),
    )


def companyfacts_ticker(file_name: Column | str = "file_name") -> Column:
    """Ticker from a document's file name (case kept); NULL for other files."""
    col = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.nullif(F.regexp_extract(col, _NAME_PATTERN, 1), F.lit(""))


def is_json_object(body: Column | str = "body") -> Column:
    """True when the text is valid JSON holding one object and nothing after it.

    The body is read as the first element of an array that ends with the body's
    own hash.  Text after the object, even text that closes the array itself,
    keeps that hash from being the second element.
    """
    col = F.col(body) if isinstance(body, str) else body
    end = F.xxhash64(col).cast("string")
    elements = F.from_json(F.concat(F.lit("["), col, F.lit(","), end, F.lit("]")), "array<string>", _STRICT_JSON)
    alone = F.slice(elements, 2, 2) == F.array(end)
    return F.coalesce(col.rlike(r"^\s*\{") & alone, F.lit(False))


def document_index(filer_documents: DataFrame) -> DataFrame:
    """One row per fetched file: file_name, fetched_at, ticker, usable."""
    return filer_documents.select(
        "file_name",
        "fetched_at",
        companyfacts_ticker().alias("ticker"),
        is_json_object().alias("usable"),
    )


def winning_documents(filer_documents: DataFrame) -> DataFrame:
    """Per ticker, the fetch time of its latest usable company-facts document.

    A hash aggregate with map-side combine; one small row per company.
    """
    return (
        document_index(filer_documents)
        .where(F.col("ticker").isNotNull() & F.col("usable"))
        .groupBy("ticker")
        .agg(F.max("fetched_at").alias("fetched_at"))
    )


def parse_body(body: Column | str = "body") -> Column:
    col = F.col(body) if isinstance(body, str) else body
    return F.from_json(col, COMPANY_FACTS)


def count_datapoints(facts: Column) -> Column:
    """Number of datapoints in a parsed ``facts`` map, without exploding it."""
    zero = F.lit(0)
    return F.coalesce(
        F.aggregate(
            F.map_values(facts),
            zero,
            lambda acc, tags: acc
            + F.coalesce(
                F.aggregate(
                    F.map_values(tags),
                    zero,
                    lambda acc2, tag: acc2
                    + F.coalesce(
                        F.aggregate(
                            F.map_values(tag["units"]),
                            zero,
                            lambda acc3, points: acc3 + F.coalesce(F.size(points), zero),
                        ),
                        zero,
                    ),
                ),
                zero,
            ),
        ),
        zero,
    )


def _to_int(text: Column) -> Column:
    return F.when(text.rlike(r"^-?[0-9]+\z"), text.try_cast("int"))


def flatten_documents(documents: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per datapoint of each document: facts -> taxonomy -> tag -> unit -> [point].

    ``documents`` needs ``body`` and ``ticker``; columns named in ``keep`` are
    carried along.  Absent or empty levels give no rows; ``pos`` is the
    0-based index in the datapoint array.
    """
    carried = [F.col(c) for c in ("ticker", *keep)]
    parsed = documents.select(*carried, parse_body().alias("doc"))
    by_taxonomy = parsed.select(*carried, F.explode("doc.facts").alias("taxonomy", "tags"))
    by_tag = by_taxonomy.select(*carried, "taxonomy", F.explode("tags").alias("tag", "tag_facts"))
    by_unit = by_tag.select(
        *carried, "taxonomy", "tag", F.explode("tag_facts.units").alias("unit", "points")
    )
    points = by_unit.select(
        *carried, "taxonomy", "tag", "unit", F.posexplode("points").alias("pos", "p")
    )
    return points.select(
        *carried,
        "taxonomy",
        "tag",
        "unit",
        F.col("pos").cast("int").alias("pos"),
        F.col("p.start").alias("period_start"),
        F.col("p.end").alias("period_end"),
        F.col("p.val").alias("value"),
        F.col("p.accn").alias("accession_number"),
        _to_int(F.col("p.fy")).alias("fiscal_year"),
        F.col("p.fp").alias("fiscal_period"),
        F.col("p.form").alias("form"),
        F.col("p.filed").alias("filed"),
        F.col("p.frame").alias("frame"),
    )


def named_documents(filer_documents: DataFrame) -> DataFrame:
    """Fetched files named like company-facts documents, with their ticker."""
    return filer_documents.withColumn("ticker", companyfacts_ticker()).where(
        F.col("ticker").isNotNull()
    )


def flatten_company_facts(filer_documents: DataFrame) -> DataFrame:
    """Every usable company-facts document of every fetch, one row per datapoint."""
    docs = named_documents(filer_documents).where(is_json_object())
    flat = flatten_documents(docs, keep=("file_name", "fetched_at"))
    return flat.select(
        "file_name",
        "fetched_at",
        "ticker",
        "taxonomy",
        "tag",
        "unit",
        "pos",
        "period_start",
        "period_end",
        "value",
        "accession_number",
        "fiscal_year",
        "fiscal_period",
        "form",
        "filed",
    )


def winning_datapoints(filer_documents: DataFrame, winners: DataFrame) -> DataFrame:
    """Datapoints of the winning documents, shaped like landed-store rows.

    ``winners`` (ticker, fetched_at) is a per-company key table; the raw
    bodies are matched against it before parsing, so only winners are parsed.
    """
    docs = named_documents(filer_documents).join(winners, ["ticker", "fetched_at"], "left_semi")
    flat = flatten_documents(docs, keep=("fetched_at",))
    return flat.withColumnRenamed("fetched_at", "landed_at").select(*LANDED_COLUMNS)


def document_names(filer_documents: DataFrame, winners: DataFrame) -> DataFrame:
    """Company name and registrant number that each winning document states."""
    stated = F.from_json("body", "entityName string, cik string")
    docs = named_documents(filer_documents).join(winners, ["ticker", "fetched_at"], "left_semi")
    return docs.select("ticker", stated.alias("stated")).select(
        "ticker", F.col("stated.entityName").alias("document_name"), F.col("stated.cik").try_cast("bigint").alias("document_cik")
    )


def document_problems(filer_documents: DataFrame) -> DataFrame:
    """Fetched files that are unusable or empty, with the reason.

    reason: 'not_companyfacts' (wrong name), 'unparseable' (not one JSON
    object) or 'empty' (no datapoints).  superseded: the same ticker has a
    usable document fetched later.
    """
    checked = filer_documents.select(
        "file_name",
        "fetched_at",
        companyfacts_ticker().alias("ticker"),
        is_json_object().alias("usable"),
        "body",
    )
    classified = checked.select(
        "file_name",
        "fetched_at",
        "ticker",
        "usable",
        F.when(F.col("ticker").isNull(), F.lit("not_companyfacts"))
        .when(~F.col("usable"), F.lit("unparseable"))
        .when(count_datapoints(parse_body()["facts"]) == 0, F.lit("empty"))
        .alias("reason"),
    )
    latest = (
        classified.where(F.col("ticker").isNotNull() & F.col("usable"))
        .groupBy("ticker")
        .agg(F.max("fetched_at").alias("latest_usable"))
    )
    return (
        classified.where(F.col("reason").isNotNull())
        .join(latest, "ticker", "left")
        .select(
            "file_name",
            "fetched_at",
            "ticker",
            "reason",
            F.coalesce(F.col("latest_usable") > F.col("fetched_at"), F.lit(False)).alias(
                "superseded"
            ),
        )
    )


def winners_for_join(filer_documents: DataFrame) -> DataFrame:
    """The winning-document keys, one small row per company, sent to every task.

    Neither the bodies nor the landed rows have to be shuffled to meet them.
    """
    return F.broadcast(winning_documents(filer_documents))
