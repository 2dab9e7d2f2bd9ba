"""Annual value resolution: which datapoint becomes a company's value for a year.

A datapoint may feed an annual value when it is us-gaap, in USD, from an
original annual report (form exactly ``10-K``) and labelled with a fiscal year
in scope.  A fiscal-year label names the filing, not the period, so one label
holds the current year and prior-year comparatives: the latest period end
wins, then the earliest filing, then the first position in the document.
Durations must also span a full year (330-380 days).  Within a line item the
first tag in priority order that has such a datapoint wins.

Selection is ``row_number() = 1`` over small groups (one company, year and
item), which Spark plans as a group limit on both sides of the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake import settings as S
from ledgerlake.functions.dates import parse_date
from ledgerlake.schemas import AMOUNT

ANNUAL_COLUMNS = (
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


def annual_filing_predicate(
    first_year: int = S.FIRST_FISCAL_YEAR,
    last_year: int = S.LAST_FISCAL_YEAR,
    taxonomy: str = S.GAAP_TAXONOMY,
    units: tuple[str, ...] = S.REPORTING_UNITS,
    form: str = S.ANNUAL_FORM,
) -> Column:
    """Row filter of datapoints that can feed an annual value (pushed to the scan)."""
    return (
        (F.col("taxonomy") == taxonomy)
        & F.col("unit").isin(list(units))
        & (F.col("form") == form)
        & F.col("fiscal_year").between(first_year, last_year)
        & F.col("value").isNotNull()
    )


def filter_annual_filings(
    landed: DataFrame,
    first_year: int = S.FIRST_FISCAL_YEAR,
    last_year: int = S.LAST_FISCAL_YEAR,
    min_days: int = S.MIN_FULL_YEAR_DAYS,
    max_days: int = S.MAX_FULL_YEAR_DAYS,
    **scope,
) -> DataFrame:
    """Eligible datapoints with parsed dates, the span in days and ``full_year``."""
    kept = landed.where(annual_filing_predicate(first_year, last_year, **scope))
    start, end = parse_date("period_start"), parse_date("period_end")
    span = F.datediff(end, start)
    return kept.select(
        *ANNUAL_COLUMNS,
        start.alias("period_start_date"),
        end.alias("period_end_date"),
        parse_date("filed").alias("filed_date"),
        span.alias("span_days"),
        F.coalesce(span.between(min_days, max_days), F.lit(False)).alias("full_year"),
    )


def _choice_order() -> list[Column]:
    return [
        F.col("period_end_date").desc_nulls_last(),
        F.col("filed_date").asc_nulls_last(),
        F.col("pos").asc(),
    ]


def _pick_per_tag(candidates: DataFrame) -> DataFrame:
    w = Window.partitionBy("ticker", "tag", "fiscal_year").orderBy(*_choice_order())
    return candidates.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1)


def _tags_of(tag_map: DataFrame, fact_type: str) -> DataFrame:
    # The tag map is configuration (a few dozen rows): broadcasting it is bounded.
    return F.broadcast(tag_map.where(F.col("fact_type") == fact_type).select("tag"))


def resolve_duration_facts(annual: DataFrame, tag_map: DataFrame) -> DataFrame:
    """One full-year datapoint per company, duration tag and fiscal year."""
    candidates = annual.where(F.col("full_year")).join(_tags_of(tag_map, "duration"), "tag", "left_semi")
    return _pick_per_tag(candidates).select(
        "ticker",
        "tag",
        "fiscal_year",
        "value",
        F.col("period_start_date").alias("period_start"),
        F.col("period_end_date").alias("period_end"),
        "filed_date",
        "accession_number",
        "pos",
    )


def resolve_instant_facts(annual: DataFrame, tag_map: DataFrame) -> DataFrame:
    """One datapoint per company, instant (balance-sheet) tag and fiscal year."""
    candidates = annual.join(_tags_of(tag_map, "instant"), "tag", "left_semi")
    return _pick_per_tag(candidates).select(
        "ticker",
        "tag",
        "fiscal_year",
        "value",
        F.lit(None).cast("date").alias("period_start"),
        F.col("period_end_date").alias("period_end"),
        "filed_date",
        "accession_number",
        "pos",
    )


def line_item_candidates(annual: DataFrame, tag_map: DataFrame) -> DataFrame:
    """Eligible datapoints tagged with their line item, priority and fact type.

    A tag map with a ``unit`` column reads each tag in that unit only.
    """
    key = ["tag", "unit"] if "unit" in tag_map.columns else ["tag"]
    tags = F.broadcast(tag_map.select(*key, "line_item", "fact_type", "priority"))
    return annual.join(tags, key).where(
        (F.col("fact_type") == "instant") | ((F.col("fact_type") == "duration") & F.col("full_year"))
    )


def resolve_line_items(annual: DataFrame, tag_map: DataFrame) -> DataFrame:
    """Reported value per company, fiscal year and line item (helper items included).

    One window ordered by tag priority and then the per-tag choice gives the
    same answer as choosing per tag first: the highest-priority tag with any
    eligible datapoint wins, even if a later tag has a newer period.
    """
    w = Window.partitionBy("ticker", "fiscal_year", "line_item").orderBy(
        F.col("priority").asc(), *_choice_order()
    )
    ranked = line_item_candidates(annual, tag_map).withColumn("_rank", F.row_number().over(w))
    return ranked.where(F.col("_rank") == 1).select(
        "ticker",
        "fiscal_year",
        "line_item",
        F.col("value").cast(AMOUNT).alias("value"),
        F.col("tag").alias("source_tag"),
        F.when(F.col("fact_type") == "duration", F.col("period_start_date"))
        .cast("date")
        .alias("period_start"),
        F.col("period_end_date").alias("period_end"),
        "filed_date",
        "accession_number",
    )


def emitted_items(tag_map: DataFrame) -> DataFrame:
    """The line items written to the statements (helpers excluded)."""
    return (
        tag_map.where(F.col("emit"))
        .groupBy("line_item")
        .agg(F.min("statement_type").alias("statement_type"))
    )


def emitted_items_array(tag_map: DataFrame) -> Column:
    """The emitted items as one array value (an uncorrelated scalar subquery,
    evaluated once; its size is fixed by the tag map)."""
    return emitted_items(tag_map).select(
        F.sort_array(F.collect_list(F.struct("statement_type", "line_item")))
    ).scalar()


def company_years(companies: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """Every company with every fiscal year in scope (a generator, not a join)."""
    return companies.select(
        "ticker", F.explode(F.sequence(F.lit(first_year), F.lit(last_year))).alias("fiscal_year")
    )


def densify_line_items(
    resolved: DataFrame,
    companies: DataFrame,
    tag_map: DataFrame,
    first_year: int = S.FIRST_FISCAL_YEAR,
    last_year: int = S.LAST_FISCAL_YEAR,
) -> DataFrame:
    """Every company x year x emitted item; unresolved cells are NULL / MISSING."""
    grid = company_years(companies, first_year, last_year).select(
        "ticker", "fiscal_year", F.explode(emitted_items_array(tag_map)).alias("item")
    )
    cells = grid.select("ticker", "fiscal_year", "item.statement_type", "item.line_item")
    found = resolved.select("ticker", "fiscal_year", "line_item", "value", "source_tag")
    return cells.join(found, ["ticker", "fiscal_year", "line_item"], "left").select(
        "ticker",
        "fiscal_year",
        "statement_type",
        "line_item",
        "value",
        F.coalesce(F.col("source_tag"), F.lit(S.MISSING_TAG)).alias("source_tag"),
    )
