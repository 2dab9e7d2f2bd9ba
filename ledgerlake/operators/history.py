"""Values over time: restatements, amendments and the history of resolved values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake import settings as S
from ledgerlake.functions.dates import parse_date
from ledgerlake.functions.metrics import unrounded
from ledgerlake.operators.derive import apply_fallbacks, statement_rows
from ledgerlake.operators.resolve import line_item_candidates


def filing_order(filed: Column, pos: Column) -> Column:
    """One sortable number for (filing date, position), so that earliest and
    latest filings are plain hash-aggregated minima and maxima."""
    days = F.datediff(filed, F.lit("1970-01-01").cast("date")).cast("bigint")
    return days * F.lit(1 << 32) + pos.cast("bigint")


def restated_values(landed: DataFrame) -> DataFrame:
    """Periods reported with more than one value by the same company, tag and unit.

    The rows are read and shuffled once, on the period key; every later step
    groups by that key or more, so it reuses the partitioning.  A missing period start is carried as a
    flag plus a placeholder date so the key has no NULLs.  Exact repeats
    cannot change any result, so the input need not be deduplicated.
    """
    start, end, filed = parse_date("period_start"), parse_date("period_end"), parse_date("filed")
    placeholder = F.lit("0001-01-01").cast("date")
    key = ["ticker", "taxonomy", "tag", "unit", "has_start", "start_key", "period_end"]
    rows = (
        landed.where(F.col("value").isNotNull())
        .select(
            "ticker",
            "taxonomy",
            "tag",
            "unit",
            "value",
            "accession_number",
            F.col("period_start").isNotNull().alias("has_start"),
            start.alias("start_date"),
            end.alias("period_end"),
            filing_order(filed, F.col("pos")).alias("filing_order"),
        )
        .where(
            F.col("period_end").isNotNull()
            & F.col("filing_order").isNotNull()
            & (~F.col("has_start") | F.col("start_date").isNotNull())
        )
        .withColumn("start_key", F.coalesce(F.col("start_date"), placeholder))
        .drop("start_date")
    )
    by_filing = (
        rows.repartition(*key)
        .groupBy(*key, "value", "accession_number")
        .agg(F.min("filing_order").alias("first_seen"), F.max("filing_order").alias("last_seen"))
    )
    # A filing with several values of one period counts at the first of them only.
    of_filing = Window.partitionBy(*key, "accession_number").orderBy("value")
    per_value = (
        by_filing.withColumn("new_filing", (F.row_number().over(of_filing) == 1).cast("long"))
        .groupBy(*key, "value")
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.sum("new_filing").alias("filings"),
        )
    )
    per_period = (
        per_value.groupBy(*key)
        .agg(
            F.count(F.lit(1)).alias("distinct_values"),
            F.min_by("value", "first_seen").alias("first_value"),
            F.max_by("value", "last_seen").alias("latest_value"),
            F.sum("filings").alias("filings"),
        )
        .where(F.col("distinct_values") > 1)
    )
    return per_period.select(
        "ticker",
        "taxonomy",
        "tag",
        "unit",
        F.when(F.col("has_start"), F.col("start_key")).alias("period_start"),
        "period_end",
        "first_value",
        "latest_value",
        (F.col("latest_value") - F.col("first_value")).cast("decimal(25,4)").alias("change"),
        "distinct_values",
        "filings",
    )


def amendment_changes(
    landed: DataFrame, amended_form: str = S.AMENDED_ANNUAL_FORM, original_form: str = S.ANNUAL_FORM
) -> DataFrame:
    """Amended annual-report values that differ from the original report's value.

    An amended value is compared with the earliest-filed original that has a
    different one.  Originals are reduced to their two earliest distinct values
    a period, one of which always differs, so no pairs are formed.  A missing
    amended value differs from every value; missing originals don't count.
    """
    key = ["ticker", "taxonomy", "tag", "unit", "fiscal_year", "period_start", "period_end"]
    filed = parse_date("filed")
    order = F.struct(filed.isNull().alias("undated"), filed.alias("filed"), "pos")
    earliest = Window.partitionBy(*key).orderBy("first")
    originals = (
        landed.where((F.col("form") == original_form) & F.col("value").isNotNull() & F.col("fiscal_year").isNotNull())
        .groupBy(*key, "value")
        .agg(F.min(order).alias("first"))
        .withColumn("place", F.row_number().over(earliest))
        .where("place <= 2")
        .groupBy(*key)
        .agg(F.sort_array(F.collect_list(F.struct("place", "value", "first.filed"))).alias("values"))
        .select(*[F.col(k).alias(f"o_{k}") for k in key], "values")
    )
    amended = landed.where(F.col("form") == amended_form).select(
        *key, F.col("pos").alias("amended_pos"), F.col("value").alias("amended_value"), filed.alias("amended_filed")
    )
    cond = [amended[k].eqNullSafe(originals[f"o_{k}"]) for k in key]
    different = F.filter("values", lambda original: ~original["value"].eqNullSafe(F.col("amended_value")))
    joined = amended.join(originals, cond).withColumn("original", F.get(different, F.lit(0)))
    return joined.where("original is not null").select(
        "ticker",
        "tag",
        "unit",
        "fiscal_year",
        "period_end",
        "amended_pos",
        F.col("original.value").alias("original_value"),
        "amended_value",
        F.datediff("amended_filed", "original.filed").alias("days_later"),
    )


def company_year_restatements(cells: DataFrame, landed: DataFrame) -> DataFrame:
    """Statement values that a later filing reports differently.

    ``cells`` are the reported statement values with their tag, period and
    filing date.  They meet later datapoints of the same tag and period, which
    are reduced to one row for each cell by hash aggregates.
    """
    later = landed.select(
        F.col("ticker").alias("later_ticker"),
        F.col("tag").alias("later_tag"),
        F.col("value").alias("later_value"),
        parse_date("period_start").alias("later_start"),
        parse_date("period_end").alias("later_end"),
        parse_date("filed").alias("later_filed"),
        "pos",
    )
    same_period = (
        (F.col("ticker") == F.col("later_ticker"))
        & (F.col("source_tag") == F.col("later_tag"))
        & (F.col("period_end") == F.col("later_end"))
        & (F.col("period_start").isNull() | (F.col("period_start") == F.col("later_start")))
        & (F.col("later_filed") > F.col("filed_date"))
    )
    change = (F.col("latest_value") - F.col("original_value")).cast("decimal(25,4)")
    return (
        cells.join(later, same_period)
        .groupBy(
            "ticker",
            "fiscal_year",
            "statement_type",
            "line_item",
            F.col("value").alias("original_value"),
            F.col("filed_date").alias("original_filed"),
        )
        .agg(
            F.min(F.when(F.col("later_value") != F.col("value"), F.col("later_filed"))).alias("first_changed"),
            F.max_by("later_value", filing_order(F.col("later_filed"), F.col("pos"))).alias("latest_value"),
        )
        .where("first_changed is not null")
        .select("*", change.alias("change"), unrounded(change, F.abs("original_value")).alias("relative_change"))
    )


def _merge_latest(maps: Column) -> Column:
    """Fold a list of maps so later entries replace earlier ones for the same key."""
    empty = F.create_map().cast("map<string,struct<value:decimal(24,4),source_tag:string>>")
    return F.aggregate(
        maps,
        empty,
        lambda acc, m: F.map_concat(F.map_filter(acc, lambda k, v: ~F.map_contains_key(m, k)), m),
    )


def line_item_value_history(
    annual: DataFrame, tag_map: DataFrame, companies: DataFrame, rules=S.FALLBACK_RULES
) -> DataFrame:
    """When each statement value became current and when it was superseded.

    The value of a cell at date D is what normalization gives when only
    datapoints filed on or before D are used.  It can only change on a filing
    date, so instead of re-running normalization per date:

    1. per cell, a running minimum of the choice order over filing dates gives
       the reported winner after each date;
    2. per company-year, the changes are folded in date order into the cell
       map (a window over that company-year's few filing dates);
    3. the fallbacks run on each dated map exactly as in normalization;
    4. per cell, consecutive dates with the same (value, source_tag) merge
       into one validity interval.
    """
    cands = line_item_candidates(annual, tag_map).where(F.col("filed_date").isNotNull())
    cands = cands.join(companies.select("ticker"), "ticker", "left_semi")
    epoch = F.lit("1970-01-01").cast("date")
    order_key = F.struct(
        F.col("priority"),
        F.coalesce(-F.datediff("period_end_date", epoch), F.lit(1 << 30)).alias("end_rank"),
        F.datediff("filed_date", epoch).alias("filed_rank"),
        F.col("pos"),
        F.struct(F.col("value").cast("decimal(24,4)").alias("value"), F.col("tag").alias("source_tag")).alias("cell"),
    )
    cell_w = (
        Window.partitionBy("ticker", "fiscal_year", "line_item")
        .orderBy("filed_date")
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    winners = (
        cands.select("ticker", "fiscal_year", "line_item", "filed_date", F.min(order_key).over(cell_w).alias("best"))
        .groupBy("ticker", "fiscal_year", "line_item", "filed_date")
        .agg(F.min("best").alias("best"))
    )
    changes = winners.groupBy("ticker", "fiscal_year", F.col("filed_date").alias("as_of")).agg(
        F.map_from_entries(F.collect_list(F.struct("line_item", F.col("best.cell")))).alias("changes")
    )
    year_w = Window.partitionBy("ticker", "fiscal_year").orderBy("as_of").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    states = changes.select(
        "ticker", "fiscal_year", "as_of", _merge_latest(F.collect_list("changes").over(year_w)).alias("cells")
    )
    dated = statement_rows(apply_fallbacks(states, rules), tag_map, rules, keys=("ticker", "fiscal_year", "as_of"))
    return _runs(dated)


def _runs(dated: DataFrame) -> DataFrame:
    cell_w = Window.partitionBy("ticker", "fiscal_year", "line_item").orderBy("as_of")
    current = F.struct("value", "source_tag")
    marked = dated.select(
        "ticker",
        "fiscal_year",
        "line_item",
        "as_of",
        "value",
        "source_tag",
        F.coalesce(~F.lag(current).over(cell_w).eqNullSafe(current), F.lit(True)).alias("starts_run"),
    ).where(F.col("starts_run"))
    bounded = marked.select(
        "ticker",
        "fiscal_year",
        "line_item",
        F.col("as_of").alias("valid_from"),
        F.lead("as_of").over(cell_w).alias("valid_to"),
        "value",
        "source_tag",
    )
    return bounded.where(F.col("value").isNotNull())
