"""Annual values over other periods: quarters of a fiscal year and calendar years."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake import settings as S
from ledgerlake.functions.dates import parse_date
from ledgerlake.operators.history import filing_order
from ledgerlake.schemas import AMOUNT

CELL = ("ticker", "fiscal_year", "line_item")
UNDATED = 1 << 62  # filing order of datapoints without a readable filing date: after all others


def interim_predicate() -> Column:
    """Row filter of datapoints that can tell a quarter's value (pushed to the scan)."""
    return (
        (F.col("taxonomy") == S.GAAP_TAXONOMY)
        & F.col("unit").isin(*S.REPORTING_UNITS)
        & F.col("form").isin(*S.QUARTERLY_FORMS)
        & F.col("value").isNotNull()
    )


def quarterly_statements(cells: DataFrame, interim: DataFrame) -> DataFrame:
    """Each annual income and cash-flow value in four quarters.

    ``cells`` are reported values with tag and period, ``interim`` the landed
    rows of ``interim_predicate``.  A quarter's own three-month value comes
    first; otherwise it is the difference of year-to-date values, or what is
    left after the three-month values of the earlier quarters.

    Cells meet the datapoints of their tag by the calendar year in which these
    end, so a company's whole history of a tag never sits in one group.
    """
    years = F.explode(F.sequence(F.year("first_day"), F.year("last_day")))
    annual = (
        cells.where("period_start is not null")
        .select(
            *CELL,
            F.col("value").alias("annual_value"),
            F.col("source_tag").alias("tag"),
            F.col("period_start").alias("first_day"),
            F.col("period_end").alias("last_day"),
        )
        .withColumn("end_year", years)
    )
    points = interim.select(
        F.col("ticker").alias("point_ticker"),
        F.col("tag").alias("point_tag"),
        "value",
        parse_date("period_start").alias("start"),
        parse_date("period_end").alias("end"),
        F.coalesce(filing_order(parse_date("filed"), F.col("pos")), F.lit(UNDATED) + F.col("pos")).alias("order"),
    )
    within = (
        (F.col("ticker") == F.col("point_ticker"))
        & (F.col("tag") == F.col("point_tag"))
        & (F.col("end_year") == F.year("end"))
        & (F.col("start") >= F.col("first_day"))
        & (F.col("end") <= F.col("last_day"))
    )
    quarter = F.round(F.datediff("end", "first_day") / S.QUARTER_DAYS)
    three_months = F.datediff("end", "start").between(S.MIN_THREE_MONTH_DAYS, S.MAX_THREE_MONTH_DAYS)
    to_date = F.col("start") == F.col("first_day")

    def first_filed(kind: Column, number: int) -> Column:
        return F.min_by("value", F.when(kind & (quarter == number), F.col("order")))

    found = (
        annual.join(points, within, "left")
        .groupBy(*CELL)
        .agg(
            F.first("annual_value").alias("annual_value"),
            *[first_filed(three_months, n).alias(f"own_{n}") for n in (1, 2, 3, 4)],
            *[first_filed(to_date, n).alias(f"to_date_{n}") for n in (1, 2, 3)],
        )
    )
    return found.select(*CELL, F.inline(F.array(*map(_quarter, (1, 2, 3, 4)))))


def _quarter(number: int) -> Column:
    """(quarter, value, provenance) from a cell's three-month and year-to-date values."""
    own, zero = F.col(f"own_{number}"), F.lit(0).cast(AMOUNT)
    to_date = F.col("annual_value" if number == 4 else f"to_date_{number}")
    earlier = sum((F.col(f"own_{n}") for n in range(1, number)), zero)
    before = earlier if number == 1 else F.coalesce(F.col(f"to_date_{number - 1}"), earlier)
    value = F.coalesce(own, (to_date - before).cast(AMOUNT))
    provenance = F.when(own.isNotNull(), "reported").when(value.isNotNull(), "computed").otherwise("missing")
    return F.struct(F.lit(number).alias("quarter"), value.alias("value"), provenance.alias("provenance"))


def _period_of(line_item: Column, rules) -> Column:
    """A value's period: its own, or that of the first operand of its formula."""
    first_operand = {rule.target: rule.operands[0] for rule in rules}
    period = F.col("periods")[line_item]
    for target in first_operand:
        chain = [target]
        while chain[-1] in first_operand:
            chain.append(first_operand[chain[-1]])
        inherited = F.coalesce(*[F.col("periods")[item] for item in chain])
        period = F.when(line_item == target, inherited).otherwise(period)
    return period


def calendar_year_financials(
    statements: DataFrame, tag_map: DataFrame, rules=S.FALLBACK_RULES, min_days: int = S.MIN_FULL_YEAR_DAYS
) -> DataFrame:
    """Income and cash-flow amounts by calendar year instead of fiscal year.

    ``statements`` carry ``periods``, the company-year's periods by line item.
    A value is spread evenly over the days of its period; where periods
    overlap, the earliest fiscal year's value counts.  Work is done on whole
    stretches of days between period and year bounds, a handful for each
    company and item, never day by day.
    """
    durations = F.broadcast(tag_map.where("fact_type = 'duration'").select("line_item").distinct())
    valued = (
        statements.where("value is not null")
        .join(durations, "line_item", "left_semi")
        .select(*CELL, F.col("value").cast("double").alias("value"), _period_of(F.col("line_item"), rules).alias("period"))
        .where("period.period_start is not null and period.period_end is not null")
    )
    span = F.struct(
        "fiscal_year",
        F.col("period.period_start").alias("first"),
        F.date_add("period.period_end", 1).alias("next"),
        "value",
    )
    new_years = F.transform(
        F.sequence(F.year(F.array_min("spans.first")), F.year(F.array_max("spans.next"))),
        lambda year: F.make_date(year, F.lit(1), F.lit(1)),
    )
    bounds = F.array_sort(F.array_distinct(F.concat("spans.first", "spans.next", new_years)))
    stretches = (
        valued.groupBy("ticker", "line_item")
        .agg(F.array_sort(F.collect_list(span)).alias("spans"))
        .withColumn("bounds", bounds)
        .select(
            "ticker",
            "line_item",
            "spans",
            F.inline(F.arrays_zip(F.col("bounds").alias("since"), F.slice("bounds", 2, F.size("bounds")).alias("until"))),
        )
        .where("until is not null")
    )
    covering = F.filter("spans", lambda s: (s["first"] <= F.col("since")) & (s["next"] >= F.col("until")))
    days = F.datediff("until", "since")
    source = F.col("source")
    year_days = F.dayofyear(F.make_date("calendar_year", F.lit(12), F.lit(31)))
    return (
        stretches.withColumn("source", F.get(covering, F.lit(0)))
        .where("source is not null")
        .groupBy("ticker", F.year("since").alias("calendar_year"), "line_item")
        .agg(
            F.sum(source["value"] * (days / F.datediff(source["next"], source["first"]))).alias("covered"),
            F.sum(days).cast("int").alias("covered_days"),
        )
        .where(F.col("covered_days") >= min_days)
        .select(
            "ticker",
            "calendar_year",
            "line_item",
            (F.col("covered") * (year_days / F.col("covered_days"))).alias("amount"),
            "covered_days",
        )
    )


def trailing_twelve_months(
    points: DataFrame, tag_map: DataFrame, max_interim_days: int = S.MIN_FULL_YEAR_DAYS, most_apart: int = 7
) -> DataFrame:
    """Amounts over the twelve months up to each interim report.

    The last annual value, plus the year to date, less the year to date a year
    before.  ``points`` are landed us-gaap amounts with a value.  Joins run over one
    company's tag and the day on which periods meet, never over its whole history.
    """
    items = tag_map.where("emit and fact_type = 'duration'").select("tag", "line_item", "priority")
    start, end, filed = parse_date("period_start"), parse_date("period_end"), parse_date("filed")
    first = F.struct(filed.isNull().alias("undated"), filed.alias("filed"), "pos")
    dated = points.join(F.broadcast(items.select("tag").distinct()), "tag", "left_semi").select(
        "ticker", "tag", "form", "value", start.alias("start"), end.alias("end"), F.datediff(end, start).alias("days"), first.alias("first")
    )
    interim = (
        dated.where((F.col("form") == "10-Q") & (F.col("days") < max_interim_days))
        .groupBy("ticker", "tag", "start", "end", "days")
        .agg(F.min(F.struct("first", "value")).alias("chosen"))
    )
    annual = (
        dated.where((F.col("form") == S.ANNUAL_FORM) & F.col("days").between(S.MIN_FULL_YEAR_DAYS, S.MAX_FULL_YEAR_DAYS))
        .groupBy("ticker", "tag", "end")
        .agg(F.min(F.struct("first", "value", "start")).alias("chosen"))
        .select("ticker", "tag", F.date_add("end", 1).alias("start"), F.col("chosen.value").alias("annual"), F.col("chosen.start").alias("year_start"))
    )
    to_date = (
        interim.join(annual, ["ticker", "tag", "start"])
        .groupBy("ticker", "tag", "end")
        .agg(F.min(F.struct("chosen", "days", "annual", "year_start")).alias("latest"))
        .select("ticker", "tag", "end", "latest.*")
    )
    earlier = interim.select("ticker", "tag", F.col("start").alias("year_start"), F.col("days").alias("earlier_days"), F.col("chosen").alias("earlier"))
    whole = (
        to_date.join(earlier, ["ticker", "tag", "year_start"])
        .where(F.abs(F.col("days") - F.col("earlier_days")) <= most_apart)
        .groupBy("ticker", "tag", "end", "annual", F.col("chosen.value").alias("year_to_date"))
        .agg(F.min("earlier")["value"].alias("prior_year_to_date"))
    )
    amount = (F.col("annual") + F.col("year_to_date") - F.col("prior_year_to_date")).cast("decimal(26,4)")
    value = F.struct("priority", F.col("tag").alias("source_tag"), "annual", "year_to_date", "prior_year_to_date", amount.alias("amount"))
    best = whole.join(F.broadcast(items), "tag").groupBy("ticker", "line_item", F.col("end").alias("period_end")).agg(F.min(value).alias("v"))
    return best.select(
        "ticker", "line_item", "period_end", "v.source_tag", "v.annual", "v.year_to_date", "v.prior_year_to_date", "v.amount"
    )
