"""Shared metric views: each metric is defined once and reused by reports.

All inputs here are company-year sized (a few rows per company), so the
per-company and per-peer-group windows are small; the heavy lifting happened
when the fact table was built.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.functions import metrics as M

FINANCIAL_ITEMS = (
    "total_revenue",
    "net_income",
    "gross_profit",
    "cost_of_revenue",
    "operating_income",
    "research_and_development_expense",
    "sga_expense",
    "operating_cash_flow",
    "capital_expenditures",
)

VIEW_NAMES = ("company_year_financials", "company_year_metrics", "subsector_medians", "peer_comparison")


def pivot_items(fact: DataFrame, items, filter_items: bool = True) -> DataFrame:
    """Long-to-wide: one row per ticker and fiscal year, one column per item.

    With ``filter_items`` only rows of the wanted items are read (the filter
    reaches the Parquet scan); without it every company-year appears, even
    one holding none of the items.  Conditional ``max`` keeps it to a single
    hash aggregate and one shuffle.
    """
    source = fact.where(F.col("line_item").isin(list(items))) if filter_items else fact
    return source.groupBy("ticker", "fiscal_year").agg(
        *[F.max(F.when(F.col("line_item") == i, F.col("value"))).alias(i) for i in items]
    )


def company_year_financials(fact: DataFrame) -> DataFrame:
    """Wide view of nine income and cash-flow amounts per company-year."""
    return pivot_items(fact, FINANCIAL_ITEMS, filter_items=False)


def company_year_metrics(financials: DataFrame, companies: DataFrame) -> DataFrame:
    """Unrounded margins, free cash flow, growth and observed-span growth rate."""
    by_year = Window.partitionBy("ticker").orderBy("fiscal_year")
    whole = by_year.rangeBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    base = financials.join(companies.select("ticker", "company_name", "subsector"), "ticker")
    prev_rev = F.lag("total_revenue").over(by_year)
    prev_ni = F.lag("net_income").over(by_year)
    return base.select(
        "ticker",
        "fiscal_year",
        *FINANCIAL_ITEMS,
        "company_name",
        "subsector",
        M.unrounded("gross_profit", "total_revenue").alias("gross_margin"),
        M.unrounded("net_income", "total_revenue").alias("net_margin"),
        M.free_cash_flow().alias("free_cash_flow"),
        M.unrounded(M.free_cash_flow(), "total_revenue").alias("fcf_margin"),
        M.unrounded("operating_cash_flow", "net_income").alias("cash_flow_quality_ratio"),
        M.growth(F.col("total_revenue"), prev_rev).alias("revenue_yoy_growth"),
        M.growth(F.col("net_income"), prev_ni).alias("net_income_yoy_growth"),
        M.observed_span_cagr(
            F.first_value("total_revenue").over(whole),
            F.last_value("total_revenue").over(whole),
            F.min("fiscal_year").over(whole),
            F.max("fiscal_year").over(whole),
        ).alias("revenue_cagr_5yr"),
    )


def subsector_medians(metrics: DataFrame) -> DataFrame:
    """Per subsector and year: median margins and the number of companies."""
    return metrics.groupBy("subsector", "fiscal_year").agg(
        M.interpolated_median("gross_margin").alias("median_gross_margin"),
        M.interpolated_median("net_margin").alias("median_net_margin"),
        F.count_distinct("ticker").alias("subsector_company_count"),
    )


def peer_rank(margin_col: str = "gross_margin"):
    """Ascending percent rank within subsector and year.  NULL margins sort last
    and still count in the denominator; their own rank is blanked."""
    w = Window.partitionBy("subsector", "fiscal_year").orderBy(F.col(margin_col).asc_nulls_last())
    return F.when(F.col(margin_col).isNotNull(), F.percent_rank().over(w))


def peer_comparison(metrics: DataFrame) -> DataFrame:
    """Peer ranking columns plus peer-group size and whether comparison is meaningful.

    Medians and size are window aggregates, so the company-years behind
    ``metrics`` are built once and not again for a join with their medians.
    """
    peers = Window.partitionBy("subsector", "fiscal_year")
    compared = metrics.select(
        "*",
        M.interpolated_median("gross_margin").over(peers).alias("median_gross_margin"),
        M.interpolated_median("net_margin").over(peers).alias("median_net_margin"),
        F.count("ticker").over(peers).alias("subsector_company_count"),
    )
    return compared.select(
        "ticker",
        "company_name",
        "subsector",
        "fiscal_year",
        M.rounded_ratio("gross_profit", "total_revenue").alias("gross_margin"),
        M.rounded("median_gross_margin").alias("subsector_median_gross_margin"),
        M.rounded(F.col("gross_margin") - F.col("median_gross_margin")).alias(
            "gross_margin_variance_vs_subsector"
        ),
        M.rounded(peer_rank()).alias("gross_margin_percentile_in_subsector"),
        M.rounded_ratio("net_income", "total_revenue").alias("net_margin"),
        M.rounded("median_net_margin").alias("subsector_median_net_margin"),
        "subsector_company_count",
        (F.col("subsector_company_count") > 1).alias("peer_comparison_available"),
    )


def semantic_views(fact: DataFrame, companies: DataFrame) -> dict[str, DataFrame]:
    financials = company_year_financials(fact)
    metrics = company_year_metrics(financials, companies)
    return {
        "company_year_financials": financials,
        "company_year_metrics": metrics,
        "subsector_medians": subsector_medians(metrics),
        "peer_comparison": peer_comparison(metrics),
    }


def publish_semantic_views(spark: SparkSession, fact: DataFrame, companies: DataFrame) -> DataFrame:
    """Register the four views by name (replacing earlier ones) and report row counts.

    Views are definitions over the given tables, so publishing copies no data.
    """
    for name, df in semantic_views(fact, companies).items():
        df.createOrReplaceTempView(name)
    counts = [spark.table(name).select(F.lit(name).alias("view_name"), F.count(F.lit(1)).alias("row_count")) for name in VIEW_NAMES]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
