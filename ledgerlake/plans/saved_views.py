"""The shared metric views saved in a catalog schema, and their data dictionary.

Views that outlast a session are SQL text over stored tables, so the metric
definitions of ``plans.semantic`` are written here a second time; the tests
hold both against each other.  The views name the folder of a load and hold no
data: each load turns them to its own folder once it has succeeded.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.plans.semantic import FINANCIAL_ITEMS, VIEW_NAMES
from ledgerlake.plans.warehouse import current_load, table_path


def _ratio(numerator: str, denominator: str) -> str:
    return f"try_divide(CAST({numerator} AS DOUBLE), CAST({denominator} AS DOUBLE))"


def _rounded_ratio(numerator: str, denominator: str) -> str:
    """Four places, halves away from zero, decided by the remainder of the division."""
    divisor = f"nullif(abs({denominator}), CAST(0 AS DECIMAL(24,4)))"
    scaled = f"(abs({numerator}) * 10000)"
    rest = f"({scaled} % {divisor})"
    steps = f"(({scaled} - {rest}) / {divisor} + CASE WHEN {rest} >= {divisor} - {rest} THEN 1 ELSE 0 END)"
    return f"CAST(CASE WHEN ({numerator} < 0) = ({denominator} < 0) THEN {steps} ELSE -{steps} END AS DOUBLE) / 10000D"


COMPANY_YEAR_FINANCIALS = f"""
SELECT ticker, fiscal_year,
  {", ".join(f"max(value) FILTER (WHERE line_item = '{item}') AS {item}" for item in FINANCIAL_ITEMS)}
FROM {{fact}}
GROUP BY ticker, fiscal_year
"""

COMPANY_YEAR_METRICS = f"""
WITH years AS (
  SELECT f.*, c.company_name, c.subsector,
    CAST(operating_cash_flow - capital_expenditures AS DECIMAL(24,4)) AS free_cash_flow,
    lag(total_revenue) OVER by_year AS revenue_before,
    lag(net_income) OVER by_year AS income_before,
    nullif(first_value(total_revenue) OVER history, 0) AS first_revenue,
    nullif(last_value(total_revenue) OVER history, 0) AS last_revenue,
    nullif(max(fiscal_year) OVER history - min(fiscal_year) OVER history, 0) AS years_between
  FROM {{schema}}.company_year_financials f JOIN {{companies}} c USING (ticker)
  WINDOW by_year AS (PARTITION BY ticker ORDER BY fiscal_year),
    history AS (PARTITION BY ticker ORDER BY fiscal_year RANGE BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
)
SELECT ticker, fiscal_year, {", ".join(FINANCIAL_ITEMS)}, company_name, subsector,
  {_ratio("gross_profit", "total_revenue")} AS gross_margin,
  {_ratio("net_income", "total_revenue")} AS net_margin,
  free_cash_flow,
  {_ratio("free_cash_flow", "total_revenue")} AS fcf_margin,
  {_ratio("operating_cash_flow", "net_income")} AS cash_flow_quality_ratio,
  {_ratio("(total_revenue - revenue_before)", "revenue_before")} AS revenue_yoy_growth,
  {_ratio("(net_income - income_before)", "income_before")} AS net_income_yoy_growth,
  CASE WHEN {_ratio("last_revenue", "first_revenue")} >= 0
    THEN power({_ratio("last_revenue", "first_revenue")}, 1D / years_between) END - 1D AS revenue_cagr_5yr
FROM years
"""

SUBSECTOR_MEDIANS = """
SELECT subsector, fiscal_year,
  percentile(gross_margin, 0.5) AS median_gross_margin,
  percentile(net_margin, 0.5) AS median_net_margin,
  count(DISTINCT ticker) AS subsector_company_count
FROM {schema}.company_year_metrics
GROUP BY subsector, fiscal_year
"""

PEER_COMPARISON = f"""
SELECT ticker, company_name, subsector, fiscal_year,
  {_rounded_ratio("gross_profit", "total_revenue")} AS gross_margin,
  round(median_gross_margin, 4) AS subsector_median_gross_margin,
  round(m.gross_margin - median_gross_margin, 4) AS gross_margin_variance_vs_subsector,
  CASE WHEN m.gross_margin IS NOT NULL THEN round(percent_rank() OVER (
    PARTITION BY subsector, fiscal_year ORDER BY m.gross_margin ASC NULLS LAST), 4) END AS gross_margin_percentile_in_subsector,
  {_rounded_ratio("net_income", "total_revenue")} AS net_margin,
  round(median_net_margin, 4) AS subsector_median_net_margin,
  subsector_company_count,
  subsector_company_count > 1 AS peer_comparison_available
FROM {{schema}}.company_year_metrics m JOIN {{schema}}.subsector_medians USING (subsector, fiscal_year)
"""

# In this order, since later views read earlier ones.
DEFINITIONS = dict(
    zip(VIEW_NAMES, (COMPANY_YEAR_FINANCIALS, COMPANY_YEAR_METRICS, SUBSECTOR_MEDIANS, PEER_COMPARISON), strict=True)
)


def save_views(spark: SparkSession, target: str, schema: str = "semantic") -> None:
    """Save the views over the newest load of the warehouse ``target``, replacing earlier ones.

    They last as long as the session's catalog; give it a metastore to find
    them in later sessions.
    """
    load = current_load(spark, target)
    sources = {
        "schema": schema,
        "fact": f"parquet.`{table_path(load, 'fact_financials')}`",
        "companies": f"parquet.`{table_path(load, 'dim_company')}`",
    }
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}")
    for name, definition in DEFINITIONS.items():
        spark.sql(f"CREATE OR REPLACE VIEW {schema}.{name} AS {definition.format(**sources)}")


def follow_load(spark: SparkSession, target: str, schema: str = "semantic") -> None:
    """Turn saved views to the warehouse of a new load; without saved views nothing happens."""
    if spark.catalog.tableExists(f"{schema}.{VIEW_NAMES[0]}"):
        save_views(spark, target, schema)


def data_dictionary(spark: SparkSession, schema: str = "semantic") -> DataFrame:
    """One row for each column of the saved views: place, type, rows and NULLs."""
    return reduce(DataFrame.unionByName, [_columns_of(name, spark.table(f"{schema}.{name}")) for name in VIEW_NAMES])


def _columns_of(name: str, view: DataFrame) -> DataFrame:
    rows = F.count(F.lit(1))
    columns = [
        F.struct(
            F.lit(name).alias("view_name"),
            F.lit(field.name).alias("column_name"),
            F.lit(position).alias("position"),
            F.lit(field.dataType.simpleString()).alias("data_type"),
            rows.alias("row_count"),
            (rows - F.count(field.name)).alias("null_count"),
        )
        for position, field in enumerate(view.schema, 1)
    ]
    return view.agg(F.array(*columns).alias("columns")).select(F.inline("columns"))
