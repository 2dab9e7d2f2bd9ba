"""Run summaries, gap lists and the warehouse's key and column checks.

The checks return offending rows instead of raising, so a run can report
every problem at once and decide what blocks a load.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake import settings as S
from ledgerlake.operators.derive import is_computed, provenance_class
from ledgerlake.schemas import AMOUNT


def _key_text(columns) -> Column:
    return F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns])


def check_primary_keys(tables: dict[str, DataFrame], rules=S.WAREHOUSE_RULES) -> DataFrame:
    """Key values that repeat or have a NULL part, per table.

    Keys are spread over a fixed number of tasks before they are counted.  Left to
    their size, which is small once compressed, a few tasks would hold them all.
    """
    parts = []
    for name, df in tables.items():
        key = rules[name].key
        tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        counted = df.select(*key).repartition(tasks, *key).groupBy(*key).agg(F.count(F.lit(1)).alias("occurrences"))
        has_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in key])
        parts.append(
            counted.where((F.col("occurrences") > 1) | has_null).select(
                F.lit(name).alias("table_name"),
                _key_text(key).alias("key_value"),
                "occurrences",
            )
        )
    return reduce(DataFrame.unionByName, parts)


def check_foreign_keys(fact: DataFrame, companies: DataFrame, items: DataFrame) -> DataFrame:
    """Fact rows whose ticker or line item has no dimension row."""
    cols = ("ticker", "fiscal_year", "line_item")
    no_company = fact.join(companies.select("ticker"), "ticker", "left_anti").select(
        *cols, F.lit("ticker").alias("missing")
    )
    no_item = fact.join(items.select("line_item"), "line_item", "left_anti").select(
        *cols, F.lit("line_item").alias("missing")
    )
    return no_company.unionByName(no_item)


def check_column_constraints(tables: dict[str, DataFrame], rules=S.WAREHOUSE_RULES) -> DataFrame:
    """One row per broken column rule per row (one scan per table)."""
    parts = []
    for name, df in tables.items():
        r = rules[name]
        checks = []
        for c in r.not_null:
            checks.append(F.when(F.col(c).isNull(), F.struct(F.lit(c).alias("column_name"), F.lit("not_null").alias("rule"))))
        for c, n in r.max_length.items():
            checks.append(F.when(F.char_length(F.col(c)) > n, F.struct(F.lit(c).alias("column_name"), F.lit("max_length").alias("rule"))))
        for c, (lo, hi) in r.value_range.items():
            checks.append(F.when(~F.col(c).between(lo, hi), F.struct(F.lit(c).alias("column_name"), F.lit("range").alias("rule"))))
        for c, allowed in r.allowed_values.items():
            checks.append(F.when(~F.col(c).isin(list(allowed)), F.struct(F.lit(c).alias("column_name"), F.lit("allowed_values").alias("rule"))))
        broken = df.select(_key_text(r.key).alias("row_key"), F.explode(F.array_compact(F.array(*checks))).alias("b"))
        parts.append(broken.select(F.lit(name).alias("table_name"), "row_key", "b.column_name", "b.rule"))
    return reduce(DataFrame.unionByName, parts)


def reconcile_load(rows_read: DataFrame, rows_stored: DataFrame) -> DataFrame:
    """Rows read versus rows stored; a mismatch is reported, not raised."""
    stored = rows_stored.select(F.count(F.lit(1))).scalar()
    return rows_read.agg(F.count(F.lit(1)).alias("rows_read")).select(
        "rows_read",
        stored.alias("rows_stored"),
        (F.col("rows_read") == stored).alias("matches"),
    )


def gap_report(rows: DataFrame) -> DataFrame:
    """Every company, year, statement and line item left without a value."""
    return rows.where(F.col("source_tag") == S.MISSING_TAG).select(
        "ticker", "fiscal_year", "statement_type", "line_item"
    )


def skipped_companies(registry: DataFrame, tickers_with_data: DataFrame) -> DataFrame:
    """Registered companies with no usable document and no landed datapoints."""
    return registry.join(tickers_with_data, "ticker", "left_anti").select(
        "ticker", "company_name", "cik", "subsector"
    )


def normalization_summary(
    rows: DataFrame,
    registry: DataFrame,
    skipped: DataFrame,
    first_year: int = S.FIRST_FISCAL_YEAR,
    last_year: int = S.LAST_FISCAL_YEAR,
) -> DataFrame:
    """One-row summary: companies, values attempted, direct, by formula, missing."""
    companies = registry.select(F.count(F.lit(1))).scalar()
    skipped_list = skipped.select(F.sort_array(F.collect_list("ticker"))).scalar()
    counts = rows.agg(
        F.count(F.lit(1)).alias("total_values_attempted"),
        F.count_if(is_computed()).alias("resolved_via_fallback"),
        F.count_if(F.col("source_tag") == S.MISSING_TAG).alias("missing"),
    )
    rate = F.when(
        F.col("total_values_attempted") > 0,
        F.bround(
            (F.col("missing") * 100).cast("decimal(38,0)") / F.col("total_values_attempted").cast("decimal(38,0)"),
            1,
        ),
    ).otherwise(F.lit(0))
    return counts.select(
        F.struct(F.lit(first_year).alias("start"), F.lit(last_year).alias("end")).alias("fiscal_years"),
        companies.alias("total_companies"),
        F.coalesce(skipped_list, F.array().cast("array<string>")).alias("companies_skipped"),
        "total_values_attempted",
        (F.col("total_values_attempted") - F.col("resolved_via_fallback") - F.col("missing")).alias(
            "resolved_directly"
        ),
        "resolved_via_fallback",
        "missing",
        rate.cast("double").alias("missing_rate_pct"),
    )


def provenance_breakdown(rows: DataFrame) -> DataFrame:
    """Rows and companies per statement, line item and provenance class."""
    return (
        rows.withColumn("provenance", provenance_class())
        .groupBy("statement_type", "line_item", "provenance")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("ticker").alias("companies"))
    )


def company_coverage(rows: DataFrame) -> DataFrame:
    """Per company: values by provenance class, missing rate and years with data."""
    cls = provenance_class()
    return rows.groupBy("ticker").agg(
        F.count_if(cls == "direct").alias("direct"),
        F.count_if(cls == "computed").alias("computed"),
        F.count_if(cls == "missing").alias("missing"),
        (F.count_if(cls == "missing") / F.count(F.lit(1))).alias("missing_rate"),
        F.count_distinct(F.when(F.col("value").isNotNull(), F.col("fiscal_year"))).alias(
            "years_with_any_value"
        ),
    )


def statement_wide(rows: DataFrame) -> DataFrame:
    """All line items of a company-year as one map, with provenance counts."""
    return rows.groupBy("ticker", "fiscal_year").agg(
        F.map_from_entries(F.collect_list(F.struct("line_item", "value"))).alias("values"),
        F.count_if(is_computed()).cast("int").alias("computed_items"),
        F.count_if(F.col("source_tag") == S.MISSING_TAG).cast("int").alias("missing_items"),
    )


def _pivot(rows: DataFrame, items, with_tags=()) -> DataFrame:
    aggs = [F.max(F.when(F.col("line_item") == i, F.col("value"))).alias(i) for i in items]
    aggs += [
        F.max(F.when(F.col("line_item") == i, F.col("source_tag"))).alias(f"{i}_source")
        for i in with_tags
    ]
    return rows.where(F.col("line_item").isin(list(items))).groupBy("ticker", "fiscal_year").agg(*aggs)


def balance_sheet_identity_check(rows: DataFrame) -> DataFrame:
    """Assets against liabilities plus equity where all three are known."""
    wide = _pivot(rows, ("total_assets", "total_liabilities", "total_equity"), with_tags=("total_liabilities",))
    known = wide.where(
        F.col("total_assets").isNotNull() & F.col("total_liabilities").isNotNull() & F.col("total_equity").isNotNull()
    )
    gap = (F.col("total_assets") - F.col("total_liabilities") - F.col("total_equity")).cast("decimal(26,4)")
    return known.select(
        "ticker",
        "fiscal_year",
        "total_assets",
        "total_liabilities",
        "total_equity",
        gap.alias("gap"),
        F.try_divide(F.abs(gap).cast("double"), F.abs(F.col("total_assets")).cast("double")).alias("relative_gap"),
        is_computed(F.col("total_liabilities_source")).alias("liabilities_computed"),
    )


def gross_profit_consistency(resolved: DataFrame) -> DataFrame:
    """Reported gross profit against revenue minus cost, where all are reported."""
    wide = _pivot(resolved, ("gross_profit", "total_revenue", "cost_of_revenue"))
    known = wide.where(
        F.col("gross_profit").isNotNull() & F.col("total_revenue").isNotNull() & F.col("cost_of_revenue").isNotNull()
    )
    implied = (F.col("total_revenue") - F.col("cost_of_revenue")).cast("decimal(25,4)")
    diff = (F.col("gross_profit") - implied).cast("decimal(26,4)")
    return known.select(
        "ticker",
        "fiscal_year",
        F.col("gross_profit").cast(AMOUNT).alias("gross_profit"),
        implied.alias("implied"),
        diff.alias("difference"),
        F.try_divide(F.abs(diff).cast("double"), F.abs(F.col("total_revenue")).cast("double")).alias(
            "relative_difference"
        ),
    )
