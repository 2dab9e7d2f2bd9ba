"""Gap filling by formula, provenance, and the normalized statement rows.

Resolved cells are gathered into one map per company-year (at most one entry
per line item, so the collected list is bounded by the tag map).  The
fallback formulas are projections over that map, applied in order so a later
formula sees an earlier one's result.  The statements are then produced by
exploding the emitted items, which yields exactly one row per company, year
and item without a join against a separate grid.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake import settings as S
from ledgerlake.operators.resolve import company_years, emitted_items_array
from ledgerlake.schemas import AMOUNT


def provenance_class(source_tag: Column | str = "source_tag") -> Column:
    """'missing', 'computed' or 'direct' for a statement row."""
    tag = F.col(source_tag) if isinstance(source_tag, str) else source_tag
    return (
        F.when(tag == S.MISSING_TAG, F.lit("missing"))
        .when(tag.startswith(S.COMPUTED_PREFIX.strip()), F.lit("computed"))
        .otherwise(F.lit("direct"))
    )


def is_computed(source_tag: Column | str = "source_tag") -> Column:
    tag = F.col(source_tag) if isinstance(source_tag, str) else source_tag
    return tag.startswith(S.COMPUTED_PREFIX.strip())


def company_year_cells(resolved: DataFrame) -> DataFrame:
    """One row per company-year: ``cells`` maps line_item -> (value, source_tag),
    ``periods`` maps it to (period_start, period_end)."""

    def by_item(*fields: str) -> Column:
        return F.map_from_entries(F.collect_list(F.struct("line_item", F.struct(*fields).alias("cell"))))

    return resolved.groupBy("ticker", "fiscal_year").agg(
        by_item("value", "source_tag").alias("cells"), by_item("period_start", "period_end").alias("periods")
    )


def _fill_column(rule: S.FallbackRule) -> str:
    return f"fill_{rule.target}"


def apply_fallbacks(frame: DataFrame, rules=S.FALLBACK_RULES) -> DataFrame:
    """Add one ``fill_<target>`` struct per rule to a frame holding ``cells``.

    The struct is (value, source_tag, operands, chained): the reported cell
    when there is one, else the formula's result when every operand is
    known, else NULL.  A reported value, even 0, is never replaced.
    """
    current: dict[str, Column] = {}

    def cell(item: str) -> Column:
        return current.get(item, F.col("cells")[item])

    computed_items: set[str] = set()
    out = frame
    for rule in rules:
        operands = [cell(item)["value"] for item in rule.operands]
        total = reduce(
            lambda acc, term: acc + term if acc is not None else term,
            [op if sign > 0 else -op for op, (_, sign) in zip(operands, rule.terms)],
        )
        # The first operand enters with its sign as written (always + here).
        known = reduce(lambda a, b: a & b, [op.isNotNull() for op in operands])
        chained = reduce(
            lambda a, b: a | b,
            [
                F.coalesce(is_computed(cell(item)["source_tag"]), F.lit(False))
                if item in computed_items
                else F.lit(False)
                for item in rule.operands
            ],
        )
        reported = F.col("cells")[rule.target]
        filled = (
            F.when(
                reported.isNotNull(),
                F.struct(
                    reported["value"].alias("value"),
                    reported["source_tag"].alias("source_tag"),
                    F.lit(None).cast("array<decimal(24,4)>").alias("operands"),
                    F.lit(False).alias("chained"),
                ),
            )
            .when(
                known,
                F.struct(
                    total.cast(AMOUNT).alias("value"),
                    F.lit(rule.source_tag).alias("source_tag"),
                    F.array(*[op.cast(AMOUNT) for op in operands]).alias("operands"),
                    chained.alias("chained"),
                ),
            )
        )
        out = out.withColumn(_fill_column(rule), filled)
        current[rule.target] = F.col(_fill_column(rule))
        computed_items.add(rule.target)
    return out


def normalize_statements(
    resolved: DataFrame,
    companies: DataFrame,
    tag_map: DataFrame,
    first_year: int = S.FIRST_FISCAL_YEAR,
    last_year: int = S.LAST_FISCAL_YEAR,
    rules=S.FALLBACK_RULES,
) -> DataFrame:
    """One row per company, fiscal year and emitted line item, with provenance.

    ``companies`` holds the tickers to emit (one row each); ``resolved`` is
    ``resolve_line_items`` output, helper items included.
    """
    return statement_rows(filled_company_years(resolved, companies, first_year, last_year, rules), tag_map, rules)


def filled_company_years(
    resolved: DataFrame,
    companies: DataFrame,
    first_year: int = S.FIRST_FISCAL_YEAR,
    last_year: int = S.LAST_FISCAL_YEAR,
    rules=S.FALLBACK_RULES,
) -> DataFrame:
    """Company-year grid with the resolved cells and the fallback results."""
    in_scope = resolved.where(F.col("fiscal_year").between(first_year, last_year))
    grid = company_years(companies.select("ticker"), first_year, last_year)
    frame = grid.join(company_year_cells(in_scope), ["ticker", "fiscal_year"], "left")
    return apply_fallbacks(frame, rules)


def statement_rows(
    filled: DataFrame, tag_map: DataFrame, rules=S.FALLBACK_RULES, keys=("ticker", "fiscal_year")
) -> DataFrame:
    """Explode a filled company-year frame into one row per emitted line item."""
    items = filled.select(
        *keys,
        "cells",
        *[_fill_column(r) for r in rules],
        F.explode(emitted_items_array(tag_map)).alias("item"),
    )
    line_item = F.col("item.line_item")
    cell = F.col("cells")[line_item]
    for rule in rules:
        fill = F.col(_fill_column(rule))
        filled_cell = F.struct(fill["value"].alias("value"), fill["source_tag"].alias("source_tag"))
        cell = F.when(line_item == rule.target, filled_cell).otherwise(cell)
    return items.select(
        *keys,
        F.col("item.statement_type").alias("statement_type"),
        line_item.alias("line_item"),
        cell["value"].cast(AMOUNT).alias("value"),
        F.coalesce(cell["source_tag"], F.lit(S.MISSING_TAG)).alias("source_tag"),
    )


def fallback_values(filled: DataFrame, rules=S.FALLBACK_RULES) -> DataFrame:
    """The values filled by formula, with their operands and whether they chain.

    One pass: the rules' fill columns are exploded side by side instead of
    reading the filled frame once per rule.
    """
    fills = F.array(
        *[
            F.struct(F.lit(rule.target).alias("line_item"), F.col(_fill_column(rule)).alias("fill"))
            for rule in rules
        ]
    )
    stacked = filled.select("ticker", "fiscal_year", F.inline(fills))
    computed = stacked.where(is_computed(F.col("fill.source_tag")))
    return computed.select(
        "ticker",
        "fiscal_year",
        "line_item",
        F.col("fill.value").alias("value"),
        F.col("fill.source_tag").alias("source_tag"),
        F.col("fill.operands")[0].alias("operand_1"),
        F.col("fill.operands")[1].alias("operand_2"),
        F.try_element_at(F.col("fill.operands"), F.lit(3)).alias("operand_3"),
        F.col("fill.chained").alias("chained"),
    )
