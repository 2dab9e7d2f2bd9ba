"""Defaults of a normalization run, kept as data so callers can override them."""

from __future__ import annotations

from dataclasses import dataclass

# Fiscal-year scope of the standard run (inclusive).
FIRST_FISCAL_YEAR = 2019
LAST_FISCAL_YEAR = 2023

# Scope used when a long history is wanted instead of the standard five years.
FULL_HISTORY_FIRST_YEAR = 2009
FULL_HISTORY_LAST_YEAR = 2024

# Which datapoints may feed an annual value.
GAAP_TAXONOMY = "us-gaap"
REPORTING_UNITS = ("USD",)
ANNUAL_FORM = "10-K"
AMENDED_ANNUAL_FORM = "10-K/A"

# A duration counts as a full fiscal year when its span in days lies in this
# inclusive range (covers 52/53-week years).
MIN_FULL_YEAR_DAYS = 330
MAX_FULL_YEAR_DAYS = 380

# Interim reports: forms that report quarters, the length of a quarter and the
# spans in days that count as three months.
QUARTERLY_FORMS = ("10-Q", "10-K")
QUARTER_DAYS = 91
MIN_THREE_MONTH_DAYS = 80
MAX_THREE_MONTH_DAYS = 100

# Provenance markers written to source_tag.
MISSING_TAG = "MISSING"
COMPUTED_PREFIX = "COMPUTED: "

STATEMENT_TYPES = ("income_statement", "balance_sheet", "cash_flow_statement")

# Measures that some reports need beside the statements: name, tag, unit, fact type.
STOCK_COMPENSATION = ("stock_compensation", "ShareBasedCompensation", "USD", "duration")
LEASE_LIABILITY = ("lease_liability", "OperatingLeaseLiabilityNoncurrent", "USD", "instant")
DILUTED_SHARES = ("diluted_shares", "WeightedAverageNumberOfDilutedSharesOutstanding", "shares", "duration")
PER_SHARE_UNIT = "USD/shares"

# Suffix of a company-facts document file name; the ticker is the text before it.
COMPANYFACTS_SUFFIX = "_companyfacts.json"


@dataclass(frozen=True)
class FallbackRule:
    """A line item filled by formula when it was not reported.

    ``terms`` are ``(line_item, sign)`` pairs summed in order; ``formula`` is
    the provenance text written after ``COMPUTED: ``.
    """

    target: str
    terms: tuple[tuple[str, int], ...]
    formula: str

    @property
    def source_tag(self) -> str:
        return COMPUTED_PREFIX + self.formula

    @property
    def operands(self) -> tuple[str, ...]:
        return tuple(item for item, _ in self.terms)


# Gap-filling formulas, applied in this order; a later rule sees the values
# filled by an earlier one (operating income may use a computed gross profit).
# ``noncurrent_liabilities`` is the helper line item of the tag map
# (tag LiabilitiesNoncurrent) that is resolved but never emitted.
FALLBACK_RULES = (
    FallbackRule(
        "gross_profit",
        (("total_revenue", 1), ("cost_of_revenue", -1)),
        "total_revenue - cost_of_revenue",
    ),
    FallbackRule(
        "operating_income",
        (("gross_profit", 1), ("research_and_development_expense", -1), ("sga_expense", -1)),
        "gross_profit - research_and_development_expense - sga_expense",
    ),
    FallbackRule(
        "total_liabilities",
        (("current_liabilities", 1), ("noncurrent_liabilities", 1)),
        "current_liabilities + LiabilitiesNoncurrent",
    ),
)


@dataclass(frozen=True)
class TableRules:
    """Column rules of one warehouse table (the star schema's constraints)."""

    key: tuple[str, ...]
    not_null: tuple[str, ...]
    max_length: dict
    value_range: dict
    allowed_values: dict


WAREHOUSE_RULES = {
    "dim_company": TableRules(
        key=("ticker",),
        not_null=("ticker", "company_name", "subsector"),
        max_length={"ticker": 10, "company_name": 100, "subsector": 50},
        value_range={},
        allowed_values={},
    ),
    "dim_line_item": TableRules(
        key=("line_item",),
        not_null=("line_item", "statement_type", "display_name"),
        max_length={"line_item": 50, "statement_type": 30, "display_name": 100},
        value_range={},
        allowed_values={"statement_type": STATEMENT_TYPES},
    ),
    "fact_financials": TableRules(
        key=("ticker", "fiscal_year", "line_item"),
        not_null=("ticker", "fiscal_year", "line_item", "source_tag"),
        max_length={"ticker": 10, "line_item": 50, "source_tag": 150},
        value_range={"fiscal_year": (2000, 2100)},
        allowed_values={},
    ),
}
