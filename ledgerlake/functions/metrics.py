"""The metric formulas, each defined once and shared by reports and views.

Amounts are ``decimal(24,4)``.  Reported ratios are rounded half away from zero
to four places; the remainder of the division decides the half, so no digit is
lost on the way.  A zero or NULL divisor gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlake.schemas import AMOUNT

RATIO_PLACES = 4


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def unrounded(numerator: Column | str, denominator: Column | str) -> Column:
    """The quotient as a double, unrounded (views keep full precision).

    Both amounts are converted to double first (correctly rounded), so the
    result is within a couple of ulps of the exact ratio even for very small
    ratios, where a fixed-scale decimal quotient would lose digits.
    """
    return F.try_divide(col_(numerator).cast("double"), col_(denominator).cast("double"))


def rounded(value: Column | str, places: int = RATIO_PLACES) -> Column:
    """Round half away from zero, then expose as double."""
    return F.round(col_(value), places).cast("double")


def rounded_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """The quotient of two amounts, rounded exactly; NULL for a NULL operand or a zero divisor."""
    n, d = col_(numerator), F.nullif(F.abs(col_(denominator)), F.lit(0).cast(AMOUNT))
    scaled = F.abs(n) * F.lit(10**RATIO_PLACES)
    rest = scaled % d
    steps = (scaled - rest) / d + F.when(rest >= d - rest, 1).otherwise(0)
    signed = F.when((n < 0) == (col_(denominator) < 0), steps).otherwise(-steps)
    return signed.cast("double") / F.lit(10.0**RATIO_PLACES)


def difference(a: Column | str, b: Column | str) -> Column:
    """``a - b`` kept as an amount."""
    return (col_(a) - col_(b)).cast(AMOUNT)


# --- named metrics -----------------------------------------------------------

def free_cash_flow(ocf="operating_cash_flow", capex="capital_expenditures") -> Column:
    return difference(ocf, capex)


def rounded_growth(current: Column | str, previous: Column | str) -> Column:
    """Signed growth ``(x - prev) / prev``; recovery from a loss is negative."""
    return rounded_ratio(difference(current, previous), previous)


def growth(current: Column | str, previous: Column | str) -> Column:
    """Unrounded signed growth as a double."""
    return unrounded(col_(current) - col_(previous), previous)


def power_or_null(base: Column, exponent: Column) -> Column:
    """``base ** exponent`` with NULL where the power is undefined (negative base)."""
    b = base.cast("double")
    return F.when(b >= 0, F.pow(b, exponent))


def fixed_anchor_cagr(start_revenue: Column, end_revenue: Column, years: int) -> Column:
    """``(end / start) ** (1 / years) - 1``; -1 when end revenue is 0."""
    return power_or_null(unrounded(end_revenue, start_revenue), F.lit(1.0 / years)) - F.lit(1.0)


def observed_span_cagr(first: Column, last: Column, first_year: Column, last_year: Column) -> Column:
    """Growth rate over the observed span; NULL for a zero endpoint or one year."""
    span = F.nullif(last_year - first_year, F.lit(0))
    base = unrounded(F.nullif(last, F.lit(0)), F.nullif(first, F.lit(0)))
    return power_or_null(base, F.lit(1.0) / span) - F.lit(1.0)


def interpolated_median(value: Column | str) -> Column:
    """Exact interpolated median of the non-NULL values (never approximate)."""
    return F.percentile(col_(value).cast("double"), F.lit(0.5))
