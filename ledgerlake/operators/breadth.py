"""How many companies file, and how many tags they use, over any span of months.

Distinct counts of months can't be added up: most companies and tags come back
every month.  Sketches of the months can be merged, so each datapoint is read
once and every span is answered from one small row a month.  Estimates are
usually within two per cent.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.dates import parse_date

PRECISION = 12  # 4,096 registers of a few bits in each sketch
COUNTED = ("companies", "tags")


def monthly_sketches(landed: DataFrame) -> DataFrame:
    """Sketches of the companies and tags of each month's filings; filings without a real date are left out."""
    month = F.trunc(parse_date("filed"), "month").alias("month")
    tag = F.concat_ws(":", "taxonomy", "tag").alias("tag")
    dated = landed.select(month, "ticker", tag).where("month IS NOT NULL")
    return dated.groupBy("month").agg(
        F.hll_sketch_agg("ticker", PRECISION).alias("companies"), F.hll_sketch_agg("tag", PRECISION).alias("tags")
    )


def _merged() -> list[Column]:
    return [F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name) for name in COUNTED]


def breadth_between(sketches: DataFrame, first: datetime.date, last: datetime.date) -> DataFrame:
    """One row: distinct companies and tags of the months from ``first`` to ``last``."""
    return sketches.where(F.col("month").between(first, last)).agg(*_merged())


def trailing_breadth(sketches: DataFrame, months: int = 12) -> DataFrame:
    """For each month with filings, the distinct companies and tags of the ``months`` months that end with it."""
    ends = F.explode(F.transform(F.sequence(F.lit(0), F.lit(months - 1)), lambda n: F.add_months("month", n)))
    spread = sketches.select(ends.alias("last_month"), *COUNTED)
    present = sketches.select(F.col("month").alias("last_month"))
    return (
        spread.join(present, "last_month", "left_semi")
        .groupBy("last_month")
        .agg(*_merged())
        .select(F.add_months("last_month", 1 - months).alias("first_month"), "last_month", *COUNTED)
    )
