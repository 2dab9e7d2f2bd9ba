"""Phases of a company's quarterly revenue growth.

Each company's growths are cut where that lowers the squared distance from the
phases' means by more than a phase costs.  The best cuts are found exactly, by
dynamic programming over one company's quarters.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_QUARTERS = 4


def phase_ends(growths: np.ndarray, least: int = LEAST_QUARTERS) -> list[int]:
    """Where each phase ends, so that distances plus the cost of the phases are smallest.

    Of equally good cuts the fewest, then the earliest count.
    """
    n = len(growths)
    if n < 2 * least:
        return [n]
    centred = growths - growths.mean()
    sums, squares = (np.concatenate(([0.0], np.cumsum(x))) for x in (centred, centred**2))
    cost = 2 * np.log(n) * squares[-1] / n
    equal = 1e-9 * squares[-1]
    # best[i]: (total, phases, cuts) of the first i growths.
    best: list[tuple[float, int, list[int]] | None] = [(0.0, 0, []), *[None] * n]
    for end in range(least, n + 1):
        for start in range(end - least + 1):
            if best[start] is None:
                continue
            apart = squares[end] - squares[start] - (sums[end] - sums[start]) ** 2 / (end - start)
            total, phases, cuts = best[start]
            tried = (total + apart + cost, phases + 1, [*cuts, end])
            known = best[end]
            if known is None or tried[0] < known[0] - equal or tried[0] <= known[0] + equal and tried[1:] < known[1:]:
                best[end] = tried
    return best[n][2]


def revenue_growth_phases(quarters: DataFrame) -> DataFrame:
    """Each company's phases of growth over the same quarter a year earlier.

    ``quarters`` are rows of ``quarterly_statements`` for one line item.  Quarters
    without a positive value in both years are left out.
    """
    valued = quarters.where("value > 0").select("ticker", "fiscal_year", "quarter", F.col("value").cast("double").alias("value"))
    before = valued.select("ticker", (F.col("fiscal_year") + 1).alias("fiscal_year"), "quarter", F.col("value").alias("before"))
    growth = F.struct("fiscal_year", "quarter", F.ln(F.col("value") / F.col("before")).alias("growth"))
    history = (
        valued.join(before, ["ticker", "fiscal_year", "quarter"])
        .groupBy("ticker")
        .agg(F.sort_array(F.collect_list(growth)).alias("growths"))
    )

    @F.arrow_udf("array<int>")
    def ends(growths: pa.Array) -> pa.Array:
        return pa.array([phase_ends(np.array(company)) for company in growths.to_pylist()], pa.list_(pa.int32()))

    found = history.withColumn("ends", ends("growths.growth")).select("ticker", "growths", "ends", F.posexplode("ends").alias("at", "end"))
    start = F.when(F.col("at") == 0, 0).otherwise(F.get("ends", F.col("at") - 1))
    of_phase = found.withColumn("quarters", F.col("end") - start).withColumn("part", F.slice("growths", start + 1, F.col("quarters")))
    total = F.aggregate("part.growth", F.lit(0.0), lambda total, growth: total + growth)
    return of_phase.select(
        "ticker",
        (F.col("at") + 1).alias("phase"),
        F.get("part", F.lit(0))["fiscal_year"].alias("first_fiscal_year"),
        F.get("part", F.lit(0))["quarter"].alias("first_quarter"),
        F.element_at("part", -1)["fiscal_year"].alias("last_fiscal_year"),
        F.element_at("part", -1)["quarter"].alias("last_quarter"),
        "quarters",
        (F.exp(total / F.col("quarters")) - 1).alias("yearly_growth"),
    )
