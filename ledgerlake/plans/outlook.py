"""How likely a company is to report a loss next year."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Weight of a margin while too little has been seen to learn one.
DEFAULT_WEIGHT = -4.0
LEAST_SPREAD = 1e-4


def loss_risk(metrics: DataFrame, first_year: int = 2020) -> DataFrame:
    """Chance of a loss in the next fiscal year, and whether one came.

    The chance falls with the net margin.  How fast is learned by discriminant
    analysis: from the margins of companies that did and that did not report a loss
    a year later, and only from years up to the row's own.  That takes one row of
    sums for each year.  A company without a net margin gets the share of losses.

    ``metrics`` are company-years with fiscal_year, net_income and net_margin.
    """
    margin = F.col("net_margin") / (1 + F.abs("net_margin"))  # between -1 and 1, so no outlier rules
    known = metrics.where("net_income is not null").select("ticker", "fiscal_year", "net_income", margin.alias("margin"))
    following = known.select("ticker", (F.col("fiscal_year") - 1).alias("fiscal_year"), (F.col("net_income") < 0).alias("next_year_loss"))
    years = known.join(following, ["ticker", "fiscal_year"], "left")

    def of(loss: bool):
        return F.when(F.col("next_year_loss") == loss, F.col("margin"))

    seen = (
        years.where("next_year_loss is not null and margin is not null")
        .groupBy((F.col("fiscal_year") + 1).alias("seen_in"))
        .agg(
            *[F.count(of(loss)).alias(f"n_{name}") for name, loss in (("loss", True), ("gain", False))],
            *[F.sum(of(loss)).alias(f"sum_{name}") for name, loss in (("loss", True), ("gain", False))],
            F.sum(F.col("margin") * F.col("margin")).alias("squares"),
        )
    )
    sums = ("n_loss", "n_gain", "sum_loss", "sum_gain", "squares")
    scope = years.select("fiscal_year").distinct()
    learned = scope.join(F.broadcast(seen), F.col("seen_in") <= F.col("fiscal_year"), "left").groupBy("fiscal_year").agg(
        *[F.coalesce(F.sum(name), F.lit(0.0)).alias(name) for name in sums]
    )
    n = F.col("n_loss") + F.col("n_gain")
    loss_mean, gain_mean = F.try_divide("sum_loss", "n_loss"), F.try_divide("sum_gain", "n_gain")
    within = F.col("squares") - F.col("sum_loss") * loss_mean - F.col("sum_gain") * gain_mean
    spread = F.greatest(F.try_divide(within, n), F.lit(LEAST_SPREAD))
    weight = F.least(F.coalesce((loss_mean - gain_mean) / spread, F.lit(DEFAULT_WEIGHT)), F.lit(-1.0))
    middle = F.coalesce((loss_mean + gain_mean) / 2, F.lit(0.0))
    model = learned.select(
        "fiscal_year", F.ln((F.col("n_loss") + 1) / (F.col("n_gain") + 1)).alias("odds"), weight.alias("weight"), middle.alias("middle")
    )
    evidence = F.coalesce(F.col("weight") * (F.col("margin") - F.col("middle")), F.lit(0.0))
    return (
        years.where(F.col("fiscal_year") >= first_year)
        .join(F.broadcast(model), "fiscal_year")
        .select("ticker", "fiscal_year", (1 / (1 + F.exp(-(F.col("odds") + evidence)))).alias("loss_probability"), "next_year_loss")
    )
