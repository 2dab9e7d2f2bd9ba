"""Reports that tell how far companies can be compared, and with whom."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake import settings as S
from ledgerlake.functions import metrics as M
from ledgerlake.plans.run import MEASURE_PREFIX, FilingRun
from ledgerlake.plans.semantic import pivot_items

PROFILE = ("total_revenue", "gross_margin", "net_margin", "return_on_assets")
CELL_COMPANIES = 64  # companies in a cell of the finest grid if all measures move together


def _value(item: str) -> Column:
    return F.col("cells")[item]["value"]


def _measure(measure: tuple[str, str, str, str]) -> Column:
    return _value(MEASURE_PREFIX + measure[0])


def earnings_per_share(run: FilingRun) -> DataFrame:
    """Reported diluted earnings per share next to net income over diluted shares."""
    reported, shares = _value(f"{MEASURE_PREFIX}diluted_eps"), _measure(S.DILUTED_SHARES)
    implied = M.unrounded(_value("net_income"), shares)
    return run.filled_with(S.DILUTED_SHARES, per_share=("diluted_eps",)).select(
        "ticker",
        "fiscal_year",
        reported.alias("diluted_eps"),
        shares.alias("diluted_shares"),
        implied.alias("implied_eps"),
        (reported.cast("double") - implied).alias("difference"),
    )


def _nearest_month(day: Column) -> Column:
    """The month (1-12) whose last day is nearest; the earlier one if two are."""
    before = F.date_sub(F.trunc(day, "month"), 1)
    return F.when(F.datediff(day, before) <= F.datediff(F.last_day(day), day), F.month(before)).otherwise(F.month(day))


def comparability_review(run: FilingRun) -> DataFrame:
    """What distorts a company-year's ratios next to those of its subsector: stock
    compensation, leases and a fiscal year that ends in another month."""
    stock, leases = _measure(S.STOCK_COMPENSATION), _measure(S.LEASE_LIABILITY)
    of_items = F.map_filter("periods", lambda item, _: ~item.startswith(MEASURE_PREFIX))
    cash_flow = M.free_cash_flow(_value("operating_cash_flow"), _value("capital_expenditures"))
    years = run.filled_with(S.STOCK_COMPENSATION, S.LEASE_LIABILITY).select(
        "ticker",
        "fiscal_year",
        stock.alias("stock_compensation"),
        M.difference(cash_flow, stock).alias("cash_flow_after_stock_compensation"),
        leases.alias("lease_liability"),
        M.unrounded(_value("total_debt_long_term") + leases, _value("total_equity")).alias("debt_and_leases_to_equity"),
        F.array_max(F.map_values(of_items)["period_end"]).alias("year_end"),
    )
    peers = Window.partitionBy("subsector", "fiscal_year")
    return (
        years.join(run.dim_company.select("ticker", "subsector"), "ticker")
        .withColumn("year_end_month", _nearest_month(F.col("year_end")))
        .select(
            "ticker",
            "subsector",
            *years.columns[1:],
            "year_end_month",
            F.mode("year_end_month", deterministic=True).over(peers).alias("subsector_year_end_month"),
        )
    )


def peer_group_drift(metrics: DataFrame) -> DataFrame:
    """How often a company's gross margin stayed in its quartile of the subsector.

    Only years that directly follow another ranked year can stay or move.
    """
    peers = Window.partitionBy("subsector", "fiscal_year", F.col("gross_margin").isNotNull())
    lower = F.rank().over(peers.orderBy("gross_margin")) - 1
    by_year = Window.partitionBy("ticker").orderBy("fiscal_year")
    ranked = metrics.select(
        "ticker", "subsector", "fiscal_year", "gross_margin", F.count("gross_margin").over(peers).alias("n"), lower.alias("lower")
    ).select(
        "ticker",
        "subsector",
        "fiscal_year",
        F.when(F.col("n") > 1, F.floor(4 * F.col("lower") / F.col("n"))).alias("quartile"),
    )
    follows = F.lag("fiscal_year").over(by_year) == F.col("fiscal_year") - 1
    before = F.when(follows, F.lag("quartile").over(by_year))
    return (
        ranked.withColumn("before", before)
        .groupBy("ticker", "subsector")
        .agg(
            F.count("quartile").alias("years_ranked"),
            F.count_if(F.col("quartile") == F.col("before")).alias("years_stayed"),
            F.count_if(F.col("quartile") != F.col("before")).alias("years_moved"),
        )
    )


def financial_profiles(fact: DataFrame, companies: DataFrame) -> DataFrame:
    """Size, margins and return of every company-year that has all four."""
    wide = pivot_items(fact, ("total_revenue", "gross_profit", "net_income", "total_assets"))
    return (
        wide.join(companies.select("ticker", "subsector"), "ticker")
        .select(
            "ticker",
            "subsector",
            "fiscal_year",
            "total_revenue",
            M.unrounded("gross_profit", "total_revenue").alias("gross_margin"),
            M.unrounded("net_income", "total_revenue").alias("net_margin"),
            M.unrounded("net_income", "total_assets").alias("return_on_assets"),
        )
        .dropna(subset=list(PROFILE))
    )


def comparable_companies(profiles: DataFrame, peers: int = 5) -> DataFrame:
    """The ``peers`` nearest other companies of each company-year, exactly.

    A measure counts by its position among the year's companies.  Companies
    are laid on a grid over the four positions and compared with those of
    their own and the adjacent cells.  Whoever has enough peers within one
    cell's width is done, as nobody outside can be nearer; the others go on to
    a grid half as fine, at last a single cell.
    """
    year = Window.partitionBy("fiscal_year")
    positions = F.array(*[F.rank().over(year.orderBy(measure)) - 1 for measure in PROFILE])
    placed = profiles.select(
        "ticker", "subsector", "fiscal_year", F.count("*").over(year).alias("n"), positions.alias("at")
    ).checkpoint()
    # Of companies in one place only the first by ticker can be anyone's peers.
    same_place = Window.partitionBy("fiscal_year", "at").orderBy("ticker")
    others = placed.withColumn("_order", F.row_number().over(same_place)).where(F.col("_order") <= peers + 1)
    largest = placed.agg(F.max("n")).first()[0] or 0
    grid = 1 << max(0, (largest // CELL_COMPANIES).bit_length() - 1)
    left, found = placed, []
    while True:
        nearest = _nearest_in_cells(left, others, grid, peers)
        if grid == 1:
            found.append(nearest)
            break
        nearest = nearest.checkpoint()
        furthest = F.col("squared") * grid * grid <= F.col("n") * F.col("n")
        done = nearest.where((F.col("peer_rank") == peers) & furthest).select("ticker", "fiscal_year")
        found.append(nearest.join(done, ["ticker", "fiscal_year"], "left_semi"))
        left = left.join(done, ["ticker", "fiscal_year"], "left_anti").checkpoint()
        grid //= 2
    return reduce(DataFrame.unionByName, found).select(
        "ticker",
        "fiscal_year",
        "peer_rank",
        "peer_ticker",
        (F.sqrt("squared") / F.col("n")).alias("distance"),
        "same_subsector",
    )


def _nearest_in_cells(companies: DataFrame, others: DataFrame, grid: int, peers: int) -> DataFrame:
    """Each company's nearest others in its own and the adjacent cells of a grid."""

    def cell(position: Column) -> Column:
        return F.floor(position * grid / F.col("n")).cast("int")

    around = companies
    for i in range(len(PROFILE)):
        own = cell(F.col("at")[i])
        adjacent = F.sequence(F.greatest(own - 1, F.lit(0)), F.least(own + 1, F.lit(grid - 1)))
        around = around.withColumn(f"cell_{i}", F.explode(adjacent))
    candidates = others.select(
        "fiscal_year",
        F.col("ticker").alias("peer_ticker"),
        F.col("subsector").alias("peer_subsector"),
        F.col("at").alias("peer_at"),
        *[cell(F.col("at")[i]).alias(f"cell_{i}") for i in range(len(PROFILE))],
    )
    squares = [(F.col("at")[i] - F.col("peer_at")[i]).cast("long") for i in range(len(PROFILE))]
    by_distance = Window.partitionBy("ticker", "fiscal_year").orderBy("squared", "peer_ticker")
    return (
        around.join(candidates, ["fiscal_year", *[f"cell_{i}" for i in range(len(PROFILE))]])
        .where(F.col("ticker") != F.col("peer_ticker"))
        .select(
            "ticker",
            "fiscal_year",
            "n",
            "peer_ticker",
            (F.col("subsector") == F.col("peer_subsector")).alias("same_subsector"),
            reduce(lambda a, b: a + b, [d * d for d in squares]).alias("squared"),
        )
        .withColumn("peer_rank", F.row_number().over(by_distance))
        .where(F.col("peer_rank") <= peers)
    )


def financial_strength(run: FilingRun) -> DataFrame:
    """Piotroski's nine tests of each company-year and how many it passes.

    They compare closing balances with the fiscal year before.  A test is NULL if a
    value that it needs is missing or a divisor is 0.
    """
    assets, revenue = _value("total_assets"), _value("total_revenue")
    measures = {
        "return": M.unrounded(_value("net_income"), assets),
        "debt": M.unrounded(_value("total_debt_long_term"), assets),
        "liquidity": M.unrounded(_value("current_assets"), _value("current_liabilities")),
        "shares": _measure(S.DILUTED_SHARES),
        "margin": M.unrounded(F.col("fill_gross_profit")["value"], revenue),
        "turnover": M.unrounded(revenue, assets),
    }
    years = run.filled_with(S.DILUTED_SHARES).select(
        "ticker",
        "fiscal_year",
        _value("net_income").alias("net_income"),
        _value("operating_cash_flow").alias("cash_flow"),
        F.struct(*[measure.alias(name) for name, measure in measures.items()]).alias("now"),
    )
    by_year = Window.partitionBy("ticker").orderBy("fiscal_year").rangeBetween(-1, -1)
    now, before = F.col("now"), F.col("before")
    tests = {
        "profitable": now["return"] > 0,
        "cash_positive": F.col("cash_flow") > 0,
        "return_up": now["return"] > before["return"],
        "cash_backed": F.col("cash_flow") > F.col("net_income"),
        "debt_down": now["debt"] < before["debt"],
        "liquidity_up": now["liquidity"] > before["liquidity"],
        "no_dilution": now["shares"] <= before["shares"],
        "margin_up": now["margin"] > before["margin"],
        "turnover_up": now["turnover"] > before["turnover"],
    }
    found = years.withColumn("before", F.first("now").over(by_year)).select(
        "ticker", "fiscal_year", *[test.alias(name) for name, test in tests.items()]
    )
    all_tests = F.array(*tests)
    return found.select(
        "*",
        F.size(F.filter(all_tests, lambda test: test)).alias("score"),
        F.size(F.array_compact(all_tests)).alias("tests_known"),
    )
