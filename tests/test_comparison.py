"""Quarters, calendar years, restatements and peers on made-up companies, and saved views."""

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from ledgerlake.plans import comparison, jobs, saved_views, warehouse
from ledgerlake.plans.run import FilingRun
from tests.builders import landed_row

REVENUE, EQUITY = "Revenues", "StockholdersEquity"


def revenue(ticker, pos, start, end, value, fy, **more):
    return landed_row(ticker, REVENUE, pos, end, value, fy, start=start, **more)


def test_peer_group_drift_counts_consecutive_ranked_years(spark):
    margins = {
        "A": {2019: 0.1, 2020: 0.1, 2021: 0.9, 2023: 0.9},
        "B": {2019: 0.5, 2020: 0.5, 2021: 0.5, 2022: 0.5, 2023: 0.5},
        "C": {2019: None},
    }
    rows = [(t, "Tools", year, margin) for t, years in margins.items() for year, margin in years.items()]
    metrics = spark.createDataFrame(rows, "ticker string, subsector string, fiscal_year int, gross_margin double")
    found = {r["ticker"]: tuple(r)[2:] for r in comparison.peer_group_drift(metrics).collect()}
    assert found == {"A": (4, 1, 1), "B": (4, 1, 1), "C": (0, 0, 0)}


def test_comparable_companies_equal_all_distances(spark):
    rng = random.Random(5)
    rows = []
    for year, companies in ((2020, 400), (2021, 3)):
        for i in range(companies):
            size = rng.random()
            rows.append((f"T{i:03}", rng.choice("XY"), year, *(round(size + rng.random() * spread, 2) for spread in (0, 0.1, 0.3, 1))))
    columns = "ticker string, subsector string, fiscal_year int, " + ", ".join(f"{m} double" for m in comparison.PROFILE)
    found = defaultdict(list)
    for r in comparison.comparable_companies(spark.createDataFrame(rows, columns)).orderBy("peer_rank").collect():
        found[r["fiscal_year"], r["ticker"]].append((r["peer_ticker"], round(r["distance"], 9), r["same_subsector"]))
    for year in (2020, 2021):
        group = [row for row in rows if row[2] == year]
        at = {row[0]: [sum(other[m] < row[m] for other in group) for m in (3, 4, 5, 6)] for row in group}
        for row in group:
            others = sorted(
                (sum((a - b) ** 2 for a, b in zip(at[row[0]], at[o[0]])), o[0], o[1] == row[1]) for o in group if o is not row
            )
            nearest = [(ticker, round(squared**0.5 / len(group), 9), same) for squared, ticker, same in others[:5]]
            assert found[year, row[0]] == nearest


def test_saved_views_equal_the_shared_views_and_follow_the_next_load(spark, medium_dir, tmp_path):
    run, target = FilingRun(spark, medium_dir), str(tmp_path / "warehouse")
    for name, table in (("fact_financials", run.fact), ("dim_company", run.dim_company)):
        table.write.parquet(warehouse.table_path(target, name))
    saved_views.save_views(spark, target, schema="saved_for_test")
    for name, view in run.views.items():
        saved = spark.table(f"saved_for_test.{name}")
        assert saved.dtypes == view.dtypes
        assert sorted(map(str, saved.collect())) == sorted(map(str, view.collect())), name
    dictionary = saved_views.data_dictionary(spark, "saved_for_test").where("view_name = 'subsector_medians'").collect()
    assert [tuple(r)[1:4] for r in dictionary][:2] == [("subsector", 1, "string"), ("fiscal_year", 2, "int")]

    one_year = run.fact.where(F.col("fiscal_year") == 2020)
    one_year.write.mode("overwrite").parquet(warehouse.table_path(target, "fact_financials"))
    assert {r[0] for r in spark.table("saved_for_test.peer_comparison").select("fiscal_year").distinct().collect()} == {2020}


def test_semantic_schema_job_describes_all_columns(spark, small_dir):
    found = jobs.semantic_schema(spark, small_dir).collect()
    assert len(found) == 11 + 21 + 5 + 12
    assert all(0 <= r["null_count"] <= r["row_count"] for r in found)


def test_saved_views_turn_to_the_next_load(spark, small_dir, medium_dir):
    jobs.semantic_schema(spark, small_dir)
    before = spark.table("semantic.company_year_financials").count()
    loaded = jobs.load_warehouse(spark, medium_dir)
    after = spark.table("semantic.company_year_financials").count()
    assert before < after == loaded.select("ticker", "fiscal_year").distinct().count()
