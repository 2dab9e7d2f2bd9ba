"""Approximate and model-based jobs against exact brute-force versions."""

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest

from ledgerlake.operators import breadth
from ledgerlake.plans import jobs
from ledgerlake.plans.run import FilingRun


def _rank_ok(values, got, q, tolerance=0.01):
    """``got`` is a value of the group whose rank is near the exact rank ceil(q * n)."""
    ordered = sorted(values)
    n = len(ordered)
    target = max(1, math.ceil(q * n))
    slack = max(1, math.ceil(tolerance * n))
    ranks = [i + 1 for i, v in enumerate(ordered) if v == got]
    return bool(ranks) and min(abs(r - target) for r in ranks) <= slack


def test_statement_wide_has_every_item(spark, small_dir):
    rows = FilingRun(spark, small_dir).statements
    wide = {(r.ticker, r.fiscal_year): r for r in jobs.statement_wide(spark, small_dir).collect()}
    for r in rows.collect():
        w = wide[(r.ticker, r.fiscal_year)]
        assert len(w["values"]) == 20
        assert w["values"][r.line_item] == r.value


def test_breadth_of_merged_months_is_close_to_exact_counts(spark, medium_dir):
    points = FilingRun(spark, medium_dir).landed().select("ticker", "taxonomy", "tag", "filed").distinct().toPandas()
    filed = pd.to_datetime(points["filed"].where(points["filed"].str.fullmatch(r"\d{4}-\d\d?-\d\d?")), errors="coerce")
    month = filed.dt.year * 12 + filed.dt.month
    found = jobs.disclosure_breadth(spark, medium_dir).collect()
    assert sorted(r.last_month.year * 12 + r.last_month.month for r in found) == sorted(month.dropna().unique())
    for row in found:
        last = row.last_month.year * 12 + row.last_month.month
        span = points[(month > last - 12) & (month <= last)]
        assert row.companies == pytest.approx(span["ticker"].nunique(), rel=0.06)
        assert row.tags == pytest.approx(len(span[["taxonomy", "tag"]].drop_duplicates()), rel=0.06)


def test_breadth_between_two_months_counts_each_company_once(spark):
    # Made-up filings: A files in every month, B in one, C without a real date.
    rows = [("A", f"2024-0{m}-15") for m in range(1, 7)] + [("B", "2024-03-01"), ("C", "2024-02-30"), ("C", None)]
    landed = spark.createDataFrame([(t, "us-gaap", "Assets", f) for t, f in rows], "ticker string, taxonomy string, tag string, filed string")
    sketches = breadth.monthly_sketches(landed)
    assert [tuple(r) for r in breadth.breadth_between(sketches, dt.date(2024, 2, 1), dt.date(2024, 5, 31)).collect()] == [(2, 1)]
    assert breadth.trailing_breadth(breadth.monthly_sketches(landed.limit(0))).count() == 0
