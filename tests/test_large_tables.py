"""What keeps jobs in bounds on large tables: few shuffles, and no task that holds a whole table."""

import re

import pytest

from ledgerlake.operators import landing, quality
from ledgerlake.schemas import LANDED_FACT
from tests.builders import  landed_row


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_only_rows_with_a_bad_date_are_reported_on(spark):
    rows = [landed_row("A", "Tag", pos, end, 1, 2020, start=start) for pos, (start, end) in enumerate([(None, "2020-12-31"), ("", "2020-12-31"), (None, "2020-02-30")])]
    points = spark.createDataFrame(rows, LANDED_FACT)
    assert [r.pos for r in points.where(landing.has_bad_date()).collect()] == [1, 2]


def test_keys_are_spread_before_they_are_counted(spark):
    companies = spark.createDataFrame([("A",), ("A",), ("B",), (None,)], "ticker string")
    found = quality.check_primary_keys({"dim_company": companies})
    assert "REPARTITION_BY_NUM" in plan(found) and "ENSURE_REQUIREMENTS" not in plan(found)
    assert sorted(r.occurrences for r in found.collect()) == [1, 2]
