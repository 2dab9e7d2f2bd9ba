"""Relations between tags, growth phases, name matches and overdue fetches by hand-made cases.

All companies, values and log rows are made up for the tests.
"""

import datetime as dt
import itertools
import random
from decimal import Decimal

import numpy as np
import pytest

from ledgerlake.operators import name_match, tag_relations
from ledgerlake.operators.periods import trailing_twelve_months
from ledgerlake.operators.phases import phase_ends, revenue_growth_phases
from ledgerlake.plans.comparison import financial_strength
from ledgerlake.schemas import LANDED_FACT
from ledgerlake.session import fresh_dir
from ledgerlake.streaming import fetch_status, overdue
from tests.builders import  landed_row, year


def _report(ticker, fy, values, unit="USD"):
    return [landed_row(ticker, tag, pos, f"{fy}-12-31", value, fy, unit=unit) for pos, (tag, value) in enumerate(values.items())]


def test_sums_need_two_companies_and_half_of_the_cases(spark):
    big = 10**19  # beyond 64-bit integers once the decimal places are counted
    rows = [
        *_report("A", 2020, {"Own": 3, "Debt": 4, "All": 7, "Odd": 1, "Even": 2}),
        *_report("B", 2020, {"Own": big, "Debt": -1, "All": big - 1, "Odd": 1, "Even": 2}),
        *_report("B", 2021, {"Own": 5, "Debt": 5, "All": 11}),
        *_report("C", 2020, {"Own": 0, "Debt": 5, "All": 5}),
        *_report("D", 2020, {"Own": 1, "Debt": 2, "All": 3}, unit="EUR"),
    ]
    found = tag_relations.statement_formulas(spark.createDataFrame(rows, LANDED_FACT)).collect()
    sums = {(r.tag_a, r.tag_b, r.total_tag): (r.cases, r.holding, r.companies) for r in found}
    assert sums == {("Debt", "Own", "All"): (3, 2, 2)}
    assert tag_relations.statement_formulas(spark.createDataFrame([], LANDED_FACT)).count() == 0


def test_chance_sums_end_before_all_their_contexts_are_counted(spark, monkeypatch):
    # One + Two = Three holds for two of six companies, Own + Debt = All for each of them.
    rows = [row for n in range(6) for row in _report(f"C{n}", 2020, {"One": 1, "Two": 2, "Three": 3 if n < 2 else 50 + n, "Own": 100, "Debt": 200, "All": 300})]
    counted, possible = [], tag_relations._possible

    def watched(contexts, relations, *rest):
        counted.extend(relations.collect())
        return possible(contexts, relations, *rest)

    monkeypatch.setattr(tag_relations, "_possible", watched)
    found = tag_relations.statement_formulas(spark.createDataFrame(rows, LANDED_FACT).coalesce(1)).collect()
    assert [r.total_tag for r in counted] == ["All"]
    assert [(r.total_tag, r.cases, r.holding) for r in found] == [("All", 6, 6)]


def test_equivalent_tags_count_the_earliest_report_of_a_period(spark, tag_map):
    rows = [
        *_report("A", 2020, {"Revenues": 5, "Sales": 5, "Other": 5}),
        *_report("B", 2020, {"Revenues": 6, "Sales": 6, "Other": 1}),
        *_report("B", 2021, {"Revenues": 7, "Sales": 8}),
        landed_row("B", "Sales", 9, "2020-12-31", 99, 2021, filed="2022-02-01"),
    ]
    found = tag_relations.equivalent_tags(spark.createDataFrame(rows, LANDED_FACT), tag_map).collect()
    assert [tuple(r) for r in found] == [("us-gaap", "USD", "Revenues", "Sales", "total_revenue", None, 3, 2, 2)]


def test_phases_equal_trying_all_cuts():
    rng = np.random.default_rng(3)
    for n in [*range(1, 17), 16, 16, 16]:
        growths = rng.normal(size=n) * 0.1 + np.where(np.arange(n) < n // 2, 0, rng.integers(3))
        spread = ((growths - growths.mean()) ** 2).mean()

        def total(ends):
            parts = [growths[a:b] for a, b in itertools.pairwise([0, *ends])]
            return sum(((p - p.mean()) ** 2).sum() for p in parts) + 2 * np.log(n) * spread * len(parts)

        options = [[*cuts, n] for k in range(n // 4) for cuts in itertools.combinations(range(4, n - 3), k)]
        allowed = [ends for ends in options if all(b - a >= 4 for a, b in itertools.pairwise([0, *ends]))] or [[n]]
        assert phase_ends(growths) == (min(allowed, key=total) if n >= 8 else [n])
    assert phase_ends(np.full(16, 0.25)) == [16]


def test_growth_phases_of_a_company_that_doubles(spark):
    value = {2019: 100, 2020: 100, 2021: 200, 2022: 400}
    rows = [("T", fy, q, Decimal(v)) for fy, v in value.items() for q in (1, 2, 3, 4)] + [("U", 2020, 1, Decimal(5)), ("U", 2021, 1, Decimal(-5))]
    quarters = spark.createDataFrame(rows, "ticker string, fiscal_year int, quarter int, value decimal(24,4)")
    found = [tuple(r) for r in revenue_growth_phases(quarters).orderBy("phase").collect()]
    assert [row[:7] for row in found] == [("T", 1, 2020, 1, 2020, 4, 4), ("T", 2, 2021, 1, 2022, 4, 8)]
    assert [row[7] for row in found] == pytest.approx([0, 1])


def test_trailing_months_replace_the_part_of_the_year_before(spark, tag_map):
    def row(pos, start, end, value, form="10-Q"):
        return landed_row("T", "Revenues", pos, end, value, 2021, start=start, form=form, filed=f"2022-01-{pos + 1:02d}")

    rows = [
        row(0, "2020-01-01", "2020-12-31", 100, "10-K"),
        row(1, "2020-01-01", "2020-06-30", 40),
        row(2, "2021-01-01", "2021-06-30", 55),
        row(3, "2021-01-01", "2021-06-30", 99),  # filed later
        row(4, "2021-01-01", "2021-09-30", 80),  # nothing to compare with
        row(5, "2021-04-01", "2021-06-30", 30),  # starts within the year
    ]
    found = trailing_twelve_months(spark.createDataFrame(rows, LANDED_FACT), tag_map).collect()
    assert [tuple(r) for r in found] == [("T", "total_revenue", dt.date(2021, 6, 30), "Revenues", 100, 55, 40, 115)]


def _similar(a, b):
    """Pieces in both names over pieces in either."""
    def pieces(name):
        plain = " ".join("".join(c if c.isalpha() or c.isdecimal() else " " for c in name.lower()).split())
        return {plain[i : i + 3] for i in range(max(len(plain) - 2, 1))} - {""}

    a, b = pieces(a), pieces(b)
    return len(a & b) / len(a | b) if a & b else 0.0


def test_best_names_equal_comparing_all(spark):
    rng = random.Random(5)
    words = ["Nor", "Ulta", "Quin", "Systems", "Holdings", "Inc.", "Corp.", "É-Tec", "A", "&", "Ros"]
    entries = [(f"T{i:02d}", " ".join(rng.choices(words, k=rng.randint(1, 4))), i, "S") for i in range(60)]
    names = {f"T{i:02d}": " ".join(rng.choices(words, k=rng.randint(1, 4))) for i in range(0, 90, 2)} | {"T01": entries[1][1], "T03": "", "T05": None, "T07": "xyz"}
    registry = spark.createDataFrame(entries, "ticker string, company_name string, cik long, subsector string")
    named = spark.createDataFrame([(t, n, 1) for t, n in names.items()], "ticker string, document_name string, document_cik long")
    found = {r.ticker: r for r in name_match.document_company_match(named, registry).collect()}
    assert set(found) == set(names)
    registered = {ticker: name for ticker, name, *_ in entries}
    for ticker, name in names.items():
        own = _similar(name, registered[ticker]) if name is not None and ticker in registered else None
        best = min(((-_similar(name or "", n), t != ticker, t) for t, n in registered.items()))
        expected = (best[2], -best[0]) if best[0] else (None, None)
        row = found[ticker]
        assert (row.similarity, row.best_ticker, row.best_similarity) == (own, *expected)
        assert row.misfiled == (None if own is None or expected[1] is None else expected[1] > own)


def test_late_rows_withdraw_alarms_and_restarts_repeat_none(spark):
    day = dt.datetime(2024, 1, 1)

    def log(*rows):
        return spark.createDataFrame(
            [(i, 1, day, t, 1, 1, day + dt.timedelta(days=d), status, None, 5, None) for i, t, d, status in rows], fetch_status.FETCH_LOG_SCHEMA
        )

    work = fresh_dir(spark, "alarms")
    log((1, "A", 0, 200), (2, "B", 0, 503), (3, "A", 200, 200), (4, "C", 150, 200)).write.parquet(f"{work}/in/1")

    def alarms():
        stream = fetch_status.fetch_log_stream(spark, f"{work}/in/*")
        rows = overdue.stream_overdue_alarms(spark, stream, f"{work}/out").collect()
        return {(r.ticker, (r.waiting_since - day).days, r.fetched_at and (r.fetched_at - day).days) for r in rows}

    assert alarms() == {("A", 0, 200), ("B", 0, None)}
    assert alarms() == {("A", 0, 200), ("B", 0, None)}
    log((5, "A", 80, 200), (3, "A", 200, 200), (6, "B", 90, 200)).write.parquet(f"{work}/in/2")
    assert alarms() == {("A", 80, 200), ("B", 0, 90), ("B", 90, None)}
