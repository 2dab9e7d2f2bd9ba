"""Studies and reports by hand-made cases with expected rows.

All companies, values and log rows are made up for the tests.
"""

import datetime as dt
from decimal import Decimal

import pytest

from ledgerlake.operators import history
from ledgerlake.plans import outlook
from ledgerlake.schemas import LANDED_FACT
from ledgerlake.sources import documents
from tests.builders import  landed_row, year


def test_restated_values_take_the_first_and_the_latest_filing(spark):
    def row(pos, value, filed, tag="Assets"):
        return landed_row("T", tag, pos, "2020-12-31", value, 2020, filed=filed)

    rows = [
        row(0, 7, "2021-05-01"), row(1, 5, "2021-02-01"), row(2, 6, "2021-02-01"), row(3, 9, "2022-02-01"), row(4, 5, "2022-02-01"),
        row(5, 4, "2021-02-01", "Same"), row(6, 4, "2022-02-01", "Same"), row(7, 1, "soon", "Undated"), row(8, 2, "2021-02-01", "Undated"),
    ]
    found = history.restated_values(spark.createDataFrame(rows, LANDED_FACT)).collect()
    assert [tuple(r)[6:] for r in found if r.tag == "Assets"] == [(5, 5, 0, 4, 1)]
    assert "Same" not in {r.tag for r in found}


@pytest.fixture(scope="module")
def company_years(spark):
    margins = {"A": 0.5, "B": 0.5, "C": 0.52, "D": 0.48, "E": 0.9, "F": None}
    rows = [(t, "Chips", 2020, m, Decimal(100 * (i % 5))) for i, (t, m) in enumerate(margins.items())] + [("Z", "Banks", 2020, 0.1, None)]
    return spark.createDataFrame(rows, "ticker string, subsector string, fiscal_year int, gross_margin double, total_revenue decimal(24,4)")


def test_loss_risk_learns_from_earlier_years_only(spark):
    schema = "ticker string, fiscal_year int, net_income decimal(24,4), net_margin double"
    rows = [(f"T{i}", fy, Decimal(i - 10), (i - 10) / 20) for i in range(40) for fy in (2019, 2020, 2021)]
    rows += [("NEW", 2021, Decimal(1), None), ("GONE", 2020, None, None)]
    found = {(r.ticker, r.fiscal_year): r for r in outlook.loss_risk(spark.createDataFrame(rows, schema)).collect()}
    assert len(found) == 81 and found["T0", 2020].next_year_loss and found["T0", 2021].next_year_loss is None
    chances = [found[f"T{i}", 2020].loss_probability for i in range(40)]
    assert chances == sorted(chances, reverse=True) and chances[0] > 0.5 > chances[39]
    later = [(t, fy, -n if fy == 2021 and n else n, -m if fy == 2021 and m else m) for t, fy, n, m in rows]
    changed = {(r.ticker, r.fiscal_year): r for r in outlook.loss_risk(spark.createDataFrame(later, schema)).collect()}
    assert all(changed[key].loss_probability == row.loss_probability for key, row in found.items() if key[1] == 2020)
    assert 0 < found["NEW", 2021].loss_probability < 1
    assert outlook.loss_risk(spark.createDataFrame([("A", 2020, Decimal(-1), -1.0)], schema)).first().loss_probability > 0.5
