"""The Spark jobs against the DuckDB statements of the same rules."""

import decimal
import math

import duckdb
import pytest

from ledgerlake.plans import jobs
from ledgerlake.plans.expected_sql import EXPECTED_SQL

TABLES = ("filers", "fact_points", "filer_documents", "fetch_attempts", "line_item_tags")


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return str(v.quantize(decimal.Decimal("0.0001")))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_root):
    folder = f"{data_root}/{request.param}"
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return folder, con


@pytest.mark.parametrize("name", sorted(EXPECTED_SQL))
def test_job_matches_sql(spark, case, name):
    folder, con = case
    df = getattr(jobs, name)(spark, folder) if name != "dim_company" else jobs.dim_company(spark, folder)
    result = con.execute(EXPECTED_SQL[name])
    assert [c[0] for c in result.description] == df.columns
    assert _rows(df.collect()) == _rows(result.fetchall())
