"""Registry validation and connected groups of tickers and registrant numbers."""

from tests.builders import FILERS

from ledgerlake.operators import registry


def test_reasons_in_order_and_conflicts(spark):
    rows = [
        ("AAA", "A Co", 1, "S"),
        ("AAA", "A Co", 1, "S"),  # exact repeat counts once
        ("BBB", "B Co", 2, "S"),
        ("BBB", "B Two", 3, "S"),
        (None, None, None, "S"),
        ("CCC", "C Co", None, None),
    ]
    filers = spark.createDataFrame(rows, FILERS)
    bad = {(r.ticker, r.company_name): r.reasons for r in registry.validate_filer_registry(filers).collect()}
    assert bad[("BBB", "B Co")] == ["conflicting_ticker"]
    assert bad[(None, None)] == ["missing_ticker", "missing_company_name", "missing_cik"]
    assert bad[("CCC", "C Co")] == ["missing_cik", "missing_subsector"]
    assert [r.ticker for r in registry.valid_registry(filers).collect()] == ["AAA"]


def test_empty_registry(spark):
    out = registry.validate_filer_registry(spark.createDataFrame([], FILERS)).collect()
    assert len(out) == 1 and out[0].reasons == ["empty_registry"] and out[0].ticker is None
