"""Ratios, growth rates, medians and percentile ranks on hand-made company-years."""

from decimal import ROUND_DOWN, Decimal

from pyspark.sql import types as T

from ledgerlake.functions import metrics
from ledgerlake.plans import semantic

FACT = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("fiscal_year", T.IntegerType()),
        T.StructField("line_item", T.StringType()),
        T.StructField("value", T.DecimalType(24, 4)),
        T.StructField("source_tag", T.StringType()),
    ]
)
DIM = "ticker string, company_name string, subsector string"


def fact(spark, rows):
    return spark.createDataFrame(
        [(t, y, i, None if v is None else Decimal(str(v)), "T" if v is not None else "MISSING") for t, y, i, v in rows], FACT
    )


def test_ratios_next_to_a_half_round_exactly(spark):
    revenue = Decimal("99999999999999999999.9999")
    below = (revenue * Decimal("0.12345")).quantize(Decimal("0.0001"), ROUND_DOWN)
    amounts = [(below, revenue), (below + Decimal("0.0001"), revenue), (Decimal("-12345"), Decimal(100000)), (Decimal(1), None)]
    rows = spark.createDataFrame(list(enumerate(amounts)), "id int, of struct<n:decimal(24,4),d:decimal(24,4)>")
    got = rows.select("id", metrics.rounded_ratio("of.n", "of.d")).orderBy("id").collect()
    assert [r[1] for r in got] == [0.1234, 0.1235, -0.1235, None]


def _peer_fact(spark, margins):
    rows = []
    for i, m in enumerate(margins):
        t = f"T{i}"
        rows.append((t, 2020, "total_revenue", 10))
        rows.append((t, 2020, "gross_profit", None if m is None else m * 10))
        rows.append((t, 2020, "net_income", 1))
    dim = spark.createDataFrame([(f"T{i}", f"Co {i}", "S") for i in range(len(margins))], DIM)
    return fact(spark, rows), dim


def test_lone_company(spark):
    f, dim = _peer_fact(spark, [0.5])
    r = semantic.semantic_views(f, dim)["peer_comparison"].collect()[0]
    assert (r.gross_margin_variance_vs_subsector, r.gross_margin_percentile_in_subsector) == (0.0, 0.0)
    assert r.peer_comparison_available is False
