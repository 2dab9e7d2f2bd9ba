"""Explicit schemas.  Nothing in the package infers a schema from data."""

from __future__ import annotations

from pyspark.sql import types as T

AMOUNT = T.DecimalType(24, 4)

# One datapoint of a company-facts document.  ``fy`` is read as text and
# converted afterwards, so that a non-integer label nulls the year instead
# of invalidating the whole document.
DATAPOINT = T.StructType(
    [
        T.StructField("start", T.StringType()),
        T.StructField("end", T.StringType()),
        T.StructField("val", AMOUNT),
        T.StructField("accn", T.StringType()),
        T.StructField("fy", T.StringType()),
        T.StructField("fp", T.StringType()),
        T.StructField("form", T.StringType()),
        T.StructField("filed", T.StringType()),
        T.StructField("frame", T.StringType()),
    ]
)

# facts -> taxonomy -> tag -> units -> unit -> [datapoint].  Labels,
# descriptions and top-level fields are not declared and so are skipped.
COMPANY_FACTS = T.StructType(
    [
        T.StructField(
            "facts",
            T.MapType(
                T.StringType(),
                T.MapType(
                    T.StringType(),
                    T.StructType(
                        [T.StructField("units", T.MapType(T.StringType(), T.ArrayType(DATAPOINT)))]
                    ),
                ),
            ),
        )
    ]
)

# Rows of the landed store (one per datapoint).
LANDED_FACT = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("taxonomy", T.StringType()),
        T.StructField("tag", T.StringType()),
        T.StructField("unit", T.StringType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("period_start", T.StringType()),
        T.StructField("period_end", T.StringType()),
        T.StructField("value", AMOUNT),
        T.StructField("accession_number", T.StringType()),
        T.StructField("fiscal_year", T.IntegerType()),
        T.StructField("fiscal_period", T.StringType()),
        T.StructField("form", T.StringType()),
        T.StructField("filed", T.StringType()),
        T.StructField("frame", T.StringType()),
        T.StructField("landed_at", T.TimestampNTZType()),
    ]
)
LANDED_COLUMNS = tuple(f.name for f in LANDED_FACT.fields)

# Columns that identify one datapoint within the landed store.
DATAPOINT_KEY = ("ticker", "taxonomy", "tag", "unit", "pos")
SERIES_KEY = DATAPOINT_KEY[:-1]

# A statement CSV file (one folder per statement type).
STATEMENT_CSV = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("fiscal_year", T.IntegerType()),
        T.StructField("line_item", T.StringType()),
        T.StructField("value", AMOUNT),
        T.StructField("source_tag", T.StringType()),
    ]
)

STATEMENT_COLUMNS = ("ticker", "fiscal_year", "statement_type", "line_item", "value", "source_tag")
FACT_COLUMNS = ("ticker", "fiscal_year", "line_item", "value", "source_tag")
