"""Odd texts in documents, dates and tickers.  All content is made up for the tests."""

import pytest
from pyspark.sql import functions as F

from ledgerlake.functions.dates import parse_date
from ledgerlake.operators.history import amendment_changes
from ledgerlake.schemas import LANDED_FACT
from ledgerlake.sources import documents
from tests.builders import landed_row, year

NOT_ONE_OBJECT = [
    "{'a':1}", '{"a":1}] x [', '{"a":1} x', '{"a":1}{"b":2}', '{"a":1},{"b":2}', '{"a":1},', "[1]", '"{"', "null",
    '{"a":NaN}', '{"a":01}', '{"a":1', '{"a":[1,]}', "{a:1}", '{"a":"x\ny"}', "", None,
]


def test_only_one_whole_json_object_is_a_document(spark):
    valid = ["{}", ' {"a":[1,{"b":null}]}\n', '{"a":1e5,"b":"\\u00e9"}']
    bodies = spark.createDataFrame([(b,) for b in valid + NOT_ONE_OBJECT], "body string")
    accepted = [r.body for r in bodies.where(documents.is_json_object()).collect()]
    assert accepted == valid


@pytest.mark.parametrize("text", ["2020-01-05\n", " 2020-01-05", "2020-01-05T00", "2020-02-30", "", "2020-01-05\r\n"])
def test_a_date_with_anything_around_it_is_none(spark, text):
    assert spark.range(1).select(parse_date(F.lit(text))).first()[0] is None


def test_amended_values_meet_the_earliest_original_that_differs(spark):
    def rows(tag, originals, amended):
        reports = [("10-K", value, f"2021-02-{day:02d}") for day, value in enumerate(originals, 10)]
        reports.append(("10-K/A", amended, "2021-03-12"))
        for pos, (form, value, filed) in enumerate(reports):
            row = list(landed_row("T", tag, pos, "2020-12-31", value or 0, 2020, form=form, filed=filed))
            yield (*row[:7], None if value is None else row[7], *row[8:])

    given = [
        *rows("missing first", [None, 5], 7),
        *rows("equal first", [7, 5, 6], 7),
        *rows("all equal", [7, 7], 7),
        *rows("no value now", [4, 5], None),
    ]
    found = amendment_changes(spark.createDataFrame(given, LANDED_FACT)).collect()
    assert {(r.tag, r.original_value, r.amended_value, r.days_later) for r in found} == {
        ("missing first", 5, 7, 29),
        ("equal first", 5, 7, 29),
        ("no value now", 4, None, 30),
    }
