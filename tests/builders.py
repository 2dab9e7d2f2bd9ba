"""Builders of small input tables for hand-made cases.  All content is made up."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal
from pyspark.sql import types as T
from ledgerlake.streaming.fetch_status import FETCH_LOG_SCHEMA

FILERS = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("company_name", T.StringType()),
        T.StructField("cik", T.LongType()),
        T.StructField("subsector", T.StringType()),
    ]
)

FETCHED = dt.datetime(2025, 2, 18, 1, 0, 0)


def point(end, val, fy, start=None, form="10-K", filed=None, accn="0000000001-20-000001"):
    p = {"end": end, "val": val, "accn": accn, "fy": fy, "fp": "FY", "form": form, "filed": filed or f"{fy + 1}-02-15"}
    if start is not None:
        p["start"] = start
    return p


def document(tags: dict, taxonomy="us-gaap", unit="USD") -> str:
    """A company-facts body: {tag: [datapoint, ...]}."""
    return json.dumps(
        {"cik": 1, "entityName": "Test Co", "facts": {taxonomy: {t: {"label": t, "units": {unit: pts}} for t, pts in tags.items()}}}
    )


def year(fy, val, tag_start=True):
    """A full-year duration datapoint of fiscal year ``fy``."""
    return point(f"{fy}-12-31", val, fy, start=f"{fy}-01-01" if tag_start else None)


def instant(fy, val, **kw):
    return point(f"{fy}-12-31", val, fy, **kw)


def landed_row(ticker, tag, pos, end, value, fy, start=None, form="10-K", filed=None, unit="USD", taxonomy="us-gaap"):
    return (
        ticker,
        taxonomy,
        tag,
        unit,
        pos,
        start,
        end,
        Decimal(str(value)),
        "0000000001-20-000001",
        fy,
        "FY",
        form,
        filed or f"{fy + 1}-02-15",
        None,
        dt.datetime(2024, 3, 4, 1, 0, 0),
    )
