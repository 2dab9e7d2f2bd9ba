"""Strict parsing of the raw date text found in XBRL datapoints."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A date is a four-digit year, a month and a day of one or two digits, joined
# by '-', and nothing else.  The pattern rejects '2018', '20200331', time parts
# padding and line breaks; the cast then rejects days that do not exist.  Within that
# shape a plain cast parses exactly like the 'yyyy-M-d' pattern and is several
# times cheaper.
DATE_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"


def parse_date(text: Column | str) -> Column:
    """Parsed date, or NULL when the text is absent or not a real calendar day."""
    col = F.col(text) if isinstance(text, str) else text
    return F.when(col.rlike(DATE_TEXT_PATTERN), col.try_cast("date"))


def is_bad_date(text: Column | str) -> Column:
    """True when the text is present but does not parse (empty text is bad)."""
    col = F.col(text) if isinstance(text, str) else text
    return col.isNotNull() & parse_date(col).isNull()
