"""Plain-number parsing of amount text into exact decimals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.constants import AMOUNT_TYPE

# Optional surrounding white space, an optional sign, digits with an optional
# decimal point, and an optional exponent. Thousands separators, currency
# signs and brackets do not match.
_NUMBER = r"^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*$"


def is_number_text(c: Column) -> Column:
    """True when the text reads as a plain number (null for null text)."""
    return c.rlike(_NUMBER)


def parse_number(c: Column) -> Column:
    """Text to decimal(20,4), rounded half-up past four places; null if not a number.

    The cast only sees what a regular expression took for a plain number, never
    text Spark would read more leniently. Other text gives an empty match, which
    is no number.
    """
    return F.regexp_extract(c, _NUMBER, 1).try_cast(AMOUNT_TYPE)
