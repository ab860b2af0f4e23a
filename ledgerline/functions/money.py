"""Money rounding and money as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.constants import CENTS_TYPE


def round_cents(c: Column) -> Column:
    """Round half-even to two places, as decimal(28,2)."""
    return F.bround(c, 2).cast(CENTS_TYPE)


def dollar_text(c: Column) -> Column:
    """'$', a minus sign for negatives, comma thousands and two decimals: $-1,234.50."""
    rounded = F.bround(c, 2)
    return F.concat(F.lit("$"), F.when(rounded < 0, F.lit("-")).otherwise(F.lit("")),
                    F.format_number(F.abs(rounded), 2))


def plain_amount_text(c: Column) -> Column:
    """Plain decimal text without trailing zeros but with one fractional digit: 2500.0."""
    text = c.cast("string")
    stripped = F.when(text.contains("."), F.regexp_replace(text, r"0+$", "")).otherwise(F.concat(text, F.lit(".")))
    return F.when(stripped.endswith("."), F.concat(stripped, F.lit("0"))).otherwise(stripped)
