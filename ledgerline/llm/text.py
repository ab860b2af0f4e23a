"""Column expressions for words of whole texts, evaluated in the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# every ASCII character that is neither a letter nor a digit
_GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# a slice length that no array reaches
_REST = 1 << 30


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case, every other character as it is."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, _CAPITALS, _CAPITALS.lower()))


def words(text: Column) -> Column:
    """Lower-cased runs of ASCII letters, digits and non-ASCII characters; a null text has none."""
    return F.array_remove(F.split(lower_ascii(F.coalesce(text, F.lit(""))), _GAP), "")


def shifted(array: Column, by: int) -> Column:
    """The array without its first `by` elements."""
    return F.slice(array, by + 1, _REST)
