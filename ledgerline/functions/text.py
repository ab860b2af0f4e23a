"""Text handling: missing-value tokens and description normalization."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.constants import MISSING_TOKENS

# Unicode white space as a Java regex class: the White_Space property plus the
# ASCII information separators that Python also treats as space.
_WHITE_SPACE_RUN = r"[\p{IsWhite_Space}\x{1C}-\x{1F}]+"


def is_missing_token(c: Column) -> Column:
    """True when the whole field equals a missing-value token; null stays null."""
    return c.isin(*MISSING_TOKENS)


def known_text(c: Column) -> Column:
    """The field itself, or null when it is null or a missing-value token."""
    return F.when(~is_missing_token(c), c)


def normalize_description(c: Column) -> Column:
    """Upper-case (full Unicode), collapse each white-space run to one space, trim."""
    return F.trim(F.regexp_replace(F.upper(c), _WHITE_SPACE_RUN, " "))


def flatten_line_breaks(c: Column) -> Column:
    """Replace each line break (CRLF, LF or CR) with one space; null becomes empty."""
    return F.regexp_replace(F.coalesce(c, F.lit("")), r"\r\n|\r|\n", " ")
