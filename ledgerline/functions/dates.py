"""Date parsing by a ledger's ordered list of formats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.constants import DAY_FIRST_FORMATS, MONTH_FIRST, MONTH_FIRST_FORMATS


def _shape_of(text: Column, formats) -> Column:
    """The pattern of the format whose shape the text has, or null. The shapes of one list exclude each other."""
    return F.coalesce(*[F.when(text.rlike(shape), F.lit(pattern)) for _, shape, pattern in formats])


def parse_date_columns(df, text: Column, date_order: Column, date_col: str = "date", fmt_col: str = "date_fmt"):
    """Add the parsed date and the name of the format that fit, by the ledger's date order.

    Day-first ledgers (and ledgers of unknown order) try the day-first list,
    month-first ledgers the month-first list. Each format must match the
    whole text as a real calendar date; time of day is dropped. A text is
    compared with one shape after the other up to the one that it has, and
    parsed at most once. The text, the shape and the date are columns of
    their own, so none is computed again where it is used.
    """
    names = {pattern: name for name, _, pattern in (*DAY_FIRST_FORMATS, *MONTH_FIRST_FORMATS)}
    shape = F.when(date_order == F.lit(MONTH_FIRST), _shape_of(F.col("_text"), MONTH_FIRST_FORMATS)).otherwise(
        _shape_of(F.col("_text"), DAY_FIRST_FORMATS))
    date = F.coalesce(*[F.when(F.col("_shape") == pattern, F.try_to_date("_text", pattern)) for pattern in names])
    fmt = F.coalesce(*[F.when(F.col("_shape") == pattern, F.lit(name)) for pattern, name in names.items()])
    return (df.withColumn("_text", text).withColumn("_shape", shape).withColumn(date_col, date)
            .withColumn(fmt_col, F.when(F.col(date_col).isNotNull(), fmt)).drop("_text", "_shape"))


def utc_date(instant: Column) -> Column:
    """The UTC calendar day of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(instant) / 86_400).cast("int"))
