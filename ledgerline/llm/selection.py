"""Picking the rows of a large table that a much smaller table names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_ROWS = 1_000_000  # ids up to this many are sent to every executor (about 50 MB)


def sized(ids: DataFrame) -> DataFrame:
    """The table marked to be sent to all executors if it has few rows."""
    return F.broadcast(ids) if ids.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else ids


def rows_named(rows: DataFrame, ids: DataFrame, column: str) -> DataFrame:
    """The rows whose `column` is in the one-column table `ids`, a null matching a null.

    Few ids travel to the rows; more of them are joined by a shuffle.
    """
    named = sized(ids.toDF("named_id"))
    return rows.join(named, rows[column].eqNullSafe(named["named_id"]), "left_semi")


def rows_not_named(rows: DataFrame, ids: DataFrame, column: str) -> DataFrame:
    """The rows whose `column` is not in the one-column table `ids`, a null matching a null."""
    named = sized(ids.toDF("named_id"))
    return rows.join(named, rows[column].eqNullSafe(named["named_id"]), "left_anti")
