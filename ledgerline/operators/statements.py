"""Checking export files against the running balance that the bank wrote into them.

Neighbouring records are compared in blocks, and the blocks' edges with each
other, so that one file may span many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.constants import AMOUNT_TYPE
from ledgerline.functions.numbers import parse_number
from ledgerline.operators.cleaning import line_amount


def balance_columns(records: DataFrame) -> DataFrame:
    """Per file, the 1-based place of the leftmost header field named 'balance'."""
    names = records.where("record_no = 0").select("file_id", F.posexplode("fields").alias("place", "name"))
    return (names.where(F.lower(F.trim("name")) == "balance")
            .groupBy("file_id").agg((F.min("place") + 1).alias("balance_col")))


def _breaks(balance: str, before: str, amount: str) -> Column:
    """Whether a balance isn't the one before plus the amount, or one of them is unknown."""
    return ~F.coalesce(F.col(balance) == F.col(before) + F.col(amount), F.lit(False))


def statement_balances(mapped: DataFrame, balance_cols: DataFrame, block_records: int = 1 << 16) -> DataFrame:
    """Per file: data records, breaks in its chain of balances, and its opening and closing balance.

    `mapped` holds the records of mapped files with all their `fields`. The
    opening balance is the first record's without its amount. Unknown numbers
    break the chain and leave the balances that need them null.
    """
    lines = mapped.join(balance_cols, "file_id").select(
        "file_id", "record_no", F.floor(F.col("record_no") / block_records).alias("block"), line_amount().alias("amount"),
        parse_number(F.try_element_at("fields", F.col("balance_col"))).alias("balance"))
    within = Window.partitionBy("file_id", "block").orderBy("record_no")
    lines = lines.withColumns({"place": F.row_number().over(within), "before": F.lag("balance").over(within)})
    ends = F.struct("balance", "amount")
    blocks = lines.groupBy("file_id", "block").agg(
        F.count("*").alias("records"), F.count_if((F.col("place") > 1) & _breaks("balance", "before", "amount")).alias("breaks"),
        F.min_by(ends, "record_no").alias("first"), F.max_by(ends, "record_no").alias("last"))
    across = Window.partitionBy("file_id").orderBy("block")
    blocks = blocks.withColumns({"place": F.row_number().over(across), "before": F.lag("last.balance").over(across)})
    edge = (F.col("place") > 1) & _breaks("first.balance", "before", "first.amount")
    opening = F.min_by("first", "block")
    return blocks.groupBy("file_id").agg(
        F.sum("records").alias("records"), (F.sum("breaks") + F.count_if(edge)).alias("breaks"),
        (opening["balance"] - opening["amount"]).try_cast(AMOUNT_TYPE).alias("opening"),
        F.max_by("last", "block")["balance"].alias("closing"))
