"""Double-entry journal and the balances read from it.

Posting is a generator over each row (two lines per settled transaction)
with no shuffle. Balances are sums by (ledger, account): 'Bank' sits on half
of all journal lines and one ledger may hold a large share of them, so the
sums rely on map-side partial aggregation; the journal is never repartitioned
by account.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.constants import AMOUNT_TYPE, BANK, SUM_TYPE, UNCATEGORIZED
from ledgerline.functions.money import round_cents

JOURNAL_COLUMNS = ["line_id", "side", "ledger_id", "date", "description", "account",
                   "debit", "credit", "entry_type"]
BALANCE_COLUMNS = ["ledger_id", "account", "debit", "credit", "balance"]
_SIDES_TYPE = "array<struct<side:int,account:string,debit:decimal(20,4),credit:decimal(20,4),entry_type:string>>"


def post_journal(final: DataFrame, bank: str = BANK, only=None) -> DataFrame:
    """Two lines per row not 'Uncategorized', each for |amount|, debit side first.

    amount < 0 debits the row's account and credits the bank; otherwise (zero
    included) the bank is debited and the row's account credited. Only the
    sign decides. `only`, a boolean column, further limits the rows posted.
    """
    zero = F.lit(0).cast(AMOUNT_TYPE)
    size = F.abs(F.col("amount")).cast(AMOUNT_TYPE)
    out = F.col("amount") < 0
    side1 = F.struct(F.lit(1).alias("side"),
                     F.when(out, F.col("account")).otherwise(F.lit(bank)).alias("account"),
                     size.alias("debit"), zero.alias("credit"), F.lit("Debit").alias("entry_type"))
    side2 = F.struct(F.lit(2).alias("side"),
                     F.when(out, F.lit(bank)).otherwise(F.col("account")).alias("account"),
                     zero.alias("debit"), size.alias("credit"), F.lit("Credit").alias("entry_type"))
    # Pending rows generate no lines. A filter on the account would be pushed
    # below the projection that computes it and repeat the categorizing
    # expressions; an empty array keeps them evaluated once per row.
    posted = F.col("account") != UNCATEGORIZED
    if only is not None:
        posted = posted & F.coalesce(only, F.lit(False))
    sides = F.when(posted, F.array(side1, side2)).otherwise(F.array().cast(_SIDES_TYPE))
    return final.select("line_id", "ledger_id", "date", "description", F.inline(sides)).select(*JOURNAL_COLUMNS)


def journal_listing(journal: DataFrame) -> DataFrame:
    """Journal lines with a positive side; the empty side is shown as null."""
    return journal.filter((F.col("debit") > 0) | (F.col("credit") > 0)).select(
        "line_id", "side", "ledger_id", "date", "description", "account",
        F.nullif(F.col("debit"), F.lit(0)).alias("debit"),
        F.nullif(F.col("credit"), F.lit(0)).alias("credit"))


def account_sums(journal: DataFrame) -> DataFrame:
    """Exact debit and credit sums per ledger and account.

    `trial_balance` and `balance_check` find the same in them as in the journal
    lines, so a close that needs both reads the journal once.
    """
    return journal.groupBy("ledger_id", "account").agg(F.sum("debit").alias("debit"), F.sum("credit").alias("credit"))


def balances(journal: DataFrame, keys: list[str]) -> DataFrame:
    """Debit and credit sums and balance for each combination of `keys`, rounded after subtracting."""
    agg = journal.groupBy(*keys).agg(F.sum("debit").alias("_d"), F.sum("credit").alias("_c"))
    return agg.select(*keys, round_cents(F.col("_d")).alias("debit"), round_cents(F.col("_c")).alias("credit"),
                      round_cents(F.col("_d") - F.col("_c")).alias("balance"))


def trial_balance(journal: DataFrame) -> DataFrame:
    """Per ledger and account: debit and credit sums and balance, rounded after subtracting."""
    return balances(journal, ["ledger_id", "account"]).select(*BALANCE_COLUMNS)


def monthly_trial_balance(journal: DataFrame) -> DataFrame:
    """Per ledger, calendar month and account, as `trial_balance` does per ledger."""
    with_month = journal.withColumn("month", F.trunc("date", "month"))
    return balances(with_month, ["ledger_id", "month", "account"]).select(
        "ledger_id", "month", "account", "debit", "credit", "balance")


def balance_check(journal: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Per ledger: exact debit and credit totals, their difference, and balanced or not."""
    agg = journal.groupBy("ledger_id").agg(
        F.coalesce(F.sum("debit"), F.lit(0)).cast(SUM_TYPE).alias("total_debit"),
        F.coalesce(F.sum("credit"), F.lit(0)).cast(SUM_TYPE).alias("total_credit"))
    diff = F.abs(F.col("total_debit") - F.col("total_credit")).cast(SUM_TYPE)
    return agg.select("ledger_id", "total_debit", "total_credit", diff.alias("difference"),
                      (diff < F.lit(tolerance).cast("decimal(10,4)")).alias("balanced"))
