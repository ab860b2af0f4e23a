"""Month-end balance sheets: what each business has, owes and is worth.

Journal lines and hand-written entries are summed by month and account first;
all that follows works on these sums.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.constants import ASSET, SUM_TYPE

LIABILITY, EQUITY = "LIABILITY", "EQUITY"
EARNINGS, OPENING_DIFFERENCE = "Current Earnings", "Opening Difference"


def account_types(chart: DataFrame, balance_accounts: DataFrame) -> DataFrame:
    """Every account with its type, the chart's where both tables name it."""
    chart = chart.select("account", "account_type")
    return chart.unionByName(balance_accounts.select("account", "account_type").join(chart, "account", "left_anti"))


def judged_entries(hand_entries: DataFrame, types: DataFrame) -> DataFrame:
    """Hand-written entries with the `reason` for which one can't be posted, or null."""
    judged = hand_entries
    for side in ("debit", "credit"):
        known = types.select(F.col("account").alias(f"{side}_account"), F.lit(True).alias(f"{side}_known"))
        judged = judged.join(known, f"{side}_account", "left")
    return judged.withColumn("reason", F.when(F.col("debit_known").isNull(), "unknown debit account")
                             .when(F.col("credit_known").isNull(), "unknown credit account")).drop("debit_known", "credit_known")


def judged_openings(opening_balances: DataFrame, types: DataFrame) -> DataFrame:
    """Opening balances with their account's type and the `reason` for which one can't stand, or null."""
    judged = opening_balances.join(types, "account", "left")
    return judged.withColumn("reason", F.when(F.col("account_type").isNull(), "unknown account")
                             .when(~F.col("account_type").isin(ASSET, LIABILITY, EQUITY), "account without opening balance"))


def _is_on_sheet() -> Column:
    return F.coalesce(F.col("account_type").isin(ASSET, LIABILITY, EQUITY), F.lit(False))


def monthly_sums(journal: DataFrame, entries: DataFrame, types: DataFrame) -> DataFrame:
    """Debits minus credits per ledger, month and asset, liability or equity account.

    All other accounts of a ledger and month share one row, whose account is
    null: a balance sheet only shows what they earned together. `entries` are
    the accepted ones. The types are broadcast, since half of all journal lines
    are in one account.
    """
    sides = F.array(F.struct(F.col("debit_account").alias("account"), F.col("amount").alias("net")),
                    F.struct(F.col("credit_account").alias("account"), (-F.col("amount")).alias("net")))
    moves = journal.select("ledger_id", "date", "account", (F.col("debit") - F.col("credit")).alias("net")).unionByName(
        entries.select("ledger_id", F.col("entry_date").alias("date"), F.inline(sides)))
    return (moves.join(F.broadcast(types), "account", "left")
            .select("ledger_id", F.trunc("date", "month").alias("month"), "net",
                    F.when(_is_on_sheet(), F.col("account")).alias("account"),
                    F.when(_is_on_sheet(), F.col("account_type")).alias("account_type"))
            .groupBy("ledger_id", "month", "account", "account_type").agg(F.sum("net").cast(SUM_TYPE).alias("net")))


def balance_sheet(by_month: DataFrame, openings: DataFrame) -> DataFrame:
    """Per ledger, active month and asset, liability or equity account: the balance at the month's end.

    `by_month` has the `monthly_sums`, best read from a table since they are
    needed several times; `openings` are the accepted ones. Revenue and expenses
    until then show as Current Earnings, and what the opening balances don't add
    up to as Opening Difference, so assets equal liabilities plus equity.
    """
    months = by_month.select("ledger_id", "month").distinct()
    zero = F.lit(0).cast(SUM_TYPE)

    opened = openings.groupBy("ledger_id", "account", "account_type").agg(F.sum("balance").cast(SUM_TYPE).alias("opening"))
    accounts = (by_month.where("account is not null")
                .select("ledger_id", "account", "account_type", F.col("month").alias("since"), zero.alias("opening"))
                .unionByName(opened.withColumn("since", F.lit("0001-01-01").cast("date")))
                .groupBy("ledger_id", "account", "account_type").agg(F.min("since").alias("since"), F.sum("opening").alias("opening")))
    until = Window.partitionBy("ledger_id", "account").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    listed = (months.join(accounts, "ledger_id").where("month >= since")  # a ledger has few months and accounts
              .join(by_month.select("ledger_id", "month", "account", "net"), ["ledger_id", "month", "account"], "left"))
    total = F.col("opening") + F.sum(F.coalesce("net", zero)).over(until)
    listed = listed.select("ledger_id", "month", "account_type", "account",
                           F.when(F.col("account_type") == ASSET, total).otherwise(-total).cast(SUM_TYPE).alias("balance"))

    so_far = Window.partitionBy("ledger_id").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earned = by_month.groupBy("ledger_id", "month").agg(F.sum(F.when(F.col("account").isNull(), -F.col("net")).otherwise(zero)).alias("earned"))
    difference = openings.groupBy("ledger_id").agg(F.sum("balance").alias("difference"))
    extra = earned.withColumn("earned", F.sum("earned").over(so_far)).join(difference, "ledger_id", "left").select(
        "ledger_id", "month", F.lit(EQUITY).alias("account_type"), F.inline(F.array(
            F.struct(F.lit(EARNINGS).alias("account"), F.col("earned").cast(SUM_TYPE).alias("balance")),
            F.struct(F.lit(OPENING_DIFFERENCE).alias("account"), F.coalesce("difference", zero).cast(SUM_TYPE).alias("balance")))))
    return listed.unionByName(extra)


def unbalanced_sheets(sheets: DataFrame) -> DataFrame:
    """Ledgers and months whose assets differ from liabilities plus equity."""
    signed = F.when(F.col("account_type") == ASSET, F.col("balance")).otherwise(-F.col("balance"))
    return sheets.groupBy("ledger_id", "month").agg(F.sum(signed).alias("difference")).where("difference <> 0")
