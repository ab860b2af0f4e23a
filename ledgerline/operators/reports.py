"""Profit-and-loss, coverage and ledger reports, all small aggregations per ledger.

Every report here is a group-by on ledger (and account or month) with
map-side partial aggregation, so a ledger holding a large share of the lines
costs one partial row per task, not a skewed partition. Report layouts
(display tables with totals rows) union a handful of rows per ledger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.constants import (
    BANK, BY_AI, BY_MANUAL, BY_RULES, EXPENSE, REVENUE, SUM_TYPE, UNCATEGORIZED,
)
from ledgerline.functions.money import dollar_text, round_cents
from ledgerline.operators.config import Chart


def _typed_rows(final: DataFrame) -> DataFrame:
    return final.filter(F.col("account_type").isin(REVENUE, EXPENSE))


def account_amounts(final: DataFrame) -> DataFrame:
    """Exact amount sums per ledger, account type and account.

    `pnl_by_account` and `pnl_totals` find the same in them as in the final
    lines, so a close that needs both reads the lines once.
    """
    return final.groupBy("ledger_id", "account_type", "account").agg(F.sum("amount").alias("amount"))


def pnl_by_account(final: DataFrame) -> DataFrame:
    """Per ledger, type and account: signed sum of amounts and its absolute value."""
    agg = _typed_rows(final).groupBy("ledger_id", "account_type", "account").agg(
        F.sum("amount").cast(SUM_TYPE).alias("signed_amount"))
    return agg.select("ledger_id", "account_type", "account", "signed_amount",
                      F.abs("signed_amount").cast(SUM_TYPE).alias("amount"))


def _totals(lines: DataFrame, keys: list[str]) -> DataFrame:
    """revenue, expenses, net and result from per-account absolute sums."""
    zero = F.lit(0).cast(SUM_TYPE)
    agg = lines.groupBy(*keys).agg(
        F.coalesce(F.sum(F.when(F.col("account_type") == REVENUE, F.col("amount"))), zero).cast(SUM_TYPE).alias("revenue"),
        F.coalesce(F.sum(F.when(F.col("account_type") == EXPENSE, F.col("amount"))), zero).cast(SUM_TYPE).alias("expenses"))
    net = (F.col("revenue") - F.col("expenses")).cast(SUM_TYPE)
    return agg.select(*keys, "revenue", "expenses", net.alias("net"),
                      F.when(net >= 0, F.lit("Profit")).otherwise(F.lit("Loss")).alias("result"))


def pnl_totals(final: DataFrame) -> DataFrame:
    """Per ledger with rows: revenue and expenses as sums of absolute per-account sums.

    Ledgers whose rows are all untyped still get a row of zeros.
    """
    per_account = pnl_by_account(final)
    ledgers = final.select("ledger_id").distinct()
    lines = ledgers.join(per_account, "ledger_id", "left")
    return _totals(lines, ["ledger_id"])


def monthly_pnl(final: DataFrame) -> DataFrame:
    """Per ledger and calendar month, the profit-and-loss totals of that month alone."""
    with_month = final.withColumn("month", F.trunc("date", "month"))
    per_account = (_typed_rows(with_month)
                   .groupBy("ledger_id", "month", "account_type", "account")
                   .agg(F.abs(F.sum("amount")).alias("amount")))
    months = with_month.select("ledger_id", "month").distinct()
    return _totals(months.join(per_account, ["ledger_id", "month"], "left"), ["ledger_id", "month"])


def headline_metrics(final: DataFrame) -> DataFrame:
    """Per ledger: signed revenue sum and the absolute value of the whole expense sum."""
    zero = F.lit(0).cast(SUM_TYPE)
    agg = final.groupBy("ledger_id").agg(
        F.coalesce(F.sum(F.when(F.col("account_type") == REVENUE, F.col("amount"))), zero).cast(SUM_TYPE).alias("revenue"),
        F.abs(F.coalesce(F.sum(F.when(F.col("account_type") == EXPENSE, F.col("amount"))), zero)).cast(SUM_TYPE).alias("expenses"))
    net = (F.col("revenue") - F.col("expenses")).cast(SUM_TYPE)
    return agg.select("ledger_id", "revenue", "expenses", net.alias("net"),
                      F.when(net >= 0, F.lit("Profit")).otherwise(F.lit("Loss")).alias("result"))


def pnl_summary(totals: DataFrame) -> DataFrame:
    """Three signed rows per ledger: Revenue, Expenses (negated) and Net Profit."""
    return totals.select("ledger_id", F.inline(F.array(
        F.struct(F.lit("Revenue").alias("category"), F.col("revenue").cast(SUM_TYPE).alias("amount")),
        F.struct(F.lit("Expenses").alias("category"), (-F.col("expenses")).cast(SUM_TYPE).alias("amount")),
        F.struct(F.lit("Net Profit").alias("category"), F.col("net").cast(SUM_TYPE).alias("amount")),
    )))


def trial_balance_report(balances: DataFrame) -> DataFrame:
    """Display table per ledger: accounts by name, then TOTALS; money as dollar text."""
    totals = balances.groupBy("ledger_id").agg(
        F.sum("debit").alias("debit"), F.sum("credit").alias("credit"), F.sum("balance").alias("balance"))
    rows = (balances.select("ledger_id", F.lit(0).alias("_section"), "account", "debit", "credit", "balance")
            .unionByName(totals.select("ledger_id", F.lit(1).alias("_section"), F.lit("TOTALS").alias("account"),
                                       "debit", "credit", "balance")))
    # A handful of rows per ledger, so the window partitions stay small
    # whatever the ledger's line count.
    w = Window.partitionBy("ledger_id").orderBy("_section", F.col("account").cast("binary"))
    return rows.select("ledger_id", F.row_number().over(w).alias("line"), "account",
                       dollar_text(F.col("debit")).alias("debit"),
                       dollar_text(F.col("credit")).alias("credit"),
                       dollar_text(F.col("balance")).alias("balance"))


def pnl_statement(by_account: DataFrame, totals: DataFrame) -> DataFrame:
    """Statement per ledger: revenue lines and total, expense lines and total, net.

    Amounts are absolute. A section without accounts still shows its total.
    """
    accounts = by_account.select(
        "ledger_id",
        F.when(F.col("account_type") == REVENUE, F.lit(0)).otherwise(F.lit(2)).alias("_order"),
        F.when(F.col("account_type") == REVENUE, F.lit("revenue")).otherwise(F.lit("expenses")).alias("section"),
        F.col("account").alias("label"), F.col("amount").cast(SUM_TYPE).alias("amount"))
    summary = totals.select("ledger_id", F.inline(F.array(
        F.struct(F.lit(1).alias("_order"), F.lit("revenue").alias("section"),
                 F.lit("TOTAL REVENUE").alias("label"), F.col("revenue").cast(SUM_TYPE).alias("amount")),
        F.struct(F.lit(3).alias("_order"), F.lit("expenses").alias("section"),
                 F.lit("TOTAL EXPENSES").alias("label"), F.col("expenses").cast(SUM_TYPE).alias("amount")),
        F.struct(F.lit(4).alias("_order"), F.lit("net").alias("section"),
                 F.when(F.col("net") >= 0, F.lit("NET PROFIT")).otherwise(F.lit("NET LOSS")).alias("label"),
                 F.abs("net").cast(SUM_TYPE).alias("amount")),
    )))
    rows = accounts.unionByName(summary)
    w = Window.partitionBy("ledger_id").orderBy("_order", F.col("label").cast("binary"))
    return rows.select("ledger_id", F.row_number().over(w).alias("line"), "section", "label", "amount")


def coverage(categorized: DataFrame, final: DataFrame) -> DataFrame:
    """Per ledger: rule coverage after the first tier and provenance of the final books."""
    first = categorized.groupBy("ledger_id").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("account") != UNCATEGORIZED).alias("rules_categorized"))
    last = final.groupBy("ledger_id").agg(
        F.count_if(F.col("categorized_by") == BY_RULES).alias("by_rules"),
        F.count_if(F.col("categorized_by") == BY_AI).alias("by_ai"),
        F.count_if(F.col("categorized_by") == BY_MANUAL).alias("manual"),
        F.count_if(F.col("account") == UNCATEGORIZED).alias("uncategorized"))
    pct = F.bround(F.col("rules_categorized") * F.lit(100).cast("decimal(10,0)") / F.col("total"), 1)
    return first.join(last, "ledger_id", "left").select(
        "ledger_id", "total", "rules_categorized",
        (F.col("total") - F.col("rules_categorized")).alias("pending_after_rules"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("by_rules", "by_ai", "manual", "uncategorized")],
        pct.cast("decimal(4,1)").alias("pct_rules"))


def bank_balance_check(balances: DataFrame, final: DataFrame) -> DataFrame:
    """Per ledger with journal lines: Bank balance against the sum of settled amounts."""
    bank = (balances.groupBy("ledger_id")
            .agg(F.coalesce(F.sum(F.when(F.col("account") == BANK, F.col("balance"))),
                            F.lit(0)).alias("_bank")))
    settled = (final.filter((F.col("account") != UNCATEGORIZED) & (F.col("account") != BANK))
               .groupBy("ledger_id").agg(F.sum("amount").alias("_sum")))
    joined = bank.join(settled, "ledger_id", "left")
    bank_balance = round_cents(F.col("_bank"))
    settled_sum = round_cents(F.coalesce(F.col("_sum"), F.lit(0)))
    return joined.select("ledger_id", bank_balance.alias("bank_balance"), settled_sum.alias("settled_sum"),
                         round_cents(bank_balance - settled_sum).alias("difference"))


def unused_accounts(balances: DataFrame, chart: Chart) -> DataFrame:
    """Per ledger with books, the chart accounts without a trial balance row.

    Each ledger's row is expanded into the chart's accounts (a small, fixed
    list) and the used ones are removed with an anti-join on (ledger, account).
    """
    ledgers = balances.select("ledger_id").distinct()
    accounts = F.array(*[F.struct(F.lit(a).alias("account"), F.lit(t).alias("account_type"))
                         for a, t, _ in chart.accounts])
    candidates = ledgers.select("ledger_id", F.inline(accounts))
    return candidates.join(balances.select("ledger_id", "account"), ["ledger_id", "account"], "left_anti").select(
        "ledger_id", "account", "account_type")


def ledger_activity(ledgers: DataFrame, clean: DataFrame) -> DataFrame:
    """Per ledger in the ledger table: clean line count, date range, money in and out."""
    zero = F.lit(0).cast(SUM_TYPE)
    agg = clean.groupBy("ledger_id").agg(
        F.count(F.lit(1)).alias("lines"), F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.sum(F.when(F.col("amount") > 0, F.col("amount"))).alias("money_in"),
        F.sum(F.when(F.col("amount") < 0, -F.col("amount"))).alias("money_out"))
    joined = ledgers.select("ledger_id", "ledger_name").join(agg, "ledger_id", "left")
    money_in = F.coalesce(F.col("money_in"), zero).cast(SUM_TYPE)
    money_out = F.coalesce(F.col("money_out"), zero).cast(SUM_TYPE)
    return joined.select("ledger_id", "ledger_name", F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("lines"),
                         "first_date", "last_date", money_in.alias("money_in"), money_out.alias("money_out"),
                         (money_in - money_out).cast(SUM_TYPE).alias("net"))


def close_summary(final: DataFrame, posted: DataFrame, balances: DataFrame) -> DataFrame:
    """Per ledger: its lines, those still open, and the profit and loss and bank balance of the posted ones."""
    def or_zero(value, kind: str):
        return F.coalesce(value, F.lit(0)).cast(kind)

    still_open = F.col("account") == UNCATEGORIZED
    counts = final.groupBy("ledger_id").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(still_open).alias("open_lines"),
        or_zero(F.sum(F.when(still_open, F.col("amount"))), SUM_TYPE).alias("open_amount"))
    bank = balances.where(F.col("account") == BANK).select("ledger_id", F.col("balance").alias("bank_balance"))
    return counts.join(pnl_totals(posted), "ledger_id", "left").join(bank, "ledger_id", "left").select(
        "ledger_id", "lines", "open_lines", "open_amount",
        *[or_zero(F.col(name), SUM_TYPE).alias(name) for name in ("revenue", "expenses", "net")],
        or_zero(F.col("bank_balance"), balances.schema["balance"].dataType).alias("bank_balance"))
