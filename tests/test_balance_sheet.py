"""Balance sheets of small hand-made books, odd rows included, and how often their journal is read."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from ledgerline.operators.balance_sheet import balance_sheet, monthly_sums

JAN, MAR = date(2024, 1, 1), date(2024, 3, 1)


@pytest.fixture()
def books(spark, scratch_dir):
    """Journal, accepted entries, accepted opening balances and account types."""
    journal = [(1, date(2024, 1, 5), "Bank", 100, 0), (1, date(2024, 1, 5), "Sales", 0, 100),
               (1, date(2024, 3, 9), "Rent", 30, 0), (1, date(2024, 3, 9), "Bank", 0, 30),
               (1, date(2024, 3, 9), "Unheard of", 5, 0), (1, date(2024, 3, 9), None, 0, 5)]
    entries = [(1, date(2024, 3, 31), "Van", "Loan", 40), (1, date(2024, 3, 31), "Van", "Sales", None),
               (1, None, "Van", "Sales", 7), (None, date(2024, 3, 31), "Van", "Sales", 9), (2, date(2024, 1, 31), "Rent", "Sales", None)]
    openings = [(1, "Bank", "ASSET", 10), (1, "Bank", "ASSET", 1), (3, "Bank", "ASSET", 8)]
    types = [("Bank", "ASSET"), ("Van", "ASSET"), ("Loan", "LIABILITY"), ("Sales", "REVENUE"), ("Rent", "EXPENSE")]
    spark.createDataFrame([(*row[:3], *map(Decimal, row[3:])) for row in journal],
                          "ledger_id long, date date, account string, debit decimal(20,4), credit decimal(20,4)").write.parquet(f"{scratch_dir}/journal")
    return (spark.read.parquet(f"{scratch_dir}/journal"),
            spark.createDataFrame([(*row[:4], None if row[4] is None else Decimal(row[4])) for row in entries],
                                  "ledger_id long, entry_date date, debit_account string, credit_account string, amount decimal(20,4)"),
            spark.createDataFrame([(*row[:3], Decimal(row[3])) for row in openings],
                                  "ledger_id long, account string, account_type string, balance decimal(20,4)"),
            spark.createDataFrame(types, "account string, account_type string"))


def test_balances_of_odd_rows(books):
    journal, entries, openings, types = books
    found = balance_sheet(monthly_sums(journal, entries, types), openings)
    assert {(r["ledger_id"], r["month"], r["account"]): r["balance"] for r in found.collect()} == {
        (1, JAN, "Bank"): 111, (1, JAN, "Current Earnings"): 107, (1, JAN, "Opening Difference"): 11,
        (1, MAR, "Bank"): 81, (1, MAR, "Van"): 40, (1, MAR, "Loan"): 40,
        (1, MAR, "Current Earnings"): 77, (1, MAR, "Opening Difference"): 11,
        (1, None, "Current Earnings"): 7, (1, None, "Opening Difference"): 11,
        (2, JAN, "Current Earnings"): None, (2, JAN, "Opening Difference"): 0,
        (None, MAR, "Current Earnings"): 9, (None, MAR, "Opening Difference"): 0}


def test_journal_is_read_once_and_summed_without_revenue_and_expense_accounts(books):
    journal, entries, _, types = books
    sums = monthly_sums(journal, entries, types)
    plan = sums._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1 and plan.count("Exchange hashpartitioning") == 1
    assert {r["account"] for r in sums.collect()} == {"Bank", "Van", "Loan", None}
