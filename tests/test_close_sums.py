"""Closing reads the journal and the final lines once: all reports come from their sums per account."""

from __future__ import annotations

from decimal import Decimal

from ledgerline import jobs
from ledgerline.operators import journal, reports


def _rows(df):
    return sorted(map(str, df.collect()))


def test_reports_of_sums_equal_those_of_all_lines(spark):
    posted = spark.createDataFrame(
        [(ledger, account, debit and Decimal(debit), credit and Decimal(credit)) for ledger, account, debit, credit in [
            (1, "Bank", "0.0050", "0"), (1, "Bank", "0.0050", "0"), (1, "Rent", "0", "0.0100"), (1, "Rent", None, None),
            (2, "Bank", "5", "0"), (2, None, "0", "4.9"), (None, "Bank", "1", "0"), (3, "Bank", None, None)]],
        "ledger_id long, account string, debit decimal(20,4), credit decimal(20,4)")
    for report in (journal.trial_balance, journal.balance_check):
        assert _rows(report(journal.account_sums(posted))) == _rows(report(posted))
    final = spark.createDataFrame(
        [(ledger, kind, account, amount and Decimal(amount)) for ledger, kind, account, amount in [
            (1, "REVENUE", "Sales", "5.0001"), (1, "REVENUE", "Sales", "-7"), (1, "REVENUE", "Fees", "1"), (1, "EXPENSE", "Fees", "-3"),
            (2, None, "Uncategorized", "9"), (3, "EXPENSE", None, None), (None, "REVENUE", "Sales", "2"), (4, "ASSET", "Bank", "1")]],
        "ledger_id long, account_type string, account string, amount decimal(20,4)")
    for report in (reports.pnl_by_account, reports.pnl_totals):
        assert _rows(report(reports.account_amounts(final))) == _rows(report(final))


def test_close_reports_read_the_sums(spark, small_dir, monkeypatch):
    read = {}
    for module, name in ((journal, "trial_balance"), (journal, "balance_check"), (reports, "pnl_by_account"), (reports, "pnl_totals")):
        def report(rows, name=name, original=getattr(module, name)):
            read.setdefault(name, {path.split("/")[-2] for path in rows.inputFiles()})
            return original(rows)
        monkeypatch.setattr(module, name, report)
    jobs.close_books_job(spark, small_dir)
    assert read == {"trial_balance": {"journal_sums"}, "balance_check": {"journal_sums"},
                    "pnl_by_account": {"final_sums"}, "pnl_totals": {"final_sums"}}
