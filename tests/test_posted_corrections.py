"""Corrections posted to open books: equal to closing anew, whatever their order and however often it is run."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerline.plans.books import BookRun
from ledgerline.plans.posted_corrections import PostedBooks
from ledgerline.sources.store import TableStore


def _balances(table):
    return {(r["ledger_id"], r["account"]): r["balance"] for r in table.collect() if r["balance"]}


def test_corrections_in_any_order_give_the_balances_of_a_new_close(spark, small_dir, scratch_dir):
    run = BookRun.open(spark, small_dir, "posted")
    books = PostedBooks(TableStore(spark, scratch_dir))
    portion = F.pmod(F.xxhash64("correction_id"), F.lit(3))  # each portion holds early and late corrections
    for part in (2, 0, 1, 1):
        books.open(run.resolved, run.corrections)
        books.post(run.corrections.where(portion == part), run.chart)
    assert _balances(books.trial_balance()) == _balances(run.trial_balance)
    entries = books.correction_entries().count()
    books.post(run.corrections, run.chart)
    assert books.correction_entries().count() == entries > 0


def test_a_run_cut_short_leaves_no_trace(spark, small_dir, scratch_dir, monkeypatch):
    run = BookRun.open(spark, small_dir, "posted")
    books = PostedBooks(TableStore(spark, scratch_dir))
    books.open(run.resolved, run.corrections)
    with monkeypatch.context() as patched:
        patched.setattr(TableStore, "append", lambda *_: None)  # dies before the run is recorded
        books.post(run.corrections, run.chart)
    assert books.correction_entries().isEmpty()
    books.post(run.corrections, run.chart)
    assert _balances(books.trial_balance()) == _balances(run.trial_balance)
