"""One job per named query: each takes (spark, tables_dir) and returns a DataFrame.

`tables_dir` is a folder holding the input tables as `<name>.parquet`.
Jobs that persist stages write them under a fresh folder below the
session's `spark.checkpoint.dir` (see `ledgerline.sources.store`).
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.constants import LOW, UNCATEGORIZED
from ledgerline.operators import (
    audit, balance_sheet, classifier, cleaning, journal, model_batches, model_log, overrides, reports, review, rules,
    second_tier, statements, transfers,
)
from ledgerline.operators.config import read_chart, read_merchants, read_rule_keywords
from ledgerline.operators.merchant_groups import group_merchants
from ledgerline.operators.rules import CATEGORIZED_COLUMNS
from ledgerline.plans import model_rounds
from ledgerline.plans.books import BookRun
from ledgerline.plans.ingest import LineStore
from ledgerline.plans.landing import LandingLoader
from ledgerline.plans.posted_corrections import PostedBooks
from ledgerline.plans.refresh import LedgerReports
from ledgerline.sources import csv_export, exports, recoded
from ledgerline.sources.store import TableStore
from ledgerline.sources.tables import load_inputs
from ledgerline.streaming import lines as lines_stream



def _store(spark: SparkSession, label: str, folder: str | None) -> TableStore:
    """The tables of an earlier call in `folder`, to continue with, or a new folder."""
    return TableStore(spark, folder) if folder else TableStore.fresh(spark, label)


# Cleaning --------------------------------------------------------------------


def ingest_bank_lines(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Clean typed transactions, one per distinct line, appended to a line table.

    Rejected lines go to the same table's quarantine partition and a quality
    snapshot is recorded; a rerun with the same `folder` adds only new line_ids
    and returns the whole table again.
    """
    inp = load_inputs(spark, tables_dir)
    lines = LineStore(_store(spark, "ingest_bank_lines", folder))
    lines.ingest(inp.bank_lines, inp.ledgers)
    return lines.clean_lines()


def parse_dates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct line's date text, its parsed date and the format that fit."""
    inp = load_inputs(spark, tables_dir)
    return cleaning.parse_dates(cleaning.cleaned_distinct_lines(inp.bank_lines, inp.ledgers))


def coerce_amount_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Single-column amounts read as exact numbers."""
    inp = load_inputs(spark, tables_dir)
    return cleaning.coerce_amount(cleaning.distinct_lines(inp.bank_lines))


def net_debit_credit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Debit/credit lines netted to one signed amount."""
    inp = load_inputs(spark, tables_dir)
    return cleaning.net_debit_credit(cleaning.distinct_lines(inp.bank_lines))


def drop_incomplete_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines cleaning rejects, with a flag per unknown field."""
    return BookRun.open(spark, tables_dir, "drop_incomplete").quarantine


def import_quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-ledger counts of input, unknown fields, skipped and kept lines."""
    return BookRun.open(spark, tables_dir, "import_quality").quality


def normalize_export_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row-wise cleaning without removing redelivered copies."""
    inp = load_inputs(spark, tables_dir)
    return cleaning.normalize_rows(inp.bank_lines, inp.ledgers)


def preview_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First five raw lines of every statement file."""
    return cleaning.preview(load_inputs(spark, tables_dir).bank_lines)


def redelivered_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines delivered more than once."""
    return cleaning.redelivered_lines(load_inputs(spark, tables_dir).bank_lines)


# Rules -----------------------------------------------------------------------


def categorize_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rules then sign correction over the clean lines (writes the categorized table)."""
    return BookRun.open(spark, tables_dir, "categorize").categorized.select(*CATEGORIZED_COLUMNS)


def match_rules_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-match rule fields per clean line, before the sign check."""
    run = BookRun.open(spark, tables_dir, "match_rules")
    return rules.match_rules(run.clean, run.keywords).select(
        "line_id", "account", "account_type", "confidence", "matched_keyword")


def correct_rule_signs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule hits moved by the sign check, with their rule account."""
    run = BookRun.open(spark, tables_dir, "correct_rule_signs")
    return run.categorized.filter(F.col("sign_corrected")).select(
        "line_id", "ledger_id", "amount", "matched_keyword", "rule_account", "account", "account_type")


def split_pending_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines still Uncategorized after rules: the second tier's input."""
    return BookRun.open(spark, tables_dir, "split_pending").pending


def default_by_sign_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pending lines with their sign's default account and confidence 'low'."""
    return rules.sign_defaults(BookRun.open(spark, tables_dir, "default_by_sign").pending, LOW)


def rule_hit_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines won and lines sign-moved per rule keyword."""
    run = BookRun.open(spark, tables_dir, "rule_hit_counts")
    return rules.rule_hit_counts(run.categorized, run.keywords)


def shadowed_keywords_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule keywords an earlier keyword always beats."""
    inp = load_inputs(spark, tables_dir)
    return rules.shadowed_keywords(read_rule_keywords(inp.rules), spark)


# Second tier -------------------------------------------------------------------


def match_merchants_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merchant-table lookup of the pending lines."""
    run = BookRun.open(spark, tables_dir, "match_merchants")
    return second_tier.match_merchants(run.pending, run.merchants).select(
        "line_id", "merchant_keyword", "account", "confidence")


def resolve_pending_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All lines, pending ones settled by the merchant table (writes the settled table)."""
    return BookRun.open(spark, tables_dir, "resolve_pending").resolved


# Corrections ---------------------------------------------------------------------


def apply_overrides_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Settled lines with reviewers' winning corrections; writes rejected corrections."""
    run = BookRun.open(spark, tables_dir, "apply_overrides")
    final = run.final
    _ = run.rejected_corrections
    return final


def invalid_corrections_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corrections that can never apply, with the reason."""
    inp = load_inputs(spark, tables_dir)
    return overrides.invalid_corrections(inp.corrections, read_chart(inp.chart), inp.bank_lines)


def resolve_account_type_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each account text reviewers wrote, typed by the chart."""
    inp = load_inputs(spark, tables_dir)
    return overrides.resolve_account_type(inp.corrections, read_chart(inp.chart))


def reviewer_activity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per reviewer: corrections made, invalid and winning."""
    inp = load_inputs(spark, tables_dir)
    return overrides.reviewer_activity(inp.corrections, read_chart(inp.chart), inp.bank_lines)


# Journal and balances --------------------------------------------------------------


def rules_only_trial_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trial balance of every ledger after keyword rules alone.

    One pass: de-duplicate, clean, match rules and post in one stage, then
    sum. Rejected lines stay in the stream and post nothing, so no filter is
    pushed below the cleaning to evaluate it twice, and nothing but the
    de-duplication and the small per-account sums is shuffled.
    """
    inp = load_inputs(spark, tables_dir)
    keywords, chart = read_rule_keywords(inp.rules), read_chart(inp.chart)
    cleaned = cleaning.cleaned_distinct_lines(inp.bank_lines, inp.ledgers, cleaning.CLEANING_FIELDS)
    kept = ~(F.col("missing_date") | F.col("missing_description") | F.col("missing_amount"))
    rows = cleaned.select("line_id", "ledger_id", "date", F.col("clean_description").alias("description"),
                          F.col("clean_amount").alias("amount"), kept.alias("kept"))
    categorized = rules.categorize(rows, keywords, chart, carry=("kept",))
    return journal.trial_balance(journal.post_journal(categorized, only=F.col("kept")))


def compare_stages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trial balances after rules only and after the merchant second tier."""
    run = BookRun.open(spark, tables_dir, "compare_stages")
    first = journal.trial_balance(run.rules_only_journal()).withColumn("stage", F.lit("rules"))
    second = journal.trial_balance(run.second_tier_journal()).withColumn("stage", F.lit("second_tier"))
    return first.unionByName(second).select("stage", *journal.BALANCE_COLUMNS)


def close_books_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole close: writes journal, trial balance, P&L lines and totals; checks balance."""
    run = BookRun.open(spark, tables_dir, "close_books")
    _ = run.journal_sums, run.final_sums  # all that follows reads these
    tb = run.trial_balance
    _ = run.pnl_lines, run.pnl_totals
    unbalanced = journal.balance_check(run.journal_sums).filter(~F.col("balanced")).limit(1).count()
    if unbalanced:
        raise RuntimeError("journal does not balance for at least one ledger")
    return tb


def post_journal_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The double-entry journal of the final lines (written as a table)."""
    return BookRun.open(spark, tables_dir, "post_journal").journal


def journal_listing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Journal lines for display, zero lines hidden."""
    return journal.journal_listing(BookRun.open(spark, tables_dir, "journal_listing").journal)


def trial_balance_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ledger and account balances of the final journal."""
    return BookRun.open(spark, tables_dir, "trial_balance").trial_balance


def balance_check_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ledger: do debits equal credits within a cent?"""
    return journal.balance_check(BookRun.open(spark, tables_dir, "balance_check").journal)


def monthly_trial_balance_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ledger, month and account balances for month-end close."""
    return journal.monthly_trial_balance(BookRun.open(spark, tables_dir, "monthly_trial_balance").journal)


def post_corrections_job(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """The journal entries that reviewers' corrections add to books already posted.

    A rerun with the same `folder` posts only new corrections and returns all entries again.
    """
    run = BookRun.open(spark, tables_dir, "post_corrections")
    books = PostedBooks(_store(spark, "posted-books", folder))
    books.open(run.resolved, run.corrections)
    books.post(run.corrections, run.chart)
    return books.correction_entries()


def balance_sheet_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-end balance sheets of every ledger; writes rejected entries and opening balances and checks the sums."""
    run = BookRun.open(spark, tables_dir, "balance_sheet")
    types = balance_sheet.account_types(run.inputs.chart, run.inputs.balance_accounts)
    entries = run.store.save(balance_sheet.judged_entries(run.inputs.hand_entries, types), "judged_entries")
    openings = run.store.save(balance_sheet.judged_openings(run.inputs.opening_balances, types), "judged_openings")
    run.store.save(entries.where("reason is not null"), "rejected_entries")
    run.store.save(openings.where("reason is not null"), "rejected_openings")
    by_month = run.store.save(balance_sheet.monthly_sums(run.journal, entries.where("reason is null"), types), "monthly_sums")
    sheets = run.store.save(balance_sheet.balance_sheet(by_month, openings.where("reason is null")), "balance_sheets")
    if not balance_sheet.unbalanced_sheets(sheets).isEmpty():
        raise RuntimeError("a balance sheet does not balance")
    return sheets


def own_transfers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Money moved between a business's own bank accounts: pairs of a line out and a line in."""
    return transfers.own_transfers(load_inputs(spark, tables_dir).account_lines)


def close_all_accounts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Close books that span several bank accounts; transfers between them are neither income nor expense.

    Writes the pairs, the settled lines, the journal and the profit-and-loss
    lines and totals, and checks that every ledger balances.
    """
    run = BookRun.open(spark, tables_dir, "close_all_accounts")
    pairs = run.store.save(transfers.own_transfers(run.inputs.account_lines), "transfers")
    paired = pairs.select(F.explode(F.array("out_line_id", "in_line_id")).alias("account_line_id"))
    others = run.inputs.account_lines.join(paired, "account_line_id", "left_anti").withColumnRenamed("account_line_id", "line_id")
    carry = ("bank_account",)
    settled = run.store.save(second_tier.resolve_pending(
        rules.categorize(others, run.keywords, run.chart, carry), run.merchants, run.chart, carry), "settled")
    run.store.save(reports.pnl_by_account(settled), "pnl_lines")
    run.store.save(reports.pnl_totals(settled), "pnl_totals")
    posted = run.store.save(transfers.post_all_accounts(settled, pairs), "journal")
    if not journal.balance_check(posted).where("not balanced").isEmpty():
        raise RuntimeError("journal does not balance for at least one ledger")
    return journal.balances(posted, ["ledger_id", "side", "account"])


# Reports -------------------------------------------------------------------------


def coverage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ledger: rule coverage and provenance of the final books."""
    run = BookRun.open(spark, tables_dir, "coverage")
    return reports.coverage(run.categorized, run.final)


def pnl_by_account_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ledger, type and account: signed and absolute totals of the final lines (written)."""
    return BookRun.open(spark, tables_dir, "pnl_by_account").pnl_lines


def pnl_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ledger: revenue and expenses as sums of absolute per-account totals, net and result (written)."""
    return BookRun.open(spark, tables_dir, "pnl_totals").pnl_totals


def headline_metrics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ledger: signed revenue, absolute expense sum, net and result."""
    return reports.headline_metrics(BookRun.open(spark, tables_dir, "headline_metrics").final)


def pnl_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three signed rows per ledger for charting: revenue, negated expenses, net profit."""
    return reports.pnl_summary(BookRun.open(spark, tables_dir, "pnl_summary").pnl_totals)


def trial_balance_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ledger's trial balance as a display table with a TOTALS row and dollar text."""
    return reports.trial_balance_report(BookRun.open(spark, tables_dir, "trial_balance_report").trial_balance)


def pnl_statement_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ledger's profit-and-loss statement laid out as numbered lines."""
    run = BookRun.open(spark, tables_dir, "pnl_statement")
    return reports.pnl_statement(run.pnl_lines, run.pnl_totals)


def monthly_pnl_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ledger and calendar month: the profit-and-loss totals of that month alone."""
    return reports.monthly_pnl(BookRun.open(spark, tables_dir, "monthly_pnl").final)


def bank_balance_check_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ledger: the Bank balance reconciled with the sum of settled amounts."""
    run = BookRun.open(spark, tables_dir, "bank_balance_check")
    return reports.bank_balance_check(run.trial_balance, run.final)


def unused_accounts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ledger with books: chart accounts that received no journal line."""
    run = BookRun.open(spark, tables_dir, "unused_accounts")
    return reports.unused_accounts(run.trial_balance, run.chart)


def ledger_activity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ledger: clean line count, date range, money in, money out and net."""
    run = BookRun.open(spark, tables_dir, "ledger_activity")
    return reports.ledger_activity(run.inputs.ledgers, run.clean)


# Audits ----------------------------------------------------------------------------


def running_bank_balance_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each final line with its ledger's running Bank balance in date order."""
    return audit.running_bank_balance(BookRun.open(spark, tables_dir, "running_bank_balance").final)


def possible_duplicate_transactions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of distinct lines sharing ledger, date, amount and normalized text."""
    return audit.possible_duplicate_transactions(
        BookRun.open(spark, tables_dir, "possible_duplicate_transactions").clean)


def late_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean lines received more than 30 days after their date."""
    return audit.late_lines(BookRun.open(spark, tables_dir, "late_lines").cleaned)


def date_format_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ledger and matched date format, the number of lines (null: none fit)."""
    inp = load_inputs(spark, tables_dir)
    return audit.date_format_profile(cleaning.cleaned_distinct_lines(inp.bank_lines, inp.ledgers))


def infer_date_order_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each statement file's own dates read day-first or month-first."""
    lines = cleaning.distinct_lines(load_inputs(spark, tables_dir).bank_lines, ["line_id", "ledger_id", "source_file", "date_text"])
    return audit.infer_date_order(lines)


def partial_word_hits_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule keywords that match some lines only inside longer words."""
    return audit.partial_word_hits(BookRun.open(spark, tables_dir, "partial_word_hits").categorized)


def categorizer_accuracy_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often rules, merchant table and language model agreed with reviewers, by stated confidence."""
    run = BookRun.open(spark, tables_dir, "categorizer_accuracy")
    pending = run.pending.select("line_id")
    listed = run.inputs.model_calls.select(F.explode("line_ids").alias("line_id")).distinct()
    by_model = model_log.resolve_with_model_log(run.categorized, run.inputs.model_calls, run.chart)
    tiers = {"rules": run.categorized.where(F.col("account") != UNCATEGORIZED),
             "merchants": run.resolved.join(pending, "line_id", "left_semi"),
             "model": by_model.join(pending.join(listed, "line_id", "left_semi"), "line_id", "left_semi")}
    return audit.categorizer_accuracy(tiers, overrides.winning_corrections(run.corrections, run.chart))


def amount_parse_failures_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ledger, amount field and failing text: how many lines carry it."""
    return audit.amount_parse_failures(cleaning.distinct_lines(load_inputs(spark, tables_dir).bank_lines))


def approx_distinct_descriptions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ledger: clean lines and an estimate of distinct normalized descriptions."""
    return audit.approx_distinct_descriptions(BookRun.open(spark, tables_dir, "approx_distinct").clean)


def approx_amount_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ledger and account: lines and approximate median and 95th percentile of |amount|."""
    return audit.approx_amount_quantiles(BookRun.open(spark, tables_dir, "approx_quantiles").final)


def approx_top_descriptions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most frequent normalized descriptions, estimated with a bounded sketch."""
    return audit.approx_top_descriptions(BookRun.open(spark, tables_dir, "approx_top").clean)


def top_uncategorized_descriptions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 most frequent normalized descriptions no rule matched."""
    return audit.top_uncategorized_descriptions(BookRun.open(spark, tables_dir, "top_uncategorized").pending)


def rule_candidates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New keyword rules to consider: pending descriptions and the account reviewers chose most for them."""
    run = BookRun.open(spark, tables_dir, "rule_candidates")
    winners = overrides.winning_corrections(run.corrections, run.chart)
    return audit.rule_candidates(run.pending, winners, run.inputs.chart)


def try_rule_candidates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What adopting the rules that `rule_candidates` proposes would settle, per ledger and account."""
    run = BookRun.open(spark, tables_dir, "try_rule_candidates")
    winners = overrides.winning_corrections(run.corrections, run.chart)
    candidates = run.store.save(audit.rule_candidates(run.pending, winners, run.inputs.chart), "candidates")
    return audit.try_rule_candidates(run.pending, candidates, run.chart)


def merchant_hit_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per merchant entry: pending lines it settles and their amount total."""
    run = BookRun.open(spark, tables_dir, "merchant_hit_counts")
    return audit.merchant_hit_counts(second_tier.match_merchants(run.pending, run.merchants), run.merchants)


# Review ----------------------------------------------------------------------------


def group_merchants_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The wordings of clean lines and the merchant that each names, whatever the reference, place or spelling."""
    inp = load_inputs(spark, tables_dir)
    clean = cleaning.kept_lines(cleaning.cleaned_distinct_lines(inp.bank_lines, inp.ledgers))
    return group_merchants(clean, _store(spark, "group_merchants", None))


def flag_for_review_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each final line's method and review status."""
    flagged = review.flag_for_review(BookRun.open(spark, tables_dir, "flag_for_review").final)
    return flagged.select("line_id", "ledger_id", "account", "confidence", "method", "review_status")


def review_queue_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ledger, the 50 largest lines needing review."""
    return review.review_queue(review.flag_for_review(BookRun.open(spark, tables_dir, "review_queue").final))


def review_sample_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A seeded random sample of up to 20 final lines per ledger and review status."""
    return review.review_sample(review.flag_for_review(BookRun.open(spark, tables_dir, "review_sample").final))


# Model log -------------------------------------------------------------------------


def parse_model_replies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each results element of status-200 replies that are one strict JSON object."""
    return model_log.parse_model_replies(load_inputs(spark, tables_dir).model_calls)


def model_call_outcomes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per logged batch: final status, outcome under the retry policy, retry due or not."""
    return model_log.model_call_outcomes(load_inputs(spark, tables_dir).model_calls)


def model_usage_by_day_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily model call volume, status mix, tokens and lines sent."""
    return model_log.model_usage_by_day(load_inputs(spark, tables_dir).model_calls)


def align_predictions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch and position: the line, whether the batch failed, and its validated answer."""
    inp = load_inputs(spark, tables_dir)
    return model_log.align_predictions(inp.model_calls, read_chart(inp.chart))


def model_answer_rejections_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reply elements that decide no line, with the reason."""
    inp = load_inputs(spark, tables_dir)
    return model_log.model_answer_rejections(inp.model_calls, read_chart(inp.chart))


def resolve_with_model_log_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All lines, pending ones settled from the model's logged replies (written as a table)."""
    run = BookRun.open(spark, tables_dir, "resolve_with_model_log")
    df = model_log.resolve_with_model_log(run.categorized, run.inputs.model_calls, run.chart)
    return run.store.save(df, "resolved_by_model")


def correct_model_signs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pending line: the model's valid answer and the sign-checked final account."""
    run = BookRun.open(spark, tables_dir, "correct_model_signs")
    return model_log.correct_model_signs(run.categorized, run.inputs.model_calls, run.chart)


# Landed export files -----------------------------------------------------------------


def detect_delimiters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file: guessed delimiter, header line and error."""
    return exports.profile_exports(load_inputs(spark, tables_dir).export_files)


def _records(spark: SparkSession, tables_dir: str, label: str) -> tuple:
    inp = load_inputs(spark, tables_dir)
    store = TableStore.fresh(spark, label)
    return inp, store.save(exports.export_records(inp.export_files), "records")


def read_bank_export_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file with a delimiter: header fields, record count and widest record."""
    _, records = _records(spark, tables_dir, "read_bank_export")
    return exports.read_bank_export(records)


def map_columns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw role texts of every record of files whose header maps."""
    inp, records = _records(spark, tables_dir, "map_columns")
    return exports.map_columns(records, inp.column_roles)


def load_landing_files_job(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Profile, map and clean every landed file into the transactions table.

    A rerun with the same `folder` loads only new files and returns the whole table.
    """
    inp = load_inputs(spark, tables_dir)
    loader = LandingLoader(_store(spark, "load_landing_files", folder))
    loader.load(inp.export_files, inp.column_roles, inp.ledgers)
    return loader.transactions()


def load_mapped_files(spark: SparkSession, tables_dir: str, export_files: DataFrame, mappings: DataFrame) -> DataFrame:
    """Load landed files of which some have a column mapping of their own; lists the files it refuses.

    `mappings` has `file_id` and the header fields for `date`, `description`,
    `amount`, `debit` and `credit`, null where the file has none.
    """
    inp = load_inputs(spark, tables_dir)
    loader = LandingLoader(TableStore.fresh(spark, "load_mapped_files"))
    loader.load(export_files, inp.column_roles, inp.ledgers, mappings)
    return loader.transactions_with_mapping()


def load_recoded_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load export files after undoing further encodings of their text; lists those that can't be read or mapped."""
    inp = load_inputs(spark, tables_dir)
    store = TableStore.fresh(spark, "load_recoded_files")
    files = store.save(recoded.restored_files(inp.recoded_files), "restored")
    store.save(files.where("undone is null").select("file_id"), "unreadable_files")
    loader = LandingLoader(store)
    loader.load(files.where("undone is not null").drop("undone"), inp.column_roles, inp.ledgers)
    return loader.transactions().join(files.select("file_id", "undone"), "file_id")


def statement_balances_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed files checked against their own running-balance column, with opening and closing balance."""
    inp, records = _records(spark, tables_dir, "statement_balances")
    return statements.statement_balances(exports.mapped_records(records, inp.column_roles, ("fields",)),
                                         statements.balance_columns(records))


def read_transactions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files in the standard Date,Description,Amount layout as typed rows, none dropped."""
    inp = load_inputs(spark, tables_dir)
    return exports.read_transactions(inp.export_files, inp.ledgers)


# Language-model batches ------------------------------------------------------------


def build_model_batches_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pending lines numbered into batches of at most 50, with their prompt lines."""
    run = BookRun.open(spark, tables_dir, "build_model_batches")
    return model_batches.build_model_batches(run.pending).select(
        "batch_id", "description_index", "line_id", "prompt_line")


def score_model_batches_job(spark: SparkSession, tables_dir: str, client: Callable[[str], tuple],
                            sleep: Callable[[float], None] = time.sleep) -> DataFrame:
    """Send each batch of pending lines to `client`, which returns (status, reply text); one row per batch."""
    run = BookRun.open(spark, tables_dir, "score_model_batches")
    scored = model_rounds.score_pending(run.pending, run.chart, client, run.store, sleep=sleep)
    return scored.select("batch_id", "attempts", "status", "outcome", "reply", "line_ids")


def retry_model_batches_job(spark: SparkSession, tables_dir: str, client: Callable[[str], tuple],
                            sleep: Callable[[float], None] = time.sleep) -> DataFrame:
    """Send the logged batches still due to `client` again, then settle all pending lines."""
    run = BookRun.open(spark, tables_dir, "retry_model_batches")
    log = model_rounds.retry_failed_batches(run.inputs.model_calls, run.clean, run.chart, client, run.store, sleep)
    settled = model_log.resolve_with_model_log(run.categorized, log, run.chart)
    return run.store.save(settled, "settled")


def model_backlog_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ledger, the pending lines that no logged batch lists yet, to size the next batch run."""
    run = BookRun.open(spark, tables_dir, "model_backlog")
    return model_log.model_backlog(run.pending, run.inputs.model_calls)


# Streaming -------------------------------------------------------------------------


def _bank_lines_path(tables_dir: str) -> str:
    return f"{tables_dir.rstrip('/')}/bank_lines.parquet"


def stream_categorize_lines_job(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Stream the bank lines through cleaning, rules and merchants; return the sink's kept rows.

    Like the other streams, it goes on where the last call with the same `folder` stopped.
    """
    run = BookRun.open(spark, tables_dir, "stream_categorize_lines")
    store = _store(spark, "stream_categorize_lines", folder)
    lines = lines_stream.read_line_stream(spark, _bank_lines_path(tables_dir))
    lines_stream.start_categorize_lines(lines, run.inputs.ledgers, run.keywords, run.merchants, run.chart,
                                        store.root).awaitTermination()
    return lines_stream.read_categorized_output(spark, store.root).select(*CATEGORIZED_COLUMNS)


def stream_trial_balance_job(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Keep per-ledger trial balances current from the streamed bank lines."""
    run = BookRun.open(spark, tables_dir, "stream_trial_balance")
    store = _store(spark, "stream_trial_balance", folder)
    lines = lines_stream.read_line_stream(spark, _bank_lines_path(tables_dir))
    lines_stream.start_trial_balance(lines, run.inputs.ledgers, run.keywords, run.merchants, run.chart,
                                     store.root).awaitTermination()
    return lines_stream.current_trial_balance(spark, store.root)


def stream_import_quality_job(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Keep per-ledger import quality counts current from the streamed bank lines."""
    run = BookRun.open(spark, tables_dir, "stream_import_quality")
    store = _store(spark, "stream_import_quality", folder)
    lines = lines_stream.read_line_stream(spark, _bank_lines_path(tables_dir))
    lines_stream.start_import_quality(lines, run.inputs.ledgers, store.root).awaitTermination()
    return lines_stream.current_import_quality(spark, store.root)


def close_without_second_tier_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Books closed on rules and reviewers' corrections alone, and per ledger what stays open.

    Writes the journal, trial balance, profit-and-loss lines and the open lines.
    """
    run = BookRun.open(spark, tables_dir, "close_without_second_tier", use_second_tier=False)
    posted = run.final.where(F.col("account") != UNCATEGORIZED)
    run.store.save(run.final.where(F.col("account") == UNCATEGORIZED), "open_lines")
    run.store.save(reports.pnl_by_account(posted), "pnl_lines")
    return reports.close_summary(run.final, posted, run.trial_balance)


# Incremental reports, classifier, export ---------------------------------------------


def refresh_ledger_reports_job(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Bring the trial balances stored in `folder` up to date with the lines and corrections received."""
    run = BookRun.open(spark, tables_dir, "refresh_ledger_reports")
    reports_store = LedgerReports(spark, folder or run.store.path("ledger_reports"))
    return reports_store.refresh(run.inputs.bank_lines, run.inputs.ledgers, run.inputs.corrections,
                                 run.keywords, run.merchants, run.chart)


def account_classifier_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learn accounts from rule-categorized lines; predict held-out and pending lines."""
    run = BookRun.open(spark, tables_dir, "account_classifier")
    return run.store.save(classifier.account_classifier(run.categorized), "predictions")


def export_categorized_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the final categorized lines as a CSV folder and return it read back."""
    run = BookRun.open(spark, tables_dir, "export_categorized")
    path = run.store.path("export_csv")
    csv_export.write_export(run.final, path)
    return csv_export.read_export(spark, path)


def landed_lines(rows: DataFrame) -> DataFrame:
    """Loaded rows of landed files as clean lines, identified by their file and record number."""
    return rows.select(F.struct("file_id", "record_no").alias("line_id"), "ledger_id", "date", "description", "amount")


def book_landed_rows(spark: SparkSession, tables_dir: str, rows: DataFrame, corrections: DataFrame) -> DataFrame:
    """Take the rows that load_landing_files returns through the full books.

    `corrections` has the columns of the corrections table, with file_id and
    record_no in place of line_id. Writes the journal, trial balance,
    profit-and-loss lines and totals, review list and CSV export, and returns
    every row with its final account and review status.
    """
    places = corrections.select(F.struct("file_id", "record_no").alias("line_id"), "correction_id", "new_account",
                                "reviewer", "made_at")
    run = BookRun(spark, load_inputs(spark, tables_dir), TableStore.fresh(spark, "book_landed_rows"),
                  lines=landed_lines(rows), corrections=places)
    run.write_all()
    return run.final.select("line_id.*", *[name for name in CATEGORIZED_COLUMNS if name != "line_id"],
                            review.review_status(F.col("confidence")).alias("review_status"))


def close_landing_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trial balance per ledger of the rows loaded from landed export files.

    The upload path: each mappable file is profiled, split, mapped and
    cleaned (see load_landing_files), then its rows are categorized by the
    rules and the merchant table and posted like bank lines.
    """
    inp = load_inputs(spark, tables_dir)
    loader = LandingLoader(TableStore.fresh(spark, "close_landing_files"))
    rows = loader.load(inp.export_files, inp.column_roles, inp.ledgers)
    lines = landed_lines(rows)
    keywords, merchants, chart = read_rule_keywords(inp.rules), read_merchants(inp.merchants), read_chart(inp.chart)
    settled = second_tier.resolve_pending(rules.categorize(lines, keywords, chart), merchants, chart)
    return journal.trial_balance(journal.post_journal(settled))
