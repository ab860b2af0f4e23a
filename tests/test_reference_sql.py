"""Every job with reference SQL returns exactly the rows its SQL states.

The SQL runs in DuckDB over the same Parquet tables; results are compared
as multisets of rows. Both the smallest scale and the odd tables (nulls,
repeated rows and keys) are checked.
"""

from __future__ import annotations

import pytest

import oracle
from ledgerline import jobs
from ledgerline.plans import books_sql as S

CASES = {
    "rules_only_trial_balance": (jobs.rules_only_trial_balance, S.RULES_ONLY_TRIAL_BALANCE),
    "ingest_bank_lines": (jobs.ingest_bank_lines, S.INGEST_BANK_LINES),
    "parse_dates": (jobs.parse_dates_job, S.PARSE_DATES),
    "coerce_amount": (jobs.coerce_amount_job, S.COERCE_AMOUNT),
    "net_debit_credit": (jobs.net_debit_credit_job, S.NET_DEBIT_CREDIT),
    "drop_incomplete": (jobs.drop_incomplete_job, S.DROP_INCOMPLETE),
    "import_quality": (jobs.import_quality_job, S.IMPORT_QUALITY),
    "normalize_export": (jobs.normalize_export_job, S.NORMALIZE_EXPORT),
    "preview": (jobs.preview_job, S.PREVIEW),
    "redelivered_lines": (jobs.redelivered_lines_job, S.REDELIVERED_LINES),
    "categorize": (jobs.categorize_job, S.CATEGORIZE),
    "match_rules": (jobs.match_rules_job, S.MATCH_RULES),
    "correct_rule_signs": (jobs.correct_rule_signs_job, S.CORRECT_RULE_SIGNS),
    "split_pending": (jobs.split_pending_job, S.SPLIT_PENDING),
    "default_by_sign": (jobs.default_by_sign_job, S.DEFAULT_BY_SIGN),
    "rule_hit_counts": (jobs.rule_hit_counts_job, S.RULE_HIT_COUNTS),
    "match_merchants": (jobs.match_merchants_job, S.MATCH_MERCHANTS),
    "merchant_hit_counts": (jobs.merchant_hit_counts_job, S.MERCHANT_HIT_COUNTS),
    "resolve_pending": (jobs.resolve_pending_job, S.RESOLVE_PENDING),
    "apply_overrides": (jobs.apply_overrides_job, S.APPLY_OVERRIDES),
    "invalid_corrections": (jobs.invalid_corrections_job, S.INVALID_CORRECTIONS),
    "resolve_account_type": (jobs.resolve_account_type_job, S.RESOLVE_ACCOUNT_TYPE),
    "reviewer_activity": (jobs.reviewer_activity_job, S.REVIEWER_ACTIVITY),
    "compare_stages": (jobs.compare_stages_job, S.COMPARE_STAGES),
    "close_books": (jobs.close_books_job, S.CLOSE_BOOKS),
    "post_journal": (jobs.post_journal_job, S.POST_JOURNAL),
    "journal_listing": (jobs.journal_listing_job, S.JOURNAL_LISTING),
    "trial_balance": (jobs.trial_balance_job, S.TRIAL_BALANCE),
    "balance_check": (jobs.balance_check_job, S.BALANCE_CHECK),
    "monthly_trial_balance": (jobs.monthly_trial_balance_job, S.MONTHLY_TRIAL_BALANCE),
    "coverage": (jobs.coverage_job, S.COVERAGE),
    "pnl_by_account": (jobs.pnl_by_account_job, S.PNL_BY_ACCOUNT),
    "pnl_totals": (jobs.pnl_totals_job, S.PNL_TOTALS),
    "headline_metrics": (jobs.headline_metrics_job, S.HEADLINE_METRICS),
    "pnl_summary": (jobs.pnl_summary_job, S.PNL_SUMMARY),
    "trial_balance_report": (jobs.trial_balance_report_job, S.TRIAL_BALANCE_REPORT),
    "pnl_statement": (jobs.pnl_statement_job, S.PNL_STATEMENT),
    "monthly_pnl": (jobs.monthly_pnl_job, S.MONTHLY_PNL),
    "bank_balance_check": (jobs.bank_balance_check_job, S.BANK_BALANCE_CHECK),
    "model_backlog": (jobs.model_backlog_job, S.MODEL_BACKLOG),
    "unused_accounts": (jobs.unused_accounts_job, S.UNUSED_ACCOUNTS),
    "ledger_activity": (jobs.ledger_activity_job, S.LEDGER_ACTIVITY),
    "running_bank_balance": (jobs.running_bank_balance_job, S.RUNNING_BANK_BALANCE),
    "possible_duplicate_transactions": (jobs.possible_duplicate_transactions_job, S.POSSIBLE_DUPLICATE_TRANSACTIONS),
    "late_lines": (jobs.late_lines_job, S.LATE_LINES),
    "date_format_profile": (jobs.date_format_profile_job, S.DATE_FORMAT_PROFILE),
    "amount_parse_failures": (jobs.amount_parse_failures_job, S.AMOUNT_PARSE_FAILURES),
    "top_uncategorized_descriptions": (jobs.top_uncategorized_descriptions_job, S.TOP_UNCATEGORIZED_DESCRIPTIONS),
    "rule_candidates": (jobs.rule_candidates_job, S.RULE_CANDIDATES),
    "try_rule_candidates": (jobs.try_rule_candidates_job, S.TRY_RULE_CANDIDATES),
    "post_corrections": (jobs.post_corrections_job, S.POST_CORRECTIONS),
    "balance_sheet": (jobs.balance_sheet_job, S.BALANCE_SHEET),
    "infer_date_order": (jobs.infer_date_order_job, S.INFER_DATE_ORDER),
    "flag_for_review": (jobs.flag_for_review_job, S.FLAG_FOR_REVIEW),
    "review_queue": (jobs.review_queue_job, S.REVIEW_QUEUE),
    "stream_categorize_lines": (jobs.stream_categorize_lines_job, S.RESOLVE_PENDING),
    "stream_trial_balance": (jobs.stream_trial_balance_job, S.SECOND_TIER_TRIAL_BALANCE),
    "stream_import_quality": (jobs.stream_import_quality_job, S.IMPORT_QUALITY),
    "refresh_ledger_reports": (jobs.refresh_ledger_reports_job, S.CLOSE_BOOKS),
}


@pytest.mark.parametrize("name", list(CASES))
@pytest.mark.parametrize("which", ["small", "odd"])
def test_job_matches_reference_sql(spark, small_dir, odd_dir, which, name):
    job, sql = CASES[name]
    tables = small_dir if which == "small" else odd_dir
    df = job(spark, tables)
    actual = oracle.rows_of_spark(df)
    expected = oracle.rows_of_duck(oracle.duck(tables), sql, df.columns)
    assert not oracle.diff(expected, actual), f"{name} on {which}:\n" + oracle.diff(expected, actual)
