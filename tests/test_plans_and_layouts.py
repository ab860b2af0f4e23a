"""Plan shapes that matter at scale, and the display layouts of the reports."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from ledgerline.operators import cleaning, journal, reports, rules, second_tier
from ledgerline.plans.books import BookRun


def _executed(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_categorizing_stays_in_the_jvm_and_tests_each_keyword_once(spark, small_dir):
    run = BookRun.open(spark, small_dir, "plan_test")
    settled = second_tier.resolve_pending(rules.categorize(run.clean, run.keywords, run.chart),
                                          run.merchants, run.chart)
    posted = journal.post_journal(settled)
    plan = _optimized(posted)
    assert plan.count("Contains(") == len(run.keywords) + len(run.merchants)
    assert plan.count("upper(") == 2
    executed = _executed(posted)
    assert "BatchEvalPython" not in executed and "ArrowEvalPython" not in executed
    assert "Exchange" not in executed  # rules, merchants and posting need no shuffle


def test_scan_prunes_columns_and_pushes_filters(spark, small_dir):
    run = BookRun.open(spark, small_dir, "pushdown_test")
    plan = _executed(run.inputs.bank_lines.filter(F.col("layout") == "amount").select("line_id", "amount_text"))
    assert "PushedFilters: [IsNotNull(layout), EqualTo(layout,amount)]" in plan
    assert "ReadSchema: struct<line_id:bigint,layout:string,amount_text:string>" in plan


def test_trial_balance_aggregates_partially_before_the_shuffle(spark, small_dir):
    run = BookRun.open(spark, small_dir, "agg_test")
    plan = _executed(journal.trial_balance(run.journal))
    assert plan.count("HashAggregate") >= 2 and "partial_sum" in plan


def test_dedup_is_a_hash_aggregation(spark, small_dir):
    run = BookRun.open(spark, small_dir, "dedup_test")
    plan = _executed(cleaning.distinct_lines(run.inputs.bank_lines))
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_trial_balance_report_layout(spark):
    tb = spark.createDataFrame(
        [(1, "Bank", Decimal("100.00"), Decimal("1334.50"), Decimal("-1234.50")),
         (1, "Rent", Decimal("1234.50"), Decimal("0.00"), Decimal("1234.50")),
         (1, "Bank Fees", Decimal("0.00"), Decimal("0.00"), Decimal("0.00"))],
        "ledger_id bigint, account string, debit decimal(28,2), credit decimal(28,2), balance decimal(28,2)")
    rows = [tuple(r) for r in reports.trial_balance_report(tb).orderBy("line").collect()]
    assert rows == [(1, 1, "Bank", "$100.00", "$1,334.50", "$-1,234.50"),
                    (1, 2, "Bank Fees", "$0.00", "$0.00", "$0.00"),
                    (1, 3, "Rent", "$1,234.50", "$0.00", "$1,234.50"),
                    (1, 4, "TOTALS", "$1,334.50", "$1,334.50", "$0.00")]


def test_pnl_statement_layout(spark):
    final = spark.createDataFrame(
        [(1, "Service Income", "REVENUE", Decimal("100")), (1, "Rent", "EXPENSE", Decimal("-30")),
         (1, "Advertising", "EXPENSE", Decimal("-90")), (2, "Rent", "EXPENSE", Decimal("-5"))],
        "ledger_id bigint, account string, account_type string, amount decimal(20,4)")
    lines = reports.pnl_by_account(final)
    out = [tuple(r) for r in reports.pnl_statement(lines, reports.pnl_totals(final)).orderBy("ledger_id", "line").collect()]
    assert out == [(1, 1, "revenue", "Service Income", Decimal("100")), (1, 2, "revenue", "TOTAL REVENUE", Decimal("100")),
                   (1, 3, "expenses", "Advertising", Decimal("90")), (1, 4, "expenses", "Rent", Decimal("30")),
                   (1, 5, "expenses", "TOTAL EXPENSES", Decimal("120")), (1, 6, "net", "NET LOSS", Decimal("20")),
                   (2, 1, "revenue", "TOTAL REVENUE", Decimal("0")), (2, 2, "expenses", "Rent", Decimal("5")),
                   (2, 3, "expenses", "TOTAL EXPENSES", Decimal("5")), (2, 4, "net", "NET LOSS", Decimal("5"))]
    summary = {(r[0], r[1]): r[2] for r in reports.pnl_summary(reports.pnl_totals(final)).collect()}
    assert summary[(1, "Expenses")] == Decimal("-120") and summary[(1, "Net Profit")] == Decimal("-20")


def test_shadowed_keywords(spark):
    from ledgerline.operators.config import read_rule_keywords
    rules_df = spark.createDataFrame(
        [(1, ["CAB"], "Travel", "EXPENSE"), (2, ["PRINTER", "printer paper", "PAPER"], "Office", "EXPENSE"),
         (3, ["CAB INSURANCE", "cab"], "Insurance", "EXPENSE")],
        "priority int, keywords array<string>, account string, account_type string")
    out = {(r[0], r[1]): (r[2], r[3], r[4], r[5])
           for r in rules.shadowed_keywords(read_rule_keywords(rules_df), spark).collect()}
    assert out == {(2, 2): ("printer paper", 2, 1, "PRINTER"), (3, 1): ("CAB INSURANCE", 1, 1, "CAB"),
                   (3, 2): ("cab", 1, 1, "CAB")}


def test_flagship_trial_balance_is_one_pass(spark, small_dir):
    from ledgerline import jobs
    plan = _executed(jobs.rules_only_trial_balance(spark, small_dir))
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    first_keys = sorted(line.split("hashpartitioning(")[1].split("#")[0] for line in exchanges)
    assert first_keys == ["ledger_id", "line_id"], plan  # the de-dup, then the per-account sums
    assert "SortAggregate" not in plan and "ArrowEvalPython" not in plan and "Generate" in plan
