"""Golden cases worked out by hand: the sample feed, edge cases, overrides, balance check."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

import books_config as cfg
from ledgerline.operators import journal, overrides, reports, rules, second_tier
from ledgerline.operators.config import read_chart, read_merchants, read_rule_keywords


@pytest.fixture(scope="module")
def config(spark):
    return (read_chart(cfg.chart_df(spark)), read_rule_keywords(cfg.rules_df(spark)),
            read_merchants(cfg.merchants_df(spark)))


def _balances(tb):
    return {r["account"]: r["balance"] for r in tb.collect()}


def test_sample_feed_rules_only_and_after_second_tier(spark, config):
    chart, keywords, merchants = config
    clean = cfg.clean_df(spark, cfg.SAMPLE)
    categorized = rules.categorize(clean, keywords, chart).cache()
    settled_rows = categorized.filter(F.col("account") != "Uncategorized")
    assert settled_rows.count() == 20
    rules_tb = _balances(journal.trial_balance(journal.post_journal(categorized)))
    assert rules_tb == {
        "Bank": Decimal("-847.08"), "Bank Fees": Decimal("15.00"), "Marketing": Decimal("180.00"),
        "Office Supplies": Decimal("88.95"), "Other Income": Decimal("-3350.00"),
        "Professional Fees": Decimal("2500.00"), "Rent": Decimal("1800.00"), "Sales Revenue": Decimal("-425.50"),
        "Service Income": Decimal("-4700.00"), "Software & Subscriptions": Decimal("234.98"),
        "Travel": Decimal("93.25"), "Utilities": Decimal("210.40"), "Wages": Decimal("4200.00")}
    resolved = second_tier.resolve_pending(categorized, merchants, chart)
    j = journal.post_journal(resolved)
    assert j.count() == 50
    tb = _balances(journal.trial_balance(j))
    assert tb["Bank"] == Decimal("-1199.22")
    assert tb["Office Supplies"] == Decimal("167.20")
    assert tb["Other Expense"] == Decimal("228.89")
    assert tb["Travel"] == Decimal("138.25")
    totals = reports.pnl_totals(resolved).collect()[0]
    assert (totals["revenue"], totals["expenses"], totals["net"], totals["result"]) == (
        Decimal("8475.50"), Decimal("9674.72"), Decimal("-1199.22"), "Loss")
    check = journal.balance_check(j).collect()[0]
    assert check["total_debit"] == check["total_credit"] == Decimal("18150.22") and check["balanced"]


# (description, amount, account, confidence, matched_keyword) after rules and merchant second tier.
EDGE_CASES = [
    ("Heating repair", "-10", "Meals & Entertainment", "high", "EATING"),
    ("Las Vegas hotel", "-10", "Utilities", "high", "GAS"),
    ("Payout from Stripe", "10", "Other Income", "high", "STRIPE"),
    ("Salary transfer", "-10", "Other Expense", "low", "TRANSFER"),
    ("City taxi", "10", "Other Income", "low", "TAXI"),
    ("City taxi", "0", "Other Income", "low", "TAXI"),
    ("City taxi", "-0.004", "Travel", "high", "TAXI"),
    ("Yum Box lunch", "-10", "Meals & Entertainment", "medium", "AI"),
    ("Yum Box lunch", "10", "Other Income", "medium", "AI"),
    ("www.shop.example", "-10", "Other Expense", "medium", "AI"),
    ("Netflix", "-10", "Other Expense", "low", "AI"),
    ("Corner kiosk", "0", "Other Income", "low", "AI"),
    (None, "-10", "Other Expense", "low", "AI"),
]


def test_categorization_edge_cases(spark, config):
    chart, keywords, merchants = config
    rows = [(i, "2024-01-01", d, a) for i, (d, a, *_rest) in enumerate(EDGE_CASES)]
    resolved = second_tier.resolve_pending(rules.categorize(cfg.clean_df(spark, rows), keywords, chart),
                                           merchants, chart)
    got = {r["line_id"]: (r["account"], r["confidence"], r["matched_keyword"]) for r in resolved.collect()}
    for i, case in enumerate(EDGE_CASES):
        assert got[i] == case[2:], case


def test_lower_case_keywords_match_and_identical_rows_both_post(spark, config):
    chart, _, merchants = config
    lower_rules = spark.createDataFrame([(1, ["taxi"], "Travel", "EXPENSE")],
                                        "priority int, keywords array<string>, account string, account_type string")
    clean = cfg.clean_df(spark, [(1, "2024-01-01", "City TAXI", "-5"), (2, "2024-01-01", "City TAXI", "-5")])
    cat = rules.categorize(clean, read_rule_keywords(lower_rules), chart)
    assert {r["matched_keyword"] for r in cat.collect()} == {"TAXI"}
    assert journal.post_journal(cat).count() == 4


def test_empty_and_all_pending_inputs(spark, config):
    chart, keywords, merchants = config
    empty = cfg.clean_df(spark, [])
    assert journal.trial_balance(journal.post_journal(rules.categorize(empty, keywords, chart))).count() == 0
    pending = cfg.clean_df(spark, [(1, "2024-01-01", "Corner kiosk", "-3"), (2, "2024-01-01", "Corner kiosk", "4")])
    cat = rules.categorize(pending, keywords, chart)
    assert journal.post_journal(cat).count() == 0
    resolved = second_tier.resolve_pending(cat, merchants, chart)
    again = second_tier.resolve_pending(resolved, merchants, chart)
    assert sorted(resolved.collect()) == sorted(again.collect())


OVERRIDE_CASES = [
    (None, ("100", "80", "20"), ("100", "80", "20"), "20"),
    (("b", ""), ("100", "80", "20"), ("100", "80", "20"), "20"),
    (("b", "Travel"), ("100", "80", "20"), ("100", "80", "20"), "20"),
    (("b", "Sales Revenue"), ("130", "50", "80"), ("70", "50", "20"), "20"),
    (("a", "Marketing"), ("0", "180", "-180"), ("0", "20", "-20"), "20"),
    (("b", "Bank"), ("100", "80", "20"), ("100", "80", "20"), "50"),
]


@pytest.mark.parametrize("override,pnl,headline,bank", OVERRIDE_CASES)
def test_overrides_and_both_profit_figures(spark, config, override, pnl, headline, bank):
    chart, keywords, merchants = config
    ids = {"a": 1, "b": 2, "c": 3}
    clean = cfg.clean_df(spark, [(1, "2024-01-01", "Invoice paid", "100"), (2, "2024-01-01", "City taxi", "-30"),
                                 (3, "2024-01-01", "Warehouse lease", "-50")])
    resolved = second_tier.resolve_pending(rules.categorize(clean, keywords, chart), merchants, chart)
    rows = [] if override is None else [(10, ids[override[0]], override[1], "r1", "2024-02-01 00:00:00")]
    corrections = spark.createDataFrame(rows, "correction_id bigint, line_id bigint, new_account string, "
                                              "reviewer string, made_at string").withColumn(
        "made_at", F.to_timestamp("made_at"))
    final = overrides.apply_overrides(resolved, corrections, chart).cache()
    t = reports.pnl_totals(final).collect()[0]
    h = reports.headline_metrics(final).collect()[0]
    assert (t["revenue"], t["expenses"], t["net"]) == tuple(Decimal(x) for x in pnl)
    assert (h["revenue"], h["expenses"], h["net"]) == tuple(Decimal(x) for x in headline)
    assert _balances(journal.trial_balance(journal.post_journal(final)))["Bank"] == Decimal(bank)


def test_balance_check_tolerance(spark):
    def check(debit, credit):
        j = spark.createDataFrame([(1, debit, "0"), (1, "0", credit)], "ledger_id bigint, debit string, credit string")
        j = j.select("ledger_id", F.col("debit").cast("decimal(20,4)").alias("debit"),
                     F.col("credit").cast("decimal(20,4)").alias("credit"))
        return journal.balance_check(j).collect()[0]["balanced"]
    assert check("10.00", "9.99") is False
    assert check("10.00", "9.995") is True


def test_large_keyword_tables_use_the_automaton_with_the_same_result(spark, small_dir, monkeypatch):
    from ledgerline.operators import keyword_index
    from ledgerline.plans.books import BookRun
    run = BookRun.open(spark, small_dir, "automaton_test")
    chained = second_tier.resolve_pending(rules.categorize(run.clean, run.keywords, run.chart),
                                          run.merchants, run.chart).collect()
    monkeypatch.setattr(keyword_index, "CHAIN_LIMIT", 0)
    categorized = rules.categorize(run.clean, run.keywords, run.chart)
    assert "ArrowEvalPython" in categorized._jdf.queryExecution().executedPlan().toString()
    automaton = second_tier.resolve_pending(categorized, run.merchants, run.chart).collect()
    assert sorted(chained) == sorted(automaton)


def test_thousands_of_merchants_plan_as_fast_as_few(spark):
    from ledgerline.operators.config import Merchant
    merchants = [Merchant(n, f"shop {n:05}", f"SHOP {n:05}", "Other Expense") for n in range(5000)]
    lines = spark.createDataFrame([("AT SHOP 04999 AND SHOP 00017",), ("NOWHERE",), (None,)], "text string")
    found = lines.select(second_tier.merchant_match(lines["text"], merchants).alias("hit"))
    assert len(found._jdf.queryExecution().analyzed().toString()) < 5000
    assert [r["hit"] and tuple(r["hit"]) for r in found.collect()] == [("shop 00017", "Other Expense", 17), None, None]
