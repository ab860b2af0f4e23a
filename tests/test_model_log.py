"""Reading the model-call log: reply policy cases and a brute-force cross-check."""

from __future__ import annotations

import datetime as dt
import json
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

import books_config as cfg
import oracle
from ledgerline import jobs
from ledgerline.operators import model_batches, model_log, rules
from ledgerline.operators.config import read_chart, read_rule_keywords

LOG_SCHEMA = ("call_id bigint, batch_id bigint, attempt int, line_ids array<bigint>, status int, reply string, "
              "usage struct<prompt_tokens:int,reply_tokens:int>, called_at timestamp")


def _answer(*items):
    return json.dumps({"results": [dict(zip(("description_index", "account", "confidence"), i)) for i in items]})


# Each case: the attempts logged for one batch holding one pending line of amount -10, and the
# expected final (account, confidence). Replies are made up for the test.
POLICY_CASES = [
    ([(200, _answer((1, "Rent", "high")))], ("Rent", "high")),
    ([(200, json.dumps({"results": [{"description_index": 1, "account": "Rent"}]}))], ("Rent", "low")),
    ([(200, _answer((1, "Sales Revenue", "high")))], ("Other Expense", "high")),
    ([(200, _answer((1, "Bank", "high")))], ("Bank", "high")),
    ([(200, _answer((1, "rent", "high"), (1, "Rent", "high")))], ("Other Expense", "low")),
    ([(200, _answer((2, "Rent", "high")))], ("Other Expense", "low")),
    ([(200, json.dumps({"results": [{"description_index": "1", "account": "Rent"}]}))], ("Other Expense", "low")),
    ([(200, "{}")], ("Other Expense", "low")),
    ([(200, '```json\n' + _answer((1, "Rent", "high")) + '\n```')], ("Other Expense", "medium")),
    ([(200, _answer((1, "Rent", "high")) + "\nHope this helps.")], ("Other Expense", "medium")),
    ([(200, "[]")] * 3, ("Other Expense", "medium")),
    ([(200, '{"results": null}')] * 3, ("Other Expense", "medium")),
    ([(500, "error")], ("Other Expense", "medium")),
    ([(429, "slow down")] * 3, ("Other Expense", "medium")),
    ([(None, None)] * 3, ("Other Expense", "medium")),
    ([(429, "slow down"), (200, _answer((1, "Rent", "high")))], ("Rent", "high")),
]


@pytest.mark.parametrize("attempts,expected", POLICY_CASES)
def test_reply_policy(spark, attempts, expected):
    chart = read_chart(cfg.chart_df(spark))
    clean = cfg.clean_df(spark, [(7, "2024-01-01", "Corner kiosk", "-10")])
    categorized = rules.categorize(clean, read_rule_keywords(cfg.rules_df(spark)), chart)
    t0 = dt.datetime(2024, 1, 1)
    log = spark.createDataFrame(
        [(100 + n, 1, n + 1, [7], status, reply, None, t0 + dt.timedelta(minutes=n))
         for n, (status, reply) in enumerate(attempts)], LOG_SCHEMA)
    out = model_log.resolve_with_model_log(categorized, log, chart).collect()[0]
    assert (out["account"], out["confidence"], out["categorized_by"]) == (*expected, "AI")
    if expected[0] == "Bank":
        assert out["account_type"] == "EXPENSE"


def test_retry_loop_policy():
    calls = []

    def client(prompt):
        calls.append(prompt)
        return (429, "busy") if len(calls) < 2 else (200, '{"results": []}')
    waits = []
    used, status, outcome, _ = model_batches.call_with_retries(client, "p", sleep=waits.append)
    assert (used, status, outcome, waits) == (2, 200, "answered", [1])

    def broken(prompt):
        raise TimeoutError("made-up network failure")
    waits.clear()
    assert model_batches.call_with_retries(broken, "p", sleep=waits.append)[:3] == (3, None, "no_response")
    assert waits == [1, 2]
    assert model_batches.call_with_retries(lambda p: (200, "not json"), "p", sleep=waits.append)[0] == 1


# Brute force over whole tables ------------------------------------------------------------


def _strict(text):
    def reject(name):
        raise ValueError(name)
    try:
        return True, json.loads(text, parse_constant=reject)
    except (TypeError, ValueError):
        return False, None


def _final_calls(rows):
    calls = {r["call_id"]: r for r in rows}
    by_batch = defaultdict(list)
    for r in calls.values():
        by_batch[r["batch_id"]].append(r)
    out = {}
    for b, rs in by_batch.items():
        final = max(rs, key=lambda r: (r["attempt"], r["called_at"], r["call_id"]))
        ok, value = _strict(final["reply"])
        obj = ok and isinstance(value, dict)
        res = value.get("results") if obj else None
        usable = final["status"] == 200 and obj and (
            "results" not in value or (isinstance(res, list) and all(isinstance(e, dict) for e in res)))
        out[b] = (final, len(rs), usable, res if usable and isinstance(res, list) else [])
    return out


def _index(v):
    if isinstance(v, bool) or not isinstance(v, (int, float)):
        return None
    return int(v) if float(v).is_integer() else None


@pytest.mark.parametrize("which", ["small", "odd"])
def test_align_predictions_brute_force(spark, small_dir, odd_dir, which):
    tables = small_dir if which == "small" else odd_dir
    rows = spark.read.parquet(f"{tables}/model_calls.parquet").collect()
    chart = {r["account"] for r in spark.read.parquet(f"{tables}/chart_accounts.parquet").collect()}
    expected = []
    for b, (final, _, usable, res) in _final_calls(rows).items():
        for p, line in enumerate(final["line_ids"], start=1):
            if not usable:
                expected.append((b, p, line, True, None, "medium"))
                continue
            first = next((e for e in res if _index(e.get("description_index")) == p), None)
            acct = first.get("account") if first else None
            if isinstance(acct, str) and acct in chart:
                conf = first.get("confidence")
                expected.append((b, p, line, False, acct, conf if isinstance(conf, str) else "low"))
            else:
                expected.append((b, p, line, False, "Uncategorized", "low"))
    actual = oracle.rows_of_spark(jobs.align_predictions_job(spark, tables))
    from collections import Counter
    assert not oracle.diff(Counter(expected), actual)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_model_call_outcomes_brute_force(spark, small_dir, odd_dir, which):
    tables = small_dir if which == "small" else odd_dir
    rows = spark.read.parquet(f"{tables}/model_calls.parquet").collect()
    expected = []
    for b, (final, attempts, usable, _) in _final_calls(rows).items():
        status = final["status"]
        ok, _v = _strict(final["reply"])
        outcome = ("no_response" if status is None else "rate_limited" if status == 429 else
                   "http_error" if status != 200 else "bad_json" if not ok else
                   "answered" if usable else "wrong_shape")
        expected.append((b, len(final["line_ids"]), attempts, status, outcome,
                         outcome in ("rate_limited", "no_response", "wrong_shape") and attempts < 3))
    from collections import Counter
    assert not oracle.diff(Counter(expected), oracle.rows_of_spark(jobs.model_call_outcomes_job(spark, tables)))


def test_usage_by_day_totals(spark, small_dir):
    out = jobs.model_usage_by_day_job(spark, small_dir).agg(F.sum("calls"), F.sum("lines_sent")).collect()[0]
    calls = spark.read.parquet(f"{small_dir}/model_calls.parquet").dropDuplicates(["call_id"])
    assert out[0] == calls.count()
    assert out[1] == calls.agg(F.sum(F.size("line_ids"))).collect()[0][0]


def test_resolve_with_model_log_settles_every_line(spark, small_dir):
    out = jobs.resolve_with_model_log_job(spark, small_dir)
    assert out.filter(F.col("account") == "Uncategorized").count() == 0
    assert out.count() == jobs.categorize_job(spark, small_dir).count()
