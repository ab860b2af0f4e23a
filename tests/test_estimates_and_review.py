"""Sketches within their error bounds, review selections, classifier accuracy, batching."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerline import jobs
from ledgerline.operators import classifier, model_batches, review
from ledgerline.plans.books import BookRun


@pytest.fixture(scope="module")
def run(spark, small_dir):
    return BookRun.open(spark, small_dir, "estimates_test")


def test_review_queue_is_the_top_k_per_ledger(spark, run):
    flagged = review.flag_for_review(run.final)
    queue = review.review_queue(flagged, k=5).collect()
    lines = defaultdict(list)
    for r in flagged.filter(F.col("review_status") == "review").collect():
        lines[r["ledger_id"]].append((-abs(r["amount"]), r["line_id"]))
    want = {(lid, rank + 1, line) for lid, items in lines.items()
            for rank, (_, line) in enumerate(sorted(items)[:5])}
    assert {(r["ledger_id"], r["rank"], r["line_id"]) for r in queue} == want
    plan = review.review_queue(flagged, k=5)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_review_sample_sizes_and_repeatability(spark, run):
    flagged = review.flag_for_review(run.final).cache()
    sizes = {(r[0], r[1]): r[2] for r in flagged.groupBy("ledger_id", "review_status").count().collect()}
    first = review.review_sample(flagged, n=20, seed=11)
    got = Counter((r["ledger_id"], r["review_status"]) for r in first.collect())
    assert got == Counter({k: min(20, v) for k, v in sizes.items()})
    assert sorted(first.collect()) == sorted(review.review_sample(flagged, n=20, seed=11).collect())
    assert sorted(first.collect()) != sorted(review.review_sample(flagged, n=20, seed=12).collect())


def test_classifier_accuracy_and_repeatability(spark, run):
    first = classifier.account_classifier(run.categorized).cache()
    truth = run.categorized.select("line_id", F.col("account").alias("truth"))
    held = first.filter(F.col("split") == "holdout").join(truth, "line_id")
    accuracy = held.agg(F.avg((F.col("predicted_account") == F.col("truth")).cast("double"))).collect()[0][0]
    assert accuracy >= 0.8
    labels = {r[0] for r in run.categorized.filter("categorized_by = 'Rules' AND account <> 'Uncategorized' "
                                                   "AND line_id % 5 <> 0").select("account").distinct().collect()}
    rows = first.collect()
    assert all(r["predicted_account"] in labels and 0 <= r["score"] <= 1 for r in rows)
    assert sorted(rows) == sorted(classifier.account_classifier(run.categorized).collect())


def test_model_batches_cover_pending_once(spark, run):
    batches = model_batches.build_model_batches(run.pending, batch_size=7, buckets=3).cache()
    assert batches.count() == run.pending.count() == batches.select("line_id").distinct().count()
    per_batch = batches.groupBy("batch_id").agg(F.count(F.lit(1)).alias("n"), F.min("description_index").alias("lo"),
                                                F.max("description_index").alias("hi")).collect()
    assert all(1 <= r["n"] <= 7 and r["lo"] == 1 and r["hi"] == r["n"] for r in per_batch)
    sample = batches.join(run.pending, "line_id").first()
    assert sample["prompt_line"].startswith(f"{sample['description_index']}. ")


def _client(failures):
    """A made-up model that fails as listed and then calls every line an expense."""
    def answer(prompt, left={}):
        waiting = left.setdefault(prompt, list(failures))
        if waiting:
            status = waiting.pop(0)
            if status is None:
                raise TimeoutError
            return status, ""
        numbers = [line.split(". ")[0] for line in prompt.splitlines() if line.endswith(")") and ". " in line]
        results = [f'{{"description_index": {n}, "account": "Other Expense", "confidence": "medium"}}'
                   for n in numbers if n.isdigit()]
        return 200, f'{{"results": [{", ".join(results)}]}}'
    return answer


def test_model_client_settles_the_pending_lines(spark, small_dir):
    by_model = BookRun.open(spark, small_dir, "model_tier", client=_client([]))
    pending = {r["line_id"] for r in by_model.pending.collect()}
    rows = [r for r in by_model.resolved.collect() if r["line_id"] in pending]
    assert len(rows) == len(pending) > 0
    assert all(r["account"] == ("Other Income" if r["amount"] >= 0 else "Other Expense") for r in rows)


def test_model_jobs_retry_through_failures(spark, small_dir):
    scored = jobs.score_model_batches_job(spark, small_dir, _client([429, None]), sleep=lambda seconds: None).collect()
    assert scored and {(r["attempts"], r["status"], r["outcome"]) for r in scored} == {(3, 200, "answered")}
    settled = jobs.retry_model_batches_job(spark, small_dir, _client([]), sleep=lambda seconds: None)
    lines = BookRun.open(spark, small_dir, "retried_lines").clean.count()
    assert settled.count() == settled.where("account <> 'Uncategorized'").count() == lines


def test_close_without_second_tier_shows_open_lines(spark, small_dir):
    final = BookRun.open(spark, small_dir, "no_second_tier", use_second_tier=False).final.collect()
    found = {r["ledger_id"]: r for r in jobs.close_without_second_tier_job(spark, small_dir).collect()}
    assert set(found) == {r["ledger_id"] for r in final} and any(r["open_lines"] for r in found.values())
    for ledger, row in found.items():
        lines = [r for r in final if r["ledger_id"] == ledger]
        waiting = [r["amount"] for r in lines if r["account"] == "Uncategorized"]
        assert (row["lines"], row["open_lines"], row["open_amount"]) == (len(lines), len(waiting), sum(waiting))
        moved = sum(r["amount"] for r in lines if r["account"] not in ("Uncategorized", "Bank"))  # bank to bank moves nothing
        assert abs(row["bank_balance"] - moved) <= 0.01
        by_account = defaultdict(int)
        for r in lines:
            if r["account"] != "Uncategorized":
                by_account[r["account_type"], r["account"]] += r["amount"]
        for name, kind in (("revenue", "REVENUE"), ("expenses", "EXPENSE")):
            assert row[name] == sum(abs(total) for (of, _), total in by_account.items() if of == kind)
        assert row["net"] == row["revenue"] - row["expenses"]


def test_jobs_without_reference_sql_run(spark, small_dir):
    for job in (jobs.shadowed_keywords_job, jobs.review_sample_job, jobs.export_categorized_job,
                jobs.pnl_statement_job, jobs.trial_balance_report_job, jobs.correct_model_signs_job,
                jobs.model_answer_rejections_job, jobs.parse_model_replies_job):
        assert job(spark, small_dir).count() >= 0
