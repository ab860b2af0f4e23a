"""Batch inference with a language model: building prompts, calling, retrying.

Pending lines are numbered inside hash buckets of line_id (never in one
global window): bucket b's lines are ordered by line_id and cut into batches
of at most `batch_size`, so every line lands in exactly one batch and the
numbering work is spread over `buckets` tasks. A batch's prompt is built by
one bounded aggregation (at most `batch_size` lines per group).

Calls run on executors through `mapInPandas` around a caller-supplied
`client(prompt) -> (status, text)`; the policy below never fails the job.
Replies must be written to storage before anything reads them twice:
`mapInPandas` runs again on every action, so an unpersisted result would pay
for the calls again and could change between reports. Task retries can
repeat a call, so delivery to the model is at least once.

Outcome of one attempt, and whether it is retried (up to 3 attempts):
  200 + one JSON object with `results` absent or a list of objects: answered
  200 + text that is not strict JSON: bad_json, not retried
  200 + other JSON: wrong_shape, retried
  429: rate_limited, retried after 1, 2, 4 s
  other status: http_error, not retried
  exception (network, timeout): no_response, retried after 1, 2 s
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.money import plain_amount_text
from ledgerline.functions.text import flatten_line_breaks
from ledgerline.operators.config import Chart

RETRIED = ("rate_limited", "no_response", "wrong_shape")
MAX_ATTEMPTS = 3
RATE_LIMIT_WAIT = (1, 2, 4)
ERROR_WAIT = (1, 2)

SCORED_SCHEMA = "batch_key bigint, attempts int, status int, outcome string, reply string, called_at timestamp"


def build_model_batches(pending: DataFrame, batch_size: int = 50, buckets: int | None = None) -> DataFrame:
    """batch_id, batch_key, description_index, line_id and prompt_line for every pending line."""
    spark = pending.sparkSession
    n_buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    bucket = F.pmod(F.xxhash64(F.col("line_id")), F.lit(n_buckets))
    w = Window.partitionBy("bucket").orderBy("line_id")
    numbered = pending.withColumn("bucket", bucket).withColumn("rn", F.row_number().over(w) - 1)
    seq = F.floor(F.col("rn") / F.lit(batch_size)).cast("bigint")
    index = (F.col("rn") % F.lit(batch_size) + 1).cast("int")
    line = F.format_string("%d. %s (Amount: %s)", index, flatten_line_breaks(F.col("description")),
                           plain_amount_text(F.col("amount")))
    return numbered.select(
        F.concat_ws("-", F.col("bucket").cast("string"), seq.cast("string")).alias("batch_id"),
        (F.col("bucket") * F.lit(1 << 32) + seq).alias("batch_key"),
        index.alias("description_index"), "line_id", line.alias("prompt_line"))


def instructions(chart: Chart) -> str:
    """The fixed part of every prompt: allowed accounts, the sign rule, the reply shape."""
    revenue = ", ".join(chart.revenue)
    expense = ", ".join(chart.expense)
    return (
        "You categorize bank transactions for a small business's books.\n"
        f"Allowed accounts: {', '.join(chart.names)}.\n"
        f"Money in (a positive amount) takes a revenue account: {revenue}.\n"
        f"Money out (a negative amount) takes an expense account: {expense}.\n"
        "Prefer a specific account; use Other Income or Other Expense only when nothing else fits.\n"
        'Reply with JSON only: {"results": [{"description_index": <number>, "account": "<account>", '
        '"confidence": "high" | "medium" | "low"}]}, one result per transaction below.\n'
    )


def batch_prompts(batches: DataFrame, chart: Chart) -> DataFrame:
    """One row per batch: batch_key, batch_id, line_ids in index order, and the full prompt."""
    grouped = batches.groupBy("batch_key", "batch_id").agg(
        F.sort_array(F.collect_list(F.struct("description_index", "line_id", "prompt_line"))).alias("items"))
    return grouped.select(
        "batch_key", "batch_id", F.col("items.line_id").alias("line_ids"),
        F.concat(F.lit(instructions(chart) + "\n"), F.array_join(F.col("items.prompt_line"), "\n")).alias("prompt"))


def classify_reply(status: int | None, text: str | None) -> str:
    """Outcome of one attempt (see the module docstring)."""
    if status is None:
        return "no_response"
    if status == 429:
        return "rate_limited"
    if status != 200:
        return "http_error"

    def reject_constant(name):
        raise ValueError(name)
    try:
        value = json.loads(text, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return "bad_json"
    if not isinstance(value, dict):
        return "wrong_shape"
    results = value.get("results", [])
    if "results" in value and not (isinstance(results, list) and all(isinstance(r, dict) for r in results)):
        return "wrong_shape"
    return "answered"


def call_with_retries(client: Callable[[str], tuple], prompt: str, first_attempt: int = 1,
                      max_attempts: int = MAX_ATTEMPTS, sleep: Callable[[float], None] = time.sleep,
                      single: bool = False) -> tuple[int, int | None, str, str | None]:
    """(attempts used, last status, last outcome, last reply text); never raises.

    With `single`, only one attempt is made (retries are then driven in
    rounds by the caller).
    """
    attempt, status, outcome, text = first_attempt - 1, None, "no_response", None
    while attempt < max_attempts:
        attempt += 1
        try:
            status, text = client(prompt)
            outcome = classify_reply(status, text)
        except Exception:
            status, text, outcome = None, None, "no_response"
        if single or outcome not in RETRIED or attempt >= max_attempts:
            break
        waits = RATE_LIMIT_WAIT if outcome == "rate_limited" else ERROR_WAIT
        sleep(waits[min(attempt, len(waits)) - 1])
    return attempt, status, outcome, text


def score_model_batches(prompts: DataFrame, client: Callable[[str], tuple], partitions: int | None = None,
                        sleep: Callable[[float], None] = time.sleep) -> DataFrame:
    """Call the model once per batch (with retries); one row per batch with the final attempt.

    `partitions` caps the number of concurrent callers. Persist the result
    before reading it more than once.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for key, prompt in zip(pdf["batch_key"], pdf["prompt"]):
                attempts, status, outcome, text = call_with_retries(client, prompt, sleep=sleep)
                rows.append((key, attempts, status, outcome, text, pd.Timestamp.now(tz="UTC")))
            yield pd.DataFrame(rows, columns=["batch_key", "attempts", "status", "outcome", "reply", "called_at"])
    source = prompts.select("batch_key", "prompt")
    if partitions:
        source = source.repartition(partitions, "batch_key")
    return source.mapInPandas(run, SCORED_SCHEMA)


def as_call_log(scored: DataFrame, prompts: DataFrame) -> DataFrame:
    """Scored batches in the shape of the model call log (one row per final call)."""
    return scored.join(prompts.select("batch_key", "line_ids"), "batch_key").select(
        F.col("batch_key").alias("call_id"), F.col("batch_key").alias("batch_id"),
        F.col("attempts").alias("attempt"), "line_ids", "status", "reply",
        F.lit(None).cast("struct<prompt_tokens:int,reply_tokens:int>").alias("usage"), "called_at")
