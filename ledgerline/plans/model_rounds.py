"""Second tier by language model: score new batches, or retry failed ones in rounds.

Both flows write every call to a call-log table before anything reads it, so
calls are paid for once and all later steps agree on the same replies. The
settling step is the same as for a logged history of calls
(`model_log.resolve_with_model_log`).

Retry rounds are a short driver loop (at most `MAX_ATTEMPTS` rounds, each one
Spark job over the batches still due); the data never passes through the
driver.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.money import plain_amount_text
from ledgerline.functions.text import flatten_line_breaks
from ledgerline.operators import model_batches, model_log
from ledgerline.operators.config import Chart
from ledgerline.sources.store import TableStore

LOG_COLUMNS = ["call_id", "batch_id", "attempt", "line_ids", "status", "reply", "usage", "called_at"]
_ROUND_SCHEMA = "batch_id bigint, attempt int, status int, reply string, called_at timestamp"


def score_pending(pending: DataFrame, chart: Chart, client: Callable[[str], tuple], store: TableStore,
                  batch_size: int = 50, sleep: Callable[[float], None] = time.sleep) -> DataFrame:
    """Batch, prompt and score the pending lines; returns the written per-batch results."""
    batches = store.save(model_batches.build_model_batches(pending, batch_size), "batches")
    prompts = store.save(model_batches.batch_prompts(batches, chart), "prompts")
    scored = store.save(model_batches.score_model_batches(prompts, client, sleep=sleep), "scored")
    return scored.join(prompts.select("batch_key", "batch_id", "line_ids"), "batch_key")


def settle_with_model(categorized: DataFrame, pending: DataFrame, chart: Chart, client: Callable[[str], tuple],
                      store: TableStore, batch_size: int = 50,
                      sleep: Callable[[float], None] = time.sleep) -> DataFrame:
    """All lines, pending ones settled by scoring them with `client` (calls written first)."""
    scored = score_pending(pending, chart, client, store, batch_size, sleep)
    log = model_batches.as_call_log(scored.drop("batch_id", "line_ids"), store.read("prompts"))
    return model_log.resolve_with_model_log(categorized, log, chart)


def _prompts_for(due: DataFrame, clean: DataFrame, chart: Chart) -> DataFrame:
    """Rebuild each due batch's prompt from its logged line_ids and the clean lines."""
    lines = due.select("batch_id", F.posexplode("line_ids").alias("pos", "line_id"))
    joined = lines.join(clean.select("line_id", "description", "amount"), "line_id", "left")
    prompt_line = F.format_string("%d. %s (Amount: %s)", F.col("pos") + 1, flatten_line_breaks(F.col("description")),
                                  F.coalesce(plain_amount_text(F.col("amount")), F.lit("")))
    grouped = joined.groupBy("batch_id").agg(
        F.sort_array(F.collect_list(F.struct(F.col("pos"), prompt_line.alias("text")))).alias("items"))
    return grouped.select("batch_id", F.concat(F.lit(model_batches.instructions(chart) + "\n"),
                                               F.array_join(F.col("items.text"), "\n")).alias("prompt"))


def retry_failed_batches(model_calls: DataFrame, clean: DataFrame, chart: Chart, client: Callable[[str], tuple],
                         store: TableStore, sleep: Callable[[float], None] = time.sleep) -> DataFrame:
    """Re-send batches whose final call is retryable until answered or 3 attempts; returns the full log."""
    store.save(model_log.distinct_calls(model_calls).select(*LOG_COLUMNS), "call_log/round=0")
    for rnd in range(1, model_batches.MAX_ATTEMPTS + 1):
        finals = model_log.final_calls(store.read("call_log").drop("round"))
        due = finals.filter(F.col("outcome").isin(*model_batches.RETRIED)
                            & (F.col("attempt") < model_batches.MAX_ATTEMPTS))
        due = store.save(due.select("batch_id", "attempt", "line_ids"), f"due/round={rnd}")
        if due.limit(1).count() == 0:
            break
        if rnd > 1:  # the batches of this round failed just now
            sleep(2.0 ** (rnd - 1))
        prompts = _prompts_for(due, clean, chart).join(due.select("batch_id", "attempt"), "batch_id")

        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for pdf in batches:
                rows = []
                for bid, att, prompt in zip(pdf["batch_id"], pdf["attempt"], pdf["prompt"]):
                    used, status, _, text = model_batches.call_with_retries(
                        client, prompt, first_attempt=int(att) + 1, single=True, sleep=sleep)
                    rows.append((bid, used, status, text, pd.Timestamp.now(tz="UTC")))
                yield pd.DataFrame(rows, columns=["batch_id", "attempt", "status", "reply", "called_at"])

        sent = prompts.select("batch_id", "attempt", "prompt").mapInPandas(run, _ROUND_SCHEMA)
        new_rows = sent.join(due.select("batch_id", "line_ids"), "batch_id").select(
            F.xxhash64(F.col("batch_id"), F.col("attempt")).alias("call_id"), "batch_id", "attempt", "line_ids",
            "status", "reply", F.lit(None).cast("struct<prompt_tokens:int,reply_tokens:int>").alias("usage"),
            "called_at")
        store.save(new_rows, f"call_log/round={rnd}")
    return store.read("call_log").drop("round")
