"""Reading the log of language-model calls: outcomes, answers, usage, settling.

The log holds one row per attempt; attempts of a batch share its batch_id
and its line_ids (position p, from 1, is the reply's description_index p).
The final call of a batch is its highest attempt. Everything here is a
projection, an explode of small arrays (a batch's line_ids or its reply's
results) or an aggregation keyed by batch or by line; no step gathers a
whole ledger or the whole log in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.dates import utc_date
from ledgerline.constants import LOW, MEDIUM, UNCATEGORIZED
from ledgerline.functions import replies
from ledgerline.operators.config import Chart
from ledgerline.operators.rules import CATEGORIZED_COLUMNS, default_by_sign
from ledgerline.operators.second_tier import merge_settled, settle

RETRIED_OUTCOMES = ("rate_limited", "no_response", "wrong_shape")
MAX_ATTEMPTS = 3


def distinct_calls(model_calls: DataFrame) -> DataFrame:
    """One row per call_id (a logged call may appear twice, identical)."""
    return model_calls.dropDuplicates(["call_id"])


def classify_calls(calls: DataFrame) -> DataFrame:
    """Adds the reply as Variant (`reply_v`), `usable` and `outcome` to each call."""
    value = replies.reply_value(F.col("reply"))
    with_v = calls.withColumn("reply_v", value)
    usable = replies.has_usable_shape(F.col("reply_v"))
    ok = F.col("status") == 200
    outcome = (F.when(F.col("status").isNull(), F.lit("no_response"))
               .when(F.col("status") == 429, F.lit("rate_limited"))
               .when(~ok, F.lit("http_error"))
               .when(F.col("reply_v").isNull(), F.lit("bad_json"))
               .when(usable, F.lit("answered"))
               .otherwise(F.lit("wrong_shape")))
    return with_v.withColumns({"usable": F.coalesce(ok & usable, F.lit(False)), "outcome": outcome})


def final_calls(calls: DataFrame) -> DataFrame:
    """The final (highest attempt) call of each batch, with the batch's attempt count.

    Columns: batch_id, call_id, attempt, called_at, status, reply, line_ids,
    attempts, failed (the final call gave no usable reply), outcome, reply_v.
    """
    classified = classify_calls(calls)
    order = F.struct("attempt", "called_at", "call_id")
    fields = F.struct("call_id", "attempt", "called_at", "status", "reply", "line_ids", "outcome", "usable")
    per_batch = classified.groupBy("batch_id").agg(
        F.max_by(fields, order).alias("f"), F.count(F.lit(1)).alias("attempts"))
    out = per_batch.select("batch_id", "f.*", F.col("attempts").cast("int").alias("attempts"))
    return out.withColumns({"failed": ~F.col("usable"), "reply_v": replies.reply_value(F.col("reply"))})


def reply_elements(calls: DataFrame) -> DataFrame:
    """Elements of each usable-JSON-object reply's results array, position from 1.

    Input needs `reply_v`; output: call_id, batch_id, attempt, position,
    is_object, description_index, account, confidence.
    """
    objs = calls.filter(replies.is_object(F.col("reply_v")))
    exploded = objs.select("call_id", "batch_id", "attempt",
                           F.posexplode(replies.results_of(F.col("reply_v"))).alias("pos", "e"))
    elem_is_object = replies.is_object(F.col("e"))
    return exploded.select(
        "call_id", "batch_id", "attempt", (F.col("pos") + 1).cast("int").alias("position"),
        elem_is_object.alias("is_object"),
        F.when(elem_is_object, replies.integer_field(F.col("e"), "$.description_index")).alias("description_index"),
        F.when(elem_is_object, replies.string_field(F.col("e"), "$.account")).alias("account"),
        F.when(elem_is_object, replies.string_field(F.col("e"), "$.confidence")).alias("confidence"))


def parse_model_replies(model_calls: DataFrame) -> DataFrame:
    """Each results element of status-200 replies that are one strict JSON object."""
    calls = classify_calls(distinct_calls(model_calls)).filter(F.col("status") == 200)
    return reply_elements(calls).select("call_id", "batch_id", "attempt", "position",
                                        "description_index", "account", "confidence")


def model_call_outcomes(model_calls: DataFrame) -> DataFrame:
    """Per batch: line count, attempts, final status and outcome, and whether a retry is due."""
    final = final_calls(distinct_calls(model_calls))
    return final.select(
        "batch_id", F.size("line_ids").cast("int").alias("lines"), "attempts",
        F.col("status").alias("final_status"), "outcome",
        (F.col("outcome").isin(*RETRIED_OUTCOMES) & (F.col("attempts") < MAX_ATTEMPTS)).alias("retry_expected"))


def model_usage_by_day(model_calls: DataFrame) -> DataFrame:
    """Daily call volume, status mix, token use and lines sent (UTC days)."""
    calls = distinct_calls(model_calls)
    status = F.col("status")
    return calls.groupBy(utc_date(F.col("called_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("calls"),
        F.countDistinct("batch_id").alias("batches"),
        F.count_if(status == 200).alias("ok"),
        F.count_if(status == 429).alias("rate_limited"),
        F.count_if(status.isNull()).alias("no_response"),
        F.count_if(status.isNotNull() & ~status.isin(200, 429)).alias("other"),
        F.coalesce(F.sum("usage.prompt_tokens"), F.lit(0)).cast("bigint").alias("prompt_tokens"),
        F.coalesce(F.sum("usage.reply_tokens"), F.lit(0)).cast("bigint").alias("reply_tokens"),
        F.coalesce(F.sum(F.size("line_ids")), F.lit(0)).cast("bigint").alias("lines_sent"))


def _first_answers(final: DataFrame) -> DataFrame:
    """The first results element for each (batch, integer index) of usable final calls."""
    elements = reply_elements(final.filter(~F.col("failed")))
    return (elements.filter(F.col("description_index").isNotNull())
            .groupBy("batch_id", F.col("description_index").alias("p"))
            .agg(F.min_by(F.struct("account", "confidence"), F.col("position")).alias("a")))


def align_predictions(model_calls: DataFrame, chart: Chart) -> DataFrame:
    """Per batch and position of its line_ids: the line, failed or not, and its answer."""
    final = final_calls(distinct_calls(model_calls))
    return _align(final, chart)


def _align(final: DataFrame, chart: Chart) -> DataFrame:
    lines = final.select("batch_id", "failed", F.posexplode("line_ids").alias("pos", "line_id")).withColumn(
        "position", (F.col("pos") + 1).cast("int"))
    answers = _first_answers(final)
    joined = lines.join(answers, (lines.batch_id == answers.batch_id) & (lines.position == answers.p), "left")
    in_chart = F.coalesce(F.col("a.account").isin(*chart.names), F.lit(False))
    account = (F.when(F.col("failed"), F.lit(None).cast("string"))
               .when(in_chart, F.col("a.account")).otherwise(F.lit(UNCATEGORIZED)))
    confidence = (F.when(F.col("failed"), F.lit(MEDIUM))
                  .when(in_chart, F.coalesce(F.col("a.confidence"), F.lit(LOW))).otherwise(F.lit(LOW)))
    return joined.select(lines.batch_id, "position", "line_id", "failed",
                         account.alias("account"), confidence.alias("confidence"))


def model_answer_rejections(model_calls: DataFrame, chart: Chart) -> DataFrame:
    """Results elements of usable final calls that decide no line, with the reason."""
    final = final_calls(distinct_calls(model_calls)).filter(~F.col("failed"))
    n = final.select("call_id", F.size("line_ids").alias("n"))
    elements = reply_elements(final).join(n, "call_id")
    idx = F.col("description_index")
    valid_idx = idx.isNotNull() & (idx >= 1) & (idx <= F.col("n"))
    w = Window.partitionBy("batch_id", "description_index").orderBy("position")
    ranked = elements.withColumn("_nth", F.when(valid_idx, F.row_number().over(w)))
    in_chart = F.coalesce(F.col("account").isin(*chart.names), F.lit(False))
    reason = (F.when(~valid_idx, F.lit("bad_index"))
              .when(F.col("_nth") > 1, F.lit("repeat"))
              .when(~in_chart, F.lit("not_in_chart")))
    return (ranked.withColumn("reason", reason).filter(F.col("reason").isNotNull())
            .select("batch_id", "position", "description_index", "account", "reason"))


def chosen_answers(pending: DataFrame, model_calls: DataFrame, chart: Chart) -> DataFrame:
    """Per pending line: the answer of its chosen batch (latest final call, then larger batch_id).

    Columns: line_id, batched, failed, answered_account (a valid chart
    account or null), answer_confidence.
    """
    final = final_calls(distinct_calls(model_calls))
    aligned = _align(final, chart)
    listed = (aligned.join(final.select("batch_id", "called_at"), "batch_id")
              .groupBy("line_id", "batch_id")
              .agg(F.min("position").alias("p"), F.first("called_at").alias("called_at")))
    chosen = listed.groupBy("line_id").agg(
        F.max_by(F.struct("batch_id", "p"), F.struct("called_at", "batch_id")).alias("c")
    ).select("line_id", F.col("c.batch_id").alias("batch_id"), F.col("c.p").alias("position"))
    answer = chosen.join(aligned.drop("line_id"), ["batch_id", "position"])
    valid = F.col("account").isNotNull() & (F.col("account") != UNCATEGORIZED)
    wanted = pending.select("line_id").join(answer, "line_id", "left")
    return wanted.select("line_id", F.col("batch_id").isNotNull().alias("batched"),
                         F.coalesce(F.col("failed"), F.lit(False)).alias("failed"),
                         F.when(valid, F.col("account")).alias("answered_account"),
                         F.when(valid, F.col("confidence")).alias("answer_confidence"))


def _settled_by_log(rows: DataFrame, chart: Chart) -> DataFrame:
    fallback, _ = default_by_sign(F.col("amount"))
    answer = F.coalesce(F.col("answered_account"), fallback)
    confidence = (F.when(F.col("answered_account").isNotNull(), F.col("answer_confidence"))
                  .when(F.col("failed"), F.lit(MEDIUM)).otherwise(F.lit(LOW)))
    return rows.withColumn("_s", settle(answer, confidence, F.col("amount"), chart))


def resolve_with_model_log(categorized: DataFrame, model_calls: DataFrame, chart: Chart) -> DataFrame:
    """All lines; pending ones settled from the logged model replies."""
    pending = categorized.filter(F.col("account") == UNCATEGORIZED)
    answers = chosen_answers(pending, model_calls, chart)
    joined = _settled_by_log(categorized.join(answers, "line_id", "left"), chart)
    return merge_settled(joined, F.col("_s")).select(*CATEGORIZED_COLUMNS)


def correct_model_signs(categorized: DataFrame, model_calls: DataFrame, chart: Chart) -> DataFrame:
    """Per pending line: the valid answered account and the final account and confidence."""
    pending = categorized.filter(F.col("account") == UNCATEGORIZED).select("line_id", "amount")
    answers = chosen_answers(pending, model_calls, chart)
    settled = _settled_by_log(pending.join(answers, "line_id", "left"), chart)
    return settled.select("line_id", "amount", "answered_account",
                          F.col("_s.account").alias("account"), F.col("_s.confidence").alias("confidence"))


def model_backlog(pending: DataFrame, calls: DataFrame) -> DataFrame:
    """Per ledger, the number and text length of the pending lines that no logged call lists."""
    listed = calls.select(F.explode("line_ids").alias("line_id")).distinct()
    return pending.join(listed, "line_id", "left_anti").groupBy("ledger_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(F.char_length("description")).alias("characters"))
