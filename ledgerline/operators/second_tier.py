"""Second tier: settle the lines the rules left Uncategorized.

Two sources of answers exist: the user's merchant table (an offline,
deterministic lookup compiled to a CASE WHEN chain like the rules) and the
logged replies of a language model (see `model_log`). Either way the answer
is sign-checked against the chart while keeping its confidence, typed
REVENUE or EXPENSE by the chart, and labelled 'AI'. Settled rows are merged
back in one projection over the categorized lines: no union and no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.constants import BY_AI, EXPENSE, LOW, MEDIUM, REVENUE, UNCATEGORIZED
from ledgerline.operators import keyword_index, keyword_join
from ledgerline.operators.config import Chart, Merchant
from ledgerline.operators.rules import CATEGORIZED_COLUMNS, default_by_sign, sign_corrected


def merchant_match(upper_text: Column, merchants: list[Merchant]) -> Column:
    """struct(merchant_keyword, account, merchant_priority) of the first entry that occurs, or null.

    `upper_text` is the upper-cased description, computed once by the caller.
    """
    if not merchants:
        return F.lit(None).cast("struct<merchant_keyword:string,account:string,merchant_priority:int>")
    if len(merchants) > keyword_index.CHAIN_LIMIT:
        entries = [(m.keyword, m.account, m.priority) for m in merchants]
        return keyword_index.first_hit(upper_text, [m.keyword_upper for m in merchants], entries,
                                       "merchant_keyword string, account string, merchant_priority int")
    hits = [F.struct(F.lit(m.keyword).alias("merchant_keyword"), F.lit(m.account).alias("account"),
                     F.lit(m.priority).cast("int").alias("merchant_priority")) for m in merchants]
    return keyword_index.first_of_few(upper_text, [m.keyword_upper for m in merchants], hits, F.lit(None))


def with_merchant(lines: DataFrame, text_column: str, merchants: list[Merchant] | DataFrame, name: str) -> DataFrame:
    """The lines with the merchant entry that their upper-cased text matches, or null, as column `name`."""
    if not isinstance(merchants, DataFrame):
        return lines.withColumn(name, F.when(F.col(text_column).isNotNull(), merchant_match(F.col(text_column), merchants)))
    entries = merchants.select(
        F.col("keyword_upper").alias("keyword"), F.col("priority").alias("place"),
        F.struct(F.col("keyword").alias("merchant_keyword"), "account",
                 F.col("priority").cast("int").alias("merchant_priority")).alias("entry"))
    return keyword_join.with_first_keyword(lines, text_column, entries, name)


def match_merchants(pending: DataFrame, merchants: list[Merchant] | DataFrame) -> DataFrame:
    """Per pending line: the merchant hit ('medium'), or the sign default ('low')."""
    fallback, _ = default_by_sign(F.col("amount"))
    return (with_merchant(pending.withColumn("_upper", F.upper(F.col("description"))), "_upper", merchants, "_m")
            .select("line_id",
                    F.col("_m.merchant_keyword").alias("merchant_keyword"),
                    F.col("_m.merchant_priority").alias("merchant_priority"),
                    F.coalesce(F.col("_m.account"), fallback).alias("account"),
                    F.when(F.col("_m").isNotNull(), F.lit(MEDIUM)).otherwise(F.lit(LOW)).alias("confidence"),
                    "amount"))


def type_by_chart(account: Column, chart: Chart) -> Column:
    """REVENUE for revenue chart accounts, EXPENSE for anything else (Bank included)."""
    if not chart.revenue:
        return F.lit(EXPENSE)
    return F.when(account.isin(*chart.revenue), F.lit(REVENUE)).otherwise(F.lit(EXPENSE))


def settle(answer_account: Column, answer_confidence: Column, amount: Column, chart: Chart) -> Column:
    """struct(account, account_type, confidence) for a second-tier answer.

    The answer's sign is checked against the chart; a moved answer keeps its
    confidence. 'Bank' and accounts outside the revenue and expense lists are
    never moved.
    """
    wrong, moved = sign_corrected(answer_account, amount, chart)
    account = F.when(wrong, moved).otherwise(answer_account)
    return F.struct(account.alias("account"), type_by_chart(account, chart).alias("account_type"),
                    answer_confidence.alias("confidence"))


def merge_settled(categorized: DataFrame, settled: Column, carry: tuple[str, ...] = ()) -> DataFrame:
    """Replace the pending rows' account fields with `settled`; other rows unchanged."""
    pending = F.col("account") == UNCATEGORIZED
    return categorized.withColumn("_s", F.when(pending, settled)).select(
        *carry,
        "line_id", "ledger_id", "date", "description", "amount",
        F.when(pending, F.col("_s.account")).otherwise(F.col("account")).alias("account"),
        F.when(pending, F.col("_s.account_type")).otherwise(F.col("account_type")).alias("account_type"),
        F.when(pending, F.col("_s.confidence")).otherwise(F.col("confidence")).alias("confidence"),
        F.when(pending, F.lit(BY_AI)).otherwise(F.col("matched_keyword")).alias("matched_keyword"),
        F.when(pending, F.lit(BY_AI)).otherwise(F.col("categorized_by")).alias("categorized_by"),
    )


def resolve_pending(categorized: DataFrame, merchants: list[Merchant] | DataFrame, chart: Chart,
                    carry: tuple[str, ...] = ()) -> DataFrame:
    """Settle pending lines with the merchant table, falling back to the amount's sign.

    Returns the categorized columns, plus any `carry` columns of the input.
    """
    pending = F.col("account") == UNCATEGORIZED
    # The lookup runs only for pending rows, once, into its own column.
    looked_up = with_merchant(categorized.withColumn("_upper", F.when(pending, F.upper(F.col("description")))),
                              "_upper", merchants, "_hit")
    fallback, _ = default_by_sign(F.col("amount"))
    looked_up = looked_up.withColumn("_answer", F.coalesce(F.col("_hit.account"), fallback))  # settling reads it often
    confidence = F.when(F.col("_hit").isNotNull(), F.lit(MEDIUM)).otherwise(F.lit(LOW))
    return merge_settled(looked_up, settle(F.col("_answer"), confidence, F.col("amount"), chart), carry).select(
        *CATEGORIZED_COLUMNS, *carry)
