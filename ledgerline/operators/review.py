"""What reviewers see: provenance and review status, work queues and audit samples.

The queue and the sample are "top rows per group" selections. They are
written as a ranked window followed by a filter on the rank, which Spark
plans as a group limit applied in every map task before the shuffle and
again after it. A ledger with a large share of the lines therefore sends at
most k rows per task through the shuffle, never its whole history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.constants import BY_AI, BY_MANUAL, BY_RULES, LOW, MEDIUM


def review_status(confidence: Column) -> Column:
    """Whether a person must review a line (low or no confidence), may check it, or can trust it."""
    return (F.when(F.coalesce(confidence, F.lit(LOW)) == LOW, F.lit("review"))
            .when(confidence == MEDIUM, F.lit("check"))
            .otherwise(F.lit("ok")))


def flag_for_review(final: DataFrame) -> DataFrame:
    """Each line's method (AI, Manual, else Rules) and review state (review, check, ok)."""
    method = F.when(F.col("categorized_by").isin(BY_AI, BY_MANUAL), F.col("categorized_by")).otherwise(F.lit(BY_RULES))
    confidence = F.coalesce(F.col("confidence"), F.lit(LOW))
    return final.select("line_id", "ledger_id", "account", "confidence",
                        method.alias("method"), review_status(F.col("confidence")).alias("review_status"),
                        "date", "description", "amount")


def review_queue(flagged: DataFrame, k: int = 50) -> DataFrame:
    """Per ledger, the k largest lines (by |amount|, then line_id) needing review."""
    w = Window.partitionBy("ledger_id").orderBy(F.abs(F.col("amount")).desc(), F.col("line_id").asc())
    return (flagged.filter(F.col("review_status") == "review")
            .withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= k)
            .select("ledger_id", F.col("rank").cast("int").alias("rank"), "line_id", "date", "description",
                    "amount", "account", "confidence"))


def review_sample(flagged: DataFrame, n: int = 20, seed: int = 7) -> DataFrame:
    """A seeded simple random sample of min(n, group size) lines per ledger and review status.

    Every line gets a pseudo-random key from a hash of (seed, line_id); the n
    smallest keys of a group are a uniform sample without replacement, and
    the same seed and input always give the same sample.
    """
    key = F.xxhash64(F.lit(seed), F.col("line_id"))
    w = Window.partitionBy("ledger_id", "review_status").orderBy(key, F.col("line_id"))
    return (flagged.withColumn("_pick", F.row_number().over(w))
            .filter(F.col("_pick") <= n)
            .select("line_id", "ledger_id", "review_status"))
