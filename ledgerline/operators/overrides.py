"""Reviewers' corrections: validation, the winning correction per line, merging.

A correction is valid when its account exactly names a chart account (case
and spaces count). Per line, the latest valid correction wins, ties going to
the larger correction_id. Winners are found with one aggregation on line_id
(partial aggregation first, so a line corrected many times never gathers
its whole history in one task) and merged with a left join on line_id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.constants import BY_MANUAL, MANUAL
from ledgerline.operators.config import Chart
from ledgerline.operators.rules import CATEGORIZED_COLUMNS
from ledgerline.operators.second_tier import type_by_chart


def _is_valid(chart: Chart):
    return F.coalesce(F.col("new_account").isin(*chart.names), F.lit(False))


def valid_corrections(corrections: DataFrame, chart: Chart) -> DataFrame:
    """The corrections whose account is one of the chart."""
    return corrections.filter(_is_valid(chart))


def winning_corrections(corrections: DataFrame, chart: Chart) -> DataFrame:
    """line_id, new_account and correction_id of each line's winning valid correction."""
    valid = valid_corrections(corrections, chart)
    return valid.groupBy("line_id").agg(
        F.max_by(F.struct("correction_id", "new_account", "reviewer"),
                 F.struct("made_at", "correction_id")).alias("w")
    ).select("line_id", F.col("w.correction_id").alias("correction_id"),
             F.col("w.new_account").alias("new_account"), F.col("w.reviewer").alias("reviewer"))


def apply_overrides(settled: DataFrame, corrections: DataFrame, chart: Chart) -> DataFrame:
    """Lines take their winning correction when it changes the account.

    A changed line gets confidence 'manual', provenance 'Manual' and the
    chart type (REVENUE for revenue accounts, else EXPENSE); its matched
    keyword stays. No sign check applies, and 'Bank' may be chosen.
    """
    winners = winning_corrections(corrections, chart).select("line_id", F.col("new_account").alias("_new"))
    joined = settled.join(winners, "line_id", "left")
    change = F.col("_new").isNotNull() & (F.col("_new") != F.col("account"))
    return joined.select(
        "line_id", "ledger_id", "date", "description", "amount",
        F.when(change, F.col("_new")).otherwise(F.col("account")).alias("account"),
        F.when(change, type_by_chart(F.col("_new"), chart)).otherwise(F.col("account_type")).alias("account_type"),
        F.when(change, F.lit(MANUAL)).otherwise(F.col("confidence")).alias("confidence"),
        "matched_keyword",
        F.when(change, F.lit(BY_MANUAL)).otherwise(F.col("categorized_by")).alias("categorized_by"),
    ).select(*CATEGORIZED_COLUMNS)


def known_line_ids(bank_lines: DataFrame, corrections: DataFrame) -> DataFrame:
    """The corrected line_ids that occur in the feed.

    Joins the feed's line_ids with the (much smaller) set of corrected
    line_ids; the planner broadcasts the corrected set while it is small
    and shuffles both sides beyond that.
    """
    corrected = corrections.select("line_id").distinct()
    return bank_lines.select("line_id").join(corrected, "line_id").distinct()


def invalid_corrections(corrections: DataFrame, chart: Chart, bank_lines: DataFrame) -> DataFrame:
    """Corrections that can never apply, with the first reason that holds:
    'blank', 'not_in_chart', then 'unknown_line'.
    """
    known = known_line_ids(bank_lines, corrections).withColumn("_known", F.lit(True))
    flagged = corrections.join(known, "line_id", "left")
    reason = (F.when(F.col("new_account").isNull() | (F.col("new_account") == ""), F.lit("blank"))
              .when(~_is_valid(chart), F.lit("not_in_chart"))
              .when(F.col("_known").isNull(), F.lit("unknown_line")))
    return (flagged.withColumn("reason", reason).filter(F.col("reason").isNotNull())
            .select("correction_id", "line_id", "new_account", "reviewer", "reason"))


def resolve_account_type(corrections: DataFrame, chart: Chart) -> DataFrame:
    """Each distinct non-null account text a reviewer wrote, typed by the chart."""
    return (corrections.filter(F.col("new_account").isNotNull())
            .groupBy(F.col("new_account").alias("account")).agg(F.count(F.lit(1)).alias("uses"))
            .select("account", type_by_chart(F.col("account"), chart).alias("account_type"),
                    F.coalesce(F.col("account").isin(*chart.names), F.lit(False)).alias("in_chart"),
                    "uses"))


def reviewer_activity(corrections: DataFrame, chart: Chart, bank_lines: DataFrame) -> DataFrame:
    """Per reviewer: corrections, invalid ones, distinct lines, winners, first and last time."""
    invalid = invalid_corrections(corrections, chart, bank_lines).select(
        "correction_id", F.lit(True).alias("_invalid"))
    known = known_line_ids(bank_lines, corrections)
    winners = (winning_corrections(corrections, chart).join(known, "line_id")
               .select("correction_id", F.lit(True).alias("_winning")))
    marked = corrections.join(invalid, "correction_id", "left").join(winners, "correction_id", "left")
    return marked.groupBy("reviewer").agg(
        F.count(F.lit(1)).alias("corrections"),
        F.count_if(F.coalesce(F.col("_invalid"), F.lit(False))).alias("invalid"),
        F.countDistinct("line_id").alias("lines"),
        F.count_if(F.coalesce(F.col("_winning"), F.lit(False))).alias("winning"),
        F.min("made_at").alias("first_at"),
        F.max("made_at").alias("last_at"),
    )
