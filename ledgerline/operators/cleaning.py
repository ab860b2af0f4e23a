"""Cleaning raw bank lines into typed transactions.

Everything here is row-wise except the de-duplication of redelivered lines
(one shuffle on line_id, which is near-unique and so never skewed) and the
per-ledger counts (partial aggregation absorbs a ledger holding a large
share of the lines). The ledger table is joined for its date order; the
planner broadcasts it while its file size is under the broadcast threshold
and falls back to a shuffle join beyond it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.constants import AMOUNT_TYPE
from ledgerline.functions.dates import parse_date_columns
from ledgerline.functions.numbers import is_number_text, parse_number
from ledgerline.functions.text import is_missing_token, known_text

CLEAN_COLUMNS = ["line_id", "ledger_id", "date", "description", "amount"]
AMOUNT_FIELDS = ("amount_text", "debit_text", "credit_text")
CLEANING_FIELDS = ["line_id", "ledger_id", "layout", "date_text", "description", *AMOUNT_FIELDS]
RAW_FIELDS = [*CLEANING_FIELDS, "received_at"]


def distinct_lines(bank_lines: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per line_id, keeping `columns` (default: the fields cleaning reads, and arrival time).

    A redelivered line is identical in every column, so DISTINCT over the
    kept columns removes copies. The lines are first hash-partitioned on
    line_id alone, which already places all copies of a line together: the
    DISTINCT then runs within each partition as a hash aggregation, with no
    second shuffle and no hashing of long text columns for placement.
    Copies usually arrive in different files, so a map-side partial
    de-duplication before the shuffle would rarely remove anything.
    Dropping duplicates by key alone would keep `first()` of every string
    column, which plans as a sort aggregation.
    """
    return bank_lines.select(*(columns or RAW_FIELDS)).repartition("line_id").distinct()


def with_date_order(lines: DataFrame, ledgers: DataFrame) -> DataFrame:
    """Attach each line's ledger date order (null when the ledger is unknown)."""
    return lines.join(ledgers.select("ledger_id", "date_order"), "ledger_id", "left")


def is_bad_amount_text(c: Column) -> Column:
    """A cell that holds text which is neither a missing token nor a number."""
    return c.isNotNull() & ~is_missing_token(c) & ~is_number_text(c)


def line_amount() -> Column:
    """The signed amount of a line by its layout: the amount field, else credit minus debit."""
    debit, credit = (F.coalesce(parse_number(F.col(name)), F.lit(0)) for name in ("debit_text", "credit_text"))
    return F.when(F.col("layout") == F.lit("debit_credit"), (credit - debit).try_cast(AMOUNT_TYPE)).otherwise(
        parse_number(F.col("amount_text")))


def clean_fields(lines: DataFrame) -> DataFrame:
    """Add typed fields and fault flags to lines that carry `date_order`.

    Adds: date, date_fmt, clean_description, debit, credit, clean_amount,
    missing_date, missing_description, missing_amount, bad_amount_text.
    """
    debit = parse_number(F.col("debit_text"))
    credit = parse_number(F.col("credit_text"))
    is_split = F.col("layout") == F.lit("debit_credit")
    bad_text = is_bad_amount_text(F.col("amount_text"))
    for name in AMOUNT_FIELDS[1:]:
        bad_text = bad_text | is_bad_amount_text(F.col(name))
    dated = parse_date_columns(lines, known_text(F.col("date_text")), F.col("date_order"))
    return (
        dated
        .withColumns({
            "clean_description": known_text(F.col("description")),
            "debit": F.when(is_split, debit),
            "credit": F.when(is_split, credit),
            "clean_amount": line_amount(),
        })
        .withColumns({
            "missing_date": F.col("date").isNull(),
            "missing_description": F.col("clean_description").isNull(),
            "missing_amount": F.col("clean_amount").isNull(),
            "bad_amount_text": F.coalesce(bad_text, F.lit(False)),
        })
    )


def _is_kept() -> Column:
    return ~(F.col("missing_date") | F.col("missing_description") | F.col("missing_amount"))


def kept_lines(cleaned: DataFrame) -> DataFrame:
    """Lines whose date, description and amount are all known, as clean transactions."""
    return cleaned.filter(_is_kept()).select(
        "line_id", "ledger_id", "date",
        F.col("clean_description").alias("description"),
        F.col("clean_amount").alias("amount"),
    )


def rejected_lines(cleaned: DataFrame) -> DataFrame:
    """Lines cleaning rejects, with a flag for each unknown field."""
    return cleaned.filter(~_is_kept()).select(
        "line_id", "ledger_id", "missing_date", "missing_description", "missing_amount")


def import_quality(cleaned: DataFrame) -> DataFrame:
    """Per ledger: lines, unknown fields, skipped, kept and bad amount cells.

    `cleaned` must hold one row per line_id (see `distinct_lines`).
    """
    skipped = F.col("missing_date") | F.col("missing_description") | F.col("missing_amount")
    agg = cleaned.groupBy("ledger_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("missing_date")).alias("missing_date"),
        F.count_if(F.col("missing_description")).alias("missing_description"),
        F.count_if(F.col("missing_amount")).alias("missing_amount"),
        F.count_if(skipped).alias("skipped"),
        F.count_if(F.col("bad_amount_text")).alias("bad_amount_text"),
    )
    return agg.select(
        "ledger_id", "lines", "missing_date", "missing_description", "missing_amount",
        "skipped", (F.col("lines") - F.col("skipped")).alias("kept"), "bad_amount_text")


def cleaned_distinct_lines(bank_lines: DataFrame, ledgers: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """De-duplicated lines with their ledger's date order and cleaned fields."""
    return clean_fields(with_date_order(distinct_lines(bank_lines, columns), ledgers))


def parse_dates(cleaned: DataFrame) -> DataFrame:
    """line_id, the date text, the parsed date and the format that matched."""
    return cleaned.select("line_id", "date_text", "date", F.col("date_fmt").alias("fmt"))


def coerce_amount(lines: DataFrame) -> DataFrame:
    """Single-column amount lines: the amount text and its exact value."""
    return lines.filter(F.col("layout") == "amount").select(
        "line_id", "amount_text", parse_number(F.col("amount_text")).alias("amount"))


def net_debit_credit(lines: DataFrame) -> DataFrame:
    """Debit/credit lines: both sides as numbers and amount = credit - debit."""
    debit = parse_number(F.col("debit_text"))
    credit = parse_number(F.col("credit_text"))
    return lines.filter(F.col("layout") == "debit_credit").select(
        "line_id", debit.alias("debit"), credit.alias("credit"),
        (F.coalesce(credit, F.lit(0)) - F.coalesce(debit, F.lit(0))).try_cast(AMOUNT_TYPE).alias("amount"))


def normalize_rows(bank_lines: DataFrame, ledgers: DataFrame) -> DataFrame:
    """Row-wise cleaning without de-duplication: a redelivered line stays twice."""
    return kept_lines(clean_fields(with_date_order(bank_lines, ledgers)))


def preview(bank_lines: DataFrame, n: int = 5) -> DataFrame:
    """The first `n` lines of every statement file, by line_no then line_id.

    Copies of a line share (line_no, line_id), so a dense rank counts them
    once without a separate de-duplication shuffle. The filter on the rank
    lets Spark keep only the top `n` per file in each map task before the
    shuffle, so a huge file never lands whole in one task.
    """
    w = Window.partitionBy("source_file").orderBy("line_no", "line_id")
    return (
        bank_lines
        .withColumn("_rank", F.dense_rank().over(w))
        .filter(F.col("_rank") <= n)
        .dropDuplicates(["line_id"])
        .select("line_id", "source_file", "line_no", "date_text", "description",
                "amount_text", "debit_text", "credit_text")
    )


def redelivered_lines(bank_lines: DataFrame) -> DataFrame:
    """line_ids delivered more than once, with their ledger and number of copies."""
    return (
        bank_lines.groupBy("line_id")
        .agg(F.first("ledger_id").alias("ledger_id"), F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
    )
