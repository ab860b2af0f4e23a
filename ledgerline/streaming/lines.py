"""Structured Streaming versions of cleaning, categorizing and the running books.

Bank lines are read as a file stream (any order, any split into
micro-batches). A line may arrive again, or first arrive, months after its
date, so every line_id ever seen must be known. The ids are kept in a stored
table instead of the stream's state: memory doesn't grow with the history, and
a micro-batch reads only the shares of the table that its own ids fall into.
Neighbouring ids share a part, so a feed numbered in order touches few.

A micro-batch first stores its new ids, then what its new lines add:
  * categorized lines and the flags of rejected ones, by `kind`;
  * debit and credit sums for each ledger and account;
  * import quality counts for each ledger.
The current sums and counts are the totals of these additions. They need few
short facts of a line, which are stored with its id. Copies are alike, so lines
are cleaned as they are read, once, and only what is needed of the cleaned ones
is shuffled to remove copies. Each step of a
repeated micro-batch sees the ids of earlier batches alone and skips what is
already stored, so a stop at any point loses nothing and counts nothing twice.
Everything a stream keeps, its checkpoint included, lies in one folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.money import round_cents
from ledgerline.operators import cleaning, journal, rules, second_tier
from ledgerline.operators.config import Chart, Keyword, Merchant
from ledgerline.operators.rules import CATEGORIZED_COLUMNS
from ledgerline.sources.store import _hadoop_fs
from ledgerline.streaming.batch_table import BatchTable

KEPT = "kept"
REJECTED = "rejected"
BATCH_BYTES = 1 << 30    # of files in one micro-batch
SHARES = 256             # parts of the id table
NEIGHBOURS = 65_536      # consecutive line_ids in one part
CATEGORIZED_SCHEMA = ("line_id long, ledger_id long, date date, description string, amount decimal(20,4), account string, "
                      "account_type string, confidence string, matched_keyword string, categorized_by string, "
                      "missing_date boolean, missing_description boolean, missing_amount boolean, kind string")
POSTED_FACTS = "ledger_id long, account string, amount decimal(20,4)"
SUMS_SCHEMA = "ledger_id long, account string, debit decimal(38,4), credit decimal(38,4)"
FAULT_FACTS = ("ledger_id long, missing_date boolean, missing_description boolean, missing_amount boolean, "
               "bad_amount_text boolean")
QUALITY_COUNTS = ("lines", "missing_date", "missing_description", "missing_amount", "skipped", "kept", "bad_amount_text")
QUALITY_SCHEMA = "ledger_id long, " + ", ".join(f"{name} long" for name in QUALITY_COUNTS)


def stream_source_path(spark: SparkSession, path: str) -> str:
    """A folder streams as is; a single file is streamed through a glob matching it."""
    fs, jpath = _hadoop_fs(spark, path)
    if fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory():
        return path
    return path + "*"


def read_line_stream(spark: SparkSession, bank_lines_path: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """The bank-line table read as a stream, as many files per micro-batch as `batch_bytes` hold, at least one.

    Each micro-batch has fixed costs and may read all ids seen before, so a
    backlog of many files is taken in by few large ones.
    """
    schema = spark.read.parquet(bank_lines_path).schema
    return (spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes)
            .parquet(stream_source_path(spark, bank_lines_path)))


# Lines seen before ---------------------------------------------------------------


def _share(line_id: Column) -> Column:
    return F.coalesce(F.pmod(F.floor(line_id / NEIGHBOURS), F.lit(SHARES)), F.lit(0)).cast("int")


class SeenLines:
    """The ids of all lines that a stream has taken in, stored by share of ids.

    `facts` are the further columns that `add_facts` stores with the ids.
    Merged folders keep the ids alone.
    """

    def __init__(self, spark: SparkSession, root: str, facts: str = ""):
        schema = ", ".join(filter(None, ["line_id long", facts, "share int"]))
        self.ids = BatchTable(spark, root, schema, ("share",), merge=lambda ids: ids.select("line_id", "share"))

    def _add(self, lines: DataFrame, rows: DataFrame, batch_id: int) -> None:
        """Store those of a micro-batch's `rows` whose ids no earlier one held; `lines` has the same ids."""
        rows = rows.withColumn("share", _share(F.col("line_id")))
        if batch_id > 0:  # before, all lines are new
            shares = [row["share"] for row in lines.select(_share(F.col("line_id")).alias("share")).distinct().collect()]  # at most SHARES
            known = self.ids.read(0, batch_id).where(F.col("share").isin(shares)).select(F.col("line_id").alias("known"))
            rows = rows.join(known, F.col("line_id").eqNullSafe(F.col("known")), "left_anti")
        self.ids.add(batch_id, rows)

    def new_lines(self, lines: DataFrame, batch_id: int) -> DataFrame:
        """One row for each line of a micro-batch that no earlier one held; remembers their ids.

        Lines without an id count as one line, as in a table of distinct ids.
        """
        self._add(lines, lines.select("line_id").distinct(), batch_id)
        if batch_id == 0:
            return cleaning.distinct_lines(lines)
        new = self.ids.read(batch_id, batch_id + 1).select(F.col("line_id").alias("new"))
        return cleaning.distinct_lines(lines).join(new, F.col("line_id").eqNullSafe(F.col("new")), "left_semi")

    def add_facts(self, lines: DataFrame, facts: DataFrame, batch_id: int) -> DataFrame:
        """Store and return the `facts` (one row for each line of a micro-batch) of lines that no earlier one held."""
        self._add(lines, facts, batch_id)
        return self.ids.read(batch_id, batch_id + 1)


def _start(lines: DataFrame, folder: str, take_in: Callable[[DataFrame, int], None], available_now: bool):
    """Start a stream that hands `take_in` the fields of each micro-batch that cleaning reads, and its number."""
    writer = (lines.select(*cleaning.RAW_FIELDS).writeStream.option("checkpointLocation", f"{folder}/_checkpoint")
              .foreachBatch(take_in))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _start_totals(lines: DataFrame, ledgers: DataFrame, folder: str, table: BatchTable, schema: str,
                  facts: Callable[[DataFrame], DataFrame], added: Callable[[DataFrame], DataFrame], available_now: bool):
    """Start a stream that stores in `table` what `added` makes of the `facts` of each micro-batch's new, cleaned lines."""
    seen = SeenLines(table.spark, f"{folder}/seen", schema)

    def take_in(batch: DataFrame, batch_id: int) -> None:
        cleaned = cleaning.clean_fields(cleaning.with_date_order(batch, ledgers))
        table.add(batch_id, added(seen.add_facts(batch, facts(cleaned), batch_id)))

    return _start(lines, folder, take_in, available_now)


# Categorized lines ---------------------------------------------------------------


def _categorized_table(spark: SparkSession, folder: str) -> BatchTable:
    return BatchTable(spark, f"{folder}/categorized", CATEGORIZED_SCHEMA, ("kind",))


def categorized_rows(cleaned: DataFrame, keywords: list[Keyword] | DataFrame, merchants: list[Merchant] | DataFrame,
                     chart: Chart) -> DataFrame:
    """Kept lines settled by rules and merchants, and rejected lines with their flags, told apart by `kind`.

    One pass over the lines: every row goes through the rules and merchants,
    and the account fields of rejected rows are blanked.
    """
    flags = ("missing_date", "missing_description", "missing_amount")
    kept = ~(F.col("missing_date") | F.col("missing_description") | F.col("missing_amount"))
    rows = cleaned.select("line_id", "ledger_id", "date", F.col("clean_description").alias("description"),
                          F.col("clean_amount").alias("amount"), *flags,
                          F.when(kept, F.lit(KEPT)).otherwise(F.lit(REJECTED)).alias("kind"))
    carry = (*flags, "kind")
    settled = second_tier.resolve_pending(rules.categorize(rows, keywords, chart, carry), merchants, chart, carry)
    is_kept = F.col("kind") == KEPT
    return settled.select(
        "line_id", "ledger_id",
        *[F.when(is_kept, F.col(c)).alias(c) for c in CATEGORIZED_COLUMNS[2:]],
        *[F.when(~is_kept, F.col(c)).alias(c) for c in flags], "kind")


def start_categorize_lines(lines: DataFrame, ledgers: DataFrame, keywords, merchants, chart: Chart, folder: str,
                           available_now: bool = True):
    """Start the stream that categorizes each line once."""
    table = _categorized_table(ledgers.sparkSession, folder)
    seen = SeenLines(table.spark, f"{folder}/seen")

    def take_in(batch: DataFrame, batch_id: int) -> None:
        cleaned = cleaning.clean_fields(cleaning.with_date_order(seen.new_lines(batch, batch_id), ledgers))
        table.add(batch_id, categorized_rows(cleaned, keywords, merchants, chart))

    return _start(lines, folder, take_in, available_now)


def read_categorized_output(spark: SparkSession, folder: str, kind: str = KEPT) -> DataFrame:
    """The categorizing stream's stored rows of one kind."""
    return _categorized_table(spark, folder).read().where(F.col("kind") == kind)


# Running trial balance -----------------------------------------------------------


def _total_sums(sums: DataFrame) -> DataFrame:
    return sums.groupBy("ledger_id", "account").agg(
        *[F.sum(side).cast("decimal(38,4)").alias(side) for side in ("debit", "credit")])


def _sums_table(spark: SparkSession, folder: str) -> BatchTable:
    return BatchTable(spark, f"{folder}/sums", SUMS_SCHEMA, merge=_total_sums)


def start_trial_balance(lines: DataFrame, ledgers: DataFrame, keywords, merchants, chart: Chart, folder: str,
                        available_now: bool = True):
    """Start the stream that adds up (unrounded) debits and credits per ledger and account."""
    def facts(cleaned: DataFrame) -> DataFrame:
        # Removing copies in between also keeps cleaning and categorizing apart: in one stage, their generated
        # method would be too long for the JVM to compile.
        distinct = cleaning.distinct_lines(cleaned, ["line_id", "ledger_id", "date", "clean_description", "clean_amount",
                                                     "missing_date", "missing_description", "missing_amount"])
        return categorized_rows(distinct, keywords, merchants, chart).select("line_id", "ledger_id", "account", "amount")

    def added(posted: DataFrame) -> DataFrame:  # rejected lines have no account and post nothing
        untold = {name: F.lit(None) for name in ("date", "description")}
        return _total_sums(journal.post_journal(posted.withColumns(untold)))

    return _start_totals(lines, ledgers, folder, _sums_table(ledgers.sparkSession, folder), POSTED_FACTS, facts, added,
                         available_now)


def current_trial_balance(spark: SparkSession, folder: str) -> DataFrame:
    """The trial balance of all lines taken in so far, rounded after subtracting."""
    debit, credit = F.col("debit"), F.col("credit")
    return _total_sums(_sums_table(spark, folder).read()).select(
        "ledger_id", "account", round_cents(debit).alias("debit"), round_cents(credit).alias("credit"),
        round_cents(debit - credit).alias("balance"))


# Running import quality ----------------------------------------------------------


def _total_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("ledger_id").agg(*[F.sum(name).alias(name) for name in QUALITY_COUNTS])


def _quality_table(spark: SparkSession, folder: str) -> BatchTable:
    return BatchTable(spark, f"{folder}/quality", QUALITY_SCHEMA, merge=_total_counts)


def start_import_quality(lines: DataFrame, ledgers: DataFrame, folder: str, available_now: bool = True):
    """Start the stream that counts lines and faults per ledger."""
    def facts(cleaned: DataFrame) -> DataFrame:
        return cleaning.distinct_lines(cleaned, ["line_id", "ledger_id", "missing_date", "missing_description",
                                                 "missing_amount", "bad_amount_text"])

    return _start_totals(lines, ledgers, folder, _quality_table(ledgers.sparkSession, folder), FAULT_FACTS, facts,
                         cleaning.import_quality, available_now)


def current_import_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The import quality of all lines taken in so far."""
    return _total_counts(_quality_table(spark, folder).read())
