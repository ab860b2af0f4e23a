"""Books that keep their history: corrections are posted as further entries, never by rewriting.

One folder holds the books of a feed. Each run writes its own partitions:

    lines/run=<r>         the settled lines with the accounts they were posted to
    journal/run=<r>       the entries that run r posted
    applied/run=<r>       the corrections that run r took in, changing or not
    balances/run=<r>      debit and credit sums of run r's entries per ledger and account
    commits               the runs that were completed

Runs that never reached `commits` are ignored by all readers, so a run cut
short can simply be repeated. A run reads only the lines and earlier
corrections that its new corrections name, and the trial balance adds up stored
sums, so the work follows the number of corrections and not the size of the
ledgers.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.constants import AMOUNT_TYPE, SUM_TYPE
from ledgerline.operators import journal
from ledgerline.operators.config import Chart
from ledgerline.operators.overrides import valid_corrections
from ledgerline.sources.store import TableStore

ENTRY_COLUMNS = ["correction_id", "line_id", "ledger_id", "posted_at", "account", "debit", "credit"]


def correction_entries(corrections: DataFrame) -> DataFrame:
    """Two entries for every correction that moves its line to another account.

    `corrections` are valid ones with their line's `ledger_id`, `amount` and the
    account that it has before them, `start`. They apply by time, then id. Money
    out debits the new account and credits the old one; anything else the reverse.
    """
    in_order = Window.partitionBy("line_id").orderBy("made_at", "correction_id")
    moves = corrections.withColumn("old", F.coalesce(F.lag("new_account").over(in_order), "start")).where("old <> new_account")
    size, zero = F.abs("amount").cast(AMOUNT_TYPE), F.lit(0).cast(AMOUNT_TYPE)
    is_out = F.col("amount") < 0
    debited, credited = (F.when(is_out, F.col(a)).otherwise(F.col(b)) for a, b in (("new_account", "old"), ("old", "new_account")))
    sides = F.array(F.struct(debited.alias("account"), size.alias("debit"), zero.alias("credit")),
                    F.struct(credited.alias("account"), zero.alias("debit"), size.alias("credit")))
    return moves.select("correction_id", "line_id", "ledger_id", F.col("made_at").alias("posted_at"), F.inline(sides))


class PostedBooks:
    """The journal of one feed and the corrections posted to it."""

    def __init__(self, store: TableStore):
        self.store = store

    def _committed(self, name: str) -> DataFrame:
        return self.store.read(name).join(self.store.read("commits"), "run", "left_semi")

    def _commit(self, **tables: DataFrame) -> None:
        """Write the tables of one run, with the balances of its journal, and record the run."""
        run = f"run-{uuid.uuid4().hex}"
        written = {name: self.store.save(table, f"{name}/run={run}") for name, table in tables.items()}
        sums = written["journal"].groupBy("ledger_id", "account").agg(
            *[F.sum(side).cast(SUM_TYPE).alias(side) for side in ("debit", "credit")])
        self.store.save(sums, f"balances/run={run}")
        self.store.append(self.store.spark.createDataFrame([(run,)], "run string"), "commits")

    def open(self, settled: DataFrame, corrections: DataFrame) -> None:
        """Post the settled lines, unless this was done before. `corrections` only gives the columns' types."""
        if self.store.exists("commits"):
            return
        posted = journal.post_journal(settled).withColumns({
            "correction_id": F.lit(None).cast(corrections.schema["correction_id"].dataType),
            "posted_at": F.lit(None).cast(corrections.schema["made_at"].dataType)})
        self._commit(lines=settled.select("line_id", "ledger_id", "amount", F.col("account").alias("posted_account")),
                     applied=corrections.where("false").select("correction_id", "line_id", "made_at", "new_account"),
                     journal=posted.select(*ENTRY_COLUMNS))

    def post(self, corrections: DataFrame, chart: Chart) -> None:
        """Post the valid corrections that no earlier run took in.

        One that was made before others already posted for its line is taken in
        but moves nothing, since the line's latest correction decides.
        """
        applied = self._committed("applied")
        new = (valid_corrections(corrections, chart).select("correction_id", "line_id", "made_at", "new_account")
               .join(applied.select("correction_id"), "correction_id", "left_anti"))
        new = self.store.save(new.join(self._committed("lines").drop("run"), "line_id"), f"new/{uuid.uuid4().hex}")
        latest = (applied.join(new.select("line_id").distinct(), "line_id", "left_semi").groupBy("line_id")
                  .agg(F.max(F.struct("made_at", "correction_id", "new_account")).alias("latest")))
        later = F.col("latest").isNull() | (F.struct("made_at", "correction_id") > F.struct("latest.made_at", "latest.correction_id"))
        moving = (new.join(latest, "line_id", "left").where(later)
                  .withColumn("start", F.coalesce("latest.new_account", "posted_account")))
        self._commit(applied=new.select("correction_id", "line_id", "made_at", "new_account"),
                     journal=correction_entries(moving).select(*ENTRY_COLUMNS))

    def correction_entries(self) -> DataFrame:
        """All entries that corrections added to the journal."""
        return self._committed("journal").where("correction_id is not null").select(*ENTRY_COLUMNS)

    def trial_balance(self) -> DataFrame:
        """Per ledger and account, from the stored sums of all runs."""
        return journal.balances(self._committed("balances"), ["ledger_id", "account"])
