"""Keeping stored trial balances current as bank lines and corrections arrive.

State lives in one folder:

    lines/run=<r>          settled lines first seen by run r (rules + merchants)
    rejected/run=<r>       line_ids first seen by run r that cleaning rejected
    corrections/run=<r>    correction rows first seen by run r
    trial_balance/run=<r>  the whole trial balance as of run r

Run names are `<version>-<id>` with zero-padded versions. A run counts as
committed once its trial balance folder holds Spark's `_SUCCESS` marker,
written last by the job commit; the folders of an unfinished run are never
read, so a failed run leaves the previous table intact and the next run
simply sees its input as new again.

A run settles only line_ids not seen before (redeliveries change nothing),
then recomputes the trial balance of the changed ledgers alone: those with
new lines, or with lines named by new corrections. Unchanged ledgers' rows
are carried over; a changed ledger's rows are replaced whole, so accounts it
no longer uses disappear. A run that changes no ledger commits nothing, so
the trial balance stays as it was (its empty input folders are never read).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import cleaning, journal, overrides, rules, second_tier
from ledgerline.operators.config import Chart, Keyword, Merchant
from ledgerline.sources.store import list_children, path_exists


class LedgerReports:
    """The stored trial balance of every ledger, kept in the folder `root`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _committed(self) -> list[str]:
        runs = [name for name in list_children(self.spark, f"{self.root}/trial_balance") if name.startswith("run=")]
        return sorted(r[len("run="):] for r in runs
                      if path_exists(self.spark, f"{self.root}/trial_balance/{r}/_SUCCESS"))

    def _read_runs(self, table: str, runs: list[str], schema: str) -> DataFrame:
        paths = [f"{self.root}/{table}/run={r}" for r in runs if path_exists(self.spark, f"{self.root}/{table}/run={r}")]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.parquet(*paths)

    def trial_balance(self) -> DataFrame:
        """The current trial balance: the latest committed run's table."""
        runs = self._committed()
        if not runs:
            return self.spark.createDataFrame([], "ledger_id bigint, account string, debit decimal(28,2), "
                                                  "credit decimal(28,2), balance decimal(28,2)")
        return self.spark.read.parquet(f"{self.root}/trial_balance/run={runs[-1]}")

    def refresh(self, bank_lines: DataFrame, ledgers: DataFrame, corrections: DataFrame,
                keywords: list[Keyword], merchants: list[Merchant], chart: Chart) -> DataFrame:
        """Take in new lines and corrections; returns the current trial balance."""
        runs = self._committed()
        version = int(runs[-1].split("-")[0]) + 1 if runs else 1
        run = f"{version:09d}-{uuid.uuid4().hex[:8]}"
        known_lines = self._read_runs("lines", runs, "line_id bigint, ledger_id bigint").select("line_id")
        known_rejected = self._read_runs("rejected", runs, "line_id bigint").select("line_id")
        known_corr = self._read_runs("corrections", runs, "correction_id bigint").select("correction_id")

        new_lines = (bank_lines.join(known_lines, "line_id", "left_anti")
                     .join(known_rejected, "line_id", "left_anti"))
        cleaned = cleaning.clean_fields(cleaning.with_date_order(cleaning.distinct_lines(new_lines), ledgers))
        cleaned.write.parquet(f"{self.root}/_staging/run={run}")
        cleaned = self.spark.read.parquet(f"{self.root}/_staging/run={run}")
        settled = second_tier.resolve_pending(rules.categorize(cleaning.kept_lines(cleaned), keywords, chart),
                                              merchants, chart)
        settled.write.parquet(f"{self.root}/lines/run={run}")
        cleaning.rejected_lines(cleaned).select("line_id").write.parquet(f"{self.root}/rejected/run={run}")
        new_corr = corrections.join(known_corr, "correction_id", "left_anti")
        new_corr.write.parquet(f"{self.root}/corrections/run={run}")

        all_runs = runs + [run]
        lines = self._read_runs("lines", all_runs, "line_id bigint")
        fresh_lines = self.spark.read.parquet(f"{self.root}/lines/run={run}")
        fresh_corr = self.spark.read.parquet(f"{self.root}/corrections/run={run}")
        changed = (fresh_lines.select("ledger_id")
                   .unionByName(lines.join(fresh_corr.select("line_id"), "line_id").select("ledger_id"))
                   .distinct())
        if changed.limit(1).count() == 0:
            return self.trial_balance()

        all_corr = self._read_runs("corrections", all_runs, "correction_id bigint")
        scope = lines.join(changed, "ledger_id")
        final = overrides.apply_overrides(scope, all_corr, chart)
        recomputed = journal.trial_balance(journal.post_journal(final))
        previous = self.trial_balance().join(changed, "ledger_id", "left_anti")
        previous.unionByName(recomputed).write.parquet(f"{self.root}/trial_balance/run={run}")
        return self.trial_balance()
