"""Ingesting bank lines into a stored line table, each line_id once across reruns.

One folder holds the cleaned lines of every ingest, partitioned by kind:

    lines/kind=kept       clean transactions
    lines/kind=rejected   lines cleaning rejected, with the fields that failed
    quality/run=<r>       per-ledger import quality counts after run r

An ingest keeps only line_ids the folder does not hold yet (an anti-join on
line_id), then appends kept and rejected lines in one write: Spark's job
commit makes the append all or nothing, so a rerun after a failure, or with
the same input, writes each line_id exactly once. The quality counts are
recomputed over the whole line table and written as a new snapshot.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators import cleaning
from ledgerline.sources.store import TableStore, list_children, path_exists


def _kind():
    """'kept' when date, description and amount are all known, else 'rejected'."""
    return F.when(~(F.col("missing_date") | F.col("missing_description") | F.col("missing_amount")),
                  F.lit("kept")).otherwise(F.lit("rejected"))


class LineStore:
    """The stored line table of one feed, with its quarantine and quality snapshots."""

    def __init__(self, store: TableStore):
        self.store = store

    def _lines(self) -> DataFrame | None:
        return self.store.read("lines") if self.store.exists("lines") else None

    def ingest(self, bank_lines: DataFrame, ledgers: DataFrame) -> DataFrame:
        """Clean and append the new lines; returns the clean transactions added by this call."""
        run = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        existing = self._lines()
        fresh = bank_lines if existing is None else bank_lines.join(existing.select("line_id"), "line_id", "left_anti")
        cleaned = cleaning.cleaned_distinct_lines(fresh, ledgers).withColumns(
            {"kind": _kind(), "ingest_run": F.lit(run)})
        cleaned.write.mode("append").partitionBy("kind").parquet(self.store.path("lines"))
        self.store.save(cleaning.import_quality(self.store.read("lines")), f"quality/run={run}")
        return cleaning.kept_lines(self.store.read("lines").filter(
            (F.col("kind") == "kept") & (F.col("ingest_run") == run)))

    def clean_lines(self) -> DataFrame:
        return cleaning.kept_lines(self.store.read("lines").filter(F.col("kind") == "kept"))

    def quarantine(self) -> DataFrame:
        return cleaning.rejected_lines(self.store.read("lines").filter(F.col("kind") == "rejected"))

    def quality(self) -> DataFrame:
        """The latest complete quality snapshot."""
        runs = sorted(r for r in list_children(self.store.spark, self.store.path("quality"))
                      if path_exists(self.store.spark, f"{self.store.path('quality')}/{r}/_SUCCESS"))
        return self.store.spark.read.parquet(f"{self.store.path('quality')}/{runs[-1]}")
