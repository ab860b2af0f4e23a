"""A stored table that a stream extends by one folder for each micro-batch.

A micro-batch's rows count once their folder holds Spark's `_SUCCESS` marker. A
batch repeated after a stop finds its folder complete and writes nothing, or
writes a new one beside the unfinished one, which is never read.

Tables with a `merge` also get folders holding 16, 256, 4096 ... batches, each
written from the 16 next smaller ones. A reader takes the largest folders that
fit, so it opens at most 15 of each size however long the stream has run. If
such a folder is missing after a stop, the smaller ones serve in its place.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgerline.sources.store import list_children, path_exists

MERGED_TOGETHER = 16
FOLDER = "batches="


class BatchTable:
    """Rows of micro-batches 0, 1, 2 ... in folders named `batches=<first>-<end>-<attempt>` below `root`."""

    def __init__(self, spark: SparkSession, root: str, schema: str, partition_by: tuple[str, ...] = (),
                 merge: Callable[[DataFrame], DataFrame] | None = None):
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema
        self.partition_by, self.merge = partition_by, merge

    def _folders(self, first: int, end: int | None) -> list[str]:
        """The fewest complete folders that hold batches `first` to `end` - 1 (None: to the last)."""
        starting: dict[int, list[tuple[int, str]]] = {}
        for name in list_children(self.spark, self.root):
            start, stop, _ = name.removeprefix(FOLDER).split("-")
            starting.setdefault(int(start), []).append((int(stop), name))
        chosen = []
        while end is None or first < end:
            fitting = sorted((s for s in starting.get(first, []) if end is None or s[0] <= end), reverse=True)
            best = next((s for s in fitting if path_exists(self.spark, f"{self.root}/{s[1]}/_SUCCESS")), None)
            if best is None:
                if end is None:
                    break
                raise ValueError(f"{self.root} lacks the rows of micro-batch {first}")
            first = best[0]
            chosen.append(f"{self.root}/{best[1]}")
        return chosen

    def _is_complete(self, first: int, end: int) -> bool:
        prefix = f"{FOLDER}{first:012d}-{end:012d}-"
        return any(name.startswith(prefix) and path_exists(self.spark, f"{self.root}/{name}/_SUCCESS")
                   for name in list_children(self.spark, self.root))

    def _write(self, rows: DataFrame, first: int, end: int) -> None:
        if self.partition_by:
            rows = rows.hint("rebalance", *self.partition_by)
        rows.write.partitionBy(*self.partition_by).parquet(
            f"{self.root}/{FOLDER}{first:012d}-{end:012d}-{uuid.uuid4().hex[:8]}")

    def add(self, batch_id: int, rows: DataFrame) -> None:
        """Store the rows of one micro-batch, unless an earlier attempt did."""
        end, size = batch_id + 1, MERGED_TOGETHER
        if not self._is_complete(batch_id, end):
            self._write(rows, batch_id, end)
        while self.merge and end % size == 0:
            if not self._is_complete(end - size, end):
                self._write(self.merge(self.read(end - size, end)), end - size, end)
            size *= MERGED_TOGETHER

    def read(self, first: int = 0, end: int | None = None) -> DataFrame:
        """The rows of batches `first` to `end` - 1, by default of all; merged ones as their merge left them."""
        folders = self._folders(first, end)
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        rows = self.spark.read.schema(self.schema).option("basePath", self.root).parquet(*folders)
        return rows.drop(FOLDER.rstrip("="))
