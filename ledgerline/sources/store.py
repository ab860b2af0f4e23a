"""A folder of Parquet tables that the jobs write their stages to.

Jobs persist expensive stages (clean lines, categorized lines, journal ...)
as tables: it cuts lineage, so a lost executor recomputes from the last
written table instead of from the raw feed, and every report reads one agreed
version of each stage. The root folder comes from the session's
`spark.checkpoint.dir`, the shared folder a cluster names for this purpose.
"""

from __future__ import annotations

import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder named by `spark.checkpoint.dir` (conf or SparkContext).

    When it is unset and Spark runs in local mode (one machine, as in tests),
    a fresh folder is made under the system temporary folder and registered
    as the session's checkpoint folder. On a cluster an unset folder is an
    error: executors on other machines could not see a local one.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = sc._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a shared folder for the books' tables")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerline-"))
        root = sc._jsc.sc().getCheckpointDir().get()
    return root.rstrip("/")


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _hadoop_fs(spark, path)
    return bool(fs.exists(jpath))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside a folder; empty if it is absent."""
    fs, jpath = _hadoop_fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(jpath))


class TableStore:
    """Parquet tables under one folder; `save` writes a table and reads it back."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def fresh(cls, spark: SparkSession, label: str) -> TableStore:
        """A new, uniquely named folder for one run of a job."""
        stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
        return cls(spark, f"{work_root(spark)}/ledgerline/{label}/run-{stamp}-{uuid.uuid4().hex[:8]}")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        return path_exists(self.spark, self.path(name))

    def save(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
        """Write `df` as table `name` (it must not exist yet) and return it read back."""
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))
        return self.read(name)

    def append(self, df: DataFrame, name: str) -> None:
        df.write.mode("append").parquet(self.path(name))

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))
