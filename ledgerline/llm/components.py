"""Connected groups of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.sources.store import TableStore


def connected_groups(links: DataFrame, store: TableStore, name: str) -> DataFrame:
    """`node` and `group`, the smallest node it reaches, for every node of the links (a, b).

    Every round gives each node the smallest label among its neighbours and
    then the label of that label, so the rounds grow with the logarithm of a
    group's width. Each round is a written table.
    """
    both = store.save(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
                      .where("a <> b").distinct(), f"{name}-links")
    labels = store.save(both.groupBy("a").agg(F.min("b").alias("low"))
                        .select(F.col("a").alias("node"), F.least("a", "low").alias("group")), f"{name}-0")
    turn = 0
    while True:
        turn += 1
        near = (both.join(labels.withColumnRenamed("node", "b"), "b").groupBy("a").agg(F.min("group").alias("low"))
                .withColumnRenamed("a", "node"))
        closer = labels.join(near, "node").select("node", F.least("group", "low").alias("next"), "group")
        jump = labels.select(F.col("node").alias("next"), F.col("group").alias("further"))
        moved = closer.join(jump, "next").select(
            "node", F.least("next", "further").alias("group"), (F.least("next", "further") < F.col("group")).alias("moved"))
        labels = store.save(moved, f"{name}-{turn}")
        if labels.where("moved").isEmpty():
            return labels.select("node", "group")
        labels = labels.select("node", "group")
