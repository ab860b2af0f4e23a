"""Nearest neighbours by cosine, through a kd-tree over stable random projections.

Vectors are scaled to unit length and projected to a few Gaussian dimensions.
For two vectors at distance d, the squared distance of their projections over
d squared follows a chi-squared law. A kd-tree, its cuts fitted on a bounded
sample, deals all projections into leaves. A query first searches its own leaf;
the distance of its k-th neighbour there tells which other leaves may, at the
chosen confidence, hold a nearer one. Within a leaf candidates are verified in
order of projected distance until the same test says that none is left.

Defined results for odd input: vectors that are null, empty, zero, of another
length than most, or hold null or non-finite numbers take no part; a query
with fewer candidates than asked for gets all of them; equally near ones are
ordered by id; ids must be unique and not null; further columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.sources.store import TableStore

DIMENSIONS = 8
SAMPLE = 20_000     # vectors that the tree's cuts are fitted on; all are indexed
LEAF = 4_096        # vectors searched together
TOGETHER = 5_000    # queries searched together
NORMAL_99 = 2.3263  # the standard normal quantile of 0.99, the confidence of the stopping test


def chi_squared_99(freedom: int) -> float:
    """The 0.99 quantile of the chi-squared law (Wilson and Hilferty's formula)."""
    return freedom * (1 - 2 / (9 * freedom) + NORMAL_99 * np.sqrt(2 / (9 * freedom))) ** 3


class Tree:
    """Median cuts of projected space into 2**depth leaves, with each leaf's box."""

    def __init__(self, points: np.ndarray, depth: int):
        self.depth = depth
        self.axis = np.zeros(2 ** depth, dtype=np.int64)
        self.cut = np.full(2 ** depth, np.inf)
        self.low = np.full((2 ** depth, points.shape[1]), -np.inf)
        self.high = np.full((2 ** depth, points.shape[1]), np.inf)
        self.share = np.zeros(2 ** depth)
        self._grow(1, points, np.full(points.shape[1], -np.inf), np.full(points.shape[1], np.inf), len(points))

    def _grow(self, node: int, points: np.ndarray, low: np.ndarray, high: np.ndarray, total: int) -> None:
        if node >= 2 ** self.depth:
            leaf = node - 2 ** self.depth
            self.low[leaf], self.high[leaf], self.share[leaf] = low, high, len(points) / max(total, 1)
            return
        axis = int(np.argmax(np.ptp(points, axis=0))) if len(points) else 0
        cut = float(np.median(points[:, axis])) if len(points) else 0.0
        self.axis[node], self.cut[node] = axis, cut
        below, above = high.copy(), low.copy()
        below[axis] = above[axis] = cut
        left = points[:, axis] < cut
        self._grow(2 * node, points[left], low, below, total)
        self._grow(2 * node + 1, points[~left], above, high, total)

    def leaf(self, points: np.ndarray) -> np.ndarray:
        node = np.ones(len(points), dtype=np.int64)
        for _ in range(self.depth):
            node = 2 * node + (points[np.arange(len(points)), self.axis[node]] >= self.cut[node])
        return node - 2 ** self.depth

    def distance2(self, point: np.ndarray) -> np.ndarray:
        """Squared distance of a point to every leaf's box."""
        gap = np.maximum(np.maximum(self.low - point, point - self.high), 0)
        return (gap * gap).sum(axis=1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def _stack(column) -> np.ndarray:
    return np.stack([np.asarray(vector, dtype=np.float64) for vector in column])


def _search(axes: np.ndarray, k: int):
    """The k nearest of a block's candidates for each of the queries sent to it."""
    stop = chi_squared_99(axes.shape[1])

    def search(queries: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(block):
            ids, vectors = block["id"].to_numpy(), _stack(block["vector"])
            norms, places = np.sqrt((vectors * vectors).sum(axis=1)), _unit(vectors) @ axes
            for query, vector, reach in zip(queries["id"], _stack(queries["vector"]), queries["reach"]):
                projected = ((places - _unit(vector[None])[0] @ axes) ** 2).sum(axis=1)
                order = np.argsort(projected, kind="stable")
                order = order[ids[order] != query]
                best_ids, best = np.empty(0, dtype=ids.dtype), np.empty(0)
                for start in range(0, len(order), 256):
                    if projected[order[start]] > stop * reach + 1e-12:
                        break
                    some = order[start:start + 256]
                    score = (vectors[some] * vector).sum(axis=1) / (norms[some] * np.sqrt((vector * vector).sum()))
                    best_ids, best = np.concatenate((best_ids, ids[some])), np.concatenate((best, score))
                    top = np.lexsort((best_ids, -best))[:k]
                    best_ids, best = best_ids[top], best[top]
                    if len(top) == k:
                        reach = min(reach, max(2 - 2 * best[-1], 0.0))
                found.append(pd.DataFrame({"query_id": query, "id": best_ids, "score": best}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "id": [], "score": []})
    return search


def _index(axes: np.ndarray, tree: Tree, blocks: np.ndarray):
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                leaf = tree.leaf(_unit(_stack(batch.column("vector").to_pylist())) @ axes)
                yield pa.record_batch({"id": batch.column("id"), "vector": batch.column("vector"), "leaf": leaf,
                                       "block": batch.column("deal").to_numpy() % blocks[leaf]})
    return index


def _route(axes: np.ndarray, tree: Tree, blocks: np.ndarray):
    """Send each query to every block of the leaves that its reach may touch."""
    stop = chi_squared_99(axes.shape[1])

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            points = _unit(_stack(batch.column("vector").to_pylist())) @ axes
            rows, leaves, parts = [], [], []
            for row, (point, reach) in enumerate(zip(points, batch.column("reach").to_numpy())):
                near = np.flatnonzero(tree.distance2(point) <= stop * reach + 1e-12)
                rows.append(np.full(blocks[near].sum(), row))
                leaves.append(np.repeat(near, blocks[near]))
                parts += [np.arange(count) for count in blocks[near]]
            row = pa.array(np.concatenate(rows))
            columns = {name: batch.column(name).take(row) for name in ("id", "vector", "part", "reach")}
            yield pa.record_batch(columns | {"leaf": np.concatenate(leaves), "block": np.concatenate(parts)})
    return route


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 5, id_column: str = "vec_id",
                       vector_column: str = "embedding", seed: int = 7) -> DataFrame:
    """`query_id`, `rank` (from 1), `id` and `score`: the k nearest rows of each row that `is_query` picks."""
    spark = vectors.sparkSession
    store = TableStore.fresh(spark, "neighbours")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = (vectors.select(F.col(id_column).cast("long").alias("id"), is_query.alias("is_query"),
                             F.col(vector_column).cast("array<double>").alias("vector"))
              .where(finite & F.exists("vector", lambda x: x != 0)))
    sizes = usable.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    result = "query_id long, id long, score double"
    if sizes is None:
        return spark.createDataFrame([], "query_id long, rank int, id long, score double")
    usable = usable.where(F.size("vector") == sizes["size"])
    sample = _stack(row[0] for row in usable.orderBy(F.xxhash64("id")).limit(SAMPLE).select("vector").collect())
    axes = np.random.default_rng(seed).standard_normal((sizes["size"], DIMENSIONS))
    depth = int(max(0, np.ceil(np.log2(max(min(sizes["count"] / LEAF, len(sample) / 32), 1)))))
    tree = Tree(_unit(sample) @ axes, depth)
    blocks = np.maximum(np.ceil(tree.share * sizes["count"] / LEAF), 1).astype(np.int64)

    def dealt(rows: DataFrame) -> DataFrame:
        deal = F.shiftrightunsigned(F.xxhash64("id"), 1)
        return (rows.select("id", "vector", deal.alias("deal"))
                .mapInArrow(_index(axes, tree, blocks), "id long, vector array<double>, leaf long, block long"))

    indexed = store.save(dealt(usable), "indexed")
    queries = usable.where("is_query")
    parts = max(1, -(-queries.count() // TOGETHER))
    part = F.pmod(F.xxhash64("id"), F.lit(parts).cast("long"))
    candidates = indexed.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))))
    keys, search = ["leaf", "block", "part"], _search(axes, k)

    def searched(routed: DataFrame) -> DataFrame:
        return routed.groupBy(*keys).cogroup(candidates.groupBy(*keys)).applyInPandas(
            lambda some, block: search(some, block), result)

    widest = F.lit(4.0)  # the squared distance of opposite unit vectors
    home = dealt(queries).withColumns({"part": part, "reach": widest})
    first = searched(home).groupBy("query_id").agg(F.min("score").alias("worst"), F.count("*").alias("found"))
    reach = F.when(F.col("found") >= k, F.greatest(2 - 2 * F.col("worst"), F.lit(0.0))).otherwise(widest)
    reached = store.save(queries.select("id", "vector", part.alias("part")).join(first.withColumnRenamed("query_id", "id"), "id", "left")
                         .select("id", "vector", "part", F.coalesce(reach, widest).alias("reach")), "reached")
    routed = reached.mapInArrow(_route(axes, tree, blocks), "id long, vector array<double>, part long, reach double, "
                                                            "leaf long, block long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (searched(routed).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "id", "score"))
