"""Ranked search of all documents for each of many queries.

The documents are read once: every document keeps the query terms it holds and
how often. With the counts over all documents each entry gets its impact, the
amount it adds to a score. Blocks of documents are then searched where they
lie. In a block every term has a list of entries by falling impact. The lists
are read from the top; what was read is a document's lower bound, and the next
unread impacts say how much it may still gain. Documents whose upper bound is
below the lower bounds of enough others are dropped from the lists, and reading
goes on until the scores of all remaining ones are exact. The best of each
block compete in a last ranking.

Scores follow BM25 in whole numbers, so equal texts always have equal scores:
the sum over the query's distinct terms of

    floor(1000 ln((2N + 2) / (2df + 1))) * ((10^9 tf) div (1000 tf + 20 m)),
    m = 50 + (50 n N) div L

for N documents with L terms, n of them in this one; df documents hold the
term, this one tf times.

Defined results for odd input: a null or empty text has no terms, is never
found and finds nothing; queries with equal ids (null counts as an id) are one
query with the terms of all; documents with equal ids are separate; further
columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.llm.text import words
from ledgerline.llm.word_batches import parts_by_size, words_of
from ledgerline.sources.store import TableStore

TERMS_TOGETHER = 500_000  # about as many query terms are searched in one reading of the documents
BLOCK_ENTRIES = 1_000_000  # entries after which a block of documents is searched
FIRST_READ = 64  # entries read of each list at first, four times as many each further time


def _term_counter(numbers: dict[bytes, int]):
    """A function that gives every text's length in terms, and the wanted terms it holds with their counts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts_by_size(batch, "text"):
                found, of = words_of(part.column("text"))
                term = np.fromiter((numbers.get(word, -1) for word in found), np.int64, len(found))
                wanted = term >= 0
                keys, times = np.unique(of[wanted] * len(numbers) + term[wanted], return_counts=True)
                sizes = np.bincount(keys // len(numbers), minlength=part.num_rows)
                ends = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())
                yield pa.record_batch({
                    "id": part.column("id"), "n": pa.array(np.bincount(of, minlength=part.num_rows), pa.int64()),
                    "terms": pa.ListArray.from_arrays(ends, pa.array(keys % len(numbers), pa.int32())),
                    "times": pa.ListArray.from_arrays(ends, pa.array(times, pa.int32()))})
    return count


def best_documents(lists: list[tuple[np.ndarray, np.ndarray]], size: int, top: int) -> tuple[np.ndarray, np.ndarray]:
    """The `top` documents, of `size` numbered ones, with the highest sums of impacts above 0, and these sums.

    Each list holds documents and their impacts, the highest first. Equal
    sums are ordered by number.
    """
    depth = FIRST_READ
    while True:
        documents = np.concatenate([documents[:depth] for documents, _ in lists])
        read = np.concatenate([impacts[:depth] for _, impacts in lists])
        unread = np.array([impacts[depth] if len(impacts) > depth else 0 for _, impacts in lists])
        lower = np.bincount(documents, read, size)
        counted = np.bincount(documents, np.repeat(unread, [min(depth, len(impacts)) for _, impacts in lists]), size)
        upper = lower + unread.sum() - counted
        least = np.partition(lower, -top)[-top] if size > top else 0
        able = (upper >= least) & (upper > 0)
        if (lower[able] == upper[able]).all():
            found = np.flatnonzero(able)
            found = found[np.argsort(-lower[found], kind="stable")][:top]
            return found, lower[found].astype(np.int64)
        lists = [(documents[able[documents]], impacts[able[documents]]) for documents, impacts in lists]
        depth *= 4


def _searcher(queries: list[np.ndarray], weights: np.ndarray, n_documents: int, n_terms: int, top: int):
    """A function that searches its documents, block by block, for all queries."""
    def search_block(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        block = pa.Table.from_batches(batches)
        block = block.take(pc.sort_indices(block.column("id"))).combine_chunks()  # a document's number follows its id
        terms, times = (block.column(name).combine_chunks() for name in ("terms", "times"))
        document = pc.list_parent_indices(terms).to_numpy()
        term, tf = terms.flatten().to_numpy(), times.flatten().to_numpy().astype(np.int64)
        length = 50 + 50 * block.column("n").to_numpy() * n_documents // n_terms
        impact = weights[term] * (1_000_000_000 * tf // (1000 * tf + 20 * length[document]))
        order = np.lexsort((-impact, term))
        bounds = np.searchsorted(term[order], np.arange(len(weights) + 1))
        document, impact = document[order], impact[order].astype(float)  # whole numbers below 2**53 stay exact
        query, found, scores = [], [], []
        for number, wanted in enumerate(queries):
            best, sums = best_documents([(document[bounds[t]:bounds[t + 1]], impact[bounds[t]:bounds[t + 1]])
                                         for t in wanted], block.num_rows, top)
            query.append(np.full(len(best), number))
            found.append(best)
            scores.append(sums)
        ids = block.column("id").combine_chunks().take(pa.array(np.concatenate(found), pa.int64()))
        return pa.record_batch({"query": pa.array(np.concatenate(query), pa.int32()), "id": ids,
                                "score": pa.array(np.concatenate(scores), pa.int64())})

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, entries = [], 0
        for batch in batches:
            held.append(batch)
            entries += len(batch.column("terms").flatten())
            if entries >= BLOCK_ENTRIES:
                yield search_block(held)
                held, entries = [], 0
        if entries:
            yield search_block(held)
    return search


def _search(store: TableStore, name: str, texts: DataFrame, queries: list, top: int) -> DataFrame:
    """The best documents of some queries, given as rows of `number`, `query_id` and `terms`."""
    numbers = {term: n for n, term in enumerate(sorted({term for query in queries for term in query["terms"]}))}
    long, ints = T.LongType(), T.ArrayType(T.IntegerType())
    held = store.save(texts.mapInArrow(
        _term_counter({term.encode(): n for term, n in numbers.items()}),
        T.StructType([texts.schema["id"], T.StructField("n", long), T.StructField("terms", ints),
                      T.StructField("times", ints)])), f"{name}-terms")
    n_documents, n_terms = held.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = np.zeros(len(numbers), dtype=np.int64)
    for term, df in held.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = math.floor(1000 * math.log((2 * n_documents + 2) / (2 * df + 1)))
    wanted = [np.array([numbers[term] for term in query["terms"]]) for query in queries]
    found = held.where("size(terms) > 0").mapInArrow(
        _searcher(wanted, weights, n_documents, n_terms, top),
        T.StructType([T.StructField("query", T.IntegerType()), texts.schema["id"], T.StructField("score", long)]))
    best = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)


def ranked_search(documents: DataFrame, queries: DataFrame, top: int = 50, id_column: str = "doc_id",
                  text_column: str = "text", query_id_column: str = "item_id",
                  query_text_column: str = "text") -> DataFrame:
    """Per query its `top` documents with a score above 0: `query_id`, `rank` from 1, `id` and `score`.

    Equal scores are ordered by ascending id. Many queries are searched in
    portions, each of which reads the documents once.
    """
    store = TableStore.fresh(documents.sparkSession, "ranked-search")
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    terms = queries.select(F.col(query_id_column).alias("query_id"), F.explode(words(F.col(query_text_column))).alias("term"))
    asked = store.save(terms.groupBy("query_id").agg(F.collect_set("term").alias("terms")), "queries")
    total = asked.agg(F.sum(F.size("terms"))).first()[0] or 0
    portions = total // TERMS_TOGETHER + 1
    results = None
    for portion in range(portions):
        rows = asked.where(F.pmod(F.xxhash64("query_id"), F.lit(portions)) == portion).collect()
        if not rows and results is not None:
            continue
        names = documents.sparkSession.createDataFrame(
            [(number, row["query_id"]) for number, row in enumerate(rows)],
            T.StructType([T.StructField("query", T.IntegerType()), asked.schema["query_id"]]))
        found = _search(store, f"portion-{portion}", texts, rows, top).join(F.broadcast(names), "query")
        found = found.select("query_id", "rank", "id", "score")
        results = found if results is None else results.unionByName(found)
    return results
