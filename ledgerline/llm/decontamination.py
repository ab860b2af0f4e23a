"""Benchmark passages inside training documents, found by winnowing.

Both sides are cut into runs of `GRAM` words. Of every window of consecutive
runs only the one with the smallest hash is kept, so two texts that share
`window` words in a row always keep a common run, while about a quarter of the
positions are compared. Documents that keep a run of the benchmark are then
read again and their hits extended word by word to exact spans.

Defined results for odd input: a null or empty text has no words and no hits;
rows with equal ids (null counts as an id) are one document whose hits are
joined; an empty benchmark leaves every document clean; further columns are
ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.selection import rows_named
from ledgerline.llm.text import shifted, words
from ledgerline.sources.store import TableStore

GRAM = 4


def _pairwise(frame: DataFrame, column: str, by: int, combine) -> DataFrame:
    """Combine each array element with the one `by` places on (null beyond the end)."""
    return frame.withColumn(column, F.zip_with(F.col(column), shifted(F.col(column), by), combine))


def _both(a: Column, b: Column) -> Column:
    return F.when(b.isNotNull(), F.xxhash64(a, b))


def winnowed(frame: DataFrame, window: int) -> DataFrame:
    """Add `print`: one row per kept run hash of the `words` column, or a null."""
    if window < 2 * GRAM:
        raise ValueError(f"window must be at least {2 * GRAM} words")
    frame = frame.withColumn("prints", F.transform("words", lambda word: F.xxhash64(word)))
    for by in (1, 2):  # hashes of two, then of four words
        frame = _pairwise(frame, "prints", by, _both)
    reach, span = 1, window - GRAM + 1  # the smallest of `span` neighbours, by doubling
    while reach < span:
        step = min(reach, span - reach)
        frame = _pairwise(frame, "prints", step, lambda a, b: F.least(a, b))
        reach += step
    return frame.withColumn("print", F.explode_outer(F.array_distinct("prints"))).drop("prints")


def _runs(frame: DataFrame, length: int) -> DataFrame:
    """One row per run of `length` words: its start and its text."""
    starts = F.when(F.size("words") >= length, F.sequence(F.lit(0), F.size("words") - length))
    return (frame.withColumn("start", F.explode(starts))
            .withColumn("run", F.array_join(F.slice("words", F.col("start") + 1, length), " ")).drop("words"))


def _suspects(texts: DataFrame, items: DataFrame, short: DataFrame | None, window: int) -> DataFrame:
    """Per document its word count and whether it keeps a run, or holds the longest word, of an item."""
    wanted = winnowed(items, window).select(F.col("print").alias("wanted")).dropna().distinct()
    kept = winnowed(texts.withColumn("n_words", F.size("words").cast("long")), window).drop("words")
    found = kept.join(wanted, F.col("print") == F.col("wanted"), "left")
    judged = found.groupBy("id").agg(F.max("n_words").alias("n_words"),
                                     F.max(F.col("wanted").isNotNull()).alias("suspect"))
    if short is None:
        return judged
    longest = F.array_max(F.transform("words", lambda w: F.struct(F.length(w).alias("n"), w.alias("w"))))["w"]
    anchors = short.select(longest.alias("anchor")).distinct()
    holders = (texts.select("id", F.explode(F.array_distinct("words")).alias("anchor"))
               .join(anchors, "anchor", "left_semi").select(F.col("id").alias("holder")).distinct())
    return (judged.join(holders, F.col("id").eqNullSafe(F.col("holder")), "left")
            .withColumn("suspect", F.col("suspect") | F.col("holder").isNotNull()).drop("holder"))


def _merged(hits: DataFrame) -> DataFrame:
    """Per document, the overlapping or touching hits joined into spans."""
    before = Window.partitionBy("id").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    upto = Window.partitionBy("id").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, 0)
    opens = F.coalesce(F.col("start") > F.max("end").over(before), F.lit(True))
    return (hits.select("id", "start", "end").distinct().withColumn("opens", opens.cast("long"))
            .withColumn("span", F.sum("opens").over(upto))
            .groupBy("id", "span").agg(F.min("start").alias("start"), F.max("end").alias("end"))
            .groupBy("id").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")))


def benchmark_hits(documents: DataFrame, benchmark: DataFrame, window: int = 10, id_column: str = "doc_id",
                   text_column: str = "text", item_column: str = "item_id",
                   item_text_column: str = "text") -> DataFrame:
    """Per document: `id`, `n_words`, the word `spans` (start, end) it shares with the benchmark, and `items`.

    A shared span is a union of places where `window` consecutive words of an
    item stand; an item with fewer words must stand there whole. `items` are
    the ids, as strings, of the items found, sorted.
    """
    store = TableStore.fresh(documents.sparkSession, "benchmark-hits")
    texts = documents.select(F.col(id_column).alias("id"), words(F.col(text_column)).alias("words"))
    items = store.save(benchmark.select(F.col(item_column).cast("string").alias("item"),
                                        words(F.col(item_text_column)).alias("words")), "items")
    few = items.where((F.size("words") > 0) & (F.size("words") < window))
    lengths = [row[0] for row in few.select(F.size("words")).distinct().collect()]  # under `window` numbers
    judged = store.save(_suspects(texts, items.where(F.size("words") >= window), few if lengths else None, window),
                        "judged")
    again = rows_named(texts, judged.where("suspect").select("id"), "id")
    hits = None
    for length in [window, *sorted(lengths)]:
        wanted = items.where(F.size("words") >= window if length == window else F.size("words") == length)
        wanted = _runs(wanted, length).select("item", F.col("run").alias("item_run")).distinct()
        part = (_runs(again, length).join(wanted, F.col("run") == F.col("item_run"))
                .select("id", "start", (F.col("start") + length).alias("end"), "item"))
        hits = part if hits is None else hits.unionByName(part)
    hits = store.save(hits, "hits")
    found = hits.groupBy("id").agg(F.sort_array(F.collect_set("item")).alias("items"))
    spans, found = _merged(hits).withColumnRenamed("id", "span_id"), found.withColumnRenamed("id", "item_id")
    return (judged.join(spans, F.col("id").eqNullSafe(F.col("span_id")), "left")
            .join(found, F.col("id").eqNullSafe(F.col("item_id")), "left")
            .select("id", "n_words", F.coalesce("spans", F.array().cast("array<struct<start:int,end:int>>")).alias("spans"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))
