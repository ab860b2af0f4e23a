"""A quality classifier: how well a language model of trusted text predicts each document.

The model is an interpolated modified Kneser-Ney model of runs of four
characters, any characters of any script. Its counts cover all trusted texts
and stay in tables: each order is smoothed by joining it with the next lower
one. The finished table holds every run of the corpus, so a document's
perplexity comes from joining its own run counts with it.

A document passes if its perplexity lies between two quantiles of the trusted
documents of its language, with some margin. Half of the trusted documents train the model, the
other half, new to it, set the quantiles. Text that fits the model too badly,
or too well because it repeats itself, is rejected. So is text with a word that
marks toxic texts (see `toxic_words`); half of the labelled texts give the
words their scores and the other half sets the limit.

Defined results for odd input: a null or empty text has no perplexity and is
rejected; a language without trusted documents, or a null one, is measured by
the quantiles of all trusted documents; without any trusted document every
text passes; without labelled toxic documents none is rejected as toxic; each
row is judged by itself; further columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.llm.selection import rows_named, sized
from ledgerline.llm.toxic_words import toxicity_limit, word_scores, worst_words
from ledgerline.llm.word_batches import parts_by_size
from ledgerline.sources.store import TableStore

ORDER = 4
BITS = 21  # of a code point
TOGETHER = 1_500_000  # bytes of text handled at once, which bounds the memory of a worker


def runs_of(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each character of the text: a hash of the run that ends there, the characters before it as one number, and itself."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.int64)
    padded = np.concatenate((np.full(ORDER - 1, ord("\n")), codes))
    context = np.zeros(len(codes), dtype=np.int64)
    for place in range(ORDER - 1):
        context = (context << BITS) + padded[place:len(codes) + place]
    return context * 0x1E3779B97F4A7C15 ^ codes * 0x42B2AE3D27D4EB4F, context, codes


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The different runs of some documents, with the times that they occur in those that train the model."""
    for batch in batches:
        for some in parts_by_size(batch, "text", TOGETHER):
            for trains in (True, False):
                found = [runs_of(text.as_py()) for text, chosen in zip(some.column("text"), some.column("trains"))
                         if text.is_valid and chosen.as_py() == trains]
                if found:
                    runs, contexts, symbols = (np.concatenate(parts) for parts in zip(*found))
                    runs, first, times = np.unique(runs, return_index=True, return_counts=True)
                    yield pa.record_batch({"run": runs, "context": contexts[first], "symbol": symbols[first], "times": times * trains})


def kneser_ney(counts: DataFrame, store: TableStore) -> DataFrame:
    """`run` and `log`, the log probability of its last character, for every row of `run`, `context`, `symbol` and `times`."""
    levels = [counts]
    for known in reversed(range(ORDER - 1)):  # lower orders count the different characters seen before a run
        shorter = F.col("context") % F.lit(1 << BITS * known)
        levels.append(store.save(levels[-1].groupBy(shorter.alias("context"), "symbol").agg(
            F.count_if(F.col("times") > 0).alias("times")), f"order-{known + 1}"))
    lower = None
    for known, level in enumerate(reversed(levels)):
        times = F.col("times")
        *of, size = level.agg(*[F.count_if(times == n) for n in (1, 2, 3, 4)], F.count("*")).first()
        of = [max(n, 1) for n in of]
        base = of[0] / (of[0] + 2 * of[1])
        one, two, more = (min(max(n - (n + 1) * base * of[n] / of[n - 1], 0.0), float(n)) for n in (1, 2, 3))
        level = level.withColumn("discount", F.when(times == 0, 0.0).when(times == 1, one).when(times == 2, two).otherwise(more))
        totals = level.groupBy("context").agg(F.sum("times").alias("total"), F.sum("discount").alias("left"))
        if lower is None:
            level = level.join(F.broadcast(totals), "context").withColumn("lower", F.lit(1 / max(size, 1)))  # one row
        else:
            level = (level.join(totals, "context").withColumn("shorter", F.col("context") % F.lit(1 << BITS * (known - 1)))
                     .join(lower, ["shorter", "symbol"]))
        chance = F.when(F.col("total") > 0, (times - F.col("discount") + F.col("left") * F.col("lower")) / F.col("total"))
        level = level.withColumn("chance", F.coalesce(chance, "lower"))
        lower = level.select(F.col("context").alias("shorter"), "symbol", F.col("chance").alias("lower"))
    return level.select("run", F.log(F.greatest("chance", F.lit(1e-12))).alias("log"))


def train(texts: DataFrame, ids: DataFrame, store: TableStore) -> DataFrame:
    """The model of the texts whose id is in the one-column table `ids`, for the runs of all texts."""
    chosen = sized(ids.toDF("chosen_id").withColumn("chosen", F.lit(True)))
    texts = texts.join(chosen, F.col("id").eqNullSafe(F.col("chosen_id")), "left").select(
        "text", F.coalesce("chosen", F.lit(False)).alias("trains"))
    counts = texts.mapInArrow(_count, "run long, context long, symbol long, times long")
    counts = store.save(counts.groupBy("run", "context", "symbol").agg(F.sum("times").alias("times")), "run-counts")
    return store.save(kneser_ney(counts, store), "model")


def _runs_of_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document, its different runs, each with the times it occurs."""
    for batch in batches:
        for some in parts_by_size(batch, "text", TOGETHER):
            found = [np.unique(runs_of(text.as_py() or "")[0], return_counts=True) for text in some.column("text")]
            ends = np.cumsum([0, *(len(runs) for runs, _ in found)], dtype=np.int32)
            runs, times = (np.concatenate(parts) for parts in zip(*found))
            pairs = pa.StructArray.from_arrays([pa.array(runs), pa.array(times)], ["run", "times"])
            yield pa.record_batch({**{name: some.column(name) for name in ("row", "id", "lang", "text_hash")},
                                   "runs": pa.ListArray.from_arrays(ends, pairs)})


def perplexities(texts: DataFrame, model: DataFrame) -> DataFrame:
    """`id`, `lang`, `text_hash` and `perplexity` of each row, by joining its run counts with the model.

    A model of up to a million runs is sent to the counts; a larger one is joined by a shuffle.
    """
    schema = T.StructType([T.StructField("row", T.LongType()), texts.schema["id"], T.StructField("lang", T.StringType()),
                           T.StructField("text_hash", T.LongType()),
                           T.StructField("runs", T.ArrayType(T.StructType.fromDDL("run long, times long")))])
    counts = (texts.withColumns({"row": F.monotonically_increasing_id(), "text_hash": F.xxhash64("text")})
              .mapInArrow(_runs_of_documents, schema).select("row", "id", "lang", "text_hash", F.inline_outer("runs")))
    return (counts.join(sized(model), "run", "left").groupBy("row", "id", "lang", "text_hash")
            .agg(F.exp(-F.sum(F.col("times") * F.col("log")) / F.sum("times")).alias("perplexity")).drop("row"))


def add_toxicity(scores: DataFrame, texts: DataFrame, trusted_ids: DataFrame, toxic_ids: DataFrame, store: TableStore) -> DataFrame:
    """Add `toxicity` and the limit `most_toxic` to the scores of the texts; both id tables have columns `id` and `half`."""
    def labelled(rows: DataFrame, ids: DataFrame, half: int) -> DataFrame:
        return rows_named(rows, ids.where(F.col("half") == half).select("id"), "id")

    found = word_scores(labelled(texts, toxic_ids, 0), labelled(texts, trusted_ids, 0), store)
    if found is None:
        return scores.withColumns({"toxicity": F.lit(None).cast("double"), "most_toxic": F.lit(float("inf"))})
    table, unknown = found
    worst = worst_words(texts, sized(table)).withColumnsRenamed({"id": "worst_id", "text_hash": "worst_hash"})
    same = F.col("id").eqNullSafe(F.col("worst_id")) & (F.col("text_hash") == F.col("worst_hash"))
    scores = store.save(scores.join(worst, same, "left").drop("worst_id", "worst_hash")
                        .withColumn("toxicity", F.coalesce("toxicity", F.lit(unknown))), "toxicity")
    held_out = (labelled(scores, toxic_ids, 1).withColumn("is_toxic", F.lit(True))
                .unionByName(labelled(scores, trusted_ids, 1).withColumn("is_toxic", F.lit(False))))
    return scores.withColumn("most_toxic", F.lit(toxicity_limit(held_out)))


def judge_quality(documents: DataFrame, trusted_ids: DataFrame, toxic_ids: DataFrame | None = None, low: float = 0.002,
                  high: float = 0.998, margin: float = 1.4, id_column: str = "doc_id", text_column: str = "text",
                  language_column: str = "lang") -> DataFrame:
    """Per document: `id`, `lang`, `text_hash`, `perplexity`, the bounds `least` and `most` of its language, `toxicity`, its limit `most_toxic`, and `keep`.

    `trusted_ids` and `toxic_ids` are one-column tables of the ids of trusted
    and of toxic documents; `low` and `high` are the quantiles of the trusted
    ones' perplexities that bound a language, and the bounds are `margin` times
    as wide on either side. `text_hash` is the text's 64-bit hash, which tells
    rows with equal ids apart.
    """
    store = TableStore.fresh(documents.sparkSession, "quality")
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"),
                             F.col(language_column).cast("string").alias("lang"))
    toxic_ids = trusted_ids.where("false") if toxic_ids is None else toxic_ids
    trusted_ids, toxic_ids = (ids.toDF("id").distinct().withColumn("half", F.pmod(F.xxhash64("id"), F.lit(2)))
                              for ids in (trusted_ids, toxic_ids))
    model = train(texts, trusted_ids.where("half = 0").select("id"), store)
    scores = store.save(perplexities(texts, model), "scores")
    scores = add_toxicity(scores, texts, trusted_ids, toxic_ids, store)

    def bound(share: float) -> Column:
        wider = 1 / margin if share < 0.5 else margin
        return F.percentile_approx("perplexity", share, 10_000) * wider

    trusted = rows_named(scores, trusted_ids.where("half = 1").select("id"), "id").where("perplexity is not null")
    overall = trusted.agg(bound(low).alias("all_least"), bound(high).alias("all_most"))
    by_language = trusted.groupBy("lang").agg(bound(low).alias("least"), bound(high).alias("most"))
    least, most = overall.first()
    judged = scores.join(sized(by_language), "lang", "left").select(
        "id", "lang", "text_hash", "perplexity", F.coalesce("least", F.lit(least).cast("double"), F.lit(0.0)).alias("least"),
        F.coalesce("most", F.lit(most).cast("double"), F.lit(float("inf"))).alias("most"), "toxicity", "most_toxic")
    fits = F.coalesce(F.col("perplexity").between(F.col("least"), F.col("most")), F.lit(False))
    return judged.withColumn("keep", fits & F.coalesce(F.col("toxicity") < F.col("most_toxic"), F.lit(True)))
