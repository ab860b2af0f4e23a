"""Drawing the documents that look most like a target set, with chance.

Every text is turned into hashed features, its runs of up to `longest` words.
A bucket's gain says how much more frequent its features are in the target
texts than in the documents. A document's weight is the mean gain of its
features, and adding Gumbel noise before taking the highest scores draws
documents without replacement, with odds that follow their weights.

The texts are read once: their buckets are kept as a table, from which both
the counts and the weights are taken.

Defined results for odd input: a null or empty text has no features and weight
0; rows with equal ids are judged separately but share their noise, and a null
id counts as an empty one; with empty targets or documents the counts are
zero; further columns are ignored.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.llm.word_batches import parts_by_size, words_of
from ledgerline.sources.store import TableStore


def _bucket_reader(longest: int, buckets: int):
    """A function that gives every text's word count and buckets, as bytes of `np.min_scalar_type(buckets)`."""
    number = np.min_scalar_type(buckets)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts_by_size(batch, "text"):
                words, of = words_of(part.column("text"))
                hashes = [zlib.crc32(word) for word in words]
                found, owners = [np.array(hashes, dtype=np.int64)], [of]
                for length in range(2, longest + 1):
                    # a longer run's checksum continues that of the run without its last word
                    hashes = [zlib.crc32(b" " + word, before) for before, word in zip(hashes, words[length - 1:])]
                    whole = of[:len(hashes)] == of[length - 1:]  # runs that reach into the next text don't count
                    found.append(np.array(hashes, dtype=np.int64)[whole])
                    owners.append(of[:len(hashes)][whole])
                owner = np.concatenate(owners)
                order = np.argsort(owner, kind="stable")
                values = (np.concatenate(found)[order] % buckets).astype(number)
                sizes = np.bincount(owner, minlength=part.num_rows)
                ends = np.cumsum(sizes)
                yield pa.record_batch({
                    "id": part.column("id"),
                    "n_words": pa.array(np.bincount(of, minlength=part.num_rows), pa.int64()),
                    "n_features": pa.array(sizes, pa.int64()),
                    "features": pa.array([values[end - size:end].tobytes() for size, end in zip(sizes, ends)],
                                         pa.binary())})
    return read


def _features(texts: DataFrame, longest: int, buckets: int) -> DataFrame:
    schema = T.StructType([texts.schema["id"], T.StructField("n_words", T.LongType()),
                           T.StructField("n_features", T.LongType()), T.StructField("features", T.BinaryType())])
    return texts.mapInArrow(_bucket_reader(longest, buckets), schema)


def _counts(features: DataFrame, buckets: int) -> np.ndarray:
    """How many features each bucket holds, summed up in every task first."""
    number = np.min_scalar_type(buckets)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for features in batch.column("features"):
                total += np.bincount(np.frombuffer(features.as_py(), dtype=number), minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.record_batch({"bucket": pa.array(held, pa.int64()), "held": pa.array(total[held], pa.int64())})

    counts = np.zeros(buckets, dtype=np.int64)
    summed = features.select("features").mapInArrow(count, "bucket long, held long").groupBy("bucket").agg(F.sum("held"))
    for bucket, held in summed.collect():  # one row for each bucket at most
        counts[bucket] = held
    return counts


def bucket_gains(counts: np.ndarray, target_counts: np.ndarray) -> np.ndarray:
    """A thousand times the log ratio of each bucket's share in the target and in the documents, floored."""
    ours, wanted = counts.astype(float), target_counts.astype(float)
    size = float(len(counts))
    ratio = (wanted + 1) * (ours.sum() + size) / ((ours + 1) * (wanted.sum() + size))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def _weigher(gains: np.ndarray):
    """A function that gives every document the floored mean gain of its features."""
    number = np.min_scalar_type(len(gains))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = [int(gains[np.frombuffer(features.as_py(), dtype=number)].sum())
                    for features in batch.column("features")]
            sizes = np.maximum(batch.column("n_features").to_numpy(), 1)
            yield pa.record_batch({"id": batch.column("id"), "n_words": batch.column("n_words"),
                                   "n_features": batch.column("n_features"),
                                   "weight": pa.array(np.array(sums, dtype=np.int64) // sizes, pa.int64())})
    return weigh


def _ranked(scored: DataFrame, least_words: int, percent: int) -> DataFrame:
    """Add `rank` to the highest scores among the documents that are long enough.

    Scores are whole numbers within a range of logarithms, so there are at
    most some ten thousand of them: their counts say how many documents stand
    before a score, and only documents with equal scores are ordered together.
    """
    long_enough = F.col("n_words") >= least_words
    counts = scored.where(long_enough).groupBy("score").agg(F.count("*").alias("equal"))
    higher = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select(F.col("score").alias("of_score"), F.coalesce(F.sum("equal").over(higher), F.lit(0)).alias("before"))
    drawn = scored.where(long_enough).count() * percent // 100
    within = Window.partitionBy("score", "long_enough").orderBy(F.asc_nulls_last("id"), "n_words", "n_features")
    place = F.col("before") + F.row_number().over(within)
    return (scored.withColumn("long_enough", long_enough)
            .join(F.broadcast(before), F.col("score") == F.col("of_score"), "left")
            .withColumn("rank", place)
            .withColumn("rank", F.when(F.col("long_enough") & (F.col("rank") <= drawn), F.col("rank")))
            .drop("long_enough", "of_score", "before"))


def resample(documents: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, longest: int = 1,
             buckets: int = 10_000, seed: int = 2024, id_column: str = "doc_id", text_column: str = "text",
             target_text_column: str = "text") -> DataFrame:
    """Per document: `id`, `n_words`, `n_features`, `weight`, `score` and `rank` (null if not drawn).

    `percent` of the documents with at least `least_words` words are drawn, the
    highest score first, equal scores by smaller id. The noise depends on
    `seed` and the id alone, so a repeated draw gives the same documents.
    """
    store = TableStore.fresh(documents.sparkSession, "resampling")
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    wanted = target.select(F.lit(0).alias("id"), F.col(target_text_column).alias("text"))
    features = store.save(_features(texts, longest, buckets), "features")
    gains = bucket_gains(_counts(features, buckets), _counts(_features(wanted, longest, buckets), buckets))
    schema = T.StructType([texts.schema["id"], *[T.StructField(name, T.LongType())
                                                 for name in ("n_words", "n_features", "weight")]])
    chance = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    chance = (F.conv(F.substring(chance, 1, 8), 16, 10).cast("long") + F.lit(0.5)) / F.lit(4294967296.0)
    noise = F.floor(F.lit(-1000.0) * F.log(-F.log(chance)))
    scored = features.mapInArrow(_weigher(gains), schema).withColumn("score", (F.col("weight") + noise).cast("long"))
    return _ranked(store.save(scored, "scored"), least_words, percent)
