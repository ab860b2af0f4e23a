"""Groups of near-identical texts by an exact Jaccard join on word shingles.

Two texts link when their shingle sets have a Jaccard similarity of at least
`percent` per cent. Under any fixed order of all shingles, two such sets
share one of the first few shingles of each (their prefixes). The join uses
two orders at once: texts meet on a common prefix shingle of the first order,
a meeting must also have enough shingles of the second order's prefixes in
common, and only pairs that pass both filters are compared in full. Both
orders put frequent shingles last, so that passages shared by many unrelated
texts seldom bring those together.

Two exact bounds spare most comparisons. The first shingle that two sets have
in common leaves at most what follows it in either set to share. And each set
has a small bitmap, in which every shingle flips one bit: two sets differ in at
least as many shingles as their bitmaps do in bits.

Texts with equal sets are one class, of which one member is compared. Links
are searched in two steps. First, each prefix shingle's texts are compared
with one of them, which joins groups of near copies without pairing their
members. Then only texts of different groups that still share a prefix
shingle are held against each other, inside a join that returns just the pairs
that pass both bounds, so no link between groups is lost.

Defined results for odd input: a null or empty text has no shingles and is a
group of its own; rows without an id are left out; rows with equal ids are one
document if their texts have equal sets; further columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.llm.components import connected_groups
from ledgerline.llm.selection import rows_named
from ledgerline.llm.shingles import mix, shingle_set
from ledgerline.llm.word_batches import parts_by_size
from ledgerline.sources.store import TableStore

FREQUENT = 20            # shingles in so many texts come last in both orders
MOST_FREQUENT = 2_000_000  # at most so many are told apart (16 MB); beyond, the bar rises with the corpus
COUNTED = 0.3            # share of the first order in which shingles are counted; prefixes lie within it

BITMAP_LONGS = 8         # 512 bits a text; tells apart near copies of up to some thousand shingles

TOGETHER = 16_000_000    # bytes of text handled at once

_LIMIT = np.uint64(int(COUNTED * 2**64))
_SECOND = np.uint64(0xD6E8FEB86659FD93)


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches, cut so that the memory of a worker follows the length of the texts."""
    return (part for batch in batches for part in parts_by_size(batch, "text", TOGETHER))


def _sets(batch: pa.RecordBatch, words: int) -> Iterator[np.ndarray]:
    for text in batch.column("text"):
        yield shingle_set(text.as_buffer().to_pybytes() if text.is_valid else None, words)


def _count_shingles(words: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            distinct = {s.tobytes(): s for s in (s[s < _LIMIT] for s in _sets(batch, words))}
            if distinct:
                shingles, texts = np.unique(np.concatenate(list(distinct.values())), return_counts=True)
                yield pa.record_batch({"shingle": shingles.view(np.int64), "texts": texts.astype(np.int64)})
    return count


def _frequent(texts: DataFrame, words: int) -> np.ndarray:
    """The frequent shingles, rarest first."""
    counts = (texts.mapInArrow(_count_shingles(words), "shingle long, texts long")
              .groupBy("shingle").agg(F.sum("texts").alias("texts")).where(F.col("texts") >= FREQUENT))
    rows = counts.orderBy(F.desc("texts"), "shingle").limit(MOST_FREQUENT).select("shingle").toPandas()
    return rows["shingle"].to_numpy(np.int64).view(np.uint64)[::-1]


def _prefix_length(size: int, percent: int) -> int:
    return size - (percent * size + 99) // 100 + 1


def _bitmap(shingles: np.ndarray) -> np.ndarray:
    """One bit per bucket of shingles, set if the text has an odd number of them."""
    bits = 64 * BITMAP_LONGS
    buckets = (shingles % np.uint64(bits)).astype(np.int64)
    return np.packbits((np.bincount(buckets, minlength=bits) & 1).astype(np.uint8)).view(np.int64)


def _mark(words: int, percent: int, frequent: np.ndarray):
    """Per text: its set's size, digest and bitmap, and its prefixes under both orders."""
    places = np.argsort(frequent)
    known = frequent[places]

    def prefixes(shingles: np.ndarray) -> list[np.ndarray]:
        rank = np.zeros(len(shingles), dtype=np.int64)
        if len(known):
            at = np.minimum(np.searchsorted(known, shingles), len(known) - 1)
            rank = np.where(known[at] == shingles, places[at] + 1, 0)
        length = _prefix_length(len(shingles), percent)
        return [shingles[np.lexsort((key, rank))[:length]] for key in (shingles, mix(shingles ^ _SECOND))]

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            sizes, high, low, bitmaps, first, second, seen = [], [], [], [], [], [], set()
            for shingles in _sets(batch, words):
                sizes.append(len(shingles))
                digest = [int(np.bitwise_xor.reduce(mix(shingles + np.uint64(salt)), initial=np.uint64(0)))
                          for salt in (1, 2)]
                high.append(digest[0])
                low.append(digest[1])
                new = len(shingles) > 0 and tuple(digest) not in seen  # a copy in the same batch adds nothing
                seen.add(tuple(digest))
                one, two = prefixes(shingles) if new else (shingles[:0], shingles[:0])
                bitmaps.append(_bitmap(shingles) if new else None)
                first.append(one.view(np.int64))
                second.append(two.view(np.int64))
            yield pa.record_batch({
                "id": batch.column("id"), "n_shingles": pa.array(sizes, pa.int64()),
                "high": np.array(high, np.uint64).view(np.int64), "low": np.array(low, np.uint64).view(np.int64),
                "bitmap": pa.array(bitmaps, pa.list_(pa.int64())),
                "first": pa.array(first, pa.list_(pa.int64())), "second": pa.array(second, pa.list_(pa.int64()))})
    return mark


def _whole_sets(words: int):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            yield pa.record_batch({"id": batch.column("id"), "shingles": pa.array(
                [s.view(np.int64) for s in _sets(batch, words)], pa.list_(pa.int64()))})
    return read


def _sizes_fit(a: Column, b: Column, percent: int) -> Column:
    return 100 * F.least(a, b) >= percent * F.greatest(a, b)


def _bitmaps_fit(a: str, b: str, percent: int) -> Column:
    """Whether sets (n_a, bitmap_a) and (n_b, bitmap_b) may differ in few enough shingles to link."""
    differing = sum((F.bit_count(F.col(f"bitmap_{a}")[n].bitwiseXOR(F.col(f"bitmap_{b}")[n]))
                     for n in range(BITMAP_LONGS)), F.lit(0))
    return (100 + percent) * differing <= (100 - percent) * (F.col(f"n_{a}") + F.col(f"n_{b}"))


def _rest_fits(a: str, b: str, percent: int) -> Column:
    """Whether sets whose first common shingle leaves rest_a and rest_b, itself included, may link."""
    return (100 + percent) * F.least(f"rest_{a}", f"rest_{b}") >= percent * (F.col(f"n_{a}") + F.col(f"n_{b}"))


class _Join:
    """The tables of one run and the comparison of candidate pairs."""

    def __init__(self, texts: DataFrame, store: TableStore, words: int, percent: int):
        self.texts, self.store, self.words, self.percent = texts, store, words, percent
        self.id_type = texts.schema["id"].dataType

    def marks(self) -> DataFrame:
        frequent = _frequent(self.texts, self.words)
        schema = T.StructType([T.StructField("id", self.id_type), T.StructField("n_shingles", T.LongType()),
                               T.StructField("high", T.LongType()), T.StructField("low", T.LongType()),
                               T.StructField("bitmap", T.ArrayType(T.LongType())),
                               T.StructField("first", T.ArrayType(T.LongType())),
                               T.StructField("second", T.ArrayType(T.LongType()))])
        return self.store.save(self.texts.mapInArrow(_mark(self.words, self.percent, frequent), schema), "marks")

    def links(self, pairs: DataFrame, second: DataFrame, name: str) -> DataFrame:
        """The pairs (a, b) that link, out of candidates that met on the first order."""
        one = second.toDF("a", "n_a", "second_a", "bitmap_a")
        two = second.toDF("b", "n_b", "second_b", "bitmap_b")
        # Whichever prefix ends first in the order, its shingles that both sets hold are in both prefixes.
        # So the sets have no more in common than the prefixes have, and all that follows one of them.
        most = F.size(F.array_intersect("second_a", "second_b")) + F.greatest(
            F.col("n_a") - F.size("second_a"), F.col("n_b") - F.size("second_b"))
        enough = (100 + self.percent) * most >= self.percent * (F.col("n_a") + F.col("n_b"))
        pairs = self.store.save(pairs.distinct().join(one, "a").join(two, "b")
                                .where(_bitmaps_fit("a", "b", self.percent) & enough).select("a", "b"),
                                f"{name}-pairs")
        named = self.store.save(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), f"{name}-ids")
        schema = T.StructType([T.StructField("id", self.id_type), T.StructField("shingles", T.ArrayType(T.LongType()))])
        sets = self.store.save(rows_named(self.texts, named, "id").mapInArrow(_whole_sets(self.words), schema)
                               .dropDuplicates(["id"]), f"{name}-sets")
        common = F.size(F.array_intersect("set_a", "set_b"))
        union = F.size("set_a") + F.size("set_b") - common
        return self.store.save(
            pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("set_a")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("set_b")), "b")
            .where(100 * common >= self.percent * union).select("a", "b"), f"{name}-links")


def similar_groups(documents: DataFrame, words: int = 5, percent: int = 80, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """One row per document: `id`, `n_shingles` and `group`, the smallest id that it reaches by links."""
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).where("id is not null")
    store = TableStore.fresh(documents.sparkSession, "similar-texts")
    join = _Join(texts, store, words, percent)
    marks = join.marks()

    classes = marks.where("n_shingles > 0").groupBy("high", "low", "n_shingles").agg(F.min("id").alias("leader"))
    classes = store.save(classes, "classes")  # as a table of its own, so that Spark can split the join at a large class
    members = store.save(marks.select("id", "n_shingles", "high", "low")
                         .join(classes, ["high", "low", "n_shingles"], "left")
                         .select("id", "n_shingles", F.coalesce("leader", "id").alias("leader")).distinct(), "members")

    # prefix shingles that at least two classes share
    met = marks.select("id", F.posexplode("first").alias("place", "shingle"))
    several = met.groupBy("shingle").agg(F.min("id").alias("least"), F.max("id").alias("most")).where("least < most")
    met = (met.join(several.select("shingle"), "shingle").join(members, "id")
           .select("shingle", F.col("leader").alias("id"), "n_shingles", (F.col("n_shingles") - F.col("place")).alias("rest"))
           .distinct())
    met = store.save(met, "met")
    second = (marks.where(F.size("second") > 0).select("id", "n_shingles", "second", "bitmap")
              .join(members.select("id", "leader"), "id")
              .groupBy("leader").agg(F.max("n_shingles").alias("n_shingles"), F.max("second").alias("second"),
                                     F.max("bitmap").alias("bitmap"))
              .withColumnRenamed("leader", "id"))
    second = store.save(rows_named(second, store.save(met.select("id").distinct(), "met-ids"), "id"), "second")

    # one text of each shingle against its others
    centres = met.groupBy("shingle").agg(F.min(F.struct("id", "n_shingles", "rest")).alias("centre"))
    stars = (met.toDF("shingle", "b", "n_b", "rest_b").join(centres.select(
                 "shingle", F.col("centre.id").alias("a"), F.col("centre.n_shingles").alias("n_a"),
                 F.col("centre.rest").alias("rest_a")), "shingle")
             .where((F.col("a") < F.col("b")) & _sizes_fit(F.col("n_a"), F.col("n_b"), percent)
                    & _rest_fits("a", "b", percent)).select("a", "b"))
    links = join.links(stars, second, "star")
    groups = connected_groups(links, store, "star-groups")

    # texts of different groups that still share a shingle
    placed = (met.join(groups.withColumnRenamed("node", "id"), "id", "left")
              .withColumn("group", F.coalesce("group", "id")))
    spread = placed.groupBy("shingle").agg(F.min("group").alias("least"), F.max("group").alias("most"))
    placed = store.save(placed.join(spread.where("least < most").select("shingle"), "shingle")
                        .join(second.select("id", "bitmap"), "id")
                        .select("shingle", "id", "group", "n_shingles", "rest", "bitmap"), "placed")
    left, right = (placed.toDF("shingle", *[f"{name}_{side}" for name in ("id", "group", "n", "rest", "bitmap")])
                   for side in ("x", "y"))
    across = (left.join(right, "shingle")
              .where((F.col("group_x") < F.col("group_y")) & _sizes_fit(F.col("n_x"), F.col("n_y"), percent)
                     & _rest_fits("x", "y", percent) & _bitmaps_fit("x", "y", percent))
              .select(F.least("id_x", "id_y").alias("a"), F.greatest("id_x", "id_y").alias("b")))
    more = join.links(across, second, "across")
    groups = connected_groups(links.unionByName(more), store, "groups")
    return (members.join(groups.withColumnRenamed("node", "leader"), "leader", "left")
            .select("id", "n_shingles", F.coalesce("group", "leader").alias("group")))
