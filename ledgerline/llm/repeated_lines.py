"""Passages repeated across documents, removed line by line.

Texts are cut into units, at line ends and, in longer lines, at sentence ends.
Units equal after lower-casing and joining white space share a 128-bit digest.
Of each digest the occurrence with the smallest (id, start) stays; all later
ones are listed for removal with their offsets in the original text. A short
sentence inside a line says little by itself, so it counts as repeated together
with what stands before it or with what follows it.

Defined results for odd input: a null or empty text has no units; rows without
an id are left out; rows with equal ids and texts are one document; further
columns are ignored.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.sources.store import TableStore

_LINE = re.compile(r"[^\n]+")
_SENTENCE = re.compile(r"[^\n.!?]+[.!?]*")


def units_of(text: str, least_words: int) -> Iterator[tuple[int, int, int, int, str]]:
    """Number, words, start, end and normalised wording of every unit of a text.

    A line of fewer than `least_words` words is one unit. A sentence of fewer
    words inside a longer line comes twice, worded with as many units before it
    and after it as it takes; on a side where the text ends too soon it is left
    out, and if that holds for both, it is worded with the whole text.
    """
    found = []  # start, end, words and whether the unit needs its neighbours
    for line in _LINE.finditer(text):
        words = line[0].lower().split()
        if len(words) >= least_words:
            for unit in _SENTENCE.finditer(text, line.start(), line.end()):
                if words := unit[0].lower().split():
                    found.append((unit.start(), unit.end(), words, len(words) < least_words))
        elif words:
            found.append((line.start(), line.end(), words, False))
    for at, (start, end, words, short) in enumerate(found):
        if not short:
            yield at, len(words), start, end, " ".join(words)
            continue
        alone = True
        for step in (-1, 1):
            size, other = len(words), at
            while size < least_words and 0 <= other + step < len(found):
                other += step
                size += len(found[other][2])
            if size >= least_words:
                alone = False
                around = found[min(at, other):max(at, other) + 1]
                yield at, len(words), start, end, f"{other - at} {len(words)} " + " ".join(word for unit in around for word in unit[2])
        if alone:
            yield at, len(words), start, end, f"{at} of {len(found)} " + " ".join(word for unit in found for word in unit[2])


def _units(least_words: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            of, places, sizes, starts, ends, digests = [], [], [], [], [], []
            for number, text in enumerate(batch.column("text")):
                for place, size, start, end, wording in units_of(text.as_py() or "", least_words):
                    of.append(number)
                    places.append(place)
                    sizes.append(size)
                    starts.append(start)
                    ends.append(end)
                    digests.append(hashlib.blake2b(wording.encode("utf-8", "replace"), digest_size=16).digest())
            halves = np.frombuffer(b"".join(digests), dtype=np.int64).reshape(-1, 2)
            yield pa.record_batch({"id": batch.column("id").take(pa.array(of, pa.int64())),
                                   "place": pa.array(places, pa.int32()), "words": pa.array(sizes, pa.int32()),
                                   "start": pa.array(starts, pa.int32()), "end": pa.array(ends, pa.int32()),
                                   "high": halves[:, 0].copy(), "low": halves[:, 1].copy()})
    return cut


def _in_long_runs(units: DataFrame, least_run: int) -> DataFrame:
    """The repeated units that stand in a row of at least `least_run` words."""
    in_order = Window.partitionBy("id").orderBy("place", "start")
    runs = units.withColumn("run", F.col("place") - F.row_number().over(in_order))
    return runs.withColumn("run_words", F.sum("words").over(Window.partitionBy("id", "run"))).where(F.col("run_words") >= least_run)


def repeated_spans(documents: DataFrame, least_words: int = 8, least_run: int = 1, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """Per document: `id` and `spans`, the (start, end) of the units to remove, in code points.

    Repeated units stay if fewer than `least_run` words of them stand in a row.
    """
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).where("id is not null")
    schema = T.StructType([texts.schema["id"], *[T.StructField(name, T.IntegerType()) for name in ("place", "words", "start", "end")],
                           T.StructField("high", T.LongType()), T.StructField("low", T.LongType())])
    store = TableStore.fresh(documents.sparkSession, "repeated-lines")
    units = store.save(texts.mapInArrow(_units(least_words), schema), "units")
    place = F.struct("id", "start")
    first = (units.groupBy("high", "low").agg(F.min(place).alias("first"), F.max(place).alias("last"))
             .where("first < last").select("high", "low", "first"))
    first = store.save(first, "first")  # as a table of its own, so that Spark can split the join at a frequent unit
    later = units.join(first, ["high", "low"]).where(place > F.col("first")).select("id", "place", "words", "start", "end").distinct()
    later = _in_long_runs(later, least_run) if least_run > 1 else later
    spans = later.groupBy(F.col("id").alias("span_id")).agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    ids = texts.select("id").distinct()
    return ids.join(spans, ids["id"] == spans["span_id"], "left").select(
        "id", F.coalesce("spans", F.array().cast("array<struct<start:int,end:int>>")).alias("spans"))
