"""Licence notices in documents, through a positional index of rare words.

The words of all notice templates are looked up in every text and kept with
their positions. Their document frequencies give each template's key phrase an
anchor, its rarest word. Only texts that hold an anchor go on: their positions
are lined up with the templates, a place counts where every word of the key
phrase stands at its due distance, and its score is the share of the
template's word weight found around it.

Defined results for odd input: a null or empty text has no words and no
places; rows with equal ids (null counts as an id) are one document with the
places of all; further columns are ignored.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.text import words
from ledgerline.sources.store import TableStore


@dataclass(frozen=True)
class Notice:
    """A template: its label, its wording and the phrase in it that must stand there whole."""

    label: str
    wording: str
    key_phrase: str


#: The phrases that settle a label by themselves.
BASE_NOTICES = (
    Notice("cc-by", "cc by", "cc by"),
    Notice("gpl", "general public license", "general public license"),
    Notice("reserved", "all rights reserved", "all rights reserved"),
)
#: Common notices of source files and web pages.
COMMON_NOTICES = (
    Notice("apache", "licensed under the apache license version 2 0", "apache license"),
    Notice("mit", "released under the mit license", "mit license"),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy", "hereby granted free of charge"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
           "redistribution and use in source"),
    Notice("mpl", "subject to the terms of the mozilla public license", "mozilla public license"),
    Notice("lgpl", "gnu lesser general public license", "lesser general public license"),
    Notice("agpl", "gnu affero general public license", "affero general public license"),
    Notice("cc-by-sa", "creative commons attribution sharealike", "attribution sharealike"),
    Notice("cc0", "creative commons zero public domain dedication", "public domain dedication"),
)


def _postings(notices: tuple[Notice, ...]) -> list[tuple[str, int, int, bool]]:
    """(word, notice number, distance from the key phrase's start, whether it is in the key phrase)."""
    rows = []
    for number, notice in enumerate(notices):
        wording, key = notice.wording.split(), notice.key_phrase.split()
        start = next((i for i in range(len(wording)) if wording[i:i + len(key)] == key), None)
        if start is None:
            raise ValueError(f"the key phrase {notice.key_phrase!r} is not in its wording")
        rows += [(word, number, place - start, 0 <= place - start < len(key)) for place, word in enumerate(wording)]
    return rows


def licence_places(documents: DataFrame, notices: tuple[Notice, ...] = BASE_NOTICES + COMMON_NOTICES,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document: `id`, `n_words` and `places`, an array of (start, notice, label, score).

    `start` is the word position (from 0) of the key phrase, `notice` the
    number of the template in `notices`, `score` its share of word weight.
    """
    spark = documents.sparkSession
    store = TableStore.fresh(spark, "licence-places")
    postings = _postings(notices)
    vocabulary = sorted({word for word, *_ in postings})
    numbered = F.transform("words", lambda word, place: F.struct(place.alias("place"), word.alias("word")))
    known = F.filter(numbered, lambda at: at["word"].isin(vocabulary))
    texts = documents.select(F.col(id_column).alias("id"), words(F.col(text_column)).alias("words"))
    index = store.save(texts.select("id", F.size("words").cast("long").alias("n_words"), known.alias("known")), "index")

    total = max(index.count(), 1)
    frequency = {row["word"]: row["count"] for row in  # one row for each word of the templates
                 index.select(F.explode(F.array_distinct("known.word")).alias("word")).groupBy("word").count().collect()}
    weight = {word: math.log((total + 1) / (frequency.get(word, 0) + 0.5)) for word in vocabulary}
    anchors = sorted({max(notice.key_phrase.split(), key=lambda word: (weight[word], word)) for notice in notices})
    sums = [sum(weight[word] for word, at, *_ in postings if at == number) for number in range(len(notices))]
    # a constant table of the templates' words
    lookup = F.broadcast(spark.createDataFrame(
        [(word, number, notices[number].label, distance, weight[word] / sums[number], int(in_key),
          len(notices[number].key_phrase.split())) for word, number, distance, in_key in postings],
        "word string, notice int, label string, distance int, share double, in_key int, key_words int"))

    rare = F.array(*[F.lit(word) for word in anchors])
    met = (index.where(F.arrays_overlap("known.word", rare)).select("id", F.explode("known").alias("at"))
           .select("id", "at.place", "at.word").distinct().join(lookup, "word"))
    lined_up = (met.groupBy("id", "notice", "label", "key_words", (F.col("place") - F.col("distance")).alias("start"))
                .agg(F.sum("in_key").alias("in_key"), F.sum("share").alias("score"))
                .where("in_key = key_words"))
    places = lined_up.groupBy(F.col("id").alias("place_id")).agg(F.sort_array(F.collect_list(F.struct(
        F.col("start").cast("long").alias("start"), "notice", "label",
        F.least("score", F.lit(1.0)).alias("score")))).alias("places"))
    counted = index.groupBy("id").agg(F.max("n_words").alias("n_words"))
    none = F.array().cast("array<struct<start:long,notice:int,label:string,score:double>>")
    return (counted.join(places, F.col("id").eqNullSafe(F.col("place_id")), "left")
            .select("id", "n_words", F.coalesce("places", none).alias("places")))
