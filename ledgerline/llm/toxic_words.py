"""Toxic texts, told by their worst word.

Two Kneser-Ney models say how likely a word is in toxic and in trusted texts.
As in the lowest order of such a model, a word counts once for each text that
holds it, however often that text repeats it. A word's score is the log ratio
of the two, and a text is as toxic as its highest scoring word: one insult is
enough, however long the text around it is.

Defined results for odd input: a null or empty text scores as a text of unknown
words; without toxic or trusted texts no text has a score.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.text import words
from ledgerline.sources.store import TableStore


def _different_words(texts: DataFrame, *columns: str | Column) -> DataFrame:
    return texts.select(*columns, F.explode(F.array_distinct(words(F.col("text")))).alias("word"))


def _log_probability(counts: DataFrame, side: str) -> tuple[Column, float] | None:
    """Log probability of a word by its count in column `side`, and that of a word never seen."""
    n = F.col(side)
    row = counts.agg(F.sum(n), F.count("*"), *[F.count_if(n == times) for times in (1, 2, 3, 4)], F.count_if(n > 2)).first()
    total, known, *of, many = row
    if not total:
        return None
    base = of[0] / max(of[0] + 2 * of[1], 1)
    discounts = [min(max(k - (k + 1) * base * of[k] / max(of[k - 1], 1), 0.0), float(k)) for k in (1, 2, 3)]
    left = sum(discount * times for discount, times in zip(discounts, (of[0], of[1], many))) / (known + 1)
    discount = F.when(n == 0, 0.0).when(n == 1, discounts[0]).when(n == 2, discounts[1]).otherwise(discounts[2])
    return F.log((n - discount + left) / total), math.log(left / total)


def word_scores(toxic: DataFrame, trusted: DataFrame, store: TableStore) -> tuple[DataFrame, float] | None:
    """The `word`s that score higher than an unknown word, with their `score`, and the score of an unknown word."""
    sides = [_different_words(texts, F.lit(toxic_side).alias("is_toxic")) for texts, toxic_side in ((toxic, True), (trusted, False))]
    counts = store.save(sides[0].unionByName(sides[1]).groupBy("word").agg(
        F.count_if("is_toxic").alias("toxic"), F.count_if(~F.col("is_toxic")).alias("trusted")), "word-counts")
    in_toxic, in_trusted = _log_probability(counts, "toxic"), _log_probability(counts, "trusted")
    if in_toxic is None or in_trusted is None:
        return None
    unknown = in_toxic[1] - in_trusted[1]
    scores = counts.select("word", (in_toxic[0] - in_trusted[0]).alias("score")).where(F.col("score") > unknown)
    return store.save(scores, "word-scores"), unknown


def worst_words(texts: DataFrame, scores: DataFrame) -> DataFrame:
    """`id`, `text_hash` and `toxicity` of the texts that hold a word of `scores`."""
    return (_different_words(texts, "id", F.xxhash64("text").alias("text_hash")).join(scores, "word")
            .groupBy("id", "text_hash").agg(F.max("score").alias("toxicity")))


def toxicity_limit(judged: DataFrame) -> float:
    """The toxicity that parts labelled texts (`toxicity`, `is_toxic`) with the fewest errors.

    Infinite if one of the two kinds is missing.
    """
    steps = judged.groupBy(F.round("toxicity", 2).alias("step")).agg(
        F.count_if("is_toxic").alias("toxic"), F.count_if(~F.col("is_toxic")).alias("trusted")).orderBy("step")
    rows = steps.collect()  # scores are logs, so there are a few thousand steps at most
    if not sum(row["toxic"] for row in rows) or not sum(row["trusted"] for row in rows):
        return math.inf
    errors = fewest = sum(row["toxic"] for row in rows)  # all texts kept
    limit = math.inf
    for at in reversed(range(len(rows))):
        errors += rows[at]["trusted"] - rows[at]["toxic"]
        if errors < fewest:
            fewest, limit = errors, (rows[at]["step"] + rows[max(at - 1, 0)]["step"]) / 2  # halfway to the next text
    return limit
