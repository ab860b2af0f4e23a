"""First-match keyword lookup as a join, for keyword tables of any size.

A text can only hold a keyword if it holds every piece of it. So each keyword
is filed under one of its pieces, the one that the fewest keywords hold, and
each distinct text looks up its own pieces. What meets is compared in full, and
the first keyword in matching order wins. A piece is as long as the largest of
`PIECES` that fits into the keyword: long enough to tell most keywords apart,
while a text has few lengths to look up.

Most pieces of a text belong to no keyword. They are dropped before any text is
shuffled, by a broadcast table of the pieces' hashes, which has at most `SLOTS`
rows. Neither the keywords nor the texts pass through the driver.

A text or keyword of thousands of characters has about as many pieces. So the
pieces carry a hash of the text or keyword, never its characters, which are
joined again where they are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PIECES = (16, 8, 4, 2, 1, 0)
SLOTS = 1 << 21


def _pieces(text: str, length: Column) -> Column:
    """The distinct runs of `length` characters of a text column, found in one pass over it."""
    run = F.concat(F.lit("(?s)(?=(.{"), length.cast("string"), F.lit("}))"))
    return F.array_distinct(F.regexp_extract_all(F.col(text), run, F.lit(1)))


def _filed(keywords: DataFrame) -> DataFrame:
    """Each keyword with the piece that the fewest keywords hold.

    The pieces take many times the room that the planner expects of them, so
    the hints keep it from broadcasting them.
    """
    keywords = keywords.withColumn("digest", F.unhex(F.sha2("keyword", 256)))
    pieces = keywords.select("digest", F.explode_outer(_pieces("keyword", F.col("length"))).alias("piece"))
    holders = pieces.groupBy("piece").agg(F.count("*").alias("holders"))
    rarest = (pieces.hint("merge").join(holders, "piece").groupBy("digest")
              .agg(F.min(F.struct("holders", "piece")).alias("rarest")))
    return keywords.hint("merge").join(rarest.select("digest", F.col("rarest.piece").alias("piece")), "digest").drop("digest")


def _slot(piece: str) -> Column:
    return F.pmod(F.xxhash64(piece), F.lit(SLOTS))


def first_keywords(texts: DataFrame, entries: DataFrame) -> DataFrame:
    """`text` and `entry`, the first entry whose keyword occurs in it, for the distinct `text`s that hold one.

    `entries` has an upper-cased `keyword`, a sortable `place` in the matching
    order, and the `entry` to return. An empty keyword occurs in every text.
    """
    length = F.coalesce(*[F.when(F.char_length("keyword") >= n, F.lit(n)) for n in PIECES]).alias("length")
    known = entries.where("keyword is not null")
    lengths = [row["length"] for row in known.select(length).distinct().collect()]  # at most one for each of PIECES
    filed = _filed(known.groupBy("keyword").agg(F.min("place").alias("place"), F.min_by("entry", "place").alias("entry"))
                   .select("*", length)).drop("length")
    pieces = F.concat(F.array().cast("array<string>"), *[_pieces("text", F.lit(n)) for n in lengths])
    # A plain explode would also filter on the pieces, for every line instead of every distinct text.
    texts = texts.where("text is not null").distinct().withColumn("hash", F.xxhash64("text"))
    looked_up = texts.select("hash", F.explode_outer(pieces).alias("piece"))
    slots = filed.select(_slot("piece").alias("slot")).distinct()
    met = (looked_up.join(F.broadcast(slots), _slot("piece") == F.col("slot"), "left_semi")
           .join(filed.hint("merge"), "piece").drop("piece"))
    # Texts that share a hash meet each other's keywords too; the comparison in full tells them apart.
    return (texts.hint("merge").join(met, "hash").where(F.col("text").contains(F.col("keyword")))
            .groupBy("hash", "text").agg(F.min_by("entry", "place").alias("entry")).drop("hash"))


def with_first_keyword(lines: DataFrame, text_column: str, entries: DataFrame, name: str) -> DataFrame:
    """The lines with the first entry whose keyword occurs in their text, or null, as column `name`."""
    found = first_keywords(lines.select(F.col(text_column).alias("text")), entries)
    found = found.select(F.col("text").alias("_found_text"), F.col("entry").alias(name))
    return lines.join(found, F.col(text_column) == F.col("_found_text"), "left").drop("_found_text")
