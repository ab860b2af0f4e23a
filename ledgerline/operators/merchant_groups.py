"""Grouping of descriptions that name one merchant in different ways.

A bank memo wraps the merchant's name in a reference number, a branch or town, and
words such as ONLINE, and sometimes misspells it. The wording without its
references is the unit here; each is given the merchant that it names:

1. Towns and words such as ONLINE follow many names, and a merchant's name is
   followed by many of them. So a name ends before a word that follows at least
   `least_names` different beginnings, if the beginning before it is itself
   followed by at least `least_endings` such words. THE in THE GAP doesn't end a
   name, because GAP follows hardly anything else.
2. A name one letter away from another that at least `times_rarer` times as many
   lines hold is taken for a misspelling of it, also if a town follows.

Both use counts over all wordings. Beginnings have at most `LONGEST_NAME` words;
a longer name that no such word ends stays as it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.text import normalize_description
from ledgerline.sources.store import TableStore

LONGEST_NAME = 5
SHORTEST_MISSPELT = 5  # letters; shorter names one letter apart are often different merchants
LONG_NAME = 64  # letters; longer names are compared by their ends first
_REFERENCE = r"(\b(REF|NO|ID|NR)\b[ .:]*)?[#*]*\b[\p{L}]*[0-9][\p{L}0-9]*\b"
_SIGNS = r"[^\p{L}\p{M}'&]+"


def wording_of(description: Column) -> Column:
    """Upper-case words of a description without numbers, references and punctuation; null if none is left."""
    plain = F.regexp_replace(normalize_description(description), _REFERENCE, " ")
    return F.nullif(F.trim(F.regexp_replace(plain, _SIGNS, " ")), F.lit(""))


def _ended_names(wordings: DataFrame, least_names: int) -> DataFrame:
    """Each `beginning` of a wording that a word follows which also follows many others, and its `size` in words."""
    words = F.split("wording", " ")
    size = F.least(F.size(words) - 1, F.lit(LONGEST_NAME))
    beginnings = wordings.select("wording", "lines", words.alias("words"), F.explode(
        F.when(size > 0, F.sequence(F.lit(1), size))).alias("size")).select(
        "wording", "lines", "size", F.array_join(F.slice("words", 1, F.col("size")), " ").alias("beginning"),
        F.get("words", F.col("size")).alias("next"))
    endings = (beginnings.select("beginning", "next").distinct().groupBy("next").agg(F.count("*").alias("names"))
               .where(F.col("names") >= least_names).select("next"))
    return beginnings.join(endings, "next")


def _named(wordings: DataFrame, ended: DataFrame, least_endings: int) -> DataFrame:
    """Add `name`: the shortest beginning that many such words follow, else the whole wording."""
    names = (ended.select("beginning", "next").distinct().groupBy("beginning").agg(F.count("*").alias("endings"))
             .where(F.col("endings") >= least_endings).select("beginning"))
    cuts = ended.join(names, "beginning").groupBy("wording").agg(F.min_by("beginning", "size").alias("name"))
    return wordings.join(cuts, "wording", "left").withColumn("name", F.coalesce("name", "wording"))


def _forms(names: DataFrame) -> DataFrame:
    """Each name by its forms; names one letter apart have a form in common.

    The forms are the name in full and with each one of its letters left out.
    Those of a long name would take its length squared. It has two others, its
    first and its last letters, of which one letter can change only one.
    """
    size, half = F.char_length("name"), LONG_NAME // 2
    shortened = F.transform(F.sequence(F.lit(1), size), lambda at: F.concat(
        F.substring("name", F.lit(1), at - 1), F.substring("name", at + 1, size)))
    ends = F.array(F.substring("name", 1, half), F.substring("name", -half, half))
    none = F.array().cast("array<string>")
    forms = F.concat(F.when(size <= LONG_NAME, F.concat(F.array("name"), shortened)).otherwise(none),
                     F.when(size >= LONG_NAME, ends).otherwise(none))
    return names.where(size >= SHORTEST_MISSPELT).select("name", "lines", F.explode_outer(F.array_distinct(forms)).alias("form"))


def _corrections(spellings: DataFrame, names: DataFrame, times_rarer: int) -> DataFrame:
    """`name` and `merchant` for each of the spellings that is one letter away from a usual name.

    Two such names share a form, so they meet in a join.
    The planner judges the forms by the size of the stored names, many times
    less than theirs, so the hint keeps it from broadcasting them.
    """
    usual = _forms(names).select("form", F.col("name").alias("usual"), F.col("lines").alias("usual_lines")).hint("merge")
    near = (_forms(spellings).join(usual, "form")
            .where((F.col("usual_lines") >= times_rarer * F.col("lines")) & (F.levenshtein("name", "usual", 1) == 1))
            .groupBy("name").agg(F.max_by("usual", F.struct("usual_lines", "usual")).alias("merchant")))
    misspelt = near.select(F.col("name").alias("merchant"))
    return near.join(misspelt, "merchant", "left_anti")  # a name that is itself misspelt corrects no other


def group_merchants(lines: DataFrame, store: TableStore, least_names: int = 8, least_endings: int = 3,
                    times_rarer: int = 20) -> DataFrame:
    """`wording`, the `merchant` it names and the number of `lines` that have it.

    `lines` has a column `description`. Join a line's `wording_of` with the
    result to find its merchant. Descriptions without any word are left out.
    """
    wordings = lines.select(wording_of(F.col("description")).alias("wording")).where("wording is not null")
    wordings = store.save(wordings.groupBy("wording").agg(F.count("*").alias("lines")), "wordings")
    ended = store.save(_ended_names(wordings, least_names), "ended_names")
    named = store.save(_named(wordings, ended, least_endings), "names")
    whole = named.select("wording", "lines", F.lit(LONGEST_NAME + 1).alias("size"), "name")
    # A misspelt name is too rare to show where it ends, so each of its possible ends is tried.
    unended = named.where("name = wording").select("wording")
    tried = whole.unionByName(ended.join(unended, "wording", "left_semi")
                              .select("wording", "lines", "size", F.col("beginning").alias("name")))

    def totals(rows: DataFrame) -> DataFrame:
        return rows.groupBy("name").agg(F.sum("lines").alias("lines"))

    corrections = store.save(_corrections(totals(tried), totals(whole), times_rarer), "corrections")
    corrected = tried.join(corrections, "name").groupBy("wording").agg(F.min_by("merchant", "size").alias("merchant"))
    return named.join(corrected, "wording", "left").select("wording", F.coalesce("merchant", "name").alias("merchant"), "lines")
