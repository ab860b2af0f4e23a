"""Places of pattern matches in whole texts, as column expressions.

Spans count code points from 0 and exclude their end. They are worked out from
the lengths of the matches and of the pieces between them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPAN_FIELDS = "kind string, start int, end int"
SPAN = "struct<kind:string,start:int,end:int>"
MATCHES = "array<struct<start:int,end:int,found:string>>"
BLOCK = 256  # matches whose places are summed up one by one; arrays are copied at each step, so blocks keep the work small


def _laid_out(steps: Column) -> Column:
    """Where the matches of some steps (gap, size, found) stand if the first gap begins at 0, and where the last step ends."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast(MATCHES).alias("out"))
    return F.aggregate(steps, start, lambda so_far, step: F.struct(
        (so_far["at"] + step["gap"] + step["size"]).alias("at"),
        F.when(step["found"].isNull(), so_far["out"]).otherwise(F.concat(so_far["out"], F.array(F.struct(
            (so_far["at"] + step["gap"]).alias("start"), (so_far["at"] + step["gap"] + step["size"]).alias("end"),
            step["found"].alias("found"))))).alias("out")))


def add_matches(frame: DataFrame, name: str, text: str, pattern: str) -> DataFrame:
    """Add `name`: array of (start, end, found) of the leftmost non-overlapping matches in column `text`.

    `pattern` must not match the empty string and have no group 0 alternatives that do.
    """
    matched = F.col(text).rlike(pattern)
    frame = frame.withColumn(f"{name}_found", F.when(matched, F.regexp_extract_all(text, F.lit(pattern), F.lit(0))))
    frame = frame.withColumn(f"{name}_gaps", F.when(F.col(f"{name}_found").isNotNull(),
                                                    F.split(F.col(text), pattern)))
    steps = F.zip_with(f"{name}_gaps", f"{name}_found", lambda gap, found: F.struct(
        F.char_length(gap).alias("gap"), F.coalesce(F.char_length(found), F.lit(0)).alias("size"), found.alias("found")))
    frame = frame.withColumn(f"{name}_steps", steps)
    # Each block of steps is laid end to end from 0, then moved to where the blocks before it end.
    firsts = F.when(F.size(f"{name}_steps") > 0, F.sequence(F.lit(1), F.size(f"{name}_steps"), F.lit(BLOCK)))
    frame = frame.withColumn(f"{name}_blocks", F.transform(firsts, lambda first: _laid_out(
        F.slice(F.col(f"{name}_steps"), first, F.lit(BLOCK)))))
    begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("out"))
    begins = F.aggregate(f"{name}_blocks", begin, lambda so_far, block: F.struct(
        (so_far["at"] + block["at"]).alias("at"), F.concat(so_far["out"], F.array(so_far["at"])).alias("out")))["out"]
    moved = F.flatten(F.zip_with(f"{name}_blocks", begins, lambda block, at: F.transform(block["out"], lambda m: F.struct(
        (m["start"] + at).alias("start"), (m["end"] + at).alias("end"), m["found"].alias("found")))))
    return (frame.withColumn(name, F.coalesce(moved, F.array().cast(MATCHES)))
            .drop(f"{name}_found", f"{name}_gaps", f"{name}_steps", f"{name}_blocks"))


def as_text(spans: Column) -> Column:
    """Spans written as kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def covered(text: Column, spans: Column, label: str) -> Column:
    """The text with every span, or run of overlapping spans, replaced by `label`; spans are sorted by start."""
    def cover(so_far: Column, span: Column) -> Column:
        new = span["start"] >= so_far["at"]
        before = F.substring(text, so_far["at"] + 1, span["start"] - so_far["at"])
        return F.struct(F.greatest(so_far["at"], span["end"]).alias("at"),
                        F.when(new, F.concat(so_far["out"], before, F.lit(label))).otherwise(so_far["out"]).alias("out"))

    return F.aggregate(spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), cover, lambda done: F.concat(
        done["out"], F.substring(text, done["at"] + 1, F.char_length(text))))
