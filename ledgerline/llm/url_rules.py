"""Allow and block rules for URLs, looked up by hashed host and path prefixes.

A rule is a host followed by the beginning of a path, as in `example.org/es/`.
Each URL is expanded into every ending of its host joined with every beginning
of its path that is as long as some rule's; the expressions meet the rules on
a short hash prefix, and a full digest confirms each meeting. Of the rules
that fit, the longest decides; of equally long ones the one with the longer
host, then a block before an allow.

Defined results for odd input: a null URL, or one without `://`, has an empty
host and path and no rule; pages that share an id (null counts as one) and URL
are one page; a rule without a slash fits nothing; further columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.text import lower_ascii

HASH_DIGITS = 8  # hexadecimal digits of the digest that the join compares


def host_of(url: Column) -> Column:
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return lower_ascii(rest)


def path_of(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _digest(expression: Column) -> Column:
    return F.sha2(expression, 256)


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", id_column: str = "page_id",
               url_column: str = "url") -> DataFrame:
    """One row per page: `id`, `url`, `host`, `path`, the deciding `rule` (or null) and the `verdict`.

    `rules` has the columns rule and verdict (allow or block). `default` is
    the verdict of pages that no rule fits.
    """
    parts = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url")).distinct()
    parts = parts.withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
    slash = F.instr("rule", "/")
    known = (rules.where(slash > 0)
             .select("rule", F.col("verdict").alias("ruling"), (slash - 1).alias("host_length"),
                     (F.length("rule") - slash + 1).alias("path_length"), _digest(F.col("rule")).alias("digest"))
             .withColumn("short", F.substring("digest", 1, HASH_DIGITS)))
    lengths = sorted(row[0] for row in known.select("path_length").distinct().collect())  # at most the longest path

    labels = F.split("host", r"\.")
    hosts = F.transform(F.sequence(F.lit(1), F.size(labels)),
                        lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = F.filter(F.array(*[F.when(F.length("path") >= n, F.substring("path", 1, n)) for n in lengths])
                      .cast("array<string>"), lambda start: start.isNotNull())
    looked_up = (parts.where(F.col("host") != "").withColumn("ending", F.explode(hosts))
                 .withColumn("start", F.explode(starts))
                 .withColumn("wanted", _digest(F.concat("ending", "start")))
                 .select("id", "url", "wanted", F.substring("wanted", 1, HASH_DIGITS).alias("short")))
    rank = F.struct(F.length("rule"), "host_length", F.col("ruling") == "block", "rule")
    fitting = (looked_up.join(known, "short").where(F.col("wanted") == F.col("digest"))
               .groupBy("id", "url").agg(F.max_by(F.struct("rule", "ruling"), rank).alias("best"))
               .select(F.col("id").alias("fit_id"), F.col("url").alias("fit_url"), "best"))
    same = F.col("id").eqNullSafe(F.col("fit_id")) & (F.col("url") == F.col("fit_url"))
    return parts.join(fitting, same, "left").select(
        "id", "url", "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.ruling", F.lit(default)).alias("verdict"))
