"""Keyword lookup by join: the same first match as the compiled lookup, for tables of any size."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import config, rules, second_tier
from ledgerline.operators.keyword_join import first_keywords
from ledgerline.plans.books import BookRun


def _rows(df):
    return sorted(map(str, df.collect()))


@pytest.mark.parametrize("which", ["small", "odd"])
def test_joined_lookup_gives_the_rows_of_the_compiled_one(spark, small_dir, odd_dir, which):
    tables = small_dir if which == "small" else odd_dir
    compiled, joined = (BookRun.open(spark, tables, "lookup", lookup=way) for way in (config.COMPILED, config.JOINED))
    assert _rows(joined.categorized) == _rows(compiled.categorized)
    assert _rows(joined.resolved) == _rows(compiled.resolved)
    matched = [second_tier.match_merchants(run.pending, run.merchants) for run in (joined, compiled)]
    assert _rows(matched[0]) == _rows(matched[1])
    counts = [rules.rule_hit_counts(run.categorized, run.keywords) for run in (joined, compiled)]
    assert _rows(counts[0]) == _rows(counts[1])


@pytest.mark.parametrize("with_empty", [False, True])
def test_first_keywords_agree_with_trying_each(spark, with_empty):
    rng = random.Random(1)
    words = ["".join(rng.choice("ABÉ ") for _ in range(rng.randint(1, 9))) for _ in range(300)]
    keywords = [(word, rng.randint(1, 100), i) for i, word in enumerate(words)]
    keywords += [(None, 0, -1)] + [("", 50, -2)] * with_empty
    texts = ["".join(rng.choice("ABÉ XY") for _ in range(rng.randint(0, 40))) for _ in range(300)] + ["A" * 5000, "", None]
    entries = spark.createDataFrame(keywords, "keyword string, a int, b int").select(
        "keyword", F.struct("a", "b").alias("place"), F.col("b").alias("entry"))
    found = first_keywords(spark.createDataFrame([(t,) for t in texts], "text string"), entries)
    expected = {}
    for text in texts:
        hits = [(a, b) for word, a, b in keywords if text is not None and word is not None and word in text]
        if hits:
            expected[text] = min(hits)[1]
    assert {r["text"]: r["entry"] for r in found.collect()} == expected


def test_pieces_are_not_broadcast(spark, scratch_dir):
    spark.createDataFrame([("CORNER BAKERY", 1), ("ACORN", 2)], "keyword string, place int").write.parquet(f"{scratch_dir}/keywords")
    entries = spark.read.parquet(f"{scratch_dir}/keywords").withColumn("entry", F.col("place"))
    plan = first_keywords(entries.select(F.col("keyword").alias("text")), entries)._jdf.queryExecution().sparkPlan().toString()
    assert "SortMergeJoin [piece" in plan and "BroadcastHashJoin [piece" not in plan and "BroadcastHashJoin [keyword" not in plan


def test_long_texts_and_keywords_are_not_repeated_for_each_piece(spark, scratch_dir):
    spark.createDataFrame([("CORNER BAKERY", 1), ("LONG " * 900, 2)], "keyword string, place int").write.parquet(f"{scratch_dir}/keywords")
    entries = spark.read.parquet(f"{scratch_dir}/keywords").withColumn("entry", F.col("place"))
    found = first_keywords(entries.select(F.concat(F.lit("AT "), "keyword").alias("text")), entries)
    assert sorted(r["entry"] for r in found.collect()) == [1, 2]
    plan = found._jdf.queryExecution().executedPlan().toString()
    carried = re.findall(r"Generate explode.*, \[([^\]]*)\], true, \[piece#", plan)
    assert carried and not any("text" in columns or "keyword" in columns for columns in carried)


def test_tables_too_large_to_compile_are_joined(spark):
    count = config.MOST_COMPILED + 100_000
    merchants = spark.range(count).selectExpr(
        "cast(id as int) as priority", "concat('Shop ', lpad(hex(id * 7919), 9, '0')) as keyword", "concat('A', id % 5) as account")
    table = config.read_merchants(merchants)
    pending = spark.createDataFrame(
        [(1, f"card shop {7919 * 299_999:09X} x", 5), (2, f"SHOP {7919 * 12:09X}", -5), (3, "shop", 1), (4, None, -1)],
        "line_id long, description string, amount int")
    found = {r["line_id"]: (r["merchant_priority"], r["account"]) for r in second_tier.match_merchants(pending, table).collect()}
    assert found == {1: (299_999, "A4"), 2: (12, "A2"), 3: (None, "Other Income"), 4: (None, "Other Expense")}
    with pytest.raises(ValueError):
        config.read_merchants(merchants, config.COMPILED)
    with pytest.raises(ValueError):
        config.read_merchants(merchants, "other")
