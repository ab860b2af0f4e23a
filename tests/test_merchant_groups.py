"""Grouping of descriptions by merchant, on descriptions made up for the test."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerline.operators.merchant_groups import _corrections, _forms, group_merchants, wording_of
from ledgerline.sources.store import TableStore

SHOPS = ["ACORN", "BELLWEATHER", "CORNER BAKERY", "DRIFTWOOD", "EMBERLY", "FOXGLOVE", "GLASSWORKS", "HALYARD", "IRONBRIDGE"]
PLACES = ["ONLINE", "LITTLETON", "LONG MARSH", "EASTWICK"]


def test_references_and_punctuation_leave_the_wording(spark):
    texts = {"Acorn  Ref 123456": "ACORN", "acorn #77, \"Littleton\" branch": "ACORN LITTLETON BRANCH", "INV-0042 Café": "INV CAFÉ",
             "B&B Joe's No. 5": "B&B JOE'S", "#123": None, "": None, None: None, "Refund Acorn": "REFUND ACORN"}
    rows = spark.createDataFrame([(text, wording) for text, wording in texts.items()], "description string, expected string")
    assert not rows.where(~wording_of(F.col("description")).eqNullSafe(F.col("expected"))).collect()


def test_places_and_misspellings_do_not_split_a_merchant(spark, scratch_dir):
    lines = [f"{shop} {place} #{n}" for shop in SHOPS for place in PLACES for n in range(10)]
    lines += [f"{shop} {n}" for shop in SHOPS for n in range(5)]
    lines += ["BELWEATHER LITTLETON", "driftwoood", "ACORM"]          # one letter missing, added and changed
    lines += [f"THE {thing}" for thing in ("GARDEN", "GRANGE", "GALLERY", "GRANARY", "GUILDHALL")]
    lines += ["HALYARDS " * 4 + "LAST", None, "", "  42 "]
    found = {r["wording"]: r for r in group_merchants(
        spark.createDataFrame([(line,) for line in lines], "description string"), TableStore(spark, scratch_dir)).collect()}
    assert all(found[f"{shop} {place}"]["merchant"] == shop for shop in SHOPS for place in PLACES)
    assert found["ACORN"]["lines"] == 5 and sum(r["lines"] for r in found.values()) == len(lines) - 3
    assert [found[w]["merchant"] for w in ("BELWEATHER LITTLETON", "DRIFTWOOOD", "ACORM")] == ["BELLWEATHER", "DRIFTWOOD", "ACORN"]
    assert found["THE GARDEN"]["merchant"] == "THE GARDEN" and found["THE GRANGE"]["merchant"] == "THE GRANGE"


def test_no_lines_name_no_merchants(spark, scratch_dir):
    assert group_merchants(spark.createDataFrame([], "description string"), TableStore(spark, scratch_dir)).count() == 0


def test_long_names_are_corrected_by_few_forms(spark, scratch_dir):
    long = "".join(chr(65 + n * n % 23) for n in range(3000))
    usual = [long[:size] for size in (63, 64, 65, 3000)]
    changed = [name[:at] + "Z" + name[at + keep:] for name in usual for at in (0, 40, len(name) - 1) for keep in (0, 1)]
    names = spark.createDataFrame([(n, 100) for n in usual] + [(n, 1) for n in changed], "name string, lines long")
    assert _forms(names.where(f"char_length(name) > {len(usual[2]) + 1}")).groupBy("name").count().agg(F.max("count")).first()[0] == 2
    found = {r["name"]: r["merchant"] for r in _corrections(names, names, 20).collect()}
    assert set(found) == set(changed) and all(abs(len(name) - len(found[name])) <= 1 for name in changed)


def test_forms_are_not_broadcast(spark, scratch_dir):
    names = TableStore(spark, scratch_dir).save(spark.createDataFrame([("ACORN", 50), ("ACORM", 1)], "name string, lines long"), "names")
    plan = _corrections(names, names, 20)._jdf.queryExecution().sparkPlan().toString()
    assert "SortMergeJoin [form" in plan and "BroadcastHashJoin [form" not in plan
