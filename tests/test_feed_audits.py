"""Restored encodings, keywords inside longer words, and how far reviewers agree with each tier."""

from __future__ import annotations

import random
import unicodedata
from collections import Counter
from decimal import ROUND_HALF_EVEN, Decimal

import pytest

from ledgerline import jobs
from ledgerline.constants import UNCATEGORIZED
from ledgerline.plans.books import BookRun
from ledgerline.sources.recoded import restore, restored_files


def _damaged(content: bytes) -> bytes:
    """The UTF-8 bytes taken for Windows-1252 text and encoded again, made up for the test."""
    return "".join(bytes([b]).decode("cp1252", errors="ignore") or chr(b) for b in content).encode()


def test_each_further_encoding_is_undone(spark):
    rng = random.Random(6)
    texts = ["plain", "", "Café, naïve – “quoted” €5", "商店 支払い", "Ã©", "é\x81\x8d", "Ünï\ncode,ÿ"]
    texts += ["".join(rng.choice("aé漢ß€,\n😀") for _ in range(30)) for _ in range(200)]
    for text in texts:
        content, before = restore(text.encode())
        for times in (1, 2, 3):
            text_again = text.encode()
            for _ in range(times):
                text_again = _damaged(text_again)
            assert restore(text_again) == (content, before + times * (not text.isascii()))
    assert restore(b"\xff\xfe") == (b"\xff\xfe", None)
    partly = "é".encode() + _damaged("漢".encode()) + "漢".encode()
    assert restore(partly) == (partly, 0)
    files = spark.createDataFrame([(1, 2, _damaged("é".encode())), (2, 2, b"\xff"), (3, 2, None)], "file_id long, ledger_id long, content binary")
    assert {r["file_id"]: (bytes(r["content"]), r["undone"]) for r in restored_files(files).collect()} == {
        1: ("é".encode(), 1), 2: (b"\xff", None), 3: (b"", 0)}


def test_recoded_files_load_with_what_was_undone(spark, small_dir):
    rows = jobs.load_recoded_files_job(spark, small_dir)
    assert {r[0] for r in rows.select("undone").distinct().collect()} >= {0, 1}
    assert rows.select("file_id", "record_no").distinct().count() == rows.count()


def _partial(keyword: str, text: str) -> bool:
    """Whether every occurrence of the keyword goes on in a letter, mark or digit, one place at a time."""
    def wordy(sign):
        return sign != "" and (unicodedata.category(sign)[0] in "LM" or unicodedata.category(sign) == "Nd")
    places = [i for i in range(len(text) - len(keyword) + 1) if text[i:i + len(keyword)] == keyword]
    return all((wordy(keyword[:1]) and wordy(text[i - 1:i] if i else ""))
               or (wordy(keyword[-1:]) and wordy(text[i + len(keyword):][:1])) for i in places)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_accuracy_agrees_with_counting_lines(spark, small_dir, odd_dir, which):
    tables = small_dir if which == "small" else odd_dir
    run = BookRun.open(spark, tables, "accuracy")
    names = {r["account"] for r in run.inputs.chart.collect()}
    chosen = {}
    for r in sorted(run.corrections.collect(), key=lambda r: (r["made_at"], r["correction_id"])):
        if r["new_account"] in names:
            chosen[r["line_id"]] = r["new_account"]
    ruled = {r["line_id"]: r for r in run.categorized.collect()}
    listed = {line for r in run.inputs.model_calls.collect() for line in r["line_ids"]}
    merchants = {r["line_id"]: r for r in run.resolved.collect()}
    model = {r["line_id"]: r for r in jobs.resolve_with_model_log_job(spark, tables).collect()}
    lines, agreed = Counter(), Counter()
    for line, account in chosen.items():
        if line not in ruled:
            continue
        is_open = ruled[line]["account"] == UNCATEGORIZED
        answers = [("merchants", merchants[line])] + [("model", model[line])] * (line in listed) if is_open else [("rules", ruled[line])]
        for tier, row in answers:
            lines[tier, row["confidence"]] += 1
            agreed[tier, row["confidence"]] += row["account"] == account
    found = {(r["tier"], r["confidence"]): (r["lines"], r["agreed"], r["pct_agreed"])
             for r in jobs.categorizer_accuracy_job(spark, tables).collect()}
    assert found == {key: (n, agreed[key], (Decimal(100 * agreed[key]) / n).quantize(Decimal("0.1"), ROUND_HALF_EVEN))
                     for key, n in lines.items()}
