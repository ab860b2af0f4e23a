"""Running-balance checks, transfers between own accounts, and files with a mapping of their own."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

import pytest

from ledgerline import jobs
from ledgerline.operators import transfers

ROLES = [("Date", "date"), ("Description", "description"), ("Amount", "amount"), ("Debit", "debit"), ("Credit", "credit")]
FILES = "file_id long, ledger_id long, content binary"


def _number(text):
    try:
        return Decimal(text)
    except ArithmeticError:
        return None


def _greedy(lines, most_days):
    """All possible pairs in their order, each taken unless one of its lines is taken."""
    possible = sorted(
        (abs((a[3] - b[3]).days), a[0], b[0]) for a in lines for b in lines
        if a[1] == b[1] and a[2] != b[2] and a[4] < 0 < b[4] and a[4] + b[4] == 0 and abs((a[3] - b[3]).days) <= most_days)
    taken, pairs = set(), set()
    for days, out, into in possible:
        if not {out, into} & taken:
            taken |= {out, into}
            pairs.add((out, into, days))
    return pairs


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_own_transfers_agree_with_taking_all_pairs_in_order(spark, seed):
    rng = random.Random(seed)
    start = dt.date(2024, 1, 1)
    lines = [(i, rng.choice([1, 1, 1, 2]), rng.choice(["a", "A", "b", "c "]), start + dt.timedelta(rng.randint(0, 60)),
              Decimal(rng.choice([-100, 100, -100, 100, -20, 20, 0, 7])), None) for i in rng.sample(range(5000), 500)]
    table = spark.createDataFrame(lines, "account_line_id long, ledger_id long, bank_account string, date date, "
                                         "amount decimal(20,4), description string")
    found = transfers.own_transfers(table).collect()
    assert {(r["out_line_id"], r["in_line_id"], r["days"]) for r in found} == _greedy(lines, 5)
    by_id = {line[0]: line for line in lines}
    assert all((by_id[r["out_line_id"]][2], by_id[r["in_line_id"]][2]) == (r["out_account"], r["in_account"])
               and by_id[r["in_line_id"]][4] == r["amount"] for r in found)
    assert transfers.own_transfers(table.where("false")).count() == 0


def test_closing_all_accounts_leaves_transfers_out_of_categories(spark, small_dir):
    lines = spark.read.parquet(f"{small_dir}/account_lines.parquet")
    pairs = jobs.own_transfers_job(spark, small_dir).collect()
    assert pairs
    paired = {r["out_line_id"] for r in pairs} | {r["in_line_id"] for r in pairs}
    own, rest = defaultdict(Decimal), defaultdict(Decimal)
    for r in lines.collect():
        own[r["ledger_id"], r["bank_account"]] += r["amount"]
        rest[r["ledger_id"]] += 0 if r["account_line_id"] in paired else r["amount"]
    closed = jobs.close_all_accounts_job(spark, small_dir).collect()
    assert {(r["ledger_id"], r["account"]): r["balance"] for r in closed if r["side"] == "own"} == own
    categories = defaultdict(Decimal)
    for r in closed:
        categories[r["ledger_id"]] -= r["balance"] if r["side"] == "category" else 0
    assert categories == rest
