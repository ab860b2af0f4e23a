"""Money moved between a business's own bank accounts.

A transfer shows as a line out of one account and a line into another, of
opposite amounts and often some days apart. Equal amounts are common, so the
lines are paired one to one by fixed rules: pairs fewer days apart first, then
by the ids of the line out and the line in.

Lines of one ledger and size are cut into runs wherever no line follows within
the days allowed, since no pair reaches across such a gap. The cuts are found
from counts by day, runs without both sides are dropped, and each remaining run
is paired in one pass over its lines.
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MOST_DAYS = 5
PAIRED_TOGETHER = 10_000  # pairs after which a task hands them on
PAIR_SCHEMA = ("out_line_id bigint, in_line_id bigint, ledger_id bigint, out_account string, in_account string, "
               "amount decimal(20,4), days int")


def pair_lines(lines: Iterable[tuple[int, int, str, bool]], most_days: int) -> list[tuple[int, int, str, str, int]]:
    """Pair lines of one size, given as (id, day, account, is it money in) by ascending id.

    Returns (id out, id in, account out, account in, days apart).
    """
    free: dict[int, dict[str, deque]] = defaultdict(lambda: defaultdict(deque))
    outs, pairs = [], []
    for line, day, account, is_in in lines:
        if is_in:
            free[day][account].append(line)
        else:
            outs.append((line, day, account))
    for apart in range(most_days + 1):
        unpaired = []
        for out in outs:
            line, day, account = out
            ready = [(waiting[0], other, waiting) for near in {day - apart, day + apart} if near in free
                     for other, waiting in free[near].items() if other != account and waiting]
            if ready:
                found, other, waiting = min(ready, key=itemgetter(0))
                waiting.popleft()
                pairs.append((line, found, account, other, apart))
            else:
                unpaired.append(out)
        outs = unpaired
    return pairs


def _pair_runs(most_days: int):
    def pair(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = ["ledger_id", "size", "run", "account_line_id", "day", "bank_account", "is_in"]
        rows = (row for batch in batches for row in zip(*(batch[name].tolist() for name in columns)))
        found = []
        for (ledger, size, _), run in groupby(rows, key=itemgetter(0, 1, 2)):
            found += [(out, into, ledger, source, target, size, days)
                      for out, into, source, target, days in pair_lines((row[3:] for row in run), most_days)]
            if len(found) >= PAIRED_TOGETHER:
                yield pd.DataFrame(found, columns=names)
                found = []
        yield pd.DataFrame(found, columns=names)

    names = [field.split()[0] for field in PAIR_SCHEMA.split(", ")]
    return pair


def own_transfers(account_lines: DataFrame, most_days: int = MOST_DAYS) -> DataFrame:
    """The pairs of lines that moved money between two accounts of a ledger, at most `most_days` apart."""
    key = ["ledger_id", "size"]
    lines = account_lines.where("amount <> 0").select(
        "account_line_id", "ledger_id", "bank_account", "date", F.abs("amount").cast("decimal(20,4)").alias("size"),
        (F.col("amount") > 0).alias("is_in"))
    days = lines.groupBy(*key, "date").agg(F.max("is_in").alias("has_in"), F.min("is_in").alias("all_in"))
    by_day = Window.partitionBy(*key).orderBy("date")
    gap = F.coalesce(F.datediff("date", F.lag("date").over(by_day)) > most_days, F.lit(False))
    days = days.withColumn("gap", gap.cast("int")).withColumn("run", F.sum("gap").over(by_day))
    in_run = Window.partitionBy(*key, "run")
    both = days.withColumn("both", F.max("has_in").over(in_run) & ~F.min("all_in").over(in_run)).where("both")
    return (lines.join(both.select(*key, "date", "run"), [*key, "date"])
            .withColumn("day", F.unix_date("date")).drop("date")
            .repartition(*key, "run").sortWithinPartitions(*key, "run", "account_line_id")
            .mapInPandas(_pair_runs(most_days), PAIR_SCHEMA))


def post_all_accounts(settled: DataFrame, pairs: DataFrame) -> DataFrame:
    """Two journal lines for each settled line, against its bank account, and for each pair of transferred lines.

    `side` tells bank accounts ('own') from categories with the same name.
    """
    def posted(rows: DataFrame, debited, credited) -> DataFrame:
        size, zero = F.abs("amount").cast("decimal(20,4)"), F.lit(0).cast("decimal(20,4)")
        lines = F.array(F.struct(*debited, size.alias("debit"), zero.alias("credit")),
                        F.struct(*credited, zero.alias("debit"), size.alias("credit")))
        return rows.select("line_id", "ledger_id", F.inline(lines))

    def account(side: str, name: str) -> list:
        return [F.lit(side).alias("side"), F.col(name).alias("account")]

    is_out = F.col("amount") < 0
    own, category = (F.struct(*account(side, name)) for side, name in (("own", "bank_account"), ("category", "account")))
    sides = settled.withColumns({"debited": F.when(is_out, category).otherwise(own),
                                 "credited": F.when(is_out, own).otherwise(category)})
    single = posted(sides, [F.col("debited.side").alias("side"), F.col("debited.account").alias("account")],
                    [F.col("credited.side").alias("side"), F.col("credited.account").alias("account")])
    moved = posted(pairs.withColumn("line_id", F.col("out_line_id")), account("own", "in_account"), account("own", "out_account"))
    return single.unionByName(moved)
